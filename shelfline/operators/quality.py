"""Data-quality rules, profiling and quarantine, evaluated as Spark aggregates.

A rule set is compiled into a single aggregate, so one scan of the table
evaluates every rule (optionally per group, e.g. per snapshot). The report
has one row per rule with ``element_count``, ``missing_count``,
``unexpected_count`` and ``success``. Range rules skip missing values; NaN
counts as missing. A single violating row fails its rule; an empty table
passes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfline.functions.text import is_missing

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """One column expectation.

    kind is ``'not_null'``, ``'between'`` (inclusive ``low``/``high``, either
    may be None) or ``'type_in'`` (``types`` holds Spark type names).
    """

    name: str
    column: str
    kind: str
    low: float | None = None
    high: float | None = None
    types: tuple[str, ...] = ()


def expect_not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_not_null", column, "not_null")


def expect_between(column: str, low: float | None = None, high: float | None = None,
                   name: str | None = None) -> Rule:
    return Rule(name or f"{column}_between", column, "between", low, high)


def expect_type_in(column: str, types: Sequence[str], name: str | None = None) -> Rule:
    return Rule(name or f"{column}_type", column, "type_in", types=tuple(types))


# The six rules the processed catalog must pass before it is written.
CATALOG_RULES = (
    expect_not_null("brand", "brand_not_null"),
    expect_between("rating", 0, 5, "rating_between_0_and_5"),
    expect_between("currentPrice", 0, None, "currentPrice_at_least_0"),
    expect_between("originalPrice", 0, None, "originalPrice_at_least_0"),
    expect_type_in("discount_percentage", ("double", "float"), "discount_percentage_is_float"),
    expect_not_null("category", "category_not_null"),
)

REPORT_COLUMNS = ("rule", "column", "element_count", "missing_count", "unexpected_count", "success")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _rule_struct(df: DataFrame, rule: Rule) -> Column:
    dtype = df.schema[rule.column].dataType
    col = F.col(rule.column)
    missing = is_missing(col, dtype)
    if rule.kind == "not_null":
        unexpected = _count_if(missing)
    elif rule.kind == "between":
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (col < F.lit(rule.low))
        if rule.high is not None:
            outside = outside | (col > F.lit(rule.high))
        unexpected = _count_if(~missing & outside)
    elif rule.kind == "type_in":
        ok = dtype.simpleString() in rule.types
        unexpected = F.lit(0).cast("bigint") if ok else _count_if(~missing)
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return F.struct(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.column).alias("column"),
        F.count(F.lit(1)).alias("element_count"),
        _count_if(missing).alias("missing_count"),
        unexpected.alias("unexpected_count"),
    )


def rule_report(df: DataFrame, rules: Sequence[Rule] = CATALOG_RULES,
                by: Sequence[str] = ()) -> DataFrame:
    """Evaluate all rules in one aggregate; one row per rule (and per group of ``by``).

    The aggregate is partial on the map side, so a hot group costs no more
    than any other.
    """
    structs = [_rule_struct(df, r) for r in rules]
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(F.array(*structs).alias("_rules"))
    return (agg.select(*by, F.inline("_rules"))
               .withColumn("success", F.col("unexpected_count") == 0)
               .select(*by, *REPORT_COLUMNS))


def validate(df: DataFrame, rules: Sequence[Rule] = CATALOG_RULES) -> DataFrame:
    """Whole-table rule report (every row, never a sample)."""
    return rule_report(df, rules)


class QualityGateError(ValueError):
    """Raised when a table breaks a rule; carries the report rows."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(r["rule"] for r in failed)
        super().__init__(f"Quality checks failed: {names}")


def _log_report(report: list[dict]) -> None:
    for row in report:
        level = logging.INFO if row["success"] else logging.ERROR
        LOG.log(level, "quality rule %s", ", ".join(f"{k}={v}" for k, v in row.items()))


def quality_gate(df: DataFrame, rules: Sequence[Rule] = CATALOG_RULES) -> list[dict]:
    """Evaluate the rules over the whole table and raise if any fails.

    Only the small per-rule report reaches the driver; on failure it is logged
    whole, with the counts of every rule. Returns the report
    rows when every rule passes; the caller then writes ``df`` unchanged.
    """
    report = [r.asDict() for r in validate(df, rules).collect()]
    failed = [r for r in report if not r["success"]]
    if failed:
        _log_report(report)
        raise QualityGateError(failed)
    return report


def gate_verdicts(report_by_group: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collapse a grouped rule report to one verdict per group with the failed rule names."""
    failed = F.filter(F.collect_list(F.when(~F.col("success"), F.col("rule"))),
                      lambda x: x.isNotNull())
    return (report_by_group.groupBy(*by)
            .agg(F.max("element_count").alias("processed_rows"),
                 F.bool_and("success").alias("passed"),
                 F.array_sort(failed).alias("failed_rules")))


def passing_groups(df: DataFrame, by: str, rules: Sequence[Rule] = CATALOG_RULES) -> tuple[DataFrame, list[dict]]:
    """The rows of the groups that pass every rule, and the verdicts of all groups.

    ``by`` must have few values, such as export days: one verdict each reaches the driver. The full
    report of each failing group is logged. The rows are filtered by literal values, which reach the scan.
    """
    report = rule_report(df, rules, [by]).collect()
    verdicts: dict = {}
    for row in report:
        verdict = verdicts.setdefault(row[by], {by: row[by], "rows": row["element_count"], "violations": 0})
        verdict["violations"] += row["unexpected_count"]
    for row in report:
        if verdicts[row[by]]["violations"]:
            _log_report([row.asDict()])
    passed = [v[by] for v in verdicts.values() if not v["violations"]]
    return df.where(F.col(by).isin(passed)), list(verdicts.values())


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per column (and group): position, type name, row count and null count.

    A single aggregate counts every column's nulls; NaN is not null here.
    """
    cols = df.columns
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.count(F.lit(1)).alias("row_count"),
                 _count_if(F.col(c).isNull()).alias("null_count"))
        for i, c in enumerate(cols)
    ]
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.array(*structs).alias("_p")).select(*by, F.inline("_p"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column of the whole table: position, type, row count and null count."""
    return profile_columns(df)


# Reasons a raw row is set aside, tested on the raw values.
MISSING_REASONS = (("brand", "brand_missing"), ("category", "category_missing"),
                   ("currentPrice", "price_missing"), ("rating", "rating_missing"))

# Range reasons, tested on the cleaned values of otherwise usable rows.
RANGE_REASONS = (("rating", 0.0, 5.0, "rating_out_of_range"),
                 ("currentPrice", 0.0, None, "current_price_negative"),
                 ("originalPrice", 0.0, None, "original_price_negative"))


def quarantine_reasons(typed: DataFrame) -> Column:
    """Sorted array of reasons a renamed, numerically typed catalog row must be set aside."""
    missing = []
    for col_name, reason in MISSING_REASONS:
        dtype = typed.schema[col_name].dataType
        missing.append(F.when(is_missing(col_name, dtype), F.lit(reason)))
    any_missing = F.lit(False)
    for col_name, _ in MISSING_REASONS:
        any_missing = any_missing | is_missing(col_name, typed.schema[col_name].dataType)
    ranged = []
    for col_name, low, high, reason in RANGE_REASONS:
        c = F.col(col_name)
        bad = c < F.lit(low)
        if high is not None:
            bad = bad | (c > F.lit(high))
        if isinstance(typed.schema[col_name].dataType, (DoubleType, FloatType)):
            bad = bad & ~F.isnan(c)
        ranged.append(F.when(~any_missing & bad, F.lit(reason)))
    arr = F.array(*missing, *ranged)
    return F.array_sort(F.filter(arr, lambda x: x.isNotNull()))


def split_quarantine(typed: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split renamed, numerically typed rows into (passing rows, set-aside rows with reasons).

    Passing rows are those with no reason at all; the set-aside rows keep the
    ``keep`` columns plus a sorted ``reasons`` array. Both are one projection
    of the same scan, with no shuffle.
    """
    flagged = typed.withColumn("_reasons", quarantine_reasons(typed))
    passing = flagged.where(F.size("_reasons") == 0).drop("_reasons")
    set_aside = (flagged.where(F.size("_reasons") > 0)
                 .select(*keep, F.col("_reasons").alias("reasons")))
    return passing, set_aside
