"""Cleaning: turn raw catalog rows into the processed catalog.

The steps run in a fixed order, as one projection-and-filter stage with no
shuffle: rename, drop, cast the numeric columns, drop incomplete rows,
normalize text, parse the size, cast the flags, derive the discount and the
review density. Column presence tests are case-sensitive, so a column that
merely differs in case is neither renamed nor dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from shelfline import catalog as C
from shelfline.functions import (
    discount_percentage,
    flag_from_number,
    flag_from_text,
    normalize_text,
    number_from_text,
    review_density,
    size_unit,
    size_value,
    trim_spaces,
    whole_number_from_text,
)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that are present under exactly that name."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns that are present under exactly that name."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def cast_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast the present columns to double; text that is not a plain number becomes null.

    Text columns go through the strict number rule (so ``'$12'`` or ``'1d'``
    are null rather than whatever a lenient cast makes of them).
    """
    def to_double(c: str):
        if isinstance(df.schema[c].dataType, StringType):
            return number_from_text(c)
        return F.col(c).try_cast("double")
    return df.withColumns({c: to_double(c) for c in cols if c in df.columns})


def parse_numeric_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read text columns as doubles by the strict number rule of ``number_from_text``."""
    return df.withColumns({c: number_from_text(c) for c in cols if c in df.columns})


def cast_flags(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast numeric 0/1 flags to boolean: 0 false, other numbers true, null null."""
    return df.withColumns({c: flag_from_number(c) for c in cols if c in df.columns})


def parse_flag_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read text flags (1/true/t/yes/y, 0/false/f/no/n, any case) as booleans."""
    return df.withColumns({c: flag_from_text(c) for c in cols if c in df.columns})


def is_present(df: DataFrame, c: str) -> Column:
    """Not null, and not NaN for a floating-point column."""
    cond = F.col(c).isNotNull()
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is present (not null, not NaN).

    Written as explicit predicates so the not-null parts reach the Parquet scan.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(df, c)
    return df.where(cond)


def normalize_columns(df: DataFrame, normalized: Iterable[str], trimmed: Iterable[str]) -> DataFrame:
    """Trim and lower-case the ``normalized`` columns; only trim the ``trimmed`` ones."""
    exprs = {c: normalize_text(c) for c in normalized}
    exprs.update({c: trim_spaces(c) for c in trimmed})
    return df.withColumns(exprs)


def derive_measures(df: DataFrame) -> DataFrame:
    """Append size_value, size_unit, discount_percentage and review_density."""
    return df.withColumns({
        "size_value": size_value("size"),
        "size_unit": size_unit("size"),
        "discount_percentage": discount_percentage("originalPrice", "currentPrice"),
        "review_density": review_density("number_of_reviews", "liked"),
    })


def _require(df: DataFrame, cols: Iterable[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"catalog table lacks required columns: {missing}")


_NEEDED = ("brand", "category", "name", "size", "rating", "number_of_reviews")


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Processed catalog from typed raw rows (numbers already numeric, flags 0/1).

    One output row per usable raw row, repeats kept; other columns pass through
    in their original order, with the four derived columns appended.
    """
    df = rename_columns(raw, C.RENAMES)
    _require(df, _NEEDED + ("liked", "currentPrice", "originalPrice"))
    df = drop_columns(df, C.DROPPED)
    df = cast_numeric(df, C.NUMERIC)
    df = drop_incomplete(df, C.REQUIRED)
    df = normalize_columns(df, C.NORMALIZED_TEXT, ("name",))
    df = cast_flags(df, C.FLAGS)
    return derive_measures(df)


def clean_catalog_text(raw_text: DataFrame) -> DataFrame:
    """Processed catalog from the text-typed feed, where numbers and flags are strings.

    Numbers must be plain decimals (``'$15.00'`` or ``'1,504'`` are null) and
    flags are read from common yes/no words; ids and the marketing flag stay text.
    """
    df = rename_columns(raw_text, C.RENAMES)
    _require(df, _NEEDED + ("liked", "currentPrice", "originalPrice"))
    df = drop_columns(df, C.DROPPED)
    df = parse_numeric_text(df, C.NUMERIC)
    df = drop_incomplete(df, C.REQUIRED)
    df = normalize_columns(df, C.NORMALIZED_TEXT, ("name",))
    df = parse_flag_text(df, C.FLAGS)
    return derive_measures(df)


def unify_feeds(export_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Union both feeds' processed rows with a bigint id, a boolean marketing flag and ``feed``.

    Text ids are read when they are only digits after trimming white space;
    the text marketing flag is true for 'true' and false for 'false' in any case.
    """
    exported = export_rows.select(F.lit("export").alias("feed"), *export_rows.columns)
    mf = F.lower(F.col("MarketingFlags"))
    text = text_rows.withColumns({
        "id": whole_number_from_text("id"),
        "MarketingFlags": F.when(mf == "true", F.lit(True)).when(mf == "false", F.lit(False))
                           .otherwise(F.lit(None).cast("boolean")),
    })
    text = text.select(F.lit("text").alias("feed"), *export_rows.columns)
    return exported.unionByName(text)
