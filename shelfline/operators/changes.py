"""What changed from one full export to the next, and how to fill gaps from earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.functions import export_date, is_missing
from shelfline.operators.cleaning import clean_catalog


def change_feed(reps: DataFrame, key: str = "id", snapshot_col: str = C.SNAPSHOT_COL) -> DataFrame:
    """Inserted, updated and deleted products of every export day.

    ``reps`` holds one row per (key, snapshot). Days are numbered, so that a gap in a product's days shows as a
    step of more than one: it was deleted on the day after the earlier row and inserted again with the later one. A
    row thus gives at most one change of its own and one deletion, and no day is compared with another as a
    whole. Null equals null and NaN equals NaN.
    """
    values = [c for c in reps.columns if c not in (key, snapshot_col, C.LANDED_AT_COL)]
    found = reps.select(snapshot_col).distinct()
    order = Window.orderBy("snapshot_date", snapshot_col)  # one row per export day
    dated = found.withColumn("snapshot_date", export_date(snapshot_col))
    days = dated.select(snapshot_col, "snapshot_date", F.row_number().over(order).alias("day"),
                        F.lead("snapshot_date").over(order).alias("next_date"))
    per_key = Window.partitionBy(key).orderBy("day")
    state = F.struct(*values)
    steps = (reps.join(F.broadcast(days), snapshot_col)  # as many rows as export days
             .select(key, "snapshot_date", "next_date", "day", state.alias("now"),
                     F.lag(state).over(per_key).alias("before"), F.lag("day").over(per_key).alias("day_before"),
                     F.lead("day").over(per_key).alias("day_after")))
    changed = F.filter(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(values)]),
                       lambda c: c.isNotNull())
    known = F.col("day_before") == F.col("day") - 1
    none = F.array().cast("array<string>")

    def event(date: str, operation: Column, columns: Column, row: Column) -> Column:
        return F.struct(F.col(date).alias("snapshot_date"), operation.alias("operation"),
                        columns.alias("changed_columns"), row.alias("row"))

    own = (F.when(F.coalesce(known, F.lit(False)), F.when(F.size(changed) > 0, event("snapshot_date", F.lit("update"), changed, F.col("now"))))
           .otherwise(event("snapshot_date", F.lit("insert"), none, F.col("now"))))
    gone = F.col("next_date").isNotNull() & (F.col("day_after").isNull() | (F.col("day_after") > F.col("day") + 1))
    deleted = F.when(gone, event("next_date", F.lit("delete"), none, F.lit(None).cast(reps.select(state.alias("s")).schema["s"].dataType)))
    events = steps.select(key, F.explode(F.array(own, deleted)).alias("e")).where("e IS NOT NULL")
    return events.select("e.snapshot_date", key, "e.operation", "e.changed_columns", "e.row.*")


def repair_missing(raw: DataFrame, columns: tuple[str, ...] = ("brand", "category", "price", "rating"), key: str = "id",
                   snapshot_col: str = C.SNAPSHOT_COL) -> DataFrame:
    """Rows that cleaning drops for a missing value, cleaned after filling it from the same product's earlier exports.

    Each missing value comes from the newest earlier snapshot that has one; of several there the smallest
    counts. Filled values are never passed on. Rows that stay incomplete are left out. ``filled_columns``
    names what was filled.
    """
    types = {c: raw.schema[c].dataType for c in columns}
    gap = {c: is_missing(c, types[c]) for c in columns}
    broken = F.lit(False)
    for c in columns:
        broken = broken | gap[c]
    rows = raw.where(F.col(key).isNotNull() & broken)
    wanted = rows.select(key).distinct()
    seen = (raw.select(key, snapshot_col, *columns).join(wanted, key, "left_semi")
            .groupBy(key, snapshot_col).agg(*[F.min(F.when(~gap[c], F.col(c))).alias(c) for c in columns]))
    earlier = Window.partitionBy(key).orderBy(snapshot_col).rowsBetween(Window.unboundedPreceding, -1)
    known = seen.select(key, snapshot_col, *[F.last(c, ignorenulls=True).over(earlier).alias(f"known_{c}") for c in columns])
    filled = F.filter(F.array(*[F.when(gap[c], F.lit(c)) for c in sorted(columns)]), lambda c: c.isNotNull())
    whole = (rows.withColumn("filled_columns", filled).join(known, [key, snapshot_col])
             .withColumns({c: F.when(gap[c], F.col(f"known_{c}")).otherwise(F.col(c)) for c in columns})
             .select(*raw.columns, "filled_columns"))
    cleaned = clean_catalog(whole)
    return cleaned.select(*[c for c in cleaned.columns if c != "filled_columns"], "filled_columns")
