"""Snapshot history: representative rows, current state, versions, changes and runs.

Every daily snapshot may hold several rows for one product id. A single
representative per (id, snapshot) is chosen by a fixed tie rule (the first
row in ascending order of the remaining columns, nulls last, false before
true, NaN above all numbers), as a min-over-struct aggregate that Spark
pre-reduces on the map side. Per-id windows then run over at most one row
per snapshot, so their size is bounded by the number of snapshots, not by
how many copies a product has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.functions import export_date, rounded_ratio
from shelfline.operators.modeling import first_per_key

TRACKED = ("brand", "category", "name", "size_value", "size_unit", "currentPrice", "originalPrice")


def representatives(processed: DataFrame, key: str = "id",
                    snapshot_col: str = C.SNAPSHOT_COL) -> DataFrame:
    """One processed row per (id, snapshot) for non-null ids, by the tie rule.

    Keeps the input column order.
    """
    rest = [c for c in processed.columns if c not in (key, snapshot_col)]
    picked = first_per_key(processed.where(F.col(key).isNotNull()), [key, snapshot_col], rest)
    return picked.select(*processed.columns)


def latest_per_key(reps: DataFrame, key: str = "id",
                   snapshot_col: str = C.SNAPSHOT_COL) -> DataFrame:
    """From one row per (key, snapshot), the row of the greatest snapshot name per key."""
    rest = [c for c in reps.columns if c != key]
    newest = reps.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
    return newest.select(key, "_row.*").select(*reps.columns)


def latest_product_state(processed: DataFrame) -> DataFrame:
    """Current state of every product ever exported: its row from the newest snapshot holding it."""
    return latest_per_key(representatives(processed))


def merge_current(current: DataFrame, incoming: DataFrame, key: str = "id",
                  snapshot_col: str = C.SNAPSHOT_COL, reduced: bool = False) -> DataFrame:
    """Merge processed rows into a current-state table, one row per key.

    A newer snapshot wins; within one snapshot the tie rule decides. The
    incoming rows are first reduced to one representative per (key,
    snapshot) by a partial aggregate; after that each key has at most one
    current row plus one row per incoming snapshot, so the final pick is a
    window over a handful of rows per key, with a single shuffle of the
    current table. ``reduced`` says the incoming rows already hold one row per
    (key, snapshot). The merge is commutative, associative and idempotent:
    snapshots may be merged in any order, and any number of times.
    """
    cols = current.columns
    rest = [c for c in cols if c not in (key, snapshot_col)]
    reps = incoming.select(*cols)
    if not reduced:
        reps = representatives(reps, key, snapshot_col)
    both = current.unionByName(reps)
    w = Window.partitionBy(key).orderBy(F.desc(snapshot_col), *[F.asc_nulls_last(c) for c in rest])
    return (both.withColumn("_rank", F.row_number().over(w))
                .where(F.col("_rank") == 1).drop("_rank"))


def with_export_date(df: DataFrame, name: str = "snapshot_date") -> DataFrame:
    return df.withColumn(name, export_date(C.SNAPSHOT_COL))


def _per_id_window(key: str = "id") -> Window:
    return Window.partitionBy(key).orderBy("snapshot_date", C.SNAPSHOT_COL)


def product_versions(reps: DataFrame, tracked: Sequence[str] = TRACKED,
                     key: str = "id") -> DataFrame:
    """Type-2 history: a version starts at the first snapshot and at each change of a tracked value.

    Nulls compare equal; absences between snapshots do not end a version.
    """
    dated = with_export_date(reps)
    w = _per_id_window(key)
    state = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(state).over(w)
    starts = dated.withColumn("_start", prev.isNull() | ~state.eqNullSafe(prev)) \
        .where(F.col("_start"))
    vw = Window.partitionBy(key).orderBy("snapshot_date")
    versions = starts.select(
        key, F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(vw).alias("valid_to"), *tracked)
    return versions.select(key, "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *tracked)


def price_changes(reps: DataFrame, key: str = "id", price: str = "currentPrice") -> DataFrame:
    """Every change of a product's price between consecutive snapshots that contain it."""
    dated = with_export_date(reps)
    w = _per_id_window(key)
    step = dated.select(key, "snapshot_date",
                        F.lag("snapshot_date").over(w).alias("previous_date"),
                        F.lag(price).over(w).alias("old_price"),
                        F.col(price).alias("new_price"))
    changed = step.where(F.col("previous_date").isNotNull()
                         & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changed.withColumn(
        "change_pct",
        rounded_ratio(F.col("new_price") - F.col("old_price"), F.col("old_price"), 2, 100.0))


def promotion_runs(reps: DataFrame, key: str = "id",
                   discount: str = "discount_percentage") -> DataFrame:
    """Runs of consecutive calendar dates on which a product sold below its list price.

    Classic gaps-and-islands: among promotion rows of one id, consecutive
    dates share ``date - row_number``.
    """
    dated = with_export_date(reps).where(F.col(discount) > 0)
    w = Window.partitionBy(key).orderBy("snapshot_date")
    island = F.date_sub(F.col("snapshot_date"), F.row_number().over(w).cast("int"))
    runs = dated.withColumn("_island", island).groupBy(key, "_island").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max(discount).alias("max_discount"))
    return runs.select(key, "start_date", "end_date", "days", "max_discount")


def review_growth(reps: DataFrame, key: str = "id") -> DataFrame:
    """Reviews and loves on each product's first and last snapshot, and the review gain.

    Two struct min/max aggregates, partial on the map side.
    """
    dated = with_export_date(reps)
    point = F.struct("snapshot_date", C.SNAPSHOT_COL, "number_of_reviews", "liked")
    g = dated.groupBy(key).agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    return g.select(
        key,
        F.col("_first.snapshot_date").alias("first_date"),
        F.col("_last.snapshot_date").alias("last_date"),
        F.col("_first.number_of_reviews").alias("first_reviews"),
        F.col("_last.number_of_reviews").alias("last_reviews"),
        (F.col("_last.number_of_reviews") - F.col("_first.number_of_reviews")).alias("review_gain"),
        F.col("_first.liked").alias("first_liked"),
        F.col("_last.liked").alias("last_liked"),
    )


def catalog_churn(raw: DataFrame, key: str = "id") -> DataFrame:
    """Per export day: distinct products, first-time products, and products dropped since the day before.

    "The day before" is the previous snapshot date present. All steps are
    joins and aggregates on (id, date) pairs; only the per-date table, one
    row per snapshot, is broadcast.
    """
    pairs = (raw.where(F.col(key).isNotNull())
             .select(key, export_date(C.SNAPSHOT_COL).alias("snapshot_date")).distinct())
    dates = pairs.select("snapshot_date").distinct()
    nxt = dates.withColumn("next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    counts = pairs.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("product_count"))
    firsts = (pairs.groupBy(key).agg(F.min("snapshot_date").alias("snapshot_date"))
              .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_count")))
    carried = pairs.join(F.broadcast(nxt), "snapshot_date").where(F.col("next_date").isNotNull())
    dropped = (carried.join(pairs.select(key, F.col("snapshot_date").alias("next_date")),
                            [key, "next_date"], "left_anti")
               .groupBy(F.col("next_date").alias("snapshot_date"))
               .agg(F.count(F.lit(1)).alias("dropped_count")))
    out = counts.join(firsts, "snapshot_date", "left").join(dropped, "snapshot_date", "left")
    return out.select("snapshot_date", "product_count",
                      F.coalesce("new_count", F.lit(0)).cast("bigint").alias("new_count"),
                      F.coalesce("dropped_count", F.lit(0)).cast("bigint").alias("dropped_count"))
