"""Catalog reports: brand and category summaries, distributions, rankings and audits.

All are grouped aggregates or windows over built-in expressions. Counts of
distinct ids go through Spark's two-level distinct aggregation, and ranked
top-k lists use a row-number filter that Spark turns into a per-task group
limit before the shuffle, so a hot brand or category never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.functions import export_date, is_missing, normalize_text


def brand_scorecard(processed: DataFrame) -> DataFrame:
    """Per brand: products, rows, mean rating, total reviews, mean discount, share of exclusive rows."""
    return processed.groupBy("brand").agg(
        F.count_distinct("id").alias("product_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.avg("rating").alias("avg_rating"),
        F.sum("number_of_reviews").alias("total_reviews"),
        F.avg("discount_percentage").alias("avg_discount"),
        F.try_divide(F.count_if(F.col("exclusive")).cast("double"),
                     F.when(F.count("exclusive") > 0, F.count("exclusive"))).alias("exclusive_share"),
    )


def category_price_stats(processed: DataFrame) -> DataFrame:
    """Per category: rows, min, max, mean and exact lower median of current price.

    The median is the value at position ceil(n/2) of the sorted prices, i.e.
    ``percentile_disc(0.5)``; Spark keeps one count per distinct price.
    """
    return processed.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("currentPrice").alias("min_price"),
        F.max("currentPrice").alias("max_price"),
        F.avg("currentPrice").alias("avg_price"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY currentPrice)").alias("median_price"),
    )


def top_per_group(df: DataFrame, group: str, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a list of sort columns)."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def top_products_per_category(current: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated current products per category (rating, then reviews, then id)."""
    order = [F.desc("rating"), F.desc_nulls_last("number_of_reviews"), F.asc("id")]
    ranked = top_per_group(current, "category", order, k)
    return ranked.select("category", "rank", "id", "name", "rating", "number_of_reviews")


def most_reviewed(current: DataFrame, k: int = 100) -> DataFrame:
    """The k current products with the most reviews (ties by id)."""
    top = (current.where(F.col("number_of_reviews").isNotNull())
           .orderBy(F.desc("number_of_reviews"), F.asc("id")).limit(k))
    w = Window.orderBy(F.desc("number_of_reviews"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "brand", "name",
                      "number_of_reviews", "rating")


def discount_buckets(processed: DataFrame, width: int = 10) -> DataFrame:
    """Row counts per ten-point discount bucket (floor), with a null bucket for unknowns."""
    d = F.col("discount_percentage")
    bucket = F.when(~is_missing(d, processed.schema["discount_percentage"].dataType),
                    (F.floor(d / width) * width).try_cast("int"))
    return processed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))


def size_unit_mix(processed: DataFrame) -> DataFrame:
    """Rows per (category, size unit), and how many of them have a parsed size value."""
    return processed.groupBy("category", "size_unit").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("size_value").alias("with_value_count"))


def ingredient_list(text) -> F.Column:
    """Ingredients of a free-text list: lower-cased, label before ':' removed, split on ','."""
    t = F.regexp_replace(F.lower(text), r"^-+", "")
    t = F.when(t.contains(":"), F.regexp_replace(t, r"^[^:]*:", "")).otherwise(t)
    pieces = F.transform(F.split(t, ","), lambda p: F.rtrim(F.btrim(p, F.lit(" ")), F.lit(".")))
    return F.filter(pieces, lambda p: p != "")


def ingredient_frequency(current: DataFrame) -> DataFrame:
    """Distinct products listing each ingredient."""
    items = (current.where(F.col("ingredients").isNotNull())
             .select("id", F.explode(ingredient_list(F.col("ingredients"))).alias("ingredient")))
    return items.groupBy("ingredient").agg(F.count_distinct("id").alias("product_count"))


def brand_category_rollup(processed: DataFrame) -> DataFrame:
    """Rows and distinct products per (brand, category), per brand, and overall."""
    g = processed.rollup("brand", "category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("product_count"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "brand_category")
             .when(F.col("_gid") == 1, "brand").otherwise("all"))
    return g.select(level.alias("level"), "brand", "category", "row_count", "product_count")


def brand_daily_price_index(reps: DataFrame) -> DataFrame:
    """Per export date and brand: products, mean current and list price, discounted products."""
    dated = reps.withColumn("snapshot_date", export_date(C.SNAPSHOT_COL))
    return dated.groupBy("snapshot_date", "brand").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("currentPrice").alias("avg_current_price"),
        F.avg("originalPrice").alias("avg_list_price"),
        F.count_if(F.col("discount_percentage") > 0).cast("bigint").alias("discounted_count"))


def size_parse_audit(processed: DataFrame) -> DataFrame:
    """How each distinct raw size text parses into value and unit, and how often it occurs."""
    return (processed.where(F.col("size").isNotNull())
            .groupBy("size", "size_value", "size_unit")
            .agg(F.count(F.lit(1)).alias("row_count")))


def late_arrivals(raw: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per snapshot: rows, rows landed more than a day after the export date, and the largest delay."""
    start_us = F.unix_date(export_date(C.SNAPSHOT_COL)).cast("bigint") * F.lit(86_400_000_000)
    delay_h = (F.unix_micros(C.LANDED_AT_COL) - start_us) / F.lit(3_600_000_000.0)
    return raw.groupBy(C.SNAPSHOT_COL).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay_h > late_after_hours).cast("bigint").alias("late_row_count"),
        F.max(delay_h).alias("max_delay_hours"))


def duplicate_id_conflicts(raw: DataFrame, key: str = "id") -> DataFrame:
    """(snapshot, id) pairs with several rows: how many, how many distinct, and whether they conflict.

    Rows are first counted per full row (null equals null, NaN equals NaN in
    Spark grouping), then per (snapshot, id); both aggregates are partial.
    """
    per_row = raw.where(F.col(key).isNotNull()).groupBy(*raw.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    g = per_row.groupBy(C.SNAPSHOT_COL, key).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_row_count"))
    return (g.where(F.col("row_count") > 1)
             .withColumn("conflicting", F.col("distinct_row_count") > 1))


def spelling_variants(raw: DataFrame, cols=("brand", "category")) -> DataFrame:
    """Distinct raw spellings of each column with their normalized form and counts."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                                for c in cols]))
    values = raw.select(pairs.alias("_p")).select("_p.*").where(F.col("raw_value").isNotNull())
    counted = values.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    counted = counted.withColumn("normalized", normalize_text("raw_value"))
    w = Window.partitionBy("column_name", "normalized")
    return counted.select("column_name", "raw_value", "normalized", "row_count",
                          F.count(F.lit(1)).over(w).alias("variant_count"))


def snapshot_reconciliation(flagged: DataFrame, row_cols) -> DataFrame:
    """Per snapshot: raw, processed, dropped, quarantined, repeated and null-id rows.

    ``flagged`` holds the raw columns ``row_cols`` plus boolean ``_usable`` and
    ``_quarantined``, both functions of the row. Each distinct row is counted
    once (a partial aggregate over all columns), and the per-snapshot sums
    weight every flag by that row's multiplicity.
    """
    per_row = flagged.groupBy(*row_cols, "_usable", "_quarantined").agg(
        F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per_row = per_row.select(
        C.SNAPSHOT_COL, n,
        F.when(F.col("_usable"), n).otherwise(0).alias("_ok"),
        F.when(F.col("_quarantined"), n).otherwise(0).alias("_q"),
        F.when(F.col("id").isNull(), n).otherwise(0).alias("_null"))
    g = per_row.groupBy(C.SNAPSHOT_COL).agg(
        F.sum("_n").alias("raw_rows"), F.sum("_ok").alias("processed_rows"),
        F.sum("_q").alias("quarantined_rows"), F.sum(n - 1).alias("repeated_rows"),
        F.sum("_null").alias("null_id_rows"))
    return g.select(C.SNAPSHOT_COL, "raw_rows", "processed_rows",
                    (F.col("raw_rows") - F.col("processed_rows")).alias("dropped_rows"),
                    "quarantined_rows", "repeated_rows", "null_id_rows")


def parse_failures(raw_text: DataFrame, readers: dict) -> DataFrame:
    """Per (snapshot, column): present values and those the column's reader cannot read.

    ``readers`` maps a column name to a function from a text Column to the
    parsed Column (null when unreadable).
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 fn(F.col(c)).isNull().alias("unreadable"))
        for c, fn in readers.items()]))
    flat = raw_text.select(C.SNAPSHOT_COL, cells.alias("_c")).select(C.SNAPSHOT_COL, "_c.*")
    failed = F.col("value").isNotNull() & F.col("unreadable")
    return flat.groupBy(C.SNAPSHOT_COL, "column_name").agg(
        F.count("value").alias("present_count"),
        F.count_if(failed).cast("bigint").alias("failed_count"),
        F.min(F.when(failed, F.col("value"))).alias("example"))


def price_outliers(current: DataFrame, fence: float = 1.5) -> DataFrame:
    """Current products priced outside their category's interquartile fences.

    Quartiles are lower percentiles of the category's current prices (the
    value at position ceil(q*n)); a product is 'high' above q3 + fence*IQR and
    'low' below q1 - fence*IQR. The per-category quartiles are one aggregate,
    joined back on category.
    """
    q = current.groupBy("category").agg(
        F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY currentPrice)").alias("q1"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY currentPrice)").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("currentPrice") > F.col("q3") + iqr * fence, "high")
            .when(F.col("currentPrice") < F.col("q1") - iqr * fence, "low"))
    return (current.join(q, "category")
            .select("category", "id", "name", "currentPrice", "q1", "q3", side.alias("side"))
            .where(F.col("side").isNotNull()))
