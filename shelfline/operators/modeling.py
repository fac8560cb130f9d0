"""Star schema: brand and category dimensions, product dimension, review fact.

Keys are dense, 0-based ranks of the normalized value in code-point order,
nulls last, so they do not depend on partitioning and are the same on every
rerun. Product rows that share an id are reduced with a min-over-struct
aggregate (map-side partial), which keeps a hot id from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import normalize_text, trim_spaces
from shelfline.session import shared_dir


def order_key(cols: Sequence[str]) -> Column:
    """A struct that sorts like ``cols`` ascending with nulls last.

    Each column is preceded by its is-null flag (false sorts first), so the
    struct's natural order puts nulls after every value; NaN already sorts
    above all numbers and false before true.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` ascending, nulls last.

    Implemented as ``min`` of an ordering struct, which Spark aggregates
    partially before the shuffle, so a key holding many rows is pre-reduced
    on every map task instead of being sorted in one.
    """
    picked = df.groupBy(*keys).agg(F.min(order_key(order_by)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by])


def number_rows(values: DataFrame, order: Sequence[Column], key: str) -> DataFrame:
    """Number the rows of ``values`` 0..n-1 by ``order``, which must tell them apart.

    Rows are range-partitioned and checkpointed, numbered inside each
    partition, and offset by the row counts of the preceding partitions.
    """
    shared_dir(values.sparkSession)
    ranged = (values.repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))  # one row per partition
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (ranged.withColumn("_local", inside).join(offsets, "_part")
            .select(*values.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(key)))


def dense_key(values: DataFrame, col: str, key: str) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 in code-point order, null last."""
    return number_rows(values.select(col).distinct(), [F.asc_nulls_last(col)], key)


def surrogate_key(df: DataFrame, order_by: str, name: str) -> DataFrame:
    """Distinct values of ``order_by`` with a dense 0-based key ``name`` in code-point order, null last."""
    return dense_key(df, order_by, name)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (default: all other columns), nulls last."""
    order = list(order_by) if order_by else [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, order).select(*df.columns)


def build_dimension(df: DataFrame, source_col: str, name_col: str, key_col: str) -> DataFrame:
    """Distinct normalized values of ``source_col`` with a dense surrogate key."""
    values = df.select(normalize_text(source_col).alias(name_col))
    return dense_key(values, name_col, key_col)


def lookup_keys(df: DataFrame, dim: DataFrame, source_col: str, name_col: str, key_col: str) -> DataFrame:
    """Left-join ``key_col`` from a dimension by equality of the normalized value.

    Equality is not null-safe: a null value gets a null key.
    """
    right = dim.select(F.col(name_col).alias("_dim_value"), F.col(key_col))
    joined = df.join(right, normalize_text(source_col) == F.col("_dim_value"), "left")
    return joined.drop("_dim_value")


PRODUCT_ATTRIBUTES = ("product_name", "size_value", "size_unit", "currentPrice",
                      "originalPrice", "discount_percentage", "brand_id", "category_id")


def dim_product(keyed: DataFrame) -> DataFrame:
    """One row per product id; among rows sharing an id, the first by the other columns."""
    candidates = keyed.select(
        F.col("id").alias("product_id"),
        trim_spaces("name").alias("product_name"),
        "size_value", "size_unit", "currentPrice", "originalPrice",
        "discount_percentage", "brand_id", "category_id",
    )
    return first_per_key(candidates, ["product_id"], PRODUCT_ATTRIBUTES)


def fact_reviews(processed: DataFrame) -> DataFrame:
    """One fact row per processed row; no join is needed for its columns."""
    return processed.select(F.col("id").alias("product_id"), "rating",
                            "number_of_reviews", "liked", "review_density")
