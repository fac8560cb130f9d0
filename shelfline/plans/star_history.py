"""A star schema that lasts: days are added to it, and no key that was given ever changes.

Layout under one zone:

- ``dim_brand`` and ``dim_category``: one folder per load that brought new values. New values
  are numbered after all stored ones, by the first loaded snapshot that holds them and then by code point, so
  loading day by day and loading everything at once give the same keys.
- ``dim_product``: each product's newest loaded state.
- ``fact_reviews``: partitioned by snapshot; loading a snapshot again replaces its rows.

New keys are stored before any row that uses them, and a folder without a completion marker does
not count, so a load that was stopped can simply be repeated. Only one load may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.functions import export_date
from shelfline.operators.modeling import number_rows
from shelfline.plans.current import merge_into_current, read_current
from shelfline.sources.storage import is_complete, list_folders, read_dataset, write_dataset

DIMENSIONS = (("brand", C.DIM_BRAND, "brand_name", "brand_id"), ("category", C.DIM_CATEGORY, "category_name", "category_id"))
MEASURES = ("rating", "number_of_reviews", "liked", "review_density")


def read_dimension(spark: SparkSession, zone: str, table: str) -> DataFrame | None:
    """All stored values of a dimension with their keys; None before the first load."""
    loads = [folder for folder in list_folders(spark, f"{zone}/{table}") if is_complete(spark, folder)]
    return spark.read.parquet(*loads) if loads else None


def _extend_dimension(processed: DataFrame, zone: str, column: str, table: str, name: str, key: str) -> DataFrame:
    """Store the values of ``column`` that the dimension lacks, and return the whole dimension."""
    spark = processed.sparkSession
    stored = read_dimension(spark, zone, table)
    found = processed.groupBy(F.col(column).alias(name)).agg(F.min(C.SNAPSHOT_COL).alias("first"))
    start = 0
    if stored is not None:
        found = found.join(stored, name, "left_anti")
        start = stored.agg(F.max(key)).first()[0] + 1
    new = number_rows(found, [F.col("first"), F.col(name)], key).select(name, (F.col(key) + start).alias(key))
    if not new.isEmpty():
        write_dataset(new, f"{zone}/{table}/from-{start:012d}")
    return read_dimension(spark, zone, table)


def load_days(processed: DataFrame, zone: str) -> None:
    """Add the cleaned rows of one or more snapshots, newer than those loaded before or loaded again."""
    zone = zone.rstrip("/")
    keyed = processed
    for column, table, name, key in DIMENSIONS:
        stored = _extend_dimension(processed, zone, column, table, name, key)
        if stored is None:
            return  # no rows at all
        keyed = keyed.join(stored.withColumnRenamed(name, column), column)
    products = keyed.select("id", C.SNAPSHOT_COL, "name", "size_value", "size_unit", "currentPrice", "originalPrice",
                            "discount_percentage", "brand_id", "category_id")
    merge_into_current(products, f"{zone}/{C.DIM_PRODUCT}", "load")
    fact = keyed.select(export_date(C.SNAPSHOT_COL).alias("snapshot_date"), F.col("id").alias("product_id"),
                        "brand_id", "category_id", *MEASURES, C.SNAPSHOT_COL)
    write_dataset(fact, f"{zone}/{C.FACT_REVIEWS}", [C.SNAPSHOT_COL], dynamic=True)


def read_fact(spark: SparkSession, zone: str) -> DataFrame:
    """One row per loaded processed row of all days."""
    return read_dataset(spark, f"{zone.rstrip('/')}/{C.FACT_REVIEWS}").drop(C.SNAPSHOT_COL)


def read_products(spark: SparkSession, zone: str) -> DataFrame:
    """Each product's newest loaded state with its brand and category keys."""
    return read_current(spark, f"{zone.rstrip('/')}/{C.DIM_PRODUCT}")
