"""Reading the catalog tables of a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw snapshots: one row per product per daily export."""
    return read_table(spark, folder, "catalog_raw")


def catalog_raw_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text-typed snapshots of the second storefront feed."""
    return read_table(spark, folder, "catalog_raw_text")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The export drop folder as a listing: path, modification_time, length, content."""
    return read_table(spark, folder, "export_files")
