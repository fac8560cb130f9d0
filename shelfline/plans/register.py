"""Landing only new and changed export files, with a lasting register of where each one is.

Below the root, ``raw`` holds the landed tables and ``register`` one small dataset per run that
read any file. A file enters the register after its table is written, so a run
that stops is made good by the next one, which lands the same tables again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.refresh import extract_exports
from shelfline.sources.storage import is_complete, list_folders, write_dataset

VERSION = ["path", "modification_time", "length"]
SCHEMA = ("run bigint, path string, modification_time timestamp, length bigint, dataset string, status string, "
          "row_count bigint")


def read_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per file ever read: the version read last, its status, and the table that holds the file.

    A file that fails after it loaded once keeps the table of its earlier version.
    """
    runs = [f for f in list_folders(spark, f"{root.rstrip('/')}/register") if is_complete(spark, f)]
    log = spark.read.schema(SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], SCHEMA)
    last = F.max(F.struct("run", "modification_time", "length", "status", "row_count"))
    return log.groupBy("path").agg(last.alias("last"), F.max("dataset").alias("dataset")).select(
        "path", "dataset", "last.modification_time", "last.length", "last.status", "last.row_count", "last.run")


def land_new(listing: DataFrame, root: str) -> int:
    """Land the '.csv' files of a listing that the register lacks in this version; returns how many were read.

    A file whose table could not be written stays out of the register and is tried again by the next run.
    """
    spark, root = listing.sparkSession, root.rstrip("/")
    known = read_register(spark, root)
    last_run = known.agg(F.max("run")).first()[0] or 0
    fresh = listing.where(F.col("path").endswith(".csv")).join(known.select(*VERSION), VERSION, "left_anti")
    if fresh.select("path").isEmpty():
        return 0
    name = uuid.uuid4().hex[:12]
    extracted = extract_exports(fresh.select(*listing.columns), f"{root}/raw", f"{root}/_staging/{name}")
    landed = spark.createDataFrame([(w.source, w.name) for w in extracted.landed], "path string, dataset string")
    rows = (extracted.report.select("path", "status", "row_count").join(listing.select(*VERSION), "path")
            .join(landed, "path", "left").where((F.col("status") == "failed") | F.col("dataset").isNotNull())
            .withColumn("run", F.lit(last_run + 1).cast("bigint")))
    target = write_dataset(rows.select("run", *VERSION, "dataset", "status", "row_count"), f"{root}/register/{name}")
    return spark.read.parquet(target).count()
