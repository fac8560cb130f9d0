"""Daily transform, star-schema modeling and publishing of the processed catalog.

Order of work in the transform: choose the newest snapshot by name, clean
it, evaluate every quality rule over all cleaned rows, and only when all
pass overwrite ``processed_<snapshot>``. A failed gate raises before any
write, so earlier output stays as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline import catalog as C
from shelfline.operators.cleaning import clean_catalog
from shelfline.operators.modeling import build_dimension, dim_product, fact_reviews, lookup_keys
from shelfline.operators.quality import CATALOG_RULES, passing_groups, quality_gate
from shelfline.sources.storage import (
    publish,
    read_dataset,
    rows_of_latest,
    write_counted,
    write_dataset,
)


@dataclass
class WrittenDataset:
    name: str
    path: str
    row_count: int
    source: str | None = None  # the export file of a raw table
    schema: StructType | None = field(default=None, compare=False, repr=False)  # of a raw table


def transform_snapshot(raw_snapshot: DataFrame, name: str, processed_zone: str,
                       cleaner: Callable[[DataFrame], DataFrame] = clean_catalog,
                       rules=CATALOG_RULES) -> WrittenDataset:
    """Clean one snapshot, gate it on every row, then write ``processed_<name>``.

    The gate is one aggregate that, after column pruning, scans only the
    columns the rules and the row filter read; the write then recomputes the
    single-stage cleaning from the immutable raw files. That costs less than
    materializing the whole cleaned snapshot to share it between the two.
    """
    cleaned = cleaner(raw_snapshot)
    report = quality_gate(cleaned, rules)
    path = f"{processed_zone.rstrip('/')}/{C.PROCESSED_PREFIX}{name}"
    write_dataset(cleaned, path)
    rows = report[0]["element_count"] if report else 0
    return WrittenDataset(f"{C.PROCESSED_PREFIX}{name}", path, rows)


def transform_latest_snapshot(raw: DataFrame, processed_zone: str,
                              cleaner: Callable[[DataFrame], DataFrame] = clean_catalog,
                              snapshot_col: str = C.SNAPSHOT_COL) -> WrittenDataset:
    """Pick the greatest snapshot by name in a landed table and run the gated transform."""
    latest, rows = rows_of_latest(raw, snapshot_col)
    if latest is None:
        raise FileNotFoundError("no snapshot to transform")
    return transform_snapshot(rows, latest, processed_zone, cleaner)


def backfill(raw: DataFrame, zone: str, rules=CATALOG_RULES) -> DataFrame:
    """Clean and gate every snapshot of a landed table, and write those that pass; one row per snapshot.

    ``zone`` is one table with a partition ``dataset=processed_<snapshot>`` per written snapshot. All snapshots
    are gated by one aggregate and written by one job that replaces only the partitions
    it writes, so a failing snapshot keeps its earlier rows. Its full rule report is logged.
    """
    passing, verdicts = passing_groups(clean_catalog(raw), C.SNAPSHOT_COL, rules)
    name = F.concat(F.lit(C.PROCESSED_PREFIX), C.SNAPSHOT_COL)
    write_dataset(passing.withColumn("dataset", name), zone, ["dataset"], dynamic=True)
    found = raw.sparkSession.createDataFrame(
        [(v[C.SNAPSHOT_COL], v["rows"], v["violations"]) for v in verdicts], "snapshot string, row_count bigint, violation_count bigint")
    rejected = F.col("violation_count") > 0
    return raw.select(C.SNAPSHOT_COL).distinct().join(found, C.SNAPSHOT_COL, "left").select(
        C.SNAPSHOT_COL, F.when(rejected, "rejected").otherwise("written").alias("status"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("violation_count", F.lit(0)).alias("violation_count"))


def read_backfilled(spark: SparkSession, zone: str, snapshot: str) -> DataFrame:
    """The processed rows that ``backfill`` wrote for one snapshot."""
    return read_dataset(spark, zone).where(F.col("dataset") == f"{C.PROCESSED_PREFIX}{snapshot}").drop("dataset")


def build_star_schema(processed: DataFrame, model_zone: str) -> list[WrittenDataset]:
    """Write dim_brand, dim_category, dim_product and fact_reviews together.

    Products get their keys by joining the dimensions as written, so the keys
    in dim_product always equal the stored dimensions. Row counts are observed
    during each write.
    """
    spark = processed.sparkSession
    zone = model_zone.rstrip("/")
    out: list[WrittenDataset] = []
    dims = {}
    for table, src, name_col, key_col in (
        (C.DIM_BRAND, "brand", "brand_name", "brand_id"),
        (C.DIM_CATEGORY, "category", "category_name", "category_id"),
    ):
        path = f"{zone}/{table}"
        n = write_counted(build_dimension(processed, src, name_col, key_col), path)
        dims[src] = (read_dataset(spark, path), name_col, key_col)
        out.append(WrittenDataset(table, path, n))
    keyed = processed
    for src, (stored, name_col, key_col) in dims.items():
        keyed = lookup_keys(keyed, stored, src, name_col, key_col)
    for table, frame in ((C.DIM_PRODUCT, dim_product(keyed)),
                         (C.FACT_REVIEWS, fact_reviews(processed))):
        path = f"{zone}/{table}"
        out.append(WrittenDataset(table, path, write_counted(frame, path)))
    return out


def written_report(spark: SparkSession, written: list[WrittenDataset],
                   name_col: str = "dataset") -> DataFrame:
    """Small DataFrame of (name, row_count) for datasets a job wrote."""
    return spark.createDataFrame([(w.name, w.row_count) for w in written],
                                 f"{name_col} string, row_count bigint")


def publish_dataset(spark: SparkSession, source_path: str, uri: str | None, dataset: str,
                    required: bool = True) -> WrittenDataset | None:
    """Publish a complete dataset to ``<uri>/<dataset>`` and count what is readable there."""
    df = read_dataset(spark, source_path)
    if not publish(df, uri, dataset, required, source=source_path):
        return None
    target = f"{uri.rstrip('/')}/{dataset}"
    return WrittenDataset(dataset, target, read_dataset(spark, target).count())
