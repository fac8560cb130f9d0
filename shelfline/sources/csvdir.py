"""CSV files in a directory: list, read with encoding fallback, report and land.

The directory is listed by name and size only (non-recursive, ``*.csv``). Small files are read whole with
Spark's ``binaryFile`` source; a large one is read as lines by many tasks. Either way the
records are those of the same strict reader as for export files, so a folder and a
file listing give identical tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline import catalog as C
from shelfline.session import run_dir
from shelfline.sources import exports as X
from shelfline.sources.csvparts import PART_BYTES, parse_parts, split_stored
from shelfline.sources.storage import list_files

log = logging.getLogger(__name__)


def list_csv(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, length) of every '*.csv' file directly in ``folder``, empty ones included; raise when there is none.

    Names starting with '_' or '.' are skipped, as Spark's readers do.
    """
    found = [(path, length) for path, length in list_files(spark, folder)
             if path.endswith(".csv") and path.rsplit("/", 1)[-1][0] not in "_."]
    if not found:
        raise FileNotFoundError(f"No CSV file found in: {folder}")
    return found


def _records(spark: SparkSession, place: str, files: list[tuple[str, int]], part_bytes: int) -> DataFrame:
    small = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(place)
             .where((F.col("length") > 0) & (F.col("length") <= part_bytes)).select("path", "length", "content"))
    empty = spark.createDataFrame([(path, 0, b"") for path, length in files if not length], small.schema)
    records = X.parse_records(small.unionByName(empty), part_bytes)
    large = [path for path, length in files if length > part_bytes]
    if not large:
        return records
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = spark.createDataFrame([(jvm_path(path).toUri().getRawPath(), path) for path in large], "raw string, plain string")
    parts = split_stored(spark, place, "*.csv", part_bytes, part_bytes)
    # a reader gives URIs: the same file with a blank as %20
    named = parts.join(F.broadcast(names), F.regexp_replace("path", r"^\w+:(//[^/]*)?(?=/)", "") == F.col("raw"))
    return records.unionByName(parse_parts(named.select(F.col("plain").alias("path"), "block", "nth", "data")))


def folder_records(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The records of every '*.csv' file directly in ``folder``; a file of more than ``part_bytes`` is split over tasks."""
    return _records(spark, folder, list_csv(spark, folder), part_bytes)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             part_bytes: int = PART_BYTES) -> DataFrame:
    """One headed CSV file as a table, typed by inference unless ``schema`` is given.

    The columns of a schema are filled by place; a value that does not fit its type is null. The
    encoding is UTF-8 when every byte sequence is valid, else ISO-8859-1.
    Raises ValueError when the file cannot be loaded (empty, bad quoting, or a
    record longer than the header). The records are staged in the session's shared folder.
    """
    records = X.stage_records(_records(spark, path, list_files(spark, path), part_bytes), run_dir(spark, "read-csv"))
    report = X.load_report(records).first()
    if report is None or report["status"] != "loaded":
        raise ValueError(f"cannot load CSV file {path}")
    if schema is None:
        columns = X.stored_columns(records).orderBy("position").collect()
        names, types = [c["column_name"] for c in columns], [c["stored_type"] for c in columns]
    else:
        wanted = spark.createDataFrame([], schema).schema.fields
        names, types = [f.name for f in wanted], [f.dataType.simpleString() for f in wanted]
    return X.typed_table(records, report["path"], names, types)


def read_csv_any_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as UTF-8 when every byte sequence is valid, else as ISO-8859-1.

    The encoding decision is made per file inside ``read_csv``; this name
    states that no encoding needs to be given.
    """
    return read_csv(spark, path)


def ingest_report(records: DataFrame) -> DataFrame:
    """Per file: table name, status, encoding, rows and columns."""
    return X.load_report(records)


def ingest_csv_dir(spark: SparkSession, folder: str, staging: str) -> dict[str, DataFrame]:
    """Every loadable '*.csv' file of ``folder`` as its own typed table, keyed by file stem.

    Records are parsed once and staged at ``staging``; files that fail are
    logged and skipped, the others still load.
    """
    records = X.stage_records(folder_records(spark, folder), staging)
    report = X.load_report(records).collect()
    tables: dict[str, DataFrame] = {}
    loaded = X.loaded_records(records, X.load_report(records))
    inferred = (X.stored_columns(loaded).groupBy("path")
                .agg(F.sort_array(F.collect_list(F.struct("position", "column_name",
                                                          "stored_type"))).alias("cols"))
                .collect())
    by_path = {r["path"]: r["cols"] for r in inferred}
    for r in report:
        if r["status"] != "loaded":
            log.error("Error reading %s: file skipped", r["path"])
            continue
        cols = by_path[r["path"]]
        tables[r["table_name"]] = X.typed_table(records, r["path"],
                                                [c["column_name"] for c in cols],
                                                [c["stored_type"] for c in cols])
    return tables


def land_raw(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Save each table as ``raw_<name>`` under ``out``; returns name -> path."""
    paths = {}
    for name, df in tables.items():
        target = f"{out.rstrip('/')}/{C.RAW_PREFIX}{name}"
        df.write.mode("overwrite").parquet(target)
        paths[name] = target
    return paths
