"""Parquet zones: read the latest entry, write datasets whole, publish to any URI.

A zone is a folder of datasets (``raw_<name>``, ``processed_<name>`` ...).
Every write replaces its dataset; Spark's committer writes the ``_SUCCESS``
marker only after all data files are in place, and readers here refuse a
dataset without it, so an interrupted write is never read as complete.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the dataset at ``path`` carries the completion marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def finish_dataset(spark: SparkSession, path: str) -> None:
    """Put the completion marker into a folder whose files are all written."""
    fs, p = _jvm_fs(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(p, True).close()


def move_dataset(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to a place where nothing is, in one step on file systems that can."""
    fs, p = _jvm_fs(spark, path)
    goal = _jvm_fs(spark, target)[1]
    fs.mkdirs(goal.getParent())
    if fs.exists(goal) or not fs.rename(p, goal):
        raise FileExistsError(f"could not move {path} to {target}")


def claim(spark: SparkSession, path: str, owner: str) -> str:
    """Who owns the small file ``path``: the first caller that asked, now or in any earlier run."""
    fs, p = _jvm_fs(spark, path)
    fs.mkdirs(p.getParent())
    try:
        out = fs.create(p, False)  # fails where the file exists
        out.write(owner.encode())
        out.close()
        return owner
    except Py4JJavaError:
        for _ in range(50):  # another run may be writing its name just now
            if fs.getFileStatus(p).getLen():
                found = fs.open(p)
                try:
                    return bytes(found.readAllBytes()).decode()
                finally:
                    found.close()
            time.sleep(0.1)
        raise


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, length) of a file, or of the files directly in a folder; names only, no contents."""
    fs, p = _jvm_fs(spark, path)
    return [(f.getPath().toString(), f.getLen()) for f in fs.listStatus(p) if f.isFile()]


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in a folder, sorted by name; none where it does not exist."""
    fs, p = _jvm_fs(spark, path)
    return sorted(f.getPath().toString() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet file or dataset with its stored schema."""
    return spark.read.parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by ``write_dataset``; refuse one whose write did not finish."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete dataset at {path}")
    return spark.read.parquet(path)


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> str:
    """Replace the dataset at ``path``; ``dynamic`` replaces only the partitions written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    if dynamic:  # Spark marks only tables that it writes whole
        finish_dataset(df.sparkSession, path)
    return path


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the dataset at ``path`` and return its row count, observed during the write.

    The count is an observed metric of the write itself, so no second job
    reads the written files.
    """
    from pyspark.sql import Observation

    obs = Observation("rows_written")
    write_dataset(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet dataset at ``path`` with ``df``; returns the path."""
    return write_dataset(df, path)


def zone_entries(spark: SparkSession, zone: str, prefix: str = "") -> list[str]:
    """Names of the data-bearing entries of a zone (those holding a Parquet file).

    The listing is a Spark job over file paths only (no content is read), so
    large zones are listed in parallel.
    """
    base = zone.rstrip("/")
    if not path_exists(spark, base):
        return []
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet")
               .load(base).select("path"))
    entry = F.regexp_extract(
        F.col("path"), r"^.*?" + _escape(_strip_scheme(base)) + r"/([^/]+)", 1)
    names = (listing.select(entry.alias("entry")).where(F.col("entry") != "")
             .distinct().collect())
    return sorted(r["entry"] for r in names if r["entry"].startswith(prefix))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if ":" in path.split("/", 1)[0] else path.lstrip("/")


def _escape(text: str) -> str:
    import re
    return re.escape(text)


def latest_entry(spark: SparkSession, zone: str, prefix: str = "") -> str:
    """Greatest entry name by plain string order (``raw_v9`` beats ``raw_v10``)."""
    entries = zone_entries(spark, zone, prefix)
    if not entries:
        raise FileNotFoundError(f"no data in zone {zone}")
    return entries[-1]


def read_latest(spark: SparkSession, zone: str, prefix: str = "") -> DataFrame:
    """Read only the zone entry whose name is greatest."""
    return spark.read.parquet(f"{zone.rstrip('/')}/{latest_entry(spark, zone, prefix)}")


def latest_value(df: DataFrame, col: str) -> str | None:
    """Greatest value of ``col`` by code-point order (one scalar reaches the driver)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def rows_of_latest(df: DataFrame, col: str = "snapshot") -> tuple[str | None, DataFrame]:
    """The greatest snapshot name and that snapshot's rows, repeats kept.

    Filtering on a literal lets the predicate reach the Parquet scan.
    """
    latest = latest_value(df, col)
    return latest, df.where(F.col(col) == F.lit(latest))


def _place(spark: SparkSession, path: str) -> str:
    """One spelling for one place: with scheme, without ``..``, and with links followed on a local file system."""
    fs, jpath = _jvm_fs(spark, path)
    full = fs.makeQualified(jpath).toUri()
    name = full.getPath()
    if full.getScheme() == "file":
        name = os.path.realpath(name)
    return f"{full.getScheme()}://{full.getAuthority() or ''}{name}".rstrip("/") + "/"


def _source_folders(df: DataFrame) -> set[str]:
    """The folders of the files that ``df`` reads, above any partition folders."""
    uri = df.sparkSession.sparkContext._jvm.java.net.URI
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = set()
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:  # these are URIs: a blank reads %20
        while "=" in folder.rsplit("/", 1)[-1]:
            folder = folder.rsplit("/", 1)[0]
        folders.add(path(uri(folder)).toString())
    return folders


def _uri_path(spark: SparkSession, path: str) -> str:
    """The path as Spark names it in the URIs of files, without scheme and host."""
    fs, jpath = _jvm_fs(spark, path)
    return fs.makeQualified(jpath).toUri().getRawPath().rstrip("/")


def _with_folder(spark: SparkSession, schema: StructType, paths: list[str], name: str) -> DataFrame:
    """The rows of several datasets of one schema, with the folder of each as ``_uri_path`` has it."""
    rows = spark.read.schema(schema).parquet(*paths)
    file = rows.metadataColumn("_metadata")["file_path"]
    return rows.withColumn(name, F.regexp_extract(file, r"^[^:/]+:(?://[^/]*)?(/.*)/[^/]*$", 1))


def publish_alike(spark: SparkSession, schema: StructType, sources: dict[str, str], uri: str) -> dict[str, int]:
    """Copy complete datasets of one schema (path by name) to ``uri``, where none of the names exists yet.

    One job writes all copies, one folder each, which then move to their places; another counts what is
    readable there. Returns the rows by name. A dataset without rows has no copy and isn't returned.
    """
    uri = uri.rstrip("/")
    staging = f"{uri}/_publishing-{uuid.uuid4().hex[:12]}"
    place = _place(spark, staging)
    for path in sources.values():
        if place.startswith(_place(spark, path)):
            raise ValueError(f"destination {uri} overlaps source {path}")
        if not is_complete(spark, path):
            raise FileNotFoundError(f"no complete dataset at {path}")
    folder = "folder"
    while any(c.lower().startswith(folder) for c in schema.names):
        folder += "_"
    number = f"{folder}number"
    names = list(sources)
    numbers = spark.createDataFrame([(_uri_path(spark, sources[n]), i) for i, n in enumerate(names)],
                                    f"{folder} string, {number} int")
    try:
        _with_folder(spark, schema, list(sources.values()), folder).join(F.broadcast(numbers), folder).drop(folder) \
            .write.partitionBy(number).parquet(staging)
        written = {names[int(f.rsplit("=", 1)[1])]: f for f in list_folders(spark, staging)}

        def place(name: str) -> None:
            finish_dataset(spark, written[name])
            move_dataset(spark, written[name], f"{uri}/{name}")

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(place, written))
    finally:
        fs, own = _jvm_fs(spark, staging)
        fs.delete(own, True)
    if not written:
        return {}
    copies = {_uri_path(spark, f"{uri}/{name}"): name for name in written}
    found = _with_folder(spark, schema, [f"{uri}/{name}" for name in written], folder).groupBy(folder).count().collect()
    return {copies[r[0]]: r[1] for r in found}


def publish(df: DataFrame, uri: str | None, dataset: str, required: bool = True, source: str | None = None) -> bool:
    """Write ``df`` whole to ``<uri>/<dataset>``, replacing any earlier copy.

    Returns False (writing nothing) when no destination is given and
    publishing is optional; raises ValueError when it is required, or when
    the destination lies in, on or above a dataset that ``df`` reads. ``source`` names the folder of
    that dataset and saves listing its files. Any file system Spark can reach works (``file://``, ``hdfs://``, ``s3a://``, ``abfss://`` with
    its connector on the class path).
    """
    if not uri:
        if required:
            raise ValueError("a publish destination is required")
        return False
    target = f"{uri.rstrip('/')}/{dataset}"
    spark = df.sparkSession
    place = _place(spark, target)
    for read in {source} if source else _source_folders(df):
        if place.startswith(_place(spark, read)) or _place(spark, read).startswith(place):
            raise ValueError(f"destination {target} overlaps source {read}")
    write_dataset(df, target)
    return True
