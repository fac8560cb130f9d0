"""Published versions of a dataset, between which readers switch in one step.

Below the destination, ``versions/<number>-<snapshot>-<digest>`` holds one version each and
``switches/<number>-to-<version>`` records which one readers get: the last switch counts.
All facts stand in names, and a name appears whole or not at all, so a reader gets
one whole version at any moment. Versions are never changed or removed. One publisher
may run at a time; readers need not wait for it.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.sources.storage import (
    claim,
    finish_dataset,
    is_complete,
    list_files,
    list_folders,
    move_dataset,
    path_exists,
    read_dataset,
)


def _folders(spark: SparkSession, uri: str) -> list[str]:
    """The whole versions in order of publication."""
    return [f for f in list_folders(spark, f"{uri}/versions") if is_complete(spark, f)]


def _name(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[1]


def _switches(spark: SparkSession, uri: str) -> list[str]:
    folder = f"{uri}/switches"
    return sorted(_name(f) for f, _ in list_files(spark, folder)) if path_exists(spark, folder) else []


def _switch(spark: SparkSession, uri: str, number: int) -> None:
    last = _switches(spark, uri)[-1:] or ["000000"]
    claim(spark, f"{uri}/switches/{int(last[0][:6]) + 1:06d}-to-{number:06d}", "switch")


def publish_versions(rows: DataFrame, uri: str | None, by: str = C.SNAPSHOT_COL) -> None:
    """Publish each snapshot in ``rows`` as a version of its own, in ascending order of name.

    A snapshot whose rows equal those of its latest version is left out. All new versions
    are written by one job; only then do they move to their places and readers switch.
    """
    if not uri:
        raise ValueError("a publish destination is required")
    uri, spark = uri.rstrip("/"), rows.sparkSession
    # Equal rows in any order, repeats counted, have equal digests.
    row = F.struct(*rows.columns)
    halves = [F.sum(F.xxhash64(row, F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    digests = rows.groupBy(by).agg(F.substring(F.sha2(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *halves), 256), 1, 32)
                                   .alias("digest")).orderBy(by).collect()
    folders = _folders(spark, uri)
    latest = {_name(f)[7:].rsplit("-", 1)[0]: _name(f).rsplit("-", 1)[1] for f in folders}
    fresh = [(r[by], r["digest"]) for r in digests if latest.get(quote(r[by], safe="")) != r["digest"]]
    if not fresh:
        return
    staging, place = f"{uri}/staging-{uuid.uuid4().hex[:12]}", "version_place"
    numbers = {snapshot: i for i, (snapshot, _) in enumerate(fresh, start=1)}
    number = F.create_map(*[F.lit(v) for pair in numbers.items() for v in pair])
    (rows.where(F.col(by).isin(list(numbers))).withColumn(place, number[F.col(by)])
     .write.partitionBy(place).parquet(staging))
    used = max([int(_name(f)[:6]) for f in list_folders(spark, f"{uri}/versions")], default=0)
    for snapshot, digest in fresh:
        used += 1
        folder = f"{staging}/{place}={numbers[snapshot]}"
        finish_dataset(spark, folder)
        move_dataset(spark, folder, f"{uri}/versions/{used:06d}-{quote(snapshot, safe='')}-{digest}")
        _switch(spark, uri, used)


def _current(spark: SparkSession, uri: str) -> str:
    """The folder of the version that readers get."""
    switches = _switches(spark, uri)
    if not switches:
        raise FileNotFoundError(f"nothing is published at {uri}")
    return next(f for f in _folders(spark, uri) if _name(f)[:6] == switches[-1][-6:])


def roll_back(spark: SparkSession, uri: str, version: int) -> None:
    """Let readers get ``version`` (1 is the first) from now on; no version changes."""
    uri = uri.rstrip("/")
    folders = _folders(spark, uri)
    if not 1 <= version <= len(folders):
        raise ValueError(f"there is no version {version} at {uri}")
    _switch(spark, uri, int(_name(folders[version - 1])[:6]))


def read_published(spark: SparkSession, uri: str, version: int | None = None) -> DataFrame:
    """The rows of the current version, or of a given one."""
    uri = uri.rstrip("/")
    return read_dataset(spark, _current(spark, uri) if version is None else _folders(spark, uri)[version - 1])


def published_versions(spark: SparkSession, uri: str) -> DataFrame:
    """(version, snapshot, row_count, is_current) of every version, counted from its files."""
    uri = uri.rstrip("/")
    folders = _folders(spark, uri)
    schema = "folder string, version int, snapshot string, is_current boolean"
    current = _current(spark, uri) if folders else None
    known = spark.createDataFrame([(_name(f)[:6], i, unquote(_name(f)[7:].rsplit("-", 1)[0]), f == current)
                                   for i, f in enumerate(folders, start=1)], schema)
    if not folders:
        return known.select("version", "snapshot", F.lit(0).cast("bigint").alias("row_count"), "is_current")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/versions/([0-9]{6})-[^/]*/[^/]*$", 1)
    counts = spark.read.parquet(*folders).select(folder.alias("folder")).groupBy("folder").agg(F.count(F.lit(1)).alias("row_count"))
    return known.join(counts, "folder", "left").select(
        "version", "snapshot", F.coalesce("row_count", F.lit(0)).alias("row_count"), "is_current")
