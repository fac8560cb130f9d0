"""A persistent current-products table, merged snapshot by snapshot or batch by batch.

The table lives in two slots, ``slot_a`` and ``slot_b``. A merge reads the
slot named by the newest log entry, merges the incoming rows, overwrites the
other slot, and only then appends a log entry naming that slot and what was
merged. A stop at any point leaves the previous slot and log intact; the
rerun repeats the merge. Since a merge keeps, per id, the newest snapshot's
row by a fixed tie rule, merging is idempotent and order-free, so repeating
a snapshot or a micro-batch cannot change the result. Each merge is one
Spark job that never reads the path it writes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.operators.cleaning import clean_catalog
from shelfline.operators.history import merge_current, representatives
from shelfline.session import run_dir
from shelfline.sources.storage import _jvm_fs, is_complete, path_exists

_ENTRY = re.compile(r"^(\d{10})-(a|b)-(.*)$")


def _log_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_log"


def _log(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(sequence, slot, label) of every completed merge, oldest first."""
    d = _log_dir(root)
    if not path_exists(spark, d):
        return []
    fs, p = _jvm_fs(spark, d)
    out = []
    for status in fs.listStatus(p):
        m = _ENTRY.match(status.getPath().getName())
        if m:
            out.append((int(m.group(1)), m.group(2), m.group(3)))
    return sorted(out)


def merged_labels(spark: SparkSession, root: str) -> set[str]:
    """Labels (snapshot names or batch ids) already merged into the table."""
    return {label for _, _, label in _log(spark, root)}


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current table as of the newest completed merge."""
    log = _log(spark, root)
    if not log:
        raise FileNotFoundError(f"no current table under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/slot_{log[-1][1]}")


def merge_into_current(processed: DataFrame, root: str, label: str, reduced: bool = False) -> None:
    """Upsert processed rows into the current table under ``root`` (created on first use).

    ``reduced`` says the rows already hold one representative per (id, snapshot).
    """
    spark = processed.sparkSession
    log = _log(spark, root)
    incoming = processed.where(F.col("id").isNotNull())
    if log:
        slot = log[-1][1]
        current = spark.read.parquet(f"{root.rstrip('/')}/slot_{slot}").select(*incoming.columns)
        target, seq = ("b" if slot == "a" else "a"), log[-1][0] + 1
    else:
        current, target, seq = incoming.limit(0), "a", 1
    out = f"{root.rstrip('/')}/slot_{target}"
    merge_current(current, incoming, reduced=reduced).write.mode("overwrite").parquet(out)
    if not is_complete(spark, out):
        raise RuntimeError(f"merge into {out} did not complete")
    fs, p = _jvm_fs(spark, f"{_log_dir(root)}/{seq:010d}-{target}-{label}")
    fs.create(p, True).close()


def upsert_snapshots(raw: DataFrame, root: str, order: list[str] | None = None) -> DataFrame:
    """Merge each snapshot of a landed raw table into the current table, one at a time.

    The representatives of all snapshots are computed once (one job, stored
    partitioned by snapshot); each merge then reads only its snapshot's
    partition. The log records every merged snapshot with a digest of its
    rows, so a restart resumes with the next unmerged one, and a snapshot
    that has got late rows since is merged again. ``order`` fixes the merge
    order (default: name order); any order gives the same table.
    """
    spark = raw.sparkSession
    staged = run_dir(spark, "snapshots-to-merge")
    processed = clean_catalog(raw)
    representatives(processed).write.partitionBy(C.SNAPSHOT_COL).parquet(staged)
    # Read with the known schema so snapshot names stay text whatever they look like.
    stored = spark.read.schema(processed.schema).parquet(staged)
    content = F.hex(F.bit_xor(F.xxhash64(*[c for c in processed.columns if c != C.SNAPSHOT_COL])))
    found = stored.groupBy(C.SNAPSHOT_COL).agg(F.concat_ws("-", F.count(F.lit(1)), content).alias("digest"))
    labels = {r[0]: f"{r[0]}-{r['digest']}" for r in found.collect()}  # one row per export day
    done = merged_labels(spark, root)
    for name in order if order is not None else sorted(labels):
        if name not in labels or labels[name] in done:
            continue
        part = stored.where(F.col(C.SNAPSHOT_COL) == F.lit(name))
        merge_into_current(part.select(*processed.columns), root, labels[name], reduced=True)
    return read_current(spark, root)
