"""Streaming versions of landing, cleaning, counting, quality and upserts.

Sources are folders of Parquet files that arrive over time (rows of the raw
catalog, or rows of an export file listing). Every query keeps its progress
in a checkpoint folder and writes either through the exactly-once file sink
or through ``foreachBatch`` into outputs keyed by the batch id, replaced on
replay; so a query stopped at any point and started again neither loses nor
repeats output. ``run_available`` processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline import catalog as C
from shelfline.functions import export_date
from shelfline.operators import quality
from shelfline.operators.cleaning import clean_catalog
from shelfline.plans.current import merge_into_current
from shelfline.plans.refresh import extract_exports
from shelfline.sources.storage import path_exists


def read_arrivals(spark: SparkSession, source: str, schema: StructType | str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` in arrival (modification time) order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's slice of a batch-keyed output (idempotent on replay)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """From a batch-keyed output, the row of the highest batch id per key."""
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    g = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


# ---------------------------------------------------------------- cleaning and dedupe


def clean_stream(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                 files_per_batch: int | None = 1) -> StreamingQuery:
    """Append the processed form of every arriving raw row to ``sink`` (exactly once)."""
    rows = clean_catalog(read_arrivals(spark, source, schema, files_per_batch))
    return (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(sink))


def dedupe_stream(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                  files_per_batch: int | None = 1) -> StreamingQuery:
    """Append each distinct raw row once; exact repeats (all columns equal) are dropped.

    Repeats share their landing time, so each batch is compared with the stored
    rows of its own landing dates only, however far behind they arrive. Read the
    result with ``read_deduplicated``.
    """
    rows = read_arrivals(spark, source, schema, files_per_batch)
    day = F.to_date(C.LANDED_AT_COL).alias("landed_date")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct()
        if path_exists(spark, sink):
            days = batch.select(day).distinct()
            stored = spark.read.schema(f"{_columns(batch)}, landed_date date, batch_id bigint").parquet(sink) \
                .where(F.col("batch_id") != batch_id)  # a replayed batch replaces its own rows
            same_days = stored.join(days, stored["landed_date"].eqNullSafe(days["landed_date"]), "left_semi")
            fresh = batch.subtract(same_days.select(*batch.columns))
        (fresh.select("*", day, F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landed_date", "batch_id").parquet(sink))

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _columns(frame: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)


def read_deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct rows stored by ``dedupe_stream``."""
    return spark.read.parquet(sink).drop("landed_date", "batch_id")


# ---------------------------------------------------------------- per-day counts with lateness


def with_lateness(rows: DataFrame, allowed_hours: int = 72) -> DataFrame:
    """Add snapshot_date and too_late (landed more than ``allowed_hours`` after the export date)."""
    day = export_date(C.SNAPSHOT_COL)
    start_us = F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)
    late = (F.unix_micros(C.LANDED_AT_COL) - start_us) > F.lit(allowed_hours * 3_600_000_000)
    return rows.withColumns({"snapshot_date": day, "too_late": late})


def snapshot_counts_stream(spark: SparkSession, source: str, schema, counts: str,
                           late_rows: str, checkpoint: str, allowed_hours: int = 72,
                           files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Per export day, counts of rows landed within ``allowed_hours`` and of those landed later.

    A running grouped count without a watermark: every row is counted, in whatever
    order rows arrive, and the state is two numbers per day. The too-late rows go
    to their own sink.
    """
    rows = with_lateness(read_arrivals(spark, source, schema, files_per_batch), allowed_hours)
    counted = rows.groupBy("snapshot_date").agg(
        F.count_if(~F.col("too_late")).alias("on_time_count"), F.count_if("too_late").alias("too_late_count"),
        F.max(C.LANDED_AT_COL).alias("last_landed"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts, batch_id)
        emit_final(spark, counts, batch_id, allowed_hours)

    q1 = (counted.writeStream.outputMode("update").foreachBatch(sink)
          .option("checkpointLocation", f"{checkpoint}/counts")
          .trigger(availableNow=True).start())
    late = read_arrivals(spark, source, schema, files_per_batch)
    late = with_lateness(late, allowed_hours).where("too_late").drop("too_late", "snapshot_date")
    q2 = (late.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/late")
          .trigger(availableNow=True).start(late_rows))
    return [q1, q2]


FINAL_SCHEMA = "snapshot_date date, on_time_count bigint, too_late_count bigint, batch_id bigint"


def emit_final(spark: SparkSession, counts: str, batch_id: int, allowed_hours: int) -> None:
    """Write the days that became final: a row landed after their last allowed hour has been seen.

    Rows that the stream gets later still count; a day that they change is emitted again.
    """
    log = spark.read.parquet(counts).where(F.col("batch_id") <= batch_id)
    last = log.agg(F.max(F.unix_micros("last_landed"))).first()[0]
    deadline = F.unix_date("snapshot_date").cast("bigint") * 86_400_000_000 + allowed_hours * 3_600_000_000
    final = (latest_per_key(log, ["snapshot_date"]).where(deadline < F.lit(last))
             .select("snapshot_date", "on_time_count", "too_late_count"))
    if path_exists(spark, f"{counts}_final"):
        emitted = spark.read.schema(FINAL_SCHEMA).parquet(f"{counts}_final").where(F.col("batch_id") < batch_id)
        final = final.subtract(latest_per_key(emitted, ["snapshot_date"]).select(*final.columns))
    write_batch(final, f"{counts}_final", batch_id)


def read_final_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The counts of the days that are final so far."""
    emitted = spark.read.schema(FINAL_SCHEMA).parquet(f"{counts}_final")
    return latest_per_key(emitted, ["snapshot_date"])


def read_snapshot_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Latest counts per export day from the counts output."""
    latest = latest_per_key(spark.read.parquet(counts), ["snapshot_date"])
    return latest.select("snapshot_date", "on_time_count", "too_late_count")


# ---------------------------------------------------------------- quality per snapshot


def quality_stream(spark: SparkSession, source: str, schema, results: str, checkpoint: str,
                   files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep the six rule counts per snapshot current as rows land, late rows included.

    A streaming aggregation per snapshot (state: one row of counts per
    snapshot) in update mode; each batch's changed snapshots are written to
    a batch-keyed output.
    """
    rows = clean_catalog(read_arrivals(spark, source, schema, files_per_batch))
    report = quality.rule_report(rows, by=[C.SNAPSHOT_COL])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, results, batch_id)

    return (report.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_quality(spark: SparkSession, results: str) -> DataFrame:
    """Latest rule counts per (snapshot, rule) from the quality output."""
    latest = latest_per_key(spark.read.parquet(results), [C.SNAPSHOT_COL, "rule"])
    return latest.select(C.SNAPSHOT_COL, *quality.REPORT_COLUMNS)


# ---------------------------------------------------------------- upserts and landing


def upsert_stream(spark: SparkSession, source: str, schema, current: str, checkpoint: str,
                  files_per_batch: int | None = 1) -> StreamingQuery:
    """Merge every micro-batch of cleaned rows into the persistent current-products table.

    ``current`` is the table's root folder (see ``shelfline.plans.current``).
    """
    rows = clean_catalog(read_arrivals(spark, source, schema, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, current, f"batch_{batch_id}")

    return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def land_exports_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Land export files as they arrive (rows of a file listing), each exactly once.

    Each micro-batch runs the extract step on its files, landing
    ``raw_<table_name>`` tables and writing the batch's report rows under its
    batch id; a replayed batch rewrites the same outputs.
    """
    listing = read_arrivals(spark, source, LISTING_SCHEMA, files_per_batch)
    root = root.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times by the extract step; keep it for the batch only.
        batch.persist()
        try:
            if batch.where(F.col("path").endswith(".csv")).limit(1).count() == 0:
                return
            extracted = extract_exports(batch, f"{root}/raw",
                                        f"{root}/_staging/batch_{batch_id}/records")
            write_batch(extracted.report, f"{root}/_reports", batch_id)
        finally:
            batch.unpersist()

    return (listing.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_land_report(spark: SparkSession, root: str) -> DataFrame:
    """One report row per landed or failed file from the landing output."""
    latest = latest_per_key(spark.read.parquet(f"{root.rstrip('/')}/_reports"), ["path"])
    return latest.select("path", "table_name", "status", "encoding", "row_count", "column_count")
