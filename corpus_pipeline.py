"""From raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, documents, folder) and returns a DataFrame; all but the
last keep the columns of the documents table. ``run`` writes every stage's result
under the shared checkpoint folder and starts the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.bpe import encode_texts
from shelfline.llm.decontaminate import benchmark_hits
from shelfline.llm.frames import free_name, staged
from shelfline.llm.jobs import TOXIC_FROM, tokenizer_file, toxicity_model
from shelfline.llm.lines import remove_boilerplate
from shelfline.llm.simhash import near_duplicate_groups
from shelfline.llm.toxicity import score_toxicity
from shelfline.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays under the limit; null and empty texts have a score too."""
    score = free_name(docs, "toxicity_score")
    scored = score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")), score=score)
    return scored.where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share; null and empty texts stay as they are."""
    return remove_boilerplate(docs, sites=10)


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """The documents with a number of their own, whatever their ids, and its column; written once, so that it stays."""
    row = free_name(docs, "row_id")
    return staged(docs.withColumn(row, F.monotonically_increasing_id()), job), row


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the smallest id's first row, or a row without an id if none has one."""
    rows, row = numbered(docs, "near-duplicate-rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicate_groups(rows.select(place.alias("place"), "text"), "place", shingle=3, radius=2)
    extra = groups.where(F.col("place.row") != F.col("component_id.row")).select(F.col("place.row").alias(row))
    return rows.join(extra, row, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that hold no ten-word passage of a benchmark item."""
    rows, row = numbered(docs, "benchmark-rows")
    hits = benchmark_hits(rows, read_table(spark, folder, "benchmark"), row)
    return rows.join(hits.where("n_hit > 0").select(row), row, "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded_sha256): every remaining document's token ids and the digest of the text they decode to."""
    decoded = encode_texts(docs, tokenizer_file(), decoded=True)
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, applied to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
