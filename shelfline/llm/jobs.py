"""The corpus operators applied to the tables of a data folder.

Each job takes (spark, folder), reads ``<folder>/documents.parquet`` and the
tables it needs, and returns one row per document with a digest of what the
operator found or wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.bpe import encode_texts
from shelfline.llm.chats import render_conversations
from shelfline.llm.ctw import text_scores
from shelfline.llm.decontaminate import benchmark_hits
from shelfline.llm.lines import remove_boilerplate
from shelfline.llm.neighbours import build_index, nearest_neighbours
from shelfline.llm.pii import KINDS, personal_spans
from shelfline.llm.quality import quality_verdicts
from shelfline.llm.simhash import near_duplicate_groups
from shelfline.llm.tokenfiles import read_token_files, write_token_files
from shelfline.llm.toxicity import Network, score_toxicity, train_toxicity
from shelfline.session import run_dir
from shelfline.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.3  # documents with this score or more count as toxic


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def in_fold(key: str, folds: int, fold: int) -> F.Column:
    """Whether a row falls into one fold by the checksum of its key as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint (hex) and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as binary files and return what a reader finds in them."""
    out = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file())
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of each document."""
    return encode_texts(read_table(spark, folder, "documents"), tokenizer_file(), decoded=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document, disguised identifiers included."""
    found = personal_spans(read_table(spark, folder, "documents"))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    order = F.array(*map(F.lit, KINDS))
    placed = F.array_sort(F.transform(F.concat("plain", "hidden"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("nth"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
                        listed(placed).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return render_conversations(read_table(spark, folder, "conversations"))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stand on ten or more sites."""
    return remove_boilerplate(read_table(spark, folder, "documents"), sites=10)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under models learnt from four fifths of them."""
    return text_scores(read_table(spark, folder, "documents"), in_fold("doc_id", 5, 1))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Network:
    """A network trained on the labels of three quarters of the document ids."""
    return train_toxicity(docs, labels.where(~in_fold("doc_id", 4, 2)).select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; the ids that training left out are marked."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    vectors = read_table(spark, folder, "embeddings")
    found = nearest_neighbours(build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
