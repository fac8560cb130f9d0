"""Token ids of a corpus as compact binary files.

Ids are replaced by their rank in the corpus (most frequent first), and ranks
are stored in one to four bytes each. The byte counts, two bits a value, stand in
a stream of control bytes apart from the data bytes, so a reader looks up the
lengths of four values at a time and gathers all values without a branch.

A token folder holds ``ranks`` (the id of each rank) and ``documents``: rows in
ascending key order over files in name order, each with its file's number, the ids
before it in the file, its token count, control bytes and data bytes.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.bpe import tokenizer_spec
from shelfline.llm.frames import kept, map_batches, map_stream, staged, text_values
from shelfline.llm.words import WordSplitter, WordTable

#: Data bytes of the four values behind each control byte.
LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column that cuts ``data`` (bytes) into values of the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def joined_bytes(column: pa.Array) -> np.ndarray:
    """All bytes of a binary column, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def pack(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes, data bytes and both sizes per document, for documents of ``counts`` values."""
    raw = np.ascontiguousarray(ranks, "<u4")
    code = ((raw > 0xFF).astype(np.uint8) + (raw > 0xFFFF) + (raw > 0xFFFFFF)).astype(np.uint8)
    groups = -(-counts // 4)
    first, slot = np.cumsum(counts) - counts, np.cumsum(groups) * 4 - groups * 4
    codes = np.zeros(int(groups.sum()) * 4, np.uint8)
    codes[np.arange(len(raw)) + np.repeat(slot - first, counts)] = code
    quads = codes.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = raw.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= code[:, None]]
    ends = np.r_[0, np.cumsum(code.astype(np.int64) + 1)]
    return control, data, groups, ends[first + counts] - ends[first]


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values that ``pack`` was given."""
    groups = -(-counts // 4)
    first, slot = np.cumsum(counts) - counts, np.cumsum(groups) * 4 - groups * 4
    sizes = LENGTHS[control].reshape(-1)[np.arange(int(counts.sum())) + np.repeat(slot - first, counts)]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.r_[data, np.zeros(3, np.uint8)]
    values = padded[starts].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=1))):
        values |= np.where(sizes > k, padded[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return values


def _word_table(spec: str) -> WordTable:
    """One tokenizer and the words it has encoded per Python worker, kept between tasks."""
    return kept(("tokenizer", spec), lambda: _new_word_table(spec))


def _new_word_table(spec: str) -> WordTable:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return WordTable(WordSplitter(special), lambda words: [
        array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def token_ids(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
              end_id: int = 0) -> DataFrame:
    """(``key``, ids): each text's token ids and ``end_id`` as little-endian 32-bit integers."""
    spec = tokenizer_spec(docs, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def each(batch: pa.RecordBatch) -> dict:
        table = _word_table(spec.value)
        return {"key": batch.column(0),
                "ids": [ids + end for ids in table.look_up_all(text_values(batch.column(1)))]}

    kind = docs.select(key).schema[0].dataType.simpleString()
    return map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), each,
                       f"key {kind}, ids binary").withColumnRenamed("key", key)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> None:
    """Tokenize every row of ``docs`` and write a new token folder.

    Null and empty texts hold ``end_id`` alone. Rows stand in ascending key order,
    null keys first and rows of one key in any order. Other columns are not read.
    ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    encoded = staged(token_ids(docs, tokenizer_file, key, text, end_id), "token-ids", "zstd")

    def count(batches) -> list:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(joined_bytes(batch.column(0)).view("<u4"))
            short, long = sorted((totals, found), key=len)
            totals = long.copy()
            totals[:len(short)] += short
        seen = np.flatnonzero(totals)
        yield {"id": seen, "n": totals[seen]}

    ids = map_stream(encoded.select("ids"), count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per different id, so at most the size of the vocabulary.
    by_rank = [r.id for r in ids.orderBy(F.desc("n"), "id").select("id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank bigint, id bigint") \
        .coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def each(batch: pa.RecordBatch) -> dict:
        counts = np.array([len(v) // 4 for v in batch.column(1).to_pylist()], np.int64)
        values = ranks.value[joined_bytes(batch.column(1)).view("<u4")]
        control, data, n_control, n_data = pack(values, counts)
        return {"key": batch.column(0), "n_tokens": counts, "control": binary_array(control, n_control),
                "data": binary_array(data, n_data)}

    kind = docs.select(key).schema[0].dataType.simpleString()
    def place(batches) -> list:
        total = 0
        for batch in batches:
            ends = total + np.cumsum(batch.column(1).to_numpy())
            total = int(ends[-1]) if len(ends) else total
            columns = dict(zip(batch.schema.names, batch.columns))
            yield columns | {"first": ends - batch.column(1).to_numpy()}

    schema = f"key {kind}, n_tokens bigint, control binary, data binary"
    packed = map_batches(encoded.select(F.col(key).alias("key"), "ids"), each, schema)
    ordered = packed.repartitionByRange("key").sortWithinPartitions("key")
    (map_stream(ordered, place, f"{schema}, first bigint")
     .withColumn("part", F.spark_partition_id()).withColumnRenamed("key", key)
     .write.option("compression", "none").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Decode a token folder: (``key``, start, n_tokens, ids) for each document.

    ``start`` counts the ids of all documents before it, ``ids`` holds its own as
    little-endian unsigned 32-bit integers.
    """
    table = np.array([r.id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")
    ids_of = spark.sparkContext.broadcast(table)
    files = spark.read.parquet(f"{folder}/documents")
    kind = files.select(key).schema[0].dataType.simpleString()

    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row per file

    def each(batch: pa.RecordBatch) -> dict:
        counts = batch.column(2).to_numpy()
        ranks = unpack(joined_bytes(batch.column(3)), joined_bytes(batch.column(4)), counts)
        ids = binary_array(ids_of.value[ranks].view(np.uint8), counts * 4)
        return {"key": batch.column(0), "start": batch.column(1), "n_tokens": counts, "ids": ids}

    placed = files.join(F.broadcast(parts), "part").select(
        F.col(key).alias("key"), (F.col("before") + F.col("first")).alias("start"), "n_tokens", "control", "data")
    return map_batches(placed, each, f"key {kind}, start bigint, n_tokens bigint, ids binary") \
        .withColumnRenamed("key", key)
