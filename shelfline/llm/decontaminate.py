"""Benchmark decontamination with Wu-Manber multi-pattern search over words.

Benchmark items are cut into windows of ``window`` consecutive words (a shorter
item is one window). Documents are searched for all windows at once: the last
two words under the search position look up how far the position may move
without missing a window (up to ``window`` - 1 words), and only where the shift
is zero are the windows that end in those two words compared in full. Windows
of each length have tables of their own, so that a one-word item does not slow
down the search for long ones.

The windows are dealt into blocks of bounded size and the documents are scanned
once per block, so the search tables on an executor do not grow with the
benchmark.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, staged, utf8_values

#: Lower-cases A-Z and turns every ASCII character other than letters and digits into a space.
FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
BLOCK_ROWS = 200_000


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(FOLD).split()


class WindowSearch:
    """Finds all given word windows (each with its items) in a list of words."""

    def __init__(self, windows: list[tuple[bytes, str | None]]) -> None:
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for joined, item in windows:
            found = owners[tuple(joined.split(b" "))]
            if item is not None:
                found.add(item)
        by_length: dict[int, dict] = defaultdict(dict)
        for pattern, items in owners.items():
            by_length[len(pattern)][pattern] = items
        self.tables = [self._tables(n, patterns) for n, patterns in by_length.items()]

    @staticmethod
    def _tables(length: int, patterns: dict) -> tuple:
        span = min(2, length)
        shifts: dict[tuple, int] = {}
        suffixes: dict[tuple, dict] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(span, length + 1):
                block = pattern[end - span:end]
                shifts[block] = min(shifts.get(block, length), length - end)
            suffixes[pattern[-span:]][pattern] = items
        return length, span, shifts, suffixes

    def find(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of all words inside an occurrence, and the items whose windows occur."""
        hit: set[int] = set()
        items: set[str] = set()
        n = len(words)
        for length, span, shifts, suffixes in self.tables:
            most, end = length - span + 1, length
            while end <= n:
                block = (words[end - 2], words[end - 1]) if span == 2 else (words[end - 1],)
                shift = shifts.get(block, most)
                if shift:
                    end += shift
                    continue
                owners = suffixes[block].get(tuple(words[end - length:end]))
                if owners is not None:
                    hit.update(range(end - length, end))
                    items |= owners
                end += 1
        return hit, items


def item_windows(items: DataFrame, item_key: str = "item_id", text: str = "text",
                 window: int = 10) -> DataFrame:
    """Distinct (window, item): the item's key as text, windows as space-joined words."""
    def each(batch: pa.RecordBatch) -> dict:
        joined, owner = [], []
        for item, value in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
            words = words_of(value)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                joined.append(b" ".join(words[at:at + window]))
                owner.append(item)
        return {"window": joined, "item": owner}

    rows = items.select(F.col(item_key).cast("string").alias("item"), F.col(text).alias("text"))
    return map_batches(rows, each, "window binary, item string").distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", *,
                   item_key: str = "item_id", item_text: str = "text", window: int = 10,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs``: (``key``, n_words, n_hit, items).

    ``n_hit`` counts words inside any occurrence of a window, ``items`` lists the
    keys (as text, sorted) of the items that own an occurring window. A null or
    wordless text has zero words and no hit. Items without a key count as hits
    but cannot be listed; items without a word are never found. Repeated rows and
    keys, null keys included, each keep a row of their own. Other columns are not
    read.
    """
    windows = staged(item_windows(items, item_key, item_text, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_rows))
    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if blocks > 1:
        rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "benchmark-texts")
    else:
        rows = rows.withColumn("row", F.lit(0).cast("bigint"))
    dealt = windows.withColumn("block", F.pmod(F.xxhash64("window", "item"), F.lit(blocks)))

    def scan(block: int) -> DataFrame:
        part = [(bytes(w), i) for w, i in dealt.where(F.col("block") == block).select("window", "item").collect()]
        shared = docs.sparkSession.sparkContext.broadcast(part)
        built: list[WindowSearch] = []

        def each(batch: pa.RecordBatch) -> dict:
            if not built:
                built.append(WindowSearch(shared.value))
            out: dict[str, list] = {"n_words": [], "hit": [], "items": []}
            for value in utf8_values(batch.column(1)):
                words = words_of(value)
                hit, found = built[0].find(words)
                out["n_words"].append(len(words))
                out["hit"].append(list(hit))
                out["items"].append(sorted(found))
            return out | {"key": batch.column(0), "row": batch.column(2)}

        return map_batches(rows, each, f"key {kind}, row bigint, n_words bigint, hit array<int>, items array<string>")

    found = scan(0)
    if blocks > 1:
        for block in range(1, blocks):
            found = found.unionByName(scan(block))
        found = found.groupBy("row").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select(F.col("key").alias(key), "n_words", F.size("hit").cast("bigint").alias("n_hit"), "items")
