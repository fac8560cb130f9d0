"""Near-duplicate documents by SimHash with bit-sliced comparison.

A document's fingerprint holds, per bit, the majority over the hashes of its
word shingles. Fingerprints within ``radius`` bits are linked, and documents
are grouped by the connected components of the links.

Candidates: with the 64 bits cut into ``radius + 2`` parts, two fingerprints
within the radius agree on at least two parts, so every link shows up under
one of the part pairs. Distinct fingerprints are dealt out by the bits of each
pair. A value shared by very many fingerprints is cut into chunks, and every
pair of chunks is compared by a task of its own.

Comparison: fingerprints are stored vertically, 64 to a block: one word per bit
position holds that bit of all 64. XOR with one bit of a query marks which of
the 64 differ, and carry-save counters add up the differences of all 64 at
once. A block is abandoned once all its counters exceed the radius. A task
reports one link per fingerprint and local group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, map_stream, staged, utf8_values
from shelfline.operators.components import component_labels

HASH_SEED = 42
CHUNK = 4096  # fingerprints of one shared value that meet in one comparison
STEP = 1 << 18  # (query, block) pairs compared at once
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of one text; zero when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    else:
        shingles, n = [b" ".join(words)], 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, fingerprint bigint) for every row of ``docs``; a null text has no words."""
    def each(batch: pa.RecordBatch) -> dict:
        values = [fingerprint(t, shingle) for t in utf8_values(batch.column(1))]
        return {"key": batch.column(0), "fingerprint": np.array(values, np.uint64).view(np.int64)}

    kind = docs.select(key).schema[0].dataType.simpleString()
    return map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), each,
                       f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Fingerprints (a multiple of 64) as an array [block, bit] of 64-bit words."""
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64, 64)
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def within_radius(planes: np.ndarray, block: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """For each (block, query) pair the word that marks the block's fingerprints near the query."""
    width = radius.bit_length() + 1
    near = np.zeros(len(block), np.uint64)
    live = np.arange(len(block))
    counters = np.zeros((width, len(block)), np.uint64)  # saturating: the top one sticks

    def exceeded(c: np.ndarray) -> np.ndarray:
        over, equal = np.zeros(c.shape[1], np.uint64), np.full(c.shape[1], ALL)
        for k in range(width - 1, -1, -1):  # counters > radius, from the highest bit down
            if radius >> k & 1:
                equal &= c[k]
            else:
                over |= equal & c[k]
                equal &= ~c[k]
        return over

    for bit in range(64):
        carry = planes[block[live], bit] ^ (-(query[live] >> np.uint64(bit) & np.uint64(1))).astype(np.uint64)
        for k in range(width - 1):
            carry, counters[k] = counters[k] & carry, counters[k] ^ carry
        counters[width - 1] |= carry
        if bit % 8 == 7:
            over = exceeded(counters)
            if bit == 63:
                near[live] = ~over
            else:
                keep = over != ALL
                live, counters = live[keep], counters[:, keep]
                if not len(live):
                    break
    return near


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups that the links (a, b) connect; ``labels`` points to smallest members."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, deeper := labels[labels]):
            labels[:] = deeper


def local_links(cell: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest-index member) of the local groups of each run of equal ``cell``."""
    n = len(values)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, n])
    blocks = -(-sizes // 64)
    first = np.cumsum(blocks) - blocks
    run = np.repeat(np.arange(len(starts)), sizes)
    slot = first[run] * 64 + np.arange(n) - starts[run]
    padded = np.zeros(int(blocks.sum()) * 64, np.uint64)
    row = np.full(len(padded), -1)
    padded[slot], row[slot] = values, np.arange(n)
    planes = bit_planes(padded)
    labels = np.arange(n)
    reach = blocks[run]
    ends = np.cumsum(reach)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP, "right")))
        query = np.repeat(np.arange(at, to), reach[at:to])
        nth = np.arange(len(query)) - np.repeat(np.cumsum(reach[at:to]) - reach[at:to], reach[at:to])
        block = first[run[query]] + nth
        near = within_radius(planes, block, values[query], radius)
        hit = np.flatnonzero(near)
        for piece in np.array_split(hit, max(1, len(hit) // (1 << 14))):
            marks = np.unpackbits(near[piece].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            k, lane = np.nonzero(marks)
            a, b = query[piece][k], row[block[piece][k] * 64 + lane]
            real = b > a  # each pair once; unused lanes hold -1
            _join_labels(labels, a[real], b[real])
        at = to
    linked = np.flatnonzero(labels != np.arange(n))
    return linked, labels[linked]


def near_links(prints: DataFrame, radius: int = 2, chunk: int = CHUNK) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one bigint column ``fingerprint`` without repeats.
    """
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << cuts[p + 1]) - (1 << cuts[p])) for p in pair) for pair in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("part", "bits"))
    shared = (keyed.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("members"))
              .where(F.col("members") > 1))
    chunks = F.ceil(F.col("members") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    cells = (keyed.join(shared, ["part", "bits"])
             .select("part", "bits", "fingerprint", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
             .select(F.xxhash64("part", "bits", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell"), "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cell, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.r_[cell, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy()]
            done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            yield link(cell[:done], values[:done])  # the last cell may go on in the next batch
            cell, values = cell[done:], values[done:]
        yield link(cell, values)

    def link(cell: np.ndarray, values: np.ndarray) -> dict:
        a, b = local_links(cell, np.ascontiguousarray(values).view(np.uint64), radius)
        return {"src": values[a], "dst": values[b]}

    return map_stream(cells.repartition("cell").sortWithinPartitions("cell"), run, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", *,
                          shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row's fingerprint and the smallest key of its near-duplicate group.

    Returns (``key``, fingerprint bigint, component_id), one row per input row.
    Texts that are null, empty or without a word have fingerprint zero and are
    linked like any other. A row whose key is null keeps its fingerprint, links
    nothing to a key and names no group: its component_id is the group's smallest
    known key, or null. Repeated rows come back as often as they came. Other
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, key, text, shingle), "simhash-fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "simhash-distinct")
    labels = component_labels(near_links(distinct.select("fingerprint"), radius))
    linked = distinct.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "least", F.coalesce("label", "fingerprint").alias("label"))
    smallest = linked.groupBy("label").agg(F.min("least").alias("component_id"))
    groups = linked.select("fingerprint", "label").join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
