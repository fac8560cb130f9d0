"""Language-model scores by context-tree weighting over the bytes of running text.

Each byte is eight binary decisions. A decision's contexts are the preceding
bytes of the text, from none up to ``depth`` of them, across the ends of words.
Every context counts zeros and ones and predicts by the Krichevsky-Trofimov
rule; weighting mixes the predictions of all depths by how well each context has
coded the training text, which needs no tuning. Texts are coded as lower-cased
words with a space after each, and end with a word without letters.

All contexts are kept, in tables dealt into buckets by the last three bytes of
context: a bucket holds whole subtrees and is worked on by itself. Only the
contexts of up to two bytes, whose number does not grow with the corpus, are put
together in one place. Every task holds the scores of the most frequent grams (a
context and its next byte); the others reach their documents by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, map_stream, staged, utf8_values

DEPTH = 5
HEAD_WORDS = 400_000  # words whose scores every task holds; the others are joined
HEAD_GRAMS = 2_000_000  # grams whose scores every task holds; the others are joined
UPPER = 2  # bytes of the longest contexts that are put together in one place
BUCKETS = 1024
PIECE = 1 << 22  # bytes of text whose grams are handled at once
PENDING = 4_000_000  # different grams that a task holds while it counts
FLUSH = 400_000  # different words that a task holds while it counts


def text_grams(texts: list[bytes], depth: int, most: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte to be coded: ``depth`` (3 to 7) context bytes and the byte as one number; and its text."""
    parts: list[bytes] = []
    owner: list[int] = []

    def grams() -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) - 8
        joined = b"".join(parts)
        windows = np.ndarray(len(joined) - 7, ">u8", joined, strides=(1,))
        first = np.arange(sizes.sum()) + np.repeat(8 * np.arange(len(parts)) + 1, sizes)
        return windows[first].astype(np.uint64) & low_bytes(depth + 1), np.repeat(owner, sizes)

    size = 0
    for number, text in enumerate(texts):
        coded = b" " * 8 + b" ".join([*text.lower().split(), b"", b""])
        for at in range(0, len(coded) - 8, most):
            parts.append(coded[at:at + 8 + most])
            owner.append(number)
            size += len(parts[-1]) - 8
            if size >= most:
                yield grams()
                parts, owner, size = [], [], 0
    if parts:
        yield grams()


def low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def add_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different grams in order, and the sums of their counts."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][:len(grams)])
    return grams[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def dealt(grams: np.ndarray, values: np.ndarray) -> dict:
    """Grams and a value of each, packed into one row per bucket."""
    bucket = ((grams >> np.uint64(8) & low_bytes(UPPER + 1)) * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(BUCKETS)
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=BUCKETS))
    grams, values = grams[order], values[order]
    used = [(b, a, z) for b, (a, z) in enumerate(zip([0, *ends[:-1]], ends)) if a < z]
    return {"bucket": [b for b, _, _ in used], "grams": [grams[a:z].tobytes() for _, a, z in used],
            "data": [values[a:z].tobytes() for _, a, z in used]}


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 (Stirling's series from x + 6 on)."""
    shift = sum(np.log(x + k) for k in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


#: Logarithms of the gamma function at n + 1/2 and n + 1, for small counts n.
HALVES, WHOLES = log_gamma(np.arange(4096) + 0.5), log_gamma(np.arange(4096) + 1.0)


def log_gamma_of(counts: np.ndarray, known: np.ndarray, more: float) -> np.ndarray:
    """Logarithm of the gamma function at ``counts`` + ``more``, looked up in ``known`` where it can be."""
    out = known[np.minimum(counts, len(known) - 1).astype(np.int64)]
    large = counts >= len(known)
    out[large] = log_gamma(counts[large] + more)
    return out


class ContextTree:
    """Weighted binary context trees, built from counts of (context, next byte) at every depth.

    ``levels[d]`` holds sorted grams of ``first`` + ``d`` context bytes and the next byte, and
    their counts. ``deeper`` has the nodes below the last level and their log weighted
    probabilities, if those contexts are kept elsewhere; ``top`` has those of the first level.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], first: int = 0,
                 deeper: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for grams, counts in reversed(levels):
            keys, ones, total = self._count_bits(grams, counts)
            zeros = total - ones
            alone = (log_gamma_of(zeros, HALVES, 0.5) + log_gamma_of(ones, HALVES, 0.5) - log_gamma_of(total, WHOLES, 1.0)
                     - np.log(np.pi))
            leaf = np.ones(len(keys))
            weighted = alone
            if deeper is not None:
                # A node's children share its decision and its context but for the oldest byte.
                split = np.zeros(len(keys))
                mask = low_bytes(first + len(levels) - len(self.nodes))
                place = np.searchsorted(keys, deeper[0] & mask)
                known = place < len(keys)
                known[known] = keys[place[known]] == (deeper[0] & mask)[known]
                np.add.at(split, place[known], deeper[1][known])
                has = np.zeros(len(keys), bool)
                has[place[known]] = True
                weighted = np.where(has, np.logaddexp(alone, split) - np.log(2), alone)
                leaf = np.where(has, np.exp(alone - np.log(2) - weighted), 1.0)
            one = (ones + 0.5) / (total + 1)
            self.nodes.append((keys, one.astype(np.float32), leaf.astype(np.float32)))
            deeper = keys, weighted
        self.nodes.reverse()
        self.top = deeper

    @staticmethod
    def _count_bits(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per (context, bits of the byte so far): how often a one followed, and how often any bit."""
        byte, parts = grams & np.uint64(255), []
        for bit in range(8 if len(grams) else 0):
            keys = grams & ~np.uint64(255) | (np.uint64(256) | byte) >> np.uint64(8 - bit)  # still in order
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ones = np.add.reduceat(np.where(byte >> np.uint64(7 - bit) & np.uint64(1), counts, 0), starts)
            parts.append((keys[starts], ones, np.add.reduceat(counts, starts)))
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        keys, ones, total = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return keys[order], ones[order], total[order]

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each gram after the bytes before it."""
        byte, out = grams & np.uint64(255), np.zeros(len(grams))
        for bit in range(8):
            so_far = (np.uint64(256) | byte) >> np.uint64(8 - bit)
            live = np.arange(len(grams))
            chance = np.full(len(grams), 0.5)  # of a one, as if the last context seen were the deepest
            above, reach = chance.copy(), np.ones(len(grams))
            for depth, (keys, one, leaf) in enumerate(self.nodes):
                if not len(keys):
                    break
                wanted = grams[live] & np.uint64((1 << 8 * (depth + 1)) - 256) | so_far[live]
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                known = keys[place] == wanted
                live, place = live[known], place[known]  # an unseen context ends the path
                chance[live] += reach[live] * (one[place] - above[live])
                above[live] = one[place]
                reach[live] *= 1 - leaf[place]
            out += np.log10(np.where(byte >> np.uint64(7 - bit) & np.uint64(1), chance, 1 - chance))
        return out


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over texts (text, train): n counts training texts only; the end of a text is b""."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter = Counter()
        for batch in batches:
            for value, train in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist()):
                words = value.lower().split()
                if train:
                    counts.update(words)
                    counts[b""] += 1
                else:
                    counts.update(dict.fromkeys(words, 0))
                    counts[b""] += 0
                if len(counts) > FLUSH:
                    yield {"word": list(counts), "n": list(counts.values())}
                    counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    return map_stream(texts, run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each bucket, from batches ordered by their first column."""
    return groupby(chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches), lambda row: row[0])


def count_grams(texts: DataFrame, depth: int) -> DataFrame:
    """(bucket, grams, data) over texts (text, train): all grams, and how often each occurs in training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for grams, text in text_grams(utf8_values(batch.column(0)), depth):
                learnt = train[text]
                found.append(np.unique(grams[learnt], return_counts=True))
                other = np.unique(grams[~learnt])
                found.append((other, np.zeros(len(other), np.int64)))
                size += len(found[-1][0]) + len(found[-2][0])
                if size > PENDING:
                    found = [add_up(*map(np.concatenate, zip(*found)))]
                    size = len(found[0][0])
                    if size > PENDING // 2:
                        yield dealt(*found[0])
                        found, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        yield dealt(*add_up(*map(np.concatenate, zip(*found))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for bucket, rows in by_bucket(batches):
            _, grams, counts = zip(*rows)
            found, n = add_up(np.frombuffer(b"".join(grams), np.uint64), np.frombuffer(b"".join(counts), np.int64))
            yield {"bucket": [bucket], "grams": [found.tobytes()], "data": [n.tobytes()]}

    kind = "bucket int, grams binary, data binary"
    return map_stream(map_stream(texts, count, kind).repartition("bucket").sortWithinPartitions("bucket"), merge, kind)


def subtrees(grams: np.ndarray, counts: np.ndarray, depth: int) -> ContextTree:
    """The contexts of one bucket that are longer than ``UPPER`` bytes."""
    grams, counts = grams[counts > 0], counts[counts > 0].astype(np.float64)
    return ContextTree([add_up(grams & low_bytes(d + 1), counts) for d in range(UPPER + 1, depth + 1)], UPPER + 1)


def score_grams(counted: DataFrame, depth: int, head_grams: int) -> tuple[DataFrame, int]:
    """(bucket, grams, counts, data) with the log10 probability of each gram's last byte as data.

    Also returns the least count of the ``head_grams`` most frequent grams, or somewhat more.
    """
    def sums(batch: pa.RecordBatch) -> dict:
        parts = []
        for packed, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            grams, n = np.frombuffer(packed, np.uint64), np.frombuffer(data, np.int64)
            nodes, weighted = subtrees(grams, n, depth).top
            sizes = np.bincount((4 * np.log2(n[n > 0])).astype(np.int64))
            parts += [(0, *add_up(grams[n > 0] & low_bytes(UPPER + 1), n[n > 0])),
                      (1, *add_up(nodes & low_bytes(UPPER + 1), weighted)), (2, np.arange(len(sizes)), sizes)]
        return {"part": np.repeat([p for p, _, _ in parts], [len(k) for _, k, _ in parts]),
                "k": np.concatenate([k.astype(np.int64) for _, k, _ in parts]),
                "v": np.concatenate([v.astype(np.float64) for _, _, v in parts])}

    table = map_batches(counted.select("grams", "data"), sums, "part int, k bigint, v double") \
        .groupBy("part", "k").agg(F.sum("v").alias("v")).orderBy("part", "k").toArrow()
    part, k, v = (table.column(c).to_numpy() for c in ("part", "k", "v"))
    grams = k[part == 0].astype(np.uint64)
    upper = ContextTree([add_up(grams & low_bytes(d + 1), v[part == 0]) for d in range(UPPER + 1)],
                        deeper=(k[part == 1].astype(np.uint64), v[part == 1]))
    step = k[part == 2][np.cumsum(v[part == 2][::-1])[::-1] <= head_grams]
    least = int(np.ceil(2 ** (step[0] / 4))) if len(step) else 1 << 62
    shared = counted.sparkSession.sparkContext.broadcast(upper.nodes)

    def each(batch: pa.RecordBatch) -> dict:
        scores = []
        for packed, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            grams = np.frombuffer(packed, np.uint64)
            tree = subtrees(grams, np.frombuffer(data, np.int64), depth)
            tree.nodes = shared.value + tree.nodes
            scores.append(tree.log10(grams).tobytes())
        return {"bucket": batch.column(0), "grams": batch.column(1), "counts": batch.column(2), "data": scores}

    return map_batches(counted, each, "bucket int, grams binary, counts binary, data binary"), least


class GramTable:
    """Scores by gram, in open addressing: look-ups need no sorting."""

    FREE = np.uint64((1 << 64) - 1)  # no gram

    def __init__(self, grams: np.ndarray, scores: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(grams)).bit_length())
        self.grams = np.full(1 << self.bits, self.FREE)
        self.scores = np.zeros(1 << self.bits)
        slots, left = self._slots(grams), np.arange(len(grams))
        while len(left):
            at = slots[left]
            free = self.grams[at] == self.FREE
            self.grams[at[free]] = grams[left[free]]  # of several with one slot the last stays
            placed = self.grams[at] == grams[left]
            self.scores[at[placed]] = scores[left[placed]]
            left = left[~placed]
            slots[left] = slots[left] + 1 & (1 << self.bits) - 1

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The slot of each gram, or -1."""
        slots = self._slots(grams)
        held = self.grams[slots]
        left = np.flatnonzero((held != grams) & (held != self.FREE))
        slots[held == self.FREE] = -1
        while len(left):
            at = slots[left] + 1 & (1 << self.bits) - 1
            held, wanted = self.grams[at], grams[left]
            slots[left] = np.where(held == self.FREE, -1, at)
            left = left[(held != wanted) & (held != self.FREE)]
        return slots


def frequent_grams(scored: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams that occur at least ``least`` times, in order, and their scores."""
    def each(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"grams": [], "data": []}
        for grams, counts, data in zip(*(c.to_pylist() for c in batch.columns)):
            often = np.frombuffer(counts, np.int64) >= least
            out["grams"].append(np.frombuffer(grams, np.uint64)[often].tobytes())
            out["data"].append(np.frombuffer(data, np.float64)[often].tobytes())
        return out

    table = map_batches(scored.select("grams", "counts", "data"), each, "grams binary, data binary").toArrow()
    grams, scores = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                     for c, t in (("grams", np.uint64), ("data", np.float64)))
    order = np.argsort(grams)
    return grams[order], scores[order]


def joined_scores(rest: DataFrame, scored: DataFrame) -> DataFrame:
    """(row, rest_score): the sum of the scores of each row's packed grams."""
    def ask(batch: pa.RecordBatch) -> dict:
        packed = batch.column(1).to_pylist()
        rows = np.repeat(batch.column(0).to_numpy(), [len(p) // 8 for p in packed])
        return dealt(np.frombuffer(b"".join(packed), np.uint64), rows)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, group in by_bucket(batches):
            _, _, packed, data = next(group)  # the bucket's scores come first
            known, scores = np.frombuffer(packed, np.uint64), np.frombuffer(data, np.float64)
            for _, _, grams, asking in group:
                rows, at = np.unique(np.frombuffer(asking, np.int64), return_inverse=True)
                found = scores[np.searchsorted(known, np.frombuffer(grams, np.uint64))]
                yield {"row": rows, "score": np.bincount(at, found, len(rows))}

    asked = map_batches(rest, ask, "bucket int, grams binary, data binary")
    both = scored.select("bucket", F.lit(0).alias("nth"), "grams", "data") \
        .unionByName(asked.select("bucket", F.lit(1).alias("nth"), "grams", "data"))
    return map_stream(both.repartition("bucket").sortWithinPartitions("bucket", "nth"), answer, "row bigint, score double") \
        .groupBy("row").agg(F.sum("score").alias("rest_score"))


def text_scores(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", *,
                depth: int = DEPTH, head_words: int = HEAD_WORDS, head_grams: int = HEAD_GRAMS) -> DataFrame:
    """One row per row of ``docs``, scored by models learnt from rows where ``held_out`` is false.

    Returns ``key``, held_out, n_tokens, n_known, train_tokens, base_score (unigram
    model with half a count added to every word) and score (context trees), both
    log10 probabilities of the text. Tokens are the words, lower-cased in ASCII, and
    one end; ``n_known`` are those seen in training. Null and empty texts have the end
    only. A null ``held_out`` counts as false. Repeated rows and null keys keep their
    rows; other columns are not read. Without training rows all words are unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = staged(count_words(rows.select("text", ~F.col("held_out"))), "word-counts")
    total, kinds = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    counted = staged(count_grams(rows.select("text", ~F.col("held_out")), depth), "context-counts")
    contexts, least = score_grams(counted, depth, head_grams)
    contexts = staged(contexts, "context-scores")
    frequent = spark.sparkContext.broadcast(GramTable(*frequent_grams(contexts, least)))
    base = F.log10((F.col("n") + 0.5) / F.lit(total + 0.5 * (kinds + 1)))
    scored = words.select("word", (F.col("n") > 0).cast("int").alias("known"), "n", base.alias("base"))
    head = scored.orderBy(F.desc("n"), "word").limit(head_words).select("word", "known", "base").toArrow()
    shared = spark.sparkContext.broadcast((
        head.column("word").to_pylist(),
        np.stack([head.column(c).to_numpy().astype(np.float64) for c in ("known", "base")])))
    number: dict[bytes, int] = {}

    def each(batch: pa.RecordBatch) -> dict:
        names, values = shared.value
        if not number:
            number.update(zip(names, range(len(names))))
        out: dict[str, list] = {c: [] for c in ("n_tokens", "known", "base", "rest")}
        texts = utf8_values(batch.column(1))
        for value in texts:
            tokens = value.lower().split()
            tokens.append(b"")
            at = np.fromiter(map(number.get, tokens, repeat(-1)), np.int64, len(tokens))
            known, base = values[:, at[at >= 0]].sum(axis=1)
            rest = Counter(compress(tokens, at < 0))
            for c, v in zip(out, (len(tokens), known, base, list(rest.items()))):
                out[c].append(v)
        out["rest"] = [[{"word": w, "times": n} for w, n in r] for r in out["rest"]]
        total_score, rare = np.zeros(len(texts)), [b""] * len(texts)
        for found, text in text_grams(texts, depth):
            slots = frequent.value.find(found)
            hit = slots >= 0
            total_score += np.bincount(text[hit], frequent.value.scores[slots[hit]], len(texts))
            left, text = found[~hit], text[~hit]
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))
            for t in np.unique(text):
                rare[t] += left[ends[t - 1] if t else 0:ends[t]].tobytes()
        return out | {"key": batch.column(0), "held_out": batch.column(2), "score": total_score, "rare": rare}

    kind = docs.select(key).schema[0].dataType.simpleString()
    partial = staged(map_batches(rows, each, f"key {kind}, held_out boolean, n_tokens bigint, known double, base double,"
                                             " score double, rest array<struct<word: binary, times: bigint>>, rare binary")
                     .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rest = (partial.select("row", F.explode("rest").alias("r")).select("row", "r.word", "r.times")
            .join(scored, "word").groupBy("row")
            .agg(*[F.sum(F.col(c) * F.col("times")).alias(f"rest_{c}") for c in ("known", "base")]))
    rare = joined_scores(partial.where(F.length("rare") > 0).select("row", "rare"), contexts)
    both = lambda c: F.col(c) + F.coalesce(f"rest_{c}", F.lit(0.0))
    return (partial.drop("rest", "rare").join(rest, "row", "left").join(rare, "row", "left")
            .select(F.col("key").alias(key), "held_out", "n_tokens", both("known").cast("bigint").alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"), both("base").alias("base_score"),
                    both("score").alias("score")))
