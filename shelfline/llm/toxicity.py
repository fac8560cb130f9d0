"""Toxicity scores by a bidirectional gated recurrent network, in numpy.

A word enters the network as the vector of the word itself, if training saw it
often enough, plus the mean vector of its character n-grams, so inflected and
unseen words still count. Two gated recurrent layers read each window of words
forwards and backwards, attention weighs their states, and a logistic unit scores
the window. A document's score is that of its most toxic window, over overlapping
windows that cover the whole text.

Training runs on a bounded sample of labelled texts where the job is started.
Each pass first finds every text's most toxic window and then learns from those,
as the label does not say where in a text the toxic words are.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, utf8_values

WINDOW, STRIDE = 64, 48  # words in a window and between window starts
HIDDEN, WIDTH = 8, 8  # states per direction, length of an input vector
BUCKETS = 1 << 17  # hashed character n-grams
GRAMS = (4, 6)
BATCH = 1 << 11  # windows scored at once
CHUNK = 1 << 15  # words whose n-grams are hashed at once
WORD_ROWS = 200_000  # words whose gate inputs a task keeps


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, marked at both ends, and the number of the word."""
    text = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))  # bytes to the end of the word
    word = np.repeat(np.arange(len(words)), sizes)
    grams, owner = [], []
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        value = np.full(len(at), n, np.uint64)
        for k in range(n):
            value = (value ^ text[at + k]) * np.uint64(0x100000001B3)
        grams.append((value ^ value >> np.uint64(29)) % np.uint64(BUCKETS))
        owner.append(word[at])
    grams, owner = np.concatenate(grams).astype(np.int64), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return grams[order], owner[order]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, by the hyperbolic tangent so that no exponent overflows."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of each window of texts with ``counts`` words (one at least)."""
    each = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    first = np.repeat(np.cumsum(counts) - counts, each) + nth * STRIDE
    return text, first, np.minimum(WINDOW, counts[text] - nth * STRIDE)


@dataclass
class Network:
    """The weights; ``vocabulary`` numbers the words that have a vector of their own from 1 on."""

    vocabulary: dict[bytes, int]
    weights: dict[str, np.ndarray]

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """The input vector of each word."""
        if len(words) > CHUNK:
            return np.concatenate([self.inputs(words[at:at + CHUNK]) for at in range(0, len(words), CHUNK)])
        own = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        grams, owner = word_grams(words)
        share = 1 / np.maximum(1, np.bincount(owner, minlength=len(words)))
        found = self.weights["char"][grams]
        mean = np.stack([np.bincount(owner, found[:, k], len(words)) for k in range(WIDTH)], axis=1)
        return (self.weights["word"][own] + mean * share[:, None]).astype(np.float32)

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """What the inputs add to the gates of both directions: [direction, word, gate]."""
        return np.einsum("we,deg->dwg", inputs, self.weights["in"]) + self.weights["bias"][:, None]

    def run(self, gates: np.ndarray, index: np.ndarray, sizes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Score (before the logistic) of windows [n, word] of rows of ``gates``, longest first."""
        n, steps = len(index), int(sizes.max(initial=1))
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        for d in range(2):
            h, u = np.zeros((n, HIDDEN), np.float32), self.weights["state"][d]
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                k = int(np.searchsorted(-sizes, -t, "left"))  # windows with more than t words
                x, before = gates[d][index[:k, t]], h[:k]
                s = before @ u
                zr = sigmoid(x[:, :2 * HIDDEN] + s[:, :2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + r * s[:, 2 * HIDDEN:])
                after = new + z * (before - new)
                if trace is not None:
                    trace.append((d, t, k, before.copy(), z, r, new, s[:, 2 * HIDDEN:]))
                h[:k] = after
                states[t, :k, d * HIDDEN:(d + 1) * HIDDEN] = after
        focus = states @ self.weights["focus"]
        focus[np.arange(steps)[:, None] >= sizes] = -1e9
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if trace is not None:
            trace.append((states, share, pooled))
        return pooled @ self.weights["out"] + self.weights["base"][0]

    def gradients(self, inputs: np.ndarray, index: np.ndarray, sizes: np.ndarray, wrong) -> dict[str, np.ndarray]:
        """Gradients of all weights and of ``inputs``; ``wrong`` maps scores to their gradient."""
        trace: list = []
        gates = self.gates(inputs)
        delta = wrong(self.run(gates, index, sizes, trace)).astype(np.float32)
        states, share, pooled = trace.pop()
        w = self.weights
        grad = {"out": delta @ pooled, "base": delta.sum(keepdims=True)}
        to_pooled = delta[:, None] * w["out"]
        along = np.einsum("tnh,nh->tn", states, to_pooled)
        to_focus = share * (along - (share * along).sum(axis=0))
        grad["focus"] = np.einsum("tn,tnh->h", to_focus, states)
        to_states = share[:, :, None] * to_pooled + to_focus[:, :, None] * w["focus"]
        to_gates = np.zeros_like(gates)
        grad["state"] = np.zeros_like(w["state"])
        carried = [np.zeros((len(index), HIDDEN), np.float32) for _ in range(2)]
        for d, t, k, before, z, r, new, s in reversed(trace):
            g = carried[d][:k] + to_states[t, :k, d * HIDDEN:(d + 1) * HIDDEN]
            g_new = g * (1 - z) * (1 - new * new)
            g_z = g * (before - new) * z * (1 - z)
            g_r = g_new * s * r * (1 - r)
            to_x = np.concatenate([g_z, g_r, g_new], axis=1)
            to_s = np.concatenate([g_z, g_r, g_new * r], axis=1)
            np.add.at(to_gates[d], index[:k, t], to_x)
            grad["state"][d] += before.T @ to_s
            carried[d][:k] = g * z + to_s @ w["state"][d].T
        grad["in"] = np.einsum("we,dwg->deg", inputs, to_gates)
        grad["bias"] = to_gates.sum(axis=1)
        grad["inputs"] = np.einsum("dwg,deg->we", to_gates, w["in"])
        return grad

    def score(self, gates: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores of all windows of texts whose word numbers stand in ``words``, and the windows."""
        text, first, sizes = windows(counts)
        order = np.argsort(-sizes, kind="stable")
        out = np.zeros(len(text), np.float32)
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            place = np.minimum(first[some, None] + np.arange(WINDOW), max(0, len(words) - 1))
            index = words[place] if len(words) else np.zeros_like(place)
            out[some] = self.run(gates, index, sizes[some])
        return out, (text, first, sizes)


def _log_odds(ids: list[np.ndarray], toxic: np.ndarray, size: int, least: int) -> np.ndarray:
    """Smoothed log ratio of the shares of toxic and other texts that hold each id.

    Zero unless toxic texts hold the id over four standard deviations more often than by chance.
    """
    seen = [np.bincount(np.concatenate([i for i, t in zip(ids, toxic) if t == side] or [np.zeros(0, np.int64)]),
                        minlength=size) for side in (0, 1)]
    ratio = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((toxic == 0).sum() + 1))
    total, share = seen[0] + seen[1], toxic.mean() if len(toxic) else 0.5
    surprise = (seen[1] - total * share) / np.sqrt(total * share * (1 - share) + 1e-9)
    return np.where((total >= least) & (surprise > 4), np.clip(ratio, 0, 4), 0)


def fit(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, steps: int = 400, turns: int = 6,
        rate: float = 0.01, batch: int = 64, drop: float = 0.1, seed: int = 7) -> Network:
    """Train a network on texts with labels 0 or 1 and the weight of each text.

    The most toxic windows are found anew ``turns`` times. Each step leaves out the
    vectors of a share ``drop`` of the words, so that no single word decides.
    """
    rng = np.random.default_rng(seed)
    split = [t.lower().split() or [b""] for t in texts]
    seen = Counter(w for words in split for w in set(words))
    kept = [w for w, n in sorted(seen.items()) if n >= 4]
    number = {w: i for i, w in enumerate(sorted(seen))}
    everything = list(number)
    numbered = [np.fromiter(map(number.__getitem__, words), np.int32, len(words)) for words in split]
    draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
    net = Network({w: i + 1 for i, w in enumerate(kept)}, {
        "word": draw(len(kept) + 1, WIDTH, scale=0.01), "char": draw(BUCKETS, WIDTH, scale=0.01),
        "in": draw(2, WIDTH, 3 * HIDDEN), "state": draw(2, HIDDEN, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
        "focus": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "base": np.full(1, -1, np.float32)})
    w = net.weights
    own = np.fromiter((net.vocabulary.get(x, 0) for x in everything), np.int64, len(everything))
    parts = [word_grams(everything[at:at + CHUNK]) for at in range(0, len(everything), CHUNK)]
    grams = np.concatenate([g.astype(np.int32) for g, _ in parts])
    sizes_of = [np.bincount(o, minlength=min(CHUNK, len(everything) - i * CHUNK)) for i, (_, o) in enumerate(parts)]
    bounds = np.cumsum(np.r_[0, np.concatenate(sizes_of)])
    del parts, split, seen
    grams_of = lambda ids: np.concatenate([grams[bounds[i]:bounds[i + 1]] for i in ids] or [np.zeros(0, np.int32)])
    # The first input starts as what words and n-grams alone say about the label.
    w["word"][:, 0] = _log_odds([np.unique(own[n]) for n in numbered], toxic, len(kept) + 1, 4)
    w["word"][0] = 0
    w["char"][:, 0] = _log_odds([np.unique(grams_of(np.unique(n))) for n in numbered], toxic, BUCKETS, 6)
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in w.items()}
    counts = np.array([len(n) for n in numbered])
    flat = np.concatenate(numbered)
    for step in range(steps):
        turn, fresh = divmod(step * turns, steps)
        if fresh < turns:
            inputs = net.inputs(everything)
            if turn:
                score, (text, first, sizes) = net.score(net.gates(inputs), flat, counts)
            else:
                text, first, sizes = windows(counts)
                running = np.r_[0, np.cumsum(np.maximum(0, inputs[flat, 0] - 0.5))]
                score = running[first + sizes] - running[first]
            order = np.lexsort((score, text))
            best = order[np.r_[text[order][1:] != text[order][:-1], True]]
        some = rng.choice(len(best), min(batch, len(best)), replace=False)
        some = some[np.argsort(-sizes[best[some]], kind="stable")]
        size = sizes[best[some]]
        place = np.minimum(first[best[some], None] + np.arange(WINDOW), len(flat) - 1)
        used, index = np.unique(flat[place], return_inverse=True)
        index = index.reshape(place.shape)
        wrong = lambda s: (sigmoid(s) - toxic[some]) * weight[some] / len(some)
        shown = (rng.random((len(used), 1)) >= drop).astype(np.float32)
        grad = net.gradients(net.inputs([everything[i] for i in used]) * shown, index, size, wrong)
        to_inputs = grad.pop("inputs") * shown
        grad["word"] = np.zeros_like(w["word"])
        np.add.at(grad["word"], own[used], to_inputs)
        grad["word"][0] = 0
        n = bounds[used + 1] - bounds[used]
        grad["char"] = np.zeros_like(w["char"])
        np.add.at(grad["char"], grams_of(used), np.repeat(to_inputs / np.maximum(1, n)[:, None], n, axis=0))
        speed = rate * (1 - 0.9 * step / steps)
        for name, g in grad.items():
            mean, square = moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w[name] -= (speed / 10 if name in ("word", "char") else speed) * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-5)
    return net


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", *, most: int = 1000, longest: int = 12_000) -> Network:
    """Fit the network on at most ``most`` toxic and three times as many other labelled texts.

    The sample is drawn by a hash of the key and weighted back to the labels' shares.
    Labelled texts of over ``longest`` characters and rows without a text or a label
    (0 or 1) are not learnt from. A key with both labels counts as toxic. Without any labelled text the scores are constant.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    known = known.groupBy("key").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= longest)
    total = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("key"), "key").limit(most * (3 - 2 * side))
             for side in (0, 1)]
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "key").orderBy("key", "text").collect()
    toxic = np.array([r.toxic for r in sample], np.int64)
    taken = np.bincount(toxic, minlength=2)
    share = np.array([total.get(side, 0) / max(1, taken[side]) for side in (0, 1)])
    weight = share[toxic] if len(toxic) else np.zeros(0)
    return fit([r.text.encode() for r in sample] or [b""], toxic if len(toxic) else np.zeros(1, np.int64),
               weight / weight.mean() if len(weight) else np.ones(1))


def score_toxicity(docs: DataFrame, network: Network, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (replaced if it exists), higher is more toxic.

    The whole text counts, whatever its length. Null and empty texts are scored as one
    empty word. All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    known: dict[bytes, int] = {}
    table: list[np.ndarray] = []

    def look_up(split: list[list[bytes]]) -> np.ndarray:
        new = list(dict.fromkeys(w for words in split for w in words if w not in known))
        if len(known) + len(new) > WORD_ROWS:
            known.clear()
            table.clear()
            new = list(dict.fromkeys(w for words in split for w in words))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            more = shared.value.gates(shared.value.inputs(new)).astype(np.float32)
            table[:] = [np.concatenate([*table, more], axis=1)]
        return np.concatenate([np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split])

    def each(batch: pa.RecordBatch) -> dict:
        texts, out = utf8_values(batch.column(batch.num_columns - 1)), []
        at = 0
        while at < len(texts):  # some megabytes of text at a time
            to, size = at, 0
            while to < len(texts) and size < 1 << 21:
                size += len(texts[to]) + 1
                to += 1
            split = [t.lower().split() or [b""] for t in texts[at:to]]
            words = look_up(split)
            found, (text_of, _, _) = shared.value.score(table[0], words, np.array([len(s) for s in split]))
            best = np.full(len(split), -np.inf)
            np.maximum.at(best, text_of, found)
            out.append(sigmoid(best))
            at = to
        return {c: batch.column(i) for i, c in enumerate(names)} | {score: np.concatenate(out or [np.zeros(0)])}

    names = [c for c in docs.columns if c != score]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(names).schema)
    rows = docs.select(*names, F.col(text).alias(f"{text}_to_score"))
    return map_batches(rows, each, f"{schema}, `{score}` double")
