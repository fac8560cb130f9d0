"""Byte-level BPE with a tokenization automaton.

The automaton's arcs are tokens and it accepts exactly the token sequences that
the merge rules produce. It starts as one state with a loop for every byte;
each merge (a, b) -> ab then adds a gadget: ``b`` may no longer follow ``a``,
``ab`` may come wherever ``a`` may, and what may follow ``ab`` is what may
follow ``b``. States are named by the token last read. With 50,000 merges the
full table would have billions of entries, so an arc is compiled when a word
first needs it, by undoing the gadgets that made its two tokens, latest first,
and kept in the table. A full table starts anew.

Encoding walks a word through the table, longest arc first, and steps back from
dead ends (each position is given up at most once). Since the automaton accepts
one sequence per word, the first one found is the result. Decoding emits the
arc labels, the bytes of each token.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import kept, map_batches, text_values
from shelfline.llm.words import WordSplitter, WordTable

MAX_ARCS = 300_000  # compiled arcs that a task keeps
MAX_WORDS = 300_000  # encoded words that a task keeps


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def arc_labels(spec: dict) -> dict[int, bytes]:
    """The bytes of each token of a tokenizer file; special tokens stand for their own text."""
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = {i: bytes(symbols[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    return labels | {i: t.encode() for t, i in special.items()}


class ArcLabels:
    """The bytes that each token id stands for, as one Arrow array."""

    def __init__(self, labels: dict[int, bytes]) -> None:
        self.by_id = pa.array([labels.get(i, b"") for i in range(max(labels) + 1)], pa.large_binary())

    def texts(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ``ids`` cut at ``ends``; bytes that are no UTF-8 become replacement characters."""
        spelled = self.by_id.take(pa.array(ids))
        cuts = np.frombuffer(spelled.buffers()[1], np.int64)[ends].tolist()
        data = memoryview(spelled.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


class TokenAutomaton:
    """The automaton of one tokenizer file (its JSON text)."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = arc_labels(spec)
        self.ids = {self.labels[i]: i for t, i in vocab.items() if t not in self.special}
        self.merged: dict[tuple[int, int], int] = {}  # pair -> when its gadget was added
        self.made: dict[int, tuple[int, int, int]] = {}  # token -> when, and from which pair
        for when, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, ab = vocab[left], vocab[right], vocab[left + right]
            self.merged.setdefault((a, b), when)
            self.made.setdefault(ab, (when, a, b))
        self.table: dict[tuple[int, int], bool] = {}
        made_whole: dict[int, bool] = {}
        for token in sorted(self.ids.values(), key=lambda t: self.made.get(t, (-1,))[0]):
            when, a, b = self.made.get(token, (0, None, None))
            made_whole[token] = a is None or made_whole[a] and made_whole[b] and self._compile(a, b, when)
        #: Only tokens that the merges give for their own bytes label an arc.
        self.ids = {spelled: t for spelled, t in self.ids.items() if made_whole[t]}
        self.longest = max(map(len, self.ids))
        self.splitter = WordSplitter(self.special)

    def _compile(self, state: int, token: int, before: float = float("inf")) -> bool:
        """Whether the arc is there once all merges older than ``before`` have their gadgets."""
        while True:
            if self.merged.get((state, token), before) < before:
                return False
            of_state, of_token = self.made.get(state), self.made.get(token)
            if of_state and (not of_token or of_state[0] > of_token[0]):
                before, _, state = of_state  # what follows ab followed b when ab was made
            elif of_token:
                before, token, _ = of_token  # ab comes where a still came after (a, b) was cut
                before += 1
            else:
                return True

    def encode_word(self, text: str) -> list[int]:
        """The token ids of one pre-split word; a special token's string gives its id."""
        if text in self.special:
            return [self.special[text]]
        word, ids, table = text.encode(), self.ids, self.table
        if word in ids:
            return [ids[word]]
        n, longest = len(word), self.longest
        path: list[int] = []
        dead: set[int] = set()
        state, at, to = -1, 0, min(n, longest)
        while at < n:
            while to > at:
                token = ids.get(word[at:to])
                if token is not None and to not in dead:
                    follows = state < 0 or table.get((state, token))
                    if follows is None:
                        if len(table) >= MAX_ARCS:
                            table.clear()
                        follows = table[state, token] = self._compile(state, token)
                    if follows:
                        break
                to -= 1
            if to > at:
                path.append(token)
                state, at, to = token, to, min(n, to + longest)
            else:
                dead.add(at)
                at, to = at - len(self.labels[path.pop()]), at - 1
                state = path[-1] if path else -1
        return path

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        return [i for word in self.splitter.split(text) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the labels of the arcs, joined."""
        return ArcLabels(self.labels).texts(np.array(ids, np.int32), np.array([0, len(ids)]))[0]


def _labels(spec: str) -> ArcLabels:
    """One tokenizer's arc labels per Python worker: all that decoding needs."""
    return kept(("arc labels", spec), lambda: ArcLabels(arc_labels(json.loads(spec))))


def _coder(spec: str) -> tuple[WordTable, ArcLabels]:
    """One automaton, the words it has encoded, and its arc labels per Python worker, kept between tasks."""
    def make() -> tuple[WordTable, ArcLabels]:
        automaton = TokenAutomaton(spec)
        encode = lambda words: [array("i", automaton.encode_word(w)).tobytes() for w in words]
        return WordTable(automaton.splitter, encode, MAX_WORDS), ArcLabels(automaton.labels)

    return kept(("automaton", spec), make)


def tokenizer_spec(docs: DataFrame, tokenizer_file: str) -> Broadcast:
    """The text of a tokenizer file, read where the job is started and shared with its tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _encoded(table: WordTable, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, and where each text's ids begin and end."""
    found = list(map(table.look_up, texts))
    return np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *map(len, found)]) // 4


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", *,
                 decoded: bool = False) -> DataFrame:
    """(``key``, ids array<int>) for every row of ``docs``; with ``decoded`` also the ``text`` that the ids spell.

    Null and empty texts have no id. Repeated rows and null keys keep their rows;
    other columns are not read.
    """
    spec = tokenizer_spec(docs, tokenizer_file)

    def each(batch: pa.RecordBatch) -> dict:
        table, labels = _coder(spec.value)
        ids, ends = _encoded(table, text_values(batch.column(1)))
        out = {"key": batch.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}
        return out | {"text": labels.texts(ids, ends)} if decoded else out

    kind = docs.select(key).schema[0].dataType.simpleString()
    found = map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), each,
                        f"key {kind}, ids array<int>" + ", text string" * decoded)
    return found.withColumnsRenamed({"key": key, "text": text})


def decode_ids(rows: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with a column ``text``, decoded from ``ids``; null ids give an empty text."""
    spec = tokenizer_spec(rows, tokenizer_file)
    at, names = rows.columns.index(ids), rows.columns

    def each(batch: pa.RecordBatch) -> dict:
        column = batch.column(at)
        texts = _labels(spec.value).texts(column.values.to_numpy(), column.offsets.to_numpy())
        return {c: batch.column(i) for i, c in enumerate(names)} | {text: texts}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != text)
    return map_batches(rows, each, f"{schema}, `{text}` string")
