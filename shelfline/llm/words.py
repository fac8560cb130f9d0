"""Splitting texts into words as a byte-level BPE tokenizer does, each encoded once.

No token spans two words, and a word's tokens depend on nothing beside it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

#: The tokenizer's split pattern: letters, digits, contractions, other signs, white space.
WORDS = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, where the plain module is several times faster.
ASCII_WORDS = re.compile(r" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]+"
                         r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

LETTER, NUMBER, SIGN, SPACE, EDGE = range(5)  # kinds of characters, and what lies beyond a text


@cache
def character_kinds() -> np.ndarray:
    """The kind of each code point, as the split pattern has it."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    characters = np.arange(len(kinds), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start():run.end()] = kind
    return kinds


def word_starts(points: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the words of the split pattern begin in the code points of several texts.

    ``kinds`` holds the kind of each code point, ``texts`` the places where the texts begin, none of them empty.
    """
    before, after = np.roll(kinds, 1), np.roll(kinds, -1)
    before[texts] = after[texts - 1] = EDGE
    begins = kinds != before
    last_space = (kinds == SPACE) & (after < SPACE)
    begins |= last_space | (before == EDGE)
    begins[1:] &= ~(last_space & (points == ord(" ")))[:-1]  # one blank belongs to the word behind it
    marks = np.flatnonzero((points == ord("'")) & begins & (after == LETTER))
    if len(marks):
        first = points[marks + 1]
        last = np.minimum(marks + 2, len(points) - 1)
        pair = np.where((last == marks + 2) & (before[last] != EDGE), first.astype(np.int64) << 32 | points[last], 0)
        size = np.where(np.isin(first, [*b"stmd"]), 2, 0)
        size[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])] = 3
        marks, size = marks[size > 0], size[size > 0]
        begins[marks + 1] = False
        ends = marks + size
        begins[ends[ends < len(points)]] = True
    return np.flatnonzero(begins)


class WordSplitter:
    """Splits texts into words; each of the ``special`` strings is a word of its own."""

    def __init__(self, special: Iterable[str] = ()) -> None:
        longest_first = sorted(special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def split(self, text: str) -> list[str]:
        """The words of ``text``; joined they give the text."""
        find = ASCII_WORDS.findall if text.isascii() else WORDS.findall
        if self.special and self.special.search(text):
            parts = self.special.split(text)  # every other part is a special string
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else find(part))]
        return find(text)


class WordTable:
    """Keeps what ``encode`` gives for each word: it maps a list of new words to the bytes of their token ids.

    A full table keeps the half that it learnt first, which holds the frequent words,
    and learns the others anew. That costs time but changes no result.
    """

    def __init__(self, splitter: WordSplitter, encode: Callable[[list[str]], Iterable[bytes]],
                 size: int = 500_000) -> None:
        self.splitter, self.encode, self.size = splitter, encode, size
        self.known: dict[str, bytes] = {}

    def look_up(self, text: str) -> bytes:
        """The token ids of ``text``."""
        words = self.splitter.split(text)
        self.learn(words)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        """Encode those of ``words`` that the table lacks."""
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.size:
                self.known = dict(islice(self.known.items(), self.size // 2))
                new = set(words).difference(self.known)
            new = list(new)
            self.known.update(zip(new, self.encode(new)))

    def look_up_all(self, texts: list[str], characters: int = 2_000_000) -> list[bytes]:
        """The token ids of each text, found for about so many ``characters`` at a time, which is faster than one by one."""
        found, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= characters:
                found += self._look_up_joined(some)
                some, size = [], 0
        return found + self._look_up_joined(some)

    def _look_up_joined(self, texts: list[str]) -> list[bytes]:
        joined = "".join(texts)
        if not joined or self.splitter.special and self.splitter.special.search(joined):
            return list(map(self.look_up, texts))
        data = joined.encode()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(sizes) - sizes
        plain = len(data) == len(joined)
        points = np.frombuffer(data, np.uint8) if plain else np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = np.frombuffer(data.translate(character_kinds()[:256].tobytes()), np.uint8) if plain else character_kinds()[points]
        starts = word_starts(points, kinds, begins[sizes > 0])
        first_words = np.searchsorted(starts, np.r_[begins, len(joined)])
        if not plain:  # from characters to bytes
            starts = np.flatnonzero(np.frombuffer(data, np.int8) >= -64)[starts]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(data)]).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(different)
        known = list(map(self.known.__getitem__, different))
        ends = np.cumsum(np.fromiter(map(len, known), np.int64, len(known)))
        found = pa.Array.from_buffers(pa.large_binary(), len(known), [
            None, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(b"".join(known))]).take(words.indices)
        ids = found.buffers()[2].to_pybytes()
        ends = np.frombuffer(found.buffers()[1], np.int64)[first_words].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]
