"""Personal data in texts, plain or disguised, with exact source offsets.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text as it stands. A text that shows signs of disguise is then passed
through a transducer that writes lookalike letters as ASCII, spelled digits as
digits and bracketed or spelled "at" and "dot" as signs, and remembers for each
character it writes which source characters it came from. The same identifiers
are searched in its output and their spans mapped back to the source.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, text_values

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like the ASCII letter beside them.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅοανιρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijshdqwABEKMHOPCTYXIJSoavipuABEZHIKMNOPTYX"))
#: Full-width forms of the printable ASCII characters.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
#: Characters without width, dropped.
INVISIBLE = "­​‌‍⁠﻿"
#: The digits 0 to 9 as spelled in English, German, French and Spanish.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(d) for line in SPELLED for d, word in enumerate(line.split())} | {"oh": "0"}

_WORD = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
_DIGITS = rf"\b{_WORD}\b(?:[\s-]+{_WORD}\b)"
_BEFORE = r"(?:(?<!\s)\s++)?+"  # a whole run of blanks or nothing, so that long runs are read once
_AT = _BEFORE + r"[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_DOT = _BEFORE + r"[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*"
#: Words that stand before "at" and a site's name in running text ("visit us at example.com"), not mailbox names.
PROSE = (
    "us me you him her them it more look see read find found visit available online live out now here there today free "
    "page pages site website store shop buy order download register apply sign check learn listed posted published "
    "hosted located works work is are was were be been and or not also only"
).split()
#: A spelled "at" between a possible mailbox name and a domain written with plain dots.
_PLAIN_AT = (r"(?<=[\w%+-])(?=\s+at\s)" + "".join(rf"(?<!\b{word})" for word in PROSE)
             + r"\s+at\s+(?=(?:[a-z0-9-]+\.)+(?-i:[a-z]{2,}|[A-Z]{2,})\b)")
#: What the transducer rewrites; everything else is copied.
REWRITE = re.compile(
    rf"(?P<at>{_AT}|(?<=\w)\s+at\s+(?=[\w-]+(?:\s+dot\s+|{_DOT})\w)|{_PLAIN_AT})"
    rf"|(?P<dot>{_DOT}|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<plus>\bplus\s+(?={_WORD}\b))"
    rf"|(?P<digits>{_DIGITS}{{2,}}|(?<=[0-9][\s-]){_DIGITS}*|{_DIGITS}*(?=[\s-]+[0-9]))"
    rf"|(?P<drop>[{INVISIBLE}])"
    rf"|(?P<look>[{re.escape(''.join(LOOKALIKES))}])", re.IGNORECASE)
UNUSUAL = re.compile(f"[{INVISIBLE}{re.escape(''.join(LOOKALIKES))}]")
BRACKETED = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]", re.IGNORECASE)
AT_DOMAIN = re.compile(r"\bat\s+[a-z0-9-]+\.[a-z0-9-]", re.IGNORECASE)
SPELLED_WORD = re.compile(_WORD, re.IGNORECASE)
BESIDE_DIGIT = re.compile(rf"\b{_WORD}[\s-]+[0-9]|[0-9][\s-]{_WORD}\b", re.IGNORECASE)
ANY_WORD = re.compile(r"\w+")

def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all undisguised identifiers, in that order.

    Each kind is matched from left to right without overlaps, in time that grows
    with the text's length.
    """
    found = []
    taken, at = 0, text.find("@")
    while at >= 0:
        start = taken + len(text[taken:at].rstrip(LOCAL))
        taken = at + 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append((start, 0, m.end()))
            taken = m.end()
        at = text.find("@", taken)
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in (g.lstrip("0") for g in m.groups())):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def disguised(text: str) -> bool:
    """A quick test for anything that the transducer would rewrite in an identifier."""
    if not text.isascii() and UNUSUAL.search(text):
        return True
    words = ANY_WORD.findall(text.lower())
    spelled = bytes(map(DIGIT_OF.__contains__, words))
    return (b"\1\1\1" in spelled or "dot" in words
            or bool(1 in spelled and BESIDE_DIGIT.search(text) or BRACKETED.search(text) or AT_DOMAIN.search(text)))


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The rewritten text, and where the source of each of its characters starts and ends."""
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def write(shown: str, start: int, end: int) -> None:
        out.append(shown)
        starts.extend([start] * len(shown))
        ends.extend([end] * len(shown))

    last = 0
    for m in [*REWRITE.finditer(text), None]:
        to = m.start() if m else len(text)
        out.append(text[last:to])
        starts.extend(range(last, to))
        ends.extend(range(last + 1, to + 1))
        if not m:
            break
        last = m.end()
        if m.lastgroup == "digits":
            for word in SPELLED_WORD.finditer(text, m.start(), m.end()):
                write(DIGIT_OF.get(word[0].lower(), ""), word.start(), word.end())
        elif m.lastgroup != "drop":
            shown = {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or LOOKALIKES.get(m[0], m[0])
            write(shown, m.start(), m.end())
    return "".join(out), starts, ends


def hidden_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only after rewriting; none lies inside a plain one of its kind."""
    if not disguised(text):
        return []
    shown, starts, ends = normalise(text)
    mapped = {(starts[a], kind, ends[b - 1]) for a, kind, b in plain_spans(shown)}
    by_kind = {k: [(a, b) for a, kind, b in plain if kind == k] for k in range(len(KINDS))}
    return sorted((a, kind, b) for a, kind, b in mapped
                  if not any(x <= a and b <= y for x, y in by_kind[kind]))


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, plain, hidden) for every row: arrays of (kind, start, end).

    Offsets count code points, ends are exclusive, and spans are ordered by start
    and then kind (email, ip, card, phone). Null and empty texts have none. Repeated
    rows and null keys keep their rows; other columns are not read.
    """
    def named(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def each(batch: pa.RecordBatch) -> dict:
        plain, hidden = [], []
        for value in text_values(batch.column(1)):
            found = plain_spans(value)
            plain.append(named(found))
            hidden.append(named(hidden_spans(value, found)))
        return {"key": batch.column(0), "plain": plain, "hidden": hidden}

    kind = docs.select(key).schema[0].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), each,
                       f"key {kind}, plain {spans}, hidden {spans}").withColumnRenamed("key", key)
