"""Repair the turn structure of conversations at least cost, with a grammar over their faults.

A conversation should read: perhaps one system turn, then user and assistant in turn. A row
may be kept, given another role or deleted, and an empty turn may be inserted, each at a cost.
What an edit costs depends only on the row's role and fault, so a conversation is a short
string of such symbols, and conversations share most of their strings:

- Re-Pair replaces the most frequent pairs of symbols by new ones, each with a rule.
- Every rule gets one transfer matrix: the cheapest edits of its symbols from each state of the
  role pattern to each other one. It is the min-plus product of the matrices of its two halves.
- A matrix cell holds its edits as a rope: a node over the ropes of the halves, with a hash, so
  joining takes no time and ties are settled by going down to the first difference.

A task builds rules and matrices for the conversations it reads, in blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import joined_values, map_stream, staged

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last one is for keeping a truncated turn
BLANKS = " \t\n\x0b\x0c\r"
MUST_GO = "x"  # symbol of a blank or repeated turn; others: s, u, a, o by role, as capitals where truncated
BLOCK_SYMBOLS = 1_000_000  # symbols for which one set of rules is built
RARE = 5_000  # a pair that is rarer than one in so many symbols gets no rule
FIRST_RULE = 0x100  # code point of the first rule's symbol
MOST_RULES = 50_000
#: Where a turn leads from each state: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ENDS = (0, 3)
STATES = range(4)

# A rope is (length, hash, power, left, right); a single letter has itself on the left, and None on the right.
PRIME, BASE = (1 << 61) - 1, 1_000_003
EMPTY = (0, 0, 1, None, None)


def letter(sign: str) -> tuple:
    """The rope of one letter."""
    return (1, ord(sign), BASE, sign, None)


def join(a: tuple, b: tuple) -> tuple:
    """The rope of ``a`` followed by ``b``."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    return (a[0] + b[0], (a[1] * b[2] + b[1]) % PRIME, a[2] * b[2] % PRIME, a, b)


def before(a: tuple, b: tuple) -> bool:
    """Whether rope ``a`` spells a smaller string than ``b``."""
    left, right = [a] * (a[0] > 0), [b] * (b[0] > 0)
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if x[0] == 1 and y[0] == 1:
            return x[3] < y[3]
        if x[0] >= y[0]:
            left += (x[4], x[3])
            right.append(y)
        else:
            right += (y[4], y[3])
            left.append(x)
    return bool(right)


def spelled(rope: tuple) -> str:
    """The string of a rope."""
    out, rest = [], [rope]
    while rest:
        node = rest.pop()
        if node[0] == 1:
            out.append(node[3])
        elif node[0]:
            rest += (node[4], node[3])
    return "".join(out)


def cheaper(a: tuple | None, b: tuple | None) -> tuple | None:
    """The better one of two cells (cost, rope), where None means impossible."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if before(a[1], b[1]) else b


def product(a: list, b: list) -> list:
    """Cheapest edits through ``a`` and then ``b``, from every state to every state."""
    out = []
    for row in a:
        cells = []
        for end in STATES:
            ways = [(row[k][0] + b[k][end][0], k) for k in STATES if row[k] and b[k][end]]
            least = min(ways)[0] if ways else None
            tied = [(least, join(row[k][1], b[k][end][1])) for cost, k in ways if cost == least]
            cells.append(reduce(cheaper, tied, None))
        out.append(cells)
    return out


def _matrix(edits: Iterable[tuple[int, int, int, str]]) -> list:
    cells = [[None] * 4 for _ in STATES]
    for start, end, cost, sign in edits:
        cells[start][end] = cheaper(cells[start][end], (cost, letter(sign) if sign else EMPTY))
    return cells


def insertions() -> list:
    """Matrix of none, one or two inserted turns; more would only lead to the same states."""
    stay = [(state, state, 0, "") for state in STATES]
    once = _matrix(stay + [(start, end, INSERT, "I") for role in "ua" for start, end in NEXT[role].items()])
    return product(once, once)


def symbol_matrix(symbol: str) -> list:
    """Matrix of one row, with what may be inserted before it."""
    edits = [(state, state, DELETE, "D") for state in STATES]
    if symbol != MUST_GO:
        more = TRUNCATED if symbol.isupper() else 0
        edits += [(start, end, more, "K") for start, end in NEXT.get(symbol.lower(), {}).items()]
        edits += [(start, end, more + RETYPE, "R") for role in "ua" for start, end in NEXT[role].items()]
    return product(insertions(), _matrix(edits))


def pair_rules(texts: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """``texts`` with frequent pairs of symbols replaced by new symbols, and the rules of these, earlier ones first."""
    whole, rules = "\n".join(texts), []
    least = max(2, len(whole) // RARE)
    while len(rules) < MOST_RULES:
        pairs = Counter(zip(whole, whole[1:]))
        often = [(n, pair) for pair, n in pairs.items() if n >= least and "\n" not in pair]
        if not often:
            break
        for n, pair in sorted(often, reverse=True)[:16]:
            shorter = whole.replace("".join(pair), chr(FIRST_RULE + len(rules)))
            if shorter != whole:  # an earlier one may have taken all places of this pair
                whole = shorter
                rules.append(pair)
    return whole.split("\n"), rules


def cheapest_repairs(texts: list[str]) -> list[tuple[int, str]]:
    """(cost, audit) of the cheapest edits of each string of symbols; of equal ones the smallest audit."""
    short, rules = pair_rules(texts)
    matrices = {symbol: symbol_matrix(symbol) for symbol in set("".join(texts))}
    for n, (a, b) in enumerate(rules):
        matrices[chr(FIRST_RULE + n)] = product(matrices[a], matrices[b])
    last, out = insertions(), []
    for text in short:
        parts = [matrices[symbol] for symbol in text] + [last]
        while len(parts) > 1:  # in pairs, which keeps the ropes shallow
            parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        cost, rope = reduce(cheaper, (parts[0][0][end] for end in ENDS), None)
        out.append((cost, spelled(rope)))
    return out


def edited_turns(symbols: str, audit: str) -> list[dict]:
    """The turns that an audit leaves: place of the row, if it has one, and the new role, if it gets one."""
    out, state, place = [], 0, 0
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        role = symbols[place - 1].lower() if edit == "K" else "a" if state == 2 else "u"
        state = NEXT[role][state]
        out.append({"place": None if edit == "I" else place,
                    "role": None if edit == "K" else {"u": "user", "a": "assistant"}[role]})
    return out


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def solve(keys: list, texts: list[str]) -> dict:
        different = sorted(set(texts))
        known = {t: (*found, edited_turns(t, found[1])) for t, found in zip(different, cheapest_repairs(different))}
        cost, audit, turns = zip(*map(known.__getitem__, texts))
        return {"conv": keys, "cost": cost, "audit": audit, "turns": turns}

    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("conv").to_pylist(), batch.column("joined").to_pylist()):
            keys.append(key)
            texts.append(text.decode())
            size += len(text)
            if size >= BLOCK_SYMBOLS:
                yield solve(keys, texts)
                keys, texts, size = [], [], 0
    if keys:
        yield solve(keys, texts)


def judged_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv, place, turn, role, text, fault, initial, new_turn, illegal): turns in order, with what is wrong with each.

    Turns stand in the order of ``turn``, nulls first, ties in the order of role and text. A
    null role or text reads as one space. ``fault`` is the first that holds: blank, duplicate (role and
    text stood earlier in the conversation) or truncated (no closing sign at the end).
    """
    rows = turns.select(F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    place = rows.withColumn("place", F.row_number().over(order))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place")) > 1
    body = F.btrim("text", F.lit(BLANKS))
    fault = (F.when(F.length(body) == 0, "blank").when(F.col("seen"), "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    by_place = Window.partitionBy("conv").orderBy("place")
    pair = F.concat(F.lag("initial").over(by_place), "initial")
    return (place.withColumn("seen", seen).withColumn("initial", F.left("role", F.lit(1)))
            .withColumn("fault", fault)
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_place)))
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))).drop("seen"))


def _symbol() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation and how it is mended, and the mended turns.

    The first table holds (``key``, gaps, blank, duplicate, truncated, illegal, cost, audit): missing
    turn numbers between the least and greatest, turns by fault, neighbours whose roles do not
    follow each other, and the cheapest edits (K keep, R other role, D delete, I insert) that lead to
    the role pattern; of equally cheap ones the smallest string. The second holds (``key``, place,
    role, text) of the turns that remain. Blank and repeated turns always go. A role counts by its first
    letter; one that is none of s, u and a is never kept. Rows with a null key form a conversation of their own.
    Other columns are not read.
    """
    judged = staged(judged_turns(turns, key, turn, role, text), "judged-turns")
    symbols = joined_values(judged.withColumn("symbol", _symbol()), "conv", "place", "symbol")
    mended = staged(map_stream(symbols.select("conv", "joined"), _repair_batches,
                               f"conv {judged.schema['conv'].dataType.simpleString()}, cost bigint, audit string, "
                               "turns array<struct<place:int,role:string>>"), "mended-turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    spread = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = judged.groupBy("conv").agg(F.coalesce(spread, F.lit(0)).cast("bigint").alias("gaps"), count("blank"),
                                        count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"))
    same = counts["conv"].eqNullSafe(mended["conv"])
    report = counts.join(mended, same).select(counts["conv"].alias(key), "gaps", "blank", "duplicate", "truncated",
                                              "illegal", "cost", "audit")
    left = mended.select("conv", F.posexplode("turns").alias("nth", "edit"))
    old = judged.select(F.col("conv").alias("of"), F.col("place").alias("at"), F.col("role").alias("old"), "text")
    found = left.join(old, F.col("conv").eqNullSafe(F.col("of")) & (F.col("edit.place") == F.col("at")), "left")
    return report, found.select(F.col("conv").alias(key), (F.col("nth") + 1).alias("place"),
                                F.coalesce("edit.role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
