"""Repairing conversations, against a search through all edits. All turns are made up for the tests."""

import itertools
import random
import re

from shelfline.llm import turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, cost int"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def all_edits(symbols, inserts=1):
    """Cheapest (cost, audit) by trying every string of edits, with at most one insertion in each gap."""
    best = None
    choices = [["D"] if s == "x" else ["K", "R", "D"] for s in symbols]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(range(inserts + 1), repeat=len(symbols) + 1):
            audit = "I" * gaps[0] + "".join(e + "I" * g for e, g in zip(edits, gaps[1:]))
            roles = [""]  # every way to read inserted and changed roles
            place = 0
            for e in audit:
                place += e != "I"
                more = [""] if e == "D" else ["u", "a"] if e in "IR" else [symbols[place - 1].lower()]
                roles = [r + m for r in roles for m in more]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                cost = sum(COST[e] for e in audit)
                cost += 5 * sum(e != "D" and s.isupper() for e, s in zip(edits, symbols))
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repairs_are_the_cheapest_of_all(monkeypatch):
    texts = ["".join(t) for n in (0, 1, 2, 3) for t in itertools.product("suaoxU", repeat=n)] + ["uuaaU", "sauxa", "asuau"]
    assert turns.cheapest_repairs(texts) == [all_edits(t) for t in texts]
    monkeypatch.setattr(turns, "INSERT", 1)  # cheap enough to be worth it
    monkeypatch.setitem(COST, "I", 1)
    short = [t for t in texts if len(t) < 4]
    assert turns.cheapest_repairs(short) == [all_edits(t) for t in short]


def test_rules_rebuild_the_symbols_and_change_no_result():
    rng = random.Random(2)
    texts = ["".join(rng.choice("suaoxUA") for _ in range(rng.randint(0, 60))) for _ in range(300)] + ["ua" * 4000]
    short, rules = turns.pair_rules(texts)
    known = {}
    for n, (a, b) in enumerate(rules):
        known[chr(turns.FIRST_RULE + n)] = known.get(a, a) + known.get(b, b)
    assert rules and ["".join(known.get(c, c) for c in t) for t in short] == texts
    assert turns.cheapest_repairs(texts)[:40] == [turns.cheapest_repairs([t])[0] for t in texts[:40]]
    assert turns.cheapest_repairs(texts)[-1] == (0, "K" * 8000)


def test_ropes_compare_as_their_strings():
    rng = random.Random(3)
    ropes = []
    for _ in range(200):
        text = "".join(rng.choice("DK") for _ in range(rng.randint(0, 6)))
        cut = rng.randint(0, len(text))
        left, right = turns.EMPTY, turns.EMPTY
        for sign in text[:cut]:
            left = turns.join(left, turns.letter(sign))
        for sign in reversed(text[cut:]):
            right = turns.join(turns.letter(sign), right)
        ropes.append((text, turns.join(left, right)))
    for (a, x), (b, y) in itertools.product(ropes, repeat=2):
        assert turns.spelled(x) == a and turns.before(x, y) == (a < b)


def test_faults_and_mended_turns(spark):
    rows = [(1, 0, "user", "Hi there.", "clash", 7), (1, 1, "assistant", "Hello!", "clash", 7),
            (1, 3, "assistant", "Hello!", "clash", 7), (1, 4, "user", " \n", "clash", 7), (1, 9, "user", "So?", "clash", 7),
            (1, 9, "tool", "Yes. ", "clash", 7),
            (2, None, None, "no role.", None, None), (2, None, "user", None, None, None),
            (None, 5, "user", "cut", None, None), (None, 6, "assistant", "Fine.", None, None)]
    report, mended = turns.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in report.collect()} == {
        (1, 5, 1, 1, 0, 3, 6, "KKDDRR"), (2, 0, 1, 0, 0, 1, 4, "DD"), (None, 0, 0, 0, 1, 0, 4, "DD")}
    kept = sorted((r["conv_id"], r["place"], r["role"], r["text"]) for r in mended.collect())
    assert kept == [(1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"), (1, 3, "user", "Yes. "),
                    (1, 4, "assistant", "So?")]


def test_no_turns_give_no_conversations(spark):
    report, mended = turns.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and mended.count() == 0
