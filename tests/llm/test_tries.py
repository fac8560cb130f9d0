"""Shared beginnings of conversations against plain dictionaries. All turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from shelfline.llm import tries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def beginnings(conversations):
    """The expected rows, from {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [1_000_000, 40])
def test_every_beginning_is_counted(spark, shard_turns):
    rng = random.Random(6)
    pool = [(rng.choice(["user", "assistant", ""]), text) for text in ("", "hi", "é🙂", "a longer turn", "x" * 70, "\x00", "1:")]
    made = {c: [rng.choice(pool[:2 + c % 6]) for _ in range(rng.choice([0, 1, 2, 3, 6, 30]))] for c in range(150)}
    made |= {1000 + c: made[7] + pool[:1] * 3 for c in range(60)}  # one beginning that many share, and many copies
    rows = [(c, None if i == 0 else i, r or None, t or None, "clash") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in made] + [(None,), (5,)], "conv_id bigint")
    frame = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", None)], SCHEMA)
    found = tries.shared_beginnings(frame, ids, shard_turns=shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == beginnings(made)


def test_no_conversations_give_no_rows(spark):
    assert tries.shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_holds_every_edge():
    rng = np.random.default_rng(1)
    trie, edges = tries.DoubleArray(10), {}
    state = np.zeros(1, np.int64)
    for _ in range(6):
        nodes, ids = [], []
        for node in np.unique(state):
            own = np.sort(rng.choice(5000, rng.choice([1, 1, 2, 40]), replace=False))
            nodes += [node] * len(own)
            ids += own.tolist()
        nodes, ids = np.array(nodes), np.array(ids)
        trie.add_children(nodes, ids)
        state = trie.child(nodes, ids)
        edges |= {(int(n), int(i)): int(s) for n, i, s in zip(nodes, ids, state)}
        state = rng.choice(state, min(len(state), 50), replace=False)
    assert len(set(edges.values())) == len(edges)  # no two edges share a slot
    assert all(trie.child(np.array([n]), np.array([i]))[0] == s for (n, i), s in edges.items())
