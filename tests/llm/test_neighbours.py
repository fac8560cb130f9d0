"""The neighbour index against a comparison with every vector, on vectors made up for the tests."""

import numpy as np
import pytest

from shelfline.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, id string, rank int"


def all_pairs(rows, query, count):
    """The true neighbours: (id, score), largest product first, ties by id."""
    vector = dict(rows)[query]
    found = [(-float(np.dot(np.float64(v), np.float64(vector))), i) for i, v in rows if i != query and len(v) == len(vector)]
    return [(i, -s) for s, i in sorted(found)[:count]]


@pytest.fixture(scope="module")
def rows():
    """Clusters, one large group of copies, and vectors of very different lengths."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    near = [centres[i % 12] + 0.3 * rng.normal(size=16) for i in range(900)]
    near += [near[5]] * 150 + [v * (1 + i % 7) for i, v in enumerate(near[:100])]
    return [(i, np.float32(v).tolist()) for i, v in enumerate(near)] + [(5000 + i, [1.0, float(i)]) for i in range(4)]


def found(spark, rows, queries, **options):
    frame = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA)
    index = neighbours.build_index(frame, **options)
    result = {}
    for r in nearest_of(index, frame, queries).collect():
        result.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    return {q: sorted(v) for q, v in result.items()}


def nearest_of(index, frame, queries):
    return neighbours.nearest_neighbours(index, frame.where(frame["vec_id"].isin(queries)))


def test_most_true_neighbours_are_found(spark, rows):
    queries = [*range(0, 1150, 23), 5000, 5003]
    result = found(spark, rows, queries, shard_rows=300)
    hits = total = 0
    for q in queries:
        true = all_pairs(rows, q, 20)
        got = result[q]
        assert [rank for rank, _, _ in got] == list(range(1, len(true) + 1))
        assert [(i, s) for _, i, s in got] == sorted([(i, s) for _, i, s in got], key=lambda x: (-x[1], x[0]))
        for _, i, score in got:
            assert i != q and score == pytest.approx(float(np.dot(np.float64(dict(rows)[i]), np.float64(dict(rows)[q]))), abs=1e-12)
        hits += len({i for i, _ in true} & {i for _, i, _ in got})
        total += len(true)
    assert hits / total > 0.97


def test_copies_come_in_the_order_of_ids(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100 + i, [0.5, 0.5]) for i in range(3)]
    result = found(spark, rows, [0, 30, 101])
    assert [i for _, i, _ in result[0]] == list(range(1, 21))
    assert [i for _, i, _ in result[30]] == list(range(20))
    assert [i for _, i, _ in result[101]] == [*range(20)]


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [1.0, -inf]),
            (8, [None, 1.0]), (None, [1.0, 0.0]), (2, [0.9, 0.1]), (9, [1.0])]
    result = found(spark, rows, [1, 3, 5, 6, 7, 8, 9])
    assert {q: [i for _, i, _ in v] for q, v in result.items()} == {1: [2]}


def test_an_empty_table_finds_nothing(spark):
    assert found(spark, [], [1]) == {}
