"""Robust outliers against a plain search for the smallest determinant."""

import random

import numpy as np
import pytest

from shelfline.llm import quality

SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def spark():
    from shelfline.session import local_session

    return local_session(app_name="quality-tests")


def smallest_determinant(points, share, tries=200):
    """Concentration steps with exact subsets, from many random starts."""
    rng, best = np.random.default_rng(0), np.inf
    size = int(len(points) * share)
    least = quality.LEAST_SPREAD ** 2 * (1 + quality.WIDER_BELOW / size)
    for _ in range(tries):
        core = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(30):
            spread = np.cov(core.T, bias=True) + np.eye(5) * least
            away = points - core.mean(0)
            core = points[np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away))[:size]]
        best = min(best, np.linalg.slogdet(np.cov(core.T, bias=True) + np.eye(5) * least)[1])
    return best


def test_estimate_has_the_smallest_determinant(spark):
    rng = np.random.default_rng(3)
    tied = rng.normal(0, 400, (450, 5)) @ (np.eye(5) + 0.5 * np.eye(5, k=1))
    junk = rng.normal([2500, -1500, 900, 0, 2000], 40, (130, 5))  # a dense cluster, made up for the test
    points = np.vstack([tied, junk]).round().astype(int)
    rows = [(7, i % quality.PARTS, *map(int, p)) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, "pool bigint, part int, " + ", ".join(f"{f} bigint" for f in quality.FEATURES))
    found = [quality.robust_estimates(frame.repartition(n)).collect() for n in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 1
    assert found[0][0].log_det == pytest.approx(smallest_determinant(points, 0.75), abs=0.15)
    assert abs(found[0][0].m0) < 200


def test_dense_junk_goes_and_small_pools_are_judged(spark):
    rng = random.Random(1)
    prose = lambda sign: " ".join(rng.choice(["moon", "river", "an", "Those", "walk."]) + sign for _ in range(60))
    # Invented prose; a fifth of the large source is junk of one kind, and one junk text stands in a source of its own.
    rows = [(i, prose("$%*" if i % 5 == 0 else ""), "en", "s") for i in range(500)]
    rows += [(1000, prose("$%*"), "xx", "tiny"), (1001, prose(""), "xx", "tiny"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    verdicts = [{(r.doc_id, r.kept, r.distance) for r in quality.quality_verdicts(docs.repartition(n)).collect()}
                for n in (2, 9)]
    assert verdicts[0] == verdicts[1] and len(verdicts[0]) == len(rows)
    kept = {i for i, k, _ in verdicts[0] if k}
    assert 1001 in kept and 1000 not in kept and None not in kept
    assert not any(i % 5 == 0 for i in kept if i < 500) and len(kept) > 380
