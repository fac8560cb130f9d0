"""Published versions: whole, in order, switched by name, and never changed."""

import pytest

from shelfline.plans import versions as V

SCHEMA = "snapshot string, id bigint, name string"


def _bag(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_versions_switch_and_roll_back(spark, scratch):
    # Invented rows with a repeat, nulls and a name that needs escaping.
    rows = [("day 1/a", 1, "x"), ("day 1/a", 1, "x"), ("day-2", 2, None), ("day-2", None, "y")]
    uri = f"{scratch}/lake"
    frame = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(ValueError):
        V.publish_versions(frame, None)
    V.publish_versions(frame, uri)
    V.publish_versions(frame.repartition(3), uri)  # unchanged: no new version
    assert _bag(V.published_versions(spark, uri)) == [(1, "day 1/a", 2, False), (2, "day-2", 2, True)]
    assert _bag(V.read_published(spark, uri)) == sorted(rows[2:], key=repr)
    V.roll_back(spark, uri, 1)
    assert _bag(V.read_published(spark, uri)) == sorted(rows[:2], key=repr)
    V.publish_versions(spark.createDataFrame([("day-2", 3, "z")], SCHEMA), uri)
    assert [r[3] for r in V.published_versions(spark, uri).orderBy("version").collect()] == [False, False, True]
    assert _bag(V.read_published(spark, uri, 2)) == sorted(rows[2:], key=repr)
    with pytest.raises(ValueError):
        V.roll_back(spark, uri, 4)


def test_every_day_that_passes_the_gate_is_published(spark, sf0001):
    from shelfline import jobs

    verdicts = jobs.quality_by_snapshot(spark, sf0001).groupBy("snapshot").agg(
        {"unexpected_count": "sum", "element_count": "max"}).collect()
    passed = sorted((r["snapshot"], r["max(element_count)"]) for r in verdicts if not r["sum(unexpected_count)"])
    found = jobs.publish_catalog_versions(spark, sf0001).orderBy("version").collect()
    assert [tuple(r) for r in found] == [(i, s, n, i == len(passed)) for i, (s, n) in enumerate(passed, start=1)]
