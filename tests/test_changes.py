"""Change feed, gap filling, lasting keys, backfill and recommendations; all rows are made up for the tests."""

import datetime
import math
import random

import pytest

from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.operators.changes import repair_missing
from shelfline.operators.recommend import most_similar
from shelfline.plans import star_history
from shelfline.plans.transform import backfill, read_backfilled
from shelfline.sql import with_views
from tests.compare import assert_same, multiset

TABLES = ["catalog_raw"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name, sql", [("load_star_schema_history", "over_lasting_fact"),
                                       ("backfill_processed_history", "over_backfilled_days"),
                                       ("similar_products", "over_similar_products")])
def test_job_matches_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), with_views(sql), folder, TABLES)


def test_repaired_rows_match_sql(spark, folder):
    found = jobs.repair_quarantined_rows(spark, folder)
    columns = ["snapshot", "landed_at", "id", "brand", "category", "name", "rating", "currentPrice", "filled_columns"]
    assert_same(found.select(*columns), with_views("over_repaired_rows"), folder, TABLES)
    assert found.columns == [*jobs.clean_catalog(spark, folder).columns, "filled_columns"]


def test_replaying_the_feed_rebuilds_every_day(spark, folder):
    feed = jobs.catalog_change_feed(spark, folder).collect()
    values = [c for c in feed[0].asDict() if c not in ("snapshot_date", "operation", "changed_columns")]
    days = {}
    for r in jobs._reps(spark, folder).withColumn("day", F.to_date(F.right("snapshot", F.lit(10)))).collect():
        days.setdefault(r["day"], []).append(tuple(r[c] for c in values))
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    events = {}
    for r in feed:
        events.setdefault(r["snapshot_date"], []).append(r)
    assert set(events) <= set(days)
    table = {}
    for day in sorted(days):
        for r in events.get(day, []):
            new = tuple(r[c] for c in values)
            if r["operation"] == "delete":
                del table[r["id"]]
                assert set(new[1:]) == {None}
                continue
            assert (r["id"] in table) == (r["operation"] == "update")
            if r["operation"] == "update":
                old = table[r["id"]]
                assert r["changed_columns"] == sorted(c for c, a, b in zip(values, old, new) if not same(a, b)) != []
            table[r["id"]] = new
        assert multiset(table.values()) == multiset(days[day])


RAW = ("snapshot string, landed_at timestamp, id bigint, brand string, category string, name string, size string, rating double, "
       "number_of_reviews bigint, love bigint, price double, value_price double, online_only bigint, exclusive bigint")


def raw_row(day, key, brand="A", category="c", price=1.0, rating=4.0, **other):
    at = datetime.datetime(2025, 1, day)
    return (f"raw_2025-01-{day:02d}", at, key, brand, category, other.get("name"), None, rating, 1, 2, price, 2.0, 0, 0)


def test_gaps_take_the_newest_earlier_value(spark):
    rows = [raw_row(1, 7, "old", price=5.0), raw_row(2, 7, "b"), raw_row(2, 7, "a", price=None), raw_row(3, 7, None, price=float("nan")),
            raw_row(3, 7, "same day"), raw_row(4, 7, None, rating=None), raw_row(1, 8, None), raw_row(2, 8, "later"),
            raw_row(1, 9, "  "), raw_row(2, 9, None), raw_row(2, 9, None), raw_row(3, None, None)]
    found = repair_missing(spark.createDataFrame(rows, RAW)).collect()
    assert sorted((r["id"], r["snapshot"][-2:], r["brand"], r["currentPrice"], r["rating"], r["filled_columns"]) for r in found) == [
        (7, "02", "a", 5.0, 4.0, ["price"]), (7, "03", "a", 1.0, 4.0, ["brand", "price"]), (7, "04", "same day", 1.0, 4.0, ["brand", "rating"]),
        (9, "02", "", 1.0, 4.0, ["brand"]), (9, "02", "", 1.0, 4.0, ["brand"])]


def test_keys_last(spark, scratch):
    """Day by day, repeated days and all at once give one set of keys and facts."""
    rows = [raw_row(d, k, brand=f"brand {(k * 7 + d) % 9}", category=f"c{(k + d) % 4}") for d in range(1, 5) for k in range(6)]
    from shelfline.operators.cleaning import clean_catalog
    processed = clean_catalog(spark.createDataFrame(rows, RAW))
    star_history.load_days(processed, f"{scratch}/whole")
    facts = []
    for day in (1, 2, 2, 3, 1, 4):
        before = {tuple(r) for r in star_history.read_dimension(spark, f"{scratch}/daily", "dim_brand").collect()} if facts else set()
        star_history.load_days(processed.where(F.col("snapshot") == f"raw_2025-01-{day:02d}"), f"{scratch}/daily")
        assert before <= {tuple(r) for r in star_history.read_dimension(spark, f"{scratch}/daily", "dim_brand").collect()}
        facts.append(day)
    for read in (star_history.read_fact, star_history.read_products):
        assert multiset(read(spark, f"{scratch}/daily").collect()) == multiset(read(spark, f"{scratch}/whole").collect())
    keys = [r["brand_id"] for r in star_history.read_dimension(spark, f"{scratch}/daily", "dim_brand").collect()]
    assert sorted(keys) == list(range(9))


def test_backfill_keeps_the_table_of_a_failing_day(spark, scratch):
    zone = f"{scratch}/history"
    first = [raw_row(1, 1), raw_row(2, 2), raw_row(3, 3, rating=9.0), raw_row(4, 4, brand=None)]
    report = lambda rows: {r[0][-2:]: tuple(r)[1:] for r in backfill(spark.createDataFrame(rows, RAW), zone).collect()}
    assert report(first) == {"01": ("written", 1, 0), "02": ("written", 1, 0), "03": ("rejected", 1, 1), "04": ("written", 0, 0)}
    assert report([*first, raw_row(1, 5, price=-1.0), raw_row(2, 6)])["01"] == ("rejected", 2, 1)
    ids = lambda day: sorted(r["id"] for r in read_backfilled(spark, zone, f"raw_2025-01-{day}").collect())
    assert (ids("01"), ids("02"), ids("03"), ids("04")) == ([1], [2, 6], [], [])


def test_similar_products_on_copies_and_common_items(spark):
    """A hot item, a large group of copies, and sets that share nothing."""
    sets = [["water"]] * 9 + [["water", "oil", f"x{n}"] for n in range(12)] + [["gold"], ["a", "b", "c", "d"], ["a", "b", "c"]]
    rows = [(n, "c" if n != 3 else "other", s) for n, s in enumerate(sets)] + [(90, None, ["water"]), (91, "c", []), (92, "c", None)]
    found = {}
    for r in most_similar(spark.createDataFrame(rows, "id bigint, category string, items array<string>")).collect():
        found.setdefault(r["id"], []).append((r["rank"], r["similar_id"], r["similarity"]))
    want = {}
    for i, c, s in rows:
        near = sorted((-len({*s} & {*t}) / len({*s} | {*t}), j) for j, d, t in rows if c and c == d and i != j and s and t and {*s} & {*t})
        if near:
            want[i] = [(n, j, pytest.approx(-v)) for n, (v, j) in enumerate(near[:5], 1)]
    assert {i: sorted(v) for i, v in found.items()} == want


def test_similar_products_of_a_category_in_blocks(spark):
    """Every set shares items with nearly every other one, so all pairs count; blocks of any size find the same."""
    rng = random.Random(5)
    rows = [(n, "c", sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 9)))) for n in range(120)]
    products = spark.createDataFrame(rows, "id bigint, category string, items array<string>")
    want = set()
    for i, _, s in rows:
        near = sorted((-len({*s} & {*t}) / len({*s} | {*t}), j) for j, _, t in rows if i != j and {*s} & {*t})
        want |= {(i, n, j, -v) for n, (v, j) in enumerate(near[:5], 1)}
    for block in (7, 50, 4096):
        assert {tuple(r) for r in most_similar(products, block=block).collect()} == want
