"""History, similarity, estimates and gated writes, checked against brute force on small invented rows."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.operators.cleaning import clean_catalog
from shelfline.operators.history import latest_product_state
from shelfline.operators.quality import QualityGateError
from shelfline.operators.similarity import near_duplicate_groups
from shelfline.plans.current import merge_into_current, read_current, upsert_snapshots
from shelfline.plans.transform import transform_snapshot
from shelfline.sources.storage import read_dataset, write_dataset
from tests.edge_rows import EDGE_ROWS, EDGE_SCHEMA

# Invented product names for the similarity tests.
NAMES = [
    (1, "a", "Rose Mist Eau de Parfum"), (2, "a", "rose mist eau de parfum"),
    (3, "a", "Rose Mist Eau de Parfum Spray"), (4, "a", "Rose Mist Eau de Parfum Spray Mini"),
    (5, "b", "Rose Mist Eau de Parfum"), (6, "a", "Lip Balm"), (7, "a", "Lip  Balm"),
    (8, "a", None), (9, None, "Lip Balm"), (10, "a", "   "), (11, "a", "Velvet Night Body Oil"),
    (12, "a", "Velvet Night Body Oil Set"), (13, "a", "Night Body Oil Set Velvet Travel"),
]


def _brute_groups(rows, t=0.8):
    toks = {i: set((n or "").lower().split()) for i, b, n in rows}
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (i, bi, _), (j, bj, _) in itertools.combinations(rows, 2):
        if bi is None or bi != bj or not toks[i] or not toks[j]:
            continue
        if len(toks[i] & toks[j]) / len(toks[i] | toks[j]) >= t:
            parent[find(i)] = find(j)
    comps = {}
    for i, _, _ in rows:
        comps.setdefault(find(i), []).append(i)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_near_duplicates_equal_all_pairs(spark):
    df = spark.createDataFrame(NAMES, "id long, brand string, name string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in near_duplicate_groups(df).collect()}
    assert got == _brute_groups(NAMES)
    assert got[4] == (1, 4)


def test_near_duplicates_on_catalog_equal_all_pairs(spark, sf001):
    current = jobs.latest_product_state(spark, sf001).select("id", "brand", "name")
    rows = [tuple(r) for r in current.collect()]
    got = {r["id"]: (r["group_id"], r["group_size"])
           for r in jobs.near_duplicate_products(spark, sf001).collect()}
    assert got == _brute_groups(rows)


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/catalog_raw.parquet")
             .where("id is not null and brand is not null")
             .groupBy(F.lower(F.btrim("brand", F.lit(" ")))).agg(F.count_distinct("id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_products_per_brand(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_price_quantiles_meet_rank_bounds(spark, sf001):
    prices = {}
    for r in jobs.clean_catalog(spark, sf001).select("category", "currentPrice").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_price_quantiles_by_category(spark, sf001).collect():
        ps = prices[r["category"]]
        n = len(ps)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = r[name]
            assert v in ps
            assert sum(p <= v for p in ps) >= (q - 0.01) * n
            assert sum(p < v for p in ps) <= (q + 0.01) * n


def _snapshots(spark):
    rows = []
    for s, day in (("raw_export_2025-03-01", 1), ("raw_export_2025-03-02", 2), ("raw_export_2025-03-03", 3)):
        for r in EDGE_ROWS:
            rows.append((s, dt.datetime(2025, 3, day, 2), *r[:8], r[8] + day if r[8] == r[8] and r[8] is not None else r[8], *r[9:]))
    schema = "snapshot string, landed_at timestamp, " + EDGE_SCHEMA
    return spark.createDataFrame(rows[len(EDGE_ROWS):] + rows[:len(EDGE_ROWS)], schema)


def test_upsert_in_any_order_equals_latest_state(spark, scratch):
    raw = _snapshots(spark).where(F.col("id") != 2)
    expected = {tuple(r) for r in latest_product_state(clean_catalog(raw)).collect()}
    names = ["raw_export_2025-03-03", "raw_export_2025-03-01", "raw_export_2025-03-02"]
    got = upsert_snapshots(raw, f"{scratch}/a", order=names)
    assert {tuple(r) for r in got.select(*got.columns).collect()} == expected
    again = upsert_snapshots(raw, f"{scratch}/a", order=names[:1])
    assert {tuple(r) for r in again.collect()} == expected
    # A merge repeated after the log says it is done (a stop before the log entry) changes nothing.
    merge_into_current(clean_catalog(raw.where(F.col("snapshot") == names[0])), f"{scratch}/a", "again")
    assert {tuple(r) for r in read_current(spark, f"{scratch}/a").collect()} == expected


def test_failed_gate_leaves_earlier_output(spark, scratch):
    good = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    first = transform_snapshot(good, "s", f"{scratch}/processed")
    bad = good.withColumn("rating", F.lit(9.0))
    with pytest.raises(QualityGateError):
        transform_snapshot(bad, "s", f"{scratch}/processed")
    assert read_dataset(spark, first.path).count() == 6


def test_rewriting_one_date_leaves_other_dates(spark, scratch):
    df = spark.createDataFrame([(dt.date(2025, 3, d), i) for d in (1, 2) for i in range(3)],
                               "snapshot_date date, v int")
    path = write_dataset(df, f"{scratch}/fact", partition_by=["snapshot_date"])
    write_dataset(spark.createDataFrame([(dt.date(2025, 3, 2), 9)], "snapshot_date date, v int"),
                  path, partition_by=["snapshot_date"], dynamic=True)
    got = sorted((r["snapshot_date"].day, r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 0), (1, 1), (1, 2), (2, 9)]
