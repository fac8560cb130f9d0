"""Streams against their batch results on small invented arrivals, stopped and restarted."""

import datetime as dt
import math

from shelfline.operators.cleaning import clean_catalog
from shelfline.operators.history import latest_product_state
from shelfline.operators.quality import rule_report
from shelfline.plans.current import read_current
from shelfline.streaming import catalog_streams as S
from tests.edge_rows import EDGE_ROWS, EDGE_SCHEMA

SCHEMA = "snapshot string, landed_at timestamp, " + EDGE_SCHEMA


def _arrivals():
    """Three daily exports; one row of the first lands five days late; one exact repeat."""
    files = []
    for day in (1, 2, 3):
        snap = f"raw_export_2025-03-0{day}"
        rows = [(snap, dt.datetime(2025, 3, day, 2, i), *r) for i, r in enumerate(EDGE_ROWS)]
        files.append(rows)
    files[0].append(files[0][0])
    late = ("raw_export_2025-03-01", dt.datetime(2025, 3, 6, 1), *EDGE_ROWS[1])
    files.append([late])
    return files


def _run(spark, folder, start):
    files = _arrivals()
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival_{i:03d}")
        if i in (1, len(files) - 1):
            queries = start()
            for q in queries if isinstance(queries, list) else [queries]:
                S.run_available(q)


def _all_rows(spark):
    return spark.createDataFrame([r for f in _arrivals() for r in f], SCHEMA)


def _bag(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_clean_stream_equals_batch(spark, scratch):
    _run(spark, f"{scratch}/in", lambda: S.clean_stream(spark, f"{scratch}/in", SCHEMA,
                                                        f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/out")
    assert _bag(got) == _bag(clean_catalog(_all_rows(spark)))


def test_dedupe_stream_drops_exact_repeats(spark, scratch):
    _run(spark, f"{scratch}/in", lambda: S.dedupe_stream(spark, f"{scratch}/in", SCHEMA,
                                                         f"{scratch}/out", f"{scratch}/ck"))
    assert _bag(S.read_deduplicated(spark, f"{scratch}/out")) == _bag(_all_rows(spark).distinct())


def test_counts_stream_counts_late_rows(spark, scratch):
    _run(spark, f"{scratch}/in", lambda: S.snapshot_counts_stream(
        spark, f"{scratch}/in", SCHEMA, f"{scratch}/counts", f"{scratch}/late", f"{scratch}/ck"))
    got = {r[0].day: (r[1], r[2]) for r in S.read_snapshot_counts(spark, f"{scratch}/counts").collect()}
    assert got == {1: (13, 1), 2: (12, 0), 3: (12, 0)}
    assert spark.read.parquet(f"{scratch}/late").count() == 1
    # The last row landed on 6 March at 1:00, an hour after the 72 hours of 3 March.
    assert {r[0].day: (r[1], r[2]) for r in S.read_final_counts(spark, f"{scratch}/counts").collect()} == {
        1: (13, 1), 2: (12, 0), 3: (12, 0)}


def test_quality_stream_equals_batch(spark, scratch):
    _run(spark, f"{scratch}/in", lambda: S.quality_stream(spark, f"{scratch}/in", SCHEMA,
                                                          f"{scratch}/q", f"{scratch}/ck"))
    got = S.read_quality(spark, f"{scratch}/q")
    want = rule_report(clean_catalog(_all_rows(spark)), by=["snapshot"])
    assert _bag(got) == _bag(want.select(*got.columns))


def test_upsert_stream_equals_latest_state(spark, scratch):
    _run(spark, f"{scratch}/in", lambda: S.upsert_stream(spark, f"{scratch}/in", SCHEMA,
                                                         f"{scratch}/cur", f"{scratch}/ck"))
    got = read_current(spark, f"{scratch}/cur")
    want = latest_product_state(clean_catalog(_all_rows(spark)))
    assert _bag(got.select(*want.columns)) == _bag(want)
