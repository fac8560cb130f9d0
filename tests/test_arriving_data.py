"""Data that arrives over time or in odd files: nothing is lost, mixed or counted twice."""

import pytest
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline.operators.brands import alias_key
from shelfline.operators.cleaning import clean_catalog
from shelfline.operators.history import latest_product_state
from shelfline.operators.similarity import near_duplicate_groups
from shelfline.plans.current import upsert_snapshots
from shelfline.sources.storage import publish
from shelfline.streaming import catalog_streams as S


def _listing(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


def test_publishing_into_the_source_is_refused(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/processed")
    source = spark.read.parquet(f"{scratch}/processed")
    for inside in (f"{scratch}/processed", scratch):
        with pytest.raises(ValueError, match="overlaps"):
            publish(source, inside, "processed")
    assert publish(source, f"{scratch}/lake", "processed")


def test_long_chain_of_names_is_one_group(spark):
    name = lambda i: " ".join(f"w{k}" for k in range(i, i + 12))
    rows = spark.createDataFrame([(i, "b", name(i)) for i in range(150)], "id bigint, brand string, name string")
    groups = near_duplicate_groups(rows).collect()
    assert len(groups) == 150 and {r.group_id for r in groups} == {0}


def test_brand_aliases_keep_words_whole(spark):
    names = {"Zinc": "zinc", "Taco.": "taco.", "İstanbul": "istanbul", "Acme  Inc": "acme", "Été Co.": "ete"}
    frame = spark.createDataFrame([(n,) for n in names], "brand string")
    assert {r.brand: r.k for r in frame.select("brand", alias_key(F.col("brand")).alias("k")).collect()} == names


def test_current_table_takes_later_and_late_rows(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/catalog_raw.parquet")
    days = [r[0] for r in raw.select(C.SNAPSHOT_COL).distinct().orderBy(C.SNAPSHOT_COL).limit(2).collect()]
    two = raw.where(F.col(C.SNAPSHOT_COL).isin(days) & F.col("id").isNotNull())
    first = two.where(F.col(C.SNAPSHOT_COL) == days[0])
    late = first.agg(F.max("id")).first()[0]
    bag = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    for rows in (first.where(F.col("id") != late), two.where(F.col("id") != late), two):
        assert bag(upsert_snapshots(rows, f"{scratch}/current")) == bag(latest_product_state(clean_catalog(rows)))


def test_streams_keep_rows_that_come_weeks_late_or_tied(spark, scratch):
    schema = f"{C.SNAPSHOT_COL} string, {C.LANDED_AT_COL} timestamp, id bigint"
    batches = [[("raw_export_2025-03-20", "2025-03-21 01:00:00", 1)], [("raw_export_2025-03-20", "2025-03-21 01:00:00", 2)],
               [("raw_export_2025-03-01", "2025-03-01 05:00:00", 3), ("raw_export_2025-03-20", "2025-03-21 01:00:00", 1)]]
    for batch in batches:
        frame = spark.createDataFrame(batch, f"{C.SNAPSHOT_COL} string, at string, id bigint")
        frame.select(C.SNAPSHOT_COL, F.to_timestamp("at").alias(C.LANDED_AT_COL), "id").coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/in")
        S.run_available(S.dedupe_stream(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/c1"))
        for query in S.snapshot_counts_stream(spark, f"{scratch}/in", schema, f"{scratch}/n", f"{scratch}/late", f"{scratch}/c2"):
            S.run_available(query)
    assert sorted(r.id for r in S.read_deduplicated(spark, f"{scratch}/out").collect()) == [1, 2, 3]
    counts = {r.snapshot_date.day: (r.on_time_count, r.too_late_count) for r in S.read_snapshot_counts(spark, f"{scratch}/n").collect()}
    assert counts == {20: (3, 0), 1: (1, 0)}
