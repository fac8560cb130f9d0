from pyspark.sql import functions as F

from shelfline.operators.cleaning import clean_catalog
from shelfline.operators.modeling import build_dimension, dense_key, first_per_key
from shelfline.plans.transform import build_star_schema
from shelfline.sources.storage import read_dataset
from tests.edge_rows import EDGE_ROWS, EDGE_SCHEMA


def _processed(spark):
    return clean_catalog(spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA))


def test_star_schema_of_edge_rows(spark, scratch):
    written = {w.name: w for w in build_star_schema(_processed(spark), f"{scratch}/modeled")}
    brands = {tuple(r) for r in read_dataset(spark, written["dim_brand"].path).collect()}
    cats = {tuple(r) for r in read_dataset(spark, written["dim_category"].path).collect()}
    assert brands == {("", 0), ("acme", 1), ("birch", 2)}
    assert cats == {("mask", 0), ("perfume", 1), ("serum", 2)}
    products = {r["product_id"]: r for r in read_dataset(spark, written["dim_product"].path).collect()}
    assert len(products) == 5
    assert products[4]["product_name"] == "Kit"
    assert (products[4]["brand_id"], products[4]["category_id"]) == (2, 2)
    assert written["fact_reviews"].row_count == 6


def test_keys_do_not_depend_on_partitioning(spark):
    df = _processed(spark)
    a = {tuple(r) for r in build_dimension(df, "brand", "b", "k").collect()}
    b = {tuple(r) for r in build_dimension(df.repartition(7), "brand", "b", "k").collect()}
    assert a == b


def test_keys_follow_the_order_of_the_values(spark):
    # Invented values, including a null and repeats.
    values = spark.range(3000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("v"), (F.col("id") % 1200).cast("string"))).alias("v"))
    single = {tuple(r) for r in dense_key(values, "v", "k").collect()}
    ordered = sorted({r.v for r in values.collect()}, key=lambda v: (v is None, v))
    ranged = {(v, i) for i, v in enumerate(ordered)}
    assert single == ranged
    keys = sorted(k for _, k in single)
    assert keys == list(range(len(keys)))
    assert max(single, key=lambda t: t[1])[0] is None


def test_first_per_key_puts_nulls_last_and_nan_above_numbers(spark):
    rows = [(1, None, 1.0), (1, "a", float("nan")), (1, "a", 2.0), (2, None, None), (2, None, 3.0)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    got = {r["k"]: (r["s"], r["x"]) for r in first_per_key(df, ["k"], ["s", "x"]).collect()}
    assert got == {1: ("a", 2.0), 2: (None, 3.0)}


def test_dedupe_by_key_and_head(spark):
    from shelfline.operators.limits import head
    from shelfline.operators.modeling import dedupe_by_key, surrogate_key

    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in dedupe_by_key(df, ["k"]).collect()) == [(1, "a"), (2, None), (3, "c")]
    assert [r["k"] for r in head(df, 2, order_by=["v"]).collect()] == [1, 1]
    keys = {r["v"]: r["key"] for r in surrogate_key(df, "v", "key").collect()}
    assert keys == {"a": 0, "b": 1, "c": 2, None: 3}
