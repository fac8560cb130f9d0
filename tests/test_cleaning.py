import pytest
from pyspark.sql import functions as F

from shelfline.operators.cleaning import clean_catalog, clean_catalog_text
from tests.edge_rows import EDGE_EXPECTED, EDGE_ROWS, EDGE_SCHEMA

COLS = ["id", "brand", "category", "name", "size_value", "size_unit", "exclusive",
        "discount_percentage", "review_density"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows_clean_the_same_in_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = clean_catalog(spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)).select(*COLS).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {tuple(r) for r in out} == EDGE_EXPECTED
    assert len(out) == 6


def test_processed_columns_keep_raw_order_and_renames(spark):
    out = clean_catalog(spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA))
    assert out.columns == ["id", "brand", "category", "name", "size", "rating", "number_of_reviews",
                           "liked", "currentPrice", "originalPrice", "exclusive", "size_value",
                           "size_unit", "discount_percentage", "review_density"]
    assert dict(out.dtypes)["number_of_reviews"] == "double"
    assert dict(out.dtypes)["exclusive"] == "boolean"


def test_price_as_text_keeps_only_plain_numbers(spark):
    rows = [(1, "a", "b", "n", "1 oz", 4.0, 1, 1, p, 5.0, 0) for p in ("12.5", "$12", "", "NaN")]
    schema = EDGE_SCHEMA.replace("price double, value_price", "price string, value_price")
    out = clean_catalog(spark.createDataFrame(rows, schema)).select("currentPrice").collect()
    assert [r[0] for r in out] == [12.5]


def test_case_sensitive_presence_leaves_other_spellings_alone(spark):
    df = spark.createDataFrame(EDGE_ROWS[:1], EDGE_SCHEMA).withColumn("Limited_Edition", F.lit(1))
    out = clean_catalog(df)
    assert "Limited_Edition" in out.columns


def test_text_feed_reads_numbers_and_flags_strictly(spark):
    schema = ", ".join(f"{c} string" for c in (
        "id", "brand", "category", "name", "size", "rating", "number_of_reviews", "love", "price",
        "value_price", "online_only", "exclusive"))
    # Text values below are made up for the test.
    rows = [
        (" P1", " X ", "Y", "n", "1 oz", " 4.5 ", "1,504", "10", "15.00", "$20", "yes", "N"),
        ("2", "X", "Y", "n", "1 oz", "4,5", "3", "1", "15", "20", "1", "0"),
        ("3", "X", "Y", "n", "1 oz", "4", "3", "0", "1e1", "20", "TRUE", "maybe"),
        ("4", "X", "Y", "n", "1 oz", "nan", "3", "1", "15", "20", "t", "f"),
        ("5", "X", "Y", "n", "1 oz", "4", "3", "1", "N/A", "20", "t", "f"),
    ]
    out = {r["id"]: r for r in clean_catalog_text(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {" P1", "3"}
    assert out[" P1"]["rating"] == 4.5 and out[" P1"]["number_of_reviews"] is None
    assert out[" P1"]["originalPrice"] is None and out[" P1"]["online_only"] is True
    assert out[" P1"]["exclusive"] is False and out[" P1"]["brand"] == "x"
    assert out["3"]["currentPrice"] == 10.0 and out["3"]["exclusive"] is None
    assert out["3"]["review_density"] is None
