from pyspark.sql import functions as F

from shelfline.operators.quality import QualityGateError, quality_gate, rule_report, validate

NAN = float("nan")
F3_SCHEMA = ("brand string, category string, rating double, currentPrice double, "
             "originalPrice double, discount_percentage double")
F3_ROWS = [
    ("a", "x", 0.0, 0.0, 0.0, None),
    ("a", "x", 5.0, 1.0, None, None),
    (None, "x", 5.5, -1.0, 2.0, 150.0),
    ("a", None, -0.5, 1.0, -2.0, 150.0),
    ("a", "x", NAN, 1.0, 1.0, 0.0),
]


def _report(df):
    return {r["rule"]: (r["unexpected_count"], r["success"]) for r in validate(df).collect()}


def test_failing_rules_are_counted(spark):
    got = _report(spark.createDataFrame(F3_ROWS, F3_SCHEMA))
    assert got == {
        "brand_not_null": (1, False),
        "rating_between_0_and_5": (2, False),
        "currentPrice_at_least_0": (1, False),
        "originalPrice_at_least_0": (1, False),
        "discount_percentage_is_float": (0, True),
        "category_not_null": (1, False),
    }


def test_missing_counts_nan_as_missing(spark):
    rows = {r["rule"]: r for r in validate(spark.createDataFrame(F3_ROWS, F3_SCHEMA)).collect()}
    assert rows["rating_between_0_and_5"]["missing_count"] == 1
    assert rows["originalPrice_at_least_0"]["missing_count"] == 1
    assert rows["brand_not_null"]["element_count"] == 5


def test_first_two_rows_pass(spark):
    assert all(ok for _, ok in _report(spark.createDataFrame(F3_ROWS[:2], F3_SCHEMA)).values())


def test_text_discount_fails_type_rule(spark):
    df = spark.createDataFrame(F3_ROWS[:2], F3_SCHEMA).withColumn(
        "discount_percentage", F.lit("1.0"))
    assert _report(df)["discount_percentage_is_float"] == (2, False)


def test_empty_table_passes(spark):
    assert all(ok for _, ok in _report(spark.createDataFrame([], F3_SCHEMA)).values())


def test_one_bad_row_after_many_good_fails_the_gate(spark):
    good = spark.range(5000).select(F.lit("a").alias("brand"), F.lit("x").alias("category"),
                                    F.lit(4.0).alias("rating"), F.lit(1.0).alias("currentPrice"),
                                    F.lit(2.0).alias("originalPrice"),
                                    F.lit(50.0).alias("discount_percentage"))
    bad = spark.createDataFrame([("a", "x", 9.0, 1.0, 2.0, 50.0)], F3_SCHEMA)
    try:
        quality_gate(good.unionByName(bad))
    except QualityGateError as e:
        assert [r["rule"] for r in e.failed] == ["rating_between_0_and_5"]
    else:
        raise AssertionError("gate passed")


def test_grouped_report_has_six_rows_per_group(spark):
    df = spark.createDataFrame(F3_ROWS, F3_SCHEMA)
    assert rule_report(df, by=["category"]).count() == 12  # groups: "x" and null


def test_split_quarantine_passes_good_rows(spark):
    from shelfline.operators.quality import split_quarantine
    from tests.edge_rows import EDGE_ROWS, EDGE_SCHEMA

    raw = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    typed = raw.withColumnsRenamed({"price": "currentPrice", "value_price": "originalPrice",
                                    "love": "liked"})
    passing, set_aside = split_quarantine(typed, ["id", "name"])
    reasons = {r["id"]: r["reasons"] for r in set_aside.collect()}
    assert reasons == {6: ["brand_missing"], 7: ["category_missing"], 8: ["rating_missing"],
                       9: ["price_missing"], 10: ["price_missing"], 11: ["rating_missing"]}
    assert sorted(r["id"] for r in passing.collect()) == [1, 2, 3, 4, 4, 5]
