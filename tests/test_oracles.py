"""Jobs compared with DuckDB SQL stating their results, over the sf0.01 and odd tables."""

import pytest

from shelfline import jobs
from shelfline import catalog as C
from shelfline.sql import load, profile_by_snapshot_sql, with_text_feed, with_views
from tests.compare import assert_same

TABLES = ["catalog_raw", "catalog_raw_text", "export_files"]

CASES = {
    "clean_catalog": lambda: load("processed_catalog"),
    "clean_catalog_text": lambda: load("processed_text_feed"),
    "read_latest_snapshot": lambda: load("latest_raw_snapshot"),
    "validate_catalog": lambda: with_views("over_processed_rule_report"),
    "quality_by_snapshot": lambda: with_views("over_rule_report_by_snapshot"),
    "transform_latest_snapshot": lambda: with_views("over_latest_processed"),
    "dim_brand": lambda: with_views("over_dim_brand"),
    "dim_category": lambda: with_views("over_dim_category"),
    "dim_product": lambda: with_views("over_dim_product"),
    "fact_reviews": lambda: with_views("over_fact_reviews"),
    "model_star_schema": lambda: with_views("over_star_schema_sizes"),
    "latest_product_state": lambda: with_views("over_current_products"),
    "upsert_snapshot_into_current": lambda: with_views("over_current_products"),
    "category_price_stats": lambda: with_views("over_category_price_stats"),
    "brand_scorecard": lambda: with_views("over_brand_scorecard"),
    "discount_distribution": lambda: with_views("over_discount_buckets"),
    "size_unit_mix_by_category": lambda: with_views("over_size_unit_mix"),
    "brand_category_rollup": lambda: with_views("over_brand_category_rollup"),
    "size_parse_audit": lambda: with_views("over_size_parse_audit"),
    "late_arrivals": lambda: load("late_arrivals"),
    "duplicate_id_conflicts": lambda: load("duplicate_id_conflicts"),
    "spelling_variants": lambda: load("spelling_variants"),
    "review_growth": lambda: with_views("over_review_growth"),
    "price_change_events": lambda: with_views("over_price_changes"),
    "promotion_runs": lambda: with_views("over_promotion_runs"),
    "product_history_scd2": lambda: with_views("over_product_versions"),
    "brand_daily_price_index": lambda: with_views("over_brand_daily_price_index"),
    "top_products_per_category": lambda: with_views("over_top_products_per_category"),
    "most_reviewed_products": lambda: with_views("over_most_reviewed"),
    "ingredient_frequency": lambda: with_views("over_ingredient_frequency"),
    "new_and_discontinued_products": lambda: load("new_and_discontinued_products"),
    "text_feed_parse_failures": lambda: load("text_feed_parse_failures"),
    "quarantine_rejected_rows": lambda: load("quarantined_rows"),
    "quarantine_by_reason": lambda: load("quarantine_by_reason"),
    "price_outliers_by_category": lambda: with_views("over_price_outliers"),
    "category_inflation_index": lambda: with_views("over_category_inflation"),
    "unit_price_comparison": lambda: with_views("over_unit_prices"),
    "catalog_search_index": lambda: with_views("over_search_index"),
    "repair_product_ids": lambda: load("mistaken_ids"),
    "unified_processed_catalog": lambda: with_text_feed("over_unified_feeds"),
    "transform_latest_text_snapshot": lambda: with_text_feed("over_latest_text_processed"),
    "gate_verdict_by_snapshot": lambda: with_views("over_gate_verdicts"),
    "publish_processed": lambda: with_views("over_published_count"),
    "fact_reviews_daily": lambda: with_views("over_daily_fact"),
    "snapshot_row_reconciliation": lambda: load("snapshot_reconciliation"),
    "profile_by_snapshot": lambda: profile_by_snapshot_sql(
        [(C.SNAPSHOT_COL, "string"), (C.LANDED_AT_COL, "timestamp")]
        + [(c, C.RAW_TYPES[c]) for c in C.RAW_COLUMNS]),
}

SLOW = {"upsert_snapshot_into_current"}


@pytest.mark.parametrize("name", ["clean_catalog", "clean_catalog_text", "validate_catalog",
                                  "price_change_events", "discount_distribution"])
def test_job_matches_sql_without_ansi(spark, sf001, name):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same(getattr(jobs, name)(spark, sf001), CASES[name](), sf001, TABLES)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_profile_table_counts_every_column(spark, sf001):
    from shelfline.operators.quality import profile_table

    raw = spark.read.parquet(f"{sf001}/catalog_raw.parquet")
    rows = profile_table(raw).collect()
    assert [r["column_name"] for r in rows] == raw.columns
    assert {r["row_count"] for r in rows} == {raw.count()}
    assert next(r for r in rows if r["column_name"] == "id")["null_count"] == raw.where("id is null").count()
