"""Catalog jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the catalog tables as ``<table>.parquet``. Jobs that write
datasets put them in a fresh run folder under the session's shared
checkpoint folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import catalog as C
from shelfline import tables
from shelfline.functions import (
    export_date,
    flag_from_text,
    is_missing,
    normalize_text,
    number_from_text,
)
from shelfline.operators import brands as BR
from shelfline.operators import changes as CH
from shelfline.operators import classify as CL
from shelfline.operators import history as H
from shelfline.operators import identity as ID
from shelfline.operators import prices as PR
from shelfline.operators import quality
from shelfline.operators import reports as R
from shelfline.operators import similarity as SIM
from shelfline.operators.cleaning import (
    cast_numeric,
    clean_catalog as clean_typed,
    clean_catalog_text as clean_text,
    rename_columns,
    unify_feeds,
)
from shelfline.operators.limits import stable_sample
from shelfline.operators.recommend import most_similar
from shelfline.operators.search import search_index
from shelfline.plans import current as CU
from shelfline.plans import refresh as RF
from shelfline.plans import register as RG
from shelfline.plans import star_history as SH
from shelfline.plans import transform as T
from shelfline.plans import versions as V
from shelfline.sources import exports as X
from shelfline.session import run_dir
from shelfline.sources.storage import read_dataset, rows_of_latest, write_dataset


# ---------------------------------------------------------------- cleaning


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable raw row in processed form (renamed, typed, normalized, derived)."""
    return clean_typed(tables.catalog_raw(spark, folder))


def clean_catalog_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text-typed feed in processed form, numbers and flags read strictly from text."""
    return clean_text(tables.catalog_raw_text(spark, folder))


def unified_processed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' processed rows in one table with a bigint id and the feed of origin."""
    unified = unify_feeds(clean_catalog(spark, folder), clean_catalog_text(spark, folder))
    path = f"{run_dir(spark, 'unified')}/processed_unified"
    write_dataset(unified, path)
    return read_dataset(spark, path)


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the snapshot whose name is greatest by code-point order."""
    return rows_of_latest(tables.catalog_raw(spark, folder), C.SNAPSHOT_COL)[1]


# ---------------------------------------------------------------- quality


def validate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The six quality rules over every processed row: counts and pass/fail per rule."""
    return quality.validate(clean_catalog(spark, folder))


def quality_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The six rules evaluated separately for each snapshot, in one grouped aggregate."""
    return quality.rule_report(clean_catalog(spark, folder), by=[C.SNAPSHOT_COL])


def gate_verdict_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: processed rows, whether the gate passes, and the rules it breaks."""
    return quality.gate_verdicts(quality_by_snapshot(spark, folder), [C.SNAPSHOT_COL])


def profile_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot and column: position, type, rows and nulls (NaN is not null)."""
    raw = tables.catalog_raw(spark, folder)
    return quality.profile_columns(raw, by=[C.SNAPSHOT_COL])


def _typed_for_quarantine(raw: DataFrame) -> DataFrame:
    return cast_numeric(rename_columns(raw, C.RENAMES), C.NUMERIC)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that cleaning drops or that break a range rule, with sorted reasons.

    The quarantine table and the remaining good rows (cleaned, unchanged) are
    both written; the quarantine table is returned.
    """
    raw = tables.catalog_raw(spark, folder)
    passing, set_aside = quality.split_quarantine(
        _typed_for_quarantine(raw), [C.SNAPSHOT_COL, C.LANDED_AT_COL, "id", "name"])
    root = run_dir(spark, "quarantine")
    write_dataset(set_aside, f"{root}/quarantine")
    good = clean_typed(passing.withColumnsRenamed({v: k for k, v in C.RENAMES.items()}))
    write_dataset(good, f"{root}/processed_passing")
    return read_dataset(spark, f"{root}/quarantine")


# ---------------------------------------------------------------- transform, model, publish


def _transform_latest(spark: SparkSession, folder: str, root: str) -> T.WrittenDataset:
    return T.transform_latest_snapshot(tables.catalog_raw(spark, folder), f"{root}/processed")


def transform_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the newest snapshot, gate it on all six rules, write it, return what was written."""
    root = run_dir(spark, "transform")
    written = _transform_latest(spark, folder, root)
    return read_dataset(spark, written.path)


def transform_latest_text_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The same gated transform for the newest snapshot of the text-typed feed."""
    root = run_dir(spark, "transform_text")
    written = T.transform_latest_snapshot(tables.catalog_raw_text(spark, folder),
                                          f"{root}/processed", cleaner=clean_text)
    return read_dataset(spark, written.path)


def validation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """At most 5,000 processed rows of the newest snapshot, the same rows on every run.

    Rows are ordered by a hash of all their values (ties by the values) and
    the first 5,000 are taken with a per-task top-k, so no task holds more.
    """
    return stable_sample(transform_latest_snapshot(spark, folder), 5000)


def _model(spark: SparkSession, folder: str) -> tuple[str, list[T.WrittenDataset]]:
    root = run_dir(spark, "model")
    processed = _transform_latest(spark, folder, root)
    written = T.build_star_schema(read_dataset(spark, processed.path), f"{root}/modeled")
    return root, written


def model_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four star-schema tables from the newest processed snapshot; report sizes."""
    _, written = _model(spark, folder)
    return T.written_report(spark, written, "table_name")


def _model_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    _, written = _model(spark, folder)
    path = next(w.path for w in written if w.name == table)
    return read_dataset(spark, path)


def dim_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized brands of the newest processed snapshot with dense keys."""
    return _model_table(spark, folder, C.DIM_BRAND)


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized categories of the newest processed snapshot with dense keys."""
    return _model_table(spark, folder, C.DIM_CATEGORY)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product id with attributes and brand and category keys."""
    return _model_table(spark, folder, C.DIM_PRODUCT)


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One review fact row per processed row of the newest snapshot."""
    return _model_table(spark, folder, C.FACT_REVIEWS)


def publish_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the newest processed snapshot to a storage URI, twice, leaving one copy.

    The destination here is a ``lake`` folder in the run folder; any URI
    Spark can write works the same way.
    """
    root = run_dir(spark, "publish")
    processed = _transform_latest(spark, folder, root)
    lake = f"{root}/lake"
    result = None
    for _ in range(2):
        result = T.publish_dataset(spark, processed.path, lake, processed.name)
    return T.written_report(spark, [result])


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the newest snapshot's dimensions and fact together; report the rows readable there."""
    root, written = _model(spark, folder)
    return T.written_report(spark, [T.publish_dataset(spark, w.path, f"{root}/lake", w.name) for w in written])


# ---------------------------------------------------------------- history


def _reps(spark: SparkSession, folder: str) -> DataFrame:
    return H.representatives(clean_catalog(spark, folder))


def latest_product_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's processed row from the newest snapshot that contains it."""
    return H.latest_product_state(clean_catalog(spark, folder))


def product_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each product's descriptive attributes and prices, written as a table."""
    versions = H.product_versions(_reps(spark, folder))
    path = f"{run_dir(spark, 'history')}/product_history"
    write_dataset(versions, path)
    return read_dataset(spark, path)


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of current price between consecutive snapshots containing the product."""
    return H.price_changes(_reps(spark, folder))


def promotion_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive export days a product sold below its list price."""
    return H.promotion_runs(_reps(spark, folder))


def review_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and loves on each product's first and last snapshot."""
    return H.review_growth(_reps(spark, folder))


def new_and_discontinued_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: products present, first-time products and products dropped."""
    return H.catalog_churn(tables.catalog_raw(spark, folder))


def catalog_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and deleted products of every export day, with the product's new values."""
    return CH.change_feed(_reps(spark, folder))


def repair_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without brand, category, price or rating, filled from the same product's earlier exports."""
    return CH.repair_missing(tables.catalog_raw(spark, folder))


def load_star_schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day that passes the quality gate into a lasting star schema; return its fact table.

    All days but the newest are loaded together, and the newest is then added without touching them.
    """
    zone = f"{run_dir(spark, 'star-history')}/modeled"
    passing, verdicts = quality.passing_groups(clean_catalog(spark, folder), C.SNAPSHOT_COL)
    newest = max((v[C.SNAPSHOT_COL] for v in verdicts if not v["violations"]), default=None)
    for days in (F.col(C.SNAPSHOT_COL) < F.lit(newest), F.col(C.SNAPSHOT_COL) == F.lit(newest)):
        SH.load_days(passing.where(days), zone)
    return SH.read_fact(spark, zone)


def backfill_processed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed table of every day that passes the quality gate; report every day."""
    zone = f"{run_dir(spark, 'backfill')}/processed_history"
    return T.backfill(tables.catalog_raw(spark, folder), zone)


# ---------------------------------------------------------------- reports


def _latest_processed(spark: SparkSession, folder: str) -> DataFrame:
    return clean_typed(rows_of_latest(tables.catalog_raw(spark, folder), C.SNAPSHOT_COL)[1])


def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand of the newest snapshot: products, rows, rating, reviews, discount, exclusivity."""
    return R.brand_scorecard(_latest_processed(spark, folder))


def category_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per category over all processed rows: count, min, max, mean and lower median price."""
    return R.category_price_stats(clean_catalog(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-rated current products per category."""
    return R.top_products_per_category(latest_product_state(spark, folder))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 current products with the most reviews."""
    return R.most_reviewed(latest_product_state(spark, folder))


def discount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-point discount histogram of the newest processed snapshot."""
    return R.discount_buckets(_latest_processed(spark, folder))


def size_unit_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category and parsed size unit in the newest processed snapshot."""
    return R.size_unit_mix(_latest_processed(spark, folder))


def ingredient_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current products listing each ingredient."""
    return R.ingredient_frequency(latest_product_state(spark, folder))


def brand_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and products per brand and category of the newest snapshot, with subtotals."""
    return R.brand_category_rollup(_latest_processed(spark, folder))


def brand_daily_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean current and list price per brand across the snapshot history."""
    return R.brand_daily_price_index(_reps(spark, folder))


def size_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct size text with its parsed value and unit and its row count."""
    return R.size_parse_audit(clean_catalog(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: rows, late rows (over 24 h after the export date) and the largest delay."""
    return R.late_arrivals(tables.catalog_raw(spark, folder))


def duplicate_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring more than once in a snapshot, exact repeats told from conflicts."""
    return R.duplicate_id_conflicts(tables.catalog_raw(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings behind each normalized brand and category."""
    return R.spelling_variants(tables.catalog_raw(spark, folder))


def snapshot_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: raw, processed, dropped, quarantined, repeated and null-id rows."""
    raw = tables.catalog_raw(spark, folder)
    typed = _typed_for_quarantine(raw)
    usable = F.lit(True)
    for c in C.REQUIRED:
        usable = usable & ~is_missing(c, typed.schema[c].dataType)
    # The typed view renames columns; flag it, then restore the raw names.
    flagged = typed.select(
        *typed.columns,
        usable.alias("_usable"),
        (F.size(quality.quarantine_reasons(typed)) > 0).alias("_quarantined"))
    back = {new: old for old, new in C.RENAMES.items()}
    flagged = flagged.withColumnsRenamed({n: o for n, o in back.items() if n in flagged.columns})
    return R.snapshot_reconciliation(flagged, raw.columns)


def fact_reviews_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Review fact over all snapshots, stored partitioned by export date.

    The whole history is written once; then the newest date is rewritten
    alone with dynamic partition overwrite, leaving every other date as it was.
    """
    processed = clean_catalog(spark, folder)
    fact = processed.select(export_date(C.SNAPSHOT_COL).alias("snapshot_date"),
                            F.col("id").alias("product_id"), "rating", "number_of_reviews",
                            "liked", "review_density")
    path = f"{run_dir(spark, 'fact_daily')}/fact_reviews_daily"
    write_dataset(fact, path, partition_by=["snapshot_date"])
    newest = fact.agg(F.max("snapshot_date")).first()[0]
    write_dataset(fact.where(F.col("snapshot_date") == F.lit(newest)), path,
                  partition_by=["snapshot_date"], dynamic=True)
    stored = read_dataset(spark, path)
    return stored.select("snapshot_date", "product_id", "rating", "number_of_reviews",
                         "liked", "review_density")


def text_feed_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot and column of the text feed: present values and unreadable ones."""
    readers = {c: number_from_text for c in
               ("rating", "number_of_reviews", "love", "price", "value_price")}
    readers.update({c: flag_from_text for c in
                    ("online_only", "exclusive", "limited_edition", "limited_time_offer")})
    return R.parse_failures(tables.catalog_raw_text(spark, folder), readers)


# ---------------------------------------------------------------- estimates


def approx_distinct_products_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct product ids per normalized brand (HyperLogLog++, 1% relative error)."""
    raw = tables.catalog_raw(spark, folder)
    return (raw.where(F.col("id").isNotNull() & F.col("brand").isNotNull())
            .groupBy(normalize_text("brand").alias("brand"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)).cast("bigint").alias("product_count_estimate")))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quartiles and 95th percentile of current price per category."""
    q = F.percentile_approx("currentPrice", [0.25, 0.5, 0.75, 0.95], 10000)
    g = clean_catalog(spark, folder).groupBy("category").agg(q.alias("_q"))
    return g.select("category", *[F.col("_q")[i].alias(n)
                                  for i, n in enumerate(("p25", "p50", "p75", "p95"))])


# ---------------------------------------------------------------- CSV exports


def _staged_records(spark: SparkSession, folder: str, job: str) -> DataFrame:
    listing = tables.export_files(spark, folder)
    return X.stage_records(X.parse_records(listing), f"{run_dir(spark, job)}/records")


def extract_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Land every CSV export as raw_<table_name> and report per file: status, encoding, shape."""
    root = run_dir(spark, "extract")
    extracted = RF.extract_exports(tables.export_files(spark, folder), f"{root}/raw",
                                   f"{root}/_staging/records")
    return extracted.report


def publish_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Land every CSV export, publish the raw tables as received, report the rows readable there."""
    root = run_dir(spark, "publish_raw")
    extracted = RF.extract_exports(tables.export_files(spark, folder), f"{root}/raw", f"{root}/_staging/records")
    published = RF.publish_raw(spark, extracted.landed, f"{root}/lake")
    return spark.createDataFrame([(w.source, w.name, w.row_count) for w in published],
                                 "path string, dataset string, row_count bigint")


def csv_record_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count differs from the header, and the first bad-quote record per file."""
    records = _staged_records(spark, folder, "record_errors")
    return X.record_errors(records.where(F.col("problem").isNull()
                                         | (F.col("problem") == "bad_quote")))


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each header field of every loadable export file."""
    records = _staged_records(spark, folder, "type_inference")
    return X.type_inference(X.loaded_records(records, X.load_report(records)))


def schema_drift_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-empty export's header against the 21 expected raw columns."""
    return X.schema_drift(_staged_records(spark, folder, "schema_drift"))


def land_all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All loadable exports combined into one raw table of the 21 typed columns plus source_path."""
    records = _staged_records(spark, folder, "land_all")
    combined = X.land_standard(X.loaded_records(records, X.load_report(records)))
    path = f"{run_dir(spark, 'land_all')}/raw_all_exports"
    write_dataset(combined, path)
    return read_dataset(spark, path)


def daily_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land exports, gate and write the greatest landed table, model it and publish everything."""
    root = run_dir(spark, "refresh")
    written = RF.daily_refresh(tables.export_files(spark, folder), root,
                               publish_uri=f"{root}/lake", publish_required=True)
    return T.written_report(spark, written)


# ---------------------------------------------------------------- current table


def upsert_snapshot_into_current(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every snapshot, one at a time, into a persistent current-products table."""
    root = run_dir(spark, "upsert")
    return CU.upsert_snapshots(tables.catalog_raw(spark, folder), root)


# ---------------------------------------------------------------- similarity, classification, aliases


def near_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Current products of one brand whose name tokens overlap by Jaccard >= 0.8, grouped."""
    return SIM.near_duplicate_groups(latest_product_state(spark, folder))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every current product the five of its category with the most similar ingredients."""
    items = F.array_sort(F.array_distinct(R.ingredient_list(F.col("ingredients"))))
    products = latest_product_state(spark, folder).select("id", "category", items.alias("items"))
    return most_similar(products.where(F.col("items") != F.array(F.lit("unknown"))))


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested categories for held-out labeled products and for products exported without one.

    Labels come from the current state of each product; ids ending in 0 are
    held out of training to measure accuracy.
    """
    raw = tables.catalog_raw(spark, folder)
    current = latest_product_state(spark, folder)
    labeled = current.where(F.col("category").isNotNull()).select(
        "id", "category", CL.product_tokens(F.col("name"), F.col("brand")).alias("tokens"),
        (F.col("id") % 10 == 0).alias("held_out"))
    model, labels = CL.train_category_model(labeled.where(~F.col("held_out")))
    no_category = F.col("category").isNull() | (F.btrim(F.col("category")) == "")
    # The newest named row; of several in one snapshot the one with the greatest name and brand.
    latest_text = F.max(F.when(F.col("name").isNotNull(), F.struct(C.SNAPSHOT_COL, "name", "brand")))
    unlabeled = (raw.where(F.col("id").isNotNull())
                 .groupBy("id").agg(F.bool_and(no_category).alias("_none"),
                                    latest_text.alias("_t"))
                 .where(F.col("_none") & F.col("_t").isNotNull())
                 .join(labeled.select("id"), "id", "left_anti")
                 .select("id", CL.product_tokens(F.col("_t.name"), F.col("_t.brand")).alias("tokens"),
                         F.lit(False).alias("held_out")))
    rows = labeled.where(F.col("held_out")).select("id", "tokens", "held_out").unionByName(unlabeled)
    return CL.predict_category(model, labels, rows).select("id", "held_out", "predicted_category")


def brand_alias_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw brand spellings of both feeds mapped to one canonical brand each."""
    spellings = tables.catalog_raw(spark, folder).select("brand").unionByName(
        tables.catalog_raw_text(spark, folder).select("brand"))
    return BR.resolve_aliases(spellings)


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw rows per snapshot and reason, to see which export days carry which dirt.

    A row with several reasons counts once under each.
    """
    raw = tables.catalog_raw(spark, folder)
    _, set_aside = quality.split_quarantine(_typed_for_quarantine(raw), [C.SNAPSHOT_COL])
    return (set_aside.select(C.SNAPSHOT_COL, F.explode("reasons").alias("reason"))
            .groupBy(C.SNAPSHOT_COL, "reason").agg(F.count(F.lit(1)).alias("row_count")))


def price_outliers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Current products priced far outside their category's interquartile range."""
    return R.price_outliers(latest_product_state(spark, folder))


def category_inflation_index(spark: SparkSession, folder: str) -> DataFrame:
    """How prices of the same products moved per category and export day, as an index from 100."""
    return PR.category_inflation(_reps(spark, folder))


def unit_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What current products cost per millilitre, gram or ounce, ranked within their category."""
    return PR.unit_prices(latest_product_state(spark, folder))


def catalog_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted terms of every current product, written as an index for product search."""
    path = f"{run_dir(spark, 'search')}/search_index"
    products = f"{path}_products"  # read twice: for the sizes and for the terms
    write_dataset(latest_product_state(spark, folder), products)
    write_dataset(search_index(read_dataset(spark, products)), path)
    return read_dataset(spark, path)


def repair_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw table with ids put right by product page; return the rows with missing or mistaken ids."""
    raw = tables.catalog_raw(spark, folder)
    repaired = ID.with_repaired_ids(raw)
    right = F.coalesce("repaired_id", "id").alias("id")
    write_dataset(repaired.select(*[right if c == "id" else F.col(c) for c in raw.columns]),
                  f"{run_dir(spark, 'repair-ids')}/catalog_raw")
    return ID.mistaken_ids(repaired).select(C.SNAPSHOT_COL, C.LANDED_AT_COL, "URL", "name", "id", "repaired_id")


def publish_catalog_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every day that passes the quality gate as a version; list what readers can get."""
    lake = f"{run_dir(spark, 'versions')}/lake"
    V.publish_versions(quality.passing_groups(clean_catalog(spark, folder), C.SNAPSHOT_COL)[0], lake)
    return V.published_versions(spark, lake)


def land_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Land the export files that are new or changed; return the register of all files ever read."""
    root = run_dir(spark, "land-new")
    RG.land_new(tables.export_files(spark, folder), root)
    return RG.read_register(spark, root).select("path", "dataset", "modification_time", "status", "row_count")
