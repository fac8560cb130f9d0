"""Names and fixed values of the product catalog, kept in one place.

Everything that must agree between the cleaning, quality, modeling and
landing steps (column names, renames, the quality rules' bounds, the CSV
null tokens) is declared here, so the operators stay generic and take
column names as arguments.
"""

from __future__ import annotations

# The 21 columns of a raw catalog export, in export order.
RAW_COLUMNS = (
    "id", "brand", "category", "name", "size",
    "rating", "number_of_reviews", "love", "price", "value_price",
    "URL", "MarketingFlags", "MarketingFlags_content", "options",
    "details", "how_to_use", "ingredients",
    "online_only", "exclusive", "limited_edition", "limited_time_offer",
)

# Spark SQL types of the raw columns as the landing step types them.
RAW_TYPES = {
    "id": "bigint", "brand": "string", "category": "string", "name": "string",
    "size": "string", "rating": "double", "number_of_reviews": "bigint",
    "love": "bigint", "price": "double", "value_price": "double",
    "URL": "string", "MarketingFlags": "boolean",
    "MarketingFlags_content": "string", "options": "string",
    "details": "string", "how_to_use": "string", "ingredients": "string",
    "online_only": "bigint", "exclusive": "bigint",
    "limited_edition": "bigint", "limited_time_offer": "bigint",
}

# Landed snapshots carry these two columns in front of the raw ones.
SNAPSHOT_COL = "snapshot"
LANDED_AT_COL = "landed_at"

# Raw name -> processed name.
RENAMES = {"love": "liked", "price": "currentPrice", "value_price": "originalPrice"}

# Columns the processed table does not keep.
DROPPED = ("limited_edition", "limited_time_offer")

# Processed numeric columns, all cast to double.
NUMERIC = ("currentPrice", "originalPrice", "rating", "number_of_reviews", "liked")

# 0/1 flag columns cast to boolean.
FLAGS = ("online_only", "exclusive")

# A row missing any of these (null, or NaN for numbers) is not usable.
REQUIRED = ("brand", "category", "currentPrice", "rating")

# Text columns normalized for grouping and dimension keys.
NORMALIZED_TEXT = ("brand", "category")

# Derived columns appended by cleaning, in order.
DERIVED = ("size_value", "size_unit", "discount_percentage", "review_density")

# Decimal places of the derived ratios.
DISCOUNT_SCALE = 2
DENSITY_SCALE = 3

# Values that mean "no value" in a CSV export (spreadsheet-style exporter).
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "null", "#N/A", "None", "n/a", "nan")

# Words a text-typed flag may use.
TRUE_WORDS = ("1", "true", "t", "yes", "y")
FALSE_WORDS = ("0", "false", "f", "no", "n")

# Modeled tables.
DIM_BRAND = "dim_brand"
DIM_CATEGORY = "dim_category"
DIM_PRODUCT = "dim_product"
FACT_REVIEWS = "fact_reviews"
MODEL_TABLES = (DIM_BRAND, DIM_CATEGORY, DIM_PRODUCT, FACT_REVIEWS)

# Prefixes of zone entries.
RAW_PREFIX = "raw_"
PROCESSED_PREFIX = "processed_"
