"""Price comparisons: an index per category over time, and prices per unit of content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import rounded_ratio
from shelfline.operators.history import with_export_date

WHITE = r"[\s\x0B\x{85}\p{Z}]"
#: A plain decimal that no digit, dot or comma precedes.
DECIMAL = r"(?<![0-9.,])([0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
UNITS = {"ml": "ml", "g": "g", "oz": r"(?:fl\.? )?oz"}


def without_outer_space(text: Column | str) -> Column:
    """A text without white space of any kind around it, non-breaking spaces included."""
    return F.regexp_replace(text, f"^{WHITE}+|{WHITE}+$", "")


def category_inflation(reps: DataFrame, key: str = "id", price: str = "currentPrice") -> DataFrame:
    """Per category and export date: how prices of the same products moved, and the index from 100.

    ``reps`` holds one row per (product, snapshot). Each price is compared with the product's
    latest earlier one in the category, so new and dropped products don't move the index.
    """
    rows = with_export_date(reps).where(F.col(price) > 0).select(
        key, without_outer_space("category").alias("category"), "snapshot_date", "snapshot", F.col(price).alias("price"))
    product = Window.partitionBy("category", key).orderBy("snapshot_date", "snapshot")
    change = F.ln(F.col("price") / F.lag("price").over(product))
    days = (rows.withColumn("change", change).groupBy("category", "snapshot_date")
            .agg(F.count("change").alias("matched_count"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("moved")))
    upto = Window.partitionBy("category").orderBy("snapshot_date")
    return days.select("category", "snapshot_date", "matched_count", F.exp("moved").alias("price_change"),
                       (F.exp(F.sum("moved").over(upto)) * 100).alias("price_index"))


def _quantity(size: Column) -> Column:
    """(quantity, unit) of a size text: its first millilitres, else grams, else ounces, times the pack count."""
    pack = F.regexp_extract(size, f"^{WHITE}*([0-9]+){WHITE}*[xX]", 1).try_cast("double")
    found = []
    for unit, spelled in UNITS.items():
        amount = F.regexp_extract(size, rf"(?i){DECIMAL}{WHITE}*{spelled}(?!\p{{L}})", 1).try_cast("double")
        found.append(F.when(amount.isNotNull(), F.struct(
            (amount * F.coalesce(pack, F.lit(1.0))).alias("quantity"), F.lit(unit).alias("unit"))))
    return F.coalesce(*found)


def unit_prices(products: DataFrame, key: str = "id", price: str = "currentPrice") -> DataFrame:
    """Price per millilitre, gram or ounce of every product that states a content, ranked in its category.

    Ranks are summed up from the number of products per distinct price, so that
    a large category is not sorted product by product in one task.
    """
    sized = (products.where(F.col(price) > 0)
             .select(key, without_outer_space("category").alias("category"), _quantity(F.col("size")).alias("q"), price)
             .where(F.col("q.quantity") > 0)
             .select(key, "category", "q.quantity", "q.unit", rounded_ratio(price, "q.quantity", 4).alias("unit_price")))
    kind = Window.partitionBy("category", "unit")
    places = (sized.groupBy("category", "unit", "unit_price").agg(F.count(F.lit(1)).alias("n"))
              .select("category", "unit", "unit_price", F.sum("n").over(kind).alias("compared_count"),
                      (F.sum("n").over(kind.orderBy("unit_price")) - F.col("n") + 1).alias("price_rank")))
    return sized.join(places, ["category", "unit", "unit_price"]).select(
        key, "category", "quantity", "unit", "unit_price", "compared_count", "price_rank")
