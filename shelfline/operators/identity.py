"""Product ids put right by the product page that a row came with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _favourite(pairs: DataFrame, of: str, other: str) -> DataFrame:
    """(of, other): the most frequent partner of each value; values whose first place is tied are left out."""
    greatest, least = F.max(F.struct("n", other)), F.min(F.struct(-F.col("n"), other))
    return (pairs.groupBy(of).agg(greatest[other].alias(other), least[other].alias("tied"))
            .where(F.col(other) == F.col("tied")).drop("tied"))


def page_ids(raw: DataFrame, page: str = "URL", key: str = "id") -> DataFrame:
    """(page, repaired_id): pages and ids that are each other's most frequent partner."""
    pairs = (raw.where(F.col(page).isNotNull() & F.col(key).isNotNull()).groupBy(page, key)
             .agg(F.count(F.lit(1)).alias("n")))
    return _favourite(pairs, page, key).join(_favourite(pairs, key, page), [page, key]).select(
        page, F.col(key).alias("repaired_id"))


def with_repaired_ids(raw: DataFrame, page: str = "URL", key: str = "id") -> DataFrame:
    """All rows with ``repaired_id``: the id that belongs to the row's page, null where none does."""
    found = raw.where(F.col(page).isNotNull()).join(page_ids(raw, page, key), page, "left")
    pageless = raw.where(F.col(page).isNull()).withColumn("repaired_id", F.lit(None).cast(raw.schema[key].dataType))
    return found.select(*raw.columns, "repaired_id").unionByName(pageless)


def mistaken_ids(repaired: DataFrame, page: str = "URL", key: str = "id") -> DataFrame:
    """Rows with a page whose id is missing or not the one that belongs to the page."""
    return repaired.where(F.col(page).isNotNull() & (F.col(key).isNull() | ~F.col(key).eqNullSafe(F.col("repaired_id"))))
