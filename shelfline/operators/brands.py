"""Brand alias resolution beyond case and outer spaces.

An alias key folds the spellings one brand is exported under: lower case,
inner white space collapsed, accents removed (Latin letters with marks map
to their base letter) and a trailing company-form suffix dropped. Every
raw spelling maps to the canonical brand of its key: the key's most
frequent normalized spelling, ties broken by code-point order.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import normalize_text

# Company-form endings that do not change which brand is meant.
COMPANY_SUFFIXES = ("& co.", "& co", "and co.", "co.", "inc.", "inc", "ltd.", "ltd", "llc")


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0..U+024F) and their unaccented base letters."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha() \
                and all(unicodedata.combining(c) for c in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def alias_key(brand) -> F.Column:
    """Case-, spacing-, accent- and suffix-insensitive key of a brand spelling."""
    k = F.regexp_replace(F.btrim(brand), r"\s+", " ")
    k = F.lower(F.translate(k, _ACCENTED, _BASE))  # first the accents: some letters lower-case to two
    pattern = r"\s+(" + "|".join(s.replace(".", r"\.") for s in COMPANY_SUFFIXES) + r")\z"
    stripped = F.btrim(F.regexp_replace(k, pattern, ""))
    return F.when(stripped != "", stripped).otherwise(k)


def resolve_aliases(spellings: DataFrame, col: str = "brand") -> DataFrame:
    """Per distinct raw spelling: its normalized form, alias key, canonical brand and row count."""
    counted = (spellings.where(F.col(col).isNotNull())
               .groupBy(F.col(col).alias("raw_brand")).agg(F.count(F.lit(1)).alias("row_count"))
               .withColumns({"normalized": normalize_text("raw_brand"),
                             "alias_key": alias_key(F.col("raw_brand"))}))
    per_norm = counted.groupBy("alias_key", "normalized").agg(F.sum("row_count").alias("_n"))
    # Highest count wins; among equal counts the smallest spelling in code-point order.
    w = Window.partitionBy("alias_key").orderBy(F.desc("_n"), F.asc("normalized"))
    best = (per_norm.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("alias_key", F.col("normalized").alias("canonical_brand")))
    variants = counted.groupBy("alias_key").agg(F.count(F.lit(1)).alias("variant_count"))
    return (counted.join(best, "alias_key").join(variants, "alias_key")
            .select("raw_brand", "normalized", "alias_key", "canonical_brand", "row_count",
                    "variant_count"))
