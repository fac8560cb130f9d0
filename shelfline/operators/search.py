"""A full-text index of products with BM25 weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{M}\p{Nd}]+"
TEXTS = ("brand", "category", "name", "details", "ingredients")
PARTS = 64


def terms(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, marks and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower)


def search_index(products: DataFrame, key: str = "id", texts: Sequence[str] = TEXTS) -> DataFrame:
    """(term, ``key``, term_count, weight) for every term of every product.

    ``products`` holds one row per key. A product's score for a query is the sum of its weights
    for the query's terms. A frequent term's rows are counted and joined in parts, so they
    never meet in one task.
    """
    words = products.select(key, terms(F.concat_ws("\n", *texts)).alias("terms"))
    size = words.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("terms")).alias("mean")).first()
    postings = (words.select(key, F.size("terms").alias("length"), F.explode("terms").alias("term"))
                .groupBy("term", key, "length").agg(F.count(F.lit(1)).alias("term_count"))
                .withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS))))
    parts = postings.groupBy("term", "part").agg(F.count(F.lit(1)).alias("n"))
    holders = parts.drop("n").join(parts.groupBy("term").agg(F.sum("n").alias("holders")), "term")
    t, n = F.col("term_count"), F.col("holders")
    rarity = F.ln(1 + (F.lit(size["n"]) - n + 0.5) / (n + 0.5))
    weight = rarity * 2.2 * t / (t + 0.3 + 0.9 * F.col("length") / F.lit(size["mean"] or 1.0))
    return postings.join(holders, ["term", "part"]).select("term", key, "term_count", weight.alias("weight"))


def search(index: DataFrame, query: str, key: str = "id", limit: int = 20) -> DataFrame:
    """The best ``limit`` products for the words of ``query``: (``key``, score), ties to the smaller key."""
    wanted = index.sparkSession.range(1).select(F.explode(F.array_distinct(terms(F.lit(query)))).alias("term"))
    return (index.join(F.broadcast(wanted), "term").groupBy(key).agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), key).limit(limit))
