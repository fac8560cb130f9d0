"""Connected components of a graph given as an edge table.

Alternating star contraction: each round first links every vertex's larger
neighbours to its smallest one, then links its smaller neighbours (and itself)
to their smallest. Long chains fold in a number of rounds that grows with the
logarithm of their length. Each round is grouped minima and joins, so a vertex
with very many links is reduced on each task before the shuffle and its join
can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import shared_dir


def _links(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("src") != F.col("dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of an edge set."""
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(vertex, label) for every vertex of ``edges`` (src, dst).

    ``label`` is the smallest vertex of the component. Links of a vertex to
    itself and links with a null end are ignored, so a vertex that has no
    other link does not appear. An empty edge table gives an empty result.
    """
    shared_dir(edges.sparkSession)
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = _links(known.select(F.greatest("src", "dst").alias("src"),
                                F.least("src", "dst").alias("dst"))).checkpoint(eager=True)
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("low")) \
            .select(F.col("src").alias("hub"), F.least("src", "low").alias("low"))
        large = _links(links.join(low, F.col("dst") == F.col("hub"))
                       .select("src", F.col("low").alias("dst")))
        large = large.checkpoint(eager=True)
        least = large.groupBy("src").agg(F.min("dst").alias("low")) \
            .withColumnRenamed("src", "hub")
        small = (large.join(least, F.col("src") == F.col("hub"))
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        links = _links(small.unionByName(
            least.select(F.col("hub").alias("src"), F.col("low").alias("dst")))).checkpoint(eager=True)
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("dst").alias("vertex")).distinct()
    return (links.select(F.col("src").alias("vertex"), F.col("dst").alias("label"))
            .unionByName(roots.select("vertex", F.col("vertex").alias("label"))))
