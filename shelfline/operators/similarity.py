"""Near-duplicate products: exact Jaccard similarity join and connected components.

Candidates come from prefix filtering, which is exact for a Jaccard
threshold t: with every token set sorted by one global order (rarest token
first), two sets with similarity at least t share a token among the first
``|x| - ceil(t*|x|) + 1`` tokens of each. Products are first collapsed to
distinct (brand, token set) nodes, so identical names never multiply pairs;
nodes are joined on (brand, prefix token), filtered by size, and verified
exactly. Groups are the connected components of the verified links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.components import component_labels
from shelfline.session import shared_dir


def name_tokens(name) -> F.Column:
    """Distinct lower-cased pieces of a name split on white space, sorted."""
    pieces = F.split(F.lower(name), r"\s+")
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != "")))


def _nodes(products: DataFrame, key: str, group: str, text: str) -> tuple[DataFrame, DataFrame]:
    toks = (products.where(F.col(group).isNotNull() & F.col(text).isNotNull())
            .select(key, group, name_tokens(F.col(text)).alias("tokens"))
            .where(F.size("tokens") > 0))
    nodes = toks.groupBy(group, "tokens").agg(F.min(key).alias("node"))
    members = toks.join(nodes, [group, "tokens"]).select(key, "node")
    return nodes, members


def similar_pairs(nodes: DataFrame, group: str, num: int, den: int) -> DataFrame:
    """Node pairs of one group whose token Jaccard similarity is at least num/den."""
    freq = (nodes.select(F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    ranked = (nodes.select("node", group, "tokens", F.explode("tokens").alias("token"))
              .join(freq, "token")
              .groupBy("node", group, "tokens")
              .agg(F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("ordered")))
    n = F.size("tokens")
    prefix_len = n - F.floor((n * num + (den - 1)) / den) + 1
    prefixes = ranked.select("node", group, "tokens",
                             F.explode(F.slice("ordered", 1, prefix_len)).alias("p")) \
        .select("node", group, "tokens", F.col("p.token").alias("token"))
    a = prefixes.alias("a")
    b = prefixes.alias("b")
    cand = (a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}"))
                   & (F.col("a.token") == F.col("b.token"))
                   & (F.col("a.node") < F.col("b.node")))
            .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"),
                    F.col("a.tokens").alias("ta"), F.col("b.tokens").alias("tb"))
            .where(F.least(F.size("ta"), F.size("tb")) * den >= F.greatest(F.size("ta"), F.size("tb")) * num)
            .dropDuplicates(["src", "dst"]))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return cand.where(inter * den >= union * num).select("src", "dst")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, label) where label is the smallest vertex of its component."""
    labels = component_labels(edges)
    return (vertices.select("vertex").join(labels, "vertex", "left")
            .select("vertex", F.coalesce("label", "vertex").alias("label")))


def near_duplicate_groups(products: DataFrame, key: str = "id", group: str = "brand",
                          text: str = "name", num: int = 4, den: int = 5) -> DataFrame:
    """Products of one group linked (transitively) by name-token Jaccard >= num/den.

    One row per product in a group of two or more: id, group_id (smallest
    id in the group) and group_size.
    """
    shared_dir(products.sparkSession)
    nodes, members = _nodes(products, key, group, text)
    nodes = nodes.checkpoint(eager=True)
    pairs = similar_pairs(nodes, group, num, den)
    labels = connected_components(nodes.select(F.col("node").alias("vertex")), pairs)
    grouped = members.join(labels.withColumnRenamed("vertex", "node"), "node")
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (grouped.join(sizes, "label").where(F.col("group_size") >= 2)
            .select(key, F.col("label").alias("group_id"), "group_size"))
