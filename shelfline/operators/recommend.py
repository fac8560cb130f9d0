"""The most similar products of each product, by the overlap of their ingredient sets.

Products with the same category and set are one node. The nodes of a category are dealt into
blocks, and every block is compared with every block of its category: a product of two 0/1 matrices
counts the common elements of all their pairs. Each pair of blocks is work for one task and leaves only the best
few finds of each node, so memory is bounded however large a category is, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import run_dir, ship_package

BLOCK = 4096  # nodes of a block, on average
COLUMNS = 1024  # elements that are compared at a time
ROWS = 16  # nodes that are ranked at a time
FOUND = "node bigint, other bigint, similarity double"


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _nodes(products: DataFrame, most: int) -> DataFrame:
    """(node, category, ids, items): different sets with their ``most + 1`` smallest ids and the hashes of their elements."""
    nth = F.row_number().over(Window.partitionBy("category", "items").orderBy("id"))
    return (products.withColumn("nth", nth).where(F.col("nth") <= most + 1).groupBy("category", "items")
            .agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids"))
            .select("node", "category", "ids", F.transform("items", lambda x: F.xxhash64(x)).alias("items")))


def _blocks(nodes: DataFrame, size: int) -> DataFrame:
    """(category, block, nodes, sizes, items): nodes in ascending order, and their elements one set after the other."""
    dealt = nodes.groupBy("category").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    sets = F.sort_array(F.collect_list(F.struct("node", "items"))).alias("sets")
    return (nodes.join(dealt, "category").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .groupBy("category", "block").agg(sets)
            .select("category", "block", F.col("sets.node").alias("nodes"),
                    F.transform("sets", lambda s: F.size(s["items"])).alias("sizes"), F.flatten("sets.items").alias("items")))


def _marks(items: np.ndarray, sizes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A row per set with 1 for each of ``columns``, which are sorted, that it holds."""
    place = np.minimum(np.searchsorted(columns, items), len(columns) - 1)
    held = columns[place] == items
    marks = np.zeros((len(sizes), len(columns)), np.float32)
    marks[np.repeat(np.arange(len(sizes)), sizes)[held], place[held]] = 1
    return marks


def _best(left: tuple, right: tuple, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, other, similarity): the ``most`` sets of the right block nearest to each one of the left, ties to the smaller node."""
    (nodes, sizes, items), (others, other_sizes, other_items) = left, right
    shared = np.zeros((len(nodes), len(others)), np.float32)
    both = np.intersect1d(items, other_items)
    for begin in range(0, len(both), COLUMNS):
        columns = both[begin:begin + COLUMNS]
        shared += _marks(items, sizes, columns) @ _marks(other_items, other_sizes, columns).T
    # One whole number ranks a pair: its similarity in the upper bits and the place of the other node in the lower ones.
    bits, most = len(others).bit_length(), min(most, len(others))
    places = np.arange(len(others))[::-1]
    found = []
    for begin in range(0, len(nodes), ROWS):
        common = shared[begin:begin + ROWS].astype(np.float64)
        similarity = common / (sizes[begin:begin + ROWS, None] + other_sizes - common)
        similarity[nodes[begin:begin + ROWS, None] == others] = 0
        ranks = ((similarity * 2.0 ** (62 - bits)).astype(np.int64) << bits) | places
        top = len(others) - 1 - (np.partition(ranks, -most)[:, -most:] & ((1 << bits) - 1))
        found.append((np.repeat(nodes[begin:begin + ROWS], most), others[top].ravel(),
                      np.take_along_axis(similarity, top, 1).ravel()))
    node, other, similarity = (np.concatenate(column) for column in zip(*found))
    return node[similarity > 0], other[similarity > 0], similarity[similarity > 0]


def _compare(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = [column[row].values.to_numpy() for column in batch.columns]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(block[:3], block[3:], most)],
                                                 ["node", "other", "similarity"])

    return compare


def _nearest(nodes: DataFrame, most: int, block: int) -> DataFrame:
    """(node, other, similarity): for every node the ``most`` others of its category with the most similar sets."""
    spark = nodes.sparkSession
    ship_package(spark)
    left = _stored(_blocks(nodes, block), "similar-blocks")
    right = left.select("category", F.col("block").alias("other_block"),
                        *[F.col(c).alias(f"other_{c}") for c in ("nodes", "sizes", "items")])
    pairs = left.join(right, "category").repartition(4 * spark.sparkContext.defaultParallelism, "category", "block", "other_block")
    found = pairs.select("nodes", "sizes", "items", "other_nodes", "other_sizes", "other_items").mapInArrow(_compare(most), FOUND)
    best = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
    return found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= most).drop("nth")


def most_similar(products: DataFrame, most: int = 5, block: int = BLOCK) -> DataFrame:
    """(id, rank, similar_id, similarity): for every product the ``most`` others of its category with the most similar items.

    ``products`` holds (id, category, items), ids without repeats, items a sorted array without repeats. Similarity
    is the number of common items divided by that of all items of the two; ties go to the smaller id. Products that
    share nothing with others have no row; products without category or items take no part. ``block`` different sets
    are compared with as many others at a time.
    """
    usable = _stored(products.where(F.col("category").isNotNull() & (F.size("items") > 0)).select("id", "category", "items"),
                     "similar-products")
    nodes = _stored(_nodes(usable, most), "similar-nodes")
    copies = nodes.select("node", F.col("node").alias("other"), F.lit(1.0).alias("similarity"))
    members = nodes.select(F.col("node").alias("other"), F.explode("ids").alias("similar_id"))
    near = _nearest(nodes, most, block).unionByName(copies).join(members, "other").select("node", "similar_id", "similarity")
    best = Window.partitionBy("node").orderBy(F.desc("similarity"), "similar_id")
    near = near.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= most + 1)
    keyed = usable.join(usable.groupBy("category", "items").agg(F.min("id").alias("node")), ["category", "items"])
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id"))
    return (keyed.select("id", "node").join(near, "node").where(F.col("id") != F.col("similar_id"))
            .withColumn("rank", rank).where(F.col("rank") <= most).select("id", "rank", "similar_id", "similarity"))
