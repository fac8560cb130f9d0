"""Approximate nearest neighbours by inner product, over a navigable small-world graph per shard.

Equal vectors are one point of the index, with the smallest ids that hold them: copies
would otherwise fill each other's neighbour lists and cut the graph apart. Points are
dealt to shards of about equal size by a hash, and one task links the points of a shard:

- They stand in random order. All of them form the lowest layer, the first ``1 / LINKS`` of
  them the next one, and so on, so a layer is a prefix of the layer below it.
- In each layer a point takes links to near points of unlike direction among those before it
  and among all, and each link is followed both ways. Candidates come from blocks of
  products, which finds the nearest ones exactly.
- The links are one flat array of point numbers per layer, -1 where a point has fewer.

A search walks down the layers and keeps the best ``breadth`` points of the lowest. Every
query visits every shard, and Spark merges what the shards return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import map_stream, staged
from shelfline.session import ship_package

LINKS = 16  # links that a point chooses in a layer; it holds up to twice as many
CANDIDATES = 48  # near points among which it chooses
ROWS_AT_ONCE = 512  # points or queries in one block of products
SHARD_ROWS = 16_384  # points of a shard, about
QUERIES_A_BLOCK = 4_096  # queries that travel together
INDEX = "dim int, shard int, points binary, layers array<binary>, ids binary, starts binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no component that is null or not finite, and not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(points: np.ndarray, rows: slice, among: int, earlier: bool) -> np.ndarray:
    """The numbers of up to CANDIDATES points nearest to each of ``rows``, out of the first ``among``; -1 for none."""
    near = points[rows] @ points[:among].T
    place = np.arange(rows.start, rows.start + len(near))[:, None]
    others = np.arange(among)[None, :]
    near[others >= place if earlier else others == place] = -np.inf
    width = min(CANDIDATES, among)
    best = np.argpartition(near, among - width, axis=1)[:, among - width:]
    return np.where(np.isfinite(np.take_along_axis(near, best, 1)), best, -1)


def _unlike(points: np.ndarray, rows: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
    """Out of ``found`` per row, the nearest points that lie nearer to the row than to any chosen before; then the rest."""
    vectors = points[found]
    near = np.where(found >= 0, np.einsum("rcd,rd->rc", vectors, points[rows]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    between = vectors @ vectors.transpose(0, 2, 1)
    shadow = np.full(found.shape, -np.inf, np.float32)  # greatest likeness to a chosen point
    rank = np.full(found.shape, 2.0)
    for c in range(found.shape[1]):
        chosen = (near[:, c] > shadow[:, c]) & (found[:, c] >= 0)
        rank[chosen, c] = 0
        shadow[chosen] = np.maximum(shadow[chosen], between[chosen, c])
    rank[(rank > 0) & (found >= 0)] = 1
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(found, first, 1), -1)


def link_layer(points: np.ndarray) -> np.ndarray:
    """Neighbours of every point of one layer, as rows of up to ``2 * LINKS`` point numbers."""
    n = len(points)
    pairs = []
    for start in range(0, n, ROWS_AT_ONCE):
        rows = slice(start, min(n, start + ROWS_AT_ONCE))
        numbers = np.arange(rows.start, rows.stop)
        for among, earlier in ((rows.stop, True), (n, False)):
            chosen = _unlike(points, numbers, _nearest(points, rows, among, earlier), LINKS)
            at, column = np.nonzero(chosen >= 0)
            pairs.append(np.stack([numbers[at], chosen[at, column]], axis=1))
    pairs = np.concatenate(pairs)
    pairs = np.unique(np.concatenate([pairs, pairs[:, ::-1]]), axis=0)
    near = np.concatenate([np.einsum("pd,pd->p", points[p[:, 0]], points[p[:, 1]])
                           for p in np.array_split(pairs, len(pairs) // 100_000 + 1)])
    pairs = pairs[np.lexsort((-near, pairs[:, 0]))]
    starts = np.searchsorted(pairs[:, 0], np.arange(n + 1))
    column = np.arange(len(pairs)) - starts[pairs[:, 0]]
    wide = np.full((n, max(2 * LINKS, 2 * CANDIDATES)), -1, np.int32)
    fits = column < wide.shape[1]
    wide[pairs[fits, 0], column[fits]] = pairs[fits, 1]
    links = wide[:, :2 * LINKS].copy()
    full = np.nonzero(np.diff(starts) > 2 * LINKS)[0]
    for rows in np.array_split(full, len(full) // ROWS_AT_ONCE + 1):
        if len(rows):
            links[rows] = _unlike(points, rows, wide[rows], 2 * LINKS)
    return links


def link_points(points: np.ndarray) -> list[np.ndarray]:
    """The links of all layers, the lowest first."""
    layers, n = [], len(points)
    while not layers or n > LINKS:
        layers.append(link_layer(points[:n]))
        n //= LINKS
    return layers


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> np.ndarray:
    """For each query the best ``breadth`` points met when always following the links of the best ones; -1 for none."""
    n = len(queries)
    seen = np.zeros((n, len(links)), np.int32)  # the step and place at which a query first met a point
    best = np.full((n, breadth), -1, np.int64)
    near = np.full((n, breadth), -np.inf, np.float32)
    fresh = np.zeros((n, breadth), bool)  # links not followed yet
    rows, met, stamp = np.arange(n), start, 1
    while len(rows):
        codes = stamp + np.arange(met.shape[1], dtype=np.int32)[None, :]
        stamp += met.shape[1]
        at = rows[:, None]
        new = (met >= 0) & (seen[at, met] == 0)
        r, c = np.nonzero(new)
        seen[rows[r], met[r, c]] = codes[0, c]
        new &= seen[at, met] == codes  # a point met twice in this step counts once
        likeness = np.where(new, np.einsum("qcd,qd->qc", points[met], queries[rows]), -np.inf)
        all_near = np.concatenate([near[rows], likeness], axis=1)
        top = np.argpartition(-all_near, breadth - 1, axis=1)[:, :breadth]
        near[rows] = np.take_along_axis(all_near, top, 1)
        best[rows] = np.take_along_axis(np.concatenate([best[rows], np.where(new, met, -1)], axis=1), top, 1)
        fresh[rows] = np.take_along_axis(np.concatenate([fresh[rows], new], axis=1), top, 1)
        rows = np.nonzero(fresh.any(axis=1))[0]
        follow = min(4, breadth)
        open_near = np.where(fresh[rows], near[rows], -np.inf)
        pick = np.argpartition(-open_near, follow - 1, axis=1)[:, :follow]
        chosen = np.where(np.take_along_axis(fresh[rows], pick, 1), np.take_along_axis(best[rows], pick, 1), -1)
        fresh[rows[:, None], pick] = False
        met = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(rows), follow * links.shape[1])
    return best


def search_points(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int) -> np.ndarray:
    """Numbers of about the ``breadth`` points with the largest inner product with each query; -1 for none."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in layers[:0:-1]:
        start = _walk(points, links, queries, start, 8)
    return _walk(points, layers[0], queries, start, breadth)


def _index_shard(rows: pa.Table) -> pa.Table:
    dim, shard = rows["dim"][0].as_py(), rows["shard"][0].as_py()
    rows = rows.sort_by("place")
    points = pc.list_flatten(rows["vector"]).to_numpy().astype("<f8").reshape(-1, dim)
    # one more component gives all points the same length, so that the nearest ones have the largest product
    length = np.einsum("pd,pd->p", points, points)
    level = np.sqrt(np.maximum(length.max() - length, 0))
    layers = link_points(np.concatenate([points, level[:, None]], axis=1).astype(np.float32))
    ids = rows["ids"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
    flat = pc.list_flatten(ids).to_numpy(zero_copy_only=False)
    return pa.table({"dim": pa.array([dim], pa.int32()), "shard": pa.array([shard], pa.int32()),
                     "points": [points.tobytes()], "layers": [[links.astype("<i4").tobytes() for links in layers]],
                     "ids": [flat.astype("<i8").tobytes()], "starts": [starts.astype("<i8").tobytes()]})


def _vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that have both, one per id."""
    named = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return named.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", *, neighbours: int = 20,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its vectors, the flat neighbour arrays of its layers, and the ids of each vector.

    ``key`` must be a whole number; rows without one, and vectors that are null, all
    zero or hold a null or non-finite component, are left out. An id that repeats counts
    once, with its smallest vector. Of the ids with one and the same vector the
    smallest are kept, enough for ``neighbours`` neighbours of any query. Other columns
    are not read. Larger shards mean fewer searches per query, but linking takes time with
    the square of their size.
    """
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = _vectors(rows, key, vector).withColumn("nth", nth).where(F.col("nth") <= neighbours + 1)
    points = staged(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "index-points")
    shards = math.ceil(max(1, points.count()) / shard_rows)
    dealt = points.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                          F.xxhash64(F.lit("place"), "vector").alias("place"), "vector", "ids")
    ship_package(rows.sparkSession)
    return staged(dealt.groupBy("dim", "shard").applyInArrow(_index_shard, INDEX), "index")


def _search_blocks(batches: Iterator[pa.RecordBatch], neighbours: int, breadth: int) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_pylist():
            points = np.frombuffer(row["points"], "<f8").reshape(-1, row["dim"])
            layers = [np.frombuffer(links, "<i4").reshape(-1, 2 * LINKS) for links in row["layers"]]
            ids, starts = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["starts"], "<i8")
            asked = [q["id"] for q in row["queries"]]
            queries = np.array([q["vector"] for q in row["queries"]], float)
            small = points.astype(np.float32)
            for start in range(0, len(queries), ROWS_AT_ONCE):
                some = queries[start:start + ROWS_AT_ONCE]
                found = search_points(small, layers, some.astype(np.float32), breadth)
                score = np.where(found >= 0, np.einsum("qcd,qd->qc", points[found], some), -np.inf)
                out = {"query_id": [], "id": [], "score": []}
                for i, query in enumerate(asked[start:start + ROWS_AT_ONCE]):
                    best = sorted((-s, j, p) for s, p in zip(score[i].tolist(), found[i].tolist()) if p >= 0
                                  for j in ids[starts[p]:starts[p + 1]].tolist() if j != query)[:neighbours]
                    out["query_id"] += [query] * len(best)
                    out["id"] += [j for _, j, _ in best]
                    out["score"] += [-s for s, _, _ in best]
                yield out


def nearest_neighbours(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", *,
                       neighbours: int = 20, breadth: int = 128) -> DataFrame:
    """(query_id, rank, id, score) of about the ``neighbours`` ids with the largest inner product with each query.

    Ranks count from 1; equal scores stand in the order of ids. A query never finds its own
    id, and only vectors of its own length. Queries without an id or with an unusable vector
    find nothing; a repeated id counts once, with its smallest vector. The score is computed from the given vectors in double precision. A
    larger ``breadth`` finds more of the true neighbours in more time.
    """
    asked = staged(_vectors(queries, key, vector), "index-queries")
    blocks = math.ceil(max(1, asked.count()) / QUERIES_A_BLOCK)
    packed = asked.groupBy(F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")) \
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    shards = index.select("dim", "shard").groupBy("dim").agg(F.collect_list("shard").alias("shards"))
    everywhere = packed.join(shards, "dim").select("dim", F.explode("shards").alias("shard"), "queries")
    found = map_stream(index.join(everywhere, ["dim", "shard"]),
                       lambda batches: _search_blocks(batches, neighbours, breadth),
                       "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "id", "score")
