"""How conversations share their beginnings: a trie of turns, packed as double arrays.

A turn is known by a 128-bit hash of its role and text, and a conversation by the joined
hashes of its turns, its path. Equal paths are counted first. Sorted paths are dealt to
shards of about equal size, so a beginning that many conversations share is
spread over shards of its own. Each task packs the trie of its shard:

- Turns get dense ids, in the order in which the sorted paths meet them.
- A node is a slot of two arrays. Its child by turn ``t`` is slot ``BASE[node] + t``, and CHECK of
  that slot names the node. Nodes with several children take the first base where all of them fit.
- All paths walk down together, level by level, and leave their counts at the nodes.

Neighbouring shards share upper nodes: those on the last path of one and the first path of the
next. Each shard therefore gets the two paths beside it, without counts. From them it sees which nodes
others hold too, and adds what a node has but once to the shard that met the node first. Such
nodes' sums are then added up over all shards.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import joined_values, staged
from shelfline.session import ship_package

SHARD_TURNS = 1_000_000  # turns on the paths of a shard, about
ITEM = np.dtype([("a", ">u8"), ("b", ">u8"), ("length", ">i8")])  # one turn of a path
NODES = ("node binary, parent binary, conv bigint, parent_conv bigint, depth bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved bigint, ends string")


def turn_item(role: Column, text: Column) -> Column:
    """24 bytes for a turn: a hash of role and text, and the number of characters of the text."""
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.concat(F.md5(named), F.lpad(F.hex(F.length(text).cast("bigint")), 16, "0")))


class DoubleArray:
    """BASE and CHECK of a trie over dense ids; slots are numbered from 0, the root's."""

    def __init__(self, slots: int) -> None:
        self.base = np.zeros(slots + 1, np.int64)
        self.check = np.full(slots + 1, -1, np.int64)  # -1: a free slot
        self.check[0] = 0
        self.lowest = 1  # no slot below this one is free

    def _grow(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        found, at, have = [], self.lowest, 0
        while have < count:
            self._grow(at + count + 1024)
            some = at + np.flatnonzero(self.check[at:at + count + 1024] < 0)
            found.append(some)
            have += len(some)
            at += count + 1024
        free = np.concatenate(found)[:count]
        self.lowest = int(free[0])
        return free

    def add_children(self, nodes: np.ndarray, ids: np.ndarray) -> None:
        """Give ``nodes`` children by ``ids``; the pairs are sorted by node, and a node comes once in the trie's life."""
        starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        sizes = np.diff(np.append(starts, len(nodes)))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            mine = ids[start:start + size]
            self._place(int(nodes[start]), mine)
        single = starts[sizes == 1]
        if len(single):
            slots = self._free(len(single))
            self.base[nodes[single]] = slots - ids[single]
            self.check[slots] = nodes[single]

    def _place(self, node: int, ids: np.ndarray) -> None:
        least, span, tried = int(ids.min()), int(ids.max() - ids.min()), 0
        while True:
            tried = 2 * tried + 64
            first = self._free(tried)[tried // 2:] if tried > 64 else self._free(tried)
            self._grow(int(first[-1]) + span + 1)
            for some in np.array_split(first, max(1, len(first) * len(ids) // 1_000_000)):
                fits = (self.check[some[:, None] - least + ids] < 0).all(axis=1)
                if fits.any():
                    base = int(some[fits.argmax()]) - least
                    self.base[node] = base
                    self.check[base + ids] = node
                    return

    def child(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``ids``, all of which exist."""
        found = self.base[nodes] + ids
        if (self.check[found] != nodes).any():
            raise AssertionError("a path left the trie")
        return found


def dense_ids(items: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 for the different turns of ``items``, in the order of their first place."""
    order = np.lexsort((items["b"], items["a"]))
    a, b = items["a"][order], items["b"][order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    ids = np.empty(len(items), np.int64)
    ids[order] = rank[np.cumsum(new) - 1]
    return ids


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins in sorted columns."""
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))


def _walk_paths(paths: list[bytes], n: np.ndarray, first: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Pack the trie of sorted paths and collect, level by level, what the paths leave at its nodes.

    Paths without conversations (n = 0) lie beside the shard; nodes on them get a key, by which other shards know them.
    """
    items = np.frombuffer(b"".join(paths), ITEM)
    sizes = np.array([len(p) for p in paths]) // ITEM.itemsize
    begins = np.cumsum(sizes) - sizes
    ids = dense_ids(items) if len(items) else np.empty(0, np.int64)
    trie = DoubleArray(len(items) + 1)
    edges = {row: hashlib.blake2b(digest_size=16) for row in {0, len(paths) - 1} if n[row] == 0}
    levels, active, state, depth = [], np.arange(len(paths)), np.zeros(len(paths), np.int64), 0
    while len(active):
        new = _starts(state)
        top = active[new]
        level = {"n": np.add.reduceat(n[active], new), "key": np.full(len(new), None, object),
                 "first": np.minimum.reduceat(np.where(n[active] > 0, first[active], np.iinfo(np.int64).max), new),
                 "length": items["length"][begins[top] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64),
                 "ends": np.where((sizes[top] == depth) & (n[top] > 0), ends[top], None),
                 "earlier": np.zeros(len(new), bool)}  # nodes that the shard before holds too
        for row, digest in edges.items():
            if sizes[row] >= depth:
                at = 0 if row == 0 else len(new) - 1
                digest.update(items[begins[row] + depth - 1].tobytes() if depth else b"")
                level["key"][at] = digest.digest()
                level["earlier"][at] |= row == 0
        levels.append(level)
        longer = sizes[active] > depth
        node = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(active))))[longer]
        active, state = active[longer], state[longer]
        if len(active):
            turn = ids[begins[active] + depth]
            child = _starts(state, turn)
            trie.add_children(state[child], turn[child])
            level["parent_of_next"] = node[child]
            state = trie.child(state, turn)
        depth += 1
    return levels


def _add_up(levels: list[dict]) -> None:
    """Sum children, leaves and savings from the lowest level upwards; each node's own part counts where it was met first."""
    below = None
    for level in reversed(levels):
        mine = (level["n"] > 0) & ~level["earlier"]
        level["mine"] = mine.astype(np.int64)
        level["saved"] = (level["n"] - level["mine"]) * level["length"]
        level["leaves"], level["children"] = np.zeros_like(level["mine"]), np.zeros_like(level["mine"])
        inner = np.zeros(len(mine), bool)
        if below is not None:
            parent = level["parent_of_next"]
            inner[parent] = True
            for name, part in (("children", "mine"), ("leaves", "leaves"), ("saved", "saved")):
                np.add.at(level[name], parent, below[part])
        level["leaves"] += mine & ~inner
        below = level


def _trie_shard(rows: pa.Table) -> pa.Table:
    """The nodes of one shard, as NODES. Rows (path, n, first, ends) with n = 0 are the paths beside the shard."""
    rows = rows.sort_by("path")
    ends = np.array(rows["ends"].to_pylist() + [None], object)[:-1]
    levels = _walk_paths(rows["path"].to_pylist(), rows["n"].to_numpy(), rows["first"].to_numpy(), ends)
    _add_up(levels)
    out = []
    for depth, level in enumerate(levels):
        held = level["n"] > 0
        if depth:
            up = levels[depth - 1]
            parent = up["parent_of_next"]
            parent_key, parent_conv = up["key"][parent], up["first"][parent]
            unsure = np.array([k is not None for k in parent_key], bool)  # a smaller id may stand in another shard
        else:
            parent_key, parent_conv, unsure = np.full(1, None, object), np.zeros(1, np.int64), np.ones(1, bool)
        out.append(pa.table({
            "node": pa.array(level["key"][held], pa.binary()), "parent": pa.array(parent_key[held], pa.binary()),
            "conv": level["first"][held], "parent_conv": pa.array(parent_conv[held], mask=unsure[held]),
            "depth": np.full(held.sum(), depth), "n_convs": level["n"][held], "n_children": level["children"][held],
            "n_leaves": level["leaves"][held], "saved": level["saved"][held],
            "ends": pa.array(level["ends"][held], pa.string())}))
    return pa.concat_tables(out)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different beginning of the conversations, from the empty one on.

    ``conv_id`` is the smallest id that begins so and ``depth`` the number of turns; ``parent_conv_id`` is
    the ``conv_id`` of the beginning without the last turn. ``n_convs`` counts the conversations that begin so,
    ``n_children`` the beginnings with one turn more, and ``n_leaves`` the ones from here on that no
    conversation carries further. ``saved_tokens`` is the number of characters that storing each turn
    once saves from here on. ``ends_sha256`` is a digest of the ids that end here, in ascending order.

    Ids are whole numbers; rows without one are left out. Turns stand in the order of ``turn``, nulls
    first, ties in the order of role and text. A null role or text is empty. ``conversations``
    may list ids, for those without any turn. Other columns are not read. No conversations give no rows.
    """
    named = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    item = turn_item(F.col("role"), F.col("text"))
    paths = joined_values(named.select("conv", F.struct("turn", "role", "text").alias("place"), item.alias("item")),
                          "conv", "place", "item").select("conv", F.col("joined").alias("path"))
    if conversations is not None:
        listed = conversations.select(F.col(key).cast("bigint").alias("conv")).where("conv is not null").distinct()
        paths = listed.join(paths, "conv", "full")
    paths = staged(paths.select("conv", F.coalesce("path", F.lit(b"")).alias("path")), "conversation-paths")
    size = paths.agg(F.sum(F.length("path") / ITEM.itemsize + 1)).first()[0] or 0
    counted = joined_values(paths.withColumn("id", F.col("conv").cast("string")), "path", "conv", "id", ",",
                            digest=True, ranges=math.ceil(max(1, size) / shard_turns))
    counted = staged(counted.select(F.spark_partition_id().alias("shard"), "path", "n",
                                    F.col("first").cast("string").cast("bigint").alias("first"),
                                    F.lower(F.hex("joined")).alias("ends")), "counted-paths")
    order = Window.orderBy("shard")  # one row per shard
    edges = counted.groupBy("shard").agg(F.min("path").alias("least"), F.max("path").alias("greatest")) \
        .select("shard", F.array(F.lag("greatest").over(order), F.lead("least").over(order)).alias("paths")) \
        .select("shard", F.explode("paths").alias("path"))
    beside = edges.where("path is not null").select("shard", "path", F.lit(0).cast("bigint").alias("n"),
                                                    F.lit(0).cast("bigint").alias("first"), F.lit("").alias("ends"))
    ship_package(turns.sparkSession)
    nodes = staged(counted.unionByName(beside).groupBy("shard").applyInArrow(_trie_shard, NODES), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    upper = nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv").alias("conv"), F.max("parent_conv").alias("parent_conv"),
        F.max("depth").alias("depth"), *sums, F.max("ends").alias("ends"))
    upper = staged(upper, "trie-upper-nodes")
    whole = nodes.where("node is null").unionByName(upper)
    above = upper.select(F.col("node").alias("parent"), F.col("conv").alias("above"))
    joined = whole.where("parent is not null").join(above, "parent").withColumn("parent_conv", F.col("above")).drop("above")
    return whole.where("parent is null").unionByName(joined).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
