"""The tree of conversation openings: which conversations begin alike, and what storing each opening once saves.

Conversations become sequences of turn keys.  Distinct sequences are sorted over ranges, and each range
grows a ternary search tree over its numbered turns, with the middle sequence inserted first so that it
stays balanced.  Going back from its newest to its oldest node sums up every subtree.  Only the openings
that a range shares with its neighbours are left open then; their parts are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from wattwise.llm.text import column
from wattwise.sources.store import stored

RANGE_TURNS = 500_000
NODE = ("node binary, parent binary, depth long, above array<binary>, shared boolean, conv_id long, parent_conv_id long, "
        "size long, n_convs long, n_children long, n_leaves long, saved_tokens long")


class OpeningTree:
    """Ternary search tree over numbered turns; every node stands for one opening."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.high, self.next = [-1], [-1], [-1]

    def insert(self, sequence: list[int]) -> list[int]:
        """Nodes of the openings of ``sequence``, the root first."""
        path = [0]
        for turn in sequence:
            parent, side, at = path[-1], self.next, path[-1]
            while side[at] >= 0:
                at = side[at]
                if turn == self.turn[at]:
                    break
                side = self.low if turn < self.turn[at] else self.high
            else:
                side[at] = new = len(self.turn)
                for held, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
                    held.append(value)
                for link in (self.low, self.high, self.next):
                    link.append(-1)
                at = new
            path.append(at)
        return path


def middle_first(n: int) -> Iterator[int]:
    """0 to ``n - 1``, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    for lo, hi in stretches:
        if lo < hi:
            mid = (lo + hi) // 2
            yield mid
            stretches += [(lo, mid), (mid + 1, hi)]


def _range_nodes(rows: pd.DataFrame, before: int, after: int) -> pd.DataFrame:
    """Nodes of one range of sorted distinct sequences.

    The first sequence shares its openings of up to ``before`` turns with the range before, the last one
    those of up to ``after`` turns with the range after.  Such nodes get only what lies below them outside
    other shared nodes; the rest is summed up here.
    """
    keys = sorted({k for own in rows["keys"] for k in own})
    number = {k: i for i, k in enumerate(keys)}
    tree, paths = OpeningTree(), [[]] * len(rows)
    for i in middle_first(len(rows)):
        paths[i] = tree.insert([number[k] for k in rows["keys"][i]])

    n = len(tree.turn)
    size, conv = [0] * n, [None] * n
    convs, children, leaves, saved = ([0] * n for _ in range(4))
    for path, sizes, first, times in zip(paths, rows["sizes"], rows["conv_id"], rows["times"]):
        for node, length in zip(path[1:], sizes):
            size[node] = length
        convs[path[-1]] += times
        conv[path[-1]] = first
    shared = set(paths[0][:before + 1]) | set(paths[-1][:after + 1])
    for node in range(n - 1, 0, -1):  # children are newer than their parents
        up = tree.parent[node]
        convs[up] += convs[node]
        conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
        if node not in shared:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * size[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    name = [b""] * n
    for node in range(1, n):
        name[node] = hashlib.md5(name[tree.parent[node]] + keys[tree.turn[node]]).digest()
    above = [[]] * n
    for node in sorted(shared):
        above[node] = [*above[tree.parent[node]], name[node]] if node else [name[0]]
    return pd.DataFrame({
        "node": name, "parent": [None, *[name[p] for p in tree.parent[1:]]], "depth": tree.depth, "above": above,
        "shared": [node in shared for node in range(n)], "conv_id": conv,
        # A shared parent's smallest member may be in another range.
        "parent_conv_id": pd.array([None if p in shared or p < 0 else conv[p] for p in tree.parent], "Int64"), "size": size, "n_convs": convs,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def conversation_ends(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation with its turns' keys and sizes in order, and the node of its last turn.

    Args:
        turns: ``conv_id, turn, role, text``; a null turn comes first, a null role or text counts as empty,
            and turns with the same number get some fixed order.
        conversations: ``conv_id`` of every conversation, those without turns included; null ones are left out.

    Returns ``conv_id, keys, sizes, node``.  Only keys of 16 bytes move, never texts, and those of one
    conversation must fit in a task.
    """
    role, text = (F.coalesce(column(c), F.lit("")) for c in ("role", "text"))
    placed = turns.select("conv_id", F.struct(
        F.col("turn"), F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))).alias("key"),
        F.length(text).cast("long").alias("size")).alias("t"))
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    chained = F.aggregate("keys", F.lit(b""), lambda name, key: F.unhex(F.md5(F.concat(name, key))))
    none = F.expr("CAST(array() AS array<struct<turn:bigint,key:binary,size:bigint>>)")
    return (conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ordered, "conv_id", "left")
            .select("conv_id", F.coalesce("t", none).alias("t"))
            .select("conv_id", F.col("t.key").alias("keys"), F.col("t.size").alias("sizes"))
            .withColumn("node", chained))


def opening_tree(ends: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """Every opening with the conversations that share it, from :func:`conversation_ends`.

    Args:
        range_turns: about how many turns of distinct conversations a task holds.

    Returns a row per distinct sequence of first turns, the empty one included: ``node`` (its name), ``conv_id``
    (smallest member), ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs`` (conversations that
    begin with it), ``n_children`` (longer openings by one turn), ``n_leaves`` (openings without longer ones in
    its subtree) and ``saved_tokens`` (code points saved in its subtree by storing each turn once).  No
    conversations give no rows.
    """
    spark = ends.sparkSession
    # Equal conversations count as one sequence from here on, however many there are.
    distinct = ends.groupBy("node").agg(F.first("keys").alias("keys"), F.first("sizes").alias("sizes"),
                                        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("times"))
    distinct = stored(distinct.drop("node"))
    turns = distinct.agg(F.sum(F.size("keys"))).first()[0] or 0
    ranges = max(1, turns // range_turns, min(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // 1000))
    ordered = stored(distinct.repartitionByRange(ranges, "keys").withColumn("part", F.spark_partition_id()))

    # How many first turns the outermost sequences of neighbouring ranges have in common: one row per range.
    edges = ordered.groupBy("part").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))
    in_order = Window.orderBy("part")
    common = lambda a, b: F.coalesce(F.aggregate(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.struct(F.lit(0).alias("n"), F.lit(True).alias("same")),
                                     lambda held, same: F.struct((held["n"] + (held["same"] & same).cast("int")).alias("n"), (held["same"] & same).alias("same")),
                                     lambda held: held["n"]), F.lit(0))
    edges = edges.select("part", common(F.lag("last").over(in_order), F.col("first")).alias("before"),
                         common(F.col("last"), F.lead("first").over(in_order)).alias("after"))

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows["keys"] = rows["keys"].map(tuple)
        rows = rows.iloc[sorted(range(len(rows)), key=rows["keys"].tolist().__getitem__)].reset_index(drop=True)
        return _range_nodes(rows, int(rows["before"][0]), int(rows["after"][0]))

    nodes = stored(ordered.join(F.broadcast(edges), "part").groupBy("part").applyInPandas(grow, NODE))
    return _merged(nodes)


def _merged(nodes: DataFrame) -> DataFrame:
    """All nodes in full, from those of each range: the parts of shared nodes are put together."""
    parts = nodes.where("shared").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("above").alias("above"), F.first("size").alias("size"),
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    below = parts.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    own = parts.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = stored(own.withColumns({
        "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")}))
    sums = own.select(F.explode("above").alias("node"), "n_leaves", "saved_tokens").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    named = own.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = own.drop("n_leaves", "saved_tokens").join(sums, "node").join(named, "parent", "left").select(columns)
    inner = nodes.where("NOT shared")
    outer = inner.where("parent_conv_id IS NULL").drop("parent_conv_id").join(named, "parent")
    return shared.unionByName(inner.where("parent_conv_id IS NOT NULL").select(columns)).unionByName(outer.select(columns))


def ending_checksums(ends: DataFrame, run: int = 1000) -> DataFrame:
    """SHA-256 of the identifiers of the conversations that end at each node: ``node, ends_sha256``.

    The hash is that of the decimal identifiers in ascending order, joined by commas.  Sorted ranges first write
    ``run`` identifiers at a time as text, so that a node where very many conversations end doesn't fill a task.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = (batch["node"] != batch["node"].shift()).cumsum()
            groups = batch.groupby([start, batch.groupby(start).cumcount() // run])
            yield pd.DataFrame({"node": groups["node"].first(), "first": groups["conv_id"].first(),
                                "text": groups["conv_id"].agg(lambda ids: ",".join(map(str, ids)))})

    def hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch["node"], batch["text"]):
                if key == node:
                    digest.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    ids = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = ids.mapInPandas(write, "node binary, first long, text string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInPandas(hash_runs, "node binary, ends_sha256 string")
