"""Near duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius agree on all but that many of their blocks, so every pair meets
in a bucket of fingerprints that share the remaining blocks; no pair is missed.  Inside a bucket
numpy compares tiles of fingerprints exactly with exclusive-or and bit counts, and skips the tile
pairs whose population counts are further apart than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from wattwise.llm.components import connected_components
from wattwise.llm.text import map_texts
from wattwise.session import checkpoint_dir

TILE = 512
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the lower-cased word shingles, repeats included; zero for a text without words.

    A bit is set when more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends - sizes + 1)[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([digest(line[a:b], 42) for a, b in
                           zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of each document."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    return map_texts(docs, id_col, text_col, add, "fingerprint long")


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the unsigned ``values``, the smallest one linked with it through steps of up to ``radius`` bits."""
    weight = np.bitwise_count(values)
    order = np.lexsort((values, weight))
    values, weight = values[order], weight[order].astype(np.int64)
    root = np.arange(len(values))
    for a in range(0, len(values), TILE):
        rows = values[a:a + TILE, None]
        heaviest = weight[a:a + TILE][-1]
        for b in range(a, len(values), TILE):
            if weight[b] - heaviest > radius:
                break
            i, j = np.nonzero(np.bitwise_count(rows ^ values[None, b:b + TILE]) <= radius)
            i, j = i + a, j + b
            while len(i):
                x, y = root[i], root[j]
                apart = x != y
                i, j, x, y = i[apart], j[apart], x[apart], y[apart]
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while not np.array_equal(root, up := root[root]):
                    root = up
    least = np.full(len(values), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, root, values)
    out = np.empty_like(values)
    out[order] = least[root]
    return out


def _masks(count: int, radius: int, bucket_rows: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under one of them.

    More, and therefore longer, shared blocks are used as the number of fingerprints grows.
    """
    blocks = radius + 1
    while blocks < 16 and count / 2 ** (64 * (blocks - radius) // blocks) > bucket_rows:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, blocks - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, radius: int, bucket_rows: int = 64, task_rows: int = 200_000,
               heavy_rows: int = 20_000) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``fingerprint`` values within ``radius`` bits.

    Each bucket gives a star per linked group in place of all its pairs, which connects the same
    values.  A bucket of more than ``heavy_rows`` is cut into parts that meet pair by pair.
    """
    spark = prints.sparkSession
    count = prints.count()
    masks = _masks(count, radius, bucket_rows)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count * len(masks) // task_rows + 1)
    rows = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
        for i, m in enumerate(masks)])).alias("bucket")).select("fingerprint", "bucket.*")
    heavy = (rows.groupBy("mask", "shared").count().where(F.col("count") > heavy_rows)
             .select("mask", "shared", F.ceil(F.col("count") / heavy_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = (rows.join(heavy, ["mask", "shared"], "left").withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", other)
             .select("fingerprint", F.xxhash64("mask", "shared", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))

    def stars(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("cell")
        cell, values = shard["cell"].to_numpy(), shard["fingerprint"].to_numpy().view(np.uint64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
        root = values.copy()
        for k in np.flatnonzero(np.diff(cuts) > 1):
            root[cuts[k]:cuts[k + 1]] = linked(values[cuts[k]:cuts[k + 1]], radius)
        moved = root != values
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": root[moved].view(np.int64)})

    return cells.groupBy(F.pmod("cell", F.lit(shards)).alias("shard")).applyInPandas(
        lambda shard: stars(shard), "a long, b long").distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                       radius: int = 4) -> DataFrame:
    """One row per document with the smallest identifier reachable through near-duplicate links.

    Returns ``id, fingerprint, component_id`` (fingerprint as a signed long).  Null and empty texts
    share fingerprint zero and are linked like any others; equal fingerprints are always linked.
    Null identifiers are never a component's smallest unless it has no other.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(near_links(distinct, radius))
    named = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("id", "fingerprint", "component_id")
