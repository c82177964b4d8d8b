"""Long passages that occur more than once, over any kind of text unit.

A window is a run of ``size`` successive units of one document.  Equal windows contain the same
anchor: the run of a few units in them whose hash is smallest.  Successive windows mostly share
their anchor and form one segment, so a corpus has far fewer segments than windows:

1. every document is cut into segments, keyed by their anchor;
2. segments whose anchor occurs once can't repeat and are dropped;
3. segments equal as a whole repeat as a whole;
4. one of each group of equal segments goes to a search for the windows it shares with others.

The search of step 4 is the caller's; everything else is joins and groupings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from wattwise.llm.text import ids_and_texts
from wattwise.sources.store import stored, temporarily_stored

CHUNK = 1 << 22
COMMONEST = 500
_PLACE = np.uint64((1 << 24) - 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_CODES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)


class Words:
    """Words between ASCII white space, joined again by one space."""

    anchor = 4

    @staticmethod
    def split(text: str) -> list[bytes]:
        return text.encode("utf-8", "replace").split()

    @staticmethod
    def codes(units: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))

    @staticmethod
    def pack(units: list[bytes]) -> bytes:
        return b" ".join(units)

    @staticmethod
    def unpack(data: bytes) -> list[bytes]:
        return data.split()

    @staticmethod
    def keep(units: list[bytes], kept: np.ndarray) -> bytes:
        return b" ".join([units[i] for i in np.flatnonzero(kept).tolist()])


class Bytes:
    """The bytes of the UTF-8 text."""

    anchor = 16

    @staticmethod
    def split(text: str) -> bytes:
        return text.encode("utf-8", "replace")

    @staticmethod
    def codes(units: bytes) -> np.ndarray:
        return _BYTE_CODES[np.frombuffer(units, np.uint8)]

    @staticmethod
    def pack(units: bytes) -> bytes:
        return units

    unpack = pack

    @staticmethod
    def keep(units: bytes, kept: np.ndarray) -> bytes:
        return np.frombuffer(units, np.uint8)[kept].tobytes()


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _A
    out += b * _B
    out ^= out >> np.uint64(31)
    return out


def names(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for the ``size`` units from each position on, built from names of half the length."""
    count = len(codes) - size + 1
    out, done, width = None, 0, 1
    while True:
        if size & width:
            out = codes if out is None else _mix(out[:len(codes) - done], codes[done:][:len(out)])
            done += width
        if 2 * width > size:
            return out[:count]
        codes = _mix(codes[:-width], codes[width:])
        width *= 2


def segments(codes: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor position and anchor name of each segment."""
    windows = len(codes) - size + 1
    hashes, span = names(codes, anchor), size - anchor + 1
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    placed = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    placed[:len(hashes)] = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    blocks = placed.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows]) & _PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    return first, np.diff(np.append(first, windows)), at[first], hashes[at[first]]


@dataclass(frozen=True)
class Regions:
    """Segments that a search compares: unit codes end to end, and where each segment's windows begin."""

    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def windows(self) -> np.ndarray:
        """Position of every window, segment by segment."""
        before = np.cumsum(self.counts) - self.counts
        return np.arange(self.counts.sum()) + np.repeat(self.starts - before, self.counts)


def _join_groups(rows: DataFrame, keys: list[str], common: str, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with what ``groups`` computes from them, one row for each value of ``keys``.

    The join would bring all rows of a very common group into one task.  So the groups of the
    commonest values of the column ``common`` are broadcast instead.
    """
    top = rows.agg(F.expr(f"approx_top_k({common}, {COMMONEST}, {10 * COMMONEST})").alias("top")).first()["top"] or []
    is_top = F.col(common).isin([value["item"] for value in top])
    most, rest = rows.where(is_top), rows.where(~is_top)
    return most.join(F.broadcast(groups(most)), keys).union(rest.join(groups(rest), keys))


def remove_repeats(docs: DataFrame, units: type, size: int, search: Callable[[Regions], np.ndarray],
                   id_col: str, text_col: str, task_segments: int = 20_000, key_segments: int = 50_000) -> DataFrame:
    """Each document without the units covered by a window that occurs anywhere else.

    Args:
        search: given regions, tells of each of their windows whether another one equals it.
        task_segments: segments searched at once.
        key_segments: an anchor with more segments is split by the names of their windows, each
            segment going to every part that one of its windows belongs to.

    Returns ``id, n_units, n_removed, spans, kept``, with ``spans`` the maximal removed runs as
    ``start, end`` in units.
    """
    spark = docs.sparkSession
    rows = ids_and_texts(docs, id_col, text_col)
    texts = rows.select(F.col("id").cast("string").alias("id"), F.xxhash64("id").alias("row"), F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("doc"), "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts: list[tuple] = []
            for row, text in enumerate(batch["text"]):
                whole = units.split(text)
                for low in range(0, len(whole) - size + 1, CHUNK):
                    part = whole[low:low + CHUNK + size - 1]
                    codes = units.codes(part)
                    data, width = (part, 1) if units is Bytes else (codes.tobytes(), 8)
                    first, count, at, key = segments(codes, size, units.anchor)
                    region = [xxhash.xxh3_64_intdigest(data[a * width:(a + n - 1 + size) * width], p - a)
                              for a, n, p in zip(first.tolist(), count.tolist(), at.tolist())]
                    parts.append((np.full(len(first), row), key, np.array(region, np.uint64), first + low, count))
            if parts:
                row, key, region, low, count = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"row": batch["row"].to_numpy()[row], "doc": batch["doc"].to_numpy()[row], "key": key.view(np.int64),
                                    "region": region.view(np.int64), "low": low, "n": count})

    with temporarily_stored(texts.mapInPandas(cut, "row long, doc binary, key long, region long, low long, n int")) as found:
        counted = _join_groups(found, ["key"], "key", lambda part: part.groupBy("key").agg(
            F.count(F.lit(1)).alias("total"), (F.min("region") != F.max("region")).alias("mixed")).where("total > 1"))
        shared = stored(counted.groupBy("key", "region", "doc", "low", "n", "total", "mixed")
                        .agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("holder")))
    kinds = shared.groupBy("key", "region").agg(
        F.sum("copies").alias("times"), F.first("mixed").alias("mixed"), F.first("total").alias("total"),
        F.min(F.struct("doc", "low", "n", "holder")).alias("one"))

    wanted = (kinds.where("mixed").select("one.doc", F.col("one.holder").alias("row"), F.struct("key", "region", "one.low", "one.n", "total").alias("part"))
              .groupBy("doc", "row").agg(F.collect_list("part").alias("parts")))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shared.where("mixed").count() // task_segments + 1)

    def copy_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, parts in zip(batch["text"], batch["parts"]):
                whole = units.split(text)
                for part in parts:
                    region = whole[part["low"]:part["low"] + part["n"] - 1 + size]
                    shares = part["total"] // key_segments + 1
                    places = {0} if shares == 1 else set((names(units.codes(region), size) % np.uint64(shares)).tolist())
                    out += [(part["key"] % tasks + place * 7919, part["key"], part["region"], part["n"], units.pack(region)) for place in places]
            yield pd.DataFrame(out, columns=["task", "key", "region", "n", "data"])

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        codes = [units.codes(units.unpack(data)) for data in task["data"]]
        lengths, counts = np.array([len(c) for c in codes]), task["n"].to_numpy(np.int64)
        repeated = search(Regions(np.concatenate(codes), np.cumsum(lengths) - lengths, counts))
        owner = np.repeat(np.arange(len(task)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = np.flatnonzero(repeated)
        begins = hit[np.r_[True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)][:len(hit)]]
        ends = hit[np.r_[(np.diff(hit) > 1) | (np.diff(owner[hit]) > 0), True][-len(hit):]] if len(hit) else hit
        return pd.DataFrame({"key": task["key"].to_numpy()[owner[begins]], "region": task["region"].to_numpy()[owner[begins]],
                             "first": place[begins], "last": place[ends]})

    matches = (texts.join(wanted, ["doc", "row"]).mapInPandas(copy_regions, "task long, key long, region long, n int, data binary")
               .groupBy(F.pmod("task", F.lit(tasks)).alias("task")).applyInPandas(compare, "key long, region long, first long, last long"))
    whole = _join_groups(shared, ["key", "region"], "region", lambda part: part.groupBy("key", "region").agg(
        F.sum("copies").alias("times")).where("times > 1")).select(
        "doc", F.col("low").alias("start"), (F.col("low") + F.col("n") - 1 + size).alias("end"))
    partly = shared.where("mixed").join(matches, ["key", "region"]).select(
        "doc", (F.col("low") + F.col("first")).alias("start"), (F.col("low") + F.col("last") + size).alias("end"))
    spans = whole.union(partly).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    # Nothing stays of a document that has copies.  The most copied ones need no join, which would gather them in one task.
    copied = shared.where("copies > 1").groupBy("doc").agg(F.max("copies").alias("n")).orderBy(F.desc("n"), "doc").limit(COMMONEST)
    is_copied = F.col("doc").isin([bytes(r["doc"]) for r in copied.collect()])
    to_the_end = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("end")))
    judged = (texts.where(~is_copied).join(spans, "doc", "left").select("id", "text", "spans")
              .union(texts.where(is_copied).select("id", "text", to_the_end)))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, covered in zip(batch["id"], batch["text"], batch["spans"]):
                whole = units.split(text)
                change = np.zeros(len(whole) + 1, np.int64)
                for span in covered if covered is not None else ():
                    change[span["start"]] += 1
                    change[span["end"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
                out.append((key, len(whole), int(gone.sum()), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])],
                            units.keep(whole, ~gone)))
            yield pd.DataFrame(out, columns=["id", "n_units", "n_removed", "spans", "kept"])

    return judged.mapInPandas(
        remove, "id string, n_units long, n_removed long, spans array<struct<start:long,end:long>>, kept binary").withColumn(
            "id", F.col("id").cast(rows.schema["id"].dataType))
