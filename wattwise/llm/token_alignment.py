"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers cut a text's bytes into intervals.  Sorted by start, the intervals fall into groups
wherever one starts at the furthest end so far: there both tokenizers have a boundary.  Inside a group,
tokens that overlap are linked, which shows which tokens of one vocabulary stand for which of the other.

Neither tokenizer joins bytes across a single space between two words, so each piece between such
spaces is aligned once per task and remembered.  What a document holds is then put together from pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattwise.llm.text import map_texts
from wattwise.sources.store import stored

CACHED_PIECES = 300_000
COUNTED_PAIRS = 2_000_000
# A space between two other signs; other white space stays inside a piece.
BREAK = re.compile(r"(?<=\S)(?= \S)")
UNEVEN = re.compile(r"\s\s|^\s|\s$")
B_BITS = 16


def _byte_of_sign() -> dict[str, int]:
    """Bytes by the signs that stand for them in byte-level vocabularies.

    Visible Latin-1 signs stand for themselves, the other bytes, in order, for the signs from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        signs = _byte_of_sign()
        self.a_bytes = {i: bytes(map(signs.__getitem__, entry)) for entry, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))}
        self.a_sizes, self.b_sizes = (np.array([len(held[i]) if i in held else 0 for i in range(max(held) + 1)]) for held in (self.a_bytes, self.b_bytes))
        # Each id as text before the sign that may follow it: of the same side, the other side or the next group.
        self.labels = np.array([[f"{i}{sign}" for i in range(max(self.a_sizes.size, self.b_sizes.size))] for sign in ",|;"], object)

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of pieces that begin with a space; the second tokenizer adds that space itself."""
        a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        return a, self.b.encode([p[1:] for p in pieces], num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(byte_level_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_level_path, piece_path)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two tilings of the same bytes, given where their tokens end.

    Returns the group of each token of A and of B, and the linked tokens as two arrays of places.
    """
    a_starts, b_starts = np.append(0, a_ends)[:-1], np.append(0, b_ends)[:-1]
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[order][1:] >= furthest[:-1]) if len(order) else np.zeros(0, bool)
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    first = np.searchsorted(b_ends, a_starts, "right")
    times = np.searchsorted(b_starts, a_ends, "left") - first
    link_a = np.repeat(np.arange(len(a_ends)), times)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    return groups[:len(a_ends)], groups[len(a_ends):], link_a, link_b


class AlignedPieces:
    """Pieces of text by number, aligned when first met: token counts, groups as text with a sign behind each, and linked id pairs."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Align new ``pieces`` in one go, one behind the other."""
        t = self.tokenizers
        a, b = t.encode(pieces)
        whole = self._unaltered(pieces, a, b)
        a, b = [x if w else [] for x, w in zip(a, whole)], [y if w else [] for y, w in zip(b, whole)]
        a_sizes, b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, a_sizes), (b, b_sizes)))
        a_groups, b_groups, link_a, link_b = overlaps(np.cumsum(t.a_sizes[a_ids]), np.cumsum(t.b_sizes[b_ids]))
        a_piece = np.repeat(np.arange(len(pieces)), a_sizes)
        n_groups = np.bincount(a_piece[np.diff(a_groups, prepend=-1) > 0], minlength=len(pieces))
        n_links = np.bincount(a_piece[link_a], minlength=len(pieces))

        # Both sides' tokens by group, A first, each with the sign that follows it.
        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        groups = np.concatenate([a_groups, b_groups])
        order = np.lexsort((side, groups))
        sign = np.where(np.diff(groups[order], append=-1) != 0, 2, np.diff(side[order], append=0) != 0)
        labels = t.labels[sign, np.concatenate([a_ids, b_ids])[order]].tolist()
        at = np.append(0, np.cumsum(a_sizes + b_sizes)).tolist()
        self.groups += ["".join(labels[i:j]) if w else None for i, j, w in zip(at, at[1:], whole)]
        self.counts = np.concatenate([self.counts, np.stack([a_sizes, b_sizes, n_groups, n_links], 1)])
        self.pairs = np.concatenate([self.pairs, (a_ids[link_a] << B_BITS) | b_ids[link_b]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_links)])
        self.numbers.update(zip(pieces, range(len(self.numbers), len(self.numbers) + len(pieces))))

    def _unaltered(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Which pieces both tokenizers give back byte for byte.  The others leave their texts without tokens."""
        t = self.tokenizers
        given = [p.encode("utf-8", "replace") for p in pieces]
        back = [[b"".join(map(held.__getitem__, ids)) for ids in own] for own, held in ((a, t.a_bytes), (b, t.b_bytes))]
        return [x == y == z for x, y, z in zip(given, *back)]


def cut(text: str) -> list[str]:
    """``text`` behind a space, in pieces that both tokenizers treat on their own."""
    if UNEVEN.search(text):
        return BREAK.split(" " + text)
    return [" " + word for word in text.split(" ")]


def align_texts(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text under both tokenizers, their groups, and how often which ids are linked.

    Args:
        tokenizer_dir: folder with ``byte_bpe_50k.json`` (A) and ``piece_bpe_32k.model`` (B), which every
            executor must reach; the folder named by ``TOKENIZER_DIR`` by default.

    Returns ``id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times``.  ``pairs`` holds each linked pair
    once, as little-endian 64-bit numbers ``A << 16 | B``, ``times`` its links in this text as 32-bit numbers.
    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens: zeros
    and an empty hash.  Repeated rows are aligned each time; an empty table gives no rows.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        tokenizers = _tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
        known = AlignedPieces(tokenizers)
        for batch in batches:
            for at in range(0, len(batch), 500):
                if len(known.numbers) > CACHED_PIECES:
                    known = AlignedPieces(tokenizers)
                part = batch.iloc[at:at + 500]
                yield _aligned(known, part["id"].tolist(), part["text"].tolist())

    return map_texts(docs, id_col, text_col, align,
                     "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")


def _aligned(known: AlignedPieces, ids: list, texts: list[str]) -> pd.DataFrame:
    cuts = [cut(text) if text else [] for text in texts]
    if new := list(set(chain.from_iterable(cuts)).difference(known.numbers)):
        known.learn(new)
    numbers = [list(map(known.numbers.__getitem__, pieces)) for pieces in cuts]
    groups = [list(map(known.groups.__getitem__, own)) for own in numbers]
    numbers = [[] if None in g else own for own, g in zip(numbers, groups)]
    digests = [hashlib.sha256("".join(g)[:-1].encode()).hexdigest() if own else "" for own, g in zip(numbers, groups)]

    doc = np.repeat(np.arange(len(texts)), [len(own) for own in numbers])
    piece = np.fromiter(chain.from_iterable(numbers), np.int64, len(doc))
    counts = np.zeros((len(texts), 4), np.int64)
    np.add.at(counts, doc, known.counts[piece])
    links = known.counts[piece, 3]
    place = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links) + np.repeat(known.starts[piece], links)
    # Ids of both vocabularies take 32 bits; the text's number goes above them.
    found, times = np.unique((np.repeat(doc, links) << 32) | known.pairs[place], return_counts=True)
    ends = np.searchsorted(found >> 32, np.arange(len(texts) + 1))
    pairs, times = (found & 0xFFFFFFFF).astype("<i8"), times.astype("<i4")
    slices = [slice(i, j) for i, j in zip(ends, ends[1:])]
    return pd.DataFrame({"id": ids, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)), "groups_sha256": digests,
                         "pairs": [pairs[s].tobytes() for s in slices], "times": [times[s].tobytes() for s in slices]})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids ``a, b`` the number of documents ``n_docs`` that hold it, and whether it's the commonest of its ``a``.

    Every task counts its documents first, so that a pair moves once per task however common it is.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch["pairs"]), "<i8")
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, np.ones(len(new), np.int64)]), len(pairs)).astype(np.int64)
            if len(pairs) > COUNTED_PAIRS:
                yield pd.DataFrame({"pair": pairs, "n": times})
                pairs, times = pairs[:0], times[:0]
        yield pd.DataFrame({"pair": pairs, "n": times})

    counts = aligned.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))
    counts = counts.select("pair", F.shiftright("pair", B_BITS).alias("a"), F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1)).alias("b"), "n_docs")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return counts.join(highest, "a").select("pair", "a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def score_links(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                held_pairs: int = 1_000_000) -> DataFrame:
    """Each text's alignment with how usual its links are over all texts.

    Returns the columns of :func:`align_texts` without ``pairs`` and ``times``, and ``n_best``, the links to the
    commonest partner of their A id, and ``count_sum``, the sum over links of the number of texts with that pair.

    The counts of the ``held_pairs`` commonest pairs go to every task.  Links of rarer ones, if there are
    any, meet their counts in a join.
    """
    spark = docs.sparkSession
    aligned = stored(align_texts(docs, tokenizer_dir, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    counts = stored(pair_counts(aligned))
    more = counts.count() > held_pairs
    held = (counts.orderBy(F.desc("n_docs"), "pair").limit(held_pairs) if more else counts).select("pair", "n_docs", "best").toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast((held["pair"].to_numpy(np.int64), held["n_docs"].to_numpy(np.int64), held["best"].to_numpy(bool)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n_docs, best = table.value
        for batch in batches:
            sizes = batch["times"].str.len().to_numpy(np.int64) // 4
            doc = np.repeat(np.arange(len(batch)), sizes)
            pairs, times = np.frombuffer(b"".join(batch["pairs"]), "<i8"), np.frombuffer(b"".join(batch["times"]), "<i4").astype(np.int64)
            place = np.searchsorted(known, pairs)
            found = np.append(known, -1)[place] == pairs
            sums = np.zeros((len(batch), 2), np.int64)
            np.add.at(sums, doc[found], np.stack([times * np.append(best, False)[place], times * np.append(n_docs, 0)[place]], 1)[found])
            rest = np.split(np.stack([pairs, times], 1)[~found], np.cumsum(np.bincount(doc[~found], minlength=len(batch)))[:-1])
            yield pd.DataFrame({"row": batch["row"], "n_best": sums[:, 0], "count_sum": sums[:, 1],
                                "rest": [[{"pair": p, "times": n} for p, n in r.tolist()] for r in rest]})

    scored = aligned.select("row", "pairs", "times").mapInPandas(score, "row long, n_best long, count_sum long, rest array<struct<pair:long,times:long>>")
    if more:
        scored = stored(scored)
        rare = scored.select("row", F.inline("rest")).join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n_docs")).alias("more_sum"))
        scored = scored.join(rare, "row", "left").select(
            "row", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
    return aligned.drop("pairs", "times").join(scored.drop("rest"), "row").drop("row")
