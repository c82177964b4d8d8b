"""Finding test items of a benchmark inside training documents, edited copies included.

Short word sequences that chance would hardly ever produce serve as seeds.  A document that holds a
seed of a test item is aligned with that item by the Smith-Waterman algorithm around the seed, so
replaced, added and missing words lower the score instead of hiding the copy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wattwise.llm.text import ids_and_texts, map_texts, plain_bytes

MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word-number arrays: its score as a share of a full match, and where it ends."""
    steps = -GAP * np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax()) + 1
        above[1:] = row
    return best / (MATCH * max(1, len(item))), end


def _word_counts(rows: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """How often each word of the vocabulary occurs in the documents; the last entry counts all other words."""
    size = len(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = np.fromiter((vocabulary.get(w, size) for w in plain_bytes(text).split()), np.int64)
                total += np.bincount(found, minlength=size + 1)
        yield pd.DataFrame({"word": np.arange(size + 1), "n": total})

    counted = rows.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(size + 1, np.int64)
    for word, n in counted.collect():
        out[word] = n
    return out


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.6,
                          seed_words: int = 3, chance: float = 1e-8, slice_items: int = 20_000) -> DataFrame:
    """Documents with the test items they hold.

    Args:
        min_score: least alignment score, 1.0 being the whole item unchanged.
        seed_words: least words in a seed; where they are common, more are taken until the seed is rare.
        chance: a seed is rare if words drawn by their frequencies in ``docs`` give it at a
            position with at most this probability, or less than once in all of ``docs``.
        slice_items: test items that are sent to the executors at once; a longer benchmark is
            searched in several passes.

    Returns ``id, item_id, score, word_start, word_end``: the best alignment of each pair, with the
    words of the document it was found in.  Case and punctuation don't count.  Null and empty texts
    and items match nothing; items shorter than a seed are found only as their whole.  Repeated rows
    are searched each time.
    """
    items = ids_and_texts(benchmark, item_col, item_text_col).where("length(text) > 0")
    item_kind = items.schema["id"].dataType.simpleString()
    slices = max(1, -(-items.count() // slice_items))
    found = None
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).collect()
        search = _searcher(docs, text_col, [(r["id"], plain_bytes(r["text"]).split()) for r in part], min_score, seed_words, chance)
        hits = map_texts(docs, id_col, text_col, search, f"item_id {item_kind}, score double, word_start long, word_end long")
        found = hits if found is None else found.union(hits)
    return found


def _seed_places(log_share: np.ndarray, rare: float, width: int) -> list[tuple[int, int]]:
    """Start and end of an item's seeds, given its words' log frequencies.

    A seed has ``width`` words, or as many more as make it rare; one that holds another seed is left
    out, as it finds nothing more.  An item that is not rare even as a whole is its own seed.
    """
    size = len(log_share)
    places: list[tuple[int, int]] = []
    total = np.concatenate([[0.0], np.cumsum(log_share)])
    end = 0
    for at in range(size - width + 1):
        end = max(end, at + width)
        while end < size and total[end] - total[at] > rare:
            end += 1
        if total[end] - total[at] > rare:
            break
        if places and places[-1][1] == end:
            places.pop()
        places.append((at, end))
    return places or [(0, size)]


def _searcher(docs: DataFrame, text_col: str, items: list[tuple[object, list[bytes]]], min_score: float, width: int,
              chance: float) -> Callable:
    """Function for batches of documents that finds ``items`` in them."""
    items = [(key, words) for key, words in items if words]
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    size = len(vocabulary)
    counts = _word_counts(ids_and_texts(docs, text_col, text_col), vocabulary)
    log_share = np.log(np.maximum(counts[:size], 1) / max(1, counts.sum()))
    rare = np.log(max(chance, 1 / max(1, counts.sum())))
    numbered = [np.array([vocabulary[w] for w in words], np.int64) for _, words in items]
    seeds: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
    for i, item in enumerate(numbered):
        for at, end in _seed_places(log_share[item], rare, width):
            seeds[tuple(item[at:end].tolist())].append((i, at))
    widths: dict[int, set[int]] = defaultdict(set)
    first = np.zeros(size + 1, bool)
    for seed in seeds:
        widths[seed[0]].add(len(seed))
        first[seed[0]] = True

    def hits(words: np.ndarray) -> dict[int, list[int]]:
        """Positions in the document where each item would begin, judged by each seed."""
        begins = defaultdict(list)
        for at in np.flatnonzero(first[words]).tolist():
            for n in widths[int(words[at])]:
                for i, inside in seeds.get(tuple(words[at:at + n].tolist()), ()):
                    begins[i].append(at - inside)
        return begins

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                words = np.fromiter((vocabulary.get(w, size) for w in plain_bytes(text).split()), np.int64)
                for i, begins in hits(words).items():
                    item, best = numbered[i], (0.0, 0, 0)
                    slack = len(item) // 2 + 1
                    begins = np.unique(begins)
                    for group in np.split(begins, np.flatnonzero(np.diff(begins) > slack) + 1):
                        low = max(0, int(group[0]) - slack)
                        score, end = align(item, words[low:int(group[-1]) + len(item) + slack])
                        best = max(best, (score, -low, -(low + end)))
                        if score == 1.0:
                            break
                    if best[0] >= min_score:
                        out.append((key, items[i][0], best[0], -best[1], -best[2]))
            yield pd.DataFrame(out, columns=["id", "item_id", "score", "word_start", "word_end"]).astype({"item_id": "object"})

    return search
