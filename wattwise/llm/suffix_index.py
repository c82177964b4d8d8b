"""Repeated byte strings by a family of suffix arrays of geometric sizes.

Batches of text get a suffix array each.  A new array is merge-scanned against every level of the
family for strings that both hold, and then joins the family: levels that are no larger than it are
merged into it, so there are only logarithmically many and each suffix is merged as rarely.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from wattwise.llm.repeats import Bytes, Regions, names, remove_repeats

BATCH = 1 << 18


class SuffixArrays:
    """Suffixes by the names of their first bytes, in sorted levels."""

    def __init__(self, count: int):
        self.repeated = np.zeros(count, bool)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, suffixes: np.ndarray) -> None:
        """Index a batch, marking suffixes that equal one another or an indexed one."""
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        same = np.flatnonzero(keys[1:] == keys[:-1])
        self.repeated[suffixes[same]] = self.repeated[suffixes[same + 1]] = True
        for level_keys, level_suffixes in self.levels:
            left = np.searchsorted(level_keys, keys, "left")
            hit = level_keys[np.minimum(left, len(level_keys) - 1)] == keys
            self.repeated[suffixes[hit]] = True
            # One mark per indexed string is enough: its equals in the level are marked already.
            self.repeated[level_suffixes[left[hit]]] = True
        while self.levels and len(self.levels[-1][0]) <= len(keys):
            level_keys, level_suffixes = self.levels.pop()
            keys, suffixes = np.concatenate([level_keys, keys]), np.concatenate([level_suffixes, suffixes])
            order = np.argsort(keys, kind="stable")
            keys, suffixes = keys[order], suffixes[order]
        self.levels.append((keys, suffixes))


def shared_strings(regions: Regions, size: int) -> np.ndarray:
    """For each window, whether another one holds the same ``size`` bytes."""
    places = regions.windows()
    family = SuffixArrays(len(places))
    keys = names(regions.codes, size)
    for at in range(0, len(places), BATCH):
        part = np.arange(at, min(at + BATCH, len(places)))
        family.add(keys[places[part]], part)
    return family.repeated


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 400) -> DataFrame:
    """Each document without the bytes of strings that occur anywhere else, itself included.

    A string is ``size`` successive bytes of one document's UTF-8 text.  All documents are judged as
    they are given, so of two copies neither stays.  Returns ``id, n_units, n_removed, spans, kept``:
    bytes before and removed, the removed runs, and the remaining bytes, which may begin or end
    inside a character.  Null and empty texts have no bytes.  Of repeated rows, each counts as a copy
    of the other.
    """
    return remove_repeats(docs, Bytes, size, lambda regions: shared_strings(regions, size), id_col, text_col)
