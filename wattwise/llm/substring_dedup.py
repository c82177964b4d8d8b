"""Repeated word passages by suffix trees over groups of suffixes with a common anchor.

The suffixes of all documents are too many for one tree.  Suffixes whose windows share an anchor go
to one task (large groups are split by the windows' hashes), and each task builds the tree of its
group from the root down.  Edges are followed only while at least two suffixes share them, so what is left at the
wanted depth are the deep internal nodes: passages that occur more than once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from wattwise.llm.repeats import Regions, Words, names, remove_repeats


def deep_nodes(regions: Regions, depth: int) -> np.ndarray:
    """For each suffix that begins a window, whether it lies below an internal node of at least ``depth`` words."""
    suffixes = regions.windows()
    node = np.zeros(len(suffixes), np.int64)
    alive = np.arange(len(suffixes))
    done, edge = 0, 1
    while done < depth and len(alive):
        edge = min(edge, depth - done)
        labels = names(regions.codes, edge)[suffixes[alive] + done]
        order = np.lexsort((labels, node[alive]))
        alive, labels = alive[order], labels[order]
        fresh = np.r_[True, (np.diff(node[alive]) != 0) | (labels[1:] != labels[:-1])]
        child = np.cumsum(fresh) - 1
        node[alive] = child
        alive = alive[np.bincount(child)[child] > 1]
        done, edge = done + edge, edge * 4
    out = np.zeros(len(suffixes), bool)
    out[alive] = True
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 35) -> DataFrame:
    """Each document without the words of passages that occur anywhere else, itself included.

    A passage is a run of ``words`` words; case and punctuation count.  All documents are judged as
    they are given, so of two copies neither stays.  Returns ``id, n_units, n_removed, spans, kept``:
    words before and removed, the removed runs, and the kept words joined by spaces as UTF-8 bytes.
    Null and empty texts have no words.  Of repeated rows, each counts as a copy of the other.
    """
    return remove_repeats(docs, Words, words, lambda regions: deep_nodes(regions, words), id_col, text_col)
