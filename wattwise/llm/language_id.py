"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts holds how often each byte followed each context.  A
text's exact code length under the frozen counts of each tree tells how well the language explains
it: a byte unseen in a context costs that context's escape and is then coded in the next shorter
one.  The shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from wattwise.llm.text import column, map_texts

UNKNOWN = "und"
CHUNK_BYTES = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """Each run of ``size`` bytes as one number, by the position of its last byte; ``data`` leads with a margin."""
    out = np.zeros(len(data), np.int64)
    for back in range(size - 1, -1, -1):
        out[size - 1:] = (out[size - 1:] << 8) | data[size - 1 - back:len(data) - back]
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each wanted key, and whether it is there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


class ContextTrees:
    """Code lengths in bits of every known context and byte, one column per language."""

    def __init__(self, texts: dict[str, list[str]], order: int):
        self.languages, self.order = sorted(texts), order
        self.margin = b"\n" * order
        data = [np.frombuffer(b"".join(self.margin + t.encode("utf-8", "replace") for t in texts[lang]) or self.margin, np.uint8)
                for lang in self.languages]
        self.symbols: list[tuple[np.ndarray, np.ndarray]] = []
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []
        shorter = None
        for k in range(order + 1):
            grams = [np.unique(_grams(d, k + 1)[order:], return_counts=True) for d in data]
            keys = np.unique(np.concatenate([g for g, _ in grams]))
            contexts = np.unique(keys >> 8)
            of = np.searchsorted(contexts, keys >> 8)
            bits = np.zeros((len(keys), len(data)), np.float32)
            escape = np.zeros((len(contexts), len(data)), np.float32)
            below = np.full((len(keys), 1), 8.0) if shorter is None else shorter[1][np.searchsorted(shorter[0], keys & ((1 << 8 * k) - 1))]
            for j, (g, n) in enumerate(grams):
                count = np.zeros(len(keys))
                count[np.searchsorted(keys, g)] = n
                total = np.bincount(of, count, len(contexts))
                kinds = np.bincount(of, count > 0, len(contexts))
                known = total > 0
                escape[known, j] = np.log2((total + kinds)[known] / kinds[known])
                room = (total + kinds)[of]
                bits[:, j] = np.where(count > 0, np.log2(np.maximum(room, 1) / np.maximum(count, 1)), escape[of, j] + below[:, min(j, below.shape[1] - 1)])
            shorter = (keys, bits)
            self.symbols.append(shorter)
            self.escapes.append((contexts, escape))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each whole text takes in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        held, size = [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text), CHUNK_BYTES):
                before = self.margin if not at else text[at - self.order:at]
                held.append((i, before + text[at:at + CHUNK_BYTES]))
                size += len(held[-1][1])
                if size >= CHUNK_BYTES:
                    self._add(held, total)
                    held, size = [], 0
        if held:
            self._add(held, total)
        return total

    def _add(self, parts: list[tuple[int, bytes]], total: np.ndarray) -> None:
        data = np.frombuffer(b"".join(p for _, p in parts), np.uint8)
        ends = np.cumsum([len(p) for _, p in parts])
        starts = ends - [len(p) - self.order for _, p in parts]
        cost = np.zeros((len(data), len(self.languages)), np.float32)
        left = np.arange(self.order, len(data))
        for k in range(self.order, -1, -1):
            grams = _grams(data, k + 1)[left]
            row, there = _find(self.symbols[k][0], grams)
            cost[left[there]] += self.symbols[k][1][row[there]]
            left, grams = left[~there], grams[~there]
            row, there = _find(self.escapes[k][0], grams >> 8)
            cost[left[there]] += self.escapes[k][1][row[there]]
        cost[left] += 8.0
        sums = np.add.reduceat(cost, np.column_stack([starts, ends]).ravel()[:-1], axis=0, dtype=np.float64)[::2]
        np.add.at(total, [i for i, _ in parts], sums)


def train_language_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         order: int = 3, sample: int = 400, longest: int = 100_000) -> ContextTrees | None:
    """Context trees of the languages found in ``lang_col``; None if no row has both text and language.

    Args:
        order: bytes in the longest context.
        sample: about how many documents of each language to learn from.
        longest: longer texts are not used for training.
    """
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), column(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= longest))
    shares = [(lang, min(1.0, sample / n)) for lang, n in rows.groupBy("lang").count().collect()]
    if not shares:
        return None
    draw = F.pmod(F.xxhash64("id", F.length("text")), F.lit(1_000_000)) / 1_000_000
    chosen: Column = F.lit(False)
    for lang, share in shares:
        chosen = chosen | ((F.col("lang") == lang) & (draw < share))
    texts: dict[str, list[str]] = {lang: [] for lang, _ in shares}
    for text, lang in rows.where(chosen).select("text", "lang").limit(2 * sample * len(shares)).collect():
        texts[lang].append(text)
    return ContextTrees({lang: found for lang, found in texts.items() if found}, order)


def identify_languages(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns ``id, language, score``; the score is the winner's probability if all languages are
    equally likely beforehand.  Null texts and those without a letter are ``und`` with score 0, and
    so is every text when there are no trees.
    """
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            language, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            known = np.array([i for i, t in enumerate(batch["text"]) if _LETTER.search(t)] if trees else [], int)
            if len(known):
                bits = trees.code_lengths([batch["text"].iloc[i].encode("utf-8", "replace") for i in known])
                best = bits.argmin(axis=1)
                language[known] = np.array(trees.languages, object)[best]
                score[known] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pd.DataFrame({"id": batch["id"], "language": language, "score": score})

    return map_texts(docs, id_col, text_col, identify, "language string, score double")
