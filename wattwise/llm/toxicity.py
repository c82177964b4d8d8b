"""Toxic spans by a linear-chain conditional random field.

Only documents carry labels, so the words that set toxic documents apart label the tokens of a
training sample.  A word may tell by itself, or by a stem that the text uses again nearby.  The field
learns from those tokens how much each of them and each neighbouring tag counts.  Forward-backward marginals then give every token its probability; they
add up to the document's score and mark the offending places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wattwise.llm.text import column, ids_and_texts, map_texts, plain_bytes

STEMS = (5, 4)
SEGMENT = 32
RUN = 5
NEAR = 200
CACHED_WORDS = 500_000
_TOKEN = re.compile(rb"\S+")


def _forms(word: bytes) -> list[str]:
    """What may tell about a word: itself, then its stems, the longest first."""
    text = word.decode("utf-8", "ignore")
    return ["=" + text] + [text[:n] for n in STEMS if len(text) >= n]


class _Observed(dict):
    """Feature number of each word; 0 for words that tell nothing."""

    def __init__(self, features: dict[str, int]):
        super().__init__()
        self.features = features

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = number = next((self.features[f] for f in _forms(word) if f in self.features), 0)
        return number


def _lone(forms: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which tokens have no other of the same form within ``NEAR`` places."""
    order = np.lexsort((places, forms))
    close = (np.diff(forms[order]) == 0) & (np.diff(places[order]) <= NEAR)
    lone = np.empty(len(forms), bool)
    lone[order] = ~(np.append(close, False) | np.append(False, close))
    return lone


@dataclass
class ToxicField:
    """Trained weights: per feature the toxic tag's advantage, and the four transitions between tags."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def __post_init__(self) -> None:
        self.observed = _Observed(self.features)
        self.stems = np.array([False, *(f[0] != "=" for f in self.features)])
        step = np.exp(self.moves) * np.exp([0.0, self.weights[0]])
        self.gaps = [np.eye(2)]
        for _ in range(64):
            self.gaps.append((nxt := self.gaps[-1] @ step) / nxt.sum())
        self.step = np.exp(self.moves)

    def __reduce__(self):
        return ToxicField, (self.features, self.weights, self.moves)

    def observe(self, words: list[bytes]) -> np.ndarray:
        """Feature number of each token of a text; a stem counts only where it is used again nearby."""
        seen = np.fromiter(map(self.observed.__getitem__, words), np.int64, len(words))
        places = np.flatnonzero(self.stems[seen])
        if len(places):
            seen[places[_lone(seen[places], places)]] = 0
        return seen

    def marginals(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the telling tokens and the probability of the toxic tag at each.

        The tokens between them all look alike, so powers of one matrix carry the messages across;
        beyond 64 such tokens the power no longer changes.
        """
        places = np.flatnonzero(seen)
        emit = [np.array([1.0, np.exp(w)]) for w in self.weights[seen[places]]]
        between = np.diff(np.concatenate([[-1], places, [len(seen)]])) - 1
        ahead, behind = [], []
        message = np.ones(2)
        for k, e in enumerate(emit):
            if k == 0 and between[0]:
                message = np.array([1.0, np.exp(self.weights[0])]) @ self.gaps[min(between[0] - 1, 64)]
            elif k:
                message = message @ self.gaps[min(between[k], 64)]
            message = (message @ self.step if k or between[0] else message) * e
            message = message / message.sum()
            ahead.append(message)
        message = np.ones(2)
        for k in range(len(emit) - 1, -1, -1):
            message = self.gaps[min(between[k + 1], 64)] @ message
            behind.append(message / message.sum())
            message = self.step @ (emit[k] * behind[-1])
        both = np.array(ahead) * np.array(behind[::-1])
        return places, both[:, 1] / both.sum(axis=1)


def _fit_field(segments: np.ndarray, tags: np.ndarray, times: np.ndarray, count: int, steps: int = 100,
               decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent (Adam) on the conditional likelihood of ``tags`` over segments that occur ``times`` each."""
    w, moves = np.zeros(count), np.zeros((2, 2))
    w[0] = -2.0
    size = segments.shape[1]
    weigh = np.repeat(times, size)
    truth_w = np.bincount(segments.ravel(), tags.ravel() * weigh, count)
    truth_m = np.array([[times @ np.sum((tags[:, :-1] == a) & (tags[:, 1:] == b), axis=1) for b in (0, 1)] for a in (0, 1)])
    m1, m2 = np.zeros(count + 4), np.zeros(count + 4)
    for t in range(1, steps + 1):
        emit = np.stack([np.ones(segments.shape), np.exp(w[segments])], axis=2)
        step = np.exp(moves)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0]
        for i in range(size):
            if i:
                ahead[:, i] = (ahead[:, i - 1] @ step) * emit[:, i]
            ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
        for i in range(size - 2, -1, -1):
            behind[:, i] = (emit[:, i + 1] * behind[:, i + 1]) @ step.T
            behind[:, i] /= behind[:, i].sum(axis=1, keepdims=True)
        both = ahead * behind
        toxic = both[:, :, 1] / both.sum(axis=2)
        pair = ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        slope = np.concatenate([truth_w - np.bincount(segments.ravel(), toxic.ravel() * weigh, count), (truth_m - np.tensordot(times, pair.sum(axis=1), 1)).ravel()])
        slope = slope / times.sum() - decay * np.concatenate([w, moves.ravel()])
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.99 * m2 + 0.01 * slope**2
        change = 0.1 * (m1 / (1 - 0.9**t)) / (np.sqrt(m2 / (1 - 0.99**t)) + 1e-9)
        w, moves = w + change[:count], moves + change[count:].reshape(2, 2)
    return w, moves


def _uses(texts: list[list[bytes]]) -> tuple[dict[str, float], float]:
    """In how many documents each word is used and each stem recurs, and how many documents there are, repeats counted once.

    Documents that have a word inside the same run of ``RUN`` words share one use of it.  So neither
    near copies of a text nor a passage that many documents quote outweigh the word's other uses,
    while a shorter phrase counts wherever it is used.
    """
    if not any(texts):
        return {}, float(len(texts))
    number: dict[bytes, int] = {}
    word = np.array([number.setdefault(w, len(number)) for words in texts for w in words])
    sizes = np.array([len(words) for words in texts])
    doc = np.repeat(np.arange(len(texts)), sizes)
    start, size = np.repeat(np.cumsum(sizes) - sizes, sizes), sizes[doc]
    # Runs go on from a text's end to its beginning, so that the outer words lie in as many as the others.
    places = [start + (np.arange(len(word)) - start + k) % size for k in range(RUN)]
    mixed = np.random.default_rng(1).integers(1, 1 << 63, (RUN, len(number)), np.uint64)
    _, run = np.unique(sum(m[word[at]] for m, at in zip(mixed, places)), return_inverse=True)
    holders = np.bincount(np.unique(run * len(texts) + doc) // len(texts))
    most = np.ones(len(word))
    for at in places:
        most[at] = np.maximum(most[at], holders[run])
    share = 1 / most

    uses: dict[str, float] = {}
    forms = [_forms(w) for w in number]
    for level in range(1 + len(STEMS)):
        names: dict[str, int] = {}
        form = np.array([names.setdefault(f[level], len(names)) if len(f) > level else -1 for f in forms])[word]
        if level:
            # Texts lie so far apart that no stem recurs across them.
            form[_lone(form, np.arange(len(word)) + doc * NEAR)] = -1
        total = pd.Series(share).groupby([form, doc]).max().groupby(level=0).sum()
        for f, i in names.items():
            uses[f] = uses.get(f, 0.0) + total.get(i, 0.0)
    return uses, float(pd.Series(share).groupby(doc).mean().sum()) + sum(not words for words in texts)


def _evidence(a: float, n: float, b: float, m: float) -> float:
    """G squared of ``a`` hits in ``n`` documents against ``b`` hits in ``m``."""
    cells = ((a, n, a + b), (n - a, n, n + m - a - b), (b, m, a + b), (m - b, m, n + m - a - b))
    return 2 * sum(x * log(x * (n + m) / (row * col)) for x, row, col in cells if x)


def train_toxic_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", sample: int = 2000, longest: int = 100_000, evidence: float = 25.0,
                      min_ratio: float = 8.0, min_words: int = 8) -> ToxicField:
    """Learn from labelled documents.

    Args:
        labels: one row per labelled document with ``id_col`` and a 0/1 ``label_col``; rows with a
            null in either are ignored.
        sample: about how many documents of each label to learn from.
        longest: longer texts are not used for training.
        evidence: least log-likelihood ratio (G squared) between a telling word's or stem's share of
            toxic documents and of others.
        min_ratio: how many times more common it must be in toxic documents than in others.
        min_words: different words that a telling stem must stand for.
    """
    marks = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    sizes = dict(marks.groupBy("toxic").count().collect())
    spread = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = None
    for label, n in sizes.items():
        part = marks.where((F.col("toxic") == label) & (spread < int(1_000_000 * min(1.0, sample / n)))).limit(2 * sample)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return ToxicField({}, np.array([-6.0]))
    texts = ids_and_texts(docs, id_col, text_col).where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "id").select("text", "toxic").distinct().collect()
    return fit_toxic_field([(row["text"], row["toxic"]) for row in rows], evidence, min_ratio, min_words)


def fit_toxic_field(rows: list[tuple[str, int]], evidence: float = 25.0, min_ratio: float = 8.0, min_words: int = 8) -> ToxicField:
    """Learn from texts with their labels; the arguments are those of ``train_toxic_field``."""
    tokens = [(plain_bytes(text).split(), toxic) for text, toxic in rows]
    (harmless, clean), (found, bad) = (_uses([words for words, toxic in tokens if toxic == label]) for label in (0, 1))
    likely = set()
    for f, n in found.items():
        other = harmless.get(f, 0.0)
        of, out_of = max(n, bad), max(other, clean)
        if (n + 0.5) / (of + 1) >= min_ratio * (other + 0.5) / (out_of + 1) and _evidence(n, of, other, out_of) >= evidence:
            likely.add(f)
    # A stem has to stand for many words, or it would only blur the one it comes from.
    around = {(f, before, word, after) for words, toxic in tokens if toxic
              for before, word, after in zip([b"", *words], words, [*words[1:], b""]) for f in _forms(word) if f in likely}
    variety = Counter(f for f, _, _, _ in around)
    wordings = Counter((f, word) for f, _, word, _ in around)
    words_of, commonest = Counter(f for f, _ in wordings), Counter()
    for (f, _), n in wordings.items():
        commonest[f] = max(commonest[f], n)
    stems = {f for f in likely if f[0] != "=" and words_of[f] >= min_words and 2 * commonest[f] <= variety[f]}
    # The words of a telling stem may well occur alone in harmless texts.
    single = {f for f in likely if f[0] == "=" and stems.isdisjoint(f[1:1 + n] for n in STEMS)}
    features = {f: i + 1 for i, f in enumerate(sorted(single | stems))}
    observe = ToxicField(features, np.zeros(len(features) + 1)).observe

    segments, tags = [], []
    for words, toxic in tokens:
        seen = observe(words)
        seen = np.pad(seen, (0, -len(seen) % SEGMENT if len(seen) else SEGMENT))
        for at in range(0, len(seen), SEGMENT):
            part = seen[at:at + SEGMENT]
            if part.any() or at == 0:
                segments.append(part)
                tags.append((part > 0) * toxic)
    if not segments or not features:
        return ToxicField(features, np.full(len(features) + 1, -6.0))
    rows, times = np.unique(np.hstack([np.array(segments), np.array(tags)]), axis=0, return_counts=True)
    weights, moves = _fit_field(rows[:, :SEGMENT], rows[:, SEGMENT:], times, len(features) + 1)
    return ToxicField(features, weights, moves)


def score_toxicity(docs: DataFrame, model: ToxicField, id_col: str = "doc_id", text_col: str = "text",
                   min_span: float = 0.5) -> DataFrame:
    """Toxicity of each whole text.

    Returns ``id, score, spans``.  The score is the probability that at least one token is toxic
    when their marginals are taken as independent; texts without telling words score near 0, as do
    null and empty ones.  ``spans`` holds ``start, end, probability`` (code points, end exclusive) of
    the tokens with a marginal of ``min_span`` or more.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                plain = plain_bytes(text)
                words = plain.split()
                seen = model.observe(words)
                if not seen.any():
                    scores.append(0.0)
                    spans.append([])
                    continue
                places, chances = model.marginals(seen)
                scores.append(float(-np.expm1(np.log1p(-np.minimum(chances, 1 - 1e-12)).sum())))
                marked = dict(zip(places[chances >= min_span].tolist(), chances[chances >= min_span].tolist()))
                spans.append(_offsets(text, plain, marked) if marked else [])
            yield pd.DataFrame({"id": batch["id"], "score": scores, "spans": spans})

    return map_texts(docs, id_col, text_col, score, "score double, spans array<struct<start:long,end:long,probability:double>>")


def _offsets(text: str, plain: bytes, marked: dict[int, float]) -> list[dict]:
    raw, out, at, chars = text.encode("utf-8", "replace"), [], 0, 0
    for i, token in enumerate(_TOKEN.finditer(plain)):
        if i in marked:
            start = chars + len(raw[at:token.start()].decode("utf-8", "ignore"))
            at, chars = token.end(), start + len(token.group().decode("utf-8", "ignore"))
            out.append({"start": start, "end": chars, "probability": marked[i]})
    return out
