"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context has a restaurant whose customers are the words seen after it.  Its tables are the
customers of the restaurant above, which all contexts share and whose own base is uniform.  A
context is the previous word's hash class, so their number is fixed while the words grow with the
corpus.  Gibbs sweeps seat the customers anew by the Chinese-restaurant rule given all totals, and
a text's probability averages the predictions of several seatings.

The corpus is kept as shards by word: all that is known of a word lies in one shard, next to the
places where documents use it.  A sweep is one pass over the shards that exchanges only the
contexts' totals.  Words too frequent for one shard are spread over many by context, and pairs of
words too frequent for one shard by block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from wattwise.llm.text import column
from wattwise.sources.store import stored

CONTEXTS = 1 << 14
BLOCK_TOKENS, BLOCK_DOCS = 1_000_000, 1 << 15
SHARD_TOKENS = 2_000_000
SLICE = 2048
END = np.uint64(xxhash.xxh3_64_intdigest(b" end"))
START_CONTEXT = 0
# Every shard sends these sums for each document that it knows words of.
SUM_TYPES = {"score": "<f4", "base_score": "<f8", "n_known": "<u4"}


def _codes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words and of the end sign."""
    words = text.encode("utf-8", "replace").lower().split()
    return np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), END)


def _tokens(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``texts`` end to end, the context of each, and the texts' lengths."""
    sizes = np.array([len(t) for t in texts])
    word = np.concatenate(texts)
    context = np.empty(len(word), np.uint16)
    context[1:] = 1 + word[:-1] % np.uint64(CONTEXTS - 1)
    context[np.cumsum(sizes) - sizes] = START_CONTEXT
    return word, context, sizes


def _pair_codes(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return word ^ (context.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def _places(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` occur in the sorted array ``known``, and where."""
    if not len(known):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    found = np.flatnonzero(known[at] == values)
    return found, at[found]


@dataclass(frozen=True)
class Frequent:
    """Words, and words after a context, whose tokens are spread over shards.

    ``pairs`` holds sorted codes, ``pair_word`` the place of each pair's word in ``words``.
    """

    words: np.ndarray
    pairs: np.ndarray
    pair_word: np.ndarray
    pair_context: np.ndarray


def _frequent(rows: DataFrame, tokens: int, sample: int = 5000, share: float = 0.002) -> Frequent:
    """Words and pairs that make up at least ``share`` of a sample's tokens, or a quarter of a shard if that is less.

    They only decide how the work is spread.  The sample grows with the corpus so that each is seen
    some 40 times.  There are at most four times as many words as shards, or ``1 / share``.
    """
    share = min(share, SHARD_TOKENS / 4 / max(1, tokens))
    part = min(1.0, max(sample / max(1, rows.count()), 40 / share / max(1, tokens)))
    # The identifier is hashed too, or the copies of a text would be drawn all together.
    chosen = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < int(1_000_000 * part)).select("text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                word, context, _ = _tokens([_codes(t) for t in batch["text"]])
                for codes, places in ((word, np.full(len(word), -1)), (_pair_codes(word, context), context.astype(int))):
                    _, first, n = np.unique(codes, return_index=True, return_counts=True)
                    often = n >= share * len(word) / 4
                    yield pd.DataFrame({"word": word[first[often]].view(np.int64), "context": places[first[often]], "n": n[often]})
                yield pd.DataFrame({"word": [0], "context": [-2], "n": [len(word)]})

    counts = stored(chosen.mapInPandas(count, "word long, context int, n long").groupBy("word", "context").agg(F.sum("n").alias("n")))
    total = counts.where("context = -2").agg(F.sum("n")).first()[0] or 0
    found = counts.where((F.col("n") >= share * total) & (F.col("context") > -2)).select("word", "context").collect()
    word = np.array([r["word"] for r in found], np.int64).view(np.uint64)
    context = np.array([r["context"] for r in found], int)
    words, pair = np.unique(word), context >= 0
    codes = _pair_codes(word[pair], context[pair])
    order = np.argsort(codes)
    return Frequent(words, codes[order], np.searchsorted(words, word[pair][order]), context[pair][order])


def _shards(rows: DataFrame, frequent: Frequent, tokens: int) -> DataFrame:
    """All tokens by word: one row per shard with a part from every block of documents, and the blocks' own rows.

    A part lists its distinct words, how many tokens each has, and per token the context and the
    document, whose top bit marks documents not to learn from.
    """
    count = tokens // SHARD_TOKENS + 1

    def ship(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 24
        ids, texts, held, tokens = [], [], [], 0

        def flush() -> pd.DataFrame:
            word, context, sizes = _tokens(texts)
            doc = np.repeat(np.arange(len(sizes), dtype=np.uint16) | np.array(held, np.uint16) << 15, sizes)
            spread = np.where(np.isin(word, frequent.words), context, 0).astype(np.uint64)
            spread[_places(frequent.pairs, _pair_codes(word, context))[0]] += np.uint64(xxhash.xxh3_64_intdigest(str(block)) >> 32)
            shard = ((word >> np.uint64(20)) + spread * np.uint64(0x9E3779B1)) % np.uint64(count)
            order = np.lexsort((word, shard))
            word, context, doc, shard = word[order], context[order], doc[order], shard[order]
            out = [(-1 - block, block, None, sizes.astype("<u4").tobytes(), None, np.array(held, np.uint8).tobytes(), list(ids))]
            cuts = np.flatnonzero(np.diff(shard)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shard)]):
                first = np.flatnonzero(np.r_[True, word[a + 1:b] != word[a:b - 1]])
                out.append((int(shard[a]), block, word[a:b][first].tobytes(), np.diff(np.append(first, b - a)).astype("<u4").tobytes(),
                            context[a:b].tobytes(), doc[a:b].tobytes(), None))
            return pd.DataFrame(out, columns=["shard", "block", "words", "runs", "contexts", "docs", "ids"])

        for batch in batches:
            for key, text, out in zip(batch["id"], batch["text"], batch["held_out"]):
                codes = _codes(text)
                # A text longer than a block still forms one document of its block.
                if texts and (tokens + len(codes) > BLOCK_TOKENS or len(texts) == BLOCK_DOCS):
                    yield flush()
                    block, ids, texts, held, tokens = block + 1, [], [], [], 0
                ids.append(key)
                texts.append(codes)
                held.append(bool(out))
                tokens += len(codes)
        if texts:
            yield flush()

    parts = rows.mapInPandas(ship, "shard long, block long, words binary, runs binary, contexts binary, docs binary, ids array<string>")
    return stored(parts.groupBy("shard").agg(F.collect_list(F.struct(*parts.columns[1:])).alias("parts")))


@dataclass
class Totals:
    """What the restaurants need to know of one another."""

    frequent: Frequent
    sums: np.ndarray = field(default_factory=lambda: np.zeros(0))

    # Layout of ``sums``: customers and tables by context, count and parent customers by frequent word, customers by
    # frequent pair, then the rest.
    REST = ("tokens", "words", "once", "twice", "customers", "tables")

    def __post_init__(self) -> None:
        parts = [CONTEXTS, CONTEXTS, len(self.frequent.words), len(self.frequent.words), len(self.frequent.pairs), len(self.REST)]
        if not len(self.sums):
            self.sums = np.zeros(sum(parts))
        self.seated, self.tabled, self.counts, self.parents, self.pairs, self.rest = np.split(self.sums, np.cumsum(parts)[:-1])

    def get(self, name: str) -> float:
        return float(self.rest[self.REST.index(name)])

    def add(self, name: str, value: float) -> None:
        self.rest[self.REST.index(name)] += value


class Shard:
    """The tokens of a shard's words, and the customers of each word in each context.

    Of frequent words and pairs, other shards hold tokens too.
    """

    def __init__(self, parts: list[dict], frequent: Frequent):
        distinct = [np.frombuffer(p["words"], np.uint64) for p in parts]
        self.words, place = np.unique(np.concatenate(distinct), return_inverse=True)
        word = np.repeat(place, np.concatenate([np.frombuffer(p["runs"], "<u4") for p in parts]))
        context = np.concatenate([np.frombuffer(p["contexts"], np.uint16) for p in parts])
        doc = np.concatenate([np.frombuffer(p["docs"], np.uint16) for p in parts])
        self.blocks = [p["block"] for p in parts]
        self.sizes = [len(p["docs"]) // 2 for p in parts]
        self.doc = doc & np.uint16(BLOCK_DOCS - 1)
        pairs, self.pair = np.unique(word.astype(np.int64) << 16 | context, return_inverse=True)
        self.word, self.context = pairs >> 16, pairs & 0xFFFF
        self.customers = np.bincount(self.pair, doc < BLOCK_DOCS, len(pairs)).astype(np.int64)
        self.count = np.bincount(self.word, self.customers, len(self.words))
        self.often, self.often_at = _places(frequent.words, self.words)
        self.shared, self.shared_at = _places(frequent.pairs, _pair_codes(self.words[self.word], self.context))
        self.own = np.ones(len(pairs), bool)
        self.own[self.shared] = False


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of one dish each, when ``new_table`` is the weight of opening another.

    Customers sit down one after another; once many are seated they come in groups of a quarter of
    those, drawn at once with the group's common chance.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        group = np.minimum(max(1, seated // 4), customers[left] - seated)
        chance = new_table[left] / (new_table[left] + seated - discount * tables[left])
        tables[left] += random.binomial(group, chance)
        seated += max(1, seated // 4)
        left = left[customers[left] > seated]
    return tables


@dataclass
class Seating:
    """One sampled seating of a shard, with all customers and tables of the pairs that it shares."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    parent: np.ndarray


def _shared_tables(totals: Totals, discount: float, strength: float, seed: list[int]) -> np.ndarray:
    """Tables of the frequent pairs; every shard draws the same ones."""
    frequent, words = totals.frequent, totals.get("words")
    parent = (totals.counts[frequent.pair_word] + 0.5) / (totals.get("tokens") + 0.5 * (words + 1))
    opening = strength + discount * totals.tabled[frequent.pair_context]
    return seat(totals.pairs.astype(np.int64), opening * parent, discount, np.random.default_rng(seed))


def _sample(shard: Shard, totals: Totals, discounts: tuple[float, float], strength: float, seed: list[int], number: int) -> Seating:
    """Seat the shard's customers given the totals of all others, then their tables in the restaurant above."""
    low, high = discounts
    random = np.random.default_rng([*seed, number])
    base = 1 / (totals.get("words") + 1)
    count = shard.count.copy()
    count[shard.often] = totals.counts[shard.often_at]
    parent = (count + 0.5) / (totals.get("tokens") + 0.5 * (totals.get("words") + 1))
    opening = strength + low * totals.tabled[shard.context]
    tables = seat(np.where(shard.own, shard.customers, 0), opening * parent[shard.word], low, random)
    above = np.bincount(shard.word, tables, len(shard.words)).astype(np.int64)
    customers_here = shard.customers.copy()
    customers_here[shard.shared] = totals.pairs[shard.shared_at]
    tables[shard.shared] = _shared_tables(totals, low, strength, seed)[shard.shared_at]
    mine = above.copy()
    if totals.get("customers"):
        above[shard.often] = totals.parents[shard.often_at]
    weight = strength + high * totals.get("tables")
    higher = seat(above, np.full(len(above), weight * base), high, random)
    customers = totals.get("customers") or totals.get("tokens")
    parent = (np.maximum(above - high * higher, 0) + weight * base) / (strength + customers)
    return Seating(customers_here, tables, mine, higher, parent)


def _summed(shards: DataFrame, frequent: Frequent, measure) -> Totals:
    """Add up what ``measure`` puts into the totals, over all shards."""
    size = len(Totals(frequent).sums)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Totals(frequent)
        for batch in batches:
            for number, parts in zip(batch["shard"], batch["parts"]):
                measure(number, Shard(parts, frequent), totals)
        yield pd.DataFrame({"slice": range(0, size, SLICE), "sums": [totals.sums[a:a + SLICE].tobytes() for a in range(0, size, SLICE)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": group["slice"][:1], "sums": [np.sum([np.frombuffer(s) for s in group["sums"]], axis=0).tobytes()]})

    sums = np.zeros(size)
    for at, data in shards.where("shard >= 0").mapInPandas(partial, "slice long, sums binary").groupBy("slice").applyInPandas(
            add, "slice long, sums binary").collect():
        sums[at:at + SLICE] = np.frombuffer(data)
    return Totals(frequent, sums)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", strength: float = 1.0,
                sweeps: int = 2, samples: int = 3, seed: int = 7) -> DataFrame:
    """Log probability of every whole text under a model learned from the documents that are not held out.

    Args:
        held_out: true for documents not to learn from; null counts as false.
        strength: concentration of every restaurant.  Discounts come from how many words were seen
            once and twice.
        sweeps: seatings drawn before the samples.
        samples: seatings whose predictions are averaged.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``, log10 throughout;
    ``base_score`` is that of smoothed single-word counts.  Words are lower-cased and an end sign follows
    each text; a null or empty text is that sign alone.  Repeated rows are scored, and learned from,
    each time.
    """
    rows = docs.select(column(id_col).cast("string").alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    tokens = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / 6)
    frequent = _frequent(rows, tokens)
    shards = _shards(rows, frequent, tokens)

    def count(_: int, shard: Shard, totals: Totals) -> None:
        np.add.at(totals.seated, shard.context, shard.customers)
        own = shard.customers[shard.own]
        np.add.at(totals.tabled, shard.context[shard.own], np.minimum(own, 1))
        np.add.at(totals.counts, shard.often_at, shard.count[shard.often])
        np.add.at(totals.pairs, shard.shared_at, shard.customers[shard.shared])
        totals.add("tokens", shard.count.sum())
        totals.add("words", np.count_nonzero(np.delete(shard.count, shard.often)))
        totals.add("once", np.count_nonzero(own == 1))
        totals.add("twice", np.count_nonzero(own == 2))

    known = _summed(shards, frequent, count)
    known.add("words", np.count_nonzero(known.counts))
    np.add.at(known.tabled, frequent.pair_context, np.minimum(known.pairs, 1))
    known.add("once", np.count_nonzero(known.pairs == 1))
    known.add("twice", np.count_nonzero(known.pairs == 2))
    once, twice = known.get("once"), known.get("twice")
    discounts = (min(0.95, max(0.1, once / max(1.0, once + 2 * twice))), 0.5)

    totals = known
    for sweep in range(sweeps):
        def reseat(number: int, shard: Shard, new: Totals, now: Totals = totals) -> None:
            drawn = _sample(shard, now, discounts, strength, [seed, sweep], number)
            np.add.at(new.tabled, shard.context[shard.own], drawn.tables[shard.own])
            np.add.at(new.parents, shard.often_at, drawn.parent_customers[shard.often])
            new.add("customers", drawn.parent_customers.sum())
            new.add("tables", np.delete(drawn.parent_tables, shard.often).sum())

        drawn = _summed(shards, frequent, reseat)
        drawn.seated[:], drawn.counts[:], drawn.pairs[:] = known.seated, known.counts, known.pairs
        shared = _shared_tables(totals, discounts[0], strength, [seed, sweep])
        np.add.at(drawn.tabled, frequent.pair_context, shared)
        np.add.at(drawn.parents, frequent.pair_word, shared)
        drawn.add("customers", shared.sum())
        for name in ("tokens", "words"):
            drawn.add(name, known.get(name))
        drawn.add("tables", np.count_nonzero(known.counts))
        totals = drawn

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, parts in zip(batch["shard"], batch["parts"]):
                shard = Shard(parts, frequent)
                chance = np.zeros(len(shard.word))
                for sample in range(samples):
                    drawn = _sample(shard, totals, discounts, strength, [seed, sweeps + sample], number)
                    opening = strength + discounts[0] * totals.tabled[shard.context]
                    chance += (drawn.customers - discounts[0] * drawn.tables + opening * drawn.parent[shard.word]) / (
                        strength + totals.seated[shard.context])
                seen = shard.count.copy()
                seen[shard.often] = totals.counts[shard.often_at]
                plain = np.log10((seen + 0.5) / (totals.get("tokens") + 0.5 * (totals.get("words") + 1)))
                columns = (np.log10(chance / samples)[shard.pair], plain[shard.word][shard.pair], (seen > 0)[shard.word][shard.pair])
                ends = np.cumsum(shard.sizes)
                out = []
                for block, a, b in zip(shard.blocks, ends - shard.sizes, ends):
                    sums = [np.bincount(shard.doc[a:b], c[a:b]) for c in columns]
                    used = np.flatnonzero(sums[1]).astype("<u2")
                    out.append((block, used.tobytes(), *(s[used].astype(SUM_TYPES[c]).tobytes() for c, s in zip(SUM_TYPES, sums))))
                yield pd.DataFrame(out, columns=["block", "docs", "score", "base_score", "n_known"])

    scored = shards.where("shard >= 0").mapInPandas(predict, "block long, docs binary, score binary, base_score binary, n_known binary")
    blocks = shards.where("shard < 0").select(F.explode("parts").alias("p")).select("p.block", "p.ids", F.col("p.runs").alias("sizes"), F.col("p.docs").alias("held"))

    def gather(_: tuple, heads: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        head = heads.iloc[0]
        sums = {c: np.zeros(len(head["ids"])) for c in SUM_TYPES}
        for part in parts.itertuples():
            used = np.frombuffer(part.docs, "<u2")
            for name, total in sums.items():
                total[used] += np.frombuffer(getattr(part, name), SUM_TYPES[name])
        return pd.DataFrame({"id": head["ids"], "held_out": np.frombuffer(head["held"], np.uint8) > 0, "n_tokens": np.frombuffer(head["sizes"], "<u4").astype(np.int64),
                             "n_known": sums["n_known"].astype(np.int64), "train_tokens": int(known.get("tokens")),
                             "base_score": sums["base_score"], "score": sums["score"]})

    out = blocks.groupBy("block").cogroup(scored.groupBy("block")).applyInPandas(
        gather, "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
