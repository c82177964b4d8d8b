"""Corpus operators against plain Python that tries everything.  All texts and credentials are made up for the tests."""

import random
import re
from collections import Counter
from math import log2, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattwise.llm.decontamination import find_benchmark_copies
from wattwise.llm import language_model
from wattwise.llm.language_id import ContextTrees
from wattwise.llm.language_model import score_texts
from wattwise.llm.secret_scan import KINDS, RandomnessModel, find_secrets, train_randomness

SCHEMA = "doc_id long, text string"


def words(draw: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


def test_single_word_scores_equal_counting_by_hand(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(["Aa", "aa", "b", "É", "é", "c\t", "d\n\n", "e f", "g,"], k=draw.randint(0, 40)))) for i in range(120)]
    rows += [(120, None), (121, ""), (122, "only here"), (5, rows[5][1])]
    tokens = [(i, i % 5 == 1, (text or "").encode().lower().split() + [None]) for i, text in rows]
    count = Counter(w for _, held, ws in tokens if not held for w in ws)
    total, kinds = sum(count.values()), len(count)
    want = sorted((i, held, len(ws), sum(count[w] > 0 for w in ws), total,
                   sum(log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)) for i, held, ws in tokens)
    got = sorted(tuple(r) for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 1).drop("score").collect())
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])


def test_scores_do_not_depend_on_how_words_are_spread(spark, monkeypatch):
    draw = random.Random(4)
    usual = words(draw, 60)
    rows = [(i, " ".join("of the" if draw.random() < 0.4 else draw.choice(usual) for _ in range(40))) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6, "doc_id").cache()

    def scores():
        return {r["id"]: r for r in score_texts(docs, F.col("doc_id") % 5 == 1).collect()}

    whole = scores()
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    spread = scores()
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), "text", F.lit(False).alias("held_out"))
    frequent = language_model._frequent(rows, 20_000)
    assert len(frequent.pairs)
    parts = language_model._shards(rows, frequent, 20_000).where("shard >= 0").select(F.expr("aggregate(parts, 0L, (n, p) -> n + length(p.docs) div 2)").alias("n"))
    assert parts.agg(F.max("n")).first()[0] < 3000
    assert whole.keys() == spread.keys()
    for key, one in whole.items():
        assert tuple(one)[:5] == tuple(spread[key])[:5]
        assert spread[key].base_score == pytest.approx(one.base_score)
        assert spread[key].score == pytest.approx(one.score, rel=0.03)


def test_code_lengths_equal_coding_byte_by_byte():
    order, draw = 3, random.Random(2)
    texts = {"xx": [" ".join(words(draw, 30, "aeiost")) for _ in range(4)], "yy": [" ".join(words(draw, 30, "klmnoö")) for _ in range(3)]}
    trees = ContextTrees(texts, order)
    margin = b"\n" * order

    def bits(learned: bytes, text: bytes) -> float:
        seen = Counter((learned[i - k:i], learned[i]) for i in range(order, len(learned)) for k in range(order + 1))
        total, kinds = Counter(), Counter()
        for (context, _), n in seen.items():
            total[context] += n
            kinds[context] += 1

        def cost(context: bytes, byte: int) -> float:
            room = total[context] + kinds[context]
            if n := seen[context, byte]:
                return log2(room / n)
            return (log2(room / kinds[context]) if room else 0.0) + (cost(context[1:], byte) if context else 8.0)

        whole = margin + text
        return sum(cost(whole[i - order:i], whole[i]) for i in range(order, len(whole)))

    probes = [t.encode() for t in ("aeio stea", "klö mno", "zzz 123 aeklö", "x")]
    want = [[bits(b"".join(margin + t.encode() for t in texts[lang]), p) for lang in ("xx", "yy")] for p in probes]
    assert np.allclose(trees.code_lengths(probes), want, rtol=1e-5)


def test_known_secrets_equal_a_scan_of_each_text(spark):
    draw = random.Random(3)
    parts = ["password", "PassWd", "api_key", "APIKEY", "token", "secret", '"', "'", " ", "  ", ":", "=", "é", "\n", "AKIA", "Q7Z9" * 4, "0af3" * 6,
             "deadbeef", "hunter2", "x", "/+_.-", "😀"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(1, 40)))) for i in range(1500)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def spans(text: str) -> list[tuple]:
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    got = {r.id: [(s.start, s.kind, s.end) for s in r.spans]
           for r in find_secrets(spark.createDataFrame(rows, SCHEMA), RandomnessModel((0.0,) * 128**2)).collect()}
    assert got == {i: spans(text) for i, text in rows}
    assert {kind for found in got.values() for _, kind, _ in found} == {0, 1, 2}


def test_random_strings_of_unknown_shape_are_told_from_names(spark):
    draw = random.Random(4)
    syllables = ["con", "fig", "re", "quest", "hand", "ler", "ser", "vice", "get", "user", "id", "data", "load", "er", "max", "size", "in", "dex"]
    key = lambda: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=draw.randint(24, 40)))
    name = lambda: draw.choice(["_", "-", ""]).join("".join(draw.choices(syllables, k=2)) for _ in range(5))
    model = train_randomness(spark.createDataFrame([(i, f"secret={key()} then {name()} {name()}") for i in range(500)], SCHEMA))
    fresh = [(i, f"see {key() if i % 2 else name()} there") for i in range(600)]
    found = {r.id for r in find_secrets(spark.createDataFrame(fresh, SCHEMA), model).collect() if any(KINDS[s.kind] == "random" for s in r.spans)}
    caught, false = sum(i % 2 for i in found), sum(1 - i % 2 for i in found)
    assert caught >= 270 and false <= 3


def test_benchmark_copies_equal_aligning_every_pair(spark):
    draw = random.Random(5)
    items = [words(draw, draw.randint(20, 40)) for _ in range(6)]

    def edited(item: list[str], share: float) -> list[str]:
        out = []
        for word in item:
            change = draw.random() / share
            out += [word] if change >= 1 else [] if change < 0.33 else words(draw, 1) if change < 0.66 else [word, *words(draw, 1)]
        return out

    docs = [words(draw, draw.randint(0, 40)) + (edited(items[i % 6], 0.02 + i % 5 * 0.04) if i % 3 else []) + words(draw, 30) for i in range(90)]

    def score(item: list[str], text: list[str]) -> float:
        above, best = [0] * (len(text) + 1), 0
        for a in item:
            row = [0]
            for j, b in enumerate(text):
                row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
            above, best = row, max(best, *row)
        return best / (2 * len(item))

    want = {(i, k): s for i, text in enumerate(docs) for k, item in enumerate(items) if (s := score(item, text)) >= 0.6}
    got = find_benchmark_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], SCHEMA),
                                spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"))
    assert {(r.id, r.item_id): r.score for r in got.collect()} == pytest.approx(want) and len(want) >= 50
