"""The ledger of quality rules against brute force.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from wattwise.llm.quality_rules import BASE, RULES, STRICT, Policy, ablations, passes, rule_ledger

SCHEMA = "doc_id bigint, text string, id string, failed string, words string"


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    some = lambda n, letters="ab": " ".join("".join(draw.choices(letters, k=draw.randint(1, 2))) for _ in range(n))
    texts = [None, "", " \n\t ", "one", "one two", "a b c a b c", "a a a a a", "x y é \U0001f600 #1 <b>\n \nsame\nsame\nsame \n",
             "\x0bA\x0cB  C\r\nA B\tC", some(9000), *[some(draw.randint(3, 60)) for _ in range(60)], *[some(80, "abcdefghijklmnop") for _ in range(5)]]
    rows = [(i % 40 or None, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_ledger_equals_brute_force(docs):
    got = Counter(tuple(r)[:7] for r in rule_ledger(docs).collect())
    assert got == Counter((r.doc_id, *measure(r.text)) for r in docs.collect())


def test_policies_and_ablations_follow_from_the_failures(spark, docs):
    ledger = rule_ledger(docs).cache()
    rows = ledger.select("n_words", "n_repeat_words", "failed", passes(BASE).alias("kept")).collect()
    assert all(r.kept == (r.n_words >= 50 and 100 * r.n_repeat_words <= 50 * r.n_words) for r in rows)
    assert 0 < sum(r.kept for r in rows) < len(rows)
    fails = [{rule for bit, rule in enumerate(RULES) if r.failed >> bit & 1} for r in rows]
    got = {(r.version, r.rule): (r.n_documents, r.n_kept, r.n_gained) for r in ablations(ledger, [BASE, STRICT]).collect()}
    expected = {}
    for policy in (BASE, STRICT):
        kept = sum(not f & set(policy.rules) for f in fails)
        for rule in (None, *policy.rules):
            without = sum(not f & (set(policy.rules) - {rule}) for f in fails)
            expected[policy.version, rule] = (len(rows), without, without - kept)
    assert got == expected
    assert Policy("none", ()).mask == 0


def test_an_empty_table_gives_an_empty_ledger(spark):
    ledger = rule_ledger(spark.createDataFrame([], SCHEMA))
    assert ledger.count() == 0 and ablations(ledger, [BASE]).count() == 0
