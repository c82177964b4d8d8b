"""The corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattwise.llm.components import connected_components
from wattwise.llm.decontamination import _seed_places, align, find_benchmark_copies
from wattwise.llm.exact_dedup import exact_duplicates
from wattwise.llm.language_id import identify_languages, train_language_trees
from wattwise.llm.language_model import score_texts
from wattwise.llm.packing import best_fit, pack_documents, token_ids
from wattwise.llm.secret_scan import KINDS, RandomnessModel, find_secrets, train_randomness
from wattwise.llm.simhash import fingerprint, linked, simhash_components
from wattwise.llm.substring_dedup import remove_repeated_passages
from wattwise.llm.suffix_index import SuffixArrays, remove_repeated_bytes
from wattwise.llm.toxicity import ToxicField, score_toxicity, train_toxic_field

SCHEMA = "doc_id bigint, text string, id string, digest string, lang string"
BIG = 2**60 + 1


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, a very large identifier, and columns with clashing names."""
    long_text = words(1, 3000)
    rows = [(1, "same text"), (2, "same text"), (BIG, "same text"), (3, None), (4, ""), (None, "alone é"), (5, long_text),
            (6, long_text + " end"), (7, " \t\n"), (8, words(2, 60)), (8, words(2, 60)), (9, "x  double  spaces ")]
    return spark.createDataFrame([(i, t, "clash", "clash", None) for i, t in rows], SCHEMA).cache()


def texts(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_exact_duplicates_name_one_survivor(odd):
    groups = defaultdict(list)
    for key, text in texts(odd):
        groups[text].append(key)
    for keep, best in (("smallest", min), ("largest", max)):
        got = exact_duplicates(odd, keep=keep).collect()
        assert len(got) == odd.count()
        by_sha = defaultdict(list)
        for r in got:
            by_sha[r.text_sha256].append(r)
        for text, keys in groups.items():
            rows = by_sha[hashlib.sha256(text.encode()).hexdigest()]
            known = [k for k in keys if k is not None]
            assert {r.keep_id for r in rows} == {best(known) if known else None}
            assert {r.group_size for r in rows} == {len(keys)} and sum(r.kept for r in rows) == 1


def test_a_text_with_very_many_copies_is_sorted_in_cells(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_duplicates(docs).where("group_size > 1").agg(F.count("*"), F.min("group_size"), F.max("keep_id"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(got) == (2000, 2000, 1, 1)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_tiled_comparison_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(20)]))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    least = values.copy()
    for _ in values:
        least = np.where(near, least[None], np.iinfo(np.uint64).max).min(axis=1)
    assert np.array_equal(linked(values, 2), least)


def test_simhash_components_match_all_pairs(spark, odd):
    got = simhash_components(odd, shingle=4, radius=4).collect()
    prints = [fingerprint(t, 4) for _, t in texts(odd)]
    assert Counter(r.fingerprint & (2**64 - 1) for r in got) == Counter(prints)
    by_id = {r.id: r.component_id for r in got}
    assert by_id[BIG] == by_id[2] == 1 and by_id[3] == by_id[4] == by_id[7] == 3 and by_id[5] == by_id[6] == 5


def test_best_fit_fills_the_tightest_window():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    lengths = [random.Random(5).randint(1, 99) for _ in range(500)]
    windows = best_fit(lengths, 100)
    assert sorted(i for w in windows for i in w) == list(range(500)) and all(sum(lengths[i] for i in w) <= 100 for w in windows)


def test_packed_pieces_give_back_every_document(odd):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for text in ("it's  two", " lead", "a\n b  c", "é 12 '!? x", "tab\t end ", "", " ", "a <|endoftext|> b", "x<|endoftext|>  y", "<|endoftext|>", "<|endoftext|"):
        assert token_ids(text, path).tolist() == whole.encode(text, add_special_tokens=False).ids
    pieces = pack_documents(odd, size=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for key, text in texts(odd):
        if key != 8:
            ids = b"".join(bytes(p.ids) for p in sorted(docs[key], key=lambda p: p.start))
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


@pytest.mark.parametrize("remove, split, size", [(remove_repeated_passages, lambda t: tuple(t.encode().split()), 12),
                                                 (remove_repeated_bytes, lambda t: t.encode(), 50)])
def test_repeats_match_counting_every_window(spark, odd, remove, split, size):
    shared = words(9, 30)
    more = spark.createDataFrame([(20 + i, f"{words(30 + i, 20)} {shared} {words(60 + i, i)}", "", "", None) for i in range(12)]
                                 + [(50, "la " * 90, "", "", None)], SCHEMA)
    docs = odd.union(more)
    units = [(k, split(t)) for k, t in texts(docs)]
    seen = Counter(u[i:i + size] for _, u in units for i in range(len(u) - size + 1))
    want = []
    for key, u in units:
        gone = np.zeros(len(u), bool)
        for i in range(len(u) - size + 1):
            if seen[u[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = [x for x, g in zip(u, gone) if not g]
        want.append((str(key), len(u), int(gone.sum()), b" ".join(kept) if isinstance(u, tuple) else bytes(kept)))
    arguments = {"words": size} if remove is remove_repeated_passages else {"size": size}
    got = [(str(r.id), r.n_units, r.n_removed, bytes(r.kept)) for r in remove(docs, **arguments).collect()]
    assert sorted(got) == sorted(want)


def test_levels_of_the_index_grow_geometrically():
    keys = np.random.default_rng(1).integers(0, 5000, 8000).astype(np.uint64)
    family = SuffixArrays(len(keys))
    for at in range(0, len(keys), 500):
        family.add(keys[at:at + 500], np.arange(at, at + 500))
        sizes = [len(level) for level, _ in family.levels]
        assert all(a > b for a, b in zip(sizes, sizes[1:])) and len(sizes) <= 5
    counts = Counter(keys.tolist())
    marked = {int(k) for k in keys[family.repeated]}
    assert marked == {k for k, n in counts.items() if n > 1}


def test_language_is_told_apart_on_held_out_texts(spark, odd):
    def text(lang, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("aeiourst" if lang == "xx" else "klmnopäö", k=5)) for _ in range(30))
    docs = spark.createDataFrame([(i, text(lang, i), "", "", lang) for i in range(60) for lang in [("xx", "yy")[i % 2]]], SCHEMA)
    trees = train_language_trees(docs.where("doc_id < 40"))
    got = {r.id: r for r in identify_languages(docs.where("doc_id >= 40"), trees).collect()}
    assert all(r.language == ("xx", "yy")[i % 2] and 0 <= r.score <= 1 for i, r in got.items())
    assert {r.id: r.language for r in identify_languages(odd, trees).collect()}[3] == "und"
    assert {r.language for r in identify_languages(odd, train_language_trees(odd)).collect()} == {"und"}
    data = b"aeiou rst aeiou"
    assert trees.code_lengths([data * 3])[0].argmin() == 0


def test_toxic_words_are_learned_and_located(spark, odd):
    rows = [(i, f"{words(i, 20)} {'Grumf, ' if i % 4 == 0 else ''}{words(i + 1000, 20)}", "", "", None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)] + [(None, 1), (1, None)], "doc_id bigint, toxic int")
    model = train_toxic_field(docs, labels)
    for r in score_toxicity(docs.where("doc_id >= 300"), model).collect():
        assert (r.score >= 0.3) == (r.id % 4 == 0)
        if r.id % 4 == 0:
            assert rows[r.id][1][r.spans[0].start:r.spans[0].end] == "Grumf"
    assert all(r.score < 0.3 for r in score_toxicity(odd, model).collect())


def test_a_stem_tells_only_where_it_recurs(spark):
    def text(i):
        draw = random.Random(i)
        out = words(i, 60).split()
        # Toxic texts use three words of the made-up stem; every eighth harmless one uses a single such word.
        for at in (10, 30, 50) if i % 4 == 0 else (30,) if i % 8 == 1 else ():
            out[at] = "grumf" + "".join(draw.choices("klmnop", k=3))
        return " ".join(out)
    docs = spark.createDataFrame([(i, text(i), "", "", None) for i in range(800)], SCHEMA)
    model = train_toxic_field(docs, docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    assert "grumf" in model.features
    scored = {r.id: r for r in score_toxicity(docs.where("doc_id >= 600"), model).collect()}
    assert {i for i, r in scored.items() if r.score >= 0.3} == set(range(600, 800, 4))
    assert all(text(i)[s.start:s.end].startswith("grumf") for i, r in scored.items() for s in r.spans)


def test_near_copies_of_a_toxic_text_do_not_hide_its_words(spark):
    rows = [(i, f"{words(i, 20)} {'grumf ' if i % 4 == 0 else ''}{words(i + 1000, 20)}") for i in range(400)]
    copied = f"{words(7, 20)} grumf {words(8, 20)}".split()
    for i in range(400, 700):
        at = i % 20
        rows.append((i, " ".join([*copied[:at], words(i + 9000, 1), *copied[at + 1:]])))
    docs = spark.createDataFrame([(i, t, "", "", None) for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i >= 400)) for i in range(700) if not 300 <= i < 400], "doc_id bigint, toxic int")
    model = train_toxic_field(docs, labels)
    assert set(model.features) == {"=grumf"}
    assert all((r.score >= 0.3) == (r.id % 4 == 0 or r.id >= 400) for r in score_toxicity(docs, model).collect())


def test_marginals_equal_those_of_all_tag_sequences():
    from itertools import product
    field = ToxicField({"a": 1, "b": 2}, np.array([-1.0, 2.0, 0.5]), np.array([[0.3, -0.2], [-0.4, 0.6]]))
    seen = np.array([0, 1, 0, 0, 2, 1, 0])
    total, toxic = 0.0, np.zeros(len(seen))
    for tags in product((0, 1), repeat=len(seen)):
        weight = np.exp(sum(field.weights[s] for s, t in zip(seen, tags) if t) + sum(field.moves[a, b] for a, b in zip(tags, tags[1:])))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    places, chances = field.marginals(seen)
    assert places.tolist() == [1, 4, 5] and np.allclose(chances, (toxic / total)[places])


def test_secrets_of_known_shapes_and_random_strings(spark, odd):
    # Made-up credentials.
    text = "é Password: hunter22 and token=abc then AKIA" + "Q7" * 8 + " deadbeef" * 2 + " " + "0f" * 12
    docs = spark.createDataFrame([(1, text, "", "", None)], SCHEMA)
    found = find_secrets(docs, RandomnessModel((0.0,) * 128**2)).first().spans
    assert [(KINDS[s.kind], text[s.start:s.end]) for s in found] == [("assign", "Password: hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 12)]
    draw = random.Random(4)
    key = lambda: "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=32))
    train = spark.createDataFrame([(i, f"secret={key()} {words(i, 20).replace(' ', '_')}", "", "", None) for i in range(300)], SCHEMA)
    odd_one = key()
    model = train_randomness(train)
    spans = find_secrets(spark.createDataFrame([(1, f"{words(5, 6).replace(' ', '_')} {odd_one}", "", "", None)], SCHEMA), model).first().spans
    assert [s.found for s in spans] == [odd_one]
    assert all(r.spans is not None for r in find_secrets(odd, model).collect())


def test_edited_benchmark_items_are_found(spark, odd):
    item = words(77, 40).split()
    edited = item[:10] + ["changed"] + item[11:25] + item[27:]
    rows = [(1, f"{words(3, 50)} {' '.join(item).upper()} {words(4, 10)}"), (2, f"{words(5, 50)} {' '.join(edited)}!"), (3, words(6, 200)), (4, None)]
    docs = spark.createDataFrame([(i, t, "", "", None) for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id bigint, text string")
    got = {r.id: r for r in find_benchmark_copies(docs, items).collect()}
    assert set(got) == {1, 2} and got[1].score == 1.0 and 0.6 <= got[2].score < 1 and got[1].word_end == 90
    assert find_benchmark_copies(odd, items).count() == 0 and find_benchmark_copies(odd, items.limit(0)).count() == 0
    assert align(np.array([1, 2, 3]), np.array([9, 1, 2, 3, 9])) == (1.0, 4)


def test_benchmark_items_of_common_words_are_found(spark):
    # The item lies in every document, so each of its words is common.
    item = words(77, 30).split()
    edited = item[:12] + ["changed"] + item[13:]
    rows = [(i, f"{words(i, 10)} {' '.join(edited if i % 10 == 0 else item)} {words(i + 5000, 10)}") for i in range(300)]
    docs = spark.createDataFrame([(i, t, "", "", None) for i, t in rows] + [(300, words(9999, 80), "", "", None)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert sorted(r.id for r in find_benchmark_copies(docs, items).collect()) == list(range(300))


def test_seeds_grow_until_they_are_rare():
    common, rare = np.log(0.02), np.log(1e-4)
    assert _seed_places(np.full(6, rare), np.log(1e-8), 3) == [(0, 3), (1, 4), (2, 5), (3, 6)]
    assert _seed_places(np.full(6, common), np.log(1e-8), 3) == [(0, 5), (1, 6)]
    assert _seed_places(np.array([common] * 4 + [rare] * 2), np.log(1e-8), 3) == [(1, 5), (3, 6)]
    assert _seed_places(np.full(4, common), np.log(1e-8), 3) == [(0, 4)]
    assert _seed_places(np.full(2, rare), np.log(1e-8), 3) == [(0, 2)]


def test_language_model_beats_single_word_counts_on_held_out_texts(spark, odd):
    def chain(seed):
        draw, word, out = random.Random(seed), 0, []
        for _ in range(60):
            word = (word * 3 + draw.randint(1, 2)) % 50
            out.append(f"w{word}")
        return " ".join(out)
    docs = spark.createDataFrame([(i, chain(i), "", "", None) for i in range(400)], SCHEMA)
    total = score_texts(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.8 * total[1]
    got = score_texts(odd, F.col("doc_id") == 5).collect()
    assert len(got) == odd.count() and {r.train_tokens for r in got} == {sum(len(t.split()) + 1 for k, t in texts(odd) if k != 5)}


def test_empty_tables_give_empty_results(spark, odd):
    none = odd.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for result in (exact_duplicates(none), simhash_components(none), pack_documents(none), remove_repeated_passages(none),
                   remove_repeated_bytes(none), identify_languages(none, train_language_trees(none)), find_secrets(none, train_randomness(none)),
                   score_toxicity(none, train_toxic_field(none, labels)), score_texts(none, F.lit(False))):
        assert result.count() == 0
