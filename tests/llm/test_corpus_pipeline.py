"""The filters of the corpus pipeline on repeated rows, shared identifiers and none.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

ITEM = "the quick zebra paints seven quiet lamps beside an old harbour wall at noon"


def words(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000, 1300)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, stage, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)


@pytest.mark.parametrize("stage", [pipeline.drop_exact_copies, pipeline.drop_near_copies])
def test_one_copy_stays_whatever_its_identifier(spark, tables, stage):
    a, b, c, d = map(words, range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (5, c), (None, d), (None, d), (None, b)]
    assert kept(spark, stage, rows, tables) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)


def test_toxic_documents_go_whatever_their_identifier(spark, tables):
    labelled = [(i, f"{words(i, 20)} {'grumf ' if i % 4 == 0 else ''}{words(i + 5000, 20)}") for i in range(1000, 1300)]
    a, b = words(1), words(2)
    rows = [(1, a), (1, f"{b} grumf {a}"), (None, b), (None, f"{a} grumf {b}")]
    assert [r for r in kept(spark, pipeline.drop_toxic, labelled + rows, tables) if r[0] in (1, None)] == sorted([(1, a), (None, b)], key=str)


def test_benchmark_copies_go_whatever_their_identifier(spark, tables):
    a, b = words(1), words(2)
    rows = [(1, a), (1, f"{b} {ITEM}"), (None, b), (None, f"{ITEM} {a}")]
    assert kept(spark, pipeline.drop_benchmark_copies, rows, tables) == sorted([(1, a), (None, b)], key=str)


def test_a_column_named_like_the_row_numbers_is_left_alone(spark, tables):
    rows = [(1, words(1), 7), (2, words(2), 7), (3, words(2), 7)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, {pipeline.ROW} bigint")
    got = pipeline.drop_exact_copies(spark, docs, tables)
    again = pipeline.drop_near_copies(spark, got, tables)
    assert sorted((r.doc_id, r[pipeline.ROW]) for r in again.collect()) == [(1, 7), (2, 7)]


def test_run_takes_documents_from_raw_texts_to_sequences(spark, tables, tmp_path):
    folder = str(tmp_path)
    toxic = [(i, f"{words(i, 20)} {'grumf ' if i % 4 == 0 else ''}{words(i + 5000, 20)}") for i in range(1000, 1300)]
    rows = toxic + [(1, words(1)), (2, words(1)), (3, f"{words(3)} {ITEM}"), (4, None), (5, "")]
    schema = "doc_id bigint, text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    clean = {i for i, _ in toxic if i % 4} | {1, 4}
    assert {r.doc_id for r in pipeline.run(spark, folder).collect()} == clean


def test_run_on_empty_tables_gives_no_sequences(spark, tables, tmp_path):
    for name, schema in (("documents", "doc_id bigint, text string"), ("labels", "doc_id bigint, toxic int"), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
