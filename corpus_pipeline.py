"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents that its predecessor
kept and the folder of the companion tables, and returns what it keeps; the last returns the packed
pieces.  The filters tell rows apart by a number that the first one adds and the others pass on.
``run`` stores every stage's rows before the next one reads them, so a lost executor never reaches back
beyond the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm.decontamination import find_benchmark_copies
from wattwise.llm.exact_dedup import exact_duplicates
from wattwise.llm.packing import pack_documents
from wattwise.llm.queries import TOXIC_SCORE, table
from wattwise.llm.simhash import simhash_components
from wattwise.llm.toxicity import score_toxicity, train_toxic_field
from wattwise.session import checkpoint_dir
from wattwise.sources.store import remove_written, stored

ROW = "corpus_row"
# Marks the column of row numbers in its metadata, which Parquet keeps, so that no column of the input is taken for it.
NUMBERED = {"row_numbers": True}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    docs, row = _numbered(docs)
    model = train_toxic_field(docs, table(spark, sf_dir, "labels"))
    return _without(docs, row, score_toxicity(docs, model, id_col=row).where(F.col("score") >= TOXIC_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest identifier."""
    docs, row = _numbered(docs)
    return _first_of_each(docs, row, exact_duplicates(docs, id_col=row).select("id", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest identifier."""
    docs, row = _numbered(docs)
    groups = simhash_components(docs, id_col=row, shingle=4, radius=4)
    return _first_of_each(docs, row, groups.select("id", F.col("component_id").alias("group")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    docs, row = _numbered(docs)
    return _without(docs, row, find_benchmark_copies(docs, table(spark, sf_dir, "benchmark"), id_col=row))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents by place in the training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own in each row, and the name of its column.

    Identifiers may be null or shared, so only this number tells rows apart.  It is stored before
    anything reads it, because it could differ if it were computed again.
    """
    for field in docs.schema:
        if field.metadata == NUMBERED:
            return docs, field.name
    row = ROW
    while row.lower() in map(str.lower, docs.columns):
        row += "_"
    return stored(docs.withColumn(row, F.monotonically_increasing_id().alias(row, metadata=NUMBERED))), row


def _without(docs: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(F.col("id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def _first_of_each(docs: DataFrame, row: str, groups: DataFrame) -> DataFrame:
    """The row with the smallest identifier of each group; one without identifier only if no other has one."""
    named = groups.select(F.col("id").alias(row), F.col("group").alias("group_of_row")).join(docs.select(row, "doc_id"), row)
    first = named.groupBy("group_of_row").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first"))
    return docs.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table after all filters.

    The sequences stay as Parquet under the shared checkpoint folder, in a folder of their own run.  What the
    filters kept is removed once the next stage's output is stored.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs, before = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_written(spark, f"{folder}/{before}")
        before = name
    return docs
