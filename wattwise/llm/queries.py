"""Corpus jobs over the ``documents`` table and its companions, one function per job.

Each takes the session and the folder that holds the tables.  It applies one operator with
production settings to every row and derives compact columns from what the operator returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattwise.llm.decontamination import find_benchmark_copies
from wattwise.llm.exact_dedup import exact_duplicates
from wattwise.llm.language_id import identify_languages, train_language_trees
from wattwise.llm.language_model import score_texts
from wattwise.llm.packing import pack_documents
from wattwise.llm.quality_rules import BASE, STRICT, passes, rule_ledger
from wattwise.llm.secret_scan import KINDS, find_secrets, train_randomness
from wattwise.llm.simhash import simhash_components
from wattwise.llm.substring_dedup import remove_repeated_passages
from wattwise.llm.suffix_index import remove_repeated_bytes
from wattwise.llm.token_alignment import score_links
from wattwise.llm.toxicity import score_toxicity, train_toxic_field
from wattwise.session import storage_root
from wattwise.sources.store import read_table, replace_table

TOXIC_SCORE = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text; the largest identifier of each stays."""
    return exact_duplicates(table(spark, sf_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return pack_documents(table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    model = train_toxic_field(docs, table(spark, sf_dir, "labels").where(~held_out(4, 2)))
    return score_toxicity(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of at most four bits."""
    return simhash_components(table(spark, sf_dir, "documents"), shingle=4, radius=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, unchanged or edited, with the place and the score."""
    return find_benchmark_copies(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those that name theirs."""
    docs = table(spark, sf_dir, "documents")
    trees = train_language_trees(docs.where(~held_out(4, 2)))
    return identify_languages(docs, trees).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    docs = table(spark, sf_dir, "documents")
    found = find_secrets(docs, train_randomness(docs))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == k), False)).cast("long").alias(f"n_{kind}")
          for k, kind in enumerate(KINDS[:3])],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left in each document without passages of 35 words that occur elsewhere."""
    return remove_repeated_passages(table(spark, sf_dir, "documents"), words=35).select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes left in each document without strings of 400 bytes that occur elsewhere."""
    return remove_repeated_bytes(table(spark, sf_dir, "documents"), size=400).select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each document under a language model learned from four fifths of them."""
    return score_texts(table(spark, sf_dir, "documents"), held_out(5, 1)).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the ledger of quality rules; returns it with the verdicts of the base and the strict policy."""
    path = f"{storage_root(spark, sf_dir)}/quality_ledger"
    replace_table(rule_ledger(table(spark, sf_dir, "documents")), path)
    return read_table(spark, path).withColumnRenamed("id", "doc_id").withColumns({"base_failed": ~passes(BASE), "kept": passes(STRICT)})


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are in the corpus."""
    return score_links(table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
