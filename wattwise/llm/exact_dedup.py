"""Exact duplicates by sorting the documents' contents.

Spark samples splitters and range-partitions the texts, so that equal texts become neighbours in
one sorted run; comparing each row with its neighbour in full then marks the groups.  A text with
so many copies that they would fill a range on their own is sorted in several cells, and only the
cells' one-row summaries are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattwise.llm.text import ids_and_texts
from wattwise.session import checkpoint_dir

LEAD = 32


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per document with the document that stands for its text.

    Args:
        keep: ``smallest`` or ``largest`` identifier stays.
        normalise: applied to each text before comparing; texts are compared unchanged without it.

    Returns ``id, keep_id, group_size, kept, text_sha256``.  A null text counts as empty.  A null
    identifier stays only in a group that has no other; of rows that repeat both identifier and
    text, one is kept.  An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is {keep!r}; use 'smallest' or 'largest'")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = ids_and_texts(docs, id_col, text_col)
    if normalise:
        rows = rows.withColumn("text", normalise(F.col("text")))
    rows = rows.withColumn("digest", F.xxhash64("text"))

    # Copies beyond half an even range are spread; there are at most twice as many such texts as ranges.
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(100, math.ceil(docs.count() / (2 * ranges)))
    heavy = (rows.groupBy("digest").count().where(F.col("count") > share)
             .select("digest", F.ceil(F.col("count") / share).alias("cells")).checkpoint())
    ranged = (rows.join(F.broadcast(heavy), "digest", "left")
              .withColumn("cell", F.coalesce(F.pmod(F.xxhash64("id"), "cells"), F.lit(0)))
              # Splitters are sampled through the driver, so they hold a text's first bytes and digest, not all of it.
              .withColumn("lead", F.substring("text", 1, LEAD))
              .repartitionByRange("lead", "digest", "cell"))

    best = F.min if keep == "smallest" else F.max
    # One order for all three columns, so that the texts are sorted once.
    run = Window.partitionBy("lead", "digest", "cell", "text").orderBy(
        F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = ranged.select(
        "id", "cells", F.sha2("text", 256).alias("text_sha256"),
        F.first("id").over(whole).alias("run_keep"), F.count(F.lit(1)).over(whole).alias("run_size"),
        (F.row_number().over(run) == 1).alias("first")).checkpoint()

    merged = (marked.where("cells IS NOT NULL AND first").groupBy("text_sha256")
              .agg(best("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size")))
    keep_id = F.coalesce("all_keep", "run_keep")
    return marked.join(F.broadcast(merged), "text_sha256", "left").select(
        "id", keep_id.alias("keep_id"), F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("first") & F.col("id").eqNullSafe(keep_id)).alias("kept"), "text_sha256")
