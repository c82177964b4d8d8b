"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

# One byte for one byte: ASCII letters in lower case, other ASCII signs as spaces, the rest unchanged.
_PLAIN = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32
    for byte in range(256)
)


def plain_bytes(text: str) -> bytes:
    """UTF-8 bytes of ``text`` in lower case with punctuation blanked; offsets stay as they were."""
    return text.encode("utf-8", "replace").translate(_PLAIN)


def column(name: str) -> Column:
    """Column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` alone, so that other columns can't clash; a null text counts as empty."""
    return docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))


def map_texts(docs: DataFrame, id_col: str, text_col: str, function: Callable, schema: str) -> DataFrame:
    """Apply a pandas ``function`` to batches of ``id`` and ``text``; it returns ``id`` and the columns of ``schema``.

    Identifiers travel as strings: pandas would turn a long column with nulls into doubles.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    out = rows.withColumn("id", F.col("id").cast("string")).mapInPandas(function, f"id string, {schema}")
    return out.withColumn("id", F.col("id").cast(rows.schema["id"].dataType))
