"""Stored tables: Parquet folders replaced as a whole or month by month.

A table is a Parquet folder written by Spark.  Spark's file committer only publishes files when the
job commits and then writes a ``_SUCCESS`` marker.  After each write a record of the folder's schema,
number of files and bytes is put beside the data.  A folder without the marker belongs to a job that
stopped midway, and one that no longer fits its record has lost or gained files; neither is read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from wattwise.session import checkpoint_dir

RECORD = "_contents.json"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder fits the glob ``pattern``."""
    hpath, fs = _hadoop_path(spark, pattern)
    return len(fs.globStatus(hpath) or []) > 0


def rows_fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Order-free fingerprint of the rows of ``tables``; equal rows give equal fingerprints, however they are stored.

    One job scans the tables and adds up a 64-bit hash per row in three parts, which can't overflow below
    four trillion rows.  No row moves.  Hashing skips NULLs, so the places of a row's NULLs are hashed too.
    """
    sums = []
    for name, df in tables.items():
        nulls = reduce(add, [F.isnull(c).cast("long") * (1 << i) for i, c in enumerate(df.columns)])
        parts = [F.shiftrightunsigned("h", bits).bitwiseAND(F.lit((1 << 22) - 1)) for bits in (0, 21, 42)]
        sums.append(df.select(F.xxhash64(*df.columns, nulls).alias("h")).agg(
            F.lit(name).alias("name"), F.count(F.lit(1)), *[F.sum(part) for part in parts]))
    found = sorted(reduce(DataFrame.union, sums).collect())
    return hashlib.sha256(json.dumps(found).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (replacing it) through the cluster's file system."""
    hpath, fs = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def _extent(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files and bytes in a table's folder, without its record."""
    folder, fs = _hadoop_path(spark, path)
    whole = fs.getContentSummary(folder)
    record, _ = _hadoop_path(spark, f"{path}/{RECORD}")
    own = fs.getFileStatus(record).getLen() if fs.exists(record) else None
    return int(whole.getFileCount()) - (own is not None), int(whole.getLength()) - (own or 0)


def _record(spark: SparkSession, path: str, schema: StructType, built_from: str | None = None) -> None:
    files, size = _extent(spark, path)
    write_text(spark, f"{path}/{RECORD}", json.dumps(
        {"files": files, "bytes": size, "built_from": built_from, "schema": schema.jsonValue()}))


def table_record(spark: SparkSession, path: str) -> dict | None:
    """Record of the last write of a whole table; None when it's missing, unfinished or damaged."""
    path = path.rstrip("/")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    try:
        record = json.loads(read_text(spark, f"{path}/{RECORD}") or "null")
    except ValueError:
        return None
    return record if record and (record["files"], record["bytes"]) == _extent(spark, path) else None


def table_is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds all that its last write committed."""
    return table_record(spark, path) is not None


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), built_from: str | None = None) -> None:
    """Write ``df`` to ``path``, replacing all previous contents.

    ``built_from`` is kept in the table's record, to tell later what it was made of.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _record(df.sparkSession, path.rstrip("/"), df.schema, built_from)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    A dynamic partition overwrite commits partition folders but leaves no
    marker in the table folder, so one is added once the job has committed.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd").partitionBy(*partition_by).parquet(path))
    spark, path = df.sparkSession, path.rstrip("/")
    marker, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    if not fs.exists(marker):
        fs.create(marker, True).close()
    _record(spark, path, df.schema)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to a stored table."""
    df.write.mode("append").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    _record(df.sparkSession, path.rstrip("/"), df.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, empty ones included; fail when its last write isn't whole."""
    record = table_record(spark, path)
    if record is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.schema(StructType.fromJson(record["schema"])).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps start from the stored rows, so the loss of an executor never repeats what came
    before.  Parquet takes a fraction of the space of ``checkpoint()`` for narrow rows.
    """
    return _write_step(df)[0]


@contextmanager
def temporarily_stored(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stored`, for rows that nothing reads after the block; their folder goes with it."""
    rows, path = _write_step(df)
    try:
        yield rows
    finally:
        remove_written(df.sparkSession, path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote and no longer needs."""
    folder, fs = _hadoop_path(spark, path)
    fs.delete(folder, True)


def _write_step(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path
