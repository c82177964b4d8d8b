"""Structured Streaming over arriving reading extract files.

Extract files are picked up by a file stream source; agreements, estimates
and load profiles are static.  Each micro-batch:

1. trims the rows of the second extract as the batch job does;
2. drops repeats inside the batch and rows already stored by earlier batches
   (one aggregation over both, with NULLs equal, reading only the months the
   batch touches), which makes the stored readings the stitched series;
3. builds the master rows of the new readings (a reading's master rows
   depend only on the reading and the static tables);
4. writes readings, master rows and per-day partial sums into partitions
   named by the batch id.

A restarted query re-runs an unfinished batch with the same id and the same
files; step 4 replaces that batch's partitions, so nothing is lost or doubled.
Step 2 reads the partitions of earlier batches alone.  Those are always whole,
wherever the current batch was stopped before.
No watermark is used: a late reading is processed like any other.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from wattwise.functions.time import day_bucket, month_start
from wattwise.operators.master import DEVIATION, MASTER_COLUMNS, TS, LoadProfiles, demand_price_elasticity
from wattwise.operators.readings import READING_COLUMNS, SHARD_CUTOFFS
from wattwise.plans.context import Inputs
from wattwise.session import checkpoint_dir
from wattwise.sources.store import (
    any_path_matches, path_exists, read_table, replace_partitions, table_is_complete, temporarily_stored,
)

READING_SCHEMA = StructType([
    StructField("meter_point_id", LongType()),
    StructField("settlement_timestamp_utc", TimestampNTZType()),
    StructField("smart_meter_consumption", DoubleType()),
])
STORED_READINGS = StructType([*READING_SCHEMA, StructField("month_start", DateType()), StructField("batch_id", LongType())])
EXTRACT_GLOB = "smart_meter_consumption_filtered_q*.parquet"
EXTRACT_NAME = r"(smart_meter_consumption_filtered_q[^/]*)\.parquet"
# Every batch has fixed costs and looks back at earlier ones, so many part files share a batch: as many as there are
# quarterly extracts in a year.
MAX_BATCHES = 4


def batch_files(spark: SparkSession, folder: str) -> int:
    """Files per batch with which all extracts in ``folder`` take at most ``MAX_BATCHES`` batches."""
    extracts = f"{folder.rstrip('/')}/{EXTRACT_GLOB}"
    if not any_path_matches(spark, extracts):
        return 1
    files = spark.read.schema(READING_SCHEMA).parquet(extracts).inputFiles()
    return max(1, math.ceil(len(files) / MAX_BATCHES))


def extract_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of arriving extracts with the extract's table name in ``_extract``.

    An extract is one file or a folder of part files; its name comes from the path.
    """
    stream = (spark.readStream.schema(READING_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch or batch_files(spark, folder))
              .parquet(f"{folder.rstrip('/')}/{EXTRACT_GLOB}"))
    name = F.regexp_extract(F.col("_metadata.file_path"), EXTRACT_NAME, 1)
    return stream.select(*READING_COLUMNS, name.alias("_extract"))


def trimmed_rows(batch: DataFrame) -> DataFrame:
    """Readings of a batch, repeats included, without the rows that stitching trims off their extract."""
    keep = F.lit(True)
    for name, cutoff in SHARD_CUTOFFS.items():
        keep = keep & ((F.col("_extract") != name)
                       | (F.col(TS) > F.lit(cutoff).cast("timestamp_ntz")))
    return batch.filter(keep).select(*READING_COLUMNS)


def trimmed_batch(batch: DataFrame) -> DataFrame:
    """Different readings among ``trimmed_rows``."""
    return trimmed_rows(batch).distinct()


class MasterSink:
    """``foreachBatch`` target keeping readings, master rows and day sums per batch."""

    def __init__(self, inputs: Inputs, state: str):
        self.inputs = inputs
        self.readings_path = f"{state}/readings"
        self.master_path = f"{state}/master"
        self.days_path = f"{state}/days"
        # Closed once the stream stops: removes what was stored for its batches alone.
        self.held = ExitStack()

    @cached_property
    def profiles(self) -> LoadProfiles:
        """The load profiles, packed once for all batches."""
        profiles = self.inputs.profiles
        return replace(profiles, packed=self.held.enter_context(temporarily_stored(profiles.pack())))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = trimmed_rows(batch).withColumn("is_stored", F.lit(False))
        if path_exists(spark, self.readings_path):
            # A repeat has the same time, hence the same month: only those
            # months of earlier batches are read (partition pruning).
            months = [r[0] for r in rows.select(month_start(TS)).distinct().collect()]
            in_months = F.col("month_start").isin([m for m in months if m is not None])
            if None in months:
                in_months = in_months | F.col("month_start").isNull()
            prior = (spark.read.schema(STORED_READINGS).parquet(self.readings_path)
                     .filter(in_months & (F.col("batch_id") < batch_id)))
            # Stored readings are all different: moved first, they aren't gathered in the memory of the tasks that read them.
            rows = (rows.unionByName(prior.select(*READING_COLUMNS, F.lit(True).alias("is_stored")))
                    .repartition("meter_point_id", TS))
        rows = (rows.groupBy(*READING_COLUMNS).agg(F.bool_or("is_stored").alias("is_stored")).filter("NOT is_stored")
                .withColumn("month_start", month_start(TS)))
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        this_batch = F.col("batch_id") == batch_id
        # Each output is written, then read back (one partition) as the next
        # step's input, so nothing of the batch is computed twice.  Readings are
        # written beside the partitions of earlier batches, which stay as they are.
        replace_partitions(rows.select(*READING_COLUMNS, "month_start", tag), self.readings_path,
                           ["month_start", "batch_id"])
        new = read_table(spark, self.readings_path).filter(this_batch).select(*READING_COLUMNS)
        master = demand_price_elasticity(self.inputs.agreements, self.inputs.estimates, self.profiles, new)
        replace_partitions(master.select("*", tag), self.master_path, ["batch_id"])
        kept = read_table(spark, self.master_path).filter(this_batch)
        days = kept.groupBy(day_bucket(TS).alias("a_date")).agg(
            F.sum(DEVIATION).alias("sum_e"), F.count(DEVIATION).alias("n_e"))
        replace_partitions(days.select("*", tag), self.days_path, ["batch_id"])


def run_master_stream(spark: SparkSession, root: str, state: str, files_per_batch: int | None = None) -> MasterSink:
    """Process every extract file present in ``root`` and stop (``availableNow``).

    Progress is kept in ``{state}/_checkpoint``: a later call resumes with the
    files not yet processed.
    """
    checkpoint_dir(spark)
    sink = MasterSink(Inputs(spark, root), state)
    with sink.held:
        query = (extract_stream(spark, root, files_per_batch).writeStream
                 .foreachBatch(sink).option("checkpointLocation", f"{state}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return sink


def _state_folder(spark: SparkSession, root: str, name: str) -> str:
    return Inputs(spark, root).table_path(f"streaming/{name}")


def _stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table, or an empty one while no extract file has arrived."""
    if table_is_complete(spark, path):
        return read_table(spark, path)
    return spark.createDataFrame([], schema)


def streaming_master(spark: SparkSession, root: str) -> DataFrame:
    """Master rows built by the stream from all extract files processed so far."""
    sink = run_master_stream(spark, root, _state_folder(spark, root, "master"))
    schema = ("settlement_timestamp_utc timestamp_ntz, meter_point_id bigint, "
              "percentage_of_annual_consumption double, estimated_annual_consumption double, "
              "is_export boolean, is_charged_half_hourly boolean, is_variable boolean, "
              "smart_meter_consumption double, estimated_half_hour_consumption double, "
              "demand_price_elasticity double")
    return _stored_or_empty(spark, sink.master_path, schema).select(*MASTER_COLUMNS)


def streaming_daily_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean deviation from the day sums that the master's stream keeps, late rows included."""
    sink = run_master_stream(spark, root, _state_folder(spark, root, "master"))
    days = _stored_or_empty(spark, sink.days_path, "a_date date, sum_e double, n_e bigint, batch_id bigint")
    out = days.groupBy("a_date").agg(F.sum("sum_e").alias("_s"), F.sum("n_e").alias("_n"))
    return out.select("a_date", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))
                      .alias("avg_demand_price_elasticity"))
