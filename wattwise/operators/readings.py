"""Reading extracts: stitching the quarterly shards into one series.

The four extracts overlap: the second repeats the last week of the first with
some values revised, later ones repeat a few days exactly, and every extract
holds whole-row repeats.  The stitched series keeps the second extract only
after the first one's last half hour, then removes whole-row repeats within
and across extracts.  Readings that differ only in value both stay.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.time import ts_literal
from wattwise.operators.intervals import NO_DAYS, DayRange
from wattwise.sources.manifest import READING_SHARDS

# Last half hour of the first extract; rows of the second extract up to and
# including it are dropped, even where the first extract lacks them.
SECOND_SHARD_CUTOFF = "2023-03-31 22:30:00"
# Rows of each extract are kept only after these times (strictly).
SHARD_CUTOFFS = {READING_SHARDS[1]: SECOND_SHARD_CUTOFF}

TIME = "settlement_timestamp_utc"
# Some 100 MB of a task's memory in the steps that keep a row per reading.
ROWS_PER_TASK = 500_000
READING_COLUMNS = ["meter_point_id", TIME, "smart_meter_consumption"]


def trim_shard(shard: DataFrame, cutoff: str) -> DataFrame:
    """Keep rows strictly after ``cutoff``; NULL times are dropped."""
    return shard.filter(F.col("settlement_timestamp_utc") > ts_literal(cutoff))


def trimmed_shards(shards: Mapping[str, DataFrame],
                   cutoffs: Mapping[str, str] = SHARD_CUTOFFS) -> list[DataFrame]:
    """The shards in delivery order, each trimmed by its cutoff if it has one."""
    out = []
    for name, df in shards.items():
        df = df.select(*READING_COLUMNS)
        out.append(trim_shard(df, cutoffs[name]) if name in cutoffs else df)
    return out


def days_covered(shards: Mapping[str, DataFrame]) -> DayRange:
    """First and last UTC day with a row in any extract; an empty range without rows."""
    times = reduce(DataFrame.union, [df.agg(F.min(TIME).alias("first"), F.max(TIME).alias("last")) for df in shards.values()])
    first, last = times.agg(F.min(F.to_date("first")), F.max(F.to_date("last"))).first()
    return DayRange(str(first), str(last)) if first else NO_DAYS


def stitch_shards(shards: Mapping[str, DataFrame],
                  cutoffs: Mapping[str, str] = SHARD_CUTOFFS) -> DataFrame:
    """One reading series: trimmed shards unioned, whole-row repeats removed.

    ``distinct`` aggregates map-side before its shuffle, so a meter whose
    collector resends the same rows many times is collapsed in each task
    before any row moves; the shuffle is keyed on all three columns and so
    spreads a busy meter over its half hours.
    """
    return reduce(DataFrame.unionByName, trimmed_shards(shards, cutoffs)).distinct()


def stitch_shards_by_day(shards: Mapping[str, DataFrame], cutoffs: Mapping[str, str] = SHARD_CUTOFFS) -> DataFrame:
    """The series of ``stitch_shards`` without NULL meters and times, partitioned by meter and UTC ``day``.

    Rows move once, for this and for what is joined or grouped by meter and day afterwards.  The number of
    partitions follows the number of rows, so a task's memory doesn't grow with the extracts.
    """
    rows = reduce(DataFrame.union, [df.select(F.lit(1)) for df in shards.values()]).count()
    union = reduce(DataFrame.unionByName, trimmed_shards(shards, cutoffs))
    keyed = union.filter(F.col("meter_point_id").isNotNull() & F.col(TIME).isNotNull()).withColumn("day", F.to_date(TIME))
    tasks = rows // ROWS_PER_TASK
    spark = union.sparkSession
    # Adaptive execution merges small partitions by their compressed size, which holds far more rows than that.
    fixed = tasks > spark.sparkContext.defaultParallelism
    number = [max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))] if fixed else []
    return keyed.repartition(*number, "meter_point_id", "day").distinct()
