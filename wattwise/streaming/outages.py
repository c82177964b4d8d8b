"""Alerts for meters that fall silent, kept up to date while reading extracts arrive.

What must be remembered of a meter is when it had readings, not the readings: unbroken runs of half hours.
Each micro-batch stores the runs it brought in a partition of its own, and the alerts are drawn anew from the
runs of all batches.  A late reading thus shortens, splits or withdraws an alert whenever it comes, and no
watermark ever drops one.  A restarted query writes its unfinished batch again over the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions.time import is_on_half_hour_grid
from wattwise.operators.master import METER, TS
from wattwise.operators.series import slot_index, slot_time
from wattwise.plans.context import Inputs
from wattwise.session import checkpoint_dir
from wattwise.sources.store import read_table, replace_partitions, replace_table, table_is_complete
from wattwise.streaming.master_stream import extract_stream, trimmed_batch

MIN_SILENCE = 48
ALERTS = "meter_point_id bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz, n_missing bigint"


def reading_runs(readings: DataFrame) -> DataFrame:
    """Runs of successive half hours with a reading per meter, as ``first`` and ``last`` half-hour index."""
    present = (readings.filter(F.col(METER).isNotNull() & F.col(TS).isNotNull() & is_on_half_hour_grid(TS))
               .select(METER, slot_index(TS).alias("slot")).distinct())
    island = F.col("slot") - F.row_number().over(Window.partitionBy(METER).orderBy("slot"))
    return (present.withColumn("island", island).groupBy(METER, "island")
            .agg(F.min("slot").alias("first"), F.max("slot").alias("last")).drop("island"))


def silences(runs: DataFrame, min_length: int = MIN_SILENCE) -> DataFrame:
    """Stretches of at least ``min_length`` half hours that no run of the meter covers, after its first reading.

    Runs may overlap.  A meter without later readings is silent up to the latest half hour that any meter has
    read; its ``resumed_at`` is NULL.
    """
    latest = runs.agg(F.max("last")).first()[0]
    in_order = Window.partitionBy(METER).orderBy("first", "last")
    covered = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    gaps = runs.select(METER, (covered + 1).alias("from"), F.lead("first").over(in_order).alias("next"))
    missing = F.coalesce("next", F.lit(latest).cast("bigint") + 1) - F.col("from")
    return (gaps.withColumn("n_missing", missing).filter(F.col("n_missing") >= min_length)
            .select(METER, slot_time(F.col("from")).alias("silent_from"), slot_time(F.col("next")).alias("resumed_at"), "n_missing"))


class OutageSink:
    """``foreachBatch`` target that keeps the runs of every batch and the alerts that follow from them."""

    def __init__(self, state: str):
        self.runs_path, self.alerts_path = f"{state}/runs", f"{state}/alerts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        runs = reading_runs(trimmed_batch(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(runs, self.runs_path, ["batch_id"])
        replace_table(silences(read_table(batch.sparkSession, self.runs_path)), self.alerts_path)


def outage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Process the extracts that have arrived since the last call and return the alerts as they stand."""
    checkpoint_dir(spark)
    state = Inputs(spark, root).table_path("streaming/outages")
    sink = OutageSink(state)
    (extract_stream(spark, root).writeStream.foreachBatch(sink).option("checkpointLocation", f"{state}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return read_table(spark, sink.alerts_path) if table_is_complete(spark, sink.alerts_path) else spark.createDataFrame([], ALERTS)
