"""Per-meter half-hourly series: outages, empty-premises runs, completeness
and short-gap interpolation.

Readings are first reduced to one row per meter and half hour.  Sequence
logic then uses windows partitioned by meter and ordered by time; a window
partition holds at most one row per half hour of that meter's span (17,520 a
year), however many times the meter's rows were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.time import PERIOD_END, PERIOD_START, is_on_half_hour_grid, month_start, ts_literal
from wattwise.operators.master import METER, READING, TS

MAX_FILLED_GAP = 4
MIN_ZERO_RUN = 96


EPOCH = "1970-01-01 00:00:00"


def slot_index(ts):
    """Half hours since 1970-01-01 of a zone-less timestamp (exact for on-grid times)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.timestamp_diff("MINUTE", ts_literal(EPOCH), c) / 30).cast("bigint")


def slot_time(slot):
    """Zone-less timestamp of a half-hour index."""
    return F.timestamp_add("MINUTE", slot * 30, ts_literal(EPOCH))


def missing_reading_runs(readings: DataFrame) -> DataFrame:
    """Runs of consecutive absent half hours between a meter's first and last present one."""
    present = (readings.filter(F.col(METER).isNotNull() & F.col(TS).isNotNull() & is_on_half_hour_grid(TS))
               .select(METER, slot_index(TS).alias("_slot")).distinct())
    w = Window.partitionBy(METER).orderBy("_slot")
    runs = (present.withColumn("_next", F.lead("_slot").over(w))
            .filter(F.col("_next") - F.col("_slot") > 1))
    return runs.select(METER, slot_time(F.col("_slot") + 1).alias("run_start"),
                       slot_time(F.col("_next") - 1).alias("run_end"),
                       (F.col("_next") - F.col("_slot") - 1).alias("n_half_hours"))


def zero_consumption_runs(readings: DataFrame, min_length: int = MIN_ZERO_RUN) -> DataFrame:
    """Runs of at least ``min_length`` consecutive half hours whose readings are all zero.

    Consecutive zero half hours share ``slot - row_number``, the classic
    gaps-and-islands key, so each run is one group.
    """
    v = F.col(READING)
    per_hh = (readings.filter(F.col(METER).isNotNull() & F.col(TS).isNotNull() & is_on_half_hour_grid(TS))
              .groupBy(METER, TS)
              .agg(F.count(v).alias("_n"), F.count_if(v.isNotNull() & (v != 0)).alias("_nonzero")))
    zeros = per_hh.filter((F.col("_n") > 0) & (F.col("_nonzero") == 0)).withColumn("_slot", slot_index(TS))
    w = Window.partitionBy(METER).orderBy("_slot")
    islands = zeros.withColumn("_island", F.col("_slot") - F.row_number().over(w))
    runs = islands.groupBy(METER, "_island").agg(F.min(TS).alias("run_start"), F.max(TS).alias("run_end"),
                                                 F.count(F.lit(1)).alias("n_half_hours"))
    return runs.filter(F.col("n_half_hours") >= min_length).select(METER, "run_start", "run_end", "n_half_hours")


def reading_completeness_monthly(readings: DataFrame, start: str = PERIOD_START,
                                 end: str = PERIOD_END) -> DataFrame:
    """Share of each month's half hours with a usable reading, per meter.

    Months run from the meter's first to its last month with a usable reading;
    months in between without any count as zero.
    """
    v, ts = F.col(READING), F.col(TS)
    usable = readings.filter(F.col(METER).isNotNull() & ts.isNotNull() & is_on_half_hour_grid(TS)
                             & v.isNotNull() & ~F.isnan(v)
                             & (ts >= ts_literal(start)) & (ts < ts_literal(end)))
    present = (usable.select(METER, TS).distinct()
               .groupBy(METER, month_start(TS).alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n_present")))
    span = present.groupBy(METER).agg(F.min("month_start").alias("_first"), F.max("month_start").alias("_last"))
    months = span.select(METER, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    out = months.join(present, [METER, "month_start"], "left").fillna(0, ["n_present"])
    n_expected = (F.datediff(F.add_months("month_start", 1), F.col("month_start")) * 48).cast("bigint")
    return out.select(METER, "month_start", F.col("n_present").cast("bigint").alias("n_present"),
                      n_expected.alias("n_expected"), (F.col("n_present") / n_expected).alias("completeness"))


def gap_filled_readings(readings: DataFrame, max_gap: int = MAX_FILLED_GAP) -> DataFrame:
    """Each meter's half-hourly series with outages of up to ``max_gap`` half hours interpolated.

    Present half hours carry the mean of their distinct finite values.  For a
    run of ``k <= max_gap`` missing half hours between two present ones, the
    ``i``-th gets ``v0 + (v1 - v0) * i / (k + 1)``.
    """
    v = F.col(READING)
    present = (readings.filter(F.col(METER).isNotNull() & F.col(TS).isNotNull() & is_on_half_hour_grid(TS)
                               & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
               .select(METER, TS, READING).distinct()
               .groupBy(METER, TS).agg(F.avg(READING).alias(READING))
               .withColumn("_slot", slot_index(TS)))
    w = Window.partitionBy(METER).orderBy("_slot")
    nxt = (present.withColumn("_next_slot", F.lead("_slot").over(w))
           .withColumn("_next_value", F.lead(READING).over(w)))
    gaps = nxt.withColumn("_k", F.col("_next_slot") - F.col("_slot") - 1).filter(
        (F.col("_k") >= 1) & (F.col("_k") <= max_gap))
    filled = gaps.select(METER, "_slot", READING, "_next_value", "_k",
                         F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("_i"))
    filled = filled.select(
        METER, slot_time(F.col("_slot") + F.col("_i")).alias(TS),
        (F.col(READING) + (F.col("_next_value") - F.col(READING)) * F.col("_i") / (F.col("_k") + 1)).alias(READING),
        F.lit(True).alias("filled"))
    return present.select(METER, TS, READING, F.lit(False).alias("filled")).unionByName(filled)


def net_consumption(registers: DataFrame) -> DataFrame:
    """Import minus export per meter and half hour from readings by register.

    Several different values of one register, direction and half hour count as their mean; repeats
    change nothing.  Rows with a NULL or a reading that isn't finite are left out.  A direction without
    readings is NULL and counts as 0 in the net.
    """
    key = [METER, TS, "register_id", "is_export"]
    value = F.col(READING)
    used = registers.select(*key, READING).dropna().filter(~F.isnan(value) & (F.abs(value) < float("inf")))
    each = used.distinct().groupBy(*key).agg(F.avg(READING).alias("v"))
    sums = each.groupBy(METER, TS).agg(F.sum(F.when(~F.col("is_export"), F.col("v"))).alias("import_consumption"),
                                       F.sum(F.when(F.col("is_export"), F.col("v"))).alias("export_consumption"))
    return sums.withColumn("net_consumption", F.coalesce("import_consumption", F.lit(0.0)) - F.coalesce("export_consumption", F.lit(0.0)))
