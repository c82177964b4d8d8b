"""Further analyses of the master table: per meter, per day, per time of day.

All are aggregations with partial (map-side) aggregation before their
shuffle.  Window functions are only used over already aggregated series whose
size per partition is bounded by the calendar (days of one meter, days of the
period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.time import (
    PERIOD_END, PERIOD_START, day_bucket, half_hour_slot, iso_week, iso_weekday, iso_year,
    month_start, ts_literal, week_start,
)
from wattwise.operators.intervals import FLAGS
from wattwise.operators.master import (
    ANNUAL, DEVIATION, ESTIMATE, METER, READING, SHARE, TS, with_day,
)

HISTOGRAM_WIDTH = 0.1
TOP_METERS = 20


def _finite(c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def meter_daily_totals(master: DataFrame) -> DataFrame:
    """Per meter and UTC day: total actual, total estimate, rows and distinct half hours."""
    return (with_day(master).groupBy(METER, "day")
            .agg(F.sum(READING).alias("total_actual"), F.sum(ESTIMATE).alias("total_estimate"),
                 F.count(F.lit(1)).alias("n_rows"), F.countDistinct(TS).alias("n_half_hours"))
            .withColumnRenamed("day", "a_date"))


def cumulative_meter_consumption(daily_totals: DataFrame) -> DataFrame:
    """Running total of each meter's daily actual consumption (one window row per day)."""
    w = Window.partitionBy(METER).orderBy("a_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_totals.select(METER, "a_date", F.col("total_actual").alias("daily_actual"),
                               F.sum("total_actual").over(w).alias("cumulative_actual"))


def meter_deviation_summary(master: DataFrame) -> DataFrame:
    """Per meter: rows, mean and total actual and estimate, mean deviation."""
    return master.groupBy(METER).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(READING).alias("mean_actual"), F.sum(READING).alias("total_actual"),
        F.avg(ESTIMATE).alias("mean_estimate"), F.sum(ESTIMATE).alias("total_estimate"),
        F.avg(DEVIATION).alias("mean_elasticity"))


def top_deviating_meters(master: DataFrame, n: int = TOP_METERS) -> DataFrame:
    """The ``n`` meters with the largest absolute mean deviation, ranked 1..n.

    The ordered limit runs as a per-partition top-n followed by a merge of
    ``n`` rows per partition; ranks are numbered over those ``n`` rows only.
    """
    means = (master.groupBy(METER).agg(F.avg(DEVIATION).alias("mean_elasticity"))
             .filter(F.col("mean_elasticity").isNotNull() & ~F.isnan("mean_elasticity")))
    top = means.orderBy(F.abs("mean_elasticity").desc(), F.col(METER).asc()).limit(n)
    w = Window.orderBy(F.abs("mean_elasticity").desc(), F.col(METER).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), METER, "mean_elasticity")


def monthly_actual_v_estimated(master: DataFrame) -> DataFrame:
    """Monthly totals of actual and (where a reading exists) estimated consumption."""
    out = master.groupBy(month_start(TS).alias("month_start")).agg(
        F.sum(READING).alias("total_actual"),
        F.sum(F.when(F.col(READING).isNotNull(), F.col(ESTIMATE))).alias("total_estimate"),
        F.count(F.lit(1)).alias("n_rows"))
    gap = F.try_divide(F.col("total_actual") - F.col("total_estimate"), F.col("total_estimate"))
    return out.select("month_start", "total_actual", "total_estimate",
                      F.when(F.col("total_estimate") != 0, gap).alias("relative_gap"), "n_rows")


def half_hour_of_day_profile(master: DataFrame) -> DataFrame:
    """Mean actual, estimate and deviation for each half hour of the UTC day (0..47)."""
    return master.groupBy(half_hour_slot(TS).alias("slot")).agg(
        F.avg(READING).alias("mean_actual"), F.avg(ESTIMATE).alias("mean_estimate"),
        F.avg(DEVIATION).alias("mean_elasticity"), F.count(F.lit(1)).alias("n_rows"))


def day_of_week_elasticity(master: DataFrame) -> DataFrame:
    """Mean deviation per ISO weekday (1 = Monday)."""
    return master.groupBy(iso_weekday(TS).alias("weekday")).agg(
        F.avg(DEVIATION).alias("mean_elasticity"), F.count(F.lit(1)).alias("n_rows"))


def daily_peak_half_hour(master: DataFrame) -> DataFrame:
    """Per UTC day, the half hour with the highest total actual (earliest on ties).

    Two aggregations: totals per half hour, then per day the largest
    ``(total, -time)`` pair, which picks the earliest of tied half hours.
    """
    per_ts = (master.groupBy(TS).agg(F.sum(READING).alias("total_actual"))
              .filter(F.col("total_actual").isNotNull()))
    earlier_first = -F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), F.col(TS))
    best = F.max(F.struct(F.col("total_actual").alias("t"), earlier_first.alias("o"), F.col(TS).alias("ts")))
    return (per_ts.groupBy(day_bucket(TS).alias("a_date")).agg(best.alias("_best"))
            .select("a_date", F.col("_best.ts").alias("peak_time"), F.col("_best.t").alias("total_actual")))


def histogram_bin(value, width: float = HISTOGRAM_WIDTH):
    """Bin number ``floor(value / width)``.

    On boundaries the quotient as computed decides: 0.3 / 0.1 falls just short of 3, so 0.3 lies in bin 2.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.floor(v / width).cast("bigint")


def elasticity_histogram(master: DataFrame, width: float = HISTOGRAM_WIDTH) -> DataFrame:
    """Counts of finite deviations in bins of ``width``."""
    binned = master.filter(_finite(DEVIATION)).select(histogram_bin(DEVIATION, width).alias("bin"))
    return (binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("bin", (F.col("bin") * width).alias("bin_low"), "n_rows"))


def elasticity_weekly_by_year(master: DataFrame) -> DataFrame:
    """Mean deviation per ISO year and week; weeks of different years stay apart."""
    return (master.groupBy(iso_year(TS).alias("iso_year"), iso_week(TS).alias("iso_week"),
                           week_start(TS).alias("week_start"))
            .agg(F.avg(DEVIATION).alias("avg_demand_price_elasticity"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("iso_year", "iso_week", "week_start", "avg_demand_price_elasticity", "n_rows"))


def elasticity_by_flag_daily(master: DataFrame) -> DataFrame:
    """Daily mean deviation per agreement flag in long form, in one scan.

    Each row is emitted once under every flag that is true for it.
    """
    names = F.array(*[F.when(F.col(f), F.lit(f)) for f in FLAGS])
    tagged = master.select(day_bucket(TS).alias("a_date"), DEVIATION,
                           F.explode(F.filter(names, lambda x: x.isNotNull())).alias("flag"))
    return tagged.groupBy("a_date", "flag").agg(
        F.avg(DEVIATION).alias("avg_demand_price_elasticity"), F.count(F.lit(1)).alias("n_rows"))


def daily_distinct_meters_approx(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters per day (HyperLogLog++, relative sd ``rsd``)."""
    return master.groupBy(day_bucket(TS).alias("a_date")).agg(
        F.approx_count_distinct(METER, rsd).alias("n_meters"))


def daily_elasticity_quantiles_approx(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of deviations per day.

    ``percentile_approx`` keeps a mergeable summary per day with rank error
    ``1 / accuracy``; ``n_rows`` is exact.
    """
    e = F.col(DEVIATION)
    used = master.filter(e.isNotNull() & ~F.isnan(e))
    out = used.groupBy(day_bucket(TS).alias("a_date")).agg(
        F.percentile_approx(DEVIATION, [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_rows"))
    return out.select("a_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n_rows")


def daily_elasticity_change(daily: DataFrame) -> DataFrame:
    """Day-over-day change of the daily mean deviation.

    ``daily`` has one row per calendar day, so the ordered window sees at most
    a few hundred rows per year of data.
    """
    w = Window.orderBy("a_date")
    prev_date = F.lag("a_date").over(w)
    prev_value = F.lag("avg_demand_price_elasticity").over(w)
    out = daily.select("a_date", "avg_demand_price_elasticity", prev_date.alias("previous_date"),
                       prev_value.alias("previous_value"))
    return out.withColumn("change", F.col("avg_demand_price_elasticity") - F.col("previous_value"))


def rolling_7day_elasticity(master: DataFrame, days: int = 7) -> DataFrame:
    """Per meter and day with rows: mean deviation over that day and the ``days - 1`` before.

    Master rows are first reduced to one row per meter and day, so the window
    over a meter holds at most one row per calendar day.
    """
    daily = with_day(master).groupBy(METER, "day").agg(
        F.sum(DEVIATION).alias("_sum"), F.count(DEVIATION).alias("_n"),
        F.count(F.lit(1)).alias("_rows")).withColumnRenamed("day", "a_date")
    w = (Window.partitionBy(METER).orderBy(F.unix_date("a_date"))
         .rangeBetween(-(days - 1), 0))
    n = F.sum("_n").over(w)
    return daily.select(METER, "a_date",
                        F.when(n > 0, F.sum("_sum").over(w) / n).alias("rolling_mean"),
                        F.sum("_rows").over(w).alias("n_rows"))


def implied_annual_consumption(master: DataFrame, start: str = PERIOD_START,
                               end: str = PERIOD_END) -> DataFrame:
    """Annual consumption implied by a meter's readings and load profile, against its estimate."""
    ts = F.col(TS)
    r = F.col(READING)
    used = master.filter((ts >= ts_literal(start)) & (ts < ts_literal(end))
                         & r.isNotNull() & ~F.isnan(r))
    out = used.groupBy(METER).agg(F.sum(READING).alias("_actual"), F.sum(SHARE).alias("covered_share"),
                                  F.avg(ANNUAL).alias("mean_estimated_annual"))
    implied = F.try_divide(F.col("_actual"), F.col("covered_share"))
    return (out.withColumn("implied_annual", F.when(F.col("covered_share") != 0, implied))
            .withColumn("ratio", F.when(F.col("mean_estimated_annual") != 0,
                                        F.try_divide(F.col("implied_annual"), F.col("mean_estimated_annual"))))
            .select(METER, "implied_annual", "mean_estimated_annual", "ratio", "covered_share"))


def master_fanout(master: DataFrame) -> DataFrame:
    """Meter half hours with several master rows: counts of flag sets and readings.

    NULL counts as a value in both counts.  Their sets hold the few master rows of one half hour.
    """
    out = with_day(master).groupBy(METER, "day", TS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.struct(*FLAGS))).cast("bigint").alias("n_flag_sets"),
        F.size(F.collect_set(F.struct(READING))).cast("bigint").alias("n_readings"))
    return out.filter(F.col("n_rows") >= 2).drop("day")


def clip_to_period(master: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Master rows with settlement time in ``[start, end)``."""
    ts = F.col(TS)
    return master.filter((ts >= ts_literal(start)) & (ts < ts_literal(end)))
