"""Quantiles of the deviation over any range of dates, from one small summary per day.

A day's summary is a KLL sketch: a sample of the day's values, weighted by how many each stands for.
Sketches merge without losing accuracy, so a range is answered by merging those of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.time import day_bucket
from wattwise.operators.master import DEVIATION, TS

# Values that a sketch keeps at its finest level.  Ranks are then within 0.25% of the number of values in 99 of
# 100 cases, and exact for up to about as many values; a sketch takes at most some 50 kB.
SKETCH_VALUES = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9}


def daily_summaries(master: DataFrame) -> DataFrame:
    """Per UTC day, the number of deviations that are neither NULL nor NaN, and their sketch.

    Tasks sketch their own rows first, so one sketch per day and task is shuffled, however many rows a day has.
    """
    values = master.filter(F.col(DEVIATION).isNotNull() & ~F.isnan(DEVIATION))
    return values.groupBy(day_bucket(TS).alias("a_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double(DEVIATION, F.lit(SKETCH_VALUES)).alias("sketch"))


def quantiles_by_period(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Median and 90th percentile of each ``period_start, period_end`` (both days included) that has values.

    The periods are written out by day, so that they meet the summaries by equality; they may overlap.
    """
    keys = ["period_start", "period_end"]
    days = periods.select(*keys).distinct().filter("period_start <= period_end").withColumn(
        "a_date", F.explode(F.sequence(*keys, F.expr("INTERVAL 1 DAY"))))
    merged = days.join(summaries, "a_date").groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*keys, "n_rows", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def calendar_periods(summaries: DataFrame, year: int) -> DataFrame:
    """Each calendar month that has a summary, and ``year`` if it has one."""
    months = summaries.select(F.trunc("a_date", "month").alias("period_start"), F.last_day("a_date").alias("period_end"))
    whole = summaries.filter(F.year("a_date") == year).select(
        F.make_date(F.lit(year), F.lit(1), F.lit(1)).alias("period_start"), F.make_date(F.lit(year), F.lit(12), F.lit(31)).alias("period_end"))
    return months.unionByName(whole).distinct()
