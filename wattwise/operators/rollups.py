"""Roll-ups of the master table by day and by year-less ISO week.

Each roll-up is one ``groupBy`` with partial aggregation before the shuffle,
so only a few rows per bucket and task move, whatever the master's size.
Means are plain, unweighted means of master rows: a weekly value is not the
mean of daily values, and a mean deviation is not derivable from the mean
actual and mean estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.functions.measures import upward_correction
from wattwise.functions.time import PERIOD_END, PERIOD_START, day_bucket, iso_week, ts_literal, week_label
from wattwise.operators.master import DEVIATION, ESTIMATE, READING, TS

DAILY = "daily"
WEEKLY = "weekly"

# Agreement flags of the side-by-side segment means and their output names.
SEGMENTS = [("is_export", "adpe_export"), ("is_charged_half_hourly", "adpe_half_hour"),
            ("is_variable", "adpe_variable")]

CORRECTION_FACTOR = 0.05


def bucketed(master: DataFrame, grain: str, aggs: Sequence[Column],
             having: Column | None = None) -> DataFrame:
    """Group ``master`` by UTC day or ISO week number and label the bucket ``a_date``.

    Daily buckets are dates.  Weekly buckets ignore the year (so late December
    and 1 January share week 52) and are labelled with the timestamp
    2023-01-01 plus seven days per week number.
    """
    if grain == DAILY:
        out = master.groupBy(day_bucket(TS).alias("a_date")).agg(*aggs)
    elif grain == WEEKLY:
        out = master.groupBy(iso_week(TS).alias("_week")).agg(*aggs)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    if having is not None:
        out = out.filter(having)
    names = [c for c in out.columns if c not in ("a_date", "_week") and not c.startswith("_")]
    if grain == WEEKLY:
        out = out.withColumn("a_date", week_label("_week"))
    return out.select("a_date", *names)


def actual_v_estimated(master: DataFrame, grain: str) -> DataFrame:
    """Mean actual and mean estimated half-hour consumption per bucket."""
    return bucketed(master, grain, [F.avg(READING).alias(READING), F.avg(ESTIMATE).alias(ESTIMATE)])


def elasticity(master: DataFrame, grain: str) -> DataFrame:
    """Mean relative deviation per bucket."""
    return bucketed(master, grain, [F.avg(DEVIATION).alias("avg_demand_price_elasticity")])


def corrected_elasticity(mean_elasticity: DataFrame, factor: float = CORRECTION_FACTOR) -> DataFrame:
    """Apply the upward correction ``|m * factor| + m`` to bucket means."""
    return mean_elasticity.select(
        "a_date",
        upward_correction("avg_demand_price_elasticity", factor).alias("corrected_avg_demand_price_elasticity"))


def elasticity_by_agreement(master: DataFrame, grain: str) -> DataFrame:
    """Mean deviation of export, half-hourly-charged and variable rows side by side.

    One pass with conditional means; a row counts in every segment whose flag
    is true.  Buckets lacking a row of some segment are dropped; a segment
    whose rows all have a NULL deviation keeps the bucket with a NULL mean.
    """
    aggs = []
    present = None
    for flag, name in SEGMENTS:
        aggs.append(F.avg(F.when(F.col(flag), F.col(DEVIATION))).alias(name))
        aggs.append(F.bool_or(F.coalesce(F.col(flag), F.lit(False))).alias(f"_has_{flag}"))
        test = F.col(f"_has_{flag}")
        present = test if present is None else present & test
    return bucketed(master, grain, aggs, having=present)


def bucket_summary(master: DataFrame, grain: str) -> DataFrame:
    """Every bucket measure of the roll-ups in one aggregation of the master.

    The weekly refresh derives its eight tables from two such summaries, so
    the master is scanned once per grain instead of once per table.
    """
    aggs = [F.avg(READING).alias(READING), F.avg(ESTIMATE).alias(ESTIMATE),
            F.avg(DEVIATION).alias("avg_demand_price_elasticity")]
    for flag, name in SEGMENTS:
        aggs.append(F.avg(F.when(F.col(flag), F.col(DEVIATION))).alias(name))
        aggs.append(F.bool_or(F.coalesce(F.col(flag), F.lit(False))).alias(f"has_{flag}"))
    return bucketed(master, grain, aggs)


def from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The four roll-ups of one grain, projected from its ``bucket_summary``."""
    mean = summary.select("a_date", "avg_demand_price_elasticity")
    present = None
    for flag, _ in SEGMENTS:
        t = F.col(f"has_{flag}")
        present = t if present is None else present & t
    return {
        "actual_v_estimated": summary.select("a_date", READING, ESTIMATE),
        "elasticity": mean,
        "corrected_elasticity": corrected_elasticity(mean),
        "elasticity_by_agreement": summary.filter(present).select("a_date", *[n for _, n in SEGMENTS]),
    }


def period_violations(master: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Master rows outside ``[start, end)``, one per row; empty means the test passes."""
    ts = F.col(TS)
    return master.filter((ts < ts_literal(start)) | (ts >= ts_literal(end))).select(TS)
