"""Validity intervals: period filters and day buckets for interval joins.

Agreements and estimates are valid over half-open ``[start, end)`` intervals.
Joining half-hourly facts to them on the meter alone would put a heavily read
meter into one task and compare every reading with every interval of the
meter.  Instead each interval row is replicated once per UTC month (or day)
it touches, clipped to the days a load profile exists for, and joins use the
equality key ``(meter, month)`` plus the exact range test.  The replication
costs about one row per month of an interval, far fewer than the 1,400-odd
half hours of each month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.functions.time import AGREEMENT_PERIOD_FIRST, AGREEMENT_PERIOD_LAST, ts_literal

FAR_FUTURE = "9999-12-31 23:59:59.999999"

PROFILE_KEY = ["gsp_group_id", "profile_class_id", "standard_settlement_configuration_id",
               "time_pattern_regime_id"]
FLAGS = ["is_export", "is_charged_half_hourly", "is_variable"]


def open_end(end: str, open_ended: bool) -> Column:
    """The end bound; with ``open_ended`` a NULL end means valid for ever."""
    c = F.col(end)
    return F.coalesce(c, ts_literal(FAR_FUTURE)) if open_ended else c


def agreements_in_period(agreements: DataFrame, first: str = AGREEMENT_PERIOD_FIRST,
                         last: str = AGREEMENT_PERIOD_LAST, open_ended: bool = False) -> DataFrame:
    """Agreement rows whose period touches ``[first, last]`` (both bounds inclusive).

    A NULL bound fails the test, so open periods are dropped unless
    ``open_ended`` treats a NULL end as later than any time.
    """
    return agreements.filter((F.col("interval_start") <= ts_literal(last))
                             & (open_end("interval_end", open_ended) >= ts_literal(first)))


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of UTC days that interval replication is clipped to."""

    first: str
    last: str


NO_DAYS = DayRange("1970-01-02", "1970-01-01")
BUCKET_STEPS = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH"}


def bucket_of(ts, unit: str = "day") -> Column:
    """The UTC day, or the first day of the UTC month, of a timestamp."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return d if unit == "day" else F.trunc(d, "month")


def explode_days(df: DataFrame, start: str, end: str, days: DayRange,
                 open_ended: bool = False, unit: str = "day") -> DataFrame:
    """Replicate each ``[start, end)`` row once per UTC day (or month) it touches within ``days``.

    The bucket goes to a column named after ``unit``.  Rows with a NULL
    start, a NULL end (unless ``open_ended``) or an empty interval get no
    bucket and so can never match.
    """
    end_col = open_end(end, open_ended)
    first_day = F.greatest(F.to_date(F.col(start)), F.lit(days.first).cast("date"))
    # The end is exclusive: an interval ending at midnight does not touch that day.
    last_day = F.least(F.to_date(end_col - F.expr("INTERVAL 1 MICROSECOND")),
                       F.lit(days.last).cast("date"))
    usable = (F.col(start) < end_col) & (first_day <= last_day)
    first, last = bucket_of(first_day, unit), bucket_of(last_day, unit)
    return (df.filter(usable)
              .withColumn(unit, F.explode(F.sequence(first, last, F.expr(BUCKET_STEPS[unit])))))


def within(ts: Column, start: str, end: str, open_ended: bool = False) -> Column:
    """Half-open containment ``start <= ts < end``."""
    return (ts >= F.col(start)) & (ts < open_end(end, open_ended))
