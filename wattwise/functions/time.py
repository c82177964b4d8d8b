"""Time buckets over zone-less UTC timestamps (``timestamp_ntz``).

All timestamps are wall-clock UTC values without a zone, so buckets do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting period of the analysis: calendar year 2023, half-open.
PERIOD_START = "2023-01-01 00:00:00"
PERIOD_END = "2024-01-01 00:00:00"
# Inclusive bounds used to select agreements that touch the period.
AGREEMENT_PERIOD_FIRST = "2023-01-01 00:00:00"
AGREEMENT_PERIOD_LAST = "2023-12-31 23:30:00"
# Weekly outputs are labelled with this date plus seven days per week number.
WEEK_ANCHOR = "2023-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def day_bucket(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def iso_week(ts) -> Column:
    """ISO week number 1..53; the ISO year is not part of it."""
    return F.weekofyear(_col(ts))


def iso_weekday(ts) -> Column:
    """ISO day of week: 1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def iso_year(ts) -> Column:
    """ISO week-numbering year: the year of the Thursday of the timestamp's week."""
    d = F.to_date(_col(ts))
    return F.year(F.date_add(d, 4 - iso_weekday(d)))


def week_start(ts) -> Column:
    """Monday that starts the ISO week of the timestamp."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, iso_weekday(d) - 1)


def week_label(week, anchor: str = WEEK_ANCHOR) -> Column:
    """Timestamp ``anchor + 7 * week`` days, the label of a year-less week bucket."""
    return F.date_add(F.lit(anchor).cast("date"), (_col(week) * 7).cast("int")).cast("timestamp_ntz")


def month_start(ts) -> Column:
    """First day of the UTC month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def half_hour_slot(ts) -> Column:
    """Half hour of the UTC day, 0..47."""
    c = _col(ts)
    return (F.hour(c) * 2 + F.when(F.minute(c) >= 30, 1).otherwise(0)).cast("int")


def half_hour_offset(ts) -> Column:
    """Seconds since the last half hour, to the microsecond."""
    c = _col(ts)
    return (F.minute(c) % 30 * 60 + F.date_part(F.lit("SECOND"), c)).cast("decimal(10,6)")


def is_on_half_hour_grid(ts) -> Column:
    """True when the timestamp is an exact multiple of 30 minutes (to the microsecond)."""
    c = _col(ts)
    return (F.minute(c) % 30 == 0) & (F.date_part(F.lit("SECOND"), c) == 0)
