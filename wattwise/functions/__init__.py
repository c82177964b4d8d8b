"""Column expressions shared by the operators; all are built-in Spark functions."""

from wattwise.functions.measures import (
    half_hour_estimate, relative_deviation, scaled_magnitude, upward_correction,
)
from wattwise.functions.time import (
    PERIOD_END, PERIOD_START, WEEK_ANCHOR, day_bucket, half_hour_slot, iso_week,
    iso_weekday, iso_year, is_on_half_hour_grid, month_start, ts_literal, week_label,
    week_start,
)

__all__ = [
    "PERIOD_END", "PERIOD_START", "WEEK_ANCHOR", "day_bucket", "half_hour_estimate",
    "half_hour_slot", "iso_week", "iso_weekday", "iso_year", "is_on_half_hour_grid",
    "month_start", "relative_deviation", "scaled_magnitude", "ts_literal",
    "upward_correction", "week_label", "week_start",
]
