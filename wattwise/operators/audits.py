"""Audits of the inputs: interval overlaps and gaps, term changes, load-profile
checks, extract deliveries and readings that never reach the master table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.time import PERIOD_END, PERIOD_START, is_on_half_hour_grid, ts_literal
from wattwise.operators.intervals import FAR_FUTURE, FLAGS, PROFILE_KEY, DayRange, bucket_of, within
from wattwise.operators.master import (
    METER, READING, READING_BUCKET, SHARE, TS, LoadProfiles, agreement_days, estimate_days,
)
from wattwise.operators.readings import READING_COLUMNS, SHARD_CUTOFFS
from wattwise.sources.manifest import READING_SHARDS

# Delivery window of each quarterly extract, [from, to); None means unbounded.
SHARD_WINDOWS = {
    READING_SHARDS[0]: (None, "2023-03-31 23:00:00"),
    READING_SHARDS[1]: ("2023-03-31 23:00:00", "2023-06-30 23:00:00"),
    READING_SHARDS[2]: ("2023-06-30 23:00:00", "2023-09-30 23:00:00"),
    READING_SHARDS[3]: ("2023-09-30 23:00:00", None),
}
HALF_HOUR = "INTERVAL 30 MINUTES"


def shard_label(name: str) -> str:
    """Short extract name: 'q1' .. 'q4'."""
    return name.rsplit("_", 1)[-1]


# ---------------------------------------------------------------- intervals

def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def _overlapping_pairs(rows: DataFrame, group: list[str], start: str, end: str,
                       order_extra: list[str]) -> DataFrame:
    """Unordered pairs of different rows of one group whose half-open intervals intersect.

    NULL ends are open.  Rows are replicated into the calendar months they
    touch (open ends up to the month of the latest start of the table, after
    which no overlap can begin) and joined on the group key plus month, so
    only rows that share a month are compared.  A pair is emitted only in the
    month where its overlap begins, and once, in the order of ``(start, end,
    *order_extra)`` with NULL last and a row hash breaking remaining ties.
    """
    end_key = F.coalesce(F.col(end), ts_literal(FAR_FUTURE))
    rows = (rows.filter((F.col(end).isNull()) | (F.col(start) < F.col(end)))
            .withColumn("_end_key", end_key)
            .withColumn("_h", F.xxhash64(*rows.columns)))
    last_start = rows.agg(F.max(start)).first()[0]
    if last_start is None:
        last_start_col = F.lit(None).cast("timestamp_ntz")
    else:
        last_start_col = F.lit(last_start).cast("timestamp_ntz")
    first_m = _month_index(F.col(start))
    last_m = F.least(_month_index(F.col("_end_key") - F.expr("INTERVAL 1 MICROSECOND")),
                     _month_index(last_start_col))
    rep = rows.withColumn("_m", F.explode(F.sequence(first_m, F.greatest(first_m, last_m))))
    cols = [c for c in rows.columns]
    a = rep.select(*[F.col(c).alias(f"{c}_a") for c in cols], F.col("_m"))
    b = rep.select(*[F.col(c).alias(f"{c}_b") for c in cols], F.col("_m").alias("_m_b"))
    on = [a[f"{g}_a"] == b[f"{g}_b"] for g in group] + [a["_m"] == b["_m_b"]]
    pair = a.join(b, on)
    overlap = ((F.col(f"{start}_a") < F.col("_end_key_b")) & (F.col(f"{start}_b") < F.col("_end_key_a")))
    begins_here = _month_index(F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))) == F.col("_m")
    key_a = F.struct(F.col(f"{start}_a"), F.col("_end_key_a"),
                     *[F.coalesce(F.col(f"{c}_a").isNull().cast("int"), F.lit(0)) for c in order_extra],
                     *[F.col(f"{c}_a") for c in order_extra], F.col("_h_a"))
    key_b = F.struct(F.col(f"{start}_b"), F.col("_end_key_b"),
                     *[F.coalesce(F.col(f"{c}_b").isNull().cast("int"), F.lit(0)) for c in order_extra],
                     *[F.col(f"{c}_b") for c in order_extra], F.col("_h_b"))
    return pair.filter(overlap & begins_here & (key_a < key_b))


def agreement_interval_overlaps(agreements: DataFrame) -> DataFrame:
    """Pairs of agreement periods of one meter register sharing an instant."""
    rows = agreements.filter(F.col(METER).isNotNull() & F.col("register_id").isNotNull()
                             & F.col("interval_start").isNotNull()).distinct()
    p = _overlapping_pairs(rows, [METER, "register_id"], "interval_start", "interval_end", [])
    return p.select(F.col(f"{METER}_a").alias(METER), F.col("register_id_a").alias("register_id"),
                    F.col("interval_start_a").alias("start_a"), F.col("interval_end_a").alias("end_a"),
                    F.col("interval_start_b").alias("start_b"), F.col("interval_end_b").alias("end_b"))


def estimate_interval_overlaps(estimates: DataFrame) -> DataFrame:
    """Pairs of annual estimates of one meter and regime valid at the same time."""
    value = "estimated_annual_consumption"
    rows = estimates.filter(F.col(METER).isNotNull() & F.col("time_pattern_regime_id").isNotNull()
                            & F.col("effective_from").isNotNull()).distinct()
    p = _overlapping_pairs(rows, [METER, "time_pattern_regime_id"], "effective_from", "effective_to", [value])
    return p.select(F.col(f"{METER}_a").alias(METER),
                    F.col("time_pattern_regime_id_a").alias("time_pattern_regime_id"),
                    F.col("effective_from_a").alias("from_a"), F.col("effective_to_a").alias("to_a"),
                    F.col(f"{value}_a").alias("value_a"),
                    F.col("effective_from_b").alias("from_b"), F.col("effective_to_b").alias("to_b"),
                    F.col(f"{value}_b").alias("value_b"))


def agreement_gaps(agreements: DataFrame) -> DataFrame:
    """Uncovered spans between a meter register's agreement periods (NULL end = open).

    Per meter register, rows ordered by start carry the latest end seen so
    far; a start beyond it opens a gap.  Empty or inverted periods cover
    nothing and are ignored.  The window holds one meter register's rows.
    """
    key = [METER, "register_id"]
    rows = (agreements.filter(F.col(METER).isNotNull() & F.col("register_id").isNotNull()
                              & F.col("interval_start").isNotNull())
            .select(*key, "interval_start", "interval_end").distinct()
            .withColumn("_end", F.coalesce("interval_end", ts_literal(FAR_FUTURE)))
            .filter(F.col("interval_start") < F.col("_end")))
    w = Window.partitionBy(*key).orderBy("interval_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.max("_end").over(w)
    out = rows.withColumn("gap_start", covered_to).filter(F.col("gap_start") < F.col("interval_start"))
    return out.select(*key, "gap_start", F.col("interval_start").alias("gap_end"))


def agreement_flag_changes(agreements: DataFrame) -> DataFrame:
    """Where a meter register's export, half-hourly or variable flag changes between periods.

    Rows are ordered by start, then end (NULL last); rows tied on both are
    ordered by their flags so that the result is deterministic.
    """
    key = [METER, "register_id"]
    rows = agreements.filter(F.col(METER).isNotNull() & F.col("register_id").isNotNull()
                             & F.col("interval_start").isNotNull()).distinct()
    w = Window.partitionBy(*key).orderBy(
        "interval_start", F.col("interval_end").asc_nulls_last(),
        *[F.col(f).asc_nulls_last() for f in FLAGS], *[F.col(k).asc_nulls_last() for k in PROFILE_KEY])
    prev = {f: F.lag(f).over(w) for f in FLAGS}
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    out = rows.select(*key, F.col("interval_start").alias("changed_at"), *FLAGS,
                      has_prev.alias("_has_prev"), *[prev[f].alias(f"previous_{f}") for f in FLAGS])
    differs = None
    for f in FLAGS:
        d = ~F.col(f).eqNullSafe(F.col(f"previous_{f}"))
        differs = d if differs is None else differs | d
    cols = [*key, "changed_at"]
    for f in FLAGS:
        cols += [f"previous_{f}", f]
    return out.filter(F.col("_has_prev") & differs).select(*cols)


def estimate_revisions(estimates: DataFrame) -> DataFrame:
    """Change of each meter register's annual estimate from one interval to the next."""
    key = [METER, "time_pattern_regime_id"]
    value = "estimated_annual_consumption"
    rows = estimates.filter(F.col(METER).isNotNull() & F.col("time_pattern_regime_id").isNotNull()
                            & F.col("effective_from").isNotNull()).distinct()
    w = Window.partitionBy(*key).orderBy("effective_from", F.col("effective_to").asc_nulls_last(),
                                         F.col(value).asc_nulls_last())
    out = rows.select(*key, "effective_from", F.lag(value).over(w).alias("previous_value"),
                      F.col(value).alias("new_value"), F.lag(F.lit(1)).over(w).alias("_has_prev"))
    ratio = F.when(F.col("previous_value") != 0, F.try_divide(F.col("new_value"), F.col("previous_value")))
    return (out.filter(F.col("_has_prev").isNotNull())
            .select(*key, "effective_from", "previous_value", "new_value", ratio.alias("change_ratio")))


def open_ended_intervals(agreements: DataFrame, estimates: DataFrame) -> DataFrame:
    """Counts of agreement and estimate rows with a missing end or start."""
    def summary(df, name, start, end):
        affected = F.col(start).isNull() | F.col(end).isNull()
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(F.col(end).isNull()).alias("n_null_end"),
                      F.count_if(F.col(start).isNull()).alias("n_null_start"),
                      F.countDistinct(F.when(affected, F.col(METER))).alias("n_meters_affected"))
    return (summary(agreements, "agreements", "interval_start", "interval_end")
            .unionByName(summary(estimates, "estimates", "effective_from", "effective_to")))


# ------------------------------------------------------------ load profiles

def _in_period(c: str, start: str, end: str):
    return (F.col(c) >= ts_literal(start)) & (F.col(c) < ts_literal(end))


def coefficient_year_totals(coefficients: DataFrame, start: str = PERIOD_START,
                            end: str = PERIOD_END) -> DataFrame:
    """Per profile key: total share over the period and counts of odd half hours."""
    keys_present = None
    for k in PROFILE_KEY:
        t = F.col(k).isNotNull()
        keys_present = t if keys_present is None else keys_present & t
    v = F.col(SHARE)
    rows = coefficients.filter(_in_period(TS, start, end) & keys_present)
    out = rows.groupBy(*PROFILE_KEY).agg(
        F.sum(SHARE).alias("total_share"), F.countDistinct(TS).alias("n_half_hours"),
        F.count_if(v == 0).alias("n_zero"), F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v < 0).alias("n_negative"),
        (F.count(F.lit(1)) - F.countDistinct(F.struct(TS, SHARE))).alias("n_repeated"))
    return out


def coefficient_missing_half_hours(coefficients: DataFrame, start: str = PERIOD_START,
                                   end: str = PERIOD_END) -> DataFrame:
    """Half hours of the period that a profile key has no row for (NULL values count as rows).

    Each key present in the period is expanded into the period's half hours
    by a generator (a fixed 17,520 rows per key for a year), then rows present
    are removed with an anti join on key and time.
    """
    keys_present = None
    for k in PROFILE_KEY:
        t = F.col(k).isNotNull()
        keys_present = t if keys_present is None else keys_present & t
    rows = coefficients.filter(_in_period(TS, start, end) & keys_present).select(*PROFILE_KEY, TS)
    keys = rows.select(*PROFILE_KEY).distinct()
    grid = F.sequence(ts_literal(start), ts_literal(end) - F.expr(HALF_HOUR), F.expr(HALF_HOUR))
    expected = keys.withColumn(TS, F.explode(grid))
    return expected.join(rows.distinct(), [*PROFILE_KEY, TS], "left_anti")


# ------------------------------------------------------------------ readings

def labelled_shards(shards: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the extracts with their short name in ``shard``."""
    parts = [df.select(F.lit(shard_label(name)).alias("shard"), *READING_COLUMNS)
             for name, df in shards.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def off_grid_readings(shards: Mapping[str, DataFrame]) -> DataFrame:
    """Extract rows whose time is not a whole half hour (before trimming and de-duplication)."""
    rows = labelled_shards(shards)
    return rows.filter(F.col(TS).isNotNull() & ~is_on_half_hour_grid(TS))


def shard_delivery_report(shards: Mapping[str, DataFrame]) -> DataFrame:
    """Per extract: rows, distinct rows, rows outside its quarter, trimmed rows, NULL readings."""
    parts = []
    for name, df in shards.items():
        lo, hi = SHARD_WINDOWS.get(name, (None, None))
        ts = F.col(TS)
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (ts < ts_literal(lo))
        if hi is not None:
            outside = outside | (ts >= ts_literal(hi))
        trimmed = ts <= ts_literal(SHARD_CUTOFFS[name]) if name in SHARD_CUTOFFS else F.lit(False)
        parts.append(df.agg(
            F.lit(shard_label(name)).alias("shard"), F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*READING_COLUMNS)).alias("n_distinct"),
            F.count_if(ts.isNotNull() & outside).alias("n_outside_window"),
            F.count_if(ts.isNotNull() & trimmed).alias("n_trimmed"),
            F.count_if(F.col(READING).isNull()).alias("n_null_reading")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Meter half hours with more than one stitched reading (NaN ranks above numbers)."""
    rows = readings.filter(F.col(METER).isNotNull() & F.col(TS).isNotNull())
    out = rows.groupBy(METER, TS).agg(F.count(F.lit(1)).alias("n_values"),
                                      F.min(READING).alias("min_consumption"),
                                      F.max(READING).alias("max_consumption"))
    return out.filter(F.col("n_values") >= 2)


QUARANTINE_REASONS = ["null_key", "off_grid", "null_value", "nan_value", "negative"]


def quarantine_reason(readings: DataFrame) -> DataFrame:
    """Stitched readings with the first reason that makes them unusable, else NULL."""
    ts, v = F.col(TS), F.col(READING)
    reason = (F.when(F.col(METER).isNull() | ts.isNull(), "null_key")
              .when(~is_on_half_hour_grid(TS), "off_grid")
              .when(v.isNull(), "null_value")
              .when(F.isnan(v), "nan_value")
              .when(v < 0, "negative"))
    return readings.withColumn("reason", reason)


LOSS_REASONS = ["no_agreement", "no_profile", "no_estimate", "zero_estimate"]


def unmatched_readings(readings: DataFrame, agreements: DataFrame, estimates: DataFrame,
                       profiles: LoadProfiles, days: DayRange) -> DataFrame:
    """Stitched readings without any master row, with the first reason they were lost.

    ``days`` must hold every reading's day (see ``days_covered``).  They bound the months of the
    intervals: an agreement counts whether or not a load profile covers it.

    The stages a reading's half hour must pass are nested: an in-period agreement, a positive share
    for it, a valid estimate, a positive half-hour estimate (a master row).  One chain of left joins
    keeps every reading beside what it found at each stage, and one aggregate per reading takes the
    furthest stage reached.  Agreements and estimates are paired per meter and month beforehand, so
    the readings move once.
    """
    ts, b = F.col(TS), READING_BUCKET
    null_keys = readings.filter(F.col(METER).isNull() | ts.isNull()).select(
        *READING_COLUMNS, F.lit("null_key").alias("reason"))
    terms = agreement_days(agreements, days, unit=b).join(
        estimate_days(estimates, days, unit=b), [METER, "time_pattern_regime_id", b], "left")
    keyed = readings.filter(F.col(METER).isNotNull() & ts.isNotNull()).withColumn(b, bucket_of(TS, b)).alias("r")
    in_force = ((F.col(f"r.{METER}") == F.col(f"t.{METER}")) & (F.col(f"r.{b}") == F.col(f"t.{b}"))
                & within(F.col(f"r.{TS}"), "t.interval_start", "t.interval_end"))
    found = keyed.join(terms.alias("t").hint("shuffle_hash"), in_force, "left").select(
        "r.*", *[f"t.{c}" for c in (*FLAGS, *PROFILE_KEY, "interval_start", "effective_from", "effective_to",
                                    "estimated_annual_consumption")])
    matched = found.join(profiles.join_side().select(*PROFILE_KEY, TS, SHARE), [*PROFILE_KEY, TS], "left")
    valid = F.col(SHARE).isNotNull() & F.coalesce(within(ts, "effective_from", "effective_to"), F.lit(False))
    estimate = F.avg(F.when(valid, F.col(SHARE))) * F.avg(F.when(valid, F.col("estimated_annual_consumption")))
    level = (F.when(F.coalesce(estimate > 0, F.lit(False)), 4).when(F.max(valid), 3).when(F.count(SHARE) > 0, 2)
             .when(F.count("interval_start") > 0, 1).otherwise(0))
    row_key = [METER, b, TS, READING]
    lost = (matched.groupBy(*row_key, *FLAGS).agg(level.alias("_level"))
            .groupBy(*row_key).agg(F.max("_level").alias("_level")).filter(F.col("_level") < 4))
    reason = F.element_at(F.array(*[F.lit(r) for r in LOSS_REASONS]), F.col("_level") + 1)
    return lost.select(*READING_COLUMNS, reason.alias("reason")).unionByName(null_keys)
