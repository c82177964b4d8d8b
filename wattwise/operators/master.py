"""The master table: each stitched reading against its half-hour estimate.

For every reading the job finds the agreement registers of the meter in force
at that half hour (with their flags and load-profile key), the positive load
profile share of each register at that half hour and every annual estimate of
the meter and register regime valid then.  All matches count.  Matches are
grouped per half hour, meter and flag combination; the share and the annual
estimate are averaged separately and the half-hour estimate is the product of
the two means.  The relative deviation of the reading from it is the
"demand price elasticity" of the analysis (no price is involved).

Plan shape.  Written naively the model expands every agreement register into
all its half hours before looking at a reading.  Here the readings drive:

1. readings move once, to their meter and UTC day, and are de-duplicated there
   (``stitch_shards_by_day``); a heavily read meter spreads over its days;
2. agreement registers and estimates are paired per meter and month, and the
   pairs replicated per day: the *coverage*, about one row per register and day;
3. readings join the coverage on ``(meter, day)`` plus the exact half-open
   range tests.  The join is a shuffle hash join that builds the small coverage
   side of each partition and streams the readings through it, so readings are
   never sorted and never broadcast.  The load profile is packed into one row
   per key and day with an array of its 48 shares, from which each reading picks
   that of its half hour.  It is broadcast to the matched readings or, if too
   large for that, joined to the coverage beforehand, so readings never move to
   meet it;
4. the group-by contains ``(meter, day)``, so it reuses the join's
   partitioning and adds no shuffle.

Grouping by the reading value as well is equivalent to grouping register
matches before joining the readings, because readings are distinct.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.measures import half_hour_estimate, relative_deviation
from wattwise.functions.time import half_hour_offset, half_hour_slot
from wattwise.operators.intervals import (
    FLAGS, NO_DAYS, PROFILE_KEY, DayRange, agreements_in_period, bucket_of, explode_days, open_end, within,
)

TS = "settlement_timestamp_utc"
METER = "meter_point_id"
SHARE = "percentage_of_annual_consumption"
ANNUAL = "estimated_annual_consumption"
READING = "smart_meter_consumption"
ESTIMATE = "estimated_half_hour_consumption"
DEVIATION = "demand_price_elasticity"

MASTER_COLUMNS = [TS, METER, SHARE, ANNUAL, *FLAGS, READING, ESTIMATE, DEVIATION]

# The load profile has one row per half hour and profile key; a year of half
# hours for 14 supply groups with 6 keys each is about 1.8 million rows.
# Broadcast it up to this many rows, shuffle it beyond.
MAX_BROADCAST_PROFILE_ROWS = 2_500_000


@dataclass(frozen=True)
class LoadProfiles:
    """Positive load-profile shares with a ``day`` column, and their extent."""

    shares: DataFrame
    days: DayRange
    rows: int
    broadcastable: bool
    packed: DataFrame | None = None

    def join_side(self) -> DataFrame:
        return F.broadcast(self.shares) if self.broadcastable else self.shares

    def daily_side(self) -> DataFrame:
        """The shares packed by day, from ``packed`` where a caller has stored them for several joins."""
        packed = self.pack() if self.packed is None else self.packed
        return F.broadcast(packed) if self.broadcastable else packed

    def pack(self) -> DataFrame:
        """One row per profile key and day with the ``shares`` of its 48 half hours, NULL where there is none.

        Times between half hours are packed apart, by their ``offset`` from the half hour, and so is each
        ``repeat`` of a time.
        """
        key = [*PROFILE_KEY, "day"]
        repeat = F.row_number().over(Window.partitionBy(*key, TS).orderBy(SHARE))
        times = self.shares.repartition(*key).select(
            *key, SHARE, half_hour_slot(TS).alias("slot"), half_hour_offset(TS).alias("offset"), repeat.alias("repeat"))
        shares = F.array(*[F.max(F.when(F.col("slot") == i, F.col(SHARE))) for i in range(48)])
        return times.groupBy(*key, "offset", "repeat").agg(shares.alias("shares")).drop("repeat")


def positive_coefficients(coefficients: DataFrame) -> DataFrame:
    """Load-profile rows with a share above zero (NaN passes, NULL and zero drop)."""
    return coefficients.filter(F.col(SHARE) > 0)


def load_profiles(coefficients: DataFrame,
                  max_broadcast_rows: int = MAX_BROADCAST_PROFILE_ROWS) -> LoadProfiles:
    """Prepare the positive shares for joining; measures their row count and days.

    The measurement is one aggregate over the fixed-size profile table.  Its
    day range bounds the replication of intervals: no half hour outside it can
    produce a match.
    """
    keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in [TS, *PROFILE_KEY]])
    shares = positive_coefficients(coefficients).filter(keys_present)
    first, last, rows = shares.agg(F.min(F.to_date(TS)), F.max(F.to_date(TS)), F.count(F.lit(1))).first()
    days = DayRange(str(first), str(last)) if rows else NO_DAYS
    return LoadProfiles(shares.withColumn("day", F.to_date(TS)), days, int(rows),
                        int(rows) <= max_broadcast_rows)


# Readings meet their agreements and estimates per meter and UTC month.
READING_BUCKET = "month"


def agreement_days(agreements: DataFrame, days: DayRange, open_ended: bool = False,
                   unit: str = "day") -> DataFrame:
    """In-period agreement registers, one row per UTC day (or month) they cover."""
    a = agreements_in_period(agreements, open_ended=open_ended).select(
        METER, "register_id", *FLAGS, *PROFILE_KEY, "interval_start", "interval_end")
    return explode_days(a, "interval_start", "interval_end", days, open_ended, unit)


def estimate_days(estimates: DataFrame, days: DayRange, open_ended: bool = False,
                  unit: str = "day") -> DataFrame:
    """Annual estimates, one row per UTC day (or month) of their validity."""
    e = estimates.select(METER, "time_pattern_regime_id", "effective_from", "effective_to", ANNUAL)
    return explode_days(e, "effective_from", "effective_to", days, open_ended, unit)


def coverage(agreements: DataFrame, estimates: DataFrame, days: DayRange, open_ended: bool = False) -> DataFrame:
    """Agreement register and estimate pairs valid in each meter-day.

    Both inputs grow with the number of meters, not with readings, and are
    joined on ``(meter, regime, month)``; no key of it is hot, since a meter
    has only a few registers and intervals at a time.  Only the pairs found are
    replicated per day, so the join never sorts a row per day.
    """
    a = agreement_days(agreements, days, open_ended, "month")
    e = estimate_days(estimates, days, open_ended, "month")
    month = F.col("month")
    start = F.greatest("interval_start", "effective_from", month.cast("timestamp_ntz"))
    end = F.least(open_end("interval_end", open_ended), open_end("effective_to", open_ended),
                  F.add_months(month, 1).cast("timestamp_ntz"))
    pairs = a.join(e, [METER, "time_pattern_regime_id", "month"]).withColumns({"both_from": start, "both_to": end})
    return explode_days(pairs, "both_from", "both_to", days).drop("month", "both_from", "both_to")


def with_day(master: DataFrame) -> DataFrame:
    """``master`` with the UTC ``day`` of each row, which it may have already."""
    return master if "day" in master.columns else master.withColumn("day", bucket_of(TS))


def _in_force(open_ended: bool):
    ts = F.col(TS)
    return (within(ts, "interval_start", "interval_end", open_ended)
            & within(ts, "effective_from", "effective_to", open_ended))


def register_half_hours(agreements: DataFrame, profiles: LoadProfiles) -> DataFrame:
    """Every in-period agreement register expanded into its half hours with a positive share."""
    a = agreement_days(agreements, profiles.days)
    j = a.join(profiles.join_side(), [*PROFILE_KEY, "day"]).filter(
        within(F.col(TS), "interval_start", "interval_end"))
    return j.select(TS, SHARE, METER, "register_id", *FLAGS, *PROFILE_KEY)


def register_half_hour_estimates(agreements: DataFrame, estimates: DataFrame,
                                 profiles: LoadProfiles) -> DataFrame:
    """Register half hours paired with every annual estimate valid then."""
    d = coverage(agreements, estimates, profiles.days)
    j = d.join(profiles.join_side(), [*PROFILE_KEY, "day"]).filter(_in_force(False))
    return j.select(TS, SHARE, METER, "register_id", *FLAGS, *PROFILE_KEY, ANNUAL)


def meter_half_hour_estimates(agreements: DataFrame, estimates: DataFrame,
                              profiles: LoadProfiles) -> DataFrame:
    """One estimate per meter, half hour and flag combination (product of means)."""
    d = coverage(agreements, estimates, profiles.days)
    j = d.join(profiles.join_side(), [*PROFILE_KEY, "day"]).filter(_in_force(False))
    g = j.groupBy(METER, "day", TS, *FLAGS).agg(F.avg(SHARE).alias(SHARE), F.avg(ANNUAL).alias(ANNUAL))
    return g.select(TS, METER, *FLAGS, SHARE, ANNUAL,
                    half_hour_estimate(ANNUAL, SHARE).alias(ESTIMATE))


def matched_readings(agreements: DataFrame, estimates: DataFrame, profiles: LoadProfiles,
                     readings: DataFrame, open_ended: bool = False) -> DataFrame:
    """Every reading with each register, estimate and positive share in force at its half hour.

    The rows are partitioned by meter and ``day``; group-bys that contain both add no shuffle.
    """
    d = coverage(agreements, estimates, profiles.days, open_ended)
    by_day = [*PROFILE_KEY, "day"]
    if not profiles.broadcastable:
        d = d.join(profiles.daily_side(), by_day)
    r = readings.filter(F.col(METER).isNotNull() & F.col(TS).isNotNull())
    if "day" not in r.columns:
        r = r.withColumn("day", bucket_of(TS))
    j = r.select(METER, "day", TS, READING).join(d.hint("shuffle_hash"), [METER, "day"]).filter(_in_force(open_ended))
    if profiles.broadcastable:
        j = j.join(profiles.daily_side(), by_day)
    # As a difference, as an equality of both sides would become a join key and move all readings again.
    same_offset = half_hour_offset(TS) - F.col("offset") == 0
    return (j.filter(same_offset).withColumn(SHARE, F.get("shares", half_hour_slot(TS))).drop("shares", "offset")
            .filter(F.col(SHARE).isNotNull()))


def demand_price_elasticity(agreements: DataFrame, estimates: DataFrame, profiles: LoadProfiles,
                            readings: DataFrame, *, open_ended: bool = False,
                            register_sum: bool = False, origins: Sequence[str] = (), keep_day: bool = False) -> DataFrame:
    """The master table from stitched ``readings``.

    ``open_ended`` treats a NULL agreement end or estimate end as valid for
    ever.  ``register_sum`` makes the half-hour estimate the sum over register
    matches of annual estimate times share instead of the product of means.
    ``origins`` names agreement columns whose different combinations behind
    each row are added as an array of that name; a meter has only a few.
    ``keep_day`` adds the UTC ``day``: rows are partitioned by meter and day,
    so group-bys that contain both add no shuffle.
    """
    j = matched_readings(agreements, estimates, profiles, readings, open_ended)
    aggs = [F.avg(SHARE).alias(SHARE), F.avg(ANNUAL).alias(ANNUAL)]
    if register_sum:
        aggs.append(F.sum(half_hour_estimate(ANNUAL, SHARE)).alias(ESTIMATE))
    if origins:
        aggs.append(F.collect_set(F.struct(*origins)).alias("origins"))
    g = j.groupBy(METER, "day", TS, *FLAGS, READING).agg(*aggs)
    if not register_sum:
        g = g.withColumn(ESTIMATE, half_hour_estimate(ANNUAL, SHARE))
    return (g.filter(F.col(ESTIMATE) > 0)
             .withColumn(DEVIATION, relative_deviation(READING, ESTIMATE))
             .select(*MASTER_COLUMNS, *(["origins"] if origins else []), *(["day"] if keep_day else [])))
