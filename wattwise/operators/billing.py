"""What half-hourly energy costs: monthly charges of supplies, and the worth of late readings to settlement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.functions.measures import half_hour_estimate
from wattwise.functions.time import PERIOD_END, PERIOD_START, month_start, ts_literal
from wattwise.operators.intervals import DayRange, agreements_in_period, explode_days, within
from wattwise.operators.master import ANNUAL, ESTIMATE, METER, READING, SHARE, TS, LoadProfiles, register_half_hour_estimates
from wattwise.operators.settlement import GROUP, RATE

PERIOD_DAYS = DayRange("2023-01-01", "2023-12-31")
# Each extract is due for the times before its bound; the last takes the rest.
DELIVERIES = ["2023-03-31 23:00:00", "2023-06-30 23:00:00", "2023-09-30 23:00:00"]


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _in_period() -> Column:
    return (F.col(TS) >= ts_literal(PERIOD_START)) & (F.col(TS) < ts_literal(PERIOD_END))


def half_hour_rates(unit_rates: DataFrame) -> DataFrame:
    """The rate of each supply group and half hour: the mean of its different finite values, negative ones included."""
    return (unit_rates.filter(_finite(RATE)).select(GROUP, TS, RATE).distinct()
            .groupBy(GROUP, TS).agg(F.avg(RATE).alias(RATE)))


def group_estimates(agreements: DataFrame, estimates: DataFrame, profiles: LoadProfiles) -> DataFrame:
    """One finite estimate per meter, supply group and half hour of the period (product of means)."""
    registers = register_half_hour_estimates(agreements, estimates, profiles).filter(_in_period())
    means = registers.groupBy(METER, TS, GROUP).agg(F.avg(SHARE).alias(SHARE), F.avg(ANNUAL).alias(ANNUAL))
    return means.select(METER, TS, GROUP, half_hour_estimate(ANNUAL, SHARE).alias(ESTIMATE)).filter(_finite(ESTIMATE))


def half_hourly_charges(agreements: DataFrame, estimates: DataFrame, profiles: LoadProfiles, readings: DataFrame,
                        unit_rates: DataFrame) -> DataFrame:
    """Monthly charge per meter and supply group for supplies charged by the half hour.

    Every half hour of such a supply is billed at the rate in force, by its reading or else by its estimate.  Half
    hours without a rate or a volume are counted, not billed.  Only charged supplies are written out by half hour.
    """
    charged = (agreements_in_period(agreements).filter("is_charged_half_hourly AND NOT is_export")
               .filter(F.col(METER).isNotNull() & F.col(GROUP).isNotNull()))
    spans = explode_days(charged, "interval_start", "interval_end", PERIOD_DAYS, unit="day")
    halves = F.explode(F.sequence(F.col("day").cast("timestamp_ntz"), F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL '23:30' HOUR TO MINUTE"),
                                  F.expr("INTERVAL 30 MINUTE")))
    due = (spans.select(METER, GROUP, "interval_start", "interval_end", halves.alias(TS))
           .filter(within(F.col(TS), "interval_start", "interval_end")).select(METER, GROUP, TS).distinct())
    actual = readings.filter(_in_period() & _finite(READING)).groupBy(METER, TS).agg(F.avg(READING).alias(READING))
    # Estimates count for the charged meters alone, so no other agreement is written out for them.
    meters = charged.select(METER).distinct()
    expected = group_estimates(agreements.join(meters, METER, "left_semi"), estimates, profiles)
    billed = due.join(actual, [METER, TS], "left").join(expected, [METER, TS, GROUP], "left").join(half_hour_rates(unit_rates), [GROUP, TS], "left")
    volume = F.coalesce(READING, ESTIMATE)
    priced = F.col(RATE).isNotNull() & volume.isNotNull()
    return billed.groupBy(METER, GROUP, month_start(TS).alias("month_start")).agg(
        F.coalesce(F.sum(F.when(priced, volume)), F.lit(0.0)).alias("consumption"),
        F.coalesce(F.sum(F.when(priced, volume * F.col(RATE))), F.lit(0.0)).alias("charge"),
        F.count_if(priced & F.col(READING).isNotNull()).alias("n_actual"), F.count_if(priced & F.col(READING).isNull()).alias("n_estimated"),
        F.count_if(~priced).alias("n_unbilled"))


def readings_by_run(shards: Mapping[str, DataFrame]) -> DataFrame:
    """Each half hour's reading in the first and in the final settlement run: ``first_reading`` and ``final_reading``.

    ``shards`` are the trimmed extracts in the order of delivery.  The first run of a half hour knows the extracts up
    to the one due for it.  A reading is the mean of the different finite values known; a value that several extracts
    hold counts from the earliest on.
    """
    rows = None
    for number, shard in enumerate(shards.values()):
        part = shard.select(METER, TS, READING).withColumn("extract", F.lit(number))
        rows = part if rows is None else rows.unionByName(part)
    values = rows.filter(_in_period() & _finite(READING)).groupBy(METER, TS, READING).agg(F.min("extract").alias("extract"))
    due = F.lit(len(DELIVERIES))
    for number, bound in reversed(list(enumerate(DELIVERIES))):
        due = F.when(F.col(TS) < ts_literal(bound), number).otherwise(due)
    return values.groupBy(METER, TS).agg(F.avg(F.when(F.col("extract") <= due, F.col(READING))).alias("first_reading"),
                                         F.avg(READING).alias("final_reading"), F.max(F.col("extract") > due).alias("later"))


def settlement_adjustments(agreements: DataFrame, estimates: DataFrame, profiles: LoadProfiles, shards: Mapping[str, DataFrame],
                           unit_rates: DataFrame) -> DataFrame:
    """How late and revised readings changed the energy settled per supply group and month, and what that is worth.

    Both runs are settled in one pass: a meter's volume is its reading known to the run, or else its estimate.
    """
    registers = register_half_hour_estimates(agreements, estimates, profiles).filter(_in_period()).select(METER, TS, GROUP, SHARE, ANNUAL)
    meters = (registers.join(readings_by_run(shards), [METER, TS], "left").groupBy(METER, TS, GROUP)
              .agg(F.avg(SHARE).alias(SHARE), F.avg(ANNUAL).alias(ANNUAL),
                   *[F.max(c).alias(c) for c in ("first_reading", "final_reading", "later")])
              .withColumn(ESTIMATE, half_hour_estimate(ANNUAL, SHARE)))
    usable = F.when(_finite(ESTIMATE), F.col(ESTIMATE))
    volumes = meters.select(GROUP, TS, F.coalesce("first_reading", usable).alias("first"), F.coalesce("final_reading", usable).alias("final"), "later")
    volumes = volumes.filter(F.col("final").isNotNull())
    first = F.coalesce("first", F.lit(0.0))
    # The rate is the same for all meters of a group, so it meets their sums.  Unchanged meters add an exact 0.
    halves = volumes.groupBy(GROUP, TS).agg(
        F.sum(first).alias("first"), F.sum("final").alias("final"), F.count_if("later").alias("n_changed"),
        F.sum(F.when(F.col("later"), F.col("final") - first).otherwise(0.0)).alias("adjustment"))
    rated = halves.join(half_hour_rates(unit_rates), [GROUP, TS], "left")
    return rated.groupBy(GROUP, month_start(TS).alias("month_start")).agg(
        F.sum("first").alias("first_volume"), F.sum("final").alias("final_volume"), F.sum("adjustment").alias("adjustment"),
        F.coalesce(F.sum(F.col("adjustment") * F.col(RATE)), F.lit(0.0)).alias("adjustment_cost"), F.sum("n_changed").alias("n_changed"))
