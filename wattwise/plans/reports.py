"""Analyses and audits as runnable jobs over the seven input tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import analytics as an
from wattwise.operators import audits as au
from wattwise.operators import models as mo
from wattwise.operators import rollups as ro
from wattwise.operators import series as se
from wattwise.operators import statistics as st
from wattwise.operators.readings import days_covered
from wattwise.plans.context import Inputs
from wattwise.sources.store import read_table, replace_table, temporarily_stored

# ---------------------------------------------------------------- master based


def meter_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day: total actual and estimate, rows and half hours."""
    return an.meter_daily_totals(Inputs(spark, root).master_by_day())


def cumulative_meter_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each meter's daily actual consumption."""
    return an.cumulative_meter_consumption(an.meter_daily_totals(Inputs(spark, root).master_by_day()))


def meter_deviation_summary(spark: SparkSession, root: str) -> DataFrame:
    return an.meter_deviation_summary(Inputs(spark, root).master())


def top_deviating_meters(spark: SparkSession, root: str) -> DataFrame:
    return an.top_deviating_meters(Inputs(spark, root).master())


def monthly_actual_v_estimated(spark: SparkSession, root: str) -> DataFrame:
    return an.monthly_actual_v_estimated(Inputs(spark, root).master())


def half_hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return an.half_hour_of_day_profile(Inputs(spark, root).master())


def day_of_week_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return an.day_of_week_elasticity(Inputs(spark, root).master())


def daily_peak_half_hour(spark: SparkSession, root: str) -> DataFrame:
    return an.daily_peak_half_hour(Inputs(spark, root).master())


def elasticity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return an.elasticity_histogram(Inputs(spark, root).master())


def elasticity_weekly_by_year(spark: SparkSession, root: str) -> DataFrame:
    return an.elasticity_weekly_by_year(Inputs(spark, root).master())


def elasticity_by_flag_daily(spark: SparkSession, root: str) -> DataFrame:
    return an.elasticity_by_flag_daily(Inputs(spark, root).master())


def daily_distinct_meters_approx(spark: SparkSession, root: str) -> DataFrame:
    return an.daily_distinct_meters_approx(Inputs(spark, root).master())


def daily_elasticity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return an.daily_elasticity_quantiles_approx(Inputs(spark, root).master())


def daily_elasticity_change(spark: SparkSession, root: str) -> DataFrame:
    return an.daily_elasticity_change(ro.elasticity(Inputs(spark, root).master(), ro.DAILY))


def rolling_7day_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return an.rolling_7day_elasticity(Inputs(spark, root).master_by_day())


def implied_annual_consumption(spark: SparkSession, root: str) -> DataFrame:
    return an.implied_annual_consumption(Inputs(spark, root).master())


def master_fanout(spark: SparkSession, root: str) -> DataFrame:
    return an.master_fanout(Inputs(spark, root).master_by_day())


def master_clipped_to_period(spark: SparkSession, root: str) -> DataFrame:
    return an.clip_to_period(Inputs(spark, root).master())


def master_open_ended_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Master where a NULL agreement or estimate end means still valid."""
    return Inputs(spark, root).master(open_ended=True)


def master_register_sum_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Master where the half-hour estimate sums estimate times share over registers."""
    return Inputs(spark, root).master(register_sum=True)


def robust_daily_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return st.robust_daily_elasticity(Inputs(spark, root).master())


def elasticity_flag_effects(spark: SparkSession, root: str) -> DataFrame:
    return st.elasticity_flag_effects(Inputs(spark, root).master())


# ---------------------------------------------------------------- readings


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    return au.conflicting_readings(Inputs(spark, root).readings())


def consumption_outliers(spark: SparkSession, root: str) -> DataFrame:
    return st.consumption_outliers(Inputs(spark, root).readings())


def gap_filled_readings(spark: SparkSession, root: str) -> DataFrame:
    return se.gap_filled_readings(Inputs(spark, root).readings())


def missing_reading_runs(spark: SparkSession, root: str) -> DataFrame:
    return se.missing_reading_runs(Inputs(spark, root).readings())


def zero_consumption_runs(spark: SparkSession, root: str) -> DataFrame:
    return se.zero_consumption_runs(Inputs(spark, root).readings())


def reading_completeness_monthly(spark: SparkSession, root: str) -> DataFrame:
    return se.reading_completeness_monthly(Inputs(spark, root).readings())


def off_grid_readings(spark: SparkSession, root: str) -> DataFrame:
    return au.off_grid_readings(Inputs(spark, root).shards)


def shard_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return au.shard_delivery_report(Inputs(spark, root).shards)


def unmatched_readings(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return au.unmatched_readings(inputs.readings(), inputs.agreements, inputs.estimates, inputs.profiles,
                                 days_covered(inputs.shards))


def reading_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and quarantined stitched readings; return the quarantine table.

    One job writes both tables as the two partitions ``status=clean`` and
    ``status=quarantine`` of one folder, so the stitch runs once and the two
    tables are an exact split of the same rows.  Each partition folder is a
    Parquet table of its own.
    """
    inputs = Inputs(spark, root)
    path = inputs.table_path("reading_quarantine")
    tagged = au.quarantine_reason(inputs.readings())
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("status")
    replace_table(tagged.select("*", status), path, ["status"])
    stored = read_table(spark, path)
    return stored.filter(F.col("status") == "quarantine").drop("status")


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """The clean half of the last ``reading_quarantine`` run."""
    stored = read_table(spark, Inputs(spark, root).table_path("reading_quarantine"))
    return stored.filter(F.col("status") == "clean").drop("status", "reason")


# ---------------------------------------------------------------- intervals


def agreement_interval_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return au.agreement_interval_overlaps(Inputs(spark, root).agreements)


def agreement_gaps(spark: SparkSession, root: str) -> DataFrame:
    return au.agreement_gaps(Inputs(spark, root).agreements)


def estimate_interval_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return au.estimate_interval_overlaps(Inputs(spark, root).estimates)


def open_ended_intervals(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return au.open_ended_intervals(inputs.agreements, inputs.estimates)


def agreement_flag_changes(spark: SparkSession, root: str) -> DataFrame:
    return au.agreement_flag_changes(Inputs(spark, root).agreements)


def estimate_revisions(spark: SparkSession, root: str) -> DataFrame:
    return au.estimate_revisions(Inputs(spark, root).estimates)


def coefficient_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return au.coefficient_year_totals(Inputs(spark, root).coefficients)


def coefficient_missing_half_hours(spark: SparkSession, root: str) -> DataFrame:
    return au.coefficient_missing_half_hours(Inputs(spark, root).coefficients)


# ---------------------------------------------------------------- models


def meter_load_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Meters grouped by the shape of their mean daily load."""
    return mo.meter_load_clusters(Inputs(spark, root).readings())


def reading_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Store the robust score of each stitched reading against its meter's normal level at that time of day."""
    inputs = Inputs(spark, root)
    path = inputs.table_path("reading_anomaly_scores")
    with temporarily_stored(inputs.readings()) as readings:
        replace_table(mo.reading_anomaly_scores(readings), path)
    return read_table(spark, path)


def consumption_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Store a learned consumption forecast for held-out master half hours."""
    inputs = Inputs(spark, root)
    path = inputs.table_path("consumption_forecast")
    with temporarily_stored(mo.forecast_rows(inputs.master())) as rows, temporarily_stored(mo.meter_ratios(rows)) as ratios:
        replace_table(mo.consumption_forecast(mo.forecast_features(rows, ratios)), path)
    return read_table(spark, path)


def profile_class_deviation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean deviation per supply group and profile class."""
    inputs = Inputs(spark, root)
    return mo.profile_class_deviation_monthly(inputs.agreements, inputs.estimates, inputs.profiles,
                                              inputs.readings())


def export_net_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and half hour, what its import registers took from the grid minus what went back."""
    return se.net_consumption(spark.read.parquet(f"{root}/smart_meter_register_consumption.parquet"))
