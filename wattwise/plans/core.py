"""The analysis as runnable jobs: the master table, its roll-ups and the period test.

Every function takes a session and the folder of the seven input tables and
returns a DataFrame.  Jobs whose result is a stored table write it (replacing
earlier contents) and return the committed table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wattwise.functions.sql import register_sql_functions
from wattwise.operators import master as m
from wattwise.operators import rollups as r
from wattwise.operators.intervals import agreements_in_period as _agreements_in_period
from wattwise.plans.context import Inputs
from wattwise.sources.store import read_table, replace_table, stored

log = logging.getLogger(__name__)


def _stored(inputs: Inputs, name: str, df: DataFrame) -> DataFrame:
    path = inputs.table_path(name)
    replace_table(df, path)
    return read_table(inputs.spark, path)


def stitch_shards(spark: SparkSession, root: str) -> DataFrame:
    """The four quarterly extracts as one de-duplicated reading series."""
    return Inputs(spark, root).readings()


def agreements_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Agreement register periods touching 2023 (inclusive bounds)."""
    return _agreements_in_period(Inputs(spark, root).agreements)


def register_half_hours(spark: SparkSession, root: str) -> DataFrame:
    """In-period agreement registers expanded to their positive-share half hours."""
    inputs = Inputs(spark, root)
    return m.register_half_hours(inputs.agreements, inputs.profiles)


def register_half_hour_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Register half hours paired with every valid annual estimate."""
    inputs = Inputs(spark, root)
    return m.register_half_hour_estimates(inputs.agreements, inputs.estimates, inputs.profiles)


def meter_half_hour_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Meter-level half-hour estimates, before readings are attached."""
    inputs = Inputs(spark, root)
    return m.meter_half_hour_estimates(inputs.agreements, inputs.estimates, inputs.profiles)


def demand_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the master table; return it read back."""
    inputs = Inputs(spark, root)
    path = inputs.table_path("demand_price_elasticity")
    replace_table(inputs.build_master(), path, built_from=inputs.fingerprint)
    return read_table(spark, path)


def actual_v_estimated_daily(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _stored(inputs, "actual_v_estimated_daily", r.actual_v_estimated(inputs.master(), r.DAILY))


def actual_v_estimated_weekly(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _stored(inputs, "actual_v_estimated_weekly", r.actual_v_estimated(inputs.master(), r.WEEKLY))


def elasticity_daily(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _stored(inputs, "elasticity_daily", r.elasticity(inputs.master(), r.DAILY))


def elasticity_weekly(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _stored(inputs, "elasticity_weekly", r.elasticity(inputs.master(), r.WEEKLY))


def corrected_elasticity_daily(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    df = r.corrected_elasticity(r.elasticity(inputs.master(), r.DAILY))
    return _stored(inputs, "corrected_elasticity_daily", df)


def corrected_elasticity_weekly(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    df = r.corrected_elasticity(r.elasticity(inputs.master(), r.WEEKLY))
    return _stored(inputs, "corrected_elasticity_weekly", df)


def correct_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """The corrected daily means by SQL: offers the function ``correct_elasticity`` to the session and applies it."""
    register_sql_functions(spark)
    return spark.sql("""
        SELECT a_date, correct_elasticity(avg_demand_price_elasticity, 0.05) AS corrected_avg_demand_price_elasticity
        FROM {daily}""", daily=elasticity_daily(spark, root))


def elasticity_by_agreement_daily(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _stored(inputs, "elasticity_by_agreement_daily",
                   r.elasticity_by_agreement(inputs.master(), r.DAILY))


def elasticity_by_agreement_weekly(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return _stored(inputs, "elasticity_by_agreement_weekly",
                   r.elasticity_by_agreement(inputs.master(), r.WEEKLY))


def period_violations(spark: SparkSession, root: str) -> DataFrame:
    """Master rows outside 2023; the data test passes when this is empty, and its outcome is logged."""
    found = stored(r.period_violations(Inputs(spark, root).master()))
    count = found.count()
    if count:
        log.error("period test failed: %d master rows lie outside the period", count)
    else:
        log.info("period test passed")
    return found
