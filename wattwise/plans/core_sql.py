"""Reference SQL (DuckDB dialect) stating what the jobs in ``core`` return.

The SQL is written in the direct order, expanding agreement registers into all
their half hours before readings are attached, so that it checks the
readings-first Spark plan independently.  Tables are addressed by their input
names.  ``{master}`` in roll-up SQL stands for the master table query.
"""

STITCHED_READINGS_SQL = """
SELECT meter_point_id, settlement_timestamp_utc, smart_meter_consumption FROM smart_meter_consumption_filtered_q1
UNION
SELECT meter_point_id, settlement_timestamp_utc, smart_meter_consumption FROM smart_meter_consumption_filtered_q2
WHERE settlement_timestamp_utc > TIMESTAMP '2023-03-31 22:30:00'
UNION
SELECT meter_point_id, settlement_timestamp_utc, smart_meter_consumption FROM smart_meter_consumption_filtered_q3
UNION
SELECT meter_point_id, settlement_timestamp_utc, smart_meter_consumption FROM smart_meter_consumption_filtered_q4
"""

_FAR = "TIMESTAMP '9999-12-31 23:59:59.999999'"


def _agreements_in_period(open_ended: bool = False) -> str:
    end = f"COALESCE(interval_end, {_FAR})" if open_ended else "interval_end"
    return f"""
SELECT * FROM meter_register_agreement_interval
WHERE interval_start <= TIMESTAMP '2023-12-31 23:30:00'
  AND {end} >= TIMESTAMP '2023-01-01 00:00:00'
"""


def _register_half_hours(open_ended: bool = False) -> str:
    end = f"COALESCE(a.interval_end, {_FAR})" if open_ended else "a.interval_end"
    return f"""
SELECT c.settlement_timestamp_utc, c.percentage_of_annual_consumption,
       a.meter_point_id, a.register_id, a.is_export, a.is_charged_half_hourly, a.is_variable,
       a.gsp_group_id, a.profile_class_id, a.standard_settlement_configuration_id,
       a.time_pattern_regime_id
FROM ({_agreements_in_period(open_ended)}) a
JOIN period_profile_coefficients c
  ON c.gsp_group_id = a.gsp_group_id AND c.profile_class_id = a.profile_class_id
 AND c.standard_settlement_configuration_id = a.standard_settlement_configuration_id
 AND c.time_pattern_regime_id = a.time_pattern_regime_id
 AND c.settlement_timestamp_utc >= a.interval_start AND c.settlement_timestamp_utc < {end}
WHERE c.percentage_of_annual_consumption > 0
"""


def _register_half_hour_estimates(open_ended: bool = False) -> str:
    end = f"COALESCE(e.effective_to, {_FAR})" if open_ended else "e.effective_to"
    return f"""
SELECT h.*, e.estimated_annual_consumption
FROM ({_register_half_hours(open_ended)}) h
JOIN estimated_annual_consumption_interval e
  ON e.meter_point_id = h.meter_point_id AND e.time_pattern_regime_id = h.time_pattern_regime_id
 AND h.settlement_timestamp_utc >= e.effective_from AND h.settlement_timestamp_utc < {end}
"""


def _meter_half_hour_estimates(open_ended: bool = False, register_sum: bool = False) -> str:
    estimate = ("SUM(estimated_annual_consumption * percentage_of_annual_consumption)" if register_sum
                else "AVG(estimated_annual_consumption) * AVG(percentage_of_annual_consumption)")
    return f"""
SELECT settlement_timestamp_utc, meter_point_id, is_export, is_charged_half_hourly, is_variable,
       AVG(percentage_of_annual_consumption) AS percentage_of_annual_consumption,
       AVG(estimated_annual_consumption) AS estimated_annual_consumption,
       {estimate} AS estimated_half_hour_consumption
FROM ({_register_half_hour_estimates(open_ended)}) x
GROUP BY settlement_timestamp_utc, meter_point_id, is_export, is_charged_half_hourly, is_variable
"""


def master_sql(open_ended: bool = False, register_sum: bool = False) -> str:
    """The master table; options as in ``demand_price_elasticity``."""
    return f"""
SELECT m.settlement_timestamp_utc, m.meter_point_id, m.percentage_of_annual_consumption,
       m.estimated_annual_consumption, m.is_export, m.is_charged_half_hourly, m.is_variable,
       r.smart_meter_consumption, m.estimated_half_hour_consumption,
       (r.smart_meter_consumption - m.estimated_half_hour_consumption)
           / m.estimated_half_hour_consumption AS demand_price_elasticity
FROM ({_meter_half_hour_estimates(open_ended, register_sum)}) m
JOIN ({STITCHED_READINGS_SQL}) r
  ON r.meter_point_id = m.meter_point_id AND r.settlement_timestamp_utc = m.settlement_timestamp_utc
WHERE m.estimated_half_hour_consumption > 0
"""


AGREEMENTS_IN_PERIOD_SQL = _agreements_in_period()
REGISTER_HALF_HOURS_SQL = _register_half_hours()
REGISTER_HALF_HOUR_ESTIMATES_SQL = _register_half_hour_estimates()
METER_HALF_HOUR_ESTIMATES_SQL = _meter_half_hour_estimates()
DEMAND_PRICE_ELASTICITY_SQL = master_sql()

_WEEK_LABEL = "(TIMESTAMP '2023-01-01 00:00:00' + to_days(CAST(7 * week(settlement_timestamp_utc) AS INTEGER)))"

ACTUAL_V_ESTIMATED_DAILY_SQL = f"""
SELECT CAST(settlement_timestamp_utc AS DATE) AS a_date,
       AVG(smart_meter_consumption) AS smart_meter_consumption,
       AVG(estimated_half_hour_consumption) AS estimated_half_hour_consumption
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master
GROUP BY 1
"""

ACTUAL_V_ESTIMATED_WEEKLY_SQL = f"""
SELECT {_WEEK_LABEL} AS a_date,
       AVG(smart_meter_consumption) AS smart_meter_consumption,
       AVG(estimated_half_hour_consumption) AS estimated_half_hour_consumption
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master
GROUP BY 1
"""

ELASTICITY_DAILY_SQL = f"""
SELECT CAST(settlement_timestamp_utc AS DATE) AS a_date,
       AVG(demand_price_elasticity) AS avg_demand_price_elasticity
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master
GROUP BY 1
"""

ELASTICITY_WEEKLY_SQL = f"""
SELECT {_WEEK_LABEL} AS a_date,
       AVG(demand_price_elasticity) AS avg_demand_price_elasticity
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master
GROUP BY 1
"""

CORRECTED_ELASTICITY_DAILY_SQL = f"""
SELECT a_date, ABS(avg_demand_price_elasticity * 0.05) + avg_demand_price_elasticity
           AS corrected_avg_demand_price_elasticity
FROM ({ELASTICITY_DAILY_SQL}) d
"""

CORRECTED_ELASTICITY_WEEKLY_SQL = f"""
SELECT a_date, ABS(avg_demand_price_elasticity * 0.05) + avg_demand_price_elasticity
           AS corrected_avg_demand_price_elasticity
FROM ({ELASTICITY_WEEKLY_SQL}) w
"""


def _by_agreement(bucket: str) -> str:
    flags = {"is_export": "adpe_export", "is_charged_half_hourly": "adpe_half_hour", "is_variable": "adpe_variable"}
    means = ", ".join(f"AVG(demand_price_elasticity) FILTER ({flag}) AS {name}" for flag, name in flags.items())
    return f"""
SELECT {bucket} AS a_date, {means}
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master
GROUP BY 1 HAVING BOOL_OR(is_export) AND BOOL_OR(is_charged_half_hourly) AND BOOL_OR(is_variable)
"""


ELASTICITY_BY_AGREEMENT_DAILY_SQL = _by_agreement("CAST(settlement_timestamp_utc AS DATE)")
ELASTICITY_BY_AGREEMENT_WEEKLY_SQL = _by_agreement(_WEEK_LABEL)

PERIOD_VIOLATIONS_SQL = f"""
SELECT settlement_timestamp_utc FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master
WHERE settlement_timestamp_utc < TIMESTAMP '2023-01-01 00:00:00'
   OR settlement_timestamp_utc >= TIMESTAMP '2024-01-01 00:00:00'
"""

CORRECT_ELASTICITY_SQL = CORRECTED_ELASTICITY_DAILY_SQL

SQL_BY_QUERY = {
    "correct_elasticity": CORRECT_ELASTICITY_SQL,
    "stitch_shards": STITCHED_READINGS_SQL,
    "agreements_in_period": AGREEMENTS_IN_PERIOD_SQL,
    "register_half_hours": REGISTER_HALF_HOURS_SQL,
    "register_half_hour_estimates": REGISTER_HALF_HOUR_ESTIMATES_SQL,
    "meter_half_hour_estimates": METER_HALF_HOUR_ESTIMATES_SQL,
    "demand_price_elasticity": DEMAND_PRICE_ELASTICITY_SQL,
    "actual_v_estimated_daily": ACTUAL_V_ESTIMATED_DAILY_SQL,
    "actual_v_estimated_weekly": ACTUAL_V_ESTIMATED_WEEKLY_SQL,
    "elasticity_daily": ELASTICITY_DAILY_SQL,
    "elasticity_weekly": ELASTICITY_WEEKLY_SQL,
    "corrected_elasticity_daily": CORRECTED_ELASTICITY_DAILY_SQL,
    "corrected_elasticity_weekly": CORRECTED_ELASTICITY_WEEKLY_SQL,
    "elasticity_by_agreement_daily": ELASTICITY_BY_AGREEMENT_DAILY_SQL,
    "elasticity_by_agreement_weekly": ELASTICITY_BY_AGREEMENT_WEEKLY_SQL,
    "period_violations": PERIOD_VIOLATIONS_SQL,
}
