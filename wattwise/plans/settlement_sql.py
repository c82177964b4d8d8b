"""Reference SQL (DuckDB dialect) stating what the jobs in ``settlement`` return."""

from wattwise.plans.core_sql import (
    DEMAND_PRICE_ELASTICITY_SQL, REGISTER_HALF_HOUR_ESTIMATES_SQL, REGISTER_HALF_HOURS_SQL, STITCHED_READINGS_SQL,
)

_IN_2023 = "settlement_timestamp_utc >= TIMESTAMP '2023-01-01' AND settlement_timestamp_utc < TIMESTAMP '2024-01-01'"
_PROFILE = "gsp_group_id, profile_class_id, standard_settlement_configuration_id, time_pattern_regime_id"
_METER_READINGS = f"""
SELECT meter_point_id, settlement_timestamp_utc, AVG(smart_meter_consumption) AS reading
FROM ({STITCHED_READINGS_SQL}) s WHERE isfinite(smart_meter_consumption) GROUP BY 1, 2
"""

HALF_HOUR_SETTLEMENT_VOLUMES_SQL = f"""
WITH m AS (SELECT gsp_group_id, settlement_timestamp_utc, meter_point_id,
                  AVG(percentage_of_annual_consumption) * AVG(estimated_annual_consumption) AS estimate
           FROM ({REGISTER_HALF_HOUR_ESTIMATES_SQL}) x WHERE {_IN_2023} GROUP BY 1, 2, 3),
     r AS ({_METER_READINGS}),
     v AS (SELECT m.*, r.reading FROM m LEFT JOIN r USING (meter_point_id, settlement_timestamp_utc)
           WHERE r.reading IS NOT NULL OR isfinite(m.estimate))
SELECT gsp_group_id, settlement_timestamp_utc, COALESCE(SUM(reading), 0) AS actual_volume,
       COALESCE(SUM(estimate) FILTER (reading IS NULL), 0) AS estimated_volume,
       SUM(COALESCE(reading, estimate)) AS total_volume, COUNT(reading) AS n_actual,
       COUNT(*) FILTER (reading IS NULL) AS n_estimated
FROM v GROUP BY 1, 2
"""

REBUILT_LOAD_PROFILES_SQL = f"""
WITH h AS (SELECT * FROM ({REGISTER_HALF_HOURS_SQL}) x WHERE {_IN_2023}),
     m AS (SELECT DISTINCT settlement_timestamp_utc, {_PROFILE}, meter_point_id FROM h),
     k AS (SELECT settlement_timestamp_utc, {_PROFILE}, COUNT(*) AS n_meters, AVG(reading) AS mean_consumption
           FROM m JOIN ({_METER_READINGS}) r USING (meter_point_id, settlement_timestamp_utc) GROUP BY ALL),
     p AS (SELECT settlement_timestamp_utc, {_PROFILE},
                  AVG(DISTINCT percentage_of_annual_consumption) FILTER (isfinite(percentage_of_annual_consumption)) AS share
           FROM period_profile_coefficients WHERE percentage_of_annual_consumption > 0 GROUP BY ALL)
SELECT settlement_timestamp_utc, {_PROFILE}, n_meters, mean_consumption,
       CASE WHEN SUM(mean_consumption) OVER w > 0 THEN mean_consumption / SUM(mean_consumption) OVER w END AS actual_share,
       share AS published_share
FROM k JOIN p USING (settlement_timestamp_utc, {_PROFILE})
WINDOW w AS (PARTITION BY {_PROFILE})
"""

ESTIMATE_ACCURACY_BY_MONTH_SQL = f"""
WITH h AS (SELECT meter_point_id, time_pattern_regime_id, settlement_timestamp_utc,
                  AVG(percentage_of_annual_consumption) AS share
           FROM ({REGISTER_HALF_HOURS_SQL}) x GROUP BY 1, 2, 3),
     t AS (SELECT e.*, CAST(date_trunc('month', h.settlement_timestamp_utc) AS DATE) AS month_start, r.reading,
                  e.estimated_annual_consumption * h.share AS estimate
           FROM (SELECT DISTINCT meter_point_id, time_pattern_regime_id, effective_from, effective_to,
                        estimated_annual_consumption FROM estimated_annual_consumption_interval) e
           JOIN h ON h.meter_point_id = e.meter_point_id AND h.time_pattern_regime_id = e.time_pattern_regime_id
            AND h.settlement_timestamp_utc >= e.effective_from AND h.settlement_timestamp_utc < e.effective_to
           JOIN ({_METER_READINGS}) r ON r.meter_point_id = h.meter_point_id
            AND r.settlement_timestamp_utc = h.settlement_timestamp_utc)
SELECT meter_point_id, time_pattern_regime_id, effective_from, effective_to, estimated_annual_consumption, month_start,
       COUNT(*) AS n_half_hours, SUM(reading) AS total_actual, SUM(estimate) AS total_estimate,
       CASE WHEN SUM(estimate) <> 0 THEN (SUM(reading) - SUM(estimate)) / SUM(estimate) END AS relative_gap
FROM t GROUP BY 1, 2, 3, 4, 5, 6
"""

TARIFF_PRICE_ELASTICITY_SQL = f"""
WITH rates AS (SELECT gsp_group_id, settlement_timestamp_utc, AVG(DISTINCT unit_rate) AS rate
               FROM half_hourly_unit_rate WHERE isfinite(unit_rate) AND unit_rate > 0 GROUP BY 1, 2),
     g AS (SELECT DISTINCT settlement_timestamp_utc, meter_point_id, is_export, is_charged_half_hourly, is_variable,
                  gsp_group_id FROM ({REGISTER_HALF_HOUR_ESTIMATES_SQL}) x)
SELECT g.gsp_group_id, m.is_variable,
       CASE WHEN MIN(rate) < MAX(rate)
            THEN REGR_SLOPE(LN(smart_meter_consumption / estimated_half_hour_consumption), LN(rate)) END AS price_elasticity,
       AVG(rate) AS mean_unit_rate, COUNT(*) AS n_rows
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) m
JOIN g ON g.settlement_timestamp_utc = m.settlement_timestamp_utc AND g.meter_point_id = m.meter_point_id
 AND g.is_export IS NOT DISTINCT FROM m.is_export AND g.is_variable IS NOT DISTINCT FROM m.is_variable
 AND g.is_charged_half_hourly IS NOT DISTINCT FROM m.is_charged_half_hourly
JOIN rates ON rates.gsp_group_id = g.gsp_group_id AND rates.settlement_timestamp_utc = g.settlement_timestamp_utc
WHERE isfinite(smart_meter_consumption) AND smart_meter_consumption > 0 AND isfinite(estimated_half_hour_consumption)
GROUP BY 1, 2
"""

SQL_BY_QUERY = {
}
