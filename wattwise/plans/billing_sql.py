"""Reference SQL (DuckDB dialect) for the charges and settlement adjustments."""

from wattwise.plans.core_sql import AGREEMENTS_IN_PERIOD_SQL, REGISTER_HALF_HOUR_ESTIMATES_SQL, STITCHED_READINGS_SQL

_YEAR = "settlement_timestamp_utc >= TIMESTAMP '2023-01-01' AND settlement_timestamp_utc < TIMESTAMP '2024-01-01'"

_RATES = """
    SELECT gsp_group_id, settlement_timestamp_utc, avg(DISTINCT unit_rate) AS unit_rate
    FROM half_hourly_unit_rate WHERE isfinite(unit_rate) GROUP BY ALL"""

_ESTIMATES = f"""
    SELECT meter_point_id, settlement_timestamp_utc, gsp_group_id,
           avg(percentage_of_annual_consumption) * avg(estimated_annual_consumption) AS estimate
    FROM ({REGISTER_HALF_HOUR_ESTIMATES_SQL}) WHERE {_YEAR} GROUP BY ALL"""

HALF_HOURLY_CHARGES_SQL = f"""
WITH charged AS (
    SELECT DISTINCT meter_point_id, gsp_group_id, t AS settlement_timestamp_utc
    FROM ({AGREEMENTS_IN_PERIOD_SQL}) a
    JOIN (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31 23:30', INTERVAL 30 MINUTE)) AS t)
      ON t >= interval_start AND t < interval_end
    WHERE is_charged_half_hourly AND NOT is_export AND meter_point_id IS NOT NULL AND gsp_group_id IS NOT NULL),
actual AS (
    SELECT meter_point_id, settlement_timestamp_utc, avg(DISTINCT smart_meter_consumption) AS reading
    FROM ({STITCHED_READINGS_SQL}) WHERE isfinite(smart_meter_consumption) GROUP BY ALL),
billed AS (
    SELECT c.*, reading, coalesce(reading, CASE WHEN isfinite(estimate) THEN estimate END) AS volume, unit_rate
    FROM charged c
    LEFT JOIN actual USING (meter_point_id, settlement_timestamp_utc)
    LEFT JOIN ({_ESTIMATES}) USING (meter_point_id, settlement_timestamp_utc, gsp_group_id)
    LEFT JOIN ({_RATES}) USING (gsp_group_id, settlement_timestamp_utc))
SELECT meter_point_id, gsp_group_id, CAST(date_trunc('month', settlement_timestamp_utc) AS DATE) AS month_start,
       coalesce(sum(volume) FILTER (unit_rate IS NOT NULL), 0) AS consumption, coalesce(sum(volume * unit_rate), 0) AS charge,
       count(*) FILTER (unit_rate IS NOT NULL AND reading IS NOT NULL) AS n_actual,
       count(*) FILTER (unit_rate IS NOT NULL AND reading IS NULL AND volume IS NOT NULL) AS n_estimated,
       count(*) FILTER (unit_rate IS NULL OR volume IS NULL) AS n_unbilled
FROM billed GROUP BY ALL
"""

# An extract's rows reach the first run of the times it is due for and of later ones.
SETTLEMENT_ADJUSTMENTS_SQL = f"""
WITH delivered AS (
    SELECT 1 AS extract, * FROM smart_meter_consumption_filtered_q1
    UNION ALL SELECT 2, * FROM smart_meter_consumption_filtered_q2 WHERE settlement_timestamp_utc > TIMESTAMP '2023-03-31 22:30'
    UNION ALL SELECT 3, * FROM smart_meter_consumption_filtered_q3
    UNION ALL SELECT 4, * FROM smart_meter_consumption_filtered_q4),
known AS (
    SELECT *, CASE WHEN settlement_timestamp_utc < TIMESTAMP '2023-03-31 23:00' THEN 1
                   WHEN settlement_timestamp_utc < TIMESTAMP '2023-06-30 23:00' THEN 2
                   WHEN settlement_timestamp_utc < TIMESTAMP '2023-09-30 23:00' THEN 3 ELSE 4 END AS due
    FROM delivered WHERE isfinite(smart_meter_consumption)),
runs AS (
    SELECT meter_point_id, settlement_timestamp_utc, avg(DISTINCT smart_meter_consumption) AS final_reading,
           avg(DISTINCT smart_meter_consumption) FILTER (extract <= due) AS first_reading,
           count(DISTINCT smart_meter_consumption) > count(DISTINCT smart_meter_consumption) FILTER (extract <= due) AS later
    FROM known GROUP BY ALL),
volumes AS (
    SELECT gsp_group_id, settlement_timestamp_utc, coalesce(later, false) AS later,
           coalesce(first_reading, CASE WHEN isfinite(estimate) THEN estimate END) AS first_volume,
           coalesce(final_reading, CASE WHEN isfinite(estimate) THEN estimate END) AS final_volume
    FROM ({_ESTIMATES}) LEFT JOIN runs USING (meter_point_id, settlement_timestamp_utc))
SELECT gsp_group_id, CAST(date_trunc('month', settlement_timestamp_utc) AS DATE) AS month_start,
       sum(coalesce(first_volume, 0)) AS first_volume, sum(final_volume) AS final_volume,
       sum(final_volume - coalesce(first_volume, 0)) AS adjustment,
       coalesce(sum((final_volume - coalesce(first_volume, 0)) * unit_rate), 0) AS adjustment_cost, count(*) FILTER (later) AS n_changed
FROM volumes LEFT JOIN ({_RATES}) USING (gsp_group_id, settlement_timestamp_utc)
WHERE final_volume IS NOT NULL GROUP BY ALL
"""

SQL_BY_QUERY = {
}
