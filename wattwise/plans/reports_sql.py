"""Reference SQL (DuckDB dialect) stating what the jobs in ``reports`` return.

Approximate and iterative analyses have no entry: their results are checked
against exact computations in the tests instead.
"""

from wattwise.plans.core_sql import (
    AGREEMENTS_IN_PERIOD_SQL, DEMAND_PRICE_ELASTICITY_SQL, ELASTICITY_DAILY_SQL, STITCHED_READINGS_SQL,
    master_sql,
)

_MASTER = f"({DEMAND_PRICE_ELASTICITY_SQL}) master"
_READINGS = f"({STITCHED_READINGS_SQL}) readings"
_DAY = "CAST(settlement_timestamp_utc AS DATE)"
_MONTH = "CAST(date_trunc('month', settlement_timestamp_utc) AS DATE)"
_ON_GRID = "epoch_us(settlement_timestamp_utc) % 1800000000 = 0"
_FINITE_E = "demand_price_elasticity IS NOT NULL AND isfinite(demand_price_elasticity)"
_FAR = "TIMESTAMP '9999-12-31 23:59:59.999999'"

METER_DAILY_TOTALS_SQL = f"""
SELECT meter_point_id, {_DAY} AS a_date,
       SUM(smart_meter_consumption) AS total_actual,
       SUM(estimated_half_hour_consumption) AS total_estimate,
       COUNT(*) AS n_rows, COUNT(DISTINCT settlement_timestamp_utc) AS n_half_hours
FROM {_MASTER} GROUP BY 1, 2
"""

CUMULATIVE_METER_CONSUMPTION_SQL = f"""
SELECT meter_point_id, a_date, total_actual AS daily_actual,
       SUM(total_actual) OVER (PARTITION BY meter_point_id ORDER BY a_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_actual
FROM ({METER_DAILY_TOTALS_SQL}) d
"""

METER_DEVIATION_SUMMARY_SQL = f"""
SELECT meter_point_id, COUNT(*) AS n_rows,
       AVG(smart_meter_consumption) AS mean_actual, SUM(smart_meter_consumption) AS total_actual,
       AVG(estimated_half_hour_consumption) AS mean_estimate,
       SUM(estimated_half_hour_consumption) AS total_estimate,
       AVG(demand_price_elasticity) AS mean_elasticity
FROM {_MASTER} GROUP BY 1
"""

TOP_DEVIATING_METERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(mean_elasticity) DESC, meter_point_id) AS INTEGER) AS rank,
       meter_point_id, mean_elasticity
FROM (SELECT meter_point_id, AVG(demand_price_elasticity) AS mean_elasticity FROM {_MASTER} GROUP BY 1) t
WHERE mean_elasticity IS NOT NULL AND NOT isnan(mean_elasticity)
QUALIFY rank <= 20
"""

MONTHLY_ACTUAL_V_ESTIMATED_SQL = f"""
SELECT month_start, total_actual, total_estimate,
       CASE WHEN total_estimate <> 0 THEN (total_actual - total_estimate) / total_estimate END AS relative_gap,
       n_rows
FROM (SELECT {_MONTH} AS month_start, SUM(smart_meter_consumption) AS total_actual,
             SUM(CASE WHEN smart_meter_consumption IS NOT NULL THEN estimated_half_hour_consumption END)
                 AS total_estimate,
             COUNT(*) AS n_rows
      FROM {_MASTER} GROUP BY 1) t
"""

HALF_HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT CAST(2 * hour(settlement_timestamp_utc) + CASE WHEN minute(settlement_timestamp_utc) >= 30
                                                     THEN 1 ELSE 0 END AS INTEGER) AS slot,
       AVG(smart_meter_consumption) AS mean_actual, AVG(estimated_half_hour_consumption) AS mean_estimate,
       AVG(demand_price_elasticity) AS mean_elasticity, COUNT(*) AS n_rows
FROM {_MASTER} GROUP BY 1
"""

DAY_OF_WEEK_ELASTICITY_SQL = f"""
SELECT CAST(isodow(settlement_timestamp_utc) AS INTEGER) AS weekday,
       AVG(demand_price_elasticity) AS mean_elasticity, COUNT(*) AS n_rows
FROM {_MASTER} GROUP BY 1
"""

DAILY_PEAK_HALF_HOUR_SQL = f"""
SELECT {_DAY} AS a_date, settlement_timestamp_utc AS peak_time, total_actual
FROM (SELECT settlement_timestamp_utc, SUM(smart_meter_consumption) AS total_actual
      FROM {_MASTER} GROUP BY 1) t
WHERE total_actual IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY {_DAY} ORDER BY total_actual DESC, settlement_timestamp_utc) = 1
"""

ELASTICITY_HISTOGRAM_SQL = f"""
SELECT bin, bin * 0.1::DOUBLE AS bin_low, COUNT(*) AS n_rows
FROM (SELECT CAST(FLOOR(demand_price_elasticity / 0.1::DOUBLE) AS BIGINT) AS bin
      FROM {_MASTER} WHERE {_FINITE_E}) t
GROUP BY bin
"""

ELASTICITY_WEEKLY_BY_YEAR_SQL = f"""
SELECT CAST(isoyear(settlement_timestamp_utc) AS INTEGER) AS iso_year,
       CAST(week(settlement_timestamp_utc) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', settlement_timestamp_utc) AS DATE) AS week_start,
       AVG(demand_price_elasticity) AS avg_demand_price_elasticity, COUNT(*) AS n_rows
FROM {_MASTER} GROUP BY 1, 2, 3
"""

ELASTICITY_BY_FLAG_DAILY_SQL = "\nUNION ALL\n".join(
    f"""SELECT {_DAY} AS a_date, '{flag}' AS flag, AVG(demand_price_elasticity) AS avg_demand_price_elasticity,
       COUNT(*) AS n_rows FROM {_MASTER} WHERE {flag} GROUP BY 1"""
    for flag in ("is_export", "is_charged_half_hourly", "is_variable"))

DAILY_ELASTICITY_CHANGE_SQL = f"""
SELECT a_date, avg_demand_price_elasticity,
       LAG(a_date) OVER (ORDER BY a_date) AS previous_date,
       LAG(avg_demand_price_elasticity) OVER (ORDER BY a_date) AS previous_value,
       avg_demand_price_elasticity - LAG(avg_demand_price_elasticity) OVER (ORDER BY a_date) AS change
FROM ({ELASTICITY_DAILY_SQL}) d
"""

ROLLING_7DAY_ELASTICITY_SQL = f"""
WITH d AS (SELECT meter_point_id, {_DAY} AS a_date, SUM(demand_price_elasticity) AS s,
                  COUNT(demand_price_elasticity) AS n, COUNT(*) AS rows_
           FROM {_MASTER} GROUP BY 1, 2)
SELECT meter_point_id, a_date,
       CASE WHEN SUM(n) OVER w > 0 THEN SUM(s) OVER w / SUM(n) OVER w END AS rolling_mean,
       SUM(rows_) OVER w AS n_rows
FROM d
WINDOW w AS (PARTITION BY meter_point_id ORDER BY a_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

IMPLIED_ANNUAL_CONSUMPTION_SQL = f"""
SELECT meter_point_id, implied_annual, mean_estimated_annual,
       CASE WHEN mean_estimated_annual <> 0 THEN implied_annual / mean_estimated_annual END AS ratio,
       covered_share
FROM (SELECT meter_point_id,
             CASE WHEN SUM(percentage_of_annual_consumption) <> 0
                  THEN SUM(smart_meter_consumption) / SUM(percentage_of_annual_consumption) END AS implied_annual,
             AVG(estimated_annual_consumption) AS mean_estimated_annual,
             SUM(percentage_of_annual_consumption) AS covered_share
      FROM {_MASTER}
      WHERE settlement_timestamp_utc >= TIMESTAMP '2023-01-01' AND settlement_timestamp_utc < TIMESTAMP '2024-01-01'
        AND smart_meter_consumption IS NOT NULL AND NOT isnan(smart_meter_consumption)
      GROUP BY 1) t
"""

MASTER_FANOUT_SQL = f"""
SELECT meter_point_id, settlement_timestamp_utc, COUNT(*) AS n_rows,
       COUNT(DISTINCT {{'e': is_export, 'h': is_charged_half_hourly, 'v': is_variable}}) AS n_flag_sets,
       COUNT(DISTINCT {{'r': smart_meter_consumption}}) AS n_readings
FROM {_MASTER} GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

MASTER_CLIPPED_TO_PERIOD_SQL = f"""
SELECT * FROM {_MASTER}
WHERE settlement_timestamp_utc >= TIMESTAMP '2023-01-01' AND settlement_timestamp_utc < TIMESTAMP '2024-01-01'
"""

MASTER_OPEN_ENDED_INTERVALS_SQL = master_sql(open_ended=True)
MASTER_REGISTER_SUM_ESTIMATE_SQL = master_sql(register_sum=True)

CONFLICTING_READINGS_SQL = f"""
SELECT meter_point_id, settlement_timestamp_utc, COUNT(*) AS n_values,
       MIN(smart_meter_consumption) AS min_consumption, MAX(smart_meter_consumption) AS max_consumption
FROM {_READINGS}
WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

CONSUMPTION_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS}
           WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL
             AND smart_meter_consumption IS NOT NULL AND isfinite(smart_meter_consumption)),
     s AS (SELECT meter_point_id, AVG(smart_meter_consumption) AS mu,
                  STDDEV_POP(smart_meter_consumption) AS sd FROM r GROUP BY 1)
SELECT r.meter_point_id, r.settlement_timestamp_utc, r.smart_meter_consumption,
       (r.smart_meter_consumption - s.mu) / s.sd AS z
FROM r JOIN s USING (meter_point_id)
WHERE s.sd > 0 AND ABS(r.smart_meter_consumption - s.mu) > 4 * s.sd
"""

GAP_FILLED_READINGS_SQL = f"""
WITH p AS (SELECT meter_point_id, settlement_timestamp_utc, AVG(smart_meter_consumption) AS v
           FROM (SELECT DISTINCT * FROM {_READINGS}
                 WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL AND {_ON_GRID}
                   AND smart_meter_consumption IS NOT NULL AND isfinite(smart_meter_consumption)) d
           GROUP BY 1, 2),
     n AS (SELECT *, LEAD(settlement_timestamp_utc) OVER w AS nts, LEAD(v) OVER w AS nv
           FROM p WINDOW w AS (PARTITION BY meter_point_id ORDER BY settlement_timestamp_utc)),
     g AS (SELECT meter_point_id, settlement_timestamp_utc, v, nv,
                  CAST(date_diff('minute', settlement_timestamp_utc, nts) / 30 AS BIGINT) - 1 AS k
           FROM n WHERE nts IS NOT NULL)
SELECT meter_point_id, settlement_timestamp_utc, v AS smart_meter_consumption, false AS filled FROM p
UNION ALL
SELECT meter_point_id, settlement_timestamp_utc + to_minutes(CAST(30 * i AS BIGINT)),
       v + (nv - v) * i / (k + 1), true
FROM g, generate_series(1, k) AS t(i)
WHERE k BETWEEN 1 AND 4
"""

MISSING_READING_RUNS_SQL = f"""
WITH p AS (SELECT DISTINCT meter_point_id, settlement_timestamp_utc FROM {_READINGS}
           WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL AND {_ON_GRID}),
     n AS (SELECT *, LEAD(settlement_timestamp_utc) OVER (PARTITION BY meter_point_id
                                                         ORDER BY settlement_timestamp_utc) AS nts FROM p)
SELECT meter_point_id, settlement_timestamp_utc + INTERVAL 30 MINUTE AS run_start,
       nts - INTERVAL 30 MINUTE AS run_end,
       CAST(date_diff('minute', settlement_timestamp_utc, nts) / 30 AS BIGINT) - 1 AS n_half_hours
FROM n WHERE date_diff('minute', settlement_timestamp_utc, nts) > 30
"""

ZERO_CONSUMPTION_RUNS_SQL = f"""
WITH h AS (SELECT meter_point_id, settlement_timestamp_utc
           FROM {_READINGS}
           WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL AND {_ON_GRID}
           GROUP BY 1, 2
           HAVING COUNT(smart_meter_consumption) > 0
              AND COUNT(*) FILTER (WHERE smart_meter_consumption IS NOT NULL
                                   AND NOT (smart_meter_consumption = 0)) = 0),
     i AS (SELECT *, epoch_us(settlement_timestamp_utc) // 1800000000
                     - ROW_NUMBER() OVER (PARTITION BY meter_point_id ORDER BY settlement_timestamp_utc) AS island
           FROM h)
SELECT meter_point_id, MIN(settlement_timestamp_utc) AS run_start, MAX(settlement_timestamp_utc) AS run_end,
       COUNT(*) AS n_half_hours
FROM i GROUP BY meter_point_id, island HAVING COUNT(*) >= 96
"""

READING_COMPLETENESS_MONTHLY_SQL = f"""
WITH u AS (SELECT DISTINCT meter_point_id, settlement_timestamp_utc FROM {_READINGS}
           WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL AND {_ON_GRID}
             AND smart_meter_consumption IS NOT NULL AND NOT isnan(smart_meter_consumption)
             AND settlement_timestamp_utc >= TIMESTAMP '2023-01-01'
             AND settlement_timestamp_utc < TIMESTAMP '2024-01-01'),
     c AS (SELECT meter_point_id, {_MONTH} AS month_start, COUNT(*) AS n_present FROM u GROUP BY 1, 2),
     span AS (SELECT meter_point_id, MIN(month_start) AS f, MAX(month_start) AS l FROM c GROUP BY 1),
     months AS (SELECT meter_point_id, CAST(m AS DATE) AS month_start
                FROM span, generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m))
SELECT months.meter_point_id, months.month_start, COALESCE(c.n_present, 0) AS n_present,
       CAST(48 * date_diff('day', months.month_start, months.month_start + INTERVAL 1 MONTH) AS BIGINT)
           AS n_expected,
       COALESCE(c.n_present, 0) / (48.0 * date_diff('day', months.month_start,
                                                   months.month_start + INTERVAL 1 MONTH)) AS completeness
FROM months LEFT JOIN c USING (meter_point_id, month_start)
"""

_SHARDS = [f"smart_meter_consumption_filtered_q{i}" for i in range(1, 5)]

OFF_GRID_READINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'q{i}' AS shard, meter_point_id, settlement_timestamp_utc, smart_meter_consumption
FROM {name} WHERE settlement_timestamp_utc IS NOT NULL AND NOT ({_ON_GRID})"""
    for i, name in enumerate(_SHARDS, 1))

_WINDOWS = [(None, "2023-03-31 23:00:00"), ("2023-03-31 23:00:00", "2023-06-30 23:00:00"),
            ("2023-06-30 23:00:00", "2023-09-30 23:00:00"), ("2023-09-30 23:00:00", None)]


def _shard_report(i: int, name: str) -> str:
    lo, hi = _WINDOWS[i - 1]
    outside = " OR ".join(x for x in (
        f"settlement_timestamp_utc < TIMESTAMP '{lo}'" if lo else None,
        f"settlement_timestamp_utc >= TIMESTAMP '{hi}'" if hi else None) if x)
    trimmed = ("COUNT(*) FILTER (WHERE settlement_timestamp_utc <= TIMESTAMP '2023-03-31 22:30:00')"
               if i == 2 else "0")
    return f"""SELECT 'q{i}' AS shard, COUNT(*) AS n_rows,
       COUNT(DISTINCT {{'m': meter_point_id, 't': settlement_timestamp_utc, 'v': smart_meter_consumption}})
           AS n_distinct,
       COUNT(*) FILTER (WHERE settlement_timestamp_utc IS NOT NULL AND ({outside})) AS n_outside_window,
       CAST({trimmed} AS BIGINT) AS n_trimmed,
       COUNT(*) FILTER (WHERE smart_meter_consumption IS NULL) AS n_null_reading
FROM {name}"""


SHARD_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join(_shard_report(i, n) for i, n in enumerate(_SHARDS, 1))

UNMATCHED_READINGS_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS}),
     m AS (SELECT DISTINCT meter_point_id, settlement_timestamp_utc FROM {_MASTER}),
     lost AS (SELECT r.* FROM r WHERE NOT EXISTS (
                SELECT 1 FROM m WHERE m.meter_point_id = r.meter_point_id
                                  AND m.settlement_timestamp_utc = r.settlement_timestamp_utc)),
     k AS (SELECT DISTINCT meter_point_id, settlement_timestamp_utc FROM lost
           WHERE meter_point_id IS NOT NULL AND settlement_timestamp_utc IS NOT NULL),
     a AS ({AGREEMENTS_IN_PERIOD_SQL}),
     ka AS (SELECT k.meter_point_id, k.settlement_timestamp_utc, a.gsp_group_id, a.profile_class_id,
                   a.standard_settlement_configuration_id, a.time_pattern_regime_id
            FROM k JOIN a ON a.meter_point_id = k.meter_point_id
             AND k.settlement_timestamp_utc >= a.interval_start AND k.settlement_timestamp_utc < a.interval_end),
     kp AS (SELECT ka.* FROM ka JOIN period_profile_coefficients c
              ON c.gsp_group_id = ka.gsp_group_id AND c.profile_class_id = ka.profile_class_id
             AND c.standard_settlement_configuration_id = ka.standard_settlement_configuration_id
             AND c.time_pattern_regime_id = ka.time_pattern_regime_id
             AND c.settlement_timestamp_utc = ka.settlement_timestamp_utc
            WHERE c.percentage_of_annual_consumption > 0),
     ke AS (SELECT kp.* FROM kp JOIN estimated_annual_consumption_interval e
              ON e.meter_point_id = kp.meter_point_id AND e.time_pattern_regime_id = kp.time_pattern_regime_id
             AND kp.settlement_timestamp_utc >= e.effective_from AND kp.settlement_timestamp_utc < e.effective_to)
SELECT l.meter_point_id, l.settlement_timestamp_utc, l.smart_meter_consumption,
       CASE WHEN l.meter_point_id IS NULL OR l.settlement_timestamp_utc IS NULL THEN 'null_key'
            WHEN NOT EXISTS (SELECT 1 FROM ka WHERE ka.meter_point_id = l.meter_point_id
                             AND ka.settlement_timestamp_utc = l.settlement_timestamp_utc) THEN 'no_agreement'
            WHEN NOT EXISTS (SELECT 1 FROM kp WHERE kp.meter_point_id = l.meter_point_id
                             AND kp.settlement_timestamp_utc = l.settlement_timestamp_utc) THEN 'no_profile'
            WHEN NOT EXISTS (SELECT 1 FROM ke WHERE ke.meter_point_id = l.meter_point_id
                             AND ke.settlement_timestamp_utc = l.settlement_timestamp_utc) THEN 'no_estimate'
            ELSE 'zero_estimate' END AS reason
FROM lost l
"""

READING_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT meter_point_id, settlement_timestamp_utc, smart_meter_consumption,
         CASE WHEN meter_point_id IS NULL OR settlement_timestamp_utc IS NULL THEN 'null_key'
              WHEN NOT ({_ON_GRID}) THEN 'off_grid'
              WHEN smart_meter_consumption IS NULL THEN 'null_value'
              WHEN isnan(smart_meter_consumption) THEN 'nan_value'
              WHEN smart_meter_consumption < 0 THEN 'negative' END AS reason
  FROM {_READINGS}) t
WHERE reason IS NOT NULL
"""


def _overlaps(table: str, group: list[str], start: str, end: str, extra: list[str], out: str) -> str:
    def order(t: str) -> list[str]:
        return ([f"{t}.{start}", f"COALESCE({t}.{end}, {_FAR})"]
                + [f"CAST({t}.{c} IS NULL AS INTEGER)" for c in extra] + [f"{t}.{c}" for c in extra] + [f"{t}._id"])

    order_a, order_b = order("a"), order("b")
    lex = []
    for i in range(len(order_a)):
        eq = " AND ".join(f"{order_a[j]} IS NOT DISTINCT FROM {order_b[j]}" for j in range(i))
        lt = f"{order_a[i]} < {order_b[i]}"
        lex.append(f"({eq + ' AND ' if eq else ''}{lt})")
    keys = " AND ".join(f"a.{g} = b.{g}" for g in group)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in [*group, start])
    return f"""
WITH d AS (SELECT *, ROW_NUMBER() OVER () AS _id
           FROM (SELECT DISTINCT * FROM {table} WHERE {not_null}
                 AND ({end} IS NULL OR {start} < {end})) x)
SELECT {out}
FROM d a JOIN d b ON {keys}
WHERE a.{start} < COALESCE(b.{end}, {_FAR}) AND b.{start} < COALESCE(a.{end}, {_FAR})
  AND ({" OR ".join(lex)})
"""


AGREEMENT_INTERVAL_OVERLAPS_SQL = _overlaps(
    "meter_register_agreement_interval", ["meter_point_id", "register_id"], "interval_start", "interval_end", [],
    "a.meter_point_id, a.register_id, a.interval_start AS start_a, a.interval_end AS end_a, "
    "b.interval_start AS start_b, b.interval_end AS end_b")

ESTIMATE_INTERVAL_OVERLAPS_SQL = _overlaps(
    "estimated_annual_consumption_interval", ["meter_point_id", "time_pattern_regime_id"],
    "effective_from", "effective_to", ["estimated_annual_consumption"],
    "a.meter_point_id, a.time_pattern_regime_id, a.effective_from AS from_a, a.effective_to AS to_a, "
    "a.estimated_annual_consumption AS value_a, b.effective_from AS from_b, b.effective_to AS to_b, "
    "b.estimated_annual_consumption AS value_b")

AGREEMENT_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT meter_point_id, register_id, interval_start,
                  COALESCE(interval_end, {_FAR}) AS e
           FROM meter_register_agreement_interval
           WHERE meter_point_id IS NOT NULL AND register_id IS NOT NULL AND interval_start IS NOT NULL
             AND (interval_end IS NULL OR interval_start < interval_end)),
     w AS (SELECT *, MAX(e) OVER (PARTITION BY meter_point_id, register_id ORDER BY interval_start, e
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to FROM d)
SELECT meter_point_id, register_id, covered_to AS gap_start, interval_start AS gap_end
FROM w WHERE covered_to < interval_start
"""

OPEN_ENDED_INTERVALS_SQL = """
SELECT 'agreements' AS table_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE interval_end IS NULL) AS n_null_end,
       COUNT(*) FILTER (WHERE interval_start IS NULL) AS n_null_start,
       COUNT(DISTINCT meter_point_id) FILTER (WHERE interval_start IS NULL OR interval_end IS NULL)
           AS n_meters_affected
FROM meter_register_agreement_interval
UNION ALL
SELECT 'estimates', COUNT(*), COUNT(*) FILTER (WHERE effective_to IS NULL),
       COUNT(*) FILTER (WHERE effective_from IS NULL),
       COUNT(DISTINCT meter_point_id) FILTER (WHERE effective_from IS NULL OR effective_to IS NULL)
FROM estimated_annual_consumption_interval
"""

_FLAGS = ["is_export", "is_charged_half_hourly", "is_variable"]
_PROFILE = ["gsp_group_id", "profile_class_id", "standard_settlement_configuration_id", "time_pattern_regime_id"]

AGREEMENT_FLAG_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM meter_register_agreement_interval
           WHERE meter_point_id IS NOT NULL AND register_id IS NOT NULL AND interval_start IS NOT NULL),
     w AS (SELECT *, {", ".join(f"LAG({f}) OVER o AS previous_{f}" for f in _FLAGS)},
                  LAG(1) OVER o AS has_prev
           FROM d WINDOW o AS (PARTITION BY meter_point_id, register_id ORDER BY interval_start,
                               interval_end NULLS LAST, {", ".join(f"{c} NULLS LAST" for c in _FLAGS + _PROFILE)}))
SELECT meter_point_id, register_id, interval_start AS changed_at,
       {", ".join(f"previous_{f}, {f}" for f in _FLAGS)}
FROM w WHERE has_prev IS NOT NULL
  AND ({" OR ".join(f"{f} IS DISTINCT FROM previous_{f}" for f in _FLAGS)})
"""

ESTIMATE_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM estimated_annual_consumption_interval
           WHERE meter_point_id IS NOT NULL AND time_pattern_regime_id IS NOT NULL AND effective_from IS NOT NULL),
     w AS (SELECT *, LAG(estimated_annual_consumption) OVER o AS previous_value, LAG(1) OVER o AS has_prev
           FROM d WINDOW o AS (PARTITION BY meter_point_id, time_pattern_regime_id
                               ORDER BY effective_from, effective_to NULLS LAST,
                                        estimated_annual_consumption NULLS LAST))
SELECT meter_point_id, time_pattern_regime_id, effective_from, previous_value,
       estimated_annual_consumption AS new_value,
       CASE WHEN previous_value <> 0 THEN estimated_annual_consumption / previous_value END AS change_ratio
FROM w WHERE has_prev IS NOT NULL
"""

_IN_2023 = ("settlement_timestamp_utc >= TIMESTAMP '2023-01-01' AND settlement_timestamp_utc < TIMESTAMP '2024-01-01' AND "
            + " AND ".join(f"{k} IS NOT NULL" for k in _PROFILE))

COEFFICIENT_YEAR_TOTALS_SQL = f"""
SELECT {", ".join(_PROFILE)},
       SUM(percentage_of_annual_consumption) AS total_share,
       COUNT(DISTINCT settlement_timestamp_utc) AS n_half_hours,
       COUNT(*) FILTER (WHERE percentage_of_annual_consumption = 0) AS n_zero,
       COUNT(*) FILTER (WHERE percentage_of_annual_consumption IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE percentage_of_annual_consumption < 0) AS n_negative,
       COUNT(*) - COUNT(DISTINCT {{'t': settlement_timestamp_utc, 'v': percentage_of_annual_consumption}})
           AS n_repeated
FROM period_profile_coefficients WHERE {_IN_2023}
GROUP BY {", ".join(_PROFILE)}
"""

COEFFICIENT_MISSING_HALF_HOURS_SQL = f"""
WITH rows_ AS (SELECT DISTINCT {", ".join(_PROFILE)}, settlement_timestamp_utc
               FROM period_profile_coefficients WHERE {_IN_2023}),
     keys AS (SELECT DISTINCT {", ".join(_PROFILE)} FROM rows_),
     grid AS (SELECT keys.*, g.t AS settlement_timestamp_utc
              FROM keys, generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-12-31 23:30:00',
                                         INTERVAL 30 MINUTE) AS g(t))
SELECT * FROM grid
EXCEPT
SELECT * FROM rows_
"""

SQL_BY_QUERY = {
    "meter_daily_totals": METER_DAILY_TOTALS_SQL,
    "cumulative_meter_consumption": CUMULATIVE_METER_CONSUMPTION_SQL,
    "meter_deviation_summary": METER_DEVIATION_SUMMARY_SQL,
    "top_deviating_meters": TOP_DEVIATING_METERS_SQL,
    "monthly_actual_v_estimated": MONTHLY_ACTUAL_V_ESTIMATED_SQL,
    "half_hour_of_day_profile": HALF_HOUR_OF_DAY_PROFILE_SQL,
    "day_of_week_elasticity": DAY_OF_WEEK_ELASTICITY_SQL,
    "daily_peak_half_hour": DAILY_PEAK_HALF_HOUR_SQL,
    "elasticity_histogram": ELASTICITY_HISTOGRAM_SQL,
    "elasticity_weekly_by_year": ELASTICITY_WEEKLY_BY_YEAR_SQL,
    "elasticity_by_flag_daily": ELASTICITY_BY_FLAG_DAILY_SQL,
    "daily_elasticity_change": DAILY_ELASTICITY_CHANGE_SQL,
    "rolling_7day_elasticity": ROLLING_7DAY_ELASTICITY_SQL,
    "implied_annual_consumption": IMPLIED_ANNUAL_CONSUMPTION_SQL,
    "master_fanout": MASTER_FANOUT_SQL,
    "master_clipped_to_period": MASTER_CLIPPED_TO_PERIOD_SQL,
    "master_open_ended_intervals": MASTER_OPEN_ENDED_INTERVALS_SQL,
    "master_register_sum_estimate": MASTER_REGISTER_SUM_ESTIMATE_SQL,
    "conflicting_readings": CONFLICTING_READINGS_SQL,
    "consumption_outliers": CONSUMPTION_OUTLIERS_SQL,
    "gap_filled_readings": GAP_FILLED_READINGS_SQL,
    "missing_reading_runs": MISSING_READING_RUNS_SQL,
    "zero_consumption_runs": ZERO_CONSUMPTION_RUNS_SQL,
    "reading_completeness_monthly": READING_COMPLETENESS_MONTHLY_SQL,
    "off_grid_readings": OFF_GRID_READINGS_SQL,
    "shard_delivery_report": SHARD_DELIVERY_REPORT_SQL,
    "unmatched_readings": UNMATCHED_READINGS_SQL,
    "reading_quarantine": READING_QUARANTINE_SQL,
    "agreement_interval_overlaps": AGREEMENT_INTERVAL_OVERLAPS_SQL,
    "agreement_gaps": AGREEMENT_GAPS_SQL,
    "estimate_interval_overlaps": ESTIMATE_INTERVAL_OVERLAPS_SQL,
    "open_ended_intervals": OPEN_ENDED_INTERVALS_SQL,
    "agreement_flag_changes": AGREEMENT_FLAG_CHANGES_SQL,
    "estimate_revisions": ESTIMATE_REVISIONS_SQL,
    "coefficient_year_totals": COEFFICIENT_YEAR_TOTALS_SQL,
    "coefficient_missing_half_hours": COEFFICIENT_MISSING_HALF_HOURS_SQL,
}
