"""Reference SQL (DuckDB dialect) for the loading and stored-output jobs whose result it can state.

The change report compares with an earlier stored state and has no entry.
"""

from wattwise.plans.core_sql import DEMAND_PRICE_ELASTICITY_SQL, SQL_BY_QUERY as CORE
from wattwise.sources.manifest import INPUT_TABLES

_EXPECTED = ",\n    ".join(f"('{t}', '{c}', {i})" for t, cols in INPUT_TABLES.items() for i, (c, _) in enumerate(cols))

# DuckDB type names of the inputs, spelled as Spark names them.
INPUT_CONTRACT_CHECK_SQL = f"""
WITH expected(table_name, column_name, position) AS (VALUES
    {_EXPECTED}),
     found AS (SELECT table_name, column_name,
                      CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
                                     WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                     WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                     ELSE lower(data_type) END AS found_type
               FROM information_schema.columns)
SELECT e.table_name, e.column_name, f.column_name IS NOT NULL AS present, f.found_type
FROM expected e LEFT JOIN found f ON f.table_name = e.table_name AND f.column_name = e.column_name
"""

LOAD_INPUT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in INPUT_TABLES)

_REFRESHED = ["demand_price_elasticity", "actual_v_estimated_daily", "actual_v_estimated_weekly",
              "elasticity_daily", "elasticity_weekly", "corrected_elasticity_daily",
              "corrected_elasticity_weekly", "elasticity_by_agreement_daily",
              "elasticity_by_agreement_weekly", "period_violations"]

FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'load_input_tables' AS table_name, CAST({len(INPUT_TABLES)} AS BIGINT) AS row_count"]
    + [f"SELECT '{name}', COUNT(*) FROM ({CORE[name]}) t" for name in _REFRESHED])

MASTER_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', settlement_timestamp_utc) AS DATE) AS month_start, COUNT(*) AS n_rows
FROM ({DEMAND_PRICE_ELASTICITY_SQL}) master GROUP BY 1
"""

SQL_BY_QUERY = {
    "input_contract_check": INPUT_CONTRACT_CHECK_SQL,
    "load_input_tables": LOAD_INPUT_TABLES_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "refresh_after_interruption": FULL_REFRESH_SQL,
    "master_by_month": MASTER_BY_MONTH_SQL,
    "incremental_master_refresh": DEMAND_PRICE_ELASTICITY_SQL,
    "readings_merge": CORE["stitch_shards"],
}
