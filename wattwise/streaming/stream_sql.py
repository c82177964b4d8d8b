"""Reference SQL (DuckDB dialect) for the streaming jobs once every extract file is processed."""

from wattwise.plans.core_sql import DEMAND_PRICE_ELASTICITY_SQL, ELASTICITY_DAILY_SQL

STREAMING_MASTER_SQL = DEMAND_PRICE_ELASTICITY_SQL
STREAMING_DAILY_ELASTICITY_SQL = ELASTICITY_DAILY_SQL

SQL_BY_QUERY = {
    "streaming_master": STREAMING_MASTER_SQL,
    "streaming_daily_elasticity": STREAMING_DAILY_ELASTICITY_SQL,
}
