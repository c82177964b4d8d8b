"""Results kept up to date as reading extracts arrive: the master table, its daily means and outage alerts."""

from wattwise.streaming.master_stream import streaming_daily_elasticity, streaming_master
from wattwise.streaming.outages import outage_alerts

__all__ = ["outage_alerts", "streaming_daily_elasticity", "streaming_master"]
