"""Input contracts, Parquet loading and table storage."""

from wattwise.sources.manifest import (
    AGREEMENTS, COEFFICIENTS, ESTIMATES, INPUT_TABLES, READING_SHARDS,
    MissingColumnsError, check_input_contract, load_input, load_inputs,
)
from wattwise.sources.store import read_table, replace_table, table_is_complete

__all__ = [
    "AGREEMENTS", "COEFFICIENTS", "ESTIMATES", "INPUT_TABLES", "READING_SHARDS",
    "MissingColumnsError", "check_input_contract", "load_input", "load_inputs",
    "read_table", "replace_table", "table_is_complete",
]
