"""The seven input tables: names, ordered columns and types.

Each input is read from ``{root}/{name}.parquet`` and projected onto its fixed
column list, in that order, with contract casts.  Extra file columns are
dropped; a missing column is an error rather than a column of NULLs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AGREEMENTS = "meter_register_agreement_interval"
ESTIMATES = "estimated_annual_consumption_interval"
COEFFICIENTS = "period_profile_coefficients"
READING_SHARDS = tuple(f"smart_meter_consumption_filtered_q{i}" for i in range(1, 5))

_TS = "timestamp_ntz"

# Column lists of the inputs, in stored order, with the Spark type each is cast to.
INPUT_TABLES: dict[str, list[tuple[str, str]]] = {
    AGREEMENTS: [
        ("interval_start", _TS), ("interval_end", _TS), ("meter_point_id", "bigint"),
        ("is_export", "boolean"), ("register_id", "bigint"),
        ("is_charged_half_hourly", "boolean"), ("is_variable", "boolean"),
        ("gsp_group_id", "bigint"), ("profile_class_id", "bigint"),
        ("standard_settlement_configuration_id", "bigint"), ("time_pattern_regime_id", "bigint"),
    ],
    ESTIMATES: [
        ("meter_point_id", "bigint"), ("time_pattern_regime_id", "bigint"),
        ("effective_from", _TS), ("effective_to", _TS),
        ("estimated_annual_consumption", "double"),
    ],
    COEFFICIENTS: [
        ("settlement_timestamp_utc", _TS), ("gsp_group_id", "bigint"),
        ("profile_class_id", "bigint"), ("standard_settlement_configuration_id", "bigint"),
        ("time_pattern_regime_id", "bigint"), ("percentage_of_annual_consumption", "double"),
    ],
    **{shard: [("meter_point_id", "bigint"), ("settlement_timestamp_utc", _TS),
               ("smart_meter_consumption", "double")] for shard in READING_SHARDS},
}


class MissingColumnsError(ValueError):
    """An input file lacks columns of its contract."""


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(root, name))


def apply_contract(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the contract of input ``name``; fail on missing columns."""
    columns = INPUT_TABLES[name]
    missing = [c for c, _ in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def load_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one input table under its contract."""
    return apply_contract(_raw(spark, root, name), name)


def load_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Lazily read all seven inputs; keys are the table names."""
    return {name: load_input(spark, root, name) for name in INPUT_TABLES}


def check_input_contract(spark: SparkSession, root: str) -> DataFrame:
    """One row per table and expected column: present and the type found.

    Only file footers are consulted (schema inference), no data is scanned.
    A missing input file reports all of its columns as absent.
    """
    rows = []
    for name, columns in INPUT_TABLES.items():
        try:
            schema = _raw(spark, root, name).schema
        except AnalysisException:
            schema = None
        found = {f.name: f.dataType.simpleString() for f in schema.fields} if schema else {}
        for column, _ in columns:
            rows.append((name, column, column in found, found.get(column)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, found_type string")


def require_contract(report: DataFrame) -> None:
    """Raise when a contract report lists a missing column."""
    missing = report.filter(~F.col("present")).select("table_name", "column_name").collect()
    if missing:
        raise MissingColumnsError(
            "missing input columns: " + ", ".join(f"{r[0]}.{r[1]}" for r in missing))
