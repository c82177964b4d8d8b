"""A small hand-made set of inputs with hand-worked expected outputs.

All meters, values and dates are made up for the tests.  Every agreement
and coefficient has supply group 0 and profile class 1; configuration 1
carries regime 11, configuration 2 carries regimes 21 and 22.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattwise.sources.manifest import AGREEMENTS, COEFFICIENTS, ESTIMATES, INPUT_TABLES, READING_SHARDS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _regime_config(regime: int) -> int:
    return 1 if regime == 11 else 2


# meter, register, regime, start, end, export, half_hourly, variable
AGREEMENT_ROWS = [
    (1, 1, 11, "2022-06-01", "2024-06-01", False, True, True),
    (2, 1, 21, "2023-01-01", "2024-01-01", True, False, False),
    (2, 2, 22, "2023-01-01", "2024-01-01", True, False, False),
    (3, 1, 11, "2023-01-01", None, False, True, True),
    (4, 1, 11, "2023-01-01", "2024-01-01", False, True, True),
]

# meter, regime, from, to, annual
ESTIMATE_ROWS = [
    (1, 11, "2022-01-01", "2023-03-31 23:00", 1000.0),
    (1, 11, "2023-03-31 23:00", "2025-01-01", 2000.0),
    (2, 21, "2022-01-01", "2025-01-01", 1000.0),
    (2, 22, "2022-01-01", "2025-01-01", 3000.0),
    (3, 11, "2022-01-01", "2025-01-01", 1000.0),
    (4, 11, "2022-01-01", "2025-01-01", 0.0),
]

# regime, time, share
COEFFICIENT_ROWS = [
    (11, "2023-01-01", 0.001), (11, "2023-01-02", 0.001), (11, "2023-01-02 00:30", 0.0),
    (11, "2023-03-31 22:30", 0.001), (11, "2023-03-31 23:00", 0.001), (11, "2023-07-01", 0.001),
    (11, "2023-12-31 23:30", 0.001), (11, "2024-01-01", 0.001),
    (21, "2023-01-02", 0.001), (21, "2024-01-01", 0.001),
    (22, "2023-01-02", 0.003), (22, "2024-01-01", 0.003),
]

# shard number, meter, time, reading
READING_ROWS = [
    (1, 1, "2023-01-01", 1.5), (1, 1, "2023-01-02", 0.5), (1, 1, "2023-01-02 00:30", 9.0),
    (1, 2, "2023-01-02", 5.0), (1, 3, "2023-01-02", 1.0), (1, 4, "2023-01-02", 1.0),
    (1, 1, "2023-03-31 22:30", 1.0),
    (2, 1, "2023-03-31 22:30", 99.0), (2, 1, "2023-03-31 23:00", 1.0), (2, 1, "2023-07-01", 3.0),
    (3, 1, "2023-07-01", 3.0), (3, 1, "2023-07-01", 4.0),
    (4, 1, "2023-12-31 23:30", 2.0), (4, 1, "2024-01-01", None), (4, 2, "2024-01-01", 7.0),
]


def _schema(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in INPUT_TABLES[name])


def tables(spark: SparkSession, agreements=None, estimates=None, coefficients=None,
           readings=None) -> dict[str, DataFrame]:
    """The golden inputs as DataFrames keyed by input table name (rows may be overridden)."""
    agreements = AGREEMENT_ROWS if agreements is None else agreements
    estimates = ESTIMATE_ROWS if estimates is None else estimates
    coefficients = COEFFICIENT_ROWS if coefficients is None else coefficients
    readings = READING_ROWS if readings is None else readings
    out = {
        AGREEMENTS: spark.createDataFrame(
            [(ts(s), ts(e) if e else None, m, x, r, h, v, 0, 1, _regime_config(g), g)
             for m, r, g, s, e, x, h, v in agreements], _schema(AGREEMENTS)),
        ESTIMATES: spark.createDataFrame(
            [(m, g, ts(f), ts(t) if t else None, a) for m, g, f, t, a in estimates], _schema(ESTIMATES)),
        COEFFICIENTS: spark.createDataFrame(
            [(ts(t), 0, 1, _regime_config(g), g, c) for g, t, c in coefficients], _schema(COEFFICIENTS)),
    }
    for i, name in enumerate(READING_SHARDS, 1):
        out[name] = spark.createDataFrame(
            [(m, ts(t), v) for s, m, t, v in readings if s == i], _schema(name))
    return out


# ts, meter, share, annual, export, half_hourly, variable, reading, estimate, deviation
EXPECTED_MASTER = [
    ("2023-01-01", 1, 0.001, 1000.0, False, True, True, 1.5, 1.0, 0.5),
    ("2023-01-02", 1, 0.001, 1000.0, False, True, True, 0.5, 1.0, -0.5),
    ("2023-01-02", 2, 0.002, 2000.0, True, False, False, 5.0, 4.0, 0.25),
    ("2023-03-31 22:30", 1, 0.001, 1000.0, False, True, True, 1.0, 1.0, 0.0),
    ("2023-03-31 23:00", 1, 0.001, 2000.0, False, True, True, 1.0, 2.0, -0.5),
    ("2023-07-01", 1, 0.001, 2000.0, False, True, True, 3.0, 2.0, 0.5),
    ("2023-07-01", 1, 0.001, 2000.0, False, True, True, 4.0, 2.0, 1.0),
    ("2023-12-31 23:30", 1, 0.001, 2000.0, False, True, True, 2.0, 2.0, 0.0),
    ("2024-01-01", 1, 0.001, 2000.0, False, True, True, None, 2.0, None),
]

# a_date, mean actual, mean estimate, mean deviation, corrected mean deviation
EXPECTED_DAILY = [
    ("2023-01-01", 1.5, 1.0, 0.5, 0.525),
    ("2023-01-02", 2.75, 2.5, -0.125, -0.11875),
    ("2023-03-31", 1.0, 1.5, -0.25, -0.2375),
    ("2023-07-01", 3.5, 2.0, 0.75, 0.7875),
    ("2023-12-31", 2.0, 2.0, 0.0, 0.0),
    ("2024-01-01", None, 2.0, None, None),
]

EXPECTED_WEEKLY = [
    ("2023-01-08", 2.75, 7.0 / 3.0, -0.125, -0.11875),
    ("2023-04-02", 1.0, 1.5, -0.25, -0.2375),
    ("2023-07-02", 3.5, 2.0, 0.75, 0.7875),
    ("2023-12-31", 1.75, 1.5, 0.25, 0.2625),
]
