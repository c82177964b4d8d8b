"""Column functions: week buckets, labels, grid tests and the upward correction."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattwise.functions import (
    half_hour_slot, iso_week, iso_weekday, iso_year, is_on_half_hour_grid, upward_correction,
    week_label, week_start,
)
from wattwise.functions.sql import register_sql_functions
from wattwise.operators.analytics import histogram_bin
from wattwise.operators.series import slot_index, slot_time


def test_week_buckets_ignore_year(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1),), (dt.datetime(2024, 1, 1),), (dt.datetime(2023, 12, 31, 23, 30),)],
                               "t timestamp_ntz")
    rows = df.select(iso_week("t").alias("w"), week_label(iso_week("t")).alias("label"),
                     iso_year("t").alias("y"), week_start("t").alias("ws"), iso_weekday("t").alias("d")).collect()
    assert [r.w for r in rows] == [52, 1, 52]
    assert rows[0].label == dt.datetime(2023, 12, 31) and rows[1].label == dt.datetime(2023, 1, 8)
    assert [r.y for r in rows] == [2022, 2024, 2023]
    assert rows[0].ws == dt.date(2022, 12, 26) and rows[1].ws == dt.date(2024, 1, 1)
    assert [r.d for r in rows] == [7, 1, 7]


def test_grid_and_slots(spark):
    times = [dt.datetime(2023, 5, 1, 10, 30), dt.datetime(2023, 5, 1, 10, 31),
             dt.datetime(2023, 5, 1, 10, 30, 0, 1), dt.datetime(2023, 5, 1, 23, 45)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select(is_on_half_hour_grid("t").alias("g"), half_hour_slot("t").alias("s"),
                     slot_time(slot_index("t")).alias("back")).collect()
    assert [r.g for r in rows] == [True, False, False, False]
    assert [r.s for r in rows] == [21, 21, 21, 47]
    assert rows[0].back == times[0]


@settings(max_examples=40, deadline=None)
@given(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
def test_upward_correction_never_lowers(spark_for_hypothesis, x):
    out = spark_for_hypothesis.range(1).select(upward_correction(F.lit(x)).alias("y")).first().y
    assert out >= x


def test_upward_correction_examples(spark):
    rows = spark.createDataFrame([(2.0,), (-1.0,), (None,)], "x double").select(upward_correction("x").alias("y")).collect()
    assert abs(rows[0].y - 2.1) < 1e-12 and abs(rows[1].y + 0.95) < 1e-12 and rows[2].y is None


def test_histogram_boundaries_go_to_upper_bin(spark):
    values = [0.5, 1.0, -1.0, -0.05, 0.0, 0.25]
    df = spark.createDataFrame([(v,) for v in values], "e double")
    bins = [r.b for r in df.select(histogram_bin("e").alias("b")).collect()]
    assert bins == [5, 10, -10, -1, 0, 2]


def test_correction_works_throughout_sql_statements(spark):
    register_sql_functions(spark)
    rows = spark.sql("""
        SELECT e, correct_elasticity(e, f) AS up, sum(correct_elasticity(e, 0.05)) OVER (PARTITION BY correct_elasticity(e, 0)) AS total
        FROM VALUES (2.0D, 0.05D), (-1.0D, 0.05D), (NULL, 0.05D), (4.0D, NULL), (1.0D, -0.5D) AS t(e, f)
        WHERE correct_elasticity(1, 0.05) = 1.05 ORDER BY e""").collect()
    assert [(r.e, r.up, r.total) for r in rows] == [
        (None, None, None), (-1.0, -0.95, -0.95), (1.0, 1.5, 1.05), (2.0, 2.1, 2.1), (4.0, None, 4.2)]
