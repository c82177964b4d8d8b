"""Series, interval and settlement analyses against results worked out by hand.  All rows are made up for the tests."""

import datetime as dt

import pytest

from tests import golden
from tests.golden import ts
from tests.support import assert_same_rows
from wattwise.operators import analytics, audits, series
from wattwise.operators.master import demand_price_elasticity, load_profiles
from wattwise.operators.readings import stitch_shards
from wattwise.sources.manifest import AGREEMENTS, COEFFICIENTS, ESTIMATES, READING_SHARDS

READINGS = "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, smart_meter_consumption double"
DAY = "2023-05-01 "


def readings(spark, rows):
    return spark.createDataFrame([(m, ts(DAY + t), v) for m, t, v in rows], READINGS)


def inputs(spark, **rows):
    t = golden.tables(spark, **rows)
    return t[AGREEMENTS], t[ESTIMATES], load_profiles(t[COEFFICIENTS]), stitch_shards({n: t[n] for n in READING_SHARDS})


def test_short_outages_are_interpolated_and_long_ones_left(spark):
    rows = [(1, "00:00", 1.0), (1, "00:00", 1.0), (1, "01:30", 4.0), (1, "04:30", 5.0), (1, "04:30", 7.0), (1, "01:00", None)]
    want = [("00:00", 1.0, False), ("00:30", 2.0, True), ("01:00", 3.0, True), ("01:30", 4.0, False), ("04:30", 6.0, False)]
    assert_same_rows(series.gap_filled_readings(readings(spark, rows)).collect(), [(1, ts(DAY + t), v, f) for t, v, f in want])


def test_zero_runs_end_at_any_use_and_any_absence(spark):
    rows = [(1, "00:00", 0.0), (1, "00:30", 0.0), (1, "00:30", None), (1, "01:00", 0.0), (1, "01:30", 1.0), (1, "02:00", 0.0),
            (2, "00:00", 0.0), (2, "00:30", 0.0), (2, "00:30", 5.0), (2, "01:00", 0.0), (2, "01:30", 0.0), (2, "02:30", 0.0)]
    assert_same_rows(series.zero_consumption_runs(readings(spark, rows), min_length=3).collect(),
                     [(1, ts(DAY + "00:00"), ts(DAY + "01:00"), 3)])


def test_rolling_mean_weighs_rows_of_seven_days(spark):
    rows = [("2023-05-01", 1.0), ("2023-05-01 12:00", 3.0), ("2023-05-07", 5.0), ("2023-05-08", None)]
    master = spark.createDataFrame([(1, ts(t), v) for t, v in rows],
                                   "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, demand_price_elasticity double")
    assert_same_rows(analytics.rolling_7day_elasticity(master).collect(),
                     [(1, dt.date(2023, 5, 1), 2.0, 2), (1, dt.date(2023, 5, 7), 3.0, 3), (1, dt.date(2023, 5, 8), 5.0, 2)])


def test_overlapping_periods_and_gaps_between_them(spark):
    periods = [(1, "2023-01-01", "2023-03-01"), (1, "2023-02-01", "2023-04-01"), (1, "2023-05-01", None),
               (2, "2023-01-01", "2023-02-01"), (2, "2023-02-01", "2023-03-01")]
    agreements = golden.tables(spark, agreements=[(1, r, 11, a, b, False, True, True) for r, a, b in periods])[AGREEMENTS]
    assert_same_rows(audits.agreement_interval_overlaps(agreements).collect(),
                     [(1, 1, ts("2023-01-01"), ts("2023-03-01"), ts("2023-02-01"), ts("2023-04-01"))])
    assert_same_rows(audits.agreement_gaps(agreements).collect(), [(1, 1, ts("2023-04-01"), ts("2023-05-01"))])


def test_master_variants(spark):
    given = inputs(spark)
    plain = {tuple(r) for r in demand_price_elasticity(*given).collect()}
    more = {tuple(r) for r in demand_price_elasticity(*given, open_ended=True).collect()} - plain
    assert more == {(ts("2023-01-02"), 3, 0.001, 1000.0, False, True, True, 1.0, 1.0, 0.0)}
    summed = demand_price_elasticity(*given, register_sum=True).filter("meter_point_id = 2").first()
    assert summed.estimated_half_hour_consumption == pytest.approx(10.0) and summed.demand_price_elasticity == pytest.approx(-0.5)
