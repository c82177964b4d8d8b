"""The master table and its roll-ups on the hand-worked golden inputs."""

import datetime as dt

import pytest

from tests import golden
from tests.support import assert_same_rows
from wattwise.operators import rollups as ro
from wattwise.operators.master import demand_price_elasticity, load_profiles
from wattwise.operators.readings import stitch_shards
from wattwise.sources.manifest import AGREEMENTS, COEFFICIENTS, ESTIMATES, READING_SHARDS


def master_of(t):
    shards = {name: t[name] for name in READING_SHARDS}
    return demand_price_elasticity(t[AGREEMENTS], t[ESTIMATES], load_profiles(t[COEFFICIENTS]),
                                   stitch_shards(shards))


@pytest.fixture(scope="module")
def master(spark):
    return master_of(golden.tables(spark)).cache()


def _d(text):
    return dt.date.fromisoformat(text)


def test_master_rows(master):
    expected = [(golden.ts(t), m, s, a, x, h, v, r, e, d) for t, m, s, a, x, h, v, r, e, d in golden.EXPECTED_MASTER]
    assert master.columns == ["settlement_timestamp_utc", "meter_point_id", "percentage_of_annual_consumption",
                              "estimated_annual_consumption", "is_export", "is_charged_half_hourly",
                              "is_variable", "smart_meter_consumption", "estimated_half_hour_consumption",
                              "demand_price_elasticity"]
    assert_same_rows(master.collect(), expected, "master")


def test_daily_rollups(master):
    avse = [(_d(a), x, e) for a, x, e, _, _ in golden.EXPECTED_DAILY]
    assert_same_rows(ro.actual_v_estimated(master, ro.DAILY).collect(), avse, "actual v estimated")
    el = [(_d(a), m) for a, _, _, m, _ in golden.EXPECTED_DAILY]
    assert_same_rows(ro.elasticity(master, ro.DAILY).collect(), el, "elasticity")
    corr = [(_d(a), c) for a, _, _, _, c in golden.EXPECTED_DAILY]
    assert_same_rows(ro.corrected_elasticity(ro.elasticity(master, ro.DAILY)).collect(), corr, "corrected")


def test_weekly_rollups(master):
    weekly = ro.actual_v_estimated(master, ro.WEEKLY)
    assert dict(weekly.dtypes)["a_date"] == "timestamp_ntz"
    avse = [(golden.ts(a), x, e) for a, x, e, _, _ in golden.EXPECTED_WEEKLY]
    assert_same_rows(weekly.collect(), avse, "weekly actual v estimated")
    el = [(golden.ts(a), m) for a, _, _, m, _ in golden.EXPECTED_WEEKLY]
    assert_same_rows(ro.elasticity(master, ro.WEEKLY).collect(), el, "weekly elasticity")
    corr = [(golden.ts(a), c) for a, _, _, _, c in golden.EXPECTED_WEEKLY]
    assert_same_rows(ro.corrected_elasticity(ro.elasticity(master, ro.WEEKLY)).collect(), corr, "weekly corrected")


def test_by_agreement(master):
    assert_same_rows(ro.elasticity_by_agreement(master, ro.DAILY).collect(),
                     [(_d("2023-01-02"), 0.25, -0.5, -0.5)], "daily segments")
    assert_same_rows(ro.elasticity_by_agreement(master, ro.WEEKLY).collect(),
                     [(golden.ts("2023-01-08"), 0.25, -0.5, -0.5)], "weekly segments")


def test_period_violations_flag_the_2024_row(master):
    assert [r[0] for r in ro.period_violations(master).collect()] == [golden.ts("2024-01-01")]


def test_registers_with_different_flags_form_separate_rows(spark):
    agreements = [a if a[:2] != (2, 2) else (2, 2, 22, "2023-01-01", "2024-01-01", True, False, True)
                  for a in golden.AGREEMENT_ROWS]
    m = master_of(golden.tables(spark, agreements=agreements)).filter("meter_point_id = 2")
    rows = sorted((r.estimated_half_hour_consumption, r.smart_meter_consumption) for r in m.collect())
    assert [x for row in rows for x in row] == pytest.approx([1.0, 5.0, 9.0, 5.0])


def test_zero_share_register_is_left_out_of_both_means(spark):
    coefficients = [(g, t, 0.0 if g == 22 else c) for g, t, c in golden.COEFFICIENT_ROWS]
    m = master_of(golden.tables(spark, coefficients=coefficients)).filter("meter_point_id = 2").collect()
    assert len(m) == 1
    assert m[0].estimated_half_hour_consumption == pytest.approx(1.0)
    assert m[0].demand_price_elasticity == pytest.approx(4.0)


def test_overlapping_estimates_are_averaged(spark):
    estimates = golden.ESTIMATE_ROWS + [(2, 21, "2022-01-01", "2025-01-01", 5000.0)]
    m = master_of(golden.tables(spark, estimates=estimates)).filter("meter_point_id = 2").collect()
    assert m[0].estimated_half_hour_consumption == pytest.approx(5.0)
    assert m[0].demand_price_elasticity == pytest.approx(0.0)


def test_null_deviation_keeps_segment_bucket(spark):
    readings = [r if r[1:3] != (2, "2023-01-02") else (1, 2, "2023-01-02", None) for r in golden.READING_ROWS]
    out = ro.elasticity_by_agreement(master_of(golden.tables(spark, readings=readings)), ro.DAILY).collect()
    assert len(out) == 1 and out[0].adpe_export is None


def test_second_extract_trim_is_unconditional(spark):
    readings = [r for r in golden.READING_ROWS if r[:3] != (1, 1, "2023-03-31 22:30")]
    m = master_of(golden.tables(spark, readings=readings))
    assert m.filter("settlement_timestamp_utc = timestamp_ntz'2023-03-31 22:30:00'").count() == 0


def test_period_test_passes_without_2024_reading(spark):
    readings = [r for r in golden.READING_ROWS if r[1:3] != (1, "2024-01-01")]
    assert ro.period_violations(master_of(golden.tables(spark, readings=readings))).count() == 0


def test_session_time_zone_does_not_change_results(spark):
    before = master_of(golden.tables(spark)).collect()
    daily_before = ro.elasticity(master_of(golden.tables(spark)), ro.DAILY).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = master_of(golden.tables(spark)).collect()
        daily_after = ro.elasticity(master_of(golden.tables(spark)), ro.DAILY).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(after, before, "master across time zones")
    assert_same_rows(daily_after, daily_before, "daily across time zones")


def test_repeated_readings_do_not_change_master(spark, master):
    doubled = golden.READING_ROWS + golden.READING_ROWS
    again = master_of(golden.tables(spark, readings=doubled))
    assert_same_rows(again.collect(), master.collect(), "master with repeated readings")


def test_partitioning_of_inputs_does_not_change_results(spark, master):
    t = golden.tables(spark)
    spread = {name: df.repartition(7) for name, df in t.items()}
    assert_same_rows(master_of(spread).collect(), master.collect(), "repartitioned inputs")
