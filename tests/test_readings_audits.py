"""Hand-worked readings for the audits that explain lost and two-way readings."""

import datetime as dt

from wattwise.operators import audits, series
from wattwise.operators.master import load_profiles
from wattwise.operators.readings import days_covered

KEY = (1, 2, 3, 4)


def at(month: int, day: int = 10, year: int = 2023) -> dt.datetime:
    return dt.datetime(year, month, day, 12)


def test_each_lost_reading_names_the_first_stage_it_failed(spark):
    agreements = spark.createDataFrame(
        [(at(1, 1), at(6, 1, 2024), meter, 1, True, True, True, *KEY) for meter in (1, 2, 3)],
        "interval_start timestamp_ntz, interval_end timestamp_ntz, meter_point_id bigint, register_id bigint, is_export boolean, "
        "is_charged_half_hourly boolean, is_variable boolean, gsp_group_id bigint, profile_class_id bigint, "
        "standard_settlement_configuration_id bigint, time_pattern_regime_id bigint")
    estimates = spark.createDataFrame([(1, 4, at(1, 1), at(6, 1, 2024), 2000.0), (3, 4, at(1, 1), at(6, 1, 2024), 0.0)],
                                      "meter_point_id bigint, time_pattern_regime_id bigint, effective_from timestamp_ntz, "
                                      "effective_to timestamp_ntz, estimated_annual_consumption double")
    profiles = load_profiles(spark.createDataFrame(
        [(at(5), *KEY, 1e-4)], "settlement_timestamp_utc timestamp_ntz, gsp_group_id bigint, profile_class_id bigint, "
        "standard_settlement_configuration_id bigint, time_pattern_regime_id bigint, percentage_of_annual_consumption double"))
    readings = spark.createDataFrame(
        [(1, at(5), 0.1), (1, at(3, year=2024), 0.2), (2, at(5), 0.3), (3, at(5), 0.4), (9, at(5), 0.5), (None, at(5), 0.6)],
        "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, smart_meter_consumption double")
    found = audits.unmatched_readings(readings, agreements, estimates, profiles, days_covered({"all": readings})).collect()
    assert {r.smart_meter_consumption: r.reason for r in found} == {
        0.2: "no_profile", 0.3: "no_estimate", 0.4: audits.LOSS_REASONS[3], 0.5: "no_agreement", 0.6: "null_key"}


def test_net_consumption_counts_repeats_once_and_averages_revisions(spark):
    rows = [(1, 1, False, at(5), 1.0), (1, 1, False, at(5), 1.0), (1, 1, False, at(5), 3.0), (1, 2, False, at(5), 0.5),
            (1, 3, True, at(5), 4.0), (2, 3, True, at(5), 1.0), (2, 1, False, at(5), float("nan")), (None, 1, False, at(5), 1.0)]
    registers = spark.createDataFrame(rows, "meter_point_id bigint, register_id bigint, is_export boolean, "
                                            "settlement_timestamp_utc timestamp_ntz, smart_meter_consumption double")
    got = {r.meter_point_id: (r.import_consumption, r.export_consumption, r.net_consumption)
           for r in series.net_consumption(registers).collect()}
    assert got == {1: (2.5, 4.0, -1.5), 2: (None, 1.0, -1.0)}
