"""Physical plans: no nested loops, products or Python in the master; one scan per input."""

import datetime as dt
import re

from wattwise.operators import analytics as an
from wattwise.operators import rollups as ro
from wattwise.operators.intervals import PROFILE_KEY
from wattwise.operators.master import SHARE, TS, demand_price_elasticity, load_profiles
from wattwise.operators.readings import stitch_shards_by_day
from wattwise.operators.shifts import deviation_shifts
from wattwise.plans.context import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_has_no_nested_loop_or_python(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(Inputs(spark, sf001).build_master())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
    assert "SortMergeJoin" in text
    assert "BroadcastHashJoin" in text


def test_segment_means_scan_each_input_once(spark, sf001):
    text = plan_text(ro.elasticity_by_agreement(Inputs(spark, sf001).build_master(), ro.DAILY))
    for i in range(1, 5):
        assert text.count(f"smart_meter_consumption_filtered_q{i}.parquet") == 1


def test_readings_move_once_whatever_the_size_of_the_load_profile(spark, sf001):
    i = Inputs(spark, sf001)
    profiles = load_profiles(i.coefficients, max_broadcast_rows=0)
    master = demand_price_elasticity(i.agreements, i.estimates, profiles, stitch_shards_by_day(i.shards))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_text(master))
    assert keys
    assert not [k for k in keys if "settlement_timestamp_utc" in k]
    assert len([k for k in keys if k.startswith("meter_point_id") and "day" in k and "regime" not in k]) == 2


def test_intervals_are_paired_by_month_and_shares_do_not_move(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(Inputs(spark, sf001).build_master())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    pairing = [k for k in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
               if k.startswith("meter_point_id") and "regime" in k]
    assert pairing
    assert all("month" in k and "day" not in k for k in pairing)
    # From the top of the plan: shares are broadcast to readings that have met their intervals already.
    assert text.index("BroadcastHashJoin") < text.index("ShuffledHashJoin")


def test_packed_load_profile_keeps_repeated_and_odd_times(spark):
    times = [("00:30:00", 0.1), ("00:30:00", 0.1), ("00:30:00", 0.2), ("23:30:00", 0.3), ("00:30:01.5", 0.4), ("01:00:00", 0.0)]
    rows = spark.createDataFrame([(dt.datetime.fromisoformat(f"2023-05-01 {t}"), 1, 1, 1, 1, share) for t, share in times],
                                 ", ".join([f"{TS} timestamp_ntz", *[f"{k} bigint" for k in PROFILE_KEY], f"{SHARE} double"]))
    packed = load_profiles(rows).daily_side().collect()
    found = sorted((float(r.offset), slot, share) for r in packed for slot, share in enumerate(r.shares) if share is not None)
    assert found == [(0, 1, 0.1), (0, 1, 0.1), (0, 1, 0.2), (0, 47, 0.3), (1.5, 1, 0.4)]


def test_analyses_by_meter_and_day_move_the_master_no_more(spark, sf001):
    i = Inputs(spark, sf001)
    master = i.build_master(keep_day=True)
    moves = plan_text(master).count("Exchange hashpartitioning")
    for analysis in (an.meter_daily_totals, an.master_fanout):
        assert plan_text(analysis(master)).count("Exchange hashpartitioning") == moves


def test_shifts_move_daily_medians_not_master_rows(spark, sf001):
    master = Inputs(spark, sf001).build_master(keep_day=True)
    moves = plan_text(master).count("Exchange hashpartitioning")
    # Only the medians, one per meter and day, go on to their meter.
    assert plan_text(deviation_shifts(master)).count("Exchange hashpartitioning") == moves + 1
