"""Stored outputs: contract check, full refresh, restart, incremental refresh,
change report and merges, on copies of the smallest input tables."""

import glob
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from wattwise.plans import core, refresh
from wattwise.plans.context import Inputs
from wattwise.sources.manifest import MissingColumnsError, READING_SHARDS
from wattwise.sources.store import read_table, replace_table, rows_fingerprint


def copy_inputs(src: str, dst: str, tables=None) -> str:
    os.makedirs(dst, exist_ok=True)
    for path in glob.glob(os.path.join(src, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if tables is None or name in tables:
            shutil.copyfile(path, os.path.join(dst, os.path.basename(path)))
    return dst


def rewrite(folder: str, name: str, transform) -> None:
    path = os.path.join(folder, f"{name}.parquet")
    table = transform(pq.read_table(path))
    pq.write_table(table, path + ".tmp")
    os.replace(path + ".tmp", path)


def batch_master(spark, root):
    return Inputs(spark, root).build_master().collect()


def test_contract_check_stops_the_load(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    rewrite(root, "estimated_annual_consumption_interval", lambda t: t.drop(["effective_to"]))
    report = {(r.table_name, r.column_name): r for r in refresh.input_contract_check(spark, root).collect()}
    assert report[("estimated_annual_consumption_interval", "effective_to")].present is False
    assert report[("estimated_annual_consumption_interval", "effective_to")].found_type is None
    assert report[("period_profile_coefficients", "settlement_timestamp_utc")].found_type == "timestamp_ntz"
    with pytest.raises(MissingColumnsError):
        refresh.load_input_tables(spark, root)


def test_contract_check_reports_a_missing_file(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"), {"meter_register_agreement_interval"})
    report = refresh.input_contract_check(spark, root).collect()
    absent = {r.table_name for r in report if not r.present}
    assert "estimated_annual_consumption_interval" in absent
    assert "meter_register_agreement_interval" not in absent
    with pytest.raises(MissingColumnsError):
        refresh.load_input_tables(spark, root)


def test_full_refresh_is_idempotent(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    first = dict(refresh.full_refresh(spark, root).collect())
    store = Inputs(spark, root).store
    master_first = read_table(spark, f"{store}/demand_price_elasticity").collect()
    second = dict(refresh.full_refresh(spark, root).collect())
    assert first == second
    assert first["load_input_tables"] == 7
    assert first["demand_price_elasticity"] == len(batch_master(spark, root))
    assert_same_rows(read_table(spark, f"{store}/demand_price_elasticity").collect(), master_first, "rerun")
    stored_master = read_table(spark, f"{store}/demand_price_elasticity")
    for name, build in refresh.ROLLUPS.items():
        assert_same_rows(read_table(spark, f"{store}/{name}").collect(), build(stored_master).collect(), name)


def test_refresh_after_interruption_replaces_partial_outputs(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    expected = dict(refresh.full_refresh(spark, root).collect())
    store = Inputs(spark, root).store
    master_path = f"{store}/demand_price_elasticity".replace("file:", "")
    # Made-up leftovers of a stopped run: an extra data file and no commit marker.
    stale = pq.read_table(glob.glob(os.path.join(master_path, "*.parquet"))[0])
    pq.write_table(stale, os.path.join(master_path, "part-stale.parquet"))
    os.remove(os.path.join(master_path, "_SUCCESS"))
    assert any(p.endswith("demand_price_elasticity") for p in refresh.incomplete_outputs(spark, root))
    again = dict(refresh.refresh_after_interruption(spark, root).collect())
    assert again == expected
    assert refresh.incomplete_outputs(spark, root) == []
    assert_same_rows(read_table(spark, master_path).collect(), batch_master(spark, root), "restarted master")


def test_restart_keeps_finished_steps_of_the_same_inputs(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    expected = dict(refresh.full_refresh(spark, root).collect())
    store = Inputs(spark, root).store.replace("file:", "")
    master_files = sorted(os.listdir(os.path.join(store, "demand_price_elasticity")))
    weekly = os.path.join(store, "elasticity_weekly")
    # Made-up leftovers of a run stopped while writing one roll-up.
    os.remove(os.path.join(weekly, "_SUCCESS"))
    again = dict(refresh.refresh_after_interruption(spark, root).collect())
    assert again == expected
    assert sorted(os.listdir(os.path.join(store, "demand_price_elasticity"))) == master_files
    stored_master = read_table(spark, os.path.join(store, "demand_price_elasticity"))
    assert_same_rows(read_table(spark, weekly).collect(),
                     refresh.ROLLUPS["elasticity_weekly"](stored_master).collect(), "rebuilt roll-up")


def test_restart_rebuilds_everything_when_inputs_changed(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    refresh.full_refresh(spark, root).collect()
    rewrite(root, READING_SHARDS[3], lambda t: t.slice(0, t.num_rows // 2))
    again = dict(refresh.refresh_after_interruption(spark, root).collect())
    assert again["demand_price_elasticity"] == len(batch_master(spark, root))


def _partition_files(path: str) -> dict[str, list[str]]:
    path = path.replace("file:", "")
    return {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(os.path.join(path, "month_start=*"))}


def test_incremental_refresh_rewrites_only_changed_months(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    first = refresh.incremental_master_refresh(spark, root)
    assert_same_rows(first.collect(), batch_master(spark, root), "initial build")
    master_path = Inputs(spark, root).table_path("incremental/master")
    before = _partition_files(master_path)

    def change(t):
        ts = pc.cast(t["settlement_timestamp_utc"], "int64")
        aug_start = int(pq.read_table(os.path.join(root, f"{READING_SHARDS[2]}.parquet"))
                        .schema.field("settlement_timestamp_utc").type.unit == "us")
        assert aug_start == 1
        lo, hi = 1690848000_000000, 1693526400_000000  # August 2023 in microseconds
        keep = pc.or_(pc.less(ts, lo), pc.greater_equal(ts, hi))
        return t.filter(pc.fill_null(keep, True))

    rewrite(root, READING_SHARDS[2], change)
    second = refresh.incremental_master_refresh(spark, root)
    assert_same_rows(second.collect(), batch_master(spark, root), "after changed extract")
    after = _partition_files(master_path)
    unchanged = [m for m in before if m != "month_start=2023-08-01"]
    assert any(m in after for m in unchanged)
    for m in unchanged:
        assert after[m] == before[m], m
    third = refresh.incremental_master_refresh(spark, root)
    assert _partition_files(master_path) == after
    assert third.count() == second.count()


def test_change_report_counts_removed_rows(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    previous = core.demand_price_elasticity(spark, root).collect()
    rewrite(root, READING_SHARDS[3], lambda t: t.slice(0, t.num_rows // 2))
    current = batch_master(spark, root)
    report = refresh.master_change_report(spark, root).collect()
    assert sum(r.n_previous for r in report) == len(previous)
    assert sum(r.n_current for r in report) == len(current)
    assert sum(r.n_removed for r in report) - sum(r.n_added for r in report) == len(previous) - len(current)


def test_readings_merge_in_any_order_is_the_stitched_series(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    inputs = Inputs(spark, root)
    path = inputs.table_path("merge_test")
    from pyspark.sql import functions as F
    from wattwise.sources.store import replace_table
    empty = inputs.shards[READING_SHARDS[0]].limit(0)
    replace_table(empty, path)
    for name in reversed(READING_SHARDS):
        shard = inputs.shards[name]
        if name == READING_SHARDS[1]:
            shard = shard.filter(F.col("settlement_timestamp_utc") > F.lit("2023-03-31 22:30:00").cast("timestamp_ntz"))
        refresh.merge_extract(spark, path, shard)
    stitched = inputs.readings().collect()
    assert_same_rows(read_table(spark, path).collect(), stitched, "merged")
    assert refresh.merge_extract(spark, path, inputs.shards[READING_SHARDS[0]]) == 0
    assert read_table(spark, path).count() == len(stitched)
    assert_same_rows(refresh.readings_merge(spark, root).collect(), stitched, "merge job")
    merged = _partition_files(inputs.table_path("readings_merge"))
    assert refresh.readings_merge(spark, root).count() == len(stitched)
    assert _partition_files(inputs.table_path("readings_merge")) == merged


def test_restart_mends_a_master_that_lost_a_file_but_kept_its_marker(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    expected = dict(refresh.full_refresh(spark, root).collect())
    master_path = f"{Inputs(spark, root).store}/demand_price_elasticity".replace("file:", "")
    os.remove(glob.glob(os.path.join(master_path, "*.parquet"))[0])
    assert dict(refresh.refresh_after_interruption(spark, root).collect()) == expected
    assert_same_rows(read_table(spark, master_path).collect(), batch_master(spark, root), "mended master")


def test_jobs_on_empty_readings_give_empty_tables(spark, sf001, tmp_path):
    from wattwise.plans import reports
    root = copy_inputs(sf001, str(tmp_path / "in"))
    for name in READING_SHARDS:
        rewrite(root, name, lambda t: t.slice(0, 0))
    for job in (refresh.master_by_month, refresh.incremental_master_refresh, reports.reading_quarantine,
                reports.unmatched_readings, refresh.readings_merge):
        assert job(spark, root).count() == 0


def test_rollups_reuse_the_stored_master_until_an_input_changes(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    first = dict(refresh.refresh_rollups(spark, root).collect())
    master_path = f"{Inputs(spark, root).store}/demand_price_elasticity".replace("file:", "")
    files = sorted(os.listdir(master_path))
    assert dict(refresh.refresh_rollups(spark, root).collect()) == first
    assert sorted(os.listdir(master_path)) == files
    rewrite(root, READING_SHARDS[3], lambda t: t.slice(0, t.num_rows // 2))
    assert Inputs(spark, root).stored_master() is None
    refresh.refresh_rollups(spark, root)
    assert_same_rows(read_table(spark, master_path).collect(), batch_master(spark, root), "rebuilt master")


def test_a_changed_value_is_noticed_in_a_file_of_the_same_size_and_time(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    path = os.path.join(root, f"{READING_SHARDS[3]}.parquet")

    def write(table):
        # Plain encoding takes the same room for every value.
        pq.write_table(table, path, compression="none", use_dictionary=False, write_statistics=False)
        os.utime(path, (0, 0))
        return os.path.getsize(path)

    readings = pq.read_table(path)
    size = write(readings)
    refresh.refresh_rollups(spark, root)
    doubled = pc.multiply(readings["smart_meter_consumption"], 2.0)
    assert write(readings.set_column(readings.schema.get_field_index("smart_meter_consumption"), "smart_meter_consumption", doubled)) == size
    refresh.refresh_rollups(spark, root)
    stored = read_table(spark, Inputs(spark, root).table_path("demand_price_elasticity"))
    assert_same_rows(stored.collect(), batch_master(spark, root), "after doubled readings")


def test_the_same_rows_in_other_files_keep_the_master(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    refresh.refresh_rollups(spark, root)
    master_path = Inputs(spark, root).table_path("demand_price_elasticity").replace("file:", "")
    files = sorted(os.listdir(master_path))
    rewrite(root, READING_SHARDS[3], lambda t: t.take(list(range(t.num_rows))[::-1]))
    refresh.refresh_rollups(spark, root)
    assert sorted(os.listdir(master_path)) == files


def test_fingerprints_tell_repeats_and_misplaced_nulls_apart(spark):
    def fingerprint(rows):
        return rows_fingerprint({"t": spark.createDataFrame(rows, "a bigint, b bigint")})

    rows = [(1, None), (2, 3), (2, 3)]
    assert fingerprint(rows) == fingerprint(rows[::-1])
    others = [rows[:2], [(None, 1), *rows[1:]], [*rows, (2, 3), (2, 3)], [(1, None), (2, 3), (3, 2)], []]
    assert len({fingerprint(r) for r in [rows, *others]}) == 6


def test_tested_refresh_reports_its_steps(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    rows = {r.step: (r.outcome, r.row_count) for r in refresh.tested_refresh(spark, root).collect()}
    violations = core.period_violations(spark, root).count()
    assert len(rows) == 10 and rows["period_violations"] == ("failure" if violations else "success", violations)
    assert all(rows[name][0] == ("skipped" if violations else "success") for name in refresh.ROLLUPS)


def test_quarantine_and_clean_split_the_stitched_readings(spark, sf001, tmp_path):
    from wattwise.plans import reports
    root = copy_inputs(sf001, str(tmp_path / "in"))
    quarantine = reports.reading_quarantine(spark, root).collect()
    clean = reports.clean_readings(spark, root).collect()
    stitched = Inputs(spark, root).readings().collect()
    assert_same_rows([tuple(r)[:3] for r in quarantine] + [tuple(r) for r in clean], stitched, "split")
    assert all(r.reason for r in quarantine)


def test_master_job_builds_anew_and_others_reuse_it(spark, sf001):
    rows = core.demand_price_elasticity(spark, sf001).count()
    inputs = Inputs(spark, sf001)
    replace_table(inputs.build_master().limit(1), inputs.table_path("demand_price_elasticity"), built_from=inputs.fingerprint)
    assert inputs.master().count() == 1
    assert core.demand_price_elasticity(spark, sf001).count() == rows > 1
