"""The streaming master: late extract files, restarts and the daily result."""

import datetime as dt
import glob
from collections import defaultdict

import pytest

from tests.support import assert_same_rows
from tests.test_refresh import batch_master, copy_inputs
from wattwise import streaming
from wattwise.operators import rollups as ro
from wattwise.operators.master import LoadProfiles, demand_price_elasticity
from wattwise.operators.readings import stitch_shards
from wattwise.plans.context import Inputs
from wattwise.session import checkpoint_dir
from wattwise.sources import store
from wattwise.sources.manifest import AGREEMENTS, COEFFICIENTS, ESTIMATES, READING_SHARDS
from wattwise.streaming import master_stream, outages


def master_of_present(spark, root, shards):
    inputs = Inputs(spark, root)
    readings = stitch_shards({name: inputs.table(name) for name in shards})
    return demand_price_elasticity(inputs.agreements, inputs.estimates, inputs.profiles, readings).collect()


def test_stream_takes_late_files_and_restarts_without_duplicates(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    copy_inputs(sf001, root, {AGREEMENTS, ESTIMATES, COEFFICIENTS, READING_SHARDS[0], READING_SHARDS[1]})
    early = streaming.streaming_master(spark, root).collect()
    assert_same_rows(early, master_of_present(spark, root, READING_SHARDS[:2]), "first two extracts")
    copy_inputs(sf001, root, {READING_SHARDS[2], READING_SHARDS[3]})
    full = streaming.streaming_master(spark, root).collect()
    assert_same_rows(full, batch_master(spark, root), "all extracts")
    again = streaming.streaming_master(spark, root).collect()
    assert len(again) == len(full)


def test_streaming_daily_elasticity_equals_batch(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    got = streaming.streaming_daily_elasticity(spark, root).collect()
    expected = ro.elasticity(Inputs(spark, root).master(), ro.DAILY).collect()
    assert_same_rows(got, expected, "daily")


@pytest.mark.parametrize("first_stop", [0, 3])
def test_stream_restarts_wherever_a_batch_stopped(spark, sf001, tmp_path, monkeypatch, first_stop):
    """Each of three batches stops once: before a write, between the write and its record, or after the record."""
    root = copy_inputs(sf001, str(tmp_path / "in"))
    tables = ["readings", "master", "days"]
    stops = [(tables[i // 2], ["before the record", "after the record"][i % 2]) for i in range(6)][first_stop:first_stop + 3]
    due = dict(enumerate(stops, 1))
    current = {}
    record, replace = store._record, master_stream.replace_partitions

    def stop_if_due(path, place):
        if due.get(current.get("batch")) == (path.rsplit("/", 1)[-1], place):
            del due[current["batch"]]
            raise RuntimeError("simulated loss")

    def recording(session, path, *args):
        stop_if_due(path, "before the record")
        record(session, path, *args)

    def replacing(df, path, partition_by):
        current["batch"] = df.select("batch_id").first()[0]
        replace(df, path, partition_by)
        stop_if_due(path, "after the record")

    monkeypatch.setattr(store, "_record", recording)
    monkeypatch.setattr(master_stream, "replace_partitions", replacing)
    for _ in stops:
        with pytest.raises(Exception, match="simulated loss"):
            streaming.streaming_master(spark, root)
    assert not due
    assert_same_rows(streaming.streaming_master(spark, root).collect(), batch_master(spark, root), "after restarts")
    daily = streaming.streaming_daily_elasticity(spark, root).collect()
    assert_same_rows(daily, ro.elasticity(Inputs(spark, root).build_master(), ro.DAILY).collect(), "daily after restarts")


def test_stream_reads_extracts_that_are_folders_of_part_files(spark, sf001, tmp_path):
    root = copy_inputs(sf001, str(tmp_path / "in"), {AGREEMENTS, ESTIMATES, COEFFICIENTS})
    # The first extract has no rows, so the stream begins with a batch that yields no master rows.
    for i, name in enumerate(READING_SHARDS):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0).coalesce(1) if i == 0 else rows.repartition(2)).write.parquet(f"{root}/{name}.parquet")
    got = streaming.streaming_master(spark, root).collect()
    assert len(got) > 0
    assert_same_rows(got, batch_master(spark, root), "folders")


def test_stream_packs_the_load_profile_once_and_keeps_no_copy(spark, sf001, tmp_path, monkeypatch):
    root = copy_inputs(sf001, str(tmp_path / "in"))
    pack, packed = LoadProfiles.pack, []
    monkeypatch.setattr(LoadProfiles, "pack", lambda self: packed.append(pack(self)) or packed[-1])
    steps = f"{checkpoint_dir(spark).removeprefix('file:')}/step-*"
    before = set(glob.glob(steps))
    sink = master_stream.run_master_stream(spark, root, str(tmp_path / "state"))
    assert store.read_table(spark, sink.master_path).select("batch_id").distinct().count() > 1
    assert len(packed) == 1
    assert set(glob.glob(steps)) == before


def test_many_part_files_take_few_batches(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    for name in READING_SHARDS:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(10).write.parquet(f"{root}/{name}.parquet")
    alerts = streaming.outage_alerts(spark, root).collect()
    assert_same_rows(alerts, expected_alerts(Inputs(spark, root).readings().collect()), "part files")
    runs = store.read_table(spark, Inputs(spark, root).table_path("streaming/outages/runs"))
    assert 1 < runs.select("batch_id").distinct().count() <= master_stream.MAX_BATCHES


def test_a_year_of_part_files_takes_a_batch_per_extract(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    for name in READING_SHARDS:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(30).repartition(3).write.parquet(f"{root}/{name}.parquet")
    assert master_stream.batch_files(spark, root) == 3


def expected_alerts(readings):
    """Alerts by a plain walk over each meter's half hours."""
    half = dt.timedelta(minutes=30)
    times = defaultdict(set)
    for r in readings:
        at = r.settlement_timestamp_utc
        if r.meter_point_id is not None and at is not None and at.minute % 30 == at.second == at.microsecond == 0:
            times[r.meter_point_id].add(at)
    latest = max(max(own) for own in times.values())
    out = []
    for meter, own in times.items():
        ordered = sorted(own)
        for before, after in zip(ordered, [*ordered[1:], None]):
            missing = ((after or latest + half) - before) // half - 1
            if missing >= 48:
                out.append((meter, before + half, after, missing))
    return out


def test_outage_alerts_follow_late_files_and_restarts(spark, sf001, tmp_path, monkeypatch):
    root = copy_inputs(sf001, str(tmp_path / "in"), {READING_SHARDS[0], READING_SHARDS[3]})
    inputs = Inputs(spark, root)
    early = stitch_shards({name: inputs.table(name) for name in (READING_SHARDS[0], READING_SHARDS[3])}).collect()
    assert_same_rows(streaming.outage_alerts(spark, root).collect(), expected_alerts(early), "first files")
    copy_inputs(sf001, root, {READING_SHARDS[1], READING_SHARDS[2]})
    real = outages.replace_table
    monkeypatch.setattr(outages, "replace_table", lambda *args: 1 / 0)  # simulated loss after the runs are stored
    with pytest.raises(Exception):
        streaming.outage_alerts(spark, root)
    monkeypatch.setattr(outages, "replace_table", real)
    expected = expected_alerts(Inputs(spark, root).readings().collect())
    assert expected
    for _ in range(2):
        assert_same_rows(streaming.outage_alerts(spark, root).collect(), expected, "all files")
