"""The command-line runner writes a job's result."""

import pytest

from tests.test_refresh import copy_inputs, rewrite
from wattwise.__main__ import find_job, main
from wattwise.sources.manifest import READING_SHARDS


def test_runner_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["elasticity_daily", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["a_date", "avg_demand_price_elasticity"]
    assert written.count() == find_job("elasticity_daily")(spark, sf001).count()


def test_a_failed_period_test_gives_a_failing_exit_status(spark, sf001, tmp_path):
    # The given readings run past the year; the second folder holds those of the summer alone.
    summer = copy_inputs(sf001, str(tmp_path / "in"))
    for name in READING_SHARDS:
        rewrite(summer, name, lambda t: t.slice(0, 0) if name != READING_SHARDS[2] else t)
    for job in ("period_violations", "tested_refresh", "full_refresh"):
        assert main([job, sf001]) == 1, job
        assert main([job, summer]) == 0, job


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
