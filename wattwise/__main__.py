"""Run one job from the command line, e.g. with spark-submit.

    spark-submit --py-files wattwise.zip wattwise/__main__.py full_refresh s3a://bucket/meters
    python -m wattwise elasticity_daily /data/meters --output /data/out/daily

The job's result is shown, or written as Parquet to ``--output``.  Jobs that
store tables write them under ``spark.checkpoint.dir`` as well.  The exit status
is 1 when the period test failed, so that a scheduler stops there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from wattwise import streaming
from wattwise.plans import core, insights, refresh, reports, settlement
from wattwise.session import build_session

JOB_MODULES = (core, insights, refresh, reports, settlement, streaming)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def failed_test(job: str, result: DataFrame) -> bool:
    """Whether the job's result reports a failed data test.

    The period test returns the rows that break it, the tested refresh an outcome for each step
    and the other refreshes the number of such rows.
    """
    if job == "period_violations":
        return not result.isEmpty()
    if "outcome" in result.columns:
        return not result.where("outcome = 'failure'").isEmpty()
    if result.columns == ["table_name", "row_count"]:
        return not result.where("table_name = 'period_violations' AND row_count > 0").isEmpty()
    return False


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattwise", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, such as full_refresh or elasticity_daily")
    parser.add_argument("root", help="folder holding the seven input tables")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"wattwise-{args.job}")
    result = job(spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return int(failed_test(args.job, result))


if __name__ == "__main__":
    sys.exit(main())
