"""Session settings and the shared storage folder of a job."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from wattwise.functions.sql import register_sql_functions

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "wattwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and the library's SQL functions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    session = builder.getOrCreate()
    register_sql_functions(session)
    return session


_LOCAL_SCRATCH: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh scratch folder, so
    that tests and single-machine runs work out of the box.  Spark's own
    checkpoints go to a per-application folder beneath it.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rstrip("/").rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            base = _LOCAL_SCRATCH.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="wattwise-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def storage_root(spark: SparkSession, source_root: str) -> str:
    """Folder for the stored tables built from ``source_root``.

    Tables live under the shared checkpoint folder, one sub-folder per input
    location, so runs over different inputs never overwrite each other.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/tables-{tag}"
