"""Stored outputs: loading inputs, the weekly full refresh, restarts,
month-partitioned and incremental master tables, change reports and merges.

Every stored table is a Parquet folder under the job's storage root (see
``wattwise.session.storage_root``).  Tables are read back from storage before
they feed the next step, which also cuts the lineage a lost executor would
otherwise have to recompute.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattwise.functions.time import PERIOD_END, PERIOD_START, month_start, ts_literal
from wattwise.operators import rollups as ro
from wattwise.operators.master import MASTER_COLUMNS, TS, demand_price_elasticity
from wattwise.operators.readings import READING_COLUMNS, SHARD_CUTOFFS, trim_shard
from wattwise.plans.context import Inputs
from wattwise.session import checkpoint_dir, storage_root
from wattwise.sources.manifest import (
    INPUT_TABLES, READING_SHARDS, check_input_contract, input_path, load_input, require_contract,
)
from wattwise.sources.store import (
    append_table, read_table, read_text, replace_partitions, replace_table, stored, table_is_complete,
    temporarily_stored, write_text,
)

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "table_name string, row_count bigint"

# Roll-ups rebuilt from the stored master by the weekly refresh, in build order.
# The refresh itself derives them from one summary per grain (see
# ``rollups.bucket_summary``); these builders state each table on its own.
ROLLUPS = {
    "actual_v_estimated_daily": lambda m: ro.actual_v_estimated(m, ro.DAILY),
    "actual_v_estimated_weekly": lambda m: ro.actual_v_estimated(m, ro.WEEKLY),
    "elasticity_daily": lambda m: ro.elasticity(m, ro.DAILY),
    "elasticity_weekly": lambda m: ro.elasticity(m, ro.WEEKLY),
    "corrected_elasticity_daily": lambda m: ro.corrected_elasticity(ro.elasticity(m, ro.DAILY)),
    "corrected_elasticity_weekly": lambda m: ro.corrected_elasticity(ro.elasticity(m, ro.WEEKLY)),
    "elasticity_by_agreement_daily": lambda m: ro.elasticity_by_agreement(m, ro.DAILY),
    "elasticity_by_agreement_weekly": lambda m: ro.elasticity_by_agreement(m, ro.WEEKLY),
}
MASTER = "demand_price_elasticity"
PERIOD_TEST = "period_violations"
LOAD = "load_input_tables"


def _inputs_folder(store: str) -> str:
    return f"{store}/inputs"


def _store_observed(spark: SparkSession, df: DataFrame, path: str, partition_by=(), built_from: str | None = None,
                    **metrics) -> tuple[DataFrame, dict]:
    """Store ``df``; return the committed table and metrics observed while writing.

    ``rows`` (the number of rows written) is always observed, plus any
    ``metrics`` given as name to aggregate column, so the stored table is not
    scanned again to count it.
    """
    seen = Observation()
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(name) for name, c in metrics.items()]
    replace_table(df.observe(seen, *aggs), path, partition_by, built_from)
    return read_table(spark, path), dict(seen.get)


def _store_and_count(spark: SparkSession, df: DataFrame, path: str, built_from: str | None = None) -> tuple[DataFrame, int]:
    table, metrics = _store_observed(spark, df, path, built_from=built_from)
    return table, int(metrics["rows"])


def load_input_tables_into(spark: SparkSession, root: str, store: str) -> list[tuple[str, int]]:
    """Check the contracts, then store each input under ``{store}/inputs``; return row counts.

    Stored folders are named ``{table}.parquet`` so the stored inputs can be
    read exactly like the originals.
    """
    require_contract(check_input_contract(spark, root))
    counts = []
    for name in INPUT_TABLES:
        _, n = _store_and_count(spark, load_input(spark, root, name),
                                f"{_inputs_folder(store)}/{name}.parquet")
        counts.append((name, n))
    return counts


def load_input_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the seven inputs by their fixed column lists; one row per table with its count."""
    counts = load_input_tables_into(spark, root, storage_root(spark, root))
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def input_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected columns per input with presence and the type found."""
    return check_input_contract(spark, root)


def _refresh_outputs(store: str) -> list[str]:
    return [f"{store}/{name}" for name in (MASTER, *ROLLUPS)] + [
        f"{_inputs_folder(store)}/{name}.parquet" for name in INPUT_TABLES]


PROGRESS = "_refresh_progress.json"


def _write_progress(spark: SparkSession, store: str, fingerprint: str, done: dict) -> None:
    """Record finished steps: a small JSON document, no Spark job."""
    doc = {"fingerprint": fingerprint, "done": {step: list(v) for step, v in done.items()}}
    write_text(spark, f"{store}/{PROGRESS}", json.dumps(doc))


def _read_progress(spark: SparkSession, store: str, fingerprint: str) -> dict:
    """Finished steps recorded for these inputs; nothing if the record is missing or torn."""
    text = read_text(spark, f"{store}/{PROGRESS}")
    try:
        doc = json.loads(text) if text else {}
    except ValueError:
        return {}
    if doc.get("fingerprint") != fingerprint:
        return {}
    return {step: (int(n), int(v)) for step, (n, v) in doc.get("done", {}).items()}


def run_full_refresh(spark: SparkSession, root: str, resume: bool = False) -> list[tuple[str, int]]:
    """Weekly refresh: load inputs, build and store the master and its eight roll-ups,
    run the period test.

    Every output is replaced from the current inputs.  Progress is recorded
    after each step together with a fingerprint of the input rows.  With
    ``resume``, steps that a stopped run completed for the same inputs (and
    whose tables are committed) are kept; everything else is rebuilt, and a
    rebuilt master always brings rebuilt roll-ups.  Without ``resume`` nothing
    from earlier runs is used.

    The period test is counted while the master is written, as an observed
    metric of that write, rather than by a second scan of the master.
    """
    store = storage_root(spark, root)
    fingerprint = Inputs(spark, root).fingerprint
    done = _read_progress(spark, store, fingerprint) if resume else {}
    _write_progress(spark, store, fingerprint, done)

    def finished(step: str, paths: list[str]) -> bool:
        return step in done and all(table_is_complete(spark, p) for p in paths)

    def record(step: str, n: int, violations: int = 0) -> None:
        done[step] = (n, violations)
        _write_progress(spark, store, fingerprint, done)

    input_paths = [f"{_inputs_folder(store)}/{name}.parquet" for name in INPUT_TABLES]
    def forget(*steps: str) -> None:
        """Strike steps off the record before their tables are rewritten."""
        if [done.pop(step) for step in steps if step in done]:
            _write_progress(spark, store, fingerprint, done)

    if not finished(LOAD, input_paths):
        forget(LOAD, MASTER, *ROLLUPS)
        record(LOAD, len(load_input_tables_into(spark, root, store)))
    master_path = f"{store}/{MASTER}"
    if finished(MASTER, [master_path]):
        master = read_table(spark, master_path)
    else:
        forget(MASTER, *ROLLUPS)
        inputs = Inputs(spark, _inputs_folder(store))
        ts = F.col(TS)
        outside = (ts < ts_literal(PERIOD_START)) | (ts >= ts_literal(PERIOD_END))
        master, metrics = _store_observed(spark, inputs.build_master(), master_path,
                                          built_from=fingerprint, violations=F.count_if(outside))
        record(MASTER, int(metrics["rows"]), int(metrics["violations"]))
    checkpoint_dir(spark)
    summaries: dict[str, DataFrame] = {}
    for name in ROLLUPS:
        if finished(name, [f"{store}/{name}"]):
            continue
        forget(name)
        kind, grain = name.rsplit("_", 1)
        if grain not in summaries:
            summaries[grain] = ro.bucket_summary(master, grain).checkpoint(eager=True)
        table = ro.from_summary(summaries[grain])[kind]
        record(name, _store_and_count(spark, table, f"{store}/{name}")[1])
    violations = done[MASTER][1]
    if violations:
        log.warning("period test failed: %d master rows lie outside the period", violations)
    else:
        log.info("period test passed")
    return ([(LOAD, done[LOAD][0]), (MASTER, done[MASTER][0])]
            + [(name, done[name][0]) for name in ROLLUPS] + [(PERIOD_TEST, violations)])


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the weekly refresh; one row per output with its row count."""
    return spark.createDataFrame(run_full_refresh(spark, root), COUNTS_SCHEMA)


def incomplete_outputs(spark: SparkSession, root: str) -> list[str]:
    """Outputs of the refresh that are missing or were left uncommitted."""
    store = storage_root(spark, root)
    return [p for p in _refresh_outputs(store) if not table_is_complete(spark, p)]


def refresh_after_interruption(spark: SparkSession, root: str) -> DataFrame:
    """Restart a refresh that stopped midway.

    Outputs a stopped run left missing or uncommitted are reported, then the
    refresh resumes: steps the stopped run completed for the same input rows
    are kept, every other output is rebuilt with whole-table replacement, so
    no table keeps rows of a partial write or mixes runs.
    """
    partial = incomplete_outputs(spark, root)
    if partial:
        log.warning("replacing %d incomplete outputs: %s", len(partial), ", ".join(partial))
    return spark.createDataFrame(run_full_refresh(spark, root, resume=True), COUNTS_SCHEMA)


# ------------------------------------------------------------ month partitions

def _with_month(master: DataFrame) -> DataFrame:
    return master.withColumn("month_start", month_start(TS))


def master_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store the master partitioned by settlement month; rows per month of the stored table."""
    inputs = Inputs(spark, root)
    path = inputs.table_path("master_by_month")
    replace_table(_with_month(inputs.master()), path, ["month_start"])
    return read_table(spark, path).groupBy("month_start").agg(F.count(F.lit(1)).alias("n_rows"))


def multiset_changes(previous: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Per row value (NULLs equal): copies in ``previous`` and in ``current``.

    One aggregation over both versions tagged with their side; no join.
    """
    tagged = (previous.select(*columns, F.lit(1).alias("_p"), F.lit(0).alias("_c"))
              .unionByName(current.select(*columns, F.lit(0).alias("_p"), F.lit(1).alias("_c"))))
    return tagged.groupBy(*columns).agg(F.sum("_p").alias("n_previous"), F.sum("_c").alias("n_current"))


def master_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows added and removed per month between the stored master and a rebuild."""
    inputs = Inputs(spark, root)
    current = inputs.build_master()
    path = inputs.table_path(MASTER)
    if table_is_complete(spark, path):
        previous = read_table(spark, path).select(*MASTER_COLUMNS)
    else:
        previous = spark.createDataFrame([], current.schema)
    changes = multiset_changes(previous, current, MASTER_COLUMNS)
    return (changes.groupBy(month_start(TS).alias("month_start")).agg(
        F.sum("n_previous").alias("n_previous"), F.sum("n_current").alias("n_current"),
        F.sum(F.greatest(F.col("n_current") - F.col("n_previous"), F.lit(0))).alias("n_added"),
        F.sum(F.greatest(F.col("n_previous") - F.col("n_current"), F.lit(0))).alias("n_removed"))
        .select("month_start", *[F.col(c).cast("bigint") for c in ("n_previous", "n_current", "n_added", "n_removed")]))


def month_fingerprints(readings: DataFrame) -> DataFrame:
    """Per month: row count and two order-free sums of 64-bit row hashes.

    Equal fingerprints mean equal multisets of rows except with negligible
    probability.  Computing them is a scan with partial aggregation: no rows
    move, only one row per month and task.
    """
    h1 = F.xxhash64(*READING_COLUMNS).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *READING_COLUMNS).cast("decimal(38,0)")
    return readings.groupBy("month_start").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"),
                                              F.sum(h2).alias("h2"))


def incremental_master_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored month-partitioned master up to date with changed reading extracts.

    A fingerprint of each month's stitched readings is stored beside the master.  Months whose
    current fingerprint differs (added, removed or changed readings) are built from the extracts and
    replaced by dynamic partition overwrite; other months are neither read again nor written.  The
    master of a month depends only on that month's readings, so this equals a full rebuild when only
    the extracts changed.  Each replaced month also gets a row without a time, which readers leave
    out: it lets a month be replaced that has no master rows any more.
    """
    inputs = Inputs(spark, root)
    master_path = inputs.table_path("incremental/master")
    prints_path = inputs.table_path("incremental/fingerprints")
    current = inputs.readings().withColumn("month_start", month_start(TS))
    prints = stored(month_fingerprints(current))
    whole = all(table_is_complete(spark, p) for p in (master_path, prints_path))
    previous = read_table(spark, prints_path) if whole else prints.limit(0)
    same = (F.col("p.n").eqNullSafe(F.col("c.n")) & F.col("p.h1").eqNullSafe(F.col("c.h1"))
            & F.col("p.h2").eqNullSafe(F.col("c.h2")))
    changed = [r[0] for r in previous.alias("p").join(
        prints.alias("c"), F.col("p.month_start").eqNullSafe(F.col("c.month_start")), "full_outer")
        .filter(~same).select(F.coalesce("c.month_start", "p.month_start")).collect()]
    months = [m for m in changed if m is not None]
    if months or not whole:
        fresh = _with_month(demand_price_elasticity(
            inputs.agreements, inputs.estimates, inputs.profiles,
            current.filter(F.col("month_start").isin(months)).select(*READING_COLUMNS)))
        marks = spark.createDataFrame([(m,) for m in months], "month_start date")
        fresh = fresh.unionByName(marks, allowMissingColumns=True)
        if whole:
            replace_partitions(fresh, master_path, ["month_start"])
        else:
            replace_table(fresh, master_path, ["month_start"])
    if changed or not whole:
        replace_table(prints, prints_path)
    return read_table(spark, master_path).filter(F.col(TS).isNotNull()).select(*MASTER_COLUMNS)


# ------------------------------------------------------------------- merging

def merge_extract(spark: SparkSession, path: str, extract: DataFrame) -> int:
    """Insert the extract's rows that the stored readings lack (all three columns, NULLs equal).

    Nothing is updated or deleted.  A repeat has the same time, hence the same month, so only the
    months that the extract touches are read.  The rows to insert are stored before the append, so
    the append never reads the folder it writes.  Merging the same extract again inserts nothing.
    """
    new = extract.select(*READING_COLUMNS).distinct().withColumn("month_start", month_start(TS))
    months = [r[0] for r in new.select("month_start").distinct().collect()]
    touched = F.col("month_start").isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col("month_start").isNull()
    held = read_table(spark, path)
    by_month = ["month_start"] if "month_start" in held.columns else []
    if not by_month:
        held = held.withColumn("month_start", month_start(TS))
    same = F.lit(True)
    for c in READING_COLUMNS:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}"))
    missing = new.alias("n").join(held.filter(touched).alias("s"), same, "left_anti").select(*READING_COLUMNS, *by_month)
    with temporarily_stored(missing) as to_insert:
        n = to_insert.count()
        if n:
            append_table(to_insert, path, by_month)
    return n


def readings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the four extracts in delivery order into the stored readings, which begin empty."""
    inputs = Inputs(spark, root)
    path = inputs.table_path("readings_merge")
    if not table_is_complete(spark, path):
        replace_table(spark.createDataFrame([], "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, "
                                                "smart_meter_consumption double, month_start date"), path, ["month_start"])
    for name in READING_SHARDS:
        shard = inputs.shards[name]
        if name in SHARD_CUTOFFS:
            shard = trim_shard(shard, SHARD_CUTOFFS[name])
        merge_extract(spark, path, shard)
    return read_table(spark, path).select(*READING_COLUMNS)


# ---------------------------------------------------------- refreshes from the master

def _store_rollups(spark: SparkSession, master: DataFrame, store: str) -> list[tuple[str, int]]:
    """Store the eight roll-ups of ``master``; each with its row count."""
    counts = []
    for grain in (ro.DAILY, ro.WEEKLY):
        tables = ro.from_summary(stored(ro.bucket_summary(master, grain)))
        counts += [(f"{kind}_{grain}", _store_and_count(spark, table, f"{store}/{kind}_{grain}")[1])
                   for kind, table in tables.items()]
    return counts


def refresh_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Renew the eight roll-ups from the stored master, rebuilding that only if its inputs changed."""
    inputs = Inputs(spark, root)
    if inputs.stored_master() is None:
        replace_table(inputs.build_master(), inputs.table_path(MASTER), built_from=inputs.fingerprint)
    return spark.createDataFrame(_store_rollups(spark, inputs.stored_master(), inputs.store), COUNTS_SCHEMA)


def tested_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the master, test its period, and build the roll-ups only if the test passes.

    Returns each step with its outcome; a failed test is also logged as an error, and leaves
    roll-ups of earlier runs as they were.
    """
    inputs = Inputs(spark, root)
    master, count = _store_and_count(spark, inputs.build_master(), inputs.table_path(MASTER), built_from=inputs.fingerprint)
    violations = ro.period_violations(master).count()
    steps = [(MASTER, "success", count), (PERIOD_TEST, "failure" if violations else "success", violations)]
    if violations:
        log.error("period test failed: %d master rows lie outside the period", violations)
        steps += [(name, "skipped", None) for name in ROLLUPS]
    else:
        steps += [(name, "success", n) for name, n in _store_rollups(spark, master, inputs.store)]
    return spark.createDataFrame(steps, "step string, outcome string, row_count bigint")
