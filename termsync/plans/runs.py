"""Running the sync job: run-mode lookup, audit and update runs, repeated runs.

An audit run ('A') computes and records everything and publishes nothing. An
update run ('U') also publishes the new comment table as a new version, but only
when something changed. Any failure before the commit leaves the previous
version current. Only the run mode and the one totals row come back to Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termsync.functions.text import stamp_user
from termsync.operators.changes import control_totals
from termsync.plans.config import SyncConfig
from termsync.plans.report import render_report
from termsync.plans.sync import apply_changes, reconcile
from termsync.sources.store import RunOutputs, VersionStore
from termsync.sources.tables import SyncTables

MODES = ("A", "U")


class RunModeError(ValueError):
    """The run has no usable run mode."""


def resolve_run_params(params: DataFrame, defs: DataFrame, job: str = "WDCSYNC",
                       param_no: str = "01") -> DataFrame:
    """Run mode and status of every run of ``job``: ok, missing, ambiguous or invalid.

    A run's candidates are its parameter rows joined to the matching definitions
    (a parameter defined twice repeats the row). Exactly one candidate gives the
    trimmed value as mode, 'ok' when it is exactly A or U.
    """
    runs = params.filter(F.col("job") == job).select("run_id").distinct()
    wanted = defs.filter((F.col("job") == job) & (F.col("param_no") == param_no)).select("job", "param_no")
    cand = (params.filter((F.col("job") == job) & (F.col("param_no") == param_no))
            .join(wanted, ["job", "param_no"], "inner"))
    trimmed = F.trim(F.col("param_value"))
    per_run = cand.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)).alias("_mode"))
    joined = runs.join(per_run, "run_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    mode = F.when(n == 1, F.col("_mode"))
    status = (F.when(n == 0, "missing").when(n > 1, "ambiguous")
              .when(mode.isin(*MODES), "ok").otherwise("invalid"))
    return joined.select("run_id", mode.alias("mode"), status.alias("status"))


def run_mode(modes: DataFrame, run_id: int) -> str:
    """The usable mode of one run, or RunModeError before anything is written."""
    rows = modes.filter(F.col("run_id") == run_id).collect()
    if not rows:
        raise RunModeError(f"run {run_id} has no parameters")
    if rows[0]["status"] != "ok":
        raise RunModeError(f"run {run_id}: run mode is {rows[0]['status']} ({rows[0]['mode']!r})")
    return rows[0]["mode"]


def session_user(spark: SparkSession) -> str:
    return spark.sql("SELECT current_user() AS u").first()["u"]


@dataclass
class RunResult:
    run_id: int
    mode: str
    totals: dict
    published: bool
    version: Row | None


def record_run(plan, outputs: RunOutputs, run_id: int, job: str, started: datetime,
               ended: datetime | None, base_version: int | None) -> dict:
    """Compute the plan once, write its change log, rejects, totals and report, commit them.

    The heavy plan runs in one job (its change log and rejects are written
    together); totals and report are computed from what was written.
    """
    attempt = outputs.new_attempt(run_id)
    outputs.write_records(attempt, plan.pinned().records())
    records = plan.tables.comments.sparkSession.read.schema(
        "kind string, action string, student_id long, external_id string, student_name string, "
        "level_code string, term_code string, comment_text string, error string, attempts long"
    ).parquet(f"{attempt}/records")
    changes = records.filter(F.col("kind") == "change").drop("kind", "error", "attempts")
    rejects = records.filter(F.col("kind") == "reject").drop("kind")
    totals_df = control_totals(changes, rejects)
    outputs.write_totals(attempt, totals_df)
    totals = outputs.spark.read.parquet(f"{attempt}/totals").first().asDict()
    lines = render_report(changes, rejects, totals, job, run_id, started, ended or datetime.now())
    outputs.write_report(attempt, lines)
    outputs.commit(run_id, attempt, base_version)
    return totals


def run_sync(tables: SyncTables, outputs: RunOutputs, run_id: int, mode: str,
             config: SyncConfig | None = None, store: VersionStore | None = None,
             user: str | None = None, run_ts: datetime | None = None,
             ended: datetime | None = None) -> RunResult:
    """One sync run in audit ('A') or update ('U') mode.

    In update mode the comment table is the store's current version, and a run
    that already published returns without writing. Any other rerun is computed
    again from the inputs as they are now, and its outputs replace the earlier ones.
    """
    config = config or SyncConfig()
    if mode not in MODES:
        raise RunModeError(f"run mode must be A or U, not {mode!r}")
    spark = tables.comments.sparkSession
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    user = stamp_user(user if user is not None else session_user(spark), config.user_width)
    base = None
    if mode == "U":
        if store is None:
            raise ValueError("an update run needs a version store")
        done = store.published_by(run_id, outputs.writer)
        if done is not None:
            totals = outputs.totals(run_id).first().asDict()
            return RunResult(run_id, mode, totals, True, done)
        base = store.current()
        tables = tables.replace(comments=store.read(base), raw_comments=store.read_raw(base))
    totals = record_run(reconcile(tables, config), outputs, run_id, config.job, run_ts, ended,
                        base["version"] if base is not None else None)
    if mode == "A" or totals["processed"] == 0:
        return RunResult(run_id, mode, totals, False, store.current() if store else None)
    changes = outputs.changes(run_id)
    entry = store.publish_changed(changes, lambda comments: apply_changes(
        comments, changes, user, run_ts, config.delete_rules), run_id, outputs.writer)
    return RunResult(run_id, mode, totals, True, entry)


def run_job(spark: SparkSession, tables: SyncTables, params: DataFrame, defs: DataFrame,
            outputs: RunOutputs, run_id: int, store: VersionStore | None = None,
            config: SyncConfig | None = None, user: str | None = None,
            run_ts: datetime | None = None) -> RunResult:
    """Resolve the run's mode from its parameters, then run it; fails before any write."""
    config = config or SyncConfig()
    mode = run_mode(resolve_run_params(params, defs, config.job, config.mode_param), run_id)
    return run_sync(tables, outputs, run_id, mode, config, store, user, run_ts)


def runs_until_stable(tables: SyncTables, store: VersionStore, outputs: RunOutputs, first_run_id: int,
                      config: SyncConfig | None = None, user: str | None = None,
                      run_ts: datetime | None = None, max_runs: int = 5) -> list[RunResult]:
    """Update runs one after another until one changes nothing, at most ``max_runs``."""
    results = []
    for k in range(max_runs):
        result = run_sync(tables, outputs, first_run_id + k, "U", config, store, user, run_ts)
        results.append(result)
        if result.totals["processed"] == 0:
            break
    return results
