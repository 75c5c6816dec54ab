"""Every job of the library as a function of ``(spark, root)``.

``root`` is a folder holding the input tables as ``<name>.parquet``. Jobs that
write (run outputs, published versions, typed tables) write under a fresh folder
inside the session's shared checkpoint folder and return what they read back.
Run-level constants (user, run time, cutoffs, seed) are fixed here so reruns are
reproducible.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.functions.text import stamp_user
from termsync.operators.changes import multiset_diff
from termsync.operators.history import validity_ranges
from termsync.operators.ordering import change_order, number_rows
from termsync.plans import approx, insights
from termsync.plans.backlog import backlog_by_month
from termsync.plans.config import NULL_LEVEL_RULE, SyncConfig, unknown_term_rule
from termsync.plans.incremental import audit_drift, changes_since
from termsync.plans.repair import restore_unrelated
from termsync.plans.runs import (RunModeError, resolve_run_params, run_job, run_sync, runs_until_stable as repeat_runs)
from termsync.plans.sync import (LOG_COLS, desired_state, latest_withdrawals, observed_state, reconcile,
                                 stamped_inserts)
from termsync.plans.transcripts import TRANSCRIPT, changed_transcripts
from termsync.session import new_work_dir, written
from termsync.sources import tables as T
from termsync.sources.store import RunOutputs, VersionStore

RUN_USER = "sync_tester"
RUN_TS = datetime(2026, 1, 2, 3, 4, 5)
BACKFILL_CUTOFF = "201010"
INCREMENTAL_SINCE = datetime(2026, 6, 30, 0, 0, 0)
AUDITED = datetime(2026, 6, 30, 0, 0, 0)
ISSUED = datetime(2026, 6, 30, 0, 0, 0)
SYNC_ACCOUNT = "BATCH_SYNC"
REPAIRED_RUN_TS = datetime(2027, 1, 1, 0, 0, 0)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17
CONFIG = SyncConfig()


def sync_tables(spark: SparkSession, root: str) -> T.SyncTables:
    return T.read_sync_tables(spark, root)


def _plan(spark: SparkSession, root: str, config: SyncConfig = CONFIG):
    return reconcile(sync_tables(spark, root), config)


def _pinned_plan(spark: SparkSession, root: str, *names: str):
    """The plan with the intermediates that several of its outputs share written once."""
    return reconcile(sync_tables(spark, root), CONFIG).pinned(*names)


def _modes(spark: SparkSession, root: str) -> DataFrame:
    return resolve_run_params(T.read_table(spark, root, "run_params"), T.read_table(spark, root, "param_defs"),
                              CONFIG.job, CONFIG.mode_param)


def pick_run(spark: SparkSession, root: str, mode: str | None = None) -> int:
    """The latest usable run of the sync job (with the given mode); RunModeError if there is none."""
    ok = _modes(spark, root).filter(F.col("status") == "ok")
    if mode is not None:
        ok = ok.filter(F.col("mode") == mode)
    row = ok.agg(F.max("run_id").alias("r")).first()
    if row["r"] is None:
        raise RunModeError(f"no run of {CONFIG.job} has a usable run mode" + (f" {mode}" if mode else ""))
    return int(row["r"])


def open_stores(spark: SparkSession, root: str, label: str) -> tuple[VersionStore, RunOutputs]:
    work = new_work_dir(spark, label)
    store = VersionStore(spark, f"{work}/comments")
    store.ensure_base(T.table_path(root, "comments"))
    return store, RunOutputs(spark, f"{work}/runs")


# Loading ---------------------------------------------------------------------------------

def _write_and_read(spark: SparkSession, df: DataFrame, label: str, schema) -> DataFrame:
    path = f"{new_work_dir(spark, label)}/table"
    T.write_typed(df, path)
    return spark.read.schema(schema).parquet(path)


def load_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    good, bad = T.load_withdrawals(T.read_table(spark, root, "withdrawals"))
    work = new_work_dir(spark, "load-withdrawals")
    T.write_typed(bad, f"{work}/quarantine")
    T.write_typed(good, f"{work}/table")
    return spark.read.schema(T.WITHDRAWALS).parquet(f"{work}/table")


def load_comments(spark: SparkSession, root: str) -> DataFrame:
    good, bad = T.load_comments(T.read_table(spark, root, "comments"))
    work = new_work_dir(spark, "load-comments")
    T.write_typed(T.comment_null_violations(bad), f"{work}/quarantine")
    T.write_typed(good, f"{work}/table")
    return spark.read.schema(T.COMMENTS).parquet(f"{work}/table")


def load_identities(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, T.read_table(spark, root, "identities"), "load-identities", T.IDENTITIES)


def load_levels(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, T.read_table(spark, root, "levels"), "load-levels", T.LEVELS)


def load_run_params(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "load-run-params")
    T.write_typed(T.read_table(spark, root, "param_defs"), f"{work}/param_defs")
    T.write_typed(T.read_table(spark, root, "run_params"), f"{work}/run_params")
    return spark.read.schema(T.RUN_PARAMS).parquet(f"{work}/run_params")


def comment_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return T.comment_null_violations(T.read_table(spark, root, "comments"))


# Data quality ----------------------------------------------------------------------------


def level_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    return validity_ranges(T.read_table(spark, root, "levels"))


# Sync state ------------------------------------------------------------------------------

def latest_withdrawal_per_term(spark: SparkSession, root: str) -> DataFrame:
    return latest_withdrawals(T.read_table(spark, root, "withdrawals"))


def desired_withdrawal_comments(spark: SparkSession, root: str) -> DataFrame:
    return desired_state(T.read_scoped(spark, root, "withdrawals", "term_code", CONFIG.cutoff), CONFIG.cutoff)


def observed_withdrawal_comments(spark: SparkSession, root: str) -> DataFrame:
    return observed_state(T.read_scoped(spark, root, "comments", "term_code", CONFIG.cutoff), CONFIG.prefix,
                          CONFIG.cutoff)


def missing_withdrawal_comments(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).missing_before_deletes


def stale_withdrawal_comments(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).stale


def current_identities(spark: SparkSession, root: str) -> DataFrame:
    return insights.current_identities(T.read_table(spark, root, "identities"))


def student_display_names(spark: SparkSession, root: str) -> DataFrame:
    return insights.student_display_names(T.read_table(spark, root, "identities"), CONFIG.name_width)


def level_as_of_term(spark: SparkSession, root: str) -> DataFrame:
    return insights.level_as_of_term(desired_withdrawal_comments(spark, root), T.read_table(spark, root, "levels"))


def comments_in_stale_groups(spark: SparkSession, root: str) -> DataFrame:
    return insights.comments_in_stale_groups(_plan(spark, root))


def plan_deletes(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).deletes


def comments_after_deletes(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).kept


def plan_inserts(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).inserts


def insert_attempt_counts(spark: SparkSession, root: str) -> DataFrame:
    return insights.insert_attempt_counts(_plan(spark, root))


def reconcile_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).rejects


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).totals


def stamped_insert_rows(spark: SparkSession, root: str) -> DataFrame:
    return stamped_inserts(_plan(spark, root).inserts, stamp_user(RUN_USER), RUN_TS)


# Runs ------------------------------------------------------------------------------------

def resolve_run_mode(spark: SparkSession, root: str) -> DataFrame:
    return _modes(spark, root)


def reconcile_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Audit run: records change log, rejects, totals and report; publishes nothing."""
    _, outputs = open_stores(spark, root, "audit")
    run_id = pick_run(spark, root, "A")
    run_sync(sync_tables(spark, root), outputs, run_id, "A", CONFIG, None, RUN_USER, RUN_TS, RUN_TS)
    return outputs.changes(run_id).select(*LOG_COLS)


def reconcile_update_run(spark: SparkSession, root: str) -> DataFrame:
    """Update run: publishes the new comment table as a new version when anything changed."""
    store, outputs = open_stores(spark, root, "update")
    run_id = pick_run(spark, root, "U")
    run_sync(sync_tables(spark, root), outputs, run_id, "U", CONFIG, store, RUN_USER, RUN_TS, RUN_TS)
    return store.read()


def run_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """The job's entry point for its latest usable run: one status row."""
    store, outputs = open_stores(spark, root, "job")
    run_id = pick_run(spark, root)
    result = run_job(spark, sync_tables(spark, root), T.read_table(spark, root, "run_params"),
                     T.read_table(spark, root, "param_defs"), outputs, run_id, store, CONFIG,
                     RUN_USER, RUN_TS)
    return outputs.totals(run_id).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(result.mode).alias("mode"),
        "inserted", "deleted", "errors", F.lit(result.published).alias("published"))


def write_run_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Record an audit run twice under the same id; the second replaces the first."""
    _, outputs = open_stores(spark, root, "outputs")
    run_id = pick_run(spark, root, "A")
    for _ in range(2):
        run_sync(sync_tables(spark, root), outputs, run_id, "A", CONFIG, None, RUN_USER, RUN_TS, RUN_TS)
    return outputs.changes(run_id).select(F.lit(run_id).cast("bigint").alias("run_id"), *LOG_COLS)


def render_run_report(spark: SparkSession, root: str) -> DataFrame:
    _, outputs = open_stores(spark, root, "report")
    run_id = pick_run(spark, root, "A")
    run_sync(sync_tables(spark, root), outputs, run_id, "A", CONFIG, None, RUN_USER, RUN_TS, RUN_TS)
    return outputs.report_lines(run_id)


def ordered_change_log(spark: SparkSession, root: str) -> DataFrame:
    changes = _pinned_plan(spark, root, "pairs").changes
    return number_rows(changes, change_order()).select("line_no", *LOG_COLS)


def reconcile_with_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root, CONFIG.with_cutoff(BACKFILL_CUTOFF)).changes


def incremental_reconcile_since(spark: SparkSession, root: str) -> DataFrame:
    """Change log of the student-terms touched after a time, from their full history."""
    return changes_since(sync_tables(spark, root), INCREMENTAL_SINCE, CONFIG)


def audit_update_drift(spark: SparkSession, root: str) -> DataFrame:
    """What an update run would now do differently than an earlier audit run showed."""
    return audit_drift(sync_tables(spark, root), AUDITED, CONFIG)


def reconcile_with_write_rules(spark: SparkSession, root: str) -> DataFrame:
    """Update run that writes only for known terms and levels and deletes only withdrawal comments.

    Returns every change attempted, whether it was applied, and why not.
    """
    store, outputs = open_stores(spark, root, "rules")
    config = replace(
        CONFIG, insert_rules=(NULL_LEVEL_RULE, unknown_term_rule(T.read_table(spark, root, "terms"))),
        delete_rules=((~F.contains(F.col("comment_text"), F.lit(CONFIG.prefix)), "not a withdrawal comment"),))
    run_sync(sync_tables(spark, root), outputs, 1, "U", config, store, RUN_USER, RUN_TS, RUN_TS)
    applied = outputs.changes(1).select(*LOG_COLS, F.lit(True).alias("applied"), F.lit(0).cast("bigint").alias("errors"),
                                        F.lit(None).cast("string").alias("reason"))
    refused = outputs.rejects(1).select(*LOG_COLS, F.lit(False).alias("applied"), F.col("attempts").alias("errors"),
                                        F.col("error").alias("reason"))
    return applied.unionByName(refused)


def restore_unrelated_comments(spark: SparkSession, root: str) -> DataFrame:
    """An update run, then the comments it deleted that have nothing to do with withdrawals put back."""
    store, outputs = open_stores(spark, root, "restore")
    before = store.current()
    run_sync(sync_tables(spark, root), outputs, 1, "U", CONFIG, store, SYNC_ACCOUNT, REPAIRED_RUN_TS, REPAIRED_RUN_TS)
    return store.read(restore_unrelated(store, before, outputs.changes(1), 1, CONFIG))


def comment_version_diff(spark: SparkSession, root: str) -> DataFrame:
    before = T.read_table(spark, root, "comments")
    after = reconcile_update_run(spark, root)
    return multiset_diff(before, after)


def second_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit change log computed on the output of a first update run."""
    store, outputs = open_stores(spark, root, "second")
    run_id = pick_run(spark, root, "U")
    tables = sync_tables(spark, root)
    run_sync(tables, outputs, run_id, "U", CONFIG, store, RUN_USER, RUN_TS, RUN_TS)
    after = tables.replace(comments=store.read(), raw_comments=store.read_raw())
    return reconcile(after, CONFIG).changes


def runs_until_stable(spark: SparkSession, root: str) -> DataFrame:
    store, outputs = open_stores(spark, root, "stable")
    results = repeat_runs(sync_tables(spark, root), store, outputs, 1, CONFIG, RUN_USER, RUN_TS)
    parts = [outputs.totals(r.run_id).select(F.lit(k + 1).cast("int").alias("run_no"),
                                             "inserted", "deleted", "errors")
             for k, r in enumerate(results)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_inserts_without_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only repair, published as a new version only when rows were inserted."""
    store, _ = open_stores(spark, root, "merge")
    plan = _pinned_plan(spark, root, "state")
    merged, inserted = insights.merge_inserts_without_deletes(plan, stamp_user(RUN_USER), RUN_TS)
    if inserted.limit(1).count() > 0:
        store.publish(merged, pick_run(spark, root, "U"), writer="insert-repair")
    return store.read()


# Explanations ----------------------------------------------------------------------------

def term_sync_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.term_sync_summary(_plan(spark, root))


def student_term_sync_status(spark: SparkSession, root: str) -> DataFrame:
    return insights.student_term_sync_status(_plan(spark, root))


def sync_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    return backlog_by_month(T.read_table(spark, root, "withdrawals"), T.read_table(spark, root, "comments"), CONFIG)


def comment_format_audit(spark: SparkSession, root: str) -> DataFrame:
    comments = T.read_scoped(spark, root, "comments", "term_code", CONFIG.cutoff)
    return insights.comment_format_audit(comments, CONFIG.cutoff, CONFIG.prefix)


def unrelated_comments_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return insights.unrelated_comments_at_risk(_plan(spark, root))


def null_comment_churn_groups(spark: SparkSession, root: str) -> DataFrame:
    return insights.null_comment_churn_groups(_plan(spark, root))


def skipped_without_identity(spark: SparkSession, root: str) -> DataFrame:
    return insights.skipped_without_identity(_plan(spark, root))


def withdrawals_without_level(spark: SparkSession, root: str) -> DataFrame:
    return insights.withdrawals_without_level(_plan(spark, root))


def deleted_comment_authors(spark: SparkSession, root: str) -> DataFrame:
    return insights.deleted_comment_authors(_plan(spark, root))


def change_log_by_term_level(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return insights.change_log_by_term_level(plan.changes, plan.rejects)


def comment_level_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return insights.comment_level_mismatch(T.read_scoped(spark, root, "comments", "term_code", CONFIG.cutoff),
                                           T.read_table(spark, root, "levels"), CONFIG.cutoff, CONFIG.prefix)


def comment_activity_by_user(spark: SparkSession, root: str) -> DataFrame:
    return insights.comment_activity_by_user(T.read_table(spark, root, "comments"), CONFIG.prefix)


# Approximate figures ---------------------------------------------------------------------

def approx_students_missing_per_term(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_students_missing_per_term(_plan(spark, root).missing_before_deletes)


def approx_withdrawal_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_withdrawal_lag_quantiles(T.read_table(spark, root, "withdrawals"))


def approx_frequent_comment_texts(spark: SparkSession, root: str) -> DataFrame:
    comments = T.read_scoped(spark, root, "comments", "term_code", CONFIG.cutoff)
    return approx.frequent_comment_texts(comments, CONFIG.cutoff)


def approx_students_per_user(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_students_per_user(T.read_table(spark, root, "comments"))


def sample_changes_for_review(spark: SparkSession, root: str) -> DataFrame:
    key = ["action", "student_id", "level_code", "term_code", "comment_text"]
    return approx.sample_rows(_plan(spark, root).changes, key, SAMPLE_FRACTION, SAMPLE_SEED)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and globals()[name].__module__ == __name__]
