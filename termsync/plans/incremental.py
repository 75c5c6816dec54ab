"""Sync changes limited to the student-terms that were touched after a given time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.plans.config import SyncConfig
from termsync.plans.sync import KEY, LOG_COLS, reconcile
from termsync.session import new_work_dir
from termsync.sources.tables import SyncTables

CHANGE_KEY = ["action", "student_id", "level_code", "term_code", "comment_text"]


def touched_since(tables: SyncTables, since: datetime) -> tuple[SyncTables, DataFrame]:
    """(the tables with only the student-terms touched after ``since``, those student-terms).

    A student-term is touched by a withdrawal or comment recorded after ``since``. Its whole
    history stays. The student-terms are written once, since each table is narrowed by them.
    """
    spark, after = tables.comments.sparkSession, F.col("activity_ts") > F.lit(since).cast("timestamp_ntz")
    path = new_work_dir(spark, "touched")
    (tables.withdrawals.filter(after).select(*KEY).unionByName(tables.comments.filter(after).select(*KEY))
     .distinct().write.parquet(path))
    touched = spark.read.parquet(path)
    students = touched.select("student_id").distinct()
    by_pair = {n: getattr(tables, n).join(touched, KEY, "left_semi") for n in ("withdrawals", "comments")}
    by_student = {n: getattr(tables, n).join(students, "student_id", "left_semi") for n in ("identities", "levels")}
    raw = {f"raw_{n}": tables.raw[n].join(touched, KEY, "left_semi") for n in by_pair if n in tables.raw}
    return tables.replace(**by_pair, **by_student, **raw), touched


def changes_since(tables: SyncTables, since: datetime, config: SyncConfig) -> DataFrame:
    """The change log of the student-terms touched after ``since``."""
    return reconcile(touched_since(tables, since)[0], config).changes.select(*LOG_COLS)


def audit_drift(tables: SyncTables, audited: datetime, config: SyncConfig) -> DataFrame:
    """How the change log has moved since an audit run at the time ``audited``.

    ``drift`` is 'new' for a change that only a run over today's rows makes, and 'gone' for one
    that only the audit showed. Student-terms without later rows can't differ and are left out
    from the start.
    """
    narrowed, _ = touched_since(tables, audited)
    then = F.col("activity_ts") <= F.lit(audited).cast("timestamp_ntz")
    before = narrowed.replace(
        withdrawals=narrowed.withdrawals.filter(then), comments=narrowed.comments.filter(then),
        **{f"raw_{n}": narrowed.raw[n].filter(then) for n in ("withdrawals", "comments") if n in narrowed.raw})
    logs = [reconcile(t, config).changes.select(F.lit(drift).alias("drift"), *LOG_COLS)
            for drift, t in (("new", narrowed), ("gone", before))]
    rest = ["drift", "external_id", "student_name"]
    return (logs[0].unionByName(logs[1]).groupBy(*CHANGE_KEY)
            .agg(F.count("*").alias("logs"), F.first(F.struct(*rest)).alias("only"))
            .filter("logs = 1").select("*", "only.*").select("drift", *LOG_COLS))
