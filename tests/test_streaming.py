"""Streaming jobs over a few made-up rows that arrive in two files."""

from datetime import date, datetime

import pytest

from builders import GOOD, TS, comment, identity, level, tables, withdrawal
from termsync.functions.text import WITHDRAWAL_PREFIX
from termsync.session import new_work_dir
from termsync.sources.store import RunOutputs, VersionStore
from termsync.streaming import withdrawals as W
from termsync.streaming.sync import continuous_sync

FIRST = [withdrawal(student=1), withdrawal(student=2), withdrawal(1, date(2015, 9, 1), student=3)]
SECOND = [withdrawal(2, date(2015, 10, 1), student=1), withdrawal(student=2), withdrawal(2, student=3),
          withdrawal(1, date(2015, 12, 31), student=4)]
COMMENTS = [comment(GOOD, student=1), comment(GOOD, student=3, user="BATCH_SYNC"), comment("Honor roll", student=5)]


@pytest.fixture
def work(spark):
    return new_work_dir(spark, "test-stream")


def arrivals(spark, work):
    for rows in (FIRST, SECOND):
        tables(spark, withdrawals=rows).withdrawals.coalesce(1).write.mode("append").parquet(f"{work}/in")
    return W.withdrawal_stream(spark, f"{work}/in")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_comments_follow_the_latest_version(spark, work):
    log = W.EmissionLog(spark, f"{work}/log")
    comments = tables(spark, comments=COMMENTS).comments
    W.maintain_missing(arrivals(spark, work), comments, log, f"{work}/ckpt", "201240", WITHDRAWAL_PREFIX).awaitTermination()
    assert rows_of(W.read_missing(log)) == [(1, "201510", "01-Oct-2015"), (2, "201510", "28-Sep-2015"),
                                            (4, "201510", "31-Dec-2015")]


def test_daily_counts_ignore_repeated_deliveries(spark, work):
    log = W.EmissionLog(spark, f"{work}/log")
    W.maintain_daily_counts(arrivals(spark, work), log, f"{work}/ckpt").awaitTermination()
    assert rows_of(W.read_daily_counts(log)) == [(TS.date(), "201510", 6, 4)]


def test_late_arrivals_count_versions_past_the_limit(spark, work):
    log = W.EmissionLog(spark, f"{work}/log")
    W.maintain_late_arrivals(arrivals(spark, work), log, f"{work}/ckpt", 93).awaitTermination()
    assert rows_of(W.read_late_arrivals(log)) == [("201510", 4, 122)]


def test_hourly_comment_writes(spark, work):
    log = W.EmissionLog(spark, f"{work}/log")
    tables(spark, comments=COMMENTS).comments.write.parquet(f"{work}/in")
    W.maintain_hourly_comment_writes(W.comment_stream(spark, f"{work}/in"), log, f"{work}/ckpt").awaitTermination()
    assert rows_of(W.read_hourly_comment_writes(log)) == [(datetime(2016, 1, 1), "UG", 3, 1)]


def test_results_keep_their_types_before_the_first_batch(spark, work):
    log = W.EmissionLog(spark, f"{work}/none-yet")
    assert dict(W.read_latest(log).dtypes)["effective_date"] == "date"
    assert W.read_missing(log).count() == 0


def test_continuous_sync_ends_at_the_latest_dates(spark, work):
    students = range(1, 6)
    t = tables(spark, comments=COMMENTS, identities=[identity(s) for s in students],
               levels=[level(student=s) for s in students])
    t.comments.write.parquet(f"{work}/source")
    store = VersionStore(spark, f"{work}/comments")
    store.ensure_base(f"{work}/source")
    continuous_sync(arrivals(spark, work), t.identities, t.levels, store, RunOutputs(spark, f"{work}/runs"),
                    W.EmissionLog(spark, f"{work}/history"), f"{work}/ckpt", "tester").awaitTermination()
    assert rows_of(store.read().select("student_id", "comment_text")) == [
        (1, "Withdrawal Date 01-Oct-2015"), (2, GOOD), (3, GOOD), (4, "Withdrawal Date 31-Dec-2015"), (5, "Honor roll")]
