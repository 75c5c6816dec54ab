"""Work that a job needs in several places is done once; all rows are made up for the tests."""

import os

import builders as B

from termsync import queries as Q
from termsync.plans.sync import reconcile
from termsync.sources.store import VersionStore
from termsync.sources.tables import WITHDRAWALS
from termsync.streaming import withdrawals as W


def test_stream_works_out_shown_values_once(spark, tmp_path, monkeypatch):
    kept, keep = [], W.written
    monkeypatch.setattr(W, "written", lambda df, label: kept.append(label) or keep(df, label))
    spark.createDataFrame([B.withdrawal(), B.withdrawal(student=2)], WITHDRAWALS).write.parquet(f"{tmp_path}/in")
    log = W.EmissionLog(spark, f"{tmp_path}/log")
    comments = B.tables(spark, comments=[B.comment(B.GOOD)]).comments
    W.maintain_missing(W.withdrawal_stream(spark, f"{tmp_path}/in"), comments, log, f"{tmp_path}/ckpt",
                       Q.CONFIG.cutoff, Q.CONFIG.prefix).awaitTermination()
    assert kept == ["observed"]
    assert [row["student_id"] for row in W.read_missing(log).collect()] == [2]


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_pairs_in_step_are_not_carried_along(spark):
    plan = reconcile(B.tables(spark, [B.withdrawal(), B.withdrawal(student=2), B.withdrawal(student=3)],
                              [B.comment(B.GOOD), B.comment(B.OLD, student=2)]))
    assert sorted(row["student_id"] for row in plan.pairs.collect()) == [2, 3]


def test_comment_texts_are_shuffled_once_for_the_deletes(spark):
    old = B.comment(B.OLD)
    plan = reconcile(B.tables(spark, [B.withdrawal()], [old, old, B.comment("Honor roll")], [B.identity()], [B.level()]))
    assert not [line for line in exchanges(plan.deletes) if "comment_text" in line]
    assert sorted(row["comment_text"] for row in plan.deletes.collect()) == ["Honor roll", B.OLD]


def test_versions_are_counted_only_for_refused_inserts(spark):
    twice = [B.withdrawal(), B.withdrawal(), B.withdrawal(seq=0), B.withdrawal(student=2)]
    plan = reconcile(B.tables(spark, twice, [], [B.identity(), B.identity(2)], [B.level(None), B.level(student=2)]))
    assert not [line for line in exchanges(plan.rejects) if "activity_ts" in line or "version" in line]
    assert [(row["student_id"], row["attempts"]) for row in plan.rejects.collect()] == [(1, 2)]


def test_totals_find_the_latest_version_without_sorting_all(spark):
    versions = [B.withdrawal(seq=0), B.withdrawal(), B.withdrawal(), B.withdrawal(student=2)]
    plan = reconcile(B.tables(spark, versions, [B.comment(B.OLD), B.comment(B.GOOD, student=2)],
                              [B.identity(), B.identity(2)], [B.level(None), B.level(student=2)]))
    assert "rank(" not in plan.totals._jdf.queryExecution().executedPlan().toString()
    assert plan.totals.first().asDict() == {"inserted": 0, "deleted": 1, "errors": 2, "processed": 1}


def test_run_outputs_are_stored_compactly(spark, tmp_path):
    store = VersionStore(spark, f"{tmp_path}/comments")
    entry = store.publish(B.tables(spark, comments=[B.comment(B.GOOD)]).comments, 1)
    assert all(".zstd." in os.path.basename(file) for file in store.read(entry).inputFiles())
