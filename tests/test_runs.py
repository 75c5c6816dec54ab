"""Run modes, audit and update runs, publishing and restarts (made-up data)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import GOOD, OLD, comment, identity, level, tables, withdrawal
from termsync.operators.changes import control_totals
from termsync.plans.config import SyncConfig
from termsync.plans.repair import restore_unrelated
from termsync.plans.runs import RunModeError, resolve_run_params, run_job, run_sync, runs_until_stable
from termsync.plans.sync import apply_changes, reconcile
from termsync.session import new_work_dir
from termsync.sources.store import RunOutputs, VersionStore
from termsync.sources.tables import COMMENTS, PARAM_DEFS, RUN_PARAMS, empty_as_null

TS = datetime(2026, 1, 2, 3, 4, 5)


def params(spark, rows):
    return empty_as_null(spark.createDataFrame(rows, RUN_PARAMS))


def defs(spark, rows=(("WDCSYNC", "01", "Run Mode"),)):
    return empty_as_null(spark.createDataFrame(list(rows), PARAM_DEFS))


def p(run, no, value):
    return ("WDCSYNC", run, no, value, TS)


def test_run_mode_statuses(spark):
    rows = [p(1, "01", " A "), p(2, "01", "U"), p(3, "01", "a"), p(4, "01", "AU"), p(5, "01", None),
            p(6, "02", "U"), p(7, "01", "A"), p(7, "01", "A"), p(8, "01", ""), ("OTHER", 9, "01", "A", TS)]
    got = {r["run_id"]: (r["mode"], r["status"]) for r in resolve_run_params(params(spark, rows), defs(spark)).collect()}
    assert got == {1: ("A", "ok"), 2: ("U", "ok"), 3: ("a", "invalid"), 4: ("AU", "invalid"),
                   5: (None, "invalid"), 6: (None, "missing"), 7: (None, "ambiguous"), 8: (None, "invalid")}


def test_parameter_defined_twice_makes_runs_ambiguous(spark):
    twice = defs(spark, [("WDCSYNC", "01", "Run Mode"), ("WDCSYNC", "01", "Mode")])
    got = resolve_run_params(params(spark, [p(1, "01", "A")]), twice).first()
    assert (got["mode"], got["status"]) == (None, "ambiguous")


def setup(spark, before):
    t = tables(spark, withdrawals=[withdrawal()], identities=[identity()], levels=[level()],
               comments=[comment(c) for c in before])
    work = new_work_dir(spark, "test-run")
    path = f"{work}/source"
    t.comments.write.parquet(path)
    store = VersionStore(spark, f"{work}/comments")
    store.ensure_base(path)
    return t, store, RunOutputs(spark, f"{work}/runs")


def test_audit_run_records_outputs_and_publishes_nothing(spark):
    t, store, outputs = setup(spark, [])
    result = run_sync(t, outputs, 5, "A", store=store, user="tester", run_ts=TS)
    assert result.totals == {"inserted": 1, "deleted": 0, "errors": 0, "processed": 1}
    assert not result.published and store.current()["version"] == 0
    assert [r["comment_text"] for r in outputs.changes(5).collect()] == [GOOD]


def test_update_run_publishes_a_new_version_only_with_changes(spark):
    t, store, outputs = setup(spark, [OLD])
    result = run_sync(t, outputs, 6, "U", store=store, user="tester", run_ts=TS)
    assert result.published and store.current()["version"] == 1
    rows = store.read().collect()
    assert [(r["comment_text"], r["user_id"], r["activity_ts"]) for r in rows] == [(GOOD, "TESTER", TS)]
    # the same run again publishes nothing new
    again = run_sync(t, outputs, 6, "U", store=store, user="tester", run_ts=TS)
    assert again.published and store.current()["version"] == 1
    # a later run finds nothing to do and keeps the version
    later = run_sync(t, outputs, 7, "U", store=store, user="tester", run_ts=TS)
    assert not later.published and later.totals["processed"] == 0 and store.current()["version"] == 1


def test_bad_run_mode_fails_before_any_write(spark):
    t, store, outputs = setup(spark, [OLD])
    with pytest.raises(RunModeError):
        run_job(spark, t, params(spark, [p(3, "01", "a")]), defs(spark), outputs, 3, store)
    assert outputs.latest(3) is None and store.current()["version"] == 0
    with pytest.raises(RunModeError):
        run_sync(t, outputs, 4, "X", store=store)


def test_failed_write_keeps_previous_version(spark):
    t, store, outputs = setup(spark, [OLD])
    broken = t.comments.withColumn("student_id", F.col("student_id") / F.lit(0))
    with pytest.raises(Exception):
        store.publish(broken.withColumn("student_id", F.col("student_id").cast("long")), 9)
    assert store.current()["version"] == 0
    assert [r["comment_text"] for r in store.read().collect()] == [OLD]


def test_restart_after_interrupted_publish_publishes_once(spark):
    t, store, outputs = setup(spark, [OLD])
    base = store.current()
    current = t.replace(comments=store.read(base))
    from termsync.plans.runs import record_run
    record_run(reconcile(current), outputs, 11, "WDCSYNC", TS, TS, base["version"])
    # the new version's rows are written but never committed
    store.write_version_data(apply_changes(current.comments, outputs.changes(11), "TESTER", TS), 1)
    assert store.current()["version"] == 0
    run_sync(t, outputs, 11, "U", store=store, user="tester", run_ts=TS)
    assert store.current()["version"] == 1
    assert [r["comment_text"] for r in store.read().collect()] == [GOOD]
    assert store.read().schema == empty_as_null(spark.createDataFrame([], COMMENTS)).schema


def test_rewriting_run_outputs_replaces_them(spark):
    t, store, outputs = setup(spark, [])
    run_sync(t, outputs, 12, "A", user="tester", run_ts=TS)
    run_sync(t, outputs, 12, "A", user="tester", run_ts=TS)
    assert outputs.changes(12).count() == 1
    lines = [r["line"] for r in outputs.report_lines(12).orderBy("line_no").collect()]
    assert all(line == line.rstrip() for line in lines)


def test_rerun_without_changes_sees_new_withdrawals(spark):
    t, store, outputs = setup(spark, [GOOD])
    assert run_sync(t, outputs, 7, "U", store=store, user="tester", run_ts=TS).totals["processed"] == 0
    later = t.replace(withdrawals=tables(spark, [withdrawal(), withdrawal(2, TS.date())]).withdrawals)
    assert run_sync(later, outputs, 7, "U", store=store, user="tester", run_ts=TS).totals["processed"] == 2


def test_refused_delete_stays_and_is_reported(spark):
    t, store, outputs = setup(spark, [OLD, "Honor roll"])
    config = SyncConfig(delete_rules=(("comment_text LIKE 'Honor%'", "honors are kept"),))
    result = run_sync(t, outputs, 8, "U", config, store, "tester", TS)
    assert result.totals == {"inserted": 1, "deleted": 1, "errors": 2, "processed": 2}
    assert sorted(r["comment_text"] for r in store.read().collect()) == ["Honor roll", GOOD]
    assert [(r["action"], r["comment_text"], r["error"]) for r in outputs.rejects(8).collect()] == [
        ("Delete", "Honor roll", "honors are kept")]


def test_refused_delete_counts_stale_values_copies_and_identities(spark):
    t = tables(spark, [withdrawal()], [comment(OLD), comment("Honor roll"), comment("Honor roll")],
               [identity(), identity(external="S000000002")], [level()])
    plan = reconcile(t, SyncConfig(delete_rules=(("comment_text LIKE 'Honor%'", "honors are kept"),)))
    assert [(r["comment_text"], r["attempts"]) for r in plan.rejects.collect()] == [("Honor roll", 2 * 2 * 2)]


def test_unrelated_comments_return_with_their_copies_and_writers(spark):
    t, store, outputs = setup(spark, [OLD, "Honor roll", "Honor roll"])
    before = store.current()
    run_sync(t, outputs, 9, "U", store=store, user="tester", run_ts=TS)
    entry = restore_unrelated(store, before, outputs.changes(9), 9, SyncConfig())
    assert entry["version"] == before["version"] + 2
    assert sorted((r["comment_text"], r["user_id"]) for r in store.read(entry).collect()) == [
        ("Honor roll", "SEED"), ("Honor roll", "SEED"), (GOOD, "TESTER")]


def test_nothing_is_published_without_comments_to_restore(spark):
    t, store, outputs = setup(spark, [OLD])
    before = store.current()
    done = run_sync(t, outputs, 9, "U", store=store, user="tester", run_ts=TS)
    assert restore_unrelated(store, before, outputs.changes(9), 9, SyncConfig())["version"] == done.version["version"]


def test_value_shown_by_a_refused_delete_is_not_inserted_again(spark):
    t, _, _ = setup(spark, [GOOD, "Honor roll"])
    plan = reconcile(t, SyncConfig(delete_rules=((f"comment_text = '{GOOD}'", "kept"),)))
    assert [(r["action"], r["comment_text"]) for r in plan.changes.collect()] == [("Delete", "Honor roll")]


@pytest.mark.parametrize("rules", [{}, {"delete_rules": (("level_code = 'GR'", "kept"),)}, {"insert_rules": (("term_code > '201520'", "closed"),)}])
def test_totals_in_one_pass_equal_those_of_the_change_rows(spark, rules):
    t = tables(spark,
               withdrawals=[withdrawal(student=s, term=f"2015{k}0", seq=q) for s in range(6) for k in (1, 2, 3) for q in range(1, s % 3 + 2)],
               comments=[comment(text, student=s, term=f"2015{k}0", level=code) for s in range(5) for k in (1, 2) for text, code in
                         [(OLD, "UG"), (OLD, "GR"), ("Honor roll", "GR"), ("Honor roll", "GR"), (None, "UG"), (GOOD, "GR")][s:s + 3]],
               identities=[identity(s) for s in range(5)] + [identity(2, last="Roe")], levels=[level(student=s) for s in range(4)]
               + [level("GR", student=1), level(None, student=2), level(None, "201520", student=3), level(None, "201520", student=3)])
    plan = reconcile(t, SyncConfig(**rules))
    want = control_totals(plan.changes, plan.rejects).first()
    assert plan.totals.first() == want and want["deleted"] and want["inserted"] and want["errors"]


def test_insert_rules_come_from_the_caller(spark):
    t, _, _ = setup(spark, [])
    plan = reconcile(t, SyncConfig(insert_rules=(("level_code = 'UG'", "closed"),)))
    assert plan.inserts.count() == 0 and [r["error"] for r in plan.rejects.collect()] == ["closed"]


def test_repeated_runs_stop_when_nothing_changes(spark):
    t, store, outputs = setup(spark, [OLD])
    results = runs_until_stable(t, store, outputs, 1, user="tester", run_ts=TS)
    assert [(r.totals["inserted"], r.totals["deleted"]) for r in results] == [(1, 1), (0, 0)]


def test_a_change_of_one_student_writes_one_bucket(spark):
    _, store, _ = setup(spark, [])
    rows = tables(spark, comments=[comment("a", student=s) for s in range(40)]).comments
    before = store.publish(rows, 1)
    seen = []

    def change(comments):
        seen.append(comments.count())
        return comments.withColumn("comment_text", F.when(F.col("student_id") == 7, "b").otherwise(F.col("comment_text")))

    after = store.publish_changed(rows.filter("student_id = 7"), change, 2)
    old, new = ({p["bucket"]: p["path"] for p in v["parts"]} for v in (before, after))
    (bucket,) = store.buckets_of(rows.filter("student_id = 7"))
    assert {b for b in new if new[b] != old[b]} == {bucket} and set(new) == set(old) and seen[0] < 40
    assert after["rows"] == 40 and {r["student_id"] for r in store.read().filter("comment_text = 'b'").collect()} == {7}
    assert store.read(before).filter("comment_text = 'b'").count() == 0
    assert {r["student_id"] for r in store.read(after, [bucket]).collect()} >= {7}
    with pytest.raises(Exception):  # a failed write leaves the version before it current
        store.publish_changed(rows, lambda comments: comments.withColumn("student_id", F.raise_error(F.lit("no")).cast("long")), 3)
    assert store.current() == after
    emptied = store.publish_changed(rows, lambda comments: comments.limit(0), 4)
    assert emptied["rows"] == 0 and store.read().count() == 0
    more = VersionStore(spark, store.root, buckets=8)
    assert more.publish_changed(rows, lambda comments: comments.unionByName(rows), 5)["buckets"] == 8 and more.read().count() == 40


def test_writers_with_equal_numbers_all_publish(spark):
    t, store, _ = setup(spark, [])
    for writer, text in (("run", "a"), ("repair", "b"), ("repair", "c")):
        store.publish(tables(spark, comments=[comment(text)]).comments, 3, writer)
    assert store.current()["version"] == 2 and [r["comment_text"] for r in store.read().collect()] == ["b"]


def test_unreadable_log_is_an_error(spark):
    _, store, _ = setup(spark, [])
    broken = VersionStore(spark, "nosuchscheme://store")
    with pytest.raises(Exception):
        broken.current()
    assert VersionStore(spark, f"{store.root}/none-yet").current() is None


def test_expiry_keeps_shared_folders_and_removes_stopped_writes(spark):
    store = VersionStore(spark, f"{new_work_dir(spark, 'test-expire')}/comments", buckets=4)
    rows = [comment(GOOD, student=k) for k in range(20)]
    store.publish(spark.createDataFrame(rows, COMMENTS), 0)
    for run in (1, 2, 3):
        one = spark.createDataFrame([comment(f"note {run}", student=run)], COMMENTS)
        store.publish_changed(one, lambda old: old.unionByName(one), run)
    store.write_version_data(spark.createDataFrame(rows, COMMENTS), 4)  # stopped before its commit
    before = {v["version"]: sorted(store.read(v).collect()) for v in store.versions()[-2:]}
    assert sorted(before) == [3, 4] and len(before[4]) == 23

    # another process removes nothing that it didn't write, but expires the versions and names the folders
    other = VersionStore(spark, store.root, buckets=4)
    assert other.expire(2) == [] and [v["version"] for v in other.versions()] == [3, 4]
    left = other.unused()
    assert left and store.expire(2) == left
    assert store.expire(2) == [] and store.unused() == []
    assert {v["version"]: sorted(store.read(v).collect()) for v in store.versions()} == before
    assert store.current()["version"] == 4 and store.published_by(1)["version"] == 2
    with pytest.raises(ValueError):
        store.expire(0)


def test_expiry_never_touches_the_source_table(spark):
    t, store, outputs = setup(spark, [OLD])
    source = store.current()["path"]
    run_sync(t, outputs, 1, "U", store=store, user="tester", run_ts=TS)
    assert store.expire(1) == [] and spark.read.parquet(source).count() == 1
