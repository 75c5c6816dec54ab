"""Properties of the sync job on random small tables (all values made up)."""

from collections import Counter
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import tables
from termsync.plans.config import SyncConfig
from termsync.plans.sync import apply_changes, reconcile
from termsync.sources.tables import SyncTables

TERMS = ["201130", "201240", "201510", "201520"]
LEVELS = ["UG", "GR", None]
TEXTS = [None, "", "Withdrawal Date 28-Sep-2015", "Withdrawal Date 01-Sep-2015", " 28-Sep-2015 ",
         "Honor roll", "Withdrawal Date ", "Withdrawal Date 28-SEP-2015"]
DATES = [date(2015, 9, 28), date(2015, 9, 1), None]
TS = datetime(2016, 1, 1)
RUN_TS = datetime(2026, 1, 2)
CFG = SyncConfig(cutoff="201240")

students = st.integers(1, 3)
withdrawal = st.tuples(students, st.sampled_from(TERMS), st.integers(1, 3), st.sampled_from(DATES))
comment = st.tuples(students, st.sampled_from(["UG", "GR"]), st.sampled_from(TERMS), st.sampled_from(TEXTS))
identity = st.tuples(students, st.sampled_from([None, "N"]))
level = st.tuples(students, st.sampled_from(["201010", "201510"]), st.sampled_from(LEVELS))


def build(spark, ws, cs, ids, ls):
    seen, w_rows = set(), []
    for s, t, q, d in ws:  # the table's key: one row per (student, term, seq)
        if (s, t, q) not in seen:
            seen.add((s, t, q))
            w_rows.append((s, t, q, d, TS))
    return tables(spark, withdrawals=w_rows,
                  comments=[(s, lv, t, c, "SEED", TS) for s, lv, t, c in cs],
                  identities=[(s, f"S{s:09d}", "Doe", "Jane", ch) for s, ch in ids],
                  levels=[(s, e, lv) for s, e, lv in ls])


def key4(df):
    return Counter((r["student_id"], r["level_code"], r["term_code"], r["comment_text"]) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(withdrawal, max_size=6), st.lists(comment, max_size=8), st.lists(identity, max_size=4),
       st.lists(level, max_size=4))
def test_second_run_keeps_rows_and_old_terms(spark, ws, cs, ids, ls):
    t = build(spark, ws, cs, ids, ls)
    first = apply_changes(t.comments, reconcile(t, CFG).changes, "TESTER", RUN_TS)
    old = [r for r in t.comments.collect() if r["term_code"] < "201240"]
    assert Counter(tuple(r) for r in first.collect() if r["term_code"] < "201240") == Counter(tuple(r) for r in old)
    again = SyncTables(t.withdrawals, first, t.identities, t.levels)
    second = apply_changes(first, reconcile(again, CFG).changes, "TESTER", RUN_TS)
    assert key4(second) == key4(first)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(withdrawal, max_size=6), st.lists(comment, max_size=8), st.lists(identity, max_size=4),
       st.lists(level, max_size=4))
def test_partitioning_does_not_matter(spark, ws, cs, ids, ls):
    t = build(spark, ws, cs, ids, ls)
    spread = SyncTables(t.withdrawals.repartition(3), t.comments.repartition(5), t.identities.repartition(2),
                        t.levels.repartition(4))
    a, b = reconcile(t, CFG), reconcile(spread, CFG)
    assert Counter(tuple(r) for r in a.changes.collect()) == Counter(tuple(r) for r in b.changes.collect())
    assert a.totals.first() == b.totals.first()
