"""The sync job on one student, case by case (all data made up for the tests)."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import GOOD, OLD, comment, identity, level, tables, withdrawal
from termsync.plans.config import SyncConfig
from termsync.plans.sync import apply_changes, reconcile
from termsync.sources.tables import SyncTables

TWO = [withdrawal(1, date(2015, 9, 1)), withdrawal(2, date(2015, 9, 28))]
DEFAULT = dict(withdrawals=[withdrawal()], identities=[identity()], levels=[level()])
RUN_TS = datetime(2026, 1, 2, 3, 4, 5)


def case(**over):
    setup = dict(DEFAULT)
    setup.update(over)
    return setup


CASES = [
    # (id, setup, comments before, deleted, inserted, errors, comments after as (level, text))
    (1, case(), [], 0, 1, 0, [("UG", GOOD)]),
    (2, case(), [GOOD], 0, 0, 0, None),
    (3, case(withdrawals=TWO), [OLD], 1, 1, 0, [("UG", GOOD)]),
    (4, case(withdrawals=[]), [GOOD], 1, 0, 0, []),
    (5, case(withdrawals=[withdrawal(term="201230")]), [("201230", OLD)], 0, 0, 0, None),
    (6, case(withdrawals=[withdrawal(term="201240")]), [], 0, 1, 0, [("UG", GOOD)]),
    (7, case(), [GOOD, "Honor roll"], 2, 1, 0, [("UG", GOOD)]),
    (8, case(), ["Withdrawal Date 28-SEP-2015"], 1, 1, 0, [("UG", GOOD)]),
    (9, case(), [" 28-Sep-2015 "], 0, 0, 0, None),
    (10, case(), [("GR", GOOD)], 0, 0, 0, None),
    (11, case(), [OLD, OLD], 1, 1, 0, [("UG", GOOD)]),
    (12, case(), [GOOD, GOOD], 0, 0, 0, None),
    (13, case(), [None, GOOD], 1, 1, 0, [("UG", None), ("UG", GOOD)]),
    (14, case(withdrawals=[withdrawal(day=None)]), [], 0, 1, 0, [("UG", "Withdrawal Date ")]),
    (15, case(withdrawals=[withdrawal(day=None)]), [None], 0, 0, 0, None),
    (16, case(identities=[identity(change="N")]), [OLD], 0, 0, 0, None),
    (17, case(levels=[level(term="201520")]), [OLD], 1, 0, 0, []),
    (18, case(levels=[level("UG", "201010"), level("GR", "201510"), level("PR", "201520")]), [], 0, 1, 0,
     [("GR", GOOD)]),
    (19, case(levels=[level("UG"), level("GR")]), [], 0, 2, 0, [("UG", GOOD), ("GR", GOOD)]),
    (20, case(withdrawals=TWO, levels=[level(None)]), [], 0, 0, 2, []),
    (21, case(identities=[identity(), identity(external="S000000002", last="DOE", first="JANE")]), [],
     0, 1, 0, [("UG", GOOD)]),
    (22, case(), ["Withdrawal Date " + GOOD], 0, 0, 0, None),
    (23, case(withdrawals=TWO), [], 0, 1, 0, [("UG", GOOD)]),
    (24, case(withdrawals=[]), ["Honor roll"], 1, 0, 0, []),
]


def comment_rows(items, student):
    rows = []
    for item in items:
        if isinstance(item, tuple) and item[0] in ("UG", "GR", "PR"):
            rows.append(comment(item[1], level=item[0], student=student))
        elif isinstance(item, tuple):
            rows.append(comment(item[1], term=item[0], student=student))
        else:
            rows.append(comment(item, student=student))
    return rows


def as_student(rows, student):
    return [(student,) + tuple(r[1:]) for r in rows]


def per_student(plan):
    """(deleted, inserted, errors) per student from one run's change log and rejects."""
    counts = {}
    for r in plan.changes.groupBy("student_id", "action").count().collect():
        d = counts.setdefault(r["student_id"], [0, 0, 0])
        d[0 if r["action"] == "Delete" else 1] += r["count"]
    for r in plan.rejects.groupBy("student_id").agg(F.sum("attempts").alias("a")).collect():
        counts.setdefault(r["student_id"], [0, 0, 0])[2] += r["a"]
    return {k: tuple(v) for k, v in counts.items()}


@pytest.fixture(scope="module")
def runs(spark):
    """All cases in one run, case number as student id (every step works within one student)."""
    rows = {"withdrawals": [], "comments": [], "identities": [], "levels": []}
    for cid, setup, before, *_ in CASES:
        for name in ("withdrawals", "identities", "levels"):
            rows[name] += as_student(setup[name], cid)
        rows["comments"] += comment_rows(before, cid)
    t = tables(spark, **rows)
    plan = reconcile(t, SyncConfig(cutoff="201240"))
    after = apply_changes(t.comments, plan.changes, "TESTER", RUN_TS)
    second = reconcile(SyncTables(t.withdrawals, after, t.identities, t.levels), SyncConfig(cutoff="201240"))
    totals = plan.totals.first().asDict()
    return {
        "first": per_student(plan),
        "second": per_student(second),
        "before": [r.asDict() for r in t.comments.collect()],
        "after": [r.asDict() for r in after.collect()],
        "totals": totals,
    }


@pytest.mark.parametrize("cid,setup,before,deleted,inserted,errors,after", CASES, ids=[str(c[0]) for c in CASES])
def test_case(runs, cid, setup, before, deleted, inserted, errors, after):
    assert runs["first"].get(cid, (0, 0, 0)) == (deleted, inserted, errors)
    got = Counter((r["level_code"], r["comment_text"]) for r in runs["after"] if r["student_id"] == cid)
    if after is None:
        want = Counter((r["level_code"], r["comment_text"]) for r in runs["before"] if r["student_id"] == cid)
        assert got == want
        assert not any(r["user_id"] == "TESTER" for r in runs["after"] if r["student_id"] == cid)
    else:
        assert got == Counter(after)
    # a second run changes nothing, except the cases that churn on every run
    again = runs["second"].get(cid, (0, 0, 0))
    if cid in (13, 20):
        assert again == (deleted, inserted, errors)
    else:
        assert again == (0, 0, 0)


def test_totals_add_up(runs):
    t = runs["totals"]
    assert t["deleted"] == sum(v[0] for v in runs["first"].values())
    assert t["inserted"] == sum(v[1] for v in runs["first"].values())
    assert t["errors"] == sum(v[2] for v in runs["first"].values())
    assert t["processed"] == t["inserted"] + t["deleted"]


def test_restamped_rows_carry_run_user_and_time(runs):
    rows = [r for r in runs["after"] if r["student_id"] == 7]
    assert len(rows) == 1 and rows[0]["user_id"] == "TESTER" and rows[0]["activity_ts"] == RUN_TS


def test_two_current_identities_pick_smallest_name(spark):
    t = tables(spark, comments=[], **case(identities=[identity(), identity(external="S000000002",
                                                                          last="ABLE", first="x")]))
    row = reconcile(t).inserts.first()
    assert row["student_name"] == "Able, X" and row["external_id"] == "S000000002"


def test_rejects_count_every_attempt(spark):
    t = tables(spark, comments=[], **case(withdrawals=TWO, levels=[level(None)]))
    rows = reconcile(t).rejects.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["action"] == "Insert" and r["level_code"] is None and r["comment_text"] == GOOD
    assert r["attempts"] == 2 and r["error"]
