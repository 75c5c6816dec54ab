"""Approximate figures against exact ones."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from builders import TS, tables, withdrawal
from termsync import queries as Q
from termsync.plans import approx
from termsync.sources.tables import read_table


def assert_close(estimated, exact):
    """Every group's estimate lies within 5% of its exact count."""
    exact = {tuple(r)[:-1]: r[-1] for r in exact.collect()}
    estimated = {tuple(r)[:-1]: r[-1] for r in estimated.collect()}
    assert exact and estimated.keys() == exact.keys()
    assert [k for k, n in exact.items() if abs(estimated[k] - n) > 0.05 * n] == []


def test_students_per_user_in_every_group(spark, data_root):
    root = f"{data_root}/sf0.1"
    exact = read_table(spark, root, "comments").groupBy("user_id", F.year("activity_ts")).agg(F.count_distinct("student_id"))
    assert_close(Q.approx_students_per_user(spark, root).drop("rows"), exact)


def test_students_missing_per_term_in_every_group(spark, data_root):
    root = f"{data_root}/sf0.1"
    exact = Q.missing_withdrawal_comments(spark, root).groupBy("term_code").agg(F.count_distinct("student_id"))
    assert_close(Q.approx_students_missing_per_term(spark, root), exact)


def test_lag_quantiles_skip_copies_and_missing_dates(spark):
    rows = [withdrawal(n, TS.date() - timedelta(days=n)) for n in range(1, 11)]
    t = tables(spark, withdrawals=rows + rows[:5] + [withdrawal(99, None), withdrawal(1, date(2015, 12, 31), "201520")])
    got = sorted(tuple(r) for r in approx.approx_withdrawal_lag_quantiles(t.withdrawals).collect())
    assert got == [("201510", 10, 5, 9), ("201520", 1, 1, 1)]


def test_sample_depends_on_keys_and_seed_only(spark):
    rows = spark.range(20_000)
    first, again, other = ({r["id"] for r in approx.sample_rows(df, ["id"], 0.01, seed).collect()}
                           for df, seed in ((rows, 17), (rows.repartition(7), 17), (rows, 18)))
    assert first == again != other and 120 < len(first) < 280
