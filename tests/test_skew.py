"""The core queries on tables where one student holds a large share of the rows.

The smallest data set gets one added student (all rows made up for the test) with
150 withdrawal terms, 3000 exact copies of one withdrawal row, thousands of
comments on a single student-term, 300 copies of one current identity and 300
level rows. Results must still equal the reference SQL: hot groups may be slow,
never wrong or cut short.
"""

import os
import tempfile
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from termsync import queries as Q
from termsync.plans import quality_sql as QS
from termsync.plans import sync_sql as S

TABLES = ["withdrawals", "comments", "identities", "levels", "run_params", "param_defs", "terms"]
HOT = 4_000_000_001
TS = datetime(2016, 1, 1, 0, 0, 0)

CASES = {
    "plan_deletes": S.PLAN_DELETES_SQL,
    "plan_inserts": S.PLAN_INSERTS_SQL,
    "reconcile_rejects": S.RECONCILE_REJECTS_SQL,
    "reconcile_totals": S.RECONCILE_TOTALS_SQL,
    "missing_withdrawal_comments": S.MISSING_WITHDRAWAL_COMMENTS_SQL,
    "stale_withdrawal_comments": S.STALE_WITHDRAWAL_COMMENTS_SQL,
    "level_as_of_term": S.LEVEL_AS_OF_TERM_SQL,
    "latest_withdrawal_per_term": QS.LATEST_WITHDRAWAL_PER_TERM_SQL,
    "student_term_sync_status": QS.STUDENT_TERM_SYNC_STATUS_SQL,
}


def _hot_rows(spark, like):
    """The added student's rows for each sync table, typed like ``like[name]``."""
    k = F.col("id")
    term = (F.lit(201300) + k).cast("string")
    day = F.date_add(F.lit("2015-01-01").cast("date"), k.cast("int"))
    versions = spark.range(150).select(F.lit(HOT).alias("student_id"), term.alias("term_code"),
                                       (k % 2 + 1).alias("seq_no"), day.alias("effective_date"),
                                       F.lit(TS).alias("activity_ts"))
    copies = spark.range(3000).select(F.lit(HOT), F.lit("201300"), F.lit(1),
                                      F.lit("2015-01-01").cast("date"), F.lit(TS))
    tied = spark.range(2).select(F.lit(HOT), F.lit("201301"), F.lit(2),
                                 F.date_add(F.lit("2015-03-01").cast("date"), F.col("id").cast("int")), F.lit(TS))
    withdrawals = versions.unionAll(copies).unionAll(tied)

    shown = F.concat(F.lit("Withdrawal Date "),
                     F.date_format(F.date_add(F.lit("2015-01-01").cast("date"), (k - k % 2).cast("int")),
                                   "dd-MMM-yyyy"))
    per_term = spark.range(150).select(F.lit(HOT), F.lit("UG"), term, shown, F.lit("SEED"), F.lit(TS))
    notes = spark.range(2500).select(F.lit(HOT), F.lit("UG"), F.lit("201302"),
                                     F.concat(F.lit("Note "), k.cast("string")), F.lit("SEED"), F.lit(TS))
    repeated = spark.range(1000).select(F.lit(HOT), F.lit("GR"), F.lit("201303"), F.lit("Honor roll"),
                                        F.lit("SEED"), F.lit(TS))
    nulls = spark.range(10).select(F.lit(HOT), F.lit("UG"), F.lit("201304"), F.lit(None).cast("string"),
                                   F.lit("SEED"), F.lit(TS))
    comments = per_term.unionAll(notes).unionAll(repeated).unionAll(nulls)

    identities = spark.range(350).select(
        F.lit(HOT), F.lit("S400000001"), F.lit("o'NEIL-smith"), F.lit("ann"),
        F.when(k >= 300, F.lit("Y")).otherwise(F.lit(None).cast("string")))
    levels = spark.range(300).select(
        F.lit(HOT), (F.lit(201250) + k).cast("string"),
        F.when(k == 121, F.lit(None).cast("string")).when(k % 2 == 0, F.lit("UG")).otherwise(F.lit("GR")))
    levels = levels.unionAll(spark.range(1).select(F.lit(HOT), F.lit("201371"), F.lit("GR")))
    hot = {"withdrawals": withdrawals, "comments": comments, "identities": identities, "levels": levels}
    return {name: df.toDF(*like[name].columns).select(
        *[F.col(f.name).cast(f.dataType) for f in like[name].schema.fields]) for name, df in hot.items()}


@pytest.fixture(scope="module")
def hot_root(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="termsync-hot-", dir="/tmp")
    like = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in TABLES}
    added = _hot_rows(spark, like)
    for t in TABLES:
        df = like[t].unionByName(added[t]) if t in added else like[t]
        df.write.parquet(f"{root}/{t}.parquet")
    return root


@pytest.fixture(scope="module")
def duck(hot_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{hot_root}/{t}.parquet'")
    return con


def test_hot_student_holds_over_a_third_of_withdrawals(duck):
    share = duck.execute(f"SELECT avg(CASE WHEN student_id = {HOT} THEN 1 ELSE 0 END) FROM withdrawals").fetchone()[0]
    assert share > 0.3


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_with_hot_student(spark, hot_root, duck, name):
    df = getattr(Q, name)(spark, hot_root)
    got = Counter(tuple(r) for r in df.collect())
    res = duck.execute(CASES[name])
    want = Counter(tuple(r) for r in res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want
    assert any(HOT in r for r in got) or name == "reconcile_totals"
