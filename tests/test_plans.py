"""Plan shape: built-in expressions only, no nested-loop joins, keyed windows, pushed filters."""

import os
import re
from datetime import datetime

import pytest

from termsync import queries as Q
from termsync.plans.insights import merge_inserts_without_deletes
from termsync.plans.sync import reconcile
from termsync.sources.tables import read_sync_tables

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
NO_PAIRS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(spark, data_root):
    return reconcile(read_sync_tables(spark, os.path.join(data_root, "sf0.001")))


@pytest.mark.parametrize("part", ["changes", "rejects", "kept", "totals", "candidates"])
def test_sync_plan_has_no_python_and_no_pair_joins(plan, part):
    text = physical(getattr(plan, part))
    for bad in NO_PYTHON + NO_PAIRS:
        assert bad not in text, bad


def test_every_window_is_partitioned(plan):
    text = physical(plan.changes)
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert spec.split(",")[0].strip().startswith(("student_id", "_by")), spec
    assert "SinglePartition" not in text


def test_cutoff_reaches_the_scan(plan):
    text = physical(plan.state)
    assert "GreaterThanOrEqual(term_code,201240)" in text


def test_scan_reads_only_needed_columns(plan):
    text = physical(plan.state)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert any("comment_text" in s and "user_id" not in s and "level_code" not in s for s in schemas)


def test_totals_need_few_shuffles_without_broadcasts(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = reconcile(read_sync_tables(spark, os.path.join(data_root, "sf0.001"))).totals
        totals.collect()
        final = physical(totals).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 < len(re.findall(r"(?<!Reused)Exchange (?:hash|Single)", final)) <= 15


def test_merge_never_shuffles_the_texts_of_comments(plan):
    _, inserted = merge_inserts_without_deletes(plan, "TESTER", datetime(2026, 1, 2))
    text = inserted._jdf.queryExecution().explainString(
        inserted.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read = set(re.findall(r"comment_text#\d+", "".join(re.findall(r"Scan parquet.*?\nOutput[^\n]*", text, re.DOTALL))))
    moved = re.findall(r"\) (?:Broadcast)?Exchange[^\n]*\nInput[^\n]*", text)
    assert read and moved and not read & set(re.findall(r"comment_text#\d+", "".join(moved)))


@pytest.mark.parametrize("name", ["term_sync_summary", "comment_level_mismatch", "withdrawals_without_level",
                                  "approx_students_per_user", "comment_format_audit"])
def test_queries_avoid_python_and_pair_joins(spark, data_root, name):
    text = physical(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in NO_PYTHON + NO_PAIRS:
        assert bad not in text, bad
