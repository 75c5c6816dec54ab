"""Operators on small made-up tables: ties, NULLs, repeats and unmatched rows."""

from collections import Counter

from pyspark.sql import functions as F

from termsync.operators.changes import (control_totals, delete_groups, delete_matching, insert_missing,
                                        multiset_diff, set_diff, split_rejects)
from termsync.operators.history import asof_join, latest_per_key, level_as_of, validity_ranges
from termsync.operators.ordering import number_rows


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_per_key_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, "x"), (1, "a", 3, "y"), (1, "a", 3, "z"), (1, "b", 2, "w"), (None, "a", 9, "n"),
         (2, "a", None, "q")], "k long, t string, seq long, v string")
    got = rows(latest_per_key(df, ["k", "t"], "seq"))
    assert got == Counter({(1, "a", 3, "y"): 1, (1, "a", 3, "z"): 1, (1, "b", 2, "w"): 1})


def test_set_diff_treats_null_as_equal_and_is_distinct(spark):
    left = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "b")], "k long, v string")
    right = spark.createDataFrame([(1, None), (2, "c")], "k long, v string")
    assert rows(set_diff(left, right)) == Counter({(1, "a"): 1, (2, "b"): 1})


def test_delete_matching_never_matches_null(spark):
    target = spark.createDataFrame([(1, None), (1, "a"), (1, "a"), (2, "b")], "k long, c string")
    dels = spark.createDataFrame([(1, None), (1, "a")], "k long, c string")
    assert rows(delete_matching(target, dels, ["k", "c"])) == Counter({(1, None): 1, (2, "b"): 1})


def test_delete_groups_equals_delete_matching_on_group_rows(spark):
    target = spark.createDataFrame([(1, "x", None), (1, "x", "a"), (1, "x", "a"), (1, "y", "b"), (2, "x", "c")],
                                   "s long, t string, c string")
    groups = spark.createDataFrame([(1, "x")], "s long, t string")
    dels = target.join(groups, ["s", "t"], "left_semi").filter(F.col("c").isNotNull())
    assert rows(delete_groups(target, groups, ["s", "t"], "c")) == rows(delete_matching(target, dels, ["s", "t", "c"]))


def test_insert_missing_inserts_repeats_once_and_skips_existing(spark):
    target = spark.createDataFrame([(1, "a")], "k long, c string")
    new = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None)], "k long, c string")
    merged, inserted = insert_missing(target, new, ["k", "c"])
    assert rows(inserted) == Counter({(1, "b"): 1, (2, None): 1})
    assert rows(merged) == Counter({(1, "a"): 1, (1, "b"): 1, (2, None): 1})


def test_asof_join_backward_inclusive_with_ties_and_unmatched(spark):
    left = spark.createDataFrame([(1, "201510"), (1, "200910"), (2, "201510")], "s long, t string")
    right = spark.createDataFrame([(1, "201010", "UG"), (1, "201510", "GR"), (1, "201510", "PR"),
                                   (1, "201520", "DR")], "s long, e string, lvl string")
    got = rows(asof_join(left, right, "s", "t", "e").select("s", "t", "lvl"))
    assert got == Counter({(1, "201510", "GR"): 1, (1, "201510", "PR"): 1})
    kept = rows(asof_join(left, right, "s", "t", "e", how="left").select("s", "t", "lvl"))
    assert kept[(1, "200910", None)] == 1 and kept[(2, "201510", None)] == 1


def test_level_as_of_counts_copies_and_keeps_null_levels(spark):
    pairs = spark.createDataFrame([(1, "201510")], "student_id long, term_code string")
    levels = spark.createDataFrame([(1, "201010", None), (1, "201010", None), (1, "201010", "UG"),
                                    (1, "200910", "GR")], "student_id long, effective_term string, level_code string")
    got = rows(level_as_of(pairs, levels).select("level_code", "level_rows"))
    assert got == Counter({(None, 2): 1, ("UG", 1): 1})


def test_validity_ranges(spark):
    levels = spark.createDataFrame([(1, "201010", "UG"), (1, "201010", "UG"), (1, "201510", "GR"),
                                    (1, "201510", None), (2, "200610", "CE")],
                                   "student_id long, effective_term string, level_code string")
    got = rows(validity_ranges(levels))
    assert got == Counter({(1, "UG", "201010", "201510"): 1, (1, "GR", "201510", None): 1,
                           (1, None, "201510", None): 1, (2, "CE", "200610", None): 1})


def test_split_rejects_names_first_failed_rule(spark):
    df = spark.createDataFrame([(1, None, None), (2, "UG", None), (3, "UG", "x")], "k long, l string, c string")
    ok, bad = split_rejects(df, [(F.col("l").isNull(), "no level"), (F.col("c").isNull(), "no text")])
    assert rows(ok) == Counter({(3, "UG", "x"): 1})
    assert rows(bad.select("k", "error")) == Counter({(1, "no level"): 1, (2, "no text"): 1})


def test_control_totals_without_rejects_are_zero_not_null(spark):
    changes = spark.createDataFrame([("Delete",), ("Insert",), ("Insert",)], "action string")
    rejects = spark.createDataFrame([], "attempts long")
    t = control_totals(changes, rejects).first().asDict()
    assert t == {"inserted": 2, "deleted": 1, "errors": 0, "processed": 3}


def test_multiset_diff_counts_copies(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, c string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c")], "k long, c string")
    got = rows(multiset_diff(before, after))
    assert got == Counter({("removed", 1, "a", 1): 1, ("added", 2, None, 1): 1, ("added", 3, "c", 1): 1})


def test_number_rows_is_consecutive_and_follows_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v"))
    out = number_rows(df, [F.col("v").desc()], partitions=5).collect()
    pairs = sorted((r["line_no"], r["v"]) for r in out)
    assert [p[0] for p in pairs] == list(range(1, 501))
    assert [p[1] for p in pairs] == list(range(499, -1, -1))
