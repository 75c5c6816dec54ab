"""Explanations of a sync run: what is in step, what changes and why.

All of these read the lazy DataFrames of a ``SyncPlan`` (or the raw tables), so
they share its plan and its student-first keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.functions.text import cleaned_is_date, comment_kind, display_name, withdrawal_comment
from termsync.operators.changes import expand_to_group, insert_missing
from termsync.operators.history import (asof_join, asof_keys, chosen_identity, filter_current, level_as_of,
                                        level_rows, versions_per_key)
from termsync.plans.sync import KEY, SyncPlan, stamped_inserts

FOUR = ["student_id", "level_code", "term_code", "comment_text"]


def comments_in_stale_groups(plan: SyncPlan) -> DataFrame:
    """Every comment row (any level or text) of a (student, term) holding a stale value."""
    return expand_to_group(plan.stale, plan.tables.comments, KEY)


def insert_attempt_counts(plan: SyncPlan) -> DataFrame:
    """Missing values after the deletes with the number of distinct withdrawal rows of their pair."""
    counts = versions_per_key(plan.tables.scoped("withdrawals", "term_code", plan.config.cutoff), KEY,
                              ["seq_no", "effective_date", "activity_ts"])
    return plan.missing.join(counts, KEY, "inner").select("student_id", "term_code", "date_text", "versions")


def level_as_of_term(desired: DataFrame, levels: DataFrame) -> DataFrame:
    """Level rows in force at each desired (student, term), ties kept, with stored copies."""
    return level_as_of(desired, levels).select(
        "student_id", "term_code", "effective_term", "level_code", "level_rows")


def pair_status(plan: SyncPlan) -> DataFrame:
    """Per (student, term) in scope: value counts of both sides and whether any is missing or stale."""
    d, o = F.col("in_desired"), F.col("in_observed")
    return plan.state.groupBy(*KEY).agg(
        F.count_if(d).alias("desired_values"), F.count_if(o).alias("observed_values"),
        F.max(d & ~o).alias("is_missing"), F.max(o & ~d).alias("is_stale"))


def term_sync_summary(plan: SyncPlan) -> DataFrame:
    """Per term in scope: desired, in-sync, missing and stale (student, term) pairs."""
    desired = F.col("desired_values") > 0
    return pair_status(plan).groupBy("term_code").agg(
        F.count_if(desired).alias("desired"), F.count_if(desired & ~F.col("is_missing")).alias("in_sync"),
        F.count_if("is_missing").alias("missing"), F.count_if("is_stale").alias("stale"))


def _which():
    """Why a pair needs a change: both, missing or stale."""
    m, s = F.col("is_missing"), F.col("is_stale")
    return F.when(m & s, "both").when(m, "missing").when(s, "stale")


def student_term_sync_status(plan: SyncPlan) -> DataFrame:
    """One row per (student, term) in scope: in_sync, missing, stale or both, with value counts."""
    return pair_status(plan).select(*KEY, _which().otherwise("in_sync").alias("status"),
                                    "desired_values", "observed_values")


def comment_format_audit(comments: DataFrame, cutoff: str, prefix: str) -> DataFrame:
    """Per term in scope, comment rows by how their text relates to the withdrawal format."""
    return (comments.filter(F.col("term_code") >= cutoff)
            .groupBy("term_code", comment_kind(F.col("comment_text"), prefix).alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unrelated_comments_at_risk(plan: SyncPlan) -> DataFrame:
    """Planned deletes whose cleaned text is not a date, with the stored rows each removes."""
    rows = (plan.tables.comments.filter(F.col("comment_text").isNotNull())
            .join(plan.delete_pairs.select(*KEY), KEY, "left_semi")
            .filter(~cleaned_is_date(F.col("comment_text"), plan.config.prefix)))
    return rows.groupBy(*FOUR).agg(F.count(F.lit(1)).alias("rows"))


def null_comment_churn_groups(plan: SyncPlan) -> DataFrame:
    """Stale pairs whose NULL comment can never be deleted, so their other comments churn."""
    pairs = (plan.stale.filter(F.col("value").isNull()).select(*KEY).distinct()
             .join(plan.desired.select(*KEY).distinct(), KEY, "left_semi")
             .join(plan.identity.select("student_id"), "student_id", "left_semi"))
    text = F.col("comment_text")
    return (plan.tables.comments.join(pairs, KEY, "left_semi")
            .groupBy(*KEY)
            .agg(F.count_if(text.isNull() | (text == "")).cast("bigint").alias("null_rows"),
                 F.count_if(text.isNotNull() & (text != "")).cast("bigint").alias("other_rows")))


def skipped_without_identity(plan: SyncPlan) -> DataFrame:
    """Pairs needing a change whose student has no current identity row."""
    pairs = (pair_status(plan).filter(F.col("is_missing") | F.col("is_stale"))
             .join(plan.identity.select("student_id"), "student_id", "left_anti"))
    anyone = plan.tables.identities.select("student_id").distinct().withColumn("_any", F.lit(True))
    return pairs.join(anyone, "student_id", "left").select(
        *KEY, _which().alias("reason"), F.col("_any").isNotNull().alias("has_any_identity"))


def withdrawals_without_level(plan: SyncPlan) -> DataFrame:
    """Missing values (students with a current identity) with no level in force at the term."""
    missing = plan.missing.join(plan.identity.select("student_id"), "student_id", "left_semi")
    levels = plan.tables.levels.filter(F.col("student_id").isNotNull() & F.col("effective_term").isNotNull())
    keys = asof_keys(missing, levels, "student_id", "term_code", "effective_term")
    unmatched = missing.join(keys.filter(F.col("asof_key").isNull()).select(*KEY), KEY, "left_semi")
    first = levels.groupBy("student_id").agg(F.min("effective_term").alias("first_effective_term"))
    return unmatched.join(first, "student_id", "left").select(
        "student_id", "term_code", "date_text", "first_effective_term")


def change_log_by_term_level(changes: DataFrame, rejects: DataFrame) -> DataFrame:
    """Deletes, inserts and error attempts per (term, level); rejects have level NULL."""
    marks = (changes.select("term_code", "level_code", "student_id", "action",
                            F.lit(0).cast("bigint").alias("attempts"))
             .unionByName(rejects.select("term_code", F.lit(None).cast("string").alias("level_code"),
                                         "student_id", F.lit("Error").alias("action"),
                                         F.col("attempts").cast("bigint"))))
    return marks.groupBy("term_code", "level_code").agg(
        F.count_if(F.col("action") == "Delete").cast("bigint").alias("deleted"),
        F.count_if(F.col("action") == "Insert").cast("bigint").alias("inserted"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("error_attempts"),
        F.count_distinct("student_id").alias("students"))


def comment_level_mismatch(comments: DataFrame, levels: DataFrame, cutoff: str, prefix: str) -> DataFrame:
    """Withdrawal comments at a level outside the non-NULL levels in force at their term."""
    groups = (comments.filter((F.col("term_code") >= cutoff) & F.col("comment_text").startswith(prefix))
              .groupBy("student_id", "term_code", "level_code", "comment_text")
              .agg(F.count(F.lit(1)).alias("rows")))
    in_force = (level_as_of(groups, levels).filter(F.col("level_code").isNotNull())
                .select("student_id", "term_code", "level_code"))
    expected = in_force.groupBy(*KEY).agg(F.count_distinct("level_code").alias("expected_levels"))
    return (groups.join(expected, KEY, "inner")
            .join(in_force, ["student_id", "term_code", "level_code"], "left_anti")
            .select("student_id", "term_code", "level_code", "comment_text", "expected_levels", "rows"))


def comment_activity_by_user(comments: DataFrame, prefix: str) -> DataFrame:
    """Per user and year: comments written, withdrawal-looking ones, distinct students."""
    return (comments.groupBy("user_id", F.year("activity_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(F.coalesce(F.col("comment_text").startswith(prefix), F.lit(False)))
                 .cast("bigint").alias("withdrawal_comments"),
                 F.count_distinct("student_id").alias("students")))


def current_identities(identities: DataFrame) -> DataFrame:
    return filter_current(identities).select("student_id", "external_id", "last_name", "first_name")


def student_display_names(identities: DataFrame, width: int = 30) -> DataFrame:
    """Display name per distinct current identity row."""
    rows = current_identities(identities).distinct()
    return rows.select("student_id", "external_id",
                       display_name(F.col("last_name"), F.col("first_name"), width).alias("student_name"))


def merge_candidates(plan: SyncPlan) -> DataFrame:
    """Insert candidates from the original comments (no delete phase), NULL levels left out."""
    with_id = plan.missing_before_deletes.join(chosen_identity(plan.tables.identities), "student_id", "inner")
    return (asof_join(with_id, level_rows(plan.tables.levels), "student_id", "term_code", "effective_term")
            .filter(F.col("level_code").isNotNull())
            .select("student_id", "level_code", "term_code",
                    withdrawal_comment(F.col("date_text"), plan.config.prefix).alias("comment_text")))


def merge_inserts_without_deletes(plan: SyncPlan, user: str, run_ts) -> tuple[DataFrame, DataFrame]:
    """(merged comment table, inserted rows): insert-only repair that never removes a row."""
    stamped = stamped_inserts(merge_candidates(plan), user, run_ts)
    return insert_missing(plan.tables.comments, stamped, FOUR, texts=["comment_text"])


def deleted_comment_authors(plan: SyncPlan) -> DataFrame:
    """Per writing user: stored comment rows the planned deletes remove, how many of them are
    not withdrawal comments, and over how many students.

    A stale value deletes every comment of its (student, term), so this shows whose notes
    a run would destroy before it is run in update mode.
    """
    rows = (plan.tables.comments.filter(F.col("comment_text").isNotNull())
            .join(plan.delete_pairs.select(*KEY), KEY, "left_semi"))
    unrelated = ~cleaned_is_date(F.col("comment_text"), plan.config.prefix)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unrelated).cast("bigint").alias("unrelated_rows"),
        F.count_distinct("student_id").alias("students"))
