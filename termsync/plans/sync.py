"""The sync job as one lazy plan: desired vs observed state, deletes, inserts, rejects.

desired  = (student, term, date text) of the latest withdrawal version, term >= cutoff
observed = (student, term, cleaned comment) of every comment with term >= cutoff
stale    = observed - desired            missing = desired - observed(kept)
deletes  = distinct (student, level, term, comment) of comments in a stale
           (student, term) whose comment is not NULL and whose student has a
           current identity
kept     = comments without the delete rows
inserts  = missing values at the student's level as of the term, for students
           with a current identity; NULL levels become rejects

Every shuffle in the plan is keyed by student first. Nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.text import clean_comment, date_text, stamp_user, withdrawal_comment
from termsync.operators.changes import change_log, delete_groups, failed_rule, split_rejects
from termsync.operators.history import (asof_join, chosen_identity, filter_from_cutoff, latest_per_key,
                                        level_rows)
from termsync.plans.config import SyncConfig
from termsync.session import COMPRESSION, new_work_dir
from termsync.sources.tables import SyncTables

KEY = ["student_id", "term_code"]
CHANGE_COLS = ["student_id", "external_id", "student_name", "level_code", "term_code", "comment_text"]
LOG_COLS = ["action"] + CHANGE_COLS
REJECT_COLS = LOG_COLS + ["error", "attempts"]


def latest_withdrawals(withdrawals: DataFrame) -> DataFrame:
    """Distinct withdrawal rows holding the highest seq_no of their (student, term)."""
    cols = ["student_id", "term_code", "seq_no", "effective_date", "activity_ts"]
    return latest_per_key(withdrawals.select(*cols), KEY, "seq_no")


def desired_state(withdrawals: DataFrame, cutoff: str) -> DataFrame:
    """(student_id, term_code, date_text) that each student-term in scope should show."""
    scoped = filter_from_cutoff(withdrawals.select("student_id", "term_code", "seq_no", "effective_date"),
                                "term_code", cutoff)
    return (latest_per_key(scoped, KEY, "seq_no")
            .select("student_id", "term_code", date_text(F.col("effective_date")).alias("date_text"))
            .distinct())


def observed_state(comments: DataFrame, prefix: str, cutoff: str) -> DataFrame:
    """(student_id, term_code, value): distinct cleaned comment values in scope, any level."""
    scoped = filter_from_cutoff(comments.select("student_id", "term_code", "comment_text"), "term_code", cutoff)
    return scoped.select("student_id", "term_code",
                         clean_comment(F.col("comment_text"), prefix).alias("value")).distinct()


@dataclass
class SyncPlan:
    """Lazy DataFrames of one sync run over ``tables`` with ``config``.

    Both diffs come from one aggregate, ``state``: every desired row and every
    observed row in scope, grouped by (student, term, value) with flags for which
    side holds it. NULL groups with NULL, as a set difference needs. The grouping
    aggregates partially before its shuffle, so repeated comments collapse where
    they are read.
    """

    tables: SyncTables
    config: SyncConfig

    @cached_property
    def state(self) -> DataFrame:
        """(student_id, term_code, value, in_desired, in_observed, stays) per distinct value.

        stays: some comment showing the value can't be deleted.
        """
        cfg = self.config
        w = self.tables.scoped("withdrawals", "term_code", cfg.cutoff).select(
            "student_id", "term_code", "seq_no", "effective_date")
        desired = latest_per_key(w, KEY, "seq_no").select(
            "student_id", "term_code", date_text(F.col("effective_date")).alias("value"),
            F.lit(True).alias("d"), F.lit(False).alias("o"), F.lit(False).alias("n"))
        c = self.tables.scoped("comments", "term_code", cfg.cutoff)
        observed = c.select("student_id", "term_code", clean_comment(F.col("comment_text"), cfg.prefix).alias("value"),
                            F.lit(False).alias("d"), F.lit(True).alias("o"),
                            self.undeletable.alias("n"))
        return (desired.unionByName(observed).groupBy("student_id", "term_code", "value")
                .agg(F.max("d").alias("in_desired"), F.max("o").alias("in_observed"),
                     F.max("n").alias("stays")))

    @property
    def undeletable(self) -> Column:
        """Whether a comment stays even if its (student, term) is stale: NULL text or a refused delete."""
        return F.col("comment_text").isNull() | failed_rule(self.config.delete_rules).isNotNull()

    @cached_property
    def desired(self) -> DataFrame:
        return self.state.filter("in_desired").select("student_id", "term_code", F.col("value").alias("date_text"))

    @cached_property
    def observed(self) -> DataFrame:
        return self.state.filter("in_observed").select("student_id", "term_code", "value")

    @cached_property
    def stale(self) -> DataFrame:
        return self.state.filter(F.col("in_observed") & ~F.col("in_desired")).select(
            "student_id", "term_code", "value")

    @cached_property
    def missing_before_deletes(self) -> DataFrame:
        return self.state.filter(F.col("in_desired") & ~F.col("in_observed")).select(
            "student_id", "term_code", F.col("value").alias("date_text"))

    @cached_property
    def identity(self) -> DataFrame:
        """One row per student with a current identity: external_id, student_name, identity_rows."""
        return chosen_identity(self.tables.identities, self.config.name_width)

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per (student, term) in scope that may need a change, with what its changes depend on.

        Most pairs are in step; they go before the names are joined, so they are never shuffled or stored.
        is_stale: some comment value is not desired; stale_values counts such values.
        wanted: the desired values (in practice one), whether a comment shows each, and whether
        one that can't be deleted does.
        The chosen identity's columns are NULL for students without a current identity.
        """
        d, o = F.col("in_desired"), F.col("in_observed")
        want = F.struct(F.col("value").alias("date_text"), o.alias("shown"), "stays")
        grouped = self.state.groupBy(*KEY).agg(
            F.max(o & ~d).alias("is_stale"), F.count_if(o & ~d).alias("stale_values"),
            F.collect_list(F.when(d, want)).alias("wanted"))
        due = grouped.filter(F.col("is_stale") | F.exists("wanted", lambda w: ~w["shown"]))
        return due.join(self.identity, "student_id", "left")

    @cached_property
    def delete_pairs(self) -> DataFrame:
        """Stale (student, term) pairs of students with a current identity, with their names."""
        return self.pairs.filter(F.col("is_stale") & F.col("identity_rows").isNotNull()).select(
            *KEY, "external_id", "student_name", "stale_values", "identity_rows")

    @cached_property
    def checked_deletes(self) -> tuple[DataFrame, DataFrame]:
        """(distinct comment rows of stale pairs that may be deleted, those that may not, with ``error``).

        Each pair occurs once in ``delete_pairs``, so the join makes no new copies. They are counted after
        it, where a pair's comments are together already, so that the texts are shuffled once.
        """
        rows = (self.tables.scoped("comments", "term_code", self.config.cutoff)
                .select("student_id", "level_code", "term_code", "comment_text")
                .filter(F.col("comment_text").isNotNull())
                .join(self.delete_pairs, KEY, "inner"))
        counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        return split_rejects(counted, self.config.delete_rules)

    @cached_property
    def deletes(self) -> DataFrame:
        """Distinct comment rows to delete, with the student's external id and name."""
        return self.checked_deletes[0].select(*CHANGE_COLS)

    @cached_property
    def kept(self) -> DataFrame:
        """The comment table without the delete rows (NULL comments always stay)."""
        return delete_groups(self.tables.comments, self.delete_pairs, KEY, "comment_text", self.config.delete_rules)

    @cached_property
    def missing_rows(self) -> DataFrame:
        """Desired values the comments no longer show once the deletes are applied, with identity columns.

        Outside a delete pair the comments stay, so a value is missing when no
        comment shows it. Inside one, only comments that can't be deleted still show theirs.
        """
        gone = F.col("is_stale") & F.col("identity_rows").isNotNull()
        absent = F.when(gone, ~F.col("want.stays")).otherwise(~F.col("want.shown"))
        return self.pairs.withColumn("want", F.explode("wanted")).filter(absent).select(
            *KEY, "want.date_text", "external_id", "student_name", "identity_rows")

    @cached_property
    def missing(self) -> DataFrame:
        return self.missing_rows.select(*KEY, "date_text")

    @cached_property
    def candidates(self) -> DataFrame:
        """Missing values with identity and every level row in force at the term (NULL levels kept)."""
        with_id = self.missing_rows.filter(F.col("identity_rows").isNotNull())
        return asof_join(with_id, level_rows(self.tables.levels), "student_id", "term_code", "effective_term").withColumn(
            "comment_text", withdrawal_comment(F.col("date_text"), self.config.prefix))

    @cached_property
    def checked(self) -> tuple[DataFrame, DataFrame]:
        """(candidates passing every write rule, candidates failing one, with ``error``)."""
        return split_rejects(self.candidates, self.config.insert_rules)

    @cached_property
    def inserts(self) -> DataFrame:
        """Rows to insert, with external id and name; one that several candidates ask for is logged once."""
        return self.checked[0].select(*CHANGE_COLS).distinct()

    @cached_property
    def rejects(self) -> DataFrame:
        """Deletes and inserts breaking a write rule, with the writes each would have attempted.

        A delete is attempted for each stale value, stored copy and current identity row; an
        insert for each withdrawal version, current identity row and level row.
        """
        bad = self.checked[1]
        versions = self.tables.scoped("withdrawals", "term_code", self.config.cutoff).select(
            *KEY, F.struct("seq_no", "effective_date", "activity_ts").alias("version"))
        inserts = (bad.join(versions, KEY, "inner").groupBy(*bad.columns).agg(F.count_distinct("version").alias("versions"))
                   .select(F.lit("Insert").alias("action"), *CHANGE_COLS, "error",
                           (F.col("versions") * F.col("identity_rows") * F.col("level_rows"))
                           .cast("bigint").alias("attempts")))
        if not self.config.delete_rules:
            return inserts
        return inserts.unionByName(self.checked_deletes[1].select(
            F.lit("Delete").alias("action"), *CHANGE_COLS, "error",
            (F.col("stale_values") * F.col("copies") * F.col("identity_rows")).cast("bigint").alias("attempts")))

    @cached_property
    def changes(self) -> DataFrame:
        """The change log: Delete rows and Insert rows."""
        return change_log(self.deletes, self.inserts)

    @cached_property
    def outcomes(self) -> DataFrame:
        """What the run does to each student and term in scope, as counts: deleted, inserted, errors.

        All of it comes from one pass that carries numbers instead of the change rows themselves: a
        (student, term) has a row for its deletes and one for each missing value and level in force. The
        counts add up to those of ``changes`` and ``rejects``. The latest version is found while values are
        grouped, so that the versions needn't be sorted.
        """
        cfg, none = self.config, F.lit(0).cast("bigint")
        versions = (self.tables.scoped("withdrawals", "term_code", cfg.cutoff)
                    .select(*KEY, "seq_no", "effective_date", "activity_ts").filter(F.col("student_id").isNotNull()).distinct()
                    .select(*KEY, date_text(F.col("effective_date")).alias("value"), F.col("seq_no").alias("seq"), F.lit(False).alias("o"),
                            F.lit(False).alias("n"), F.lit(1).cast("bigint").alias("versions"), none.alias("rows"), none.alias("refused")))
        comments = (self.tables.scoped("comments", "term_code", cfg.cutoff)
                    .groupBy(*KEY, "level_code", "comment_text").agg(F.count("*").alias("copies")))
        refused = F.col("comment_text").isNotNull() & self.undeletable
        observed = comments.select(
            *KEY, clean_comment(F.col("comment_text"), cfg.prefix).alias("value"), F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("o"),
            self.undeletable.alias("n"), none.alias("versions"), (~self.undeletable).cast("bigint").alias("rows"),
            F.when(refused, F.col("copies")).otherwise(none).alias("refused"))
        pairs = (versions.unionByName(observed).groupBy(*KEY, "value")
                 .agg(*(F.max(c).alias(c) for c in ("seq", "o", "n")), *(F.sum(c).alias(c) for c in ("versions", "rows", "refused")))
                 .groupBy(*KEY).agg(
                     F.max("seq").alias("latest"), F.count_if("o").alias("shown"),
                     *(F.sum(c).alias(c) for c in ("versions", "rows", "refused")),
                     F.collect_list(F.when(F.col("seq").isNotNull(), F.struct("seq", "value", "o", "n"))).alias("dated"))
                 .withColumn("wanted", F.filter("dated", lambda x: x["seq"] == F.col("latest")))
                 .withColumn("stale_values", F.col("shown") - F.size(F.filter("wanted", lambda x: x["o"])))
                 .withColumn("is_stale", F.col("stale_values") > 0)
                 .join(self.identity, "student_id"))

        def item(term, value, deleted, errors) -> Column:  # without a term no level is looked up
            return F.struct(term.cast("string").alias("as_of"), value.cast("string").alias("date_text"),
                            deleted.alias("deleted"), errors.alias("failed"))

        missing = F.filter("wanted", lambda x: F.when(F.col("is_stale"), ~x["n"]).otherwise(~x["o"]))
        deletes = F.when(F.col("is_stale"), F.array(item(
            F.lit(None), F.lit(None), F.col("rows"), F.col("stale_values") * F.col("refused") * F.col("identity_rows"))))
        items = F.concat(F.coalesce(deletes, F.array()), F.transform(
            missing, lambda x: item(F.col("term_code"), x["value"], none, none)))
        rows = pairs.select(*KEY, "external_id", "student_name", "versions", "identity_rows", F.explode(items).alias("item")).select(
            "*", "item.*").drop("item")
        found = asof_join(rows, level_rows(self.tables.levels), "student_id", "as_of", "effective_term", how="left").withColumn(
            "comment_text", withdrawal_comment(F.col("date_text"), cfg.prefix))
        has_level, error = F.col("effective_term").isNotNull(), failed_rule(cfg.insert_rules)
        attempts = F.when(has_level & error.isNotNull(), F.col("versions") * F.col("identity_rows") * F.col("level_rows"))
        return found.select(*KEY, "deleted", (has_level & error.isNull()).cast("bigint").alias("inserted"),
                            (F.col("failed") + F.coalesce(attempts, none)).alias("errors"))

    @cached_property
    def totals(self) -> DataFrame:
        """One row: inserted, deleted, errors (attempted writes that failed) and processed; never NULL."""
        return self.outcomes.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "deleted", "errors"))
                                 ).withColumn("processed", F.col("inserted") + F.col("deleted"))

    def pinned(self, *names: str) -> "SyncPlan":
        """This plan with shared intermediates written once to the shared work folder.

        ``names`` are plan properties, written in the order given (default: the
        (student, term) pairs with their diff and the insert candidates, which feed
        the deletes, inserts and rejects). Each is written as Parquet under ``spark.checkpoint.dir`` and read
        back, so it is computed once instead of once per output that uses it, and a
        lost executor costs a re-read of that table rather than a recomputation from
        the raw inputs.
        """
        names = names or ("pairs", "candidates")
        spark = self.tables.comments.sparkSession
        work = new_work_dir(spark, "plan")
        plan = SyncPlan(self.tables, self.config)
        for name in names:
            path = f"{work}/{name}"
            getattr(plan, name).write.parquet(path, compression=COMPRESSION)
            plan.__dict__[name] = spark.read.parquet(path)
        return plan

    def records(self) -> DataFrame:
        """Change log and rejects in one DataFrame (``kind`` = change or reject).

        Writing this once computes the whole plan in a single job; the change log,
        rejects, totals and report are then read back from storage.
        """
        changes = self.changes.select(F.lit("change").alias("kind"), *LOG_COLS,
                                      F.lit(None).cast("string").alias("error"),
                                      F.lit(None).cast("bigint").alias("attempts"))
        rejects = self.rejects.select(F.lit("reject").alias("kind"), *REJECT_COLS)
        return changes.unionByName(rejects)


def reconcile(tables: SyncTables, config: SyncConfig | None = None) -> SyncPlan:
    """The plan of one sync run (nothing runs until an output is written or read)."""
    return SyncPlan(tables, config or SyncConfig())


def plan_deletes(tables: SyncTables, config: SyncConfig | None = None) -> DataFrame:
    """Comment rows to delete, with the student's external id and name."""
    return reconcile(tables, config).deletes


def plan_inserts(tables: SyncTables, config: SyncConfig | None = None) -> DataFrame:
    """Comment rows to insert, computed against the comments left after the deletes."""
    return reconcile(tables, config).inserts


def stamped_inserts(inserts: DataFrame, user: str, run_ts) -> DataFrame:
    """Rows an update run writes: the comment columns with one user and one timestamp."""
    return inserts.select("student_id", "level_code", "term_code", "comment_text",
                          F.lit(user).cast("string").alias("user_id"),
                          F.lit(run_ts).cast("timestamp_ntz").alias("activity_ts"))


def build_target_rows(inserts: DataFrame, user: str, run_ts, width: int = 30) -> DataFrame:
    """New comment rows: the user upper-cased and cut to ``width``, one timestamp for the run."""
    return stamped_inserts(inserts, stamp_user(user, width), run_ts)


def apply_changes(comments: DataFrame, changes: DataFrame, user: str, run_ts,
                  delete_rules: Sequence[tuple[Column | str, str]] = ()) -> DataFrame:
    """The new comment table: comments minus the Delete rows, plus the stamped Insert rows.

    Deletes are applied per (student, term) group: a group holding a delete row loses all its
    non-NULL comments that pass the ``delete_rules`` of the run, which are exactly its delete rows.
    """
    pairs = changes.filter(F.col("action") == "Delete").select(*KEY).distinct()
    kept = delete_groups(comments, pairs, KEY, "comment_text", delete_rules)
    inserts = changes.filter(F.col("action") == "Insert")
    return kept.unionByName(stamped_inserts(inserts, user, run_ts))


def removed_rows(comments: DataFrame, changes: DataFrame,
                 delete_rules: Sequence[tuple[Column | str, str]] = ()) -> DataFrame:
    """The rows that ``apply_changes`` takes out of ``comments``, copies included."""
    pairs = changes.filter(F.col("action") == "Delete").select(*KEY).distinct()
    return comments.filter(F.col("comment_text").isNotNull() & failed_rule(delete_rules).isNull()).join(
        pairs, KEY, "left_semi").select(*comments.columns)
