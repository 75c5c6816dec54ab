"""How far the comments lagged behind the withdrawals, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.text import clean_comment, date_text
from termsync.plans.config import SyncConfig
from termsync.plans.sync import KEY
from termsync.sources.tables import any_null

NEVER = "DATE '9999-12-01'"


def month_of(ts: str = "activity_ts") -> Column:
    return F.trunc(F.col(ts).cast("date"), "MM")


def backlog_by_month(withdrawals: DataFrame, comments: DataFrame, config: SyncConfig) -> DataFrame:
    """(month, desired, missing): students and terms with a withdrawal at the end of each month, and
    how many of them lacked its comment.

    A withdrawal version counts from the month it was recorded until a later version is; its comment
    is missing until one is recorded. So each student and term adds a few steps up or down, whatever
    the number of months, and only the sums per month are added up in order. The months run from the
    first withdrawal in scope to the last row of either table.
    """
    in_scope = F.col("term_code") >= F.lit(config.cutoff)
    in_pair = Window.partitionBy(*KEY)
    newer = in_pair.orderBy(F.col("seq_no").desc()).rangeBetween(Window.unboundedPreceding, -1)
    versions = (withdrawals.filter(in_scope & ~any_null([*KEY, "seq_no", "activity_ts"]))
                .groupBy(*KEY, F.col("seq_no").cast("bigint").alias("seq_no"), date_text(F.col("effective_date")).alias("value"))
                .agg(F.min(month_of()).alias("since"))
                .withColumn("replaced", F.min("since").over(newer)))
    # a cleaned comment is never empty, so '' can stand for NULL in the join
    shown = (comments.filter(in_scope & F.col("activity_ts").isNotNull())
             .groupBy(*KEY, F.coalesce(clean_comment(F.col("comment_text"), config.prefix), F.lit("")).alias("value"))
             .agg(F.min(month_of()).alias("shown")))
    spans = (versions.withColumn("value", F.coalesce("value", F.lit(""))).join(shown, [*KEY, "value"], "left")
             .withColumn("until", F.coalesce(F.least("replaced", "shown"), F.expr(NEVER))))

    # versions that share a number may be missing at once; the student and term counts once
    by_start = in_pair.orderBy("since", "until")
    covered = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.select("since", "until", F.greatest("since", covered).alias("begin"),
                          (F.row_number().over(by_start) == 1).cast("bigint").alias("first"))
    gap, none = (F.col("begin") < F.col("until")).cast("bigint"), F.lit(0).cast("bigint")

    def step(month: str, desired: Column, missing: Column) -> Column:
        return F.struct(F.col(month).alias("month"), desired.alias("desired"), missing.alias("missing"))

    steps = (marked.select(F.inline(F.array(step("since", F.col("first"), none), step("begin", none, gap),
                                            step("until", none, -gap))))
             .groupBy("month").agg(F.sum("desired").alias("desired"), F.sum("missing").alias("missing")))

    months = (withdrawals.select(F.when(in_scope, month_of()).alias("first"), month_of().alias("last"))
              .unionByName(comments.select(F.lit(None).cast("date").alias("first"), month_of().alias("last")))
              .agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month")))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a month
    return months.join(steps, "month", "left").select(
        "month", *(F.coalesce(F.sum(c).over(so_far), none).alias(c) for c in ("desired", "missing")))
