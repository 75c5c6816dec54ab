"""Approximate dashboard figures: sketches merged across tasks, never exact sets.

Distinct counts use HyperLogLog sketches, which count small groups almost exactly, and
quantiles use ``percentile_approx``; both aggregate partially on every task and merge small
sketches, so a popular user or term never ships its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketches, as a power of two: a standard error of 0.8%.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS)))


def approx_students_missing_per_term(missing: DataFrame) -> DataFrame:
    """Estimated distinct students per term with a missing withdrawal value."""
    return missing.groupBy("term_code").agg(
        distinct_estimate("student_id").alias("students"))


def withdrawal_lags(withdrawals: DataFrame) -> DataFrame:
    """Distinct dated withdrawal rows with lag = days from withdrawal date to recording date."""
    cols = ["student_id", "term_code", "seq_no", "effective_date", "activity_ts"]
    return (withdrawals.select(*cols).distinct().filter(F.col("effective_date").isNotNull())
            .withColumn("lag", F.datediff(F.to_date("activity_ts"), F.col("effective_date"))))


def approx_withdrawal_lag_quantiles(withdrawals: DataFrame) -> DataFrame:
    """Per term: row count and approximate median and 90th percentile of the lag in days."""
    q = F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY)
    return (withdrawal_lags(withdrawals).groupBy("term_code")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("term_code", "rows", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def frequent_comment_texts(comments: DataFrame, cutoff: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent non-empty comment texts in scope with their counts.

    Counts are exact (a partial aggregate per text); the top-k is taken per task
    and merged, so no task sees all texts.
    """
    return (comments.filter((F.col("term_code") >= cutoff) & F.col("comment_text").isNotNull())
            .groupBy("comment_text").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("comment_text").asc())
            .limit(top))


def approx_students_per_user(comments: DataFrame) -> DataFrame:
    """Per user and year: exact rows and estimated distinct students."""
    return comments.groupBy("user_id", F.year("activity_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_estimate("student_id").alias("students"))


def sample_rows(df: DataFrame, key: list[str], fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the row's key and the seed, so the same seed and
    input give the same sample however the data is partitioned or recomputed.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    unit = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))
    return df.filter(unit < F.lit(fraction))
