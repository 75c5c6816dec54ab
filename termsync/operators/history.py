"""Operators over versioned and effective-dated history tables.

Every window and join here is keyed by the person number first, so each student's
history is handled inside one partition group and nothing is ever partitioned by
a constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.text import display_name


def filter_from_cutoff(df: DataFrame, col: str, cutoff: str) -> DataFrame:
    """Rows whose term is at or after ``cutoff`` (text order); pushed to the scan."""
    return df.filter(F.col(col) >= F.lit(cutoff))


def filter_current(df: DataFrame, marker: str = "change_ind") -> DataFrame:
    """History rows whose change marker is NULL (the current rows)."""
    return df.filter(F.col(marker).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding the greatest ``order`` within each key; ties all stay.

    Rows with a NULL key or order value drop, and exact copies count once. Copies
    are removed first by a partial (map-side) aggregate, so a row re-delivered
    millions of times never reaches one task in full; ``rank() == 1`` then plans
    with a partial group limit before its shuffle, so superseded versions are
    discarded map-side as well.
    """
    cond = F.col(order).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.filter(cond).distinct()
            .withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def with_display_name(df: DataFrame, last: str = "last_name", first: str = "first_name", width: int = 30,
                      out: str = "student_name") -> DataFrame:
    """``df`` with a 'Last, First' display name column, cut to ``width`` and title-cased."""
    return df.withColumn(out, display_name(F.col(last), F.col(first), width))


def current_names(identities: DataFrame, width: int = 30) -> DataFrame:
    """Current identity rows with their display name (student_id, external_id, student_name)."""
    named = with_display_name(filter_current(identities), width=width)
    return named.select("student_id", "external_id", "student_name")


def chosen_identity(identities: DataFrame, width: int = 30) -> DataFrame:
    """One row per student with a current identity.

    external_id and student_name come from the current row with the smallest name,
    then external id; identity_rows counts the student's current rows (copies
    included), which multiplies the writes a failing insert would attempt. The
    aggregate is partial, so a student with many rows still ships one row per task.
    """
    best = F.min(F.struct("student_name", "external_id"))
    return (current_names(identities, width)
            .groupBy("student_id")
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("identity_rows"))
            .select("student_id",
                    F.col("_best.external_id").alias("external_id"),
                    F.col("_best.student_name").alias("student_name"),
                    "identity_rows"))


def asof_keys(left: DataFrame, right: DataFrame, by: str, left_on: str, right_on: str,
              out: str = "asof_key") -> DataFrame:
    """For each distinct (by, left_on), the greatest right_on <= left_on with the same ``by``.

    Backward and inclusive. Computed as a union of both key sets sorted inside each
    ``by`` group with a running maximum over the right keys, so the cost is linear
    in the two key sets: no pair of left and right rows is ever formed. Left keys
    without a match get NULL.
    """
    lk = (left.select(F.col(by).alias("_by"), F.col(left_on).alias("_k"))
          .filter(F.col("_by").isNotNull() & F.col("_k").isNotNull())
          .distinct().withColumn("_side", F.lit(1)))
    rk = (right.select(F.col(by).alias("_by"), F.col(right_on).alias("_k"))
          .filter(F.col("_by").isNotNull() & F.col("_k").isNotNull())
          .distinct().withColumn("_side", F.lit(0)))
    # Both key sets are distinct, so one ``by`` group holds at most two keys per
    # distinct term, however many rows the student has in either table.
    w = (Window.partitionBy("_by").orderBy("_k", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.max(F.when(F.col("_side") == 0, F.col("_k"))).over(w)
    return (lk.unionByName(rk)
            .withColumn(out, running)
            .filter(F.col("_side") == 1)
            .select(F.col("_by").alias(by), F.col("_k").alias(left_on), F.col(out)))


def asof_join(left: DataFrame, right: DataFrame, by: str, left_on: str, right_on: str,
              how: str = "inner") -> DataFrame:
    """Join each left row to every right row of the same ``by`` at the greatest right_on <= left_on.

    Rows of ``right`` tied on that right_on all match. With ``how='inner'`` left
    rows without a match drop; with ``'left'`` they stay with NULL right columns.
    The left rows travel through the sort with the right side's distinct keys, so
    ``left`` is computed once.
    """
    row = F.struct(*left.columns)
    lefts = left.select(F.col(by).alias("_by"), F.col(left_on).alias("_k"), F.lit(1).alias("_side"), row.alias("_row"))
    if how == "inner":
        lefts = lefts.filter(F.col("_by").isNotNull() & F.col("_k").isNotNull())
    keys = (right.select(F.col(by).alias("_by"), F.col(right_on).alias("_k"))
            .filter(F.col("_by").isNotNull() & F.col("_k").isNotNull()).distinct().withColumn("_side", F.lit(0)))
    so_far = (Window.partitionBy("_by").orderBy("_k", "_side")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = F.max(F.when(F.col("_side") == 0, F.col("_k"))).over(so_far)
    matched = (lefts.unionByName(keys, allowMissingColumns=True).withColumn(right_on, in_force)
               .filter(F.col("_side") == 1).select("_row.*", right_on))
    return matched.join(right, [by, right_on], how)


def level_rows(levels: DataFrame) -> DataFrame:
    """Distinct level rows with a student and a term; level_rows counts their stored copies."""
    return (levels.filter(F.col("student_id").isNotNull() & F.col("effective_term").isNotNull())
            .groupBy("student_id", "effective_term", "level_code")
            .agg(F.count(F.lit(1)).alias("level_rows")))


def level_as_of(pairs: DataFrame, levels: DataFrame, student: str = "student_id",
                term: str = "term_code") -> DataFrame:
    """Level rows in force at each (student, term): the greatest effective_term <= term.

    One row per distinct (student, term, effective_term, level_code), NULL levels
    kept, with level_rows = stored copies of that level row. Pairs with no level
    in force are absent.
    """
    keys = pairs.select(F.col(student).alias("student_id"), term).distinct()
    return asof_join(keys, level_rows(levels), by="student_id", left_on=term, right_on="effective_term")


def validity_ranges(levels: DataFrame) -> DataFrame:
    """Effective-dated rows turned into [effective_term, valid_to_term) ranges.

    valid_to_term is the student's next greater effective_term, NULL for the last
    one; rows tied on effective_term share a range.
    """
    distinct_rows = (levels.filter(F.col("student_id").isNotNull() & F.col("effective_term").isNotNull())
                     .select("student_id", "effective_term", "level_code").distinct())
    terms = distinct_rows.select("student_id", "effective_term").distinct()
    nxt = F.lead("effective_term").over(Window.partitionBy("student_id").orderBy("effective_term"))
    bounds = terms.withColumn("valid_to_term", nxt)
    return distinct_rows.join(bounds, ["student_id", "effective_term"], "inner").select(
        "student_id", "level_code", "effective_term", "valid_to_term")


def versions_per_key(df: DataFrame, keys: Sequence[str], row_cols: Sequence[str]) -> DataFrame:
    """Number of distinct rows (over ``row_cols``) per key, NULLs included in a row."""
    return df.groupBy(*keys).agg(F.count_distinct(F.struct(*row_cols)).alias("versions"))
