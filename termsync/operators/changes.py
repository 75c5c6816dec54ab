"""Set-based change operators: diffs, deletes, insert-only merges, rejects and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` with no equal row in ``right``; NULL equals NULL.

    Columns are matched by position and take ``left``'s names. Spark plans this as
    a null-safe anti join plus a partial aggregate, so repeated rows collapse
    before the shuffle.
    """
    return left.subtract(right.toDF(*left.columns))


def change_log(deletes: DataFrame, inserts: DataFrame, action: str = "action") -> DataFrame:
    """Both phases in one log, tagged 'Delete' and 'Insert'."""
    cols = [c for c in deletes.columns]
    return (deletes.select(F.lit("Delete").alias(action), *cols)
            .unionByName(inserts.select(F.lit("Insert").alias(action), *cols)))


def expand_to_group(diff: DataFrame, target: DataFrame, on: Sequence[str]) -> DataFrame:
    """Every target row whose ``on`` columns equal those of some diff row."""
    return target.join(diff.select(*on).distinct(), list(on), "left_semi").select(*target.columns)


def delete_matching(target: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Target rows not equal to any of ``rows`` on ``on``; a NULL never matches."""
    return target.join(rows.select(*on).distinct(), list(on), "left_anti").select(*target.columns)


def delete_groups(target: DataFrame, groups: DataFrame, on: Sequence[str], value: str,
                  rules: Sequence[tuple[Column | str, str]] = ()) -> DataFrame:
    """Target rows outside ``groups``, plus those inside whose ``value`` is NULL or that break a rule.

    This equals ``delete_matching`` with the distinct non-NULL rows of the groups,
    since every such row is itself a delete row. It joins on the short group key
    instead of the full row, so long texts are never shuffled as join keys.
    """
    flagged = groups.select(*on).distinct().withColumn("_in_group", F.lit(True))
    return (target.join(flagged, list(on), "left")
            .filter(F.col("_in_group").isNull() | F.col(value).isNull() | failed_rule(rules).isNotNull())
            .select(*target.columns))


def insert_missing(target: DataFrame, rows: DataFrame, on: Sequence[str],
                   texts: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge on ``on``: (merged table, rows actually inserted).

    Repeated source rows insert once; a source row equal to an existing target row
    on ``on`` (plain equality) is not inserted; existing rows never change. Of the columns
    ``texts`` among ``on`` only a SHA-256 digest is compared, so the target's texts are never shuffled.
    """
    keys = {f"_key_{i}": F.sha2(F.col(c), 256) if c in texts else F.col(c) for i, c in enumerate(on)}
    there = target.select(*(column.alias(key) for key, column in keys.items())).distinct()
    fresh = rows.dropDuplicates(list(on)).withColumns(keys).join(there, list(keys), "left_anti").select(*rows.columns)
    return target.unionByName(fresh.select(*target.columns)), fresh


def failed_rule(rules: Sequence[tuple[Column | str, str]]) -> Column:
    """The reason of the first rule a row breaks, NULL if it breaks none.

    Each rule is (condition that marks a bad row, as a column or SQL text; reason text).
    """
    reason = F.lit(None).cast("string")
    for bad, text in reversed(list(rules)):
        condition = F.expr(bad) if isinstance(bad, str) else bad
        reason = F.when(F.coalesce(condition, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def split_rejects(df: DataFrame, rules: Sequence[tuple[Column | str, str]]) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, rows failing one with ``error`` naming the first failed rule)."""
    tagged = df.withColumn("error", failed_rule(rules))
    return tagged.filter(F.col("error").isNull()).drop("error"), tagged.filter(F.col("error").isNotNull())


def control_totals(changes: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row: inserted, deleted, errors (sum of attempts) and processed; never NULL."""
    marks = (changes.select(F.col("action"), F.lit(0).cast("bigint").alias("attempts"))
             .unionByName(rejects.select(F.lit("Error").alias("action"),
                                         F.col("attempts").cast("bigint").alias("attempts"))))
    agg = marks.agg(
        F.count_if(F.col("action") == "Insert").cast("bigint").alias("inserted"),
        F.count_if(F.col("action") == "Delete").cast("bigint").alias("deleted"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("errors"),
    )
    return agg.withColumn("processed", F.col("inserted") + F.col("deleted"))


def multiset_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose count differs between two tables: change 'added' or 'removed' and copies.

    One signed aggregate over both inputs (NULL equal to NULL in the grouping), with
    partial aggregation, so a row stored many times ships as one count per task.
    """
    cols = before.columns
    signed = (before.select(*cols, F.lit(-1).cast("bigint").alias("_d"))
              .unionByName(after.select(*cols, F.lit(1).cast("bigint").alias("_d"))))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
        *cols,
        F.abs(F.col("_net")).alias("copies"))
