"""Report ordering and consecutive line numbers without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def change_order() -> list[Column]:
    """Deletes before inserts; then name, term descending, student, level and comment.

    Strings compare by code point and NULLs sort first, except the descending term.
    """
    return [F.col("action").asc_nulls_first(), F.col("student_name").asc_nulls_first(),
            F.col("term_code").desc_nulls_last(), F.col("student_id").asc_nulls_first(),
            F.col("level_code").asc_nulls_first(), F.col("comment_text").asc_nulls_first()]


def order_changes(df: DataFrame) -> DataFrame:
    """The change log in report order (a range-partitioned distributed sort)."""
    return df.orderBy(*change_order())


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "line_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n following ``order``, which must be a total order.

    Rows are range-partitioned and sorted within each partition, the sorted data
    is checkpointed to the shared checkpoint folder (so a lost executor cannot
    reshuffle it), per-partition row counts (one small row per partition) give
    each partition's offset, and every row adds its offset to its index within
    the partition. No step runs on one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["count"]
    if not offsets:
        return ordered.drop("_mid", "_pid").withColumn(out, F.lit(None).cast("bigint"))
    table = spark.createDataFrame(sorted(offsets.items()), "_pid long, _offset long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = ordered.join(F.broadcast(table), "_pid", "inner")
    return numbered.select((local + F.col("_offset") + 1).alias(out),
                           *[c for c in df.columns])
