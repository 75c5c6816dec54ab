"""Structured Streaming versions of the sync job's inputs and checks.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Stateful results are maintained in the state store
and published as an append-only emission log: each micro-batch writes the rows of
the keys it changed under its batch id, and the current result is, per key, the
rows of the latest batch that touched it. A replayed batch writes the same rows
again under the same batch id, which readers collapse, so nothing is lost or
counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termsync.functions.text import clean_comment, date_text
from termsync.session import written
from termsync.sources.store import read_if_there
from termsync.sources.tables import COMMENTS, WITHDRAWALS, empty_as_null

W_KEY = ["student_id", "term_code", "seq_no"]
W_COLS = ["student_id", "term_code", "seq_no", "effective_date", "activity_ts"]


def withdrawal_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Withdrawal files arriving in ``path`` as a stream with the declared schema."""
    raw = (spark.readStream.schema(WITHDRAWALS).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(path))
    return empty_as_null(raw)


def comment_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Comment files arriving in ``path`` as a stream with the declared schema."""
    raw = (spark.readStream.schema(COMMENTS).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(path))
    return empty_as_null(raw)


@dataclass
class EmissionLog:
    """Append-only log of per-key updates, one folder per micro-batch and attempt."""

    spark: SparkSession
    path: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")

    def rows(self) -> DataFrame | None:
        found = read_if_there(lambda: self.spark.read.parquet(self.path))
        return None if found is None else found.drop("attempt")

    def current(self, keys: Sequence[str], schema: str) -> DataFrame:
        """Per key, the distinct rows of the latest batch that emitted the key, with the columns of ``schema``."""
        rows, nothing = self.rows(), self.spark.createDataFrame([], schema)
        if rows is None:
            return nothing
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return (rows.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
                .select(*nothing.columns).distinct())


def _start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           available_now: bool = True, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedup_deliveries(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each (student, term, sequence) passes once, however late a copy arrives.

    The dedup state holds every key seen (no watermark, since copies may arrive
    at any time); the file sink commits each batch exactly once with the query
    checkpoint, so a restart never emits a key twice.
    """
    cond = F.col("student_id").isNotNull() & F.col("term_code").isNotNull() & F.col("seq_no").isNotNull()
    writer = (stream.filter(cond).dropDuplicates(W_KEY).select(*W_COLS)
              .writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_updates(stream: DataFrame) -> DataFrame:
    """Running latest version per (student, term): the row with the greatest seq_no.

    The aggregate is a max over (seq_no, date, activity), so copies and late
    lower versions never replace it; rows tied on seq_no are copies by the table's
    key, so one row per key is kept.
    """
    latest = F.max(F.struct("seq_no", "effective_date", "activity_ts")).alias("_r")
    cond = F.col("student_id").isNotNull() & F.col("term_code").isNotNull() & F.col("seq_no").isNotNull()
    return (stream.filter(cond).groupBy("student_id", "term_code").agg(latest)
            .select("student_id", "term_code", "_r.seq_no", "_r.effective_date", "_r.activity_ts"))


def maintain_latest(stream: DataFrame, log: EmissionLog, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the latest withdrawal per (student, term) as the stream arrives."""
    return _start(latest_updates(stream), checkpoint, log.write, available_now)


def read_latest(log: EmissionLog) -> DataFrame:
    return log.current(["student_id", "term_code"], "student_id long, term_code string, seq_no long, "
                                                    "effective_date date, activity_ts timestamp_ntz")


def maintain_missing(stream: DataFrame, comments: DataFrame, log: EmissionLog, checkpoint: str,
                     cutoff: str, prefix: str, available_now: bool = True) -> StreamingQuery:
    """Keep, per (student, term) in scope, the desired value the comments do not show.

    Each batch takes the keys whose latest version changed, and emits their
    current missing value, or a tombstone when the comments now show it. The values that the
    comments show are worked out once, when the stream starts.
    """
    observed = written(comments.filter(F.col("term_code") >= cutoff).select(
        F.col("student_id").alias("shown_student"), F.col("term_code").alias("shown_term"),
        clean_comment(F.col("comment_text"), prefix).alias("value")).distinct(), "observed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        desired = (batch.filter(F.col("term_code") >= cutoff)
                   .select("student_id", "term_code", date_text(F.col("effective_date")).alias("date_text")))
        same = ((F.col("student_id") == F.col("shown_student")) & (F.col("term_code") == F.col("shown_term"))
                & F.col("date_text").eqNullSafe(F.col("value")))
        log.write(desired.join(observed, same, "left").select(
            "student_id", "term_code", "date_text", F.col("shown_student").isNull().alias("present")), batch_id)

    return _start(latest_updates(stream), checkpoint, handle, available_now)


def read_missing(log: EmissionLog) -> DataFrame:
    current = log.current(["student_id", "term_code"],
                          "student_id long, term_code string, date_text string, present boolean")
    return current.filter(F.col("present")).select("student_id", "term_code", "date_text")


def _emit(log: EmissionLog):
    return lambda batch, batch_id: log.write(batch, batch_id)


def maintain_daily_counts(stream: DataFrame, log: EmissionLog, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Distinct versions per (arrival day, term, student), for day-and-term counts.

    Copies of one version count once (deduplicated on day, term, student and
    sequence); the per-student counts are kept in state and summed when read, so
    a busy term never needs a set of all its students in one place.
    """
    day = F.to_date("activity_ts").alias("day")
    per_student = (stream.filter(F.col("student_id").isNotNull() & F.col("seq_no").isNotNull())
                   .select(day, "term_code", "student_id", "seq_no")
                   .dropDuplicates(["day", "term_code", "student_id", "seq_no"])
                   .groupBy("day", "term_code", "student_id").agg(F.count(F.lit(1)).alias("versions")))
    return _start(per_student, checkpoint, _emit(log), available_now)


def read_daily_counts(log: EmissionLog) -> DataFrame:
    current = log.current(["day", "term_code", "student_id"],
                          "day date, term_code string, student_id long, versions long")
    return current.groupBy("day", "term_code").agg(
        F.sum("versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).alias("students"))


def maintain_late_arrivals(stream: DataFrame, log: EmissionLog, checkpoint: str, lag_days: int = 90,
                           available_now: bool = True) -> StreamingQuery:
    """Per term, distinct versions recorded more than ``lag_days`` after their date."""
    lag = F.datediff(F.to_date("activity_ts"), F.col("effective_date"))
    late = (stream.filter(F.col("effective_date").isNotNull())
            .withColumn("lag", lag).filter(F.col("lag") > lag_days)
            .dropDuplicates(W_COLS)
            .groupBy("term_code").agg(F.count(F.lit(1)).alias("late_rows"),
                                      F.max("lag").cast("int").alias("max_lag_days")))
    return _start(late, checkpoint, _emit(log), available_now)


def read_late_arrivals(log: EmissionLog) -> DataFrame:
    return log.current(["term_code"], "term_code string, late_rows long, max_lag_days int")


def maintain_hourly_comment_writes(stream: DataFrame, log: EmissionLog, checkpoint: str,
                                   batch_user: str = "BATCH_SYNC", available_now: bool = True) -> StreamingQuery:
    """Comments written per clock hour and level, and how many by the batch account."""
    counts = (stream.groupBy(F.window("activity_ts", "1 hour").alias("w"), "level_code")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.coalesce(F.col("user_id") == batch_user, F.lit(False)))
                   .cast("bigint").alias("batch_rows"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      "level_code", "rows", "batch_rows"))
    return _start(counts, checkpoint, _emit(log), available_now)


def read_hourly_comment_writes(log: EmissionLog) -> DataFrame:
    return log.current(["window_start", "level_code"],
                       "window_start timestamp_ntz, level_code string, rows long, batch_rows long")
