"""Versioned publishing of the comment table and per-run outputs, without transactions.

Parquet has no DELETE or MERGE, and overwriting a path that the plan is reading
destroys it. So every result goes to a new folder, and a small append-only commit
log names the folders that are complete. A folder is current only once its commit
row is in the log; a write that stops half way leaves an uncommitted folder that
readers never see. Nothing is ever overwritten, and only ``expire`` removes anything.

The rows of a version lie in buckets by a hash of their key, each a folder of plain Parquet
files. A change of a few keys writes only their buckets anew; the new version shares the
folders of all others with the one before, so its cost follows the change and not the table.

Several writers may share a store, one at a time: nightly runs, repairs and streams. Each
numbers its own runs or batches, so a version belongs to a writer and a number, never to a
number alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.session import COMPRESSION
from termsync.sources.tables import COMMENTS, empty_as_null

VERSION_LOG = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("buckets", T.IntegerType()),  # NULL for a source table, which has none
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("bucket", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]))),
])

EXPIRY_LOG = T.StructType([
    T.StructField("oldest", T.LongType()),  # the oldest version kept
    T.StructField("expired_at", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("writer", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("base_version", T.LongType()),
    T.StructField("committed_at", T.StringType()),
])

RECORDS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("student_name", T.StringType()),
    T.StructField("level_code", T.StringType()),
    T.StructField("term_code", T.StringType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.LongType()),
])

TOTALS = T.StructType([
    T.StructField("inserted", T.LongType()),
    T.StructField("deleted", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("processed", T.LongType()),
])


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


JOB_WRITER = "run"


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist yet; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _last(spark: SparkSession, path: str, schema: T.StructType, order: str, **equal) -> Row | None:
    """The commit row with the greatest ``order`` among those with the given values, if any."""
    log = read_if_there(lambda: spark.read.schema(schema).json(path))
    if log is None:
        return None
    for name, value in equal.items():
        log = log.filter(F.col(name) == F.lit(value))
    return log.orderBy(F.desc(order)).first()


def _append_log(spark: SparkSession, path: str, schema: T.StructType, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(path)


@dataclass
class VersionStore:
    """Published versions of one table under ``root``; version 0 is the source table.

    ``buckets`` should grow with the table; a version written with another number of them is
    written anew as a whole by the next change.
    """

    spark: SparkSession
    root: str
    schema: T.StructType = COMMENTS
    key: str = "student_id"
    buckets: int = 32
    written: set[str] = field(default_factory=set, init=False, repr=False)  # folders this object wrote

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    @property
    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.hash(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.buckets)).alias("bucket")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the rows of ``keys``."""
        return sorted(row["bucket"] for row in keys.select(self.bucket).distinct().collect())

    def current(self) -> Row | None:
        return _last(self.spark, self.log_path, VERSION_LOG, "version")

    def ensure_base(self, source_path: str) -> Row:
        """Register ``source_path`` as version 0 if the store has no version yet."""
        if self.current() is None:
            _append_log(self.spark, self.log_path, VERSION_LOG, (0, source_path, None, None, None, _now(), None, None))
        return self.current()

    def read(self, entry: Row | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The rows of a version, by default the current one, with empty strings as NULL.

        With ``buckets``, other folders aren't read; a version without such buckets is read as a whole.
        """
        return empty_as_null(self.read_raw(entry, buckets))

    def read_raw(self, entry: Row | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The declared columns of a version as stored (for filters pushed to the scan)."""
        entry = entry or self.current()
        if entry is None:
            raise ValueError(f"no published version under {self.root}")
        paths = [entry["path"]]
        if entry["parts"] is not None:
            narrow = buckets is not None and entry["buckets"] == self.buckets
            paths = [p["path"] for p in entry["parts"] if not narrow or p["bucket"] in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def write_version_data(self, df: DataFrame, version: int) -> str:
        """Write rows of a version to a new folder; they are not current until committed."""
        folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        self.written.add(folder)
        (df.select(*self.schema.fieldNames(), self.bucket).hint("rebalance", "bucket")
         .write.partitionBy("bucket").mode("errorifexists").parquet(path, compression=COMPRESSION))
        return path

    def commit(self, version: int, path: str, run_id: int | None, writer: str = JOB_WRITER,
               shared: Collection[Row] = ()) -> Row:
        """Make the rows under ``path`` and the ``shared`` parts of older versions the current version."""
        written = self.spark.read.schema("bucket int").parquet(path).groupBy("bucket").count().collect()
        parts = [*map(tuple, shared), *((r["bucket"], f"{path}/bucket={r['bucket']}", r["count"]) for r in written)]
        _append_log(self.spark, self.log_path, VERSION_LOG, (
            version, path, writer, run_id, sum(p[2] for p in parts), _now(), self.buckets, sorted(parts)))
        return self.current()

    def published_by(self, run_id: int, writer: str = JOB_WRITER) -> Row | None:
        return _last(self.spark, self.log_path, VERSION_LOG, "version", writer=writer, run_id=run_id)

    def publish(self, df: DataFrame, run_id: int, writer: str = JOB_WRITER) -> Row:
        """Make ``df`` the new current version; each run of a writer publishes at most once."""
        done = self.published_by(run_id, writer)
        if done is not None:
            return done
        current = self.current()
        version = (current["version"] + 1) if current is not None else 1
        return self.commit(version, self.write_version_data(df, version), run_id, writer)

    def publish_changed(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame], run_id: int,
                        writer: str = JOB_WRITER) -> Row:
        """A new version in which ``change`` has been applied, writing only the buckets of ``keys``.

        ``change`` gets the current rows of whole buckets and returns what they become; it may alter
        rows of ``keys`` only.
        """
        done = self.published_by(run_id, writer)
        if done is not None:
            return done
        current = self.current()
        if current is None or current["buckets"] != self.buckets:
            return self.publish(change(self.read(current)), run_id, writer)
        touched = self.buckets_of(keys)
        version = current["version"] + 1
        path = self.write_version_data(change(self.read(current, touched)), version)
        return self.commit(version, path, run_id, writer, [p for p in current["parts"] if p["bucket"] not in touched])

    def versions(self) -> list[Row]:
        """The versions that can be read, oldest first."""
        log = read_if_there(lambda: self.spark.read.schema(VERSION_LOG).json(self.log_path))
        expired = _last(self.spark, f"{self.root}/_expired", EXPIRY_LOG, "oldest")
        if log is None:
            return []
        return log.filter(F.col("version") >= (expired["oldest"] if expired else 0)).orderBy("version").collect()

    def _folder(self, path: str):
        """(file system, path object) of a path under the store, on whatever storage it lies."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _folders_in(self, path: str, prefix: str) -> list[str]:
        files, folder = self._folder(path)
        names = [entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory()]
        return sorted(name for name in names if name.startswith(prefix))

    def unused(self) -> list[str]:
        """Folders under the store that no readable version uses: of expired versions and stopped writes.

        A write that is going on counts too, so ask only while no writer is at work.
        """
        versions = self.versions()
        if not versions:
            return []
        used = {"/".join(part["path"].split("/")[-2:]) for v in versions for part in v["parts"] or ()}
        found = []
        for folder in self._folders_in("", "v"):
            buckets = [f"{folder}/{bucket}" for bucket in self._folders_in(folder, "bucket=")]
            free = [bucket for bucket in buckets if bucket not in used]
            found += free if len(free) < len(buckets) else [folder]
        return found

    def expire(self, keep: int) -> list[str]:
        """Keep only the newest ``keep`` versions and remove what they don't use; returns the folders removed.

        The log first names the oldest version kept, so that a clean-up which stops half way leaves
        no version half readable, and the next one removes the rest. Only folders that this object
        wrote are removed. ``unused`` lists those left by earlier processes, for the owner of the storage.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        versions = self.versions()
        if len(versions) > keep:
            _append_log(self.spark, f"{self.root}/_expired", EXPIRY_LOG, (versions[-keep]["version"], _now()))
        removed = [path for path in self.unused() if path.split("/")[0] in self.written]
        for path in removed:
            files, folder = self._folder(path)
            files.delete(folder, True)
        return removed


@dataclass
class RunOutputs:
    """Change log, rejects, totals and report of each run, one committed attempt per run."""

    spark: SparkSession
    root: str
    writer: str = JOB_WRITER

    @property
    def log_path(self) -> str:
        return f"{self.root}/_runs"

    def latest(self, run_id: int) -> Row | None:
        return _last(self.spark, self.log_path, RUN_LOG, "committed_at", writer=self.writer, run_id=run_id)

    def new_attempt(self, run_id: int) -> str:
        return f"{self.root}/run_id={run_id}/attempt-{uuid.uuid4().hex[:12]}"

    def write_records(self, attempt: str, records: DataFrame) -> None:
        records.select(*RECORDS.fieldNames()).write.mode("errorifexists").parquet(f"{attempt}/records", compression=COMPRESSION)

    def write_totals(self, attempt: str, totals: DataFrame) -> None:
        totals.select(*TOTALS.fieldNames()).write.mode("errorifexists").parquet(f"{attempt}/totals")

    def write_report(self, attempt: str, lines: DataFrame) -> None:
        """Report lines, trailing blanks removed, as gzipped text and as a table; ``lines`` comes in line order."""
        (lines.select(F.rtrim(F.col("line")).alias("value"))
         .write.mode("errorifexists").text(f"{attempt}/report", compression="gzip"))
        lines.select("line_no", F.rtrim(F.col("line")).alias("line")).write.mode(
            "errorifexists").parquet(f"{attempt}/report_lines", compression=COMPRESSION)

    def commit(self, run_id: int, attempt: str, base_version: int | None) -> None:
        _append_log(self.spark, self.log_path, RUN_LOG, (self.writer, run_id, attempt, base_version, _now()))

    def _path(self, run_id: int) -> str:
        entry = self.latest(run_id)
        if entry is None:
            raise ValueError(f"run {run_id} has no recorded outputs")
        return entry["path"]

    def records(self, run_id: int) -> DataFrame:
        return self.spark.read.schema(RECORDS).parquet(f"{self._path(run_id)}/records")

    def changes(self, run_id: int) -> DataFrame:
        return (self.records(run_id).filter(F.col("kind") == "change")
                .drop("kind", "error", "attempts"))

    def rejects(self, run_id: int) -> DataFrame:
        return self.records(run_id).filter(F.col("kind") == "reject").drop("kind")

    def totals(self, run_id: int) -> DataFrame:
        return self.spark.read.schema(TOTALS).parquet(f"{self._path(run_id)}/totals")

    def report_lines(self, run_id: int) -> DataFrame:
        return self.spark.read.schema("line_no long, line string").parquet(
            f"{self._path(run_id)}/report_lines")
