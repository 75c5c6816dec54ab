"""Declared schemas and typed reads of the registrar tables.

Every read enforces the declared schema (no inference), reads only the declared
columns, and turns empty strings into NULL, since the source system stores an
empty string as NULL. Loads that feed a typed table split off rows that break the
table's NOT NULL columns instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WITHDRAWALS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("term_code", T.StringType()),
    T.StructField("seq_no", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("activity_ts", T.TimestampNTZType()),
])

COMMENTS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("level_code", T.StringType()),
    T.StructField("term_code", T.StringType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("activity_ts", T.TimestampNTZType()),
])

IDENTITIES = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("change_ind", T.StringType()),
])

LEVELS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("effective_term", T.StringType()),
    T.StructField("level_code", T.StringType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("param_no", T.StringType()),
    T.StructField("param_value", T.StringType()),
    T.StructField("activity_ts", T.TimestampNTZType()),
])

PARAM_DEFS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("param_no", T.StringType()),
    T.StructField("description", T.StringType()),
])

TERMS = T.StructType([
    T.StructField("term_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

SCHEMAS = {
    "withdrawals": WITHDRAWALS,
    "comments": COMMENTS,
    "identities": IDENTITIES,
    "levels": LEVELS,
    "run_params": RUN_PARAMS,
    "param_defs": PARAM_DEFS,
    "terms": TERMS,
}

# Columns that must be present for a row to enter the typed table.
REQUIRED = {
    "withdrawals": ("student_id", "term_code", "seq_no"),
    "comments": ("student_id", "level_code", "term_code", "activity_ts"),
}


def empty_as_null(df: DataFrame) -> DataFrame:
    """Every string column with '' replaced by NULL; other values untouched."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the declared columns of a Parquet table with empty strings as NULL."""
    return empty_as_null(spark.read.schema(schema).parquet(path).select(*schema.fieldNames()))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, table_path(root, name), SCHEMAS[name])


def any_null(columns) -> Column:
    cond = F.lit(False)
    for name in columns:
        cond = cond | F.col(name).isNull()
    return cond


def split_required(df: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """(rows with every listed column filled, rows with some listed column NULL)."""
    bad = any_null(columns)
    return df.filter(~bad), df.filter(bad)


def first_null_column(columns) -> Column:
    """Name of the first NULL column among ``columns``, in the given order."""
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


class SyncTables:
    """The four inputs of the sync job, typed and cleaned.

    ``raw`` optionally holds the same tables as stored (declared schema, strings
    untouched). Filters on a term in scope are then applied to the stored column
    before empty strings become NULL, so they reach the Parquet scan as pushed
    filters; '' sorts before any cutoff, so the result is the same.
    """

    def __init__(self, withdrawals: DataFrame, comments: DataFrame, identities: DataFrame,
                 levels: DataFrame, raw: dict[str, DataFrame] | None = None):
        self.withdrawals = withdrawals
        self.comments = comments
        self.identities = identities
        self.levels = levels
        self.raw = dict(raw or {})

    def scoped(self, name: str, column: str, cutoff: str) -> DataFrame:
        """Rows of table ``name`` whose ``column`` is at or after ``cutoff`` (text order)."""
        raw = self.raw.get(name)
        if raw is not None:
            return empty_as_null(raw.filter(F.col(column) >= F.lit(cutoff)))
        return getattr(self, name).filter(F.col(column) >= F.lit(cutoff))

    def replace(self, **tables: DataFrame) -> "SyncTables":
        """A copy with some tables replaced (their stored form is forgotten unless given as raw_<name>)."""
        current = {n: getattr(self, n) for n in ("withdrawals", "comments", "identities", "levels")}
        raw = {n: df for n, df in self.raw.items() if n not in tables}
        for name, df in tables.items():
            if name.startswith("raw_"):
                raw[name[4:]] = df
            else:
                current[name] = df
        return SyncTables(**current, raw=raw)

    def restrict(self, keep) -> "SyncTables":
        """Apply the same row filter (a function of a DataFrame) to every table."""
        return SyncTables(keep(self.withdrawals), keep(self.comments), keep(self.identities),
                          keep(self.levels), {n: keep(df) for n, df in self.raw.items()})


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The declared columns of a Parquet table as stored."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_scoped(spark: SparkSession, root: str, name: str, column: str, cutoff: str) -> DataFrame:
    """Rows of a table with ``column`` >= ``cutoff``, filtered at the scan, then cleaned."""
    raw = read_raw(spark, table_path(root, name), SCHEMAS[name])
    return empty_as_null(raw.filter(F.col(column) >= F.lit(cutoff)))


def read_sync_tables(spark: SparkSession, root: str) -> SyncTables:
    """Typed inputs of the sync job from ``root``."""
    names = ("withdrawals", "comments", "identities", "levels")
    raw = {n: read_raw(spark, table_path(root, n), SCHEMAS[n]) for n in names}
    return SyncTables(*(empty_as_null(raw[n]) for n in names), raw=raw)


def load_withdrawals(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed withdrawals with exact copies removed, quarantined rows with a NULL key).

    Exact copies collapse in a partial (map-side) aggregate before the shuffle, so
    a heavily re-delivered row never reaches one task in full.
    """
    good, bad = split_required(df, REQUIRED["withdrawals"])
    return good.distinct(), bad


def load_comments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(comments with their multiplicity, rows breaking a NOT NULL column)."""
    return split_required(df, REQUIRED["comments"])


def comment_null_violations(df: DataFrame) -> DataFrame:
    """Comment rows breaking a NOT NULL column, naming the first NULL column."""
    cols = REQUIRED["comments"]
    return df.filter(any_null(cols)).withColumn("violation", first_null_column(cols))


def write_typed(df: DataFrame, path: str) -> None:
    """Write a typed table to a new folder (never over an existing one)."""
    df.write.mode("errorifexists").parquet(path)
