"""Column expressions over whole texts that all document operators share.

Two notions of a word are used. Alphanumeric words are runs of digits, ASCII letters
(folded to lower case) and non-ASCII characters; blank-separated words are runs of
anything but ASCII white space. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANKS = r"[\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "topic")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator on documents return all their columns, whatever their names.

    The operator sees DOCUMENT_COLUMNS, the columns that its arguments name, and all others in a
    single one. A new column whose name is taken gets an underscore at its end.
    """
    @wraps(operator)
    def run(documents: DataFrame, *args, **named) -> DataFrame:
        seen = {*DOCUMENT_COLUMNS, *(a for a in (*args, *named.values()) if isinstance(a, str))}
        columns = {c: F.col(f"`{c.replace('`', '``')}`") for c in documents.columns}
        others = [columns[c] for c in columns if c not in seen]
        packed = documents.select(*(columns[c] for c in columns if c in seen), F.struct(F.lit(0).alias("_"), *others).alias("others_"))
        found = operator(packed, *args, **named)
        new = {c: c for c in found.columns if c not in packed.columns}
        for c in new:
            while new[c] in columns:
                new[c] += "_"
        return found.select(*(columns[c] if c in seen else F.col("others_").getField(c).alias(c) for c in columns),
                            *(F.col(c).alias(name) for c, name in new.items()))

    return run


def whole(text) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z folded to a-z; every other character stays (``lower`` would fold those too)."""
    return F.translate(text, UPPER, UPPER.lower())


def alnum_words(text: Column) -> Column:
    """Array of the alphanumeric words of a text, ASCII letters in lower case."""
    return F.array_remove(F.split(ascii_lower(text), NOT_ALNUM), "")


def blank_words(text: Column) -> Column:
    """Array of the blank-separated words of a text."""
    return F.array_remove(F.split(text, BLANKS), "")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The key of one document row: its id and a hash of its whole text.

    Findings made for one row are joined back by it, so ids that are NULL or repeat never mix
    up documents; rows equal in both get equal findings.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def in_fold(doc_id: str, parts: int, fold: int) -> Column:
    """Whether a document falls in a fold, by the CRC-32 of its id as text (NULL ids never do)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == fold, F.lit(False))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read files that every executor sees, instead of scanning the texts again,
    and a lost executor costs one task and not the whole history.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
