"""Documents invented for the tests, odd rows included, and plain Python versions of word rules."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the quick brown fox jumps over the lazy dog while seven tired judges quietly watch it happen again"


def frame(spark, rows, schema=SCHEMA):
    """Rows of (doc_id, text[, lang[, source]]) as a documents table."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s1", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, schema)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Ünï ÇÖDÉ ÉCOLE", "a\x00b\x7fc", "tab\tand\x0bvertical\x0cfeed\r\nend",
    COMMON, COMMON.upper(), "x " * 5000, COMMON + "\n" + COMMON + "\n" + COMMON, "word\n word\nword\nword", "😀 smile 😀 smile 😀 smile",
]
