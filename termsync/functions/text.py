"""Column expressions for comment text, dates, names and users.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comment prefix written before every withdrawal date (one trailing space).
WITHDRAWAL_PREFIX = "Withdrawal Date "

# English month abbreviations as they appear in a rendered withdrawal date.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_MONTH_ALT = "|".join(MONTHS)
_UPPER_ALT = "|".join(m.upper() for m in MONTHS)
# A rendered date: two digits, an English month abbreviation, four digits.
DATE_FORM = f"[0-9]{{2}}-({_MONTH_ALT})-[0-9]{{4}}"
DATE_FORM_UPPER = f"[0-9]{{2}}-({_UPPER_ALT})-[0-9]{{4}}"
DATE_FORM_ANY_CASE = f"[0-9]{{2}}-(?i:{_MONTH_ALT})-[0-9]{{4}}"

# Word pieces and separators, for title case: runs of letters or digits of any
# script, and runs of everything else.
_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def nullif_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_comment(c: Column, prefix: str = WITHDRAWAL_PREFIX) -> Column:
    """The value a comment shows: every prefix removed, spaces trimmed, '' as NULL.

    Only U+0020 is trimmed; tabs and other white space stay. Case is kept.
    """
    return nullif_empty(F.trim(F.replace(c, F.lit(prefix), F.lit(""))))


def date_text(d: Column) -> Column:
    """A date as two-digit day, English month abbreviation and year: 28-Sep-2015."""
    return F.date_format(d, "dd-MMM-yyyy")


def withdrawal_comment(value: Column, prefix: str = WITHDRAWAL_PREFIX) -> Column:
    """The comment text for a rendered date; the bare prefix when the date is NULL."""
    return F.concat(F.lit(prefix), F.coalesce(value, F.lit("")))


def title_case(s: Column) -> Column:
    """Upper-case the first character of each letter/digit run, lower-case the rest.

    Every other character stays as it is, so "o'NEIL-smith" becomes "O'Neil-Smith"
    (Spark's ``initcap`` only splits on spaces).
    """
    pieces = F.regexp_extract_all(s, F.lit(_PIECES), F.lit(0))
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{N}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def display_name(last: Column, first: Column, width: int = 30) -> Column:
    """'Last, First' with the last name left-trimmed, cut to ``width``, then title-cased.

    A NULL last name counts as empty; a NULL or empty first name becomes one space.
    """
    first_part = F.when(first.isNull() | (first == ""), F.lit(" ")).otherwise(first)
    raw = F.concat(F.ltrim(F.coalesce(last, F.lit(""))), F.lit(", "), first_part)
    return title_case(F.substring(raw, 1, width))


def stamp_user(user: str, width: int = 30) -> str:
    """The user recorded on written rows: upper-cased, then cut to ``width``."""
    return user.upper()[:width]


def matches(c: Column, pattern: str) -> Column:
    """Whole-string regular expression match (NULL stays NULL)."""
    return c.rlike(rf"\A(?:{pattern})\z")


def comment_kind(text: Column, prefix: str = WITHDRAWAL_PREFIX) -> Column:
    """How a comment relates to the withdrawal comment format.

    One of null, prefix_only, exact, upper_month, repeated_prefix, bare_date, other,
    the first that holds.
    """
    p = _regex_quote(prefix)
    bare = prefix.strip(" ")
    return (
        F.when(text.isNull(), "null")
        .when(F.trim(text) == bare, "prefix_only")
        .when(matches(text, p + DATE_FORM), "exact")
        .when(matches(text, p + DATE_FORM_UPPER), "upper_month")
        .when(matches(text, p + p + DATE_FORM), "repeated_prefix")
        .when(matches(text, " *" + DATE_FORM_ANY_CASE + " *"), "bare_date")
        .otherwise("other")
    )


def cleaned_is_date(text: Column, prefix: str = WITHDRAWAL_PREFIX) -> Column:
    """True when the cleaned text is a rendered date (month in any case)."""
    cleaned = F.trim(F.replace(text, F.lit(prefix), F.lit("")))
    return F.coalesce(matches(cleaned, DATE_FORM_ANY_CASE), F.lit(False))
