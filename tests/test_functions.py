from datetime import date

from pyspark.sql import functions as F

from termsync.functions.text import (clean_comment, comment_kind, date_text, display_name, stamp_user,
                                     title_case)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_display_name_examples(spark):
    rows = [("  o'NEIL-smith", "mary"), ("LEE", None), (None, "ann"), ("A" * 40, "x")]
    got = one(spark, display_name(F.col("l"), F.col("f")), rows, "l string, f string")
    assert got == ["O'Neil-Smith, Mary", "Lee,  ", ", Ann", "A" + "a" * 29]


def test_title_case_keeps_separators_and_scripts(spark):
    rows = [("van de la CRUZ",), ("ÉLODIE-ånne",), ("o'brien2x",), (None,)]
    got = one(spark, title_case(F.col("s")), rows, "s string")
    assert got == ["Van De La Cruz", "Élodie-Ånne", "O'Brien2x", None]


def test_clean_comment_trims_spaces_only(spark):
    rows = [("Withdrawal Date 28-Sep-2015",), ("  28-Sep-2015 ",), ("Withdrawal Date Withdrawal Date 01-Jan-2020",),
            ("Withdrawal Date ",), ("\t28-Sep-2015",), (None,), ("withdrawal date 28-Sep-2015",)]
    got = one(spark, clean_comment(F.col("c")), rows, "c string")
    assert got == ["28-Sep-2015", "28-Sep-2015", "01-Jan-2020", None, "\t28-Sep-2015", None,
                   "withdrawal date 28-Sep-2015"]


def test_date_text_english_months(spark):
    rows = [(date(2021, 3, 5),), (date(2015, 9, 28),), (None,)]
    assert one(spark, date_text(F.col("d")), rows, "d date") == ["05-Mar-2021", "28-Sep-2015", None]


def test_comment_kinds(spark):
    rows = [(None,), ("Withdrawal Date ",), (" Withdrawal Date",), ("Withdrawal Date 28-Sep-2015",),
            ("Withdrawal Date 28-SEP-2015",), ("Withdrawal Date Withdrawal Date 28-Sep-2015",),
            ("  28-sEp-2015 ",), ("Withdrawal date to follow",), ("Ｗithdrawal Date 28-Sep-2015",),
            ("Withdrawal Date 28-Sep-2015 ",)]
    got = one(spark, comment_kind(F.col("c")), rows, "c string")
    assert got == ["null", "prefix_only", "prefix_only", "exact", "upper_month", "repeated_prefix",
                   "bare_date", "other", "other", "other"]


def test_stamp_user_upper_then_cut():
    assert stamp_user("a" * 35) == "A" * 30
    assert stamp_user("batch_sync") == "BATCH_SYNC"
