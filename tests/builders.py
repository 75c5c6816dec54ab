"""Small hand-built inputs for the sync job (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

from termsync.sources.tables import COMMENTS, IDENTITIES, LEVELS, WITHDRAWALS, SyncTables, empty_as_null

GOOD = "Withdrawal Date 28-Sep-2015"
OLD = "Withdrawal Date 01-Sep-2015"
TS = datetime(2016, 1, 1, 0, 0, 0)
STUDENT = 1


def tables(spark, withdrawals=(), comments=(), identities=(), levels=()) -> SyncTables:
    """SyncTables from Python rows in declared column order, empty strings as NULL."""
    def df(rows, schema):
        return empty_as_null(spark.createDataFrame(list(rows), schema))
    return SyncTables(df(withdrawals, WITHDRAWALS), df(comments, COMMENTS),
                      df(identities, IDENTITIES), df(levels, LEVELS))


def withdrawal(seq=1, day=date(2015, 9, 28), term="201510", student=STUDENT):
    return (student, term, seq, day, TS)


def comment(text, level="UG", term="201510", student=STUDENT, user="SEED"):
    return (student, level, term, text, user, TS)


def identity(student=STUDENT, external="S000000001", last="Doe", first="Jane", change=None):
    return (student, external, last, first, change)


def level(code="UG", term="201010", student=STUDENT):
    return (student, term, code)
