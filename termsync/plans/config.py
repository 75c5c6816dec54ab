"""Parameters of the sync job."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.functions.text import WITHDRAWAL_PREFIX

# Reason recorded for an insert that would break the NOT NULL level column.
NULL_LEVEL_REASON = "level_code is NULL: insert would violate NOT NULL on level_code"


NULL_LEVEL_RULE = ("level_code IS NULL", NULL_LEVEL_REASON)


def unknown_term_rule(terms: DataFrame) -> tuple[Column, str]:
    """Refuses writes for terms that the calendar ``terms`` (a row per term) doesn't have."""
    known = terms.agg(F.collect_set("term_code").alias("known")).scalar()
    return ~F.array_contains(known, F.col("term_code")), "term_code is not in the term calendar"


@dataclass(frozen=True)
class SyncConfig:
    """What the sync job compares and writes.

    cutoff: the first term kept in step (terms compare as text).
    prefix: the text written before a withdrawal date.
    job / mode_param: job name and parameter number of the run mode.
    name_width / user_width: display-name and user widths of written rows.
    insert_rules / delete_rules: writes to refuse, as (condition marking a bad row, reason),
    over student_id, level_code, term_code and comment_text. A refused write is reported as a
    reject; a comment whose delete is refused stays and still counts as shown.
    """

    cutoff: str = "201240"
    prefix: str = WITHDRAWAL_PREFIX
    job: str = "WDCSYNC"
    mode_param: str = "01"
    name_width: int = 30
    user_width: int = 30
    insert_rules: tuple[tuple[Column | str, str], ...] = (NULL_LEVEL_RULE,)
    delete_rules: tuple[tuple[Column | str, str], ...] = ()

    def with_cutoff(self, cutoff: str) -> "SyncConfig":
        return replace(self, cutoff=cutoff)
