"""Putting back comments that an update run deleted although they don't concern withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termsync.functions.text import clean_comment, cleaned_is_date
from termsync.plans.config import SyncConfig
from termsync.plans.sync import removed_rows
from termsync.sources.store import VersionStore


def unrelated(comments: DataFrame, config: SyncConfig) -> DataFrame:
    """Comments that say something else than a withdrawal date."""
    text = F.col("comment_text")
    return comments.filter(clean_comment(text, config.prefix).isNotNull() & ~cleaned_is_date(text, config.prefix))


def restore_unrelated(store: VersionStore, before: Row, changes: DataFrame, run_id: int,
                      config: SyncConfig) -> Row:
    """The current version of ``store`` with the unrelated comments that run ``run_id`` deleted.

    ``before`` is the version the run started from and ``changes`` its change log. The restored
    rows keep their user, time and copies. A new version is published only if there are any.
    """
    lost = unrelated(removed_rows(store.read(before), changes, config.delete_rules), config)
    if lost.isEmpty():
        return store.current()
    return store.publish_changed(lost, lambda comments: comments.unionByName(lost), run_id, writer="restore-unrelated")
