"""Which transcripts a change of the comment table alters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.operators.history import chosen_identity
from termsync.plans.config import SyncConfig

TRANSCRIPT = ["student_id", "level_code"]
NOTE = ["term_code", "comment_text"]


def changed_transcripts(issued: DataFrame, current: DataFrame, touched: DataFrame, identities: DataFrame,
                        config: SyncConfig) -> DataFrame:
    """Transcripts whose notes differ between the comments they were ``issued`` from and the ``current`` ones.

    A transcript is a student's comments at one level; its notes are their distinct terms and texts,
    without missing texts. ``touched`` holds the (student_id, level_code) of all comments added or
    removed since, so that the texts of other transcripts aren't shuffled. Returns each with its notes
    now, in order of term and text, and the student's current external id and name, if any.
    """
    keys = touched.select(*(F.col(c).alias(f"touched_{c}") for c in TRANSCRIPT)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in TRANSCRIPT]

    def notes(comments: DataFrame, now: bool) -> DataFrame:
        texts = comments.select(*TRANSCRIPT, *NOTE).filter(F.col("comment_text") != "")
        return texts.join(keys, same, "left_semi").withColumns({"now": F.lit(now), "then": F.lit(not now)})

    sides = (notes(issued, False).unionByName(notes(current, True)).groupBy(*TRANSCRIPT, *NOTE)
             .agg(F.max("now").alias("now"), F.max("then").alias("then")))
    changed = (sides.groupBy(*TRANSCRIPT)
               .agg(F.max(F.col("now") != F.col("then")).alias("changed"),
                    F.array_sort(F.collect_list(F.when(F.col("now"), F.struct(*NOTE)))).alias("notes"))
               .filter("changed"))
    return changed.join(chosen_identity(identities, config.name_width), "student_id", "left").select(
        *TRANSCRIPT, "external_id", "student_name", "notes")
