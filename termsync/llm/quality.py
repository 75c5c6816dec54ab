"""Quality scores from the shares of word n-grams in a text.

Runs of marks (``###``, ``!!``, ``|``) count as words beside the letters, since clutter shows in
them first, and a word that comes again at once or after one other counts as one shared
feature whatever the word is.
The score is a sparse dot product of the model with each feature's share of the text. See
``termsync.llm.linear`` for the training.

Empty and NULL texts get the score of a text without features; NULL ids are scored and never
learnt from; repeated rows get equal scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from termsync.llm.hashing import WORDS_AND_MARKS, WordRun, joined, within_text
from termsync.llm.linear import Model, Settings, fit_labelled, score_documents, slots_of

REPEATED = np.uint64(0)


def words_marks_and_pairs(run: WordRun) -> tuple[np.ndarray, np.ndarray]:
    text, near, far = run.text_of_word, within_text(run, 1), within_text(run, 2)
    pairs = np.where(run.words[:-1] == run.words[1:], REPEATED, joined(run.words, (0, 1)))[near]
    again = np.flatnonzero(far & (run.words[:len(far)] == run.words[2:]))
    return (np.concatenate([text, text[:len(near)][near], text[again]]),
            slots_of(np.concatenate([run.words, pairs, np.full(len(again), REPEATED)])))


QUALITY = Settings(classes=WORDS_AND_MARKS, features=words_marks_and_pairs, presence=False,
                   share_scale=10.0, alpha=0.5, beta=1.0, l1=0.5, l2=0.1)


def fit_quality(documents: DataFrame, labels: DataFrame, settings: Settings = QUALITY) -> Model:
    """A model of ``labels`` (doc_id, label): 1 marks a good document."""
    return fit_labelled(documents, labels, settings)


def score_quality(documents: DataFrame, model: Model, kept: list[str],
                  settings: Settings = QUALITY) -> DataFrame:
    """``kept`` columns and ``score``, the probability that the document is good."""
    return score_documents(documents, model, settings, kept)
