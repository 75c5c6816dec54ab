"""Toxicity scores from word n-grams and skip-grams.

Single words, their first letters (which inflected forms share), word pairs and pairs with one word between them are hashed into slots; a slot
counts once per text however often it occurs, so one insult weighs the same in a note and in
a long article. See ``termsync.llm.linear`` for the training.

Empty and NULL texts get the score of a text without features; NULL ids are scored and never
learnt from; repeated rows get equal scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.hashing import ALNUM_WORDS, WordRun, joined, within_text
from termsync.llm.linear import Model, Settings, fit_labelled, score_documents, slots_of
from termsync.llm.text import keeps_columns


def word_and_skip_grams(run: WordRun) -> tuple[np.ndarray, np.ndarray]:
    text, near, far = run.text_of_word, within_text(run, 1), within_text(run, 2)
    pairs, skips = joined(run.words, (0, 1))[near], ~joined(run.words, (0, 2))[far]
    return (np.concatenate([text, text, text[:len(near)][near], text[:len(far)][far]]),
            slots_of(np.concatenate([run.words, ~run.stems, pairs, skips])))


TOXICITY = Settings(classes=ALNUM_WORDS, features=word_and_skip_grams, presence=True,
                    alpha=1.0, beta=1.0, l1=6.0, l2=0.1, epochs=5)


def fit_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings = TOXICITY) -> Model:
    """A model of ``labels`` (doc_id, label): 1 marks a toxic document."""
    return fit_labelled(documents, labels, settings)


def score_toxicity(documents: DataFrame, model: Model, kept: list[str],
                   settings: Settings = TOXICITY) -> DataFrame:
    """``kept`` columns and ``score``, the probability that the document is toxic."""
    return score_documents(documents, model, settings, kept)


@keeps_columns
def without_toxic_documents(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The documents with a score below ``limit``."""
    return score_toxicity(documents, model, documents.columns).filter(F.col("score") < limit).drop("score")
