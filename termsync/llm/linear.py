"""Sparse logistic regression over hashed word features, trained by FTRL-proximal.

The follow-the-regularised-leader update keeps two numbers per feature slot: ``z``, the
shifted gradient sum, and ``n``, the sum of squared gradients, from which each slot gets a
learning rate of its own. The L1 term leaves slots without evidence at exactly zero, so the
model is a short list of weights that travels with the scoring tasks.

Training reads a bounded sample of labelled texts in one task; scoring is a sparse dot
product per text in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.hashing import WordRun, word_runs
from termsync.llm.text import document_key

SLOT_BITS = 20

# Features of a run of texts: (text of each feature, slot of each feature).
Features = Callable[[WordRun], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Settings:
    """What is learnt from, and how.

    ``presence``: a slot counts as 1 if it occurs in the text; otherwise its value is
    ``share_scale`` times its share of the text's words.
    """

    classes: np.ndarray
    features: Features
    presence: bool
    share_scale: float = 10.0
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3
    max_labelled: int = 12_000


@dataclass
class Model:
    """Non-zero weights by slot; ``bias`` is the score of a text without features."""

    slots: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def slots_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _counted(texts: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs in order of text, with their counts."""
    pairs, counts = np.unique((texts.astype(np.int64) << SLOT_BITS) | slots, return_counts=True)
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1), counts


def _values(counts: np.ndarray, words: np.ndarray, settings: Settings) -> np.ndarray:
    if settings.presence:
        return np.ones(len(counts))
    return settings.share_scale * counts / np.maximum(words, 1)


def examples(texts: pa.Array, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(slots, values) of each text, in order."""
    for run in word_runs(texts, settings.classes):
        text, slot, count = _counted(*settings.features(run))
        value = _values(count, run.counts[text], settings)
        cuts = np.searchsorted(text, np.arange(run.n_texts + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield slot[a:b].astype(np.int32), value[a:b].astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray, settings: Settings) -> Model:
    """Train on the texts in the given order, ``epochs`` times over."""
    rows = list(examples(texts, settings))
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)
    bias = np.array([1 << SLOT_BITS], np.int32)
    for i, (slot, value) in enumerate(rows):  # as narrow as they came, since all texts are held at once
        rows[i] = (np.concatenate([slot, bias]), np.concatenate([value, np.ones(1, np.float32)]))

    def weights(slot):
        zs, lead = z[slot], np.where(slot == bias, 0.0, settings.l1)
        rate = (settings.beta + np.sqrt(n[slot])) / settings.alpha + np.where(slot == bias, 0.0, settings.l2)
        return -np.sign(zs) * np.maximum(np.abs(zs) - lead, 0) / rate

    for _ in range(settings.epochs):
        for (slot, value), label in zip(rows, labels, strict=True):
            w = weights(slot)
            g = (_sigmoid(w @ value) - label) * value
            step = (np.sqrt(n[slot] + g * g) - np.sqrt(n[slot])) / settings.alpha
            z[slot] += g - step * w
            n[slot] += g * g
    used = np.flatnonzero(np.abs(z[:-1]) > settings.l1)
    return Model(used, weights(used), float(weights(bias)[0]))


def fit_labelled(documents: DataFrame, labels: DataFrame, settings: Settings) -> Model:
    """Train on ``labels`` (doc_id, label 0 or 1) of ``documents``.

    Beyond ``settings.max_labelled`` labelled ids an even share of them is taken by the hash
    of the id, so the sample is the same in every run. Ids labelled twice count once, with
    their highest label. Without any usable label the model scores every text 0.5.
    """
    labels = (labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, settings.max_labelled / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("label").cast("double").alias("label"), document_key().alias("turn"))
            .repartition(1).sortWithinPartitions("turn"))

    def train(batches):
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            model = fit(table["text"], table["label"].to_numpy(), settings)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(model.slots, -1)), pa.array(np.append(model.weights, model.bias))],
                ["slot", "weight"])

    found = rows.mapInArrow(train, "slot long, weight double").toPandas()
    is_bias = (found["slot"] == -1).to_numpy(bool)
    return Model(found["slot"].to_numpy(np.int64)[~is_bias], found["weight"].to_numpy(float)[~is_bias],
                 float(found["weight"].to_numpy(float)[is_bias].sum()))


def scores(texts: pa.Array, table: np.ndarray, bias: float, settings: Settings) -> np.ndarray:
    """The probability of label 1 for each text; ``table`` is the model's dense weights."""
    out = []
    for run in word_runs(texts, settings.classes):
        text, slot = settings.features(run)
        weighed = np.flatnonzero(table[slot])
        text, slot, count = _counted(text[weighed], slot[weighed])
        value = _values(count, run.counts[text], settings)
        out.append(np.bincount(text, table[slot] * value, run.n_texts))
    return _sigmoid(np.concatenate(out) + bias) if out else np.zeros(0)


def score_documents(documents: DataFrame, model: Model, settings: Settings, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of every document, and ``score``; needs a column ``text``."""
    schema = documents.select(*kept).schema.add("score", "double")

    def score(batches):
        table = model.dense()
        for batch in batches:
            found = scores(batch.column("text"), table, model.bias, settings)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(found, pa.float64())],
                                             [*kept, "score"])

    columns = dict.fromkeys([*kept, "text"])
    return documents.select(*columns).mapInArrow(score, schema)
