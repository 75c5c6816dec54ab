"""Weigh a corpus to target shares and sample it accordingly.

Targets are given per margin: for each of source, language and topic, the share of tokens each
value should have. Iterative proportional fitting scales the token weight of every combination
of values (a cell) to one margin after the other until all agree. A document's weight is its
cell's target tokens over its cell's tokens; it is taken that many times, the fraction by a
draw from the hash of its key, so a repeated run draws the same sample.

A corpus without topics gets them from k-means over the words of all its texts.

NULL is a value of its own. A value without a target keeps its share. Texts without words have
no tokens and are never drawn. Repeated documents draw alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.hashing import word_runs
from termsync.llm.text import document_key, keeps_columns, stored, whole

MARGINS = ("source", "lang", "topic")
PROFILE = 128  # numbers in a text's word profile


def word_profiles(texts: pa.Array) -> np.ndarray:
    """A vector of length 1 for each text: its longer words counted by their hash, damped by the square root.

    Words of up to STEM_BYTES bytes are left out, as most of them carry grammar and not a topic.
    """
    parts = [np.zeros((0, PROFILE))]
    for run in word_runs(texts):
        longer = run.words != run.stems
        cell = run.text_of_word[longer] * PROFILE + (run.words[longer] % np.uint64(PROFILE)).astype(np.int64)
        counts = np.sqrt(np.bincount(cell, minlength=run.n_texts * PROFILE)).reshape(-1, PROFILE)
        parts.append(counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1))
    return np.concatenate(parts)


@dataclass
class Topics:
    """The mean profile of each language, and the centre of each topic as a difference from it."""

    means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def nearest(self, texts: pa.Array, langs: pa.Array) -> pa.Array:
        """The topic of each text; NULL if it has no longer word."""
        profiles, unknown = word_profiles(texts), np.zeros(PROFILE)
        means = np.array([self.means.get(lang, unknown) for lang in langs.to_pylist()]).reshape(-1, PROFILE)
        distance = (self.centres ** 2).sum(1) - 2 * (profiles - means) @ self.centres.T
        return pa.array(distance.argmin(1), pa.int32(), mask=~profiles.any(1))


def learn_topics(documents: DataFrame, topics: int = 8) -> Topics:
    """Clusters the profiles of all documents, from a random start, as a start from far-off texts makes topics of odd ones.

    Each language's mean is taken off first. Otherwise the clusters would be the languages again, and
    their shares could not be set apart from those of the languages.
    """
    @F.arrow_udf("array<float>")
    def profile(texts: pa.Array) -> pa.Array:
        found = word_profiles(texts).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * PROFILE, pa.int32()), pa.array(found.ravel()))

    # Else Spark works the profiles out twice, in Python workers of their own for the filter.
    once = profile.asNondeterministic()
    profiles = stored(documents.select(F.struct("lang").alias("of"), once("text").cast("array<double>").alias("profile"))
                      .filter(F.exists("profile", lambda x: x > 0)), "profiles")
    means = stored(profiles.groupBy("of").agg(
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")), "language-means")
    found = {r["of"]["lang"]: np.array(r["mean"]) for r in means.collect()}
    if not found:
        return Topics({}, np.zeros((1, PROFILE)))
    centred = profiles.join(means, "of").select(
        array_to_vector(F.zip_with("profile", "mean", lambda x, mean: x - mean)).alias("features"))
    return Topics(found, np.array(KMeans(k=topics, seed=7, initMode="random").fit(centred).clusterCenters()))


def with_topic(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Adds ``topic`` for corpora without one: the cluster of texts that use similar words."""
    learnt = learn_topics(documents, topics)

    @F.arrow_udf("int")
    def nearest(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return learnt.nearest(texts, langs)

    return documents.withColumn("topic", nearest("text", "lang"))


def with_tokens(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_tokens", F.regexp_count(whole("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))


def token_cells(documents: DataFrame, margins=MARGINS) -> DataFrame:
    """tokens of every combination of margin values; each value stands in a struct, so NULL joins NULL."""
    return documents.filter("n_tokens > 0").groupBy(*(F.struct(m).alias(m) for m in margins)).agg(
        F.sum("n_tokens").cast("double").alias("tokens"))


def evened_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Targets that even out a margin: its present shares raised to ``power`` (1 keeps, 0 levels them)."""
    return cells.groupBy(margin).agg((F.sum("tokens") ** power).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, max_rounds: int = 100) -> DataFrame:
    """``cells`` with ``weight``, the times each of its tokens is to be taken.

    ``targets`` gives for each margin a table of (margin, target): the wanted share, in any unit.
    Stops when every margin is within ``tolerance`` of its targets, or when they can't be reached together and
    further rounds no longer bring them closer. ``gap`` is the share by which a margin still misses its target.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    scaled = {}
    for margin, target in targets.items():
        target = cells.select(margin).distinct().join(target, margin)
        whole_target = target.agg(F.sum("target")).first()[0] or 1.0
        scaled[margin] = stored(target.select(margin, (F.col("target") * total / whole_target).alias("target")), "targets")
    fitted, gap = cells.withColumn("mass", F.col("tokens")), float("inf")
    for _ in range(max_rounds):
        off = F.lit(0.0)
        for margin, target in scaled.items():
            factor = fitted.groupBy(margin).agg(F.sum("mass").alias("now")).join(target, margin).select(
                margin, (F.col("target") / F.col("now")).alias("factor"))
            fitted = fitted.join(factor, margin, "left").fillna(1.0, ["factor"])
            off = F.greatest(off, F.abs(F.col(f"off_{margin}")))
            fitted = fitted.withColumn("mass", F.col("mass") * F.col("factor")).withColumnRenamed("factor", f"off_{margin}")
            fitted = fitted.withColumn(f"off_{margin}", F.col(f"off_{margin}") - 1)
        fitted = stored(fitted.withColumn("off", off).drop(*(f"off_{m}" for m in scaled)), "weights")
        before, gap = gap, fitted.agg(F.max("off")).first()[0] or 0.0
        fitted = fitted.drop("off")
        if gap <= tolerance or gap > 0.99 * before:
            break
    return fitted.withColumn("weight", F.col("mass") / F.col("tokens")).withColumn("gap", F.lit(gap)).drop("mass")


def draw(documents: DataFrame, cells: DataFrame, margins=MARGINS) -> DataFrame:
    """The documents drawn, with ``weight``, ``gap`` and ``copies``: how often each is to be taken."""
    keyed = documents.filter("n_tokens > 0").withColumns({f"_{m}": F.struct(m) for m in margins})
    weights = cells.select(*(F.col(m).alias(f"_{m}") for m in margins), "weight", "gap")
    chance = F.pmod(F.xxhash64(F.lit(7), document_key()), F.lit(1_000_000_007)) / 1_000_000_007.0
    whole_copies = F.floor("weight")
    copies = (whole_copies + (chance < F.col("weight") - whole_copies).cast("long")).alias("copies")
    return (keyed.join(weights, [f"_{m}" for m in margins]).select(*documents.columns, "weight", "gap", copies)
            .filter("copies > 0"))


@keeps_columns
def mix(documents: DataFrame, power: float = 0.7) -> DataFrame:
    """A sample of about the corpus's size whose sources, languages and topics are evened out."""
    measured = with_tokens(documents if "topic" in documents.columns else with_topic(documents))
    cells = stored(token_cells(measured), "cells")
    return draw(measured, rake(cells, {m: evened_shares(cells, m, power) for m in MARGINS}))
