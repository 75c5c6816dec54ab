"""The corpus operators applied to a folder of tables: each function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.llm import (
    benchmark_overlap,
    boilerplate,
    language,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    quality,
    quality_rules,
    secrets,
    toxicity,
    whitening,
)
from termsync.llm.text import in_fold


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(read(spark, root, "documents"), licenses.license_templates(spark))


def _learnt(spark: SparkSession, root: str, label: str) -> DataFrame:
    """The labels that may be learnt from; a fifth of the ids is held out."""
    labels = read(spark, root, "labels").filter(~in_fold("doc_id", 5, 0))
    return labels.select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document, learnt from four fifths of the labels."""
    documents = read(spark, root, "documents")
    model = toxicity.fit_toxicity(documents, _learnt(spark, root, "toxic"))
    return toxicity.score_toxicity(documents, model, ["doc_id"]).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of every document, learnt from four fifths of the labels."""
    documents = read(spark, root, "documents")
    model = quality.fit_quality(documents, _learnt(spark, root, "quality"))
    return quality.score_quality(documents, model, ["doc_id"]).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    found = benchmark_overlap.overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets and linked credential parts in every document."""
    found = secrets.scan_secrets(read(spark, root, "documents"))

    def count(kind: str):
        return F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")

    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(secrets.as_text(F.filter("spans", lambda s: ~s["weak"])), 256).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"))


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more sites share."""
    return boilerplate.remove_boilerplate(read(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learnt rules keep it."""
    documents = read(spark, root, "documents")
    labels = read(spark, root, "labels").filter(~in_fold("doc_id", 5, 0)).select(
        "doc_id", (1 - F.col("quality")).alias("bad"))
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(documents, labels))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.statistics(documents, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, linked from 85 percent on."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), percent=85).drop("document")


def language_guesses(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that state one."""
    documents = read(spark, root, "documents")
    learnt = documents.filter(F.col("doc_id").isNotNull() & ~in_fold("doc_id", 3, 1) & F.col("lang").isNotNull())
    models = language.learn_languages(learnt.select("lang", "text"))
    return language.classify(documents, models, ["doc_id"]).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "accepted")


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics come closer to even shares."""
    drawn = mixing.mix(read(spark, root, "documents"))
    return drawn.select("doc_id", "source", "lang", "topic", "n_tokens", "weight", "gap", "copies")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four components with most variance."""
    return whitening.whiten(read(spark, root, "embeddings"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal vectors that every embedding belongs to."""
    return near_vectors.near_vectors(read(spark, root, "embeddings"))
