"""Turn a raw corpus into a training corpus, one written stage after the other.

Each stage takes (spark, docs, root) and returns the documents that go on; ``root`` is the
folder with the labels and the benchmark. Every stage's result is written as Parquet under the
shared work folder and read again, so a failed stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.llm import benchmark_overlap, boilerplate, mixing, near_duplicates, toxicity
from termsync.llm.queries import read
from termsync.llm.text import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored below one half for toxicity, by a model of all labels."""
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.without_toxic_documents(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many sites share; a document of nothing else goes."""
    return boilerplate.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return benchmark_overlap.without_benchmark_documents(docs, read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn towards even sources, languages and topics, with their weight and copies."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
