"""The stages of the corpus pipeline one after the other."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_documents_table(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), name)
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left and left <= ids and docs.columns[:len(columns)] == columns
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
        ids = left


def test_every_stage_keeps_columns_of_any_name(spark, data_root):
    root = f"{data_root}/sf0.001"
    names = ["score", "document", "removed_lines", "document_", "_document", "weight", "copies", "n_tokens", "others_", "a.b c"]
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumns(
        {name: F.concat(F.lit(f"{name} of "), "doc_id") for name in names})
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        assert found.columns[:len(docs.columns)] == docs.columns, name
        rows = found.select("doc_id", F.array(*(F.col(f"`{n}`") for n in names)).alias("extra")).collect()
        assert rows and all(r["extra"] == [f"{n} of {r['doc_id']}" for n in names] for r in rows), name
