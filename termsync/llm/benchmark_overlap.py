"""Find documents that repeat passages of benchmark items, and remove them.

Every benchmark item is cut into windows of 13 consecutive words (an item with fewer words is
one window). The windows' hashes are broadcast; each document's word windows are hashed and
looked up in its own row, and each hit is verified word by word, so a document is scanned once
and only verified hits are shuffled.

Windows shorter than 13 words are looked up by their first 1, 2, 4 or 8 words, so short items
add at most four lookups. A benchmark of more than ``max_windows`` windows is broadcast in
blocks of that size, with one scan of the documents per block.

Texts without words contain nothing and are never contaminated. Items without words have no
window; hits of items without an id count as hit words, not as items. Repeated documents get
equal results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.llm.text import alnum_words, document_key, keeps_columns, whole

WINDOW_WORDS = 13
MAX_WINDOWS = 200_000


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """item_id, window (its words), size, and probe: how many first words are looked up."""
    words = items.select("item_id", alnum_words(whole("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(width)).alias("window")).distinct()
    size = F.size("window")
    probe = F.when(size >= width, width).when(size >= 8, 8).when(size >= 4, 4).when(size >= 2, 2).otherwise(1)
    return windows.select("item_id", "window", size.alias("size"), probe.alias("probe"))


def word_grams(documents: DataFrame, size: int) -> DataFrame:
    """document (key), words, and a row for each run of ``size`` words: at (from 0), gram (its hash)."""
    words = documents.select(document_key().alias("document"), alnum_words(whole("text")).alias("words"))
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1))
    grams = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(size))))
    return words.select("document", "words", grams.alias("grams")).select(
        "document", "words", F.posexplode_outer("grams").alias("at", "gram"))


def window_hits(documents: DataFrame, windows: DataFrame, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """document, at, size, item_id of every verified occurrence of a window."""
    hits = []
    for row in windows.groupBy("probe").count().collect():
        size, blocks = row["probe"], -(-row["count"] // max_windows)
        mine = windows.filter(F.col("probe") == size).select(
            "item_id", "window", "size", F.xxhash64(F.slice("window", 1, size)).alias("gram"))
        for block in range(blocks):
            part = mine.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block) if blocks > 1 else mine
            hits.append(word_grams(documents, size).join(F.broadcast(part), "gram")
                        .filter(F.slice("words", F.col("at") + 1, F.col("size")) == F.col("window"))
                        .select("document", "at", "size", "item_id"))
    if not hits:
        return documents.select(document_key().alias("document"), F.lit(0).alias("at"), F.lit(0).alias("size"),
                                F.lit(None).cast("long").alias("item_id")).filter(F.lit(False))
    return reduce(DataFrame.unionByName, hits)


def overlap(documents: DataFrame, items: DataFrame, min_share: float = 0.05,
            width: int = WINDOW_WORDS, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """One row per document: document (key), doc_id, n_words, n_hit, item_ids, contaminated.

    ``n_hit`` counts the words inside any occurrence; a document is contaminated if they are
    at least ``min_share`` of its words.
    """
    hits = window_hits(documents, item_windows(items, width), max_windows)
    spans = hits.groupBy("document", "at").agg(
        F.max("size").alias("size"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    before = Window.partitionBy("document").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("size")
    new = F.greatest(end - F.greatest(F.col("at"), F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    found = spans.select("document", "ids", new.alias("new")).groupBy("document").agg(
        F.sum("new").cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("item_ids"))
    counted = documents.select("doc_id", document_key().alias("document"),
                               F.size(alnum_words(whole("text"))).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    return (counted.join(found, "document", "left")
            .select("document", "doc_id", "n_words", hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((hit > 0) & (hit >= F.col("n_words") * F.lit(min_share))).alias("contaminated")))


@keeps_columns
def without_benchmark_documents(documents: DataFrame, items: DataFrame, min_share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = overlap(documents, items, min_share).filter("contaminated").select("document").distinct()
    return (documents.withColumn("_document", document_key())
            .join(bad, F.col("_document") == F.col("document"), "left_anti").drop("_document"))
