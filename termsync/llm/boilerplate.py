"""Remove lines that many sites share, such as notices, menus and stock passages.

How far a line has spread is the number of distinct sites that carry it. HyperLogLog sketches
of the sites, one per line, are merged by the aggregation; lines whose estimate is near the
threshold are counted exactly. A line must also stand in as many distinct texts, so that
copies of one document don't make all its lines look like boilerplate. A passage of more than
50 words never repeats by chance, so a smaller spread suffices for it: if it is a single line, a
few sites; if not, or if fewer sites or none are known, a few distinct texts.

Passages of several lines are found in runs of lines that each stand in several texts. From every
line of a run the shortest stretch of over 50 words is taken forwards and backwards; these
stretches cover any longer passage, and are counted like lines. Blank lines don't end a run.

The first document (by id) that has a spread line keeps it; every other occurrence goes. Lines
of fewer than ``min_words`` words, such as menu entries, may agree by chance, so they need more
sites. Blank lines count for nothing. A NULL site counts for
nothing; NULL and empty texts stay as they are; repeated documents are treated alike.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.llm.text import BLANKS, document_key, keeps_columns, stored, whole

# A line is known by a 128-bit hash; ``least`` is the spread that makes it boilerplate.
LINE = ["line", "line_check", "least"]
PASSAGE_WORDS = 50
PARTS = 32  # a line's occurrences are counted exactly in so many parts, so a very common one fills no task


def traced_lines(documents: DataFrame, site: str, min_words: int, min_sites: int, passage_sites: int,
                 short_sites: int) -> DataFrame:
    """document (key), site, at (line number from 0) and LINE of each line that isn't blank."""
    lines = F.transform(F.split(whole("text"), "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("text")))
    written = F.filter(lines, lambda x: x["text"].rlike(r"[^\x20\x09-\x0D]"))
    found = documents.select(document_key().alias("document"), F.col(site).alias("site"),
                             F.posexplode(written).alias("nth", "found"))
    line = F.col("found.text")
    n_words = F.size(F.split(line, BLANKS))
    return found.select(
        "document", "site", "nth", "found.at", n_words.alias("n_words"),
        F.xxhash64(line).alias("line"), F.xxhash64(F.lit(1), line).alias("line_check"),
        F.when(n_words > PASSAGE_WORDS, passage_sites).when(n_words < min_words, short_sites)
        .otherwise(min_sites).alias("least"))


def stretches(nth: np.ndarray, n_words: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of the shortest stretches of over 50 words from each line on and up to it.

    ``nth`` are the sorted numbers of the lines; a stretch has no gap in them.
    """
    sums = np.concatenate([[0], np.cumsum(n_words)])
    index = np.arange(len(nth))
    last = np.searchsorted(sums, sums[:-1] + PASSAGE_WORDS, "right") - 1
    first = np.searchsorted(sums, sums[1:] - PASSAGE_WORDS, "left") - 1
    ends = [(a, b) for a, b in {*zip(index, last, strict=True), *zip(first, index, strict=True)} if a >= 0 and b < len(nth)]
    return [(a, b) for a, b in ends if nth[b] - nth[a] == b - a]


def traced_passages(lines: DataFrame, min_texts: int) -> DataFrame:
    """document, site, at, until (last line number) and LINE of the passages made of repeated lines.

    The text itself stands for the site, so the spread of a passage is its number of distinct texts.
    """
    repeated = stored(lines.groupBy("line", "line_check").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("document.text", F.lit(12))).alias("texts")).filter(
        F.col("texts") >= 0.8 * min_texts).select("line", "line_check"), "repeated-lines")
    runs = lines.join(repeated, ["line", "line_check"]).groupBy("document").agg(F.array_sort(F.collect_set(
        F.struct("nth", "at", "n_words", "line", "line_check"))).alias("run")).filter(
        F.aggregate("run", F.lit(0), lambda n, x: n + x["n_words"]) > PASSAGE_WORDS)
    schema = runs.select("document").schema.add("at", "integer").add("until", "integer").add(
        "line", "long").add("line_check", "long")

    def trace(batches):
        for batch in batches:
            run = batch.column("run")
            cuts, parts = run.offsets.to_numpy(), run.values
            nth, at, n_words, *line = (parts.field(i).to_numpy() for i in range(5))
            hashes = np.stack(line, axis=1)
            rows, ats, untils, keys = [], [], [], []
            for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                for a, b in stretches(nth[low:high], n_words[low:high]):
                    rows.append(i)
                    ats.append(at[low + a])
                    untils.append(at[low + b])
                    keys.append(blake2b(hashes[low + a:low + b + 1].tobytes(), digest_size=16).digest())
            key = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document").take(pa.array(rows, pa.int64())), pa.array(ats, pa.int32()),
                 pa.array(untils, pa.int32()), pa.array(key[:, 0].copy()), pa.array(key[:, 1].copy())], schema.names)

    return runs.mapInArrow(trace, schema).select(
        "document", F.col("document.text").alias("site"), "at", "until", "line", "line_check",
        F.lit(min_texts).alias("least"))


def spread_lines(lines: DataFrame) -> DataFrame:
    """LINE and ``first`` occurrence of the lines on at least ``least`` sites and in as many distinct texts.

    Sketches and first occurrences are merged before the shuffle, however common a line is.
    """
    def estimate(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(12)))

    sketched = stored(lines.groupBy(*LINE).agg(
        F.least(estimate("site"), estimate("document.text")).alias("spread"),
        F.min(F.struct("document", "at")).alias("first")).filter("spread >= 0.8 * least"), "line-spread")
    near = sketched.filter("spread <= 1.2 * least").select(
        *LINE, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    parts = lines.withColumn("part", F.pmod(F.xxhash64("document"), F.lit(PARTS)).cast("int"))
    counted = (parts.join(near, [*LINE, "part"]).groupBy(*LINE)
               .agg(F.count_distinct("site").alias("sites"), F.count_distinct("document.text").alias("copies"))
               .filter("sites >= least AND copies >= least"))
    sure = sketched.filter("spread > 1.2 * least")
    return sure.union(sketched.join(counted, LINE, "left_semi").select(*sure.columns)).select(*LINE, "first")


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without the elements at the ``dropped`` positions (sorted, from 0)."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(
        lines, F.get(cuts, i) + 2, F.get(cuts, i + 1) - F.get(cuts, i) - 1)))


@keeps_columns
def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = 5,
                       min_words: int = 8, passage_sites: int = 3, short_sites: int = 8,
                       passage_texts: int = 5) -> DataFrame:
    """Every document without its boilerplate lines, and ``removed_lines``, how many went.

    A line is boilerplate from ``min_sites`` sites on, one of fewer than ``min_words`` words from
    ``short_sites`` on, and a passage of over 50 words from ``passage_texts`` distinct texts on,
    whatever their sites, or as a single line from ``passage_sites`` on.
    """
    lines = stored(traced_lines(documents, site, min_words, min_sites, passage_sites, short_sites), "lines")
    passages = stored(traced_passages(lines, passage_texts), "passages")

    def repeats(traced: DataFrame, until: str) -> DataFrame:
        spread = stored(spread_lines(traced), "spread-lines")
        return traced.join(spread, LINE).filter(F.struct("document", "at") != F.col("first")).select(
            "document", F.explode(F.sequence("at", until)).alias("at"))

    dropped = (repeats(lines, "at").union(repeats(passages, "until"))
               .groupBy("document").agg(F.array_sort(F.collect_set("at")).alias("_dropped")))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(without_positions(F.col("_lines"), F.col("_dropped")), "\n"))
    return (documents.withColumn("_document", document_key())
            .join(dropped, F.col("_document") == F.col("document"), "left")
            .withColumn("_lines", F.when(F.col("_dropped").isNotNull(), F.split("text", "\n")))
            .select(*(text.alias(c) if c == "text" else F.col(c) for c in documents.columns),
                    F.coalesce(F.size("_dropped"), F.lit(0)).alias("removed_lines")))


@keeps_columns
def without_boilerplate(documents: DataFrame) -> DataFrame:
    """The documents without their boilerplate lines; those that held nothing else go."""
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return remove_boilerplate(documents).filter(left).drop("removed_lines")
