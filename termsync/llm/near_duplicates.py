"""Group documents whose sets of five-word shingles are nearly equal.

Every document gets a SetSketch: for each of 80 registers the smallest of its shingles' hashes,
stored as a step on an exponential scale. Such registers merge by maximum and agree between
two sets about as often as the sets overlap. Then:

1. Documents with equal shingle sets form one class; only one of each class goes on.
2. Four registers together make a band. Classes that share a band are sorted by the bands that
   follow, and each is compared with its neighbours there and with a class from the densest
   part of the bucket. So candidates grow with the number of classes, however large a bucket.
3. The overlap of each candidate pair is estimated from both sketches by maximum likelihood,
   which drops clear misses, and the rest is confirmed on the full shingle sets.
4. The search is repeated against the classes with most links, which edited copies have in common.
5. Confirmed links are joined to components by passing on the smallest label.
6. An exact search finds every link that still joins two components. Two sets as similar as asked
   for share one of their first shingles in any common order, so only those are compared. The
   order puts common shingles last. The searches before it only save it work.

A text of one to four words is a single shingle. Texts without words have no shingles and are
linked with nothing. NULL ids can't name a component unless no member has an id; repeated rows
fall into one class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.llm.hashing import BLANK_SEPARATED, joined, mixed, within_text, word_runs
from termsync.llm.text import document_key, keeps_columns, stored

SHINGLE = 5
BANDS, PER_BAND = 20, 4
REGISTERS = BANDS * PER_BAND
SPACING = 1.001  # ratio between two register steps
SLOTS = 1 << 20  # size of the table that counts shingles
FILTER_BITS = 1 << 24
PART = 1000  # members of a component that are kept together in one row
FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text, in order."""
    for run in word_runs(texts, BLANK_SEPARATED):
        inside = within_text(run, SHINGLE - 1)
        places = np.flatnonzero(inside)
        hashes = joined(run.words, tuple(range(SHINGLE)))[places] if len(places) else np.zeros(0, np.uint64)
        cuts = np.searchsorted(places, np.concatenate([[0], run.ends]))
        for i, n in enumerate(run.counts):
            if n >= SHINGLE:
                yield np.unique(hashes[cuts[i]:cuts[i + 1]])
            else:
                yield joined(run.words[run.ends[i] - n:run.ends[i]], tuple(range(n))) if n else np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: steps on the exponential scale, larger for smaller minima."""
    least = np.array([(shingles * factor).min() for factor in FACTORS]).astype(float)
    minima = -np.log1p(-(least + 1) / 2.0 ** 64 * (1 - 1e-16))
    return np.clip(np.floor(1 - np.log(minima) / np.log(SPACING)), 0, 65535).astype("<u2")


def sketches(documents: DataFrame) -> DataFrame:
    """document, n_shingles, shingle_set (a 128-bit digest), registers, bands; NULL without shingles."""
    schema = documents.select(document_key().alias("document")).schema.add("n_shingles", "long").add(
        "shingle_set", "binary").add("registers", "binary").add(
        "bands", T.ArrayType(T.LongType()))

    def sketch(batches):
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column("text")):
                if len(found):
                    steps = registers(found)
                    bands = mixed(steps.astype(np.uint64).reshape(BANDS, PER_BAND) @ FACTORS[:PER_BAND]
                                  + np.arange(BANDS, dtype=np.uint64))
                    digest = np.array([found.sum(), mixed(found).sum()], np.uint64)
                    rows.append((len(found), digest.tobytes(), steps.tobytes(), bands.astype(np.int64)))
                else:
                    rows.append((0, None, None, None))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()),
                 pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.list_(pa.int64()))], schema.names)

    return documents.select(document_key().alias("document"), "text").mapInArrow(sketch, schema)


def candidate_pairs(classes: DataFrame, neighbours: int, leaders: int, stride: int) -> DataFrame:
    """Distinct pairs a < b of shingle sets that share a band and are worth comparing.

    In each bucket every class is paired with the ``neighbours`` before it in order of two other
    bands, ``stride`` apart, and with the ``leaders``: those with most ``links`` so far, or else from
    the densest part of the bucket.
    """
    rows = classes.select("shingle_set", "links", F.posexplode("bands").alias("i", "band"),
                          F.concat("bands", "bands", "bands").alias("all")).select(
        "band", F.col("all")[F.col("i") + stride].alias("second"), F.col("all")[F.col("i") + 2 * stride].alias("third"),
        "shingle_set", "links")
    order = ["band", "second", "third", "shingle_set"]

    def close(batches):
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        keys = [table[c].to_numpy() for c in order[:3]]
        row = np.arange(len(table))
        same = [np.concatenate([[False], keys[0][1:] == keys[0][:-1]])]
        for key in keys[1:]:
            same.append(same[-1] & np.concatenate([[False], key[1:] == key[:-1]]))
        bucket, dense = np.cumsum(~same[0]) - 1, np.cumsum(~same[2]) - 1
        first_by_rank = np.lexsort((row, -np.bincount(dense)[dense], -table["links"].to_numpy(), bucket))
        first = np.searchsorted(bucket, bucket)
        partners = [np.maximum(row - i - 1, 0) for i in range(neighbours)]
        partners += [first_by_rank[np.minimum(first + i, len(row) - 1)] for i in range(leaders)]
        left, right = np.tile(row, len(partners)), np.concatenate(partners)
        use = (left != right) & (bucket[left] == bucket[right])
        sets = table["shingle_set"].combine_chunks()
        yield pa.RecordBatch.from_arrays([sets.take(pa.array(left[use])), sets.take(pa.array(right[use]))], ["a", "b"])

    pairs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(close, "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def likely_overlap(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of each pair that makes its registers' order most likely."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share_a, share_b = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    ahead, behind = (-np.log1p(-np.clip(x, 1e-9, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
                     for x in (share_a - share_b * grid, share_b - share_a * grid))
    equal = np.clip(1 - ahead - behind, 1e-9, 1)
    fit = above * np.log(ahead) + below * np.log(behind) + (a.shape[1] - above - below) * np.log(equal)
    return grid[0, fit.argmax(1)]


def likely_pairs(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs whose sketches don't rule out a similarity of about ``least`` or more."""
    sketch = classes.select("shingle_set", "registers", "n_shingles")
    for side in ("a", "b"):
        pairs = pairs.join(sketch.toDF(side, f"registers_{side}", f"n_{side}"), side)

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                steps = [np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()), "<u2").reshape(-1, REGISTERS)
                         for s in ("a", "b")]
                sizes = [batch.column(f"n_{s}").to_numpy() for s in ("a", "b")]
                yield batch.select(["a", "b"]).filter(pa.array(likely_overlap(*steps, *sizes) >= least))

    return pairs.mapInArrow(keep, "a binary, b binary")


def only_needed(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """The documents (key ``document`` and text) without most of those whose key isn't in ``needed``.

    A Bloom filter of FILTER_BITS bits, whatever the number of keys, goes to every task, so that texts
    nobody asked for aren't shuffled.
    """
    def bit(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))

    words = needed.select(bit("document").alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
    keyed = documents.select(document_key().alias("document"), "text").withColumn("bit", bit("document"))
    return (keyed.join(F.broadcast(words), F.floor(F.col("bit") / 64) == F.col("word"))
            .filter("getbit(bits, CAST(bit % 64 AS INT)) = 1").select("document", "text"))


def full_sets(used: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """shingle_set and its shingles, computed again from one document of each class."""
    needed = stored(classes.join(used, "shingle_set").select("shingle_set", "document"), "needed-documents")
    texts = needed.join(only_needed(documents, needed), "document").dropDuplicates(["document"]).select("shingle_set", "text")

    def whole_sets(batches):
        for batch in batches:
            found = [x.astype(np.int64) for x in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("shingle_set"), pa.array(found, pa.list_(pa.int64()))],
                                             ["shingle_set", "shingles"])

    return texts.mapInArrow(whole_sets, "shingle_set binary, shingles array<long>")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with 100 * intersection >= percent * union on their full shingle sets."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"set_{side}"), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def links(classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar classes.

    The second search compares the classes of each bucket with other neighbours, and with those
    that the first one linked most often: the originals of which the others are edited copies.
    """
    least = percent / 100 - 0.2
    pairs = stored(likely_pairs(candidate_pairs(classes.withColumn("links", F.lit(0)), 2, 1, 1), classes, least), "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("shingle_set")).distinct()
    sets = stored(full_sets(used, classes, documents), "shingle-sets")
    found = stored(confirmed_links(pairs, sets, percent), "links")
    degree = found.select(F.explode(F.array("a", "b")).alias("shingle_set")).groupBy("shingle_set").agg(
        F.count("*").alias("links"))
    linked = classes.join(used, "shingle_set").join(degree, "shingle_set", "left").fillna(0, ["links"])
    more = candidate_pairs(linked, 2, 2, 7).join(pairs, ["a", "b"], "left_anti")
    return found.union(confirmed_links(likely_pairs(more, classes, least), sets, percent))


def components(pairs: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the pairs (a, b)."""
    both = stored(pairs.union(pairs.select("b", "a")), "both-ways")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.least("component", "near").alias("component"),
                                                  F.col("component").alias("before"))
        jumps = closer.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(closer.join(jumps, "component").select("node", F.col("next").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.filter("component != before").isEmpty():
            return labels


def slots(shingles: np.ndarray) -> np.ndarray:
    """The place of each shingle in a table of SLOTS counts."""
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """About how many texts hold the shingles of each slot.

    Every task adds up all its texts in a table of this size and passes on the slots well above its average.
    """
    def count(batches):
        table = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch.column("text")):
                np.add.at(table, slots(found), 1)
        often = np.flatnonzero(table > 1 + 2 * table.sum() // SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(table[often])], ["slot", "n"])

    found = documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def first_shingles(documents: DataFrame, percent: int) -> DataFrame:
    """document, n and first: so many shingles that sets of ``percent`` similarity share one of them."""
    counts = shingle_counts(documents)
    schema = documents.select(document_key().alias("document")).schema.add("n", "long").add("first", T.ArrayType(T.LongType()))

    def first(batches):
        for batch in batches:
            sizes, firsts = [], []
            for found in shingle_sets(batch.column("text")):
                n = len(found)
                rarest = found[np.argsort(counts[slots(found)], kind="stable")]
                sizes.append(n)
                firsts.append(rarest[:n - -(-percent * n // 100) + 1].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))], schema.names)

    return documents.select(document_key().alias("document"), "text").mapInArrow(first, schema)


def joining_links(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of components that a link joins; ``members`` are node, n_shingles, document and component.

    First shingles are dealt out once, by shingle. There, those that stand in one component only are dropped,
    and the rest is paired by component, so a large group isn't compared with itself. If c first shingles are shared, the sets have
    no more than c shingles in common and those that come after the first ones of either set. Most pairs of
    components, and then of sets, can't reach the similarity any more and are dropped before a full set is read.
    """
    parts = F.ceil(F.count("*") / PART).alias("parts")
    short = members.withColumns({c: F.xxhash64(c) for c in ("node", "component")})  # 8 bytes in place of a digest
    split = short.join(short.groupBy("component").agg(parts), "component").select(
        "document", "node", "component", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    rows = split.join(first_shingles(documents, percent), "document").select(
        "part", "n", "node", "component", F.explode("first").alias("shingle"))
    holders_of = Window.partitionBy("shingle")
    shared = rows.withColumns({"low": F.min("component").over(holders_of), "high": F.max("component").over(holders_of)}).filter(
        "low != high")
    grouped = stored(shared.groupBy("shingle", "component", "part").agg(
        F.collect_set(F.struct("node", "n")).alias("nodes")), "shared-groups")

    def reachable(shared, x, y, after):
        """Whether sets of x and y shingles can be similar enough if they share so many of their first ones."""
        return (100 + percent) * (shared + after) >= percent * (x + y)

    def after(x: str, y: str) -> Column:
        return F.ceil(F.lit(percent) * F.greatest(x, y) / 100) - 1

    sizes = short.groupBy("component").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    places = grouped.select("shingle", "component").repartition("shingle").distinct()
    close = places.toDF("shingle", "left").join(places.toDF("shingle", "right"), "shingle").filter(
        F.col("left") < F.col("right")).groupBy("left", "right").agg(F.count("*").alias("shared"))
    for side in ("left", "right"):
        close = close.join(sizes.toDF(side, f"{side}_least", f"{side}_most"), side)
    ends = [reachable(F.col("shared"), F.col(x), F.col(y), after(x, y))
            for x in ("left_least", "left_most") for y in ("right_least", "right_most")]
    close = stored(close.filter((100 * F.col("left_most") >= percent * F.col("right_least"))
                                & (100 * F.col("right_most") >= percent * F.col("left_least"))
                                & (ends[0] | ends[1] | ends[2] | ends[3])).select("left", "right"), "close-groups")
    lists = (grouped.toDF("shingle", "left", "left_part", "lefts").join(close, "left")
             .join(grouped.toDF("shingle", "right", "right_part", "rights"), ["shingle", "right"])
             .groupBy("left", "left_part", "right", "right_part").agg(F.collect_list(F.struct("lefts", "rights")).alias("shared"))
             .select("shared"))

    def holders(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The sets in the lists of all shingles, their sizes, and which of them holds which shingle."""
        nodes, n = lists.flatten().flatten()
        nodes = nodes.dictionary_encode()
        row = nodes.indices.to_numpy()
        size, holds = np.zeros(len(nodes.dictionary), np.int64), np.zeros((len(nodes.dictionary), len(lists)))
        size[row] = n.to_numpy()
        holds[row, np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())] = 1
        return nodes.dictionary, size, holds

    def similar(batches):
        for batch in batches:
            for shared in batch.column("shared"):
                (a, n_a, in_a), (b, n_b, in_b) = map(holders, shared.values.flatten())
                x, y = n_a[:, None], n_b[None, :]
                larger = np.maximum(x, y)
                left, right = np.nonzero((100 * np.minimum(x, y) >= percent * larger)
                                         & reachable(in_a @ in_b.T, x, y, -(-percent * larger // 100) - 1))
                yield pa.RecordBatch.from_arrays([a.take(pa.array(left)), b.take(pa.array(right))], ["a", "b"])

    pairs = lists.mapInArrow(similar, "a long, b long")
    for side in ("a", "b"):
        pairs = pairs.withColumnRenamed(side, "short").join(
            members.select(F.xxhash64("node").alias("short"), F.col("node").alias(side)), "short").drop("short")
    pairs = stored(pairs, "joining-pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("shingle_set")).distinct()
    sets = stored(full_sets(used, members.withColumnRenamed("node", "shingle_set"), documents), "shingle-sets")
    found = confirmed_links(pairs, sets, percent)
    for side in ("a", "b"):
        found = found.join(members.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side)
    return found.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: document (key), doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id that can be reached over links of at least ``percent``
    percent similarity; the document with that id is the one to keep.
    """
    found = stored(sketches(documents), "sketches")
    classes = stored(found.filter("n_shingles > 0").groupBy("shingle_set").agg(
        F.min("document.id").alias("first_id"), F.min("document").alias("document"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("registers").alias("registers"),
        F.any_value("bands").alias("bands")), "classes")
    groups = components(links(classes, documents, percent))
    members = stored(classes.select(F.col("shingle_set").alias("node"), "n_shingles", "first_id", "document").join(
        groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "members")
    joined_groups = components(joining_links(members, documents, percent)).toDF("component", "whole")
    members = members.join(joined_groups, "component", "left").select(
        "node", "first_id", F.coalesce("whole", "component").alias("component"))
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = members.join(named, "component").select(F.col("node").alias("shingle_set"), "component_id")
    doc_id = F.col("document.id")
    return found.join(names, "shingle_set", "left").select(
        "document", doc_id.alias("doc_id"), "n_shingles",
        F.when(F.col("shingle_set").isNull(), doc_id).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@keeps_columns
def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns; equal rows count as one document."""
    kept = near_duplicates(documents, percent).filter("kept").select("document").distinct()
    return (documents.withColumn("document_", document_key())
            .join(kept, F.col("document_") == F.col("document"), "left_semi").dropDuplicates(["document_"]).drop("document_"))
