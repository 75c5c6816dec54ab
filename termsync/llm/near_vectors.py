"""Group embeddings that are nearly equal, over a graph of nearest neighbours.

Equal vectors form one class, and only classes are compared:

1. Every class gets its first friends from short runs of classes that point into about the same
   direction: they are sorted by the signs of random projections, several times over.
2. Friends of friends are often friends. In every round the friends of each class, and some of the classes
   that have it as a friend, are compared with each other, and each class keeps the best it has seen.
   Rounds go on until they find no new link, a pair with a cosine of ``least`` or more.
3. A class whose friends are all links may have more than its list holds. Such lists are made twice as
   long and refined again, until that no longer joins any groups.
4. Links join classes to groups. Links never leave a group, so they are counted inside it: classes near
   its centre are linked with all others, which angles prove, and the rest is compared in blocks.
5. An audit compares a sample of up to ``AUDITED`` classes with all others. If the graph misses more than
   one link in twenty, the search is repeated with longer lists.

No list, run, block or sample grows with the data. Vectors that are NULL or zero, or hold NULL, NaN or
infinity, are linked with nothing; shorter vectors count as ending in zeros. Repeated rows are linked
with each other. A NULL id names a group only if no member has an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.llm.near_duplicates import components
from termsync.llm.text import stored
from termsync.llm.vectors import dimensions, finite, matrix, padded

FRIENDS = 10
SORTS, PLANES, RUN = 4, 24, 64  # times that classes are sorted, projections each time, and classes compared in a row
BLOCK = 1000
AUDITED = 1000
AT_ONCE = 500  # lists compared in one matrix product
EDGE = "node long, cosine double, friend long"


def units(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision; the largest entry first, so that no square overflows."""
    x = x.astype(float)
    x = x / np.abs(x).max(axis=-1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=-1, keepdims=True))


def edges(nodes: np.ndarray, friends: np.ndarray, cosines: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(cosines), pa.array(friends)], ["node", "cosine", "friend"])


def best_friends(found: DataFrame, width: int, turn: int) -> DataFrame:
    """node and its ``friends``, the ``width`` best of the edges found, best first.

    The best edge is taken in each of many slots, into which friends fall by hash, so that much-found
    classes are reduced before the shuffle. A friend lost to a better one in its slot has another
    slot next turn.
    """
    slot = F.pmod(F.xxhash64("friend", F.lit(turn)), F.lit(16 * width))
    slots = found.groupBy("node", slot.alias("slot")).agg(F.max(F.struct("cosine", "friend")).alias("best"))
    return slots.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("best"), asc=False), 1, width).alias("friends"))


def first_friends(classes: DataFrame, size: int, turn: int) -> DataFrame:
    """Edges between classes that stand close together when sorted by random projections."""
    planes = np.random.default_rng(turn).standard_normal((size, PLANES))

    def coded(batches):
        for batch in batches:
            code = (matrix(batch.column("vector"), size) @ planes > 0) @ (1 << np.arange(PLANES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code, pa.int64())], ["node", "vector", "code"])

    def compared(batches):
        for batch in batches:
            nodes, x = batch.column("node").to_numpy(), units(matrix(batch.column("vector"), size))
            for start in range(0, len(nodes), RUN):
                run, u = nodes[start:start + RUN], x[start:start + RUN]
                cosines = u @ u.T
                np.fill_diagonal(cosines, -2)
                near = np.argsort(-cosines, axis=1)[:, :min(FRIENDS, len(run) - 1)]
                rows = np.repeat(np.arange(len(run)), near.shape[1])
                yield edges(run[rows], run[near.ravel()], cosines[rows, near.ravel()])

    rows = classes.select("node", "vector")
    return (rows.mapInArrow(coded, rows.withColumn("code", F.lit(0).cast("long")).schema)
            .repartitionByRange("code", "node").sortWithinPartitions("code", "node").mapInArrow(compared, EDGE))


def edges_of(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.explode("friends").alias("f")).select("node", "f.cosine", "f.friend")


def friends_of_friends(graph: DataFrame, classes: DataFrame, size: int, width: int, turn: int) -> DataFrame:
    """Edges between classes that have a friend in common, where better than the worst that a class has."""
    known = edges_of(graph)
    slot = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(width))
    backwards = known.groupBy("friend", slot.alias("slot")).agg(F.max("node").alias("member")).select(
        F.col("friend").alias("hub"), "member")
    worst = F.when(F.size("friends") >= width, F.element_at("friends", -1)["cosine"]).otherwise(-2.0)
    members = classes.join(graph.select("node", worst.alias("worst")), "node").select(
        F.col("node").alias("member"), F.struct("node", "worst", "vector").alias("row"))
    lists = (known.select(F.col("node").alias("hub"), F.col("friend").alias("member")).union(backwards).distinct()
             .join(members, "member").groupBy("hub").agg(F.collect_list("row").alias("rows")).select("rows"))

    def compared(batches):
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                rows = batch.column("rows").slice(start, AT_ONCE)
                counts = rows.value_lengths().to_numpy()
                node, worst, vector = rows.flatten().flatten()
                of, at = np.repeat(np.arange(len(counts)), counts), np.concatenate([np.arange(n) for n in counts])
                shape = len(counts), counts.max()
                nodes, least = np.full(shape, -1), np.full(shape, 2.0)
                nodes[of, at], least[of, at] = node.to_numpy(), worst.to_numpy()
                x = np.zeros((*shape, size))
                x[of, at] = units(matrix(vector, size))
                cosines = x @ x.transpose(0, 2, 1)
                better = (cosines > least[:, :, None]) & (nodes[:, None, :] >= 0) & (nodes[:, :, None] != nodes[:, None, :])
                group, one, other = np.nonzero(better)
                yield edges(nodes[group, one], nodes[group, other], cosines[group, one, other])

    return lists.mapInArrow(compared, EDGE)


def refined(graph: DataFrame, classes: DataFrame, size: int, width: int, least: float) -> DataFrame:
    """The graph after as many rounds as find new links."""
    turn, links = 0, -1
    while True:
        turn += 1
        found = friends_of_friends(graph, classes, size, width, turn)
        graph = stored(best_friends(edges_of(graph).union(found), width, turn), "friends")
        now = edges_of(graph).filter(F.col("cosine") >= least).count()
        if now <= links or not now and turn > 1:
            return graph
        links = now


def linked_groups(classes: DataFrame, size: int, width: int, least: float) -> DataFrame:
    """node and group, for every class with links."""
    first = first_friends(classes, size, 0)
    for turn in range(1, SORTS):
        first = first.union(first_friends(classes, size, turn))
    graph = refined(stored(best_friends(first, width, 0), "friends"), classes, size, width, least)
    links = edges_of(graph).filter(F.col("cosine") >= least).select(F.col("node").alias("a"), F.col("friend").alias("b"))
    groups = components(links)
    while True:
        full = graph.filter((F.size("friends") >= width) & (F.element_at("friends", -1)["cosine"] >= least))
        if full.isEmpty():
            return groups
        width *= 2
        graph = refined(full, classes, size, width, least)
        joined = edges_of(graph).filter(F.col("cosine") >= least)
        for side in ("node", "friend"):
            joined = joined.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side)
        joined = stored(joined.filter("of_node != of_friend").select(
            F.col("of_node").alias("a"), F.col("of_friend").alias("b")).distinct(), "joined-groups")
        if joined.isEmpty():
            return groups
        whole = components(joined).toDF("component", "whole")
        groups = stored(groups.join(whole, "component", "left").select(
            "node", F.coalesce("whole", "component").alias("component")), "groups")


def links_inside(members: DataFrame, size: int, least: float) -> DataFrame:
    """node and ``linked``, the rows of other classes of its component with a cosine of ``least`` or more.

    ``members`` are component, node, copies and vector. With w the widest angle from the centre, every
    member within acos(least) - w of it is linked with all others. Only those further out, the shell, are
    compared, each pair of blocks in a group of its own.
    """
    def scaled(batches):
        for batch in batches:
            unit = units(matrix(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(list(unit), pa.list_(pa.float64()))], [*batch.schema.names[:-1], "unit"])

    rows = stored(members.select("component", "node", "copies", "vector").mapInArrow(
        scaled, "component long, node long, copies long, unit array<double>"), "members")
    centre = rows.groupBy("component").agg(
        F.sum("copies").alias("rows"), F.array(*(F.sum(F.get("unit", F.lit(i))) for i in range(size))).alias("centre"))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    cosine = dot("unit", "centre") / F.greatest(F.sqrt(dot("centre", "centre")), F.lit(1e-300))
    placed = stored(rows.join(centre, "component").withColumn(
        "angle", F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))).drop("centre"), "placed-members")
    widest = placed.groupBy("component").agg(F.max("angle").alias("widest"))
    in_shell = F.col("angle") + F.col("widest") > float(np.arccos(least)) - 1e-6
    placed = placed.join(widest, "component").withColumn("in_shell", in_shell)
    shells = placed.filter("in_shell").groupBy("component").agg(
        F.sum("copies").alias("in_rows"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    shell = placed.filter("in_shell").join(shells, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = shell.select("component", "node", "copies", "unit", "block", F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "unit")

    def counted(table: pa.Table) -> pa.Table:
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        unit = matrix(table["unit"].combine_chunks(), size)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        near = unit @ unit.T >= least
        if low != high:
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        return pa.table({"node": table["node"], "linked": pa.array(near @ copies)})

    compared = pairs.groupBy("component", "low", "high").applyInArrow(counted, "node long, linked long").groupBy(
        "node").agg(F.sum("linked").alias("linked"))
    inner = placed.filter("NOT in_shell").select("node", (F.col("rows") - F.col("copies")).alias("linked"))
    outer = shell.select("node", (F.col("rows") - F.col("in_rows")).alias("sure")).join(compared, "node").select(
        "node", (F.col("sure") + F.col("linked")).alias("linked"))
    return inner.union(outer)


def audit(classes: DataFrame, found: DataFrame, size: int, least: float) -> float:
    """The share of a sample's links to other classes that were found; ``found`` has node and linked."""
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(AUDITED).select("node", "vector").toArrow()
    if not len(sample):
        return 1.0
    nodes, unit = sample["node"].to_numpy(), units(matrix(sample["vector"].combine_chunks(), size))

    def searched(batches):
        linked = np.zeros(len(nodes), np.int64)
        for batch in batches:
            near = unit @ units(matrix(batch.column("vector"), size)).T >= least
            near &= nodes[:, None] != batch.column("node").to_numpy()
            linked += near @ batch.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked)], ["node", "there"])

    there = classes.select("node", "copies", "vector").mapInArrow(searched, "node long, there long").groupBy("node").agg(
        F.sum("there").alias("there")).filter("there > 0")
    seen, all_links = there.join(found, "node", "left").agg(F.sum("linked"), F.sum("there")).first()
    return (seen or 0) / all_links if all_links else 1.0


def near_vectors(embeddings: DataFrame, least: float = 0.95, least_recall: float = 0.95, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """One row per vector: its key, n_links, component_id, kept, and the audit's ``recall``.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more, ``component_id`` is the
    smallest key that can be reached over such links; the vector with that key is the one to keep.
    """
    usable = finite(vector) & F.coalesce(F.exists(vector, lambda c: c != 0), F.lit(False))
    rows = embeddings.select(F.col(key).alias("key"), F.when(usable, F.col(vector)).alias("vector"))
    size = dimensions(rows, "vector")
    rows = rows.withColumn("vector", padded("vector", size))
    classes = stored(rows.filter("vector IS NOT NULL").groupBy("vector").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()), "vector-classes")
    width = FRIENDS
    while True:
        groups = linked_groups(classes, size, width, least)
        members = stored(classes.join(groups, "node"), "group-members")
        linked = stored(links_inside(members, size, least), "linked")
        recall = audit(classes, linked, size, least)
        if recall >= least_recall:
            break
        width *= 2
    names = members.groupBy("component").agg(F.min("first").alias("name"))
    named = members.join(names, "component").join(linked, "node").select("node", "name", "linked")
    found = classes.join(named, "node", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("name", "first").alias("component_id"))
    return rows.join(found, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("vector").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id"))).withColumn("recall", F.lit(float(recall)))
