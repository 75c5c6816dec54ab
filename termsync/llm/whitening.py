"""Whiten embeddings by principal components that are computed without rounding.

Vectors become whole numbers, ``floor(256 * c)`` for each entry c. Each distinct vector counts once;
with n of them, n times the sum of their outer products less the outer product of their sum is a
matrix of whole numbers: n * n times the covariance. From there on:

1. Its characteristic polynomial is computed modulo many primes, each in a task of its own, by
   reducing the matrix to Hessenberg form. Chinese remaindering gives the exact coefficients.
2. All roots are real, so the sign changes of the polynomial shifted by t count the roots above t.
   That isolates the largest ones, each to a relative error far below that of a double.
3. Inverse iteration in fixed-point numbers finds the null space of the matrix less each root.

Only sums of the size of the matrix reach the caller, however many vectors there are.

Vectors that are NULL or hold NULL, NaN or infinity are left out; shorter vectors count as ending in
zeros. Repeated rows and NULL ids each get their result. Components without variance have none:
an empty table, equal vectors, or fewer dimensions than components give fewer or no rows.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.llm.text import stored
from termsync.llm.vectors import dimensions, finite, matrix, padded

SCALE = 256
PRIME_BITS = 31  # so that products of two residues fit in 64 bits
ROOT_BITS = 100  # precision of the roots
FIXED_BITS = 320  # places after the point in the inverse iteration
SUMS = "cell int, value decimal(38,0)"


def whole_vectors(embeddings: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """The key and ``x``, the vector in whole numbers, of every usable row; and the length of x."""
    rows = embeddings.filter(finite(vector)).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(SCALE * c.cast("double"))).alias("x"))
    n = dimensions(rows, "x")
    return rows.select("key", padded("x", n).alias("x")), n


def products(x: np.ndarray) -> np.ndarray:
    """x' x without rounding: by doubles where all sums fit in them, else by Python's whole numbers."""
    if float(np.abs(x.astype(float)).max(initial=0)) ** 2 * len(x) < 2.0 ** 53:
        return (x.astype(float).T @ x.astype(float)).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def scatter(distinct: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors x there are, their sum, and n * n times their covariance."""
    def add_up(batches):
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = matrix(batch.column("x"), size)
            total += products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel().tolist(), pa.decimal128(38, 0))],
            ["cell", "value"])

    sums = distinct.mapInArrow(add_up, SUMS).groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((size + 1) ** 2, object)
    for row in sums:
        total[row["cell"]] = int(row["value"])
    total = total.reshape(size + 1, size + 1)
    n, first = total[0, 0], total[0, 1:]
    return n, first, n * total[1:, 1:] - np.outer(first, first)


def primes(above: int) -> list[int]:
    """The largest primes of PRIME_BITS bits whose product exceeds ``above``."""
    sieve = np.ones(isqrt(1 << PRIME_BITS) + 1, bool)
    for i in range(2, isqrt(len(sieve)) + 1):
        sieve[i * i::i] = False
    divisors = np.flatnonzero(sieve)[2:]
    found, product, number = [], 1, 1 << PRIME_BITS
    while product <= above:
        number -= 1
        if (number % divisors).all():
            found.append(number)
            product *= number
    return found


def polynomial_modulo(m: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t I - m) modulo the prime p, that of the highest power last."""
    h, size = (m % p).astype(np.int64), len(m)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if len(below):
            pivot = k + 1 + below[0]
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
            times = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
            h[k + 2:] = (h[k + 2:] - times[:, None] * h[k + 1]) % p
            h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * times % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    found[0, 0] = 1
    chain = np.zeros(0, np.int64)  # products of the entries below the diagonal, from each column up to column k
    for k in range(size):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        weights = h[:k + 1, k] * np.append(chain, 1) % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Exact coefficients of det(t I - m), that of the highest power first, for a covariance-like m.

    No coefficient exceeds (1 + trace / size) ** size, as no root is negative.
    """
    size = len(m)
    moduli = primes(2 * (2 + int(np.trace(m)) // size) ** size)

    def residues(batches):
        for batch in batches:
            for p in batch.column("p").to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p]), pa.array([polynomial_modulo(m, p).tolist()])], ["p", "residues"])

    rows = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(len(moduli) // 8 + 1, "p").mapInArrow(
        residues, "p long, residues array<long>").collect()
    product = prod(moduli)
    parts = [(r["residues"], product // r["p"] * pow(product // r["p"], -1, r["p"])) for r in rows]
    found = [sum(r[k] * part for r, part in parts) % product for k in range(size, -1, -1)]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], t: int) -> int:
    """How many of the polynomial's roots, all real, exceed t: the sign changes after a shift by t."""
    shifted = list(polynomial)
    for last in range(len(shifted), 1, -1):
        for i in range(1, last):
            shifted[i] += t * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """(root times 2**bits, bits) of the largest positive roots in falling order, repeated ones repeatedly."""
    found, positive = [], roots_above(polynomial, 0)
    for k in range(min(wanted, positive)):
        bits = low = 0
        while low < 1 << ROOT_BITS:  # small roots get more places
            bits += ROOT_BITS
            scaled = [c << bits * i for i, c in enumerate(polynomial)]
            low, above_low = 0, positive
            high, above_high = 1 - scaled[1], 0  # no root exceeds the sum of all
            while high - low > 1:
                middle = (low + high) // 2
                if above_low - above_high > 1:
                    n = roots_above(scaled, middle)
                else:  # a single root is left between the bounds, so one sign tells on which side it is
                    value = reduce(lambda v, c: v * middle + c, scaled)
                    n = k + 1 if value and (value > 0) == (k % 2 == 1) else k
                if n > k:
                    low, above_low = middle, n
                else:
                    high, above_high = middle, n
        found.append((low, bits))
    return found


def null_vectors(m: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit vector for each root (columns), orthogonal to those before it, by inverse iteration."""
    size, trace, one = len(m), int(np.trace(m)), 1 << FIXED_BITS
    found = []
    for root, bits in roots:
        a = (m << FIXED_BITS) // trace
        a[np.diag_indices(size)] -= (root << FIXED_BITS) // (trace << bits)
        order, factors = np.arange(size), np.zeros((size, size), object)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            for rows in (a, factors, order):
                rows[[k, pivot]] = rows[[pivot, k]]
            a[k, k] = a[k, k] or 1
            factors[k + 1:, k] = (a[k + 1:, k] << FIXED_BITS) // a[k, k]
            a[k + 1:] -= (factors[k + 1:, k, None] * a[k]) >> FIXED_BITS
        v = np.array([one // (i + 2) for i in range(size)], object)
        for _ in range(3):
            v = v[order]
            for k in range(size):
                v[k + 1:] -= (factors[k + 1:, k] * v[k]) >> FIXED_BITS
            for k in range(size - 1, -1, -1):
                v[k] = ((v[k] - ((a[k, k + 1:] * v[k + 1:]).sum() >> FIXED_BITS)) << FIXED_BITS) // a[k, k]
            for _ in range(2):
                v = (v << FIXED_BITS) // (isqrt(int((v * v).sum())) or 1)
                for u in found:
                    v = v - ((u * ((u * v).sum() >> FIXED_BITS)) >> FIXED_BITS)
        found.append(v)
    return np.array([[c / one for c in v] for v in found]).T


def whiten(embeddings: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, from the one with most variance on.

    ``whitened`` is the centred vector along the component in standard deviations, ``explained`` the
    component's share of all variance, ``n`` the number of distinct vectors and ``deviation`` the squared
    distance from their mean, times n * n (NULL if that exceeds a long). ``identity_error`` is how far
    the covariance of the distinct whitened vectors is from the identity at most.
    """
    spark = embeddings.sparkSession
    rows, size = whole_vectors(embeddings, key, vector)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n, first, m = scatter(distinct, size)
    trace = int(np.trace(m)) if size else 0
    roots = largest_roots(characteristic_polynomial(spark, m), components) if trace else []
    values = [root / (1 << bits) for root, bits in roots]
    axes = null_vectors(m, roots) / np.sqrt(values) if roots else np.zeros((size, 0))

    def project(batches):
        for batch in batches:
            x = matrix(batch.column("x"), size)
            far = float(np.abs(x.astype(float)).max(initial=0)) * n + float(max(map(abs, first), default=0))
            kind = np.int64 if far * far * size < 2.0 ** 62 else object
            centred = x.astype(kind) * n - first.astype(kind)
            squares = [int(s) if s < 1 << 63 else None for s in (centred * centred).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(squares, pa.int64()),
                 pa.array(list(centred.astype(float) @ axes), pa.list_(pa.float64()))], schema.names)

    schema = rows.select("key").schema.add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    error = 0.0
    if roots:
        pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
        once = distinct.select(F.lit(None).cast(schema["key"].dataType).alias("key"), "x").mapInArrow(project, schema)
        found = once.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
                           for i, j in pairs)).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))
    share = F.element_at(F.array(*(F.lit(v / trace) for v in values)).cast("array<double>"), F.col("component"))
    return (rows.filter(F.lit(bool(roots))).mapInArrow(project, schema)
            .select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .withColumn("component", F.col("at") + 1)
            .select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(float(error)).alias("identity_error")))
