"""Whitening of embeddings along their principal components, found from an exact characteristic polynomial."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tables import Workspace

#: Entries become whole numbers of this part of one.
SCALE = 256
#: Bits to which eigenvalues are located, and decimal digits that eigenvectors are computed with.
ROOT_BITS, DIGITS = 110, 80
#: Sums are sent as two parts, the lower one of so many bits.
LOW_BITS = 62


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Add ``x``, the scaled and rounded ``vector``, and drop rows where it is null or has a null or non-finite entry."""
    finite = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))  # NaN is greater than infinity
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, finite)).withColumn("x", F.transform(vector, lambda c: F.floor(SCALE * c.cast("double"))))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """The numbers as doubles or longs if results up to ``largest`` fit these, else as Python's."""
    return values.astype(float if largest < 1 << 53 else np.int64 if largest < 1 << 63 else object)


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.min())), abs(int(x.max()))) if x.size else 0


def exact_products(fit: DataFrame, width: int) -> np.ndarray:
    """Sums over all rows of the products of each two entries of (x, 1), as Python integers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = np.hstack([_matrix(batch, width), np.ones((batch.num_rows, 1), np.int64)])
            x = _exact(x, _largest(x) ** 2 * len(x))
            total += (x.T @ x).astype(object if x.dtype == object else np.int64).astype(object)
        at = [(i, j) for i in range(width + 1) for j in range(i + 1)]
        high, low = [Decimal(total[c] >> LOW_BITS) for c in at], [Decimal(total[c] & (1 << LOW_BITS) - 1) for c in at]
        i, j = zip(*at, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(v, pa.decimal128(38)) for v in (high, low))], names=["i", "j", "high", "low"])

    parts = fit.select("x").mapInArrow(add, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = np.zeros((width + 1, width + 1), object)
    for i, j, high, low in parts.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():  # one row for each two dimensions
        sums[i, j] = sums[j, i] = (int(high) << LOW_BITS) + int(low)
    return sums


# --- characteristic polynomial


def primes_for(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``bound``."""
    sieve = np.ones(46_341, bool)
    sieve[:2] = False
    for i in range(2, 216):
        if sieve[i]:
            sieve[i * i :: i] = False
    small, found, product, candidate = np.flatnonzero(sieve), [], 1, (1 << 31) + 1
    while product <= bound:
        candidate -= 2
        if (candidate % small).all():
            found.append(candidate)
            product *= candidate
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` of the characteristic polynomial, lowest power first, by reduction to Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        own = -(weights[:, None] * leading[: k + 1] % p).sum(axis=0)
        own[1:] += leading[k, :-1]
        leading[k + 1] = own % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a positive semidefinite integer matrix.

    Spark's tasks compute them modulo primes, and Chinese remaindering joins
    the remainders. Their signs alternate, and their sizes are bounded by the
    trace, which tells how many primes are enough.
    """
    size, trace = len(matrix), int(matrix.trace())
    bound = max(math.comb(size, k) * (-(-trace // size)) ** k for k in range(size + 1))
    primes = primes_for(bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], names=["p", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(reduce, "p long, rest array<long>").collect()
    product = math.prod(primes)
    joined = [0] * (size + 1)
    for p, rest in rows:
        unit = product // p * pow(product // p, -1, p)
        for k, r in enumerate(rest):
            sign = -1 if (size - k) % 2 else 1
            joined[k] += unit * (sign * r % p)
    return [(-1 if (size - k) % 2 else 1) * (c % product) for k, c in enumerate(joined)]


# --- roots and components


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than ``at``: as all are real, the sign changes of the polynomial moved there tell exactly."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for k in range(len(moved) - 2, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], trace: int, count: int) -> list[Decimal]:
    """The ``count`` largest roots, repeated ones each time, to ``ROOT_BITS`` bits of the trace; exact zeros stay zero."""
    size = len(polynomial) - 1
    rank = size - next(k for k, c in enumerate(polynomial) if c)
    bits = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    found = []
    for k in range(1, count + 1):
        if k > rank:
            found.append(Decimal(0))
            continue
        low, high, above_low, above_high = 0, (trace << bits) + 1, rank, 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            low, high, above_low, above_high = (middle, high, above, above_high) if above >= k else (low, middle, above_low, above)
        positive = above_high % 2 == 0  # the sign beyond the only root left
        while high - low > 1:
            middle, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * middle + c
            low, high = (low, middle) if value == 0 or (value > 0) == positive else (middle, high)
        with localcontext(prec=DIGITS):
            found.append(Decimal(high) / (1 << bits))
    return found


def solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that solves the nearly singular system ``matrix`` for a right side, by elimination with pivots."""
    a, size, order = matrix.copy(), len(matrix), np.arange(len(matrix))
    least = Decimal(10) ** (10 - DIGITS) * max(1, abs(a).max())
    for k in range(size):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])

    def solve(side: np.ndarray) -> np.ndarray:
        x = side[order]
        for k in range(size):
            x[k + 1 :] -= a[k + 1 :, k] * x[k]
        for k in range(size - 1, -1, -1):
            x[k] /= a[k, k]
            x[:k] -= a[:k, k] * x[k]
        return x

    return solve


def components(matrix: np.ndarray, roots: list[Decimal]) -> list[np.ndarray]:
    """A unit eigenvector for each root, by inverse iteration into the null space of the matrix less the root.

    Each is kept at right angles to those before it, so that repeated roots get different ones.
    """
    found: list[np.ndarray] = []
    numbers = np.vectorize(Decimal, otypes=[object])(matrix)
    for number, root in enumerate(roots):
        solve = solver(numbers - np.diag([root] * len(matrix)))
        vector = np.array([Decimal(1 + (i * (number + 3)) % 7) for i in range(len(matrix))], object)
        for _ in range(3):
            vector = solve(vector)
            for _ in range(2):
                vector = vector / (vector @ vector).sqrt()
                for other in found:
                    vector = vector - (vector @ other) * other
            vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return found


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 4) -> DataFrame:
    """Project vectors on their ``count`` largest principal components, each scaled to unit variance.

    Vectors are rounded to whole 256ths, so that sums and the scatter matrix
    are exact. Means and components come from the distinct vectors. Returns a
    row for each vector and component (numbered from 1 by falling variance):
    ``key``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared
    length of n times the difference from the mean, exact; null beyond a long),
    ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error``, the largest difference between the covariance of
    ``whitened`` over the distinct vectors and the identity.

    Rows whose vector is null or has a null or non-finite entry are dropped.
    Shorter vectors count as filled up with zeros. Vectors have at most as many
    components as entries; those without any variance have no ``whitened``.
    Repeated rows and rows without key stay; other columns are ignored.
    """
    spark, work = rows.sparkSession, Workspace(rows.sparkSession)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = whole_vectors(rows.select(key, vector), vector)
    fit = work.store(vectors.select("x").distinct())
    shortest, width = fit.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if not width:
        return spark.createDataFrame([], schema)
    if shortest < width:
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
        vectors, fit = vectors.withColumn("x", filled), work.store(fit.select(filled.alias("x")).distinct())

    sums = exact_products(fit, width)
    n, total = sums[-1, -1], sums[-1, :-1]
    scatter = n * sums[:-1, :-1] - np.outer(total, total)  # n^2 times the covariance
    trace, count = int(scatter.trace()), min(count, width)
    roots = largest_roots(characteristic_polynomial(spark, scatter), trace, count) if trace else [Decimal(0)] * count
    with localcontext(prec=DIGITS):
        varying = [r for r in roots if r]
        axes = np.array([[float(x / r.sqrt()) for x in v] for v, r in zip(components(scatter, varying), varying, strict=True)]).reshape(-1, width).T
        explained = [float(r / trace) if trace else None for r in roots]

    def projecting(kept: list[str]) -> Callable:
        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch, width)
                reach = (n * _largest(x) + max(map(abs, total))) ** 2 * width
                moved = _exact(x, max(1 << 53, reach)) * n - total.astype(np.int64 if reach < 1 << 63 else object)
                deviation = [d if d < 1 << 63 else None for d in (moved * moved).sum(axis=1).tolist()]
                found = [w + [None] * (count - len(w)) for w in (moved.astype(float) @ axes).tolist()]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(deviation, pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=[*kept, "deviation", "whitened"])

        return project

    own = fit.select("x").mapInArrow(projecting([]), "deviation long, whitened array<double>")
    pairs = [(i, j) for i in range(len(varying)) for j in range(i + 1)]
    covariances = own.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True)), default=None)

    out = vectors.select(key, "x").mapInArrow(projecting([key]), f"{schema.split(',')[0]}, deviation long, whitened array<double>")
    return out.select(key, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)), F.col("at")).cast("double").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
