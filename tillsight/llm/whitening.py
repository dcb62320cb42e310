"""Whitening of embeddings from exact integer arithmetic.

Entries are put on a grid of whole numbers, so sums of products over all
vectors are exact in any order and on any number of tasks.  The scatter matrix
they give is a matrix of integers; its characteristic polynomial is computed
modulo many primes (one Hessenberg reduction each) and put together by the
Chinese remainder theorem.  All its roots are real, so sign changes after a
shift count them exactly, which isolates every root; inverse iteration in long
integers then finds the null space that belongs to it.

Only the scatter matrix and what derives from it passes through the driver: its
size depends on the length of a vector, not on their number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Steps of the grid per unit; an entry c becomes floor(64 * c).
GRID = 64
COMPONENTS = 32

# Fractional bits of roots (of the matrix's trace) and of null vectors.
ROOT_BITS = 128
VECTOR_BITS = 192
# Roots nearer than this part of the trace count as one root of higher multiplicity.
EQUAL_BITS = 96

_LIMB = 60
_CELLS = pa.schema([("size", pa.int32()), ("cell", pa.int64()), ("high", pa.decimal128(38)),
                    ("low", pa.decimal128(38))])
WHITENED = ("id bigint, component int, n bigint, deviation bigint, whitened double, "
            "explained double, identity_error double")


# ---------------------------------------------------------------- exact sums

def grid_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid vectors of a batch, one pair per vector length.

    Null and empty vectors, and vectors with a null or non-finite entry or one
    that no 64-bit integer holds, are left out.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
        grid = np.floor(np.asarray(entries).reshape(-1, size) * GRID)
        fits = (np.abs(grid) < 2.0 ** 62).all(axis=1)  # false for NaN and infinity too
        if fits.any():
            yield rows[fits], grid[fits].astype(np.int64)


def exact_products(vectors: np.ndarray) -> np.ndarray:
    """``vectors.T @ vectors`` as Python integers, without rounding."""
    largest = int(np.abs(vectors).max(initial=1))
    rows = 2 ** 53 // max(largest, 1) ** 2
    if rows < 16:  # too large for doubles
        wide = vectors.astype(object)
        return wide.T @ wide
    total = np.zeros((vectors.shape[1],) * 2, object)
    for start in range(0, len(vectors), rows):
        part = vectors[start:start + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of one task; a leading 1 in each vector adds the sums and the count."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, vectors in grid_vectors(batch.column(0)):
            size = vectors.shape[1]
            led = np.column_stack([np.ones(len(vectors), np.int64), vectors])
            sums[size] = sums.get(size, 0) + exact_products(led)
    for size, total in sums.items():
        cells = total[np.triu_indices(size + 1)]
        yield pa.RecordBatch.from_pydict(
            {"size": [size] * len(cells), "cell": range(len(cells)),
             "high": [int(value) >> _LIMB for value in cells],
             "low": [int(value) & (1 << _LIMB) - 1 for value in cells]}, schema=_CELLS)


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Count ``n``, sums ``S`` and the matrix ``n * sum(x x') - S S'`` of grid vectors.

    Of vectors of different lengths only those of the most frequent length count
    (of the longest, if several are).  ``n`` is 0 if there are none.
    """
    cells = (vectors.mapInArrow(_sum_products, "size int, cell bigint, high decimal(38,0), "
                                "low decimal(38,0)")
             .groupBy("size", "cell").agg(F.sum("high").alias("high"), F.sum("low").alias("low")))
    heads = cells.where("cell = 0").orderBy(F.desc("low"), F.desc("size")).limit(1).collect()
    if not heads:
        return 0, [], np.zeros((0, 0), object)
    size = heads[0]["size"]
    total = np.zeros((size + 1,) * 2, object)
    places = np.transpose(np.triu_indices(size + 1))
    for row in cells.where(F.col("size") == size).toLocalIterator():
        i, j = places[row["cell"]]
        total[i, j] = total[j, i] = (int(row["high"]) << _LIMB) + int(row["low"])
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, [int(s) for s in sums], n * total[1:, 1:] - np.outer(sums, sums)


# ---------------------------------------------------------------- characteristic polynomial

def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, by a sieve of the numbers under it."""
    width = max(1000, 40 * count)
    small = np.ones(math.isqrt(limit) + 1, bool)
    small[:2] = False
    for p in range(2, math.isqrt(len(small)) + 1):
        small[p * p::p] = False
    start = limit - width
    prime = np.ones(width, bool)
    for p in np.flatnonzero(small).tolist():
        prime[-start % p::p] = False
    found = (start + np.flatnonzero(prime))[::-1]
    return found[:count].tolist() if len(found) >= count else primes_below(start, count - len(
        found)) + found.tolist()


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x I - matrix)`` modulo a prime below 2**31, constant term first."""
    a, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):  # similar matrix with zeros below the first subdiagonal
        filled = np.flatnonzero(a[k + 1:, k])
        if not len(filled):
            continue
        swap = [k + 1, k + 1 + filled[0]]
        a[swap] = a[swap[::-1]]
        a[:, swap] = a[:, swap[::-1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1] % p) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    weights = np.empty(0, np.int64)  # products of subdiagonal entries up to the last column
    for k in range(size):
        if k:
            weights = np.append(weights, 1) * a[k, k - 1] % p
        mixed = (weights * a[:k, k] % p)[:, None] * leading[:k] % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - a[k, k] * leading[k] % p - mixed.sum(axis=0)) % p
    return leading[size]


def _spread(spark: SparkSession, tasks: list[int], work: Callable[[int], object]) -> dict:
    """``work`` of every number, computed by Spark tasks; results travel as text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"task": frame["task"],
                                "result": [repr(work(int(task))) for task in frame["task"]]})

    parts = min(len(tasks), spark.sparkContext.defaultParallelism)
    numbers = spark.createDataFrame([(task,) for task in tasks], "task bigint")
    rows = numbers.repartition(parts).mapInPandas(run, "task bigint, result string").collect()
    return {row["task"]: row["result"] for row in rows}


def _integers(text: str) -> list[int]:
    return [int(number) for number in text.strip("[]").split(",")]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x I - matrix)``, constant term first.

    ``matrix`` has integer entries and no negative eigenvalue, so no coefficient
    exceeds ``(1 + trace / size) ** size``.
    """
    size = len(matrix)
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size
    primes = primes_below(2 ** 31, bound.bit_length() // 30 + 1)
    found = _spread(spark, primes, lambda p: polynomial_modulo(matrix, p).tolist())
    modulus = math.prod(primes)
    total = [0] * (size + 1)
    for p in primes:
        others = modulus // p
        unit = others * pow(others, -1, p)
        total = [value + unit * rest for value, rest in zip(total, _integers(found[p]))]
    return [value - modulus if value > modulus // 2 else value
            for value in (value % modulus for value in total)]


# ---------------------------------------------------------------- roots and null spaces

def roots_above(polynomial: list[int], x: int, bits: int = 0) -> int:
    """How many roots exceed ``x / 2**bits``, for a polynomial with real roots only.

    The polynomial is shifted by that number; the sign changes of its
    coefficients then count the positive roots, each as often as it occurs.
    """
    degree = len(polynomial) - 1
    shifted = [value << bits * (degree - i) for i, value in enumerate(polynomial)]
    for done in range(degree):
        for i in range(degree - 1, done - 1, -1):
            shifted[i] += x * shifted[i + 1]
    signs = [value > 0 for value in shifted if value]
    return sum(one != two for one, two in zip(signs, signs[1:]))


def _value_sign(polynomial: list[int], x: int, bits: int) -> int:
    value, scale = 0, 0
    for coefficient in reversed(polynomial):
        value = value * x + (coefficient << scale)
        scale += bits
    return (value > 0) - (value < 0)


def root(polynomial: list[int], number: int, bits: int) -> int:
    """The ``number``-th largest root times ``2**bits``, rounded up.

    No root is negative, and the second coefficient holds their sum.
    """
    # roots_above(low) >= number > roots_above(high)
    low, high = -1, -polynomial[-2]
    above_low, above_high = len(polynomial) - 1, 0
    scale = 0
    while above_low - above_high > 1 and scale < bits or high - low > 1 and scale == 0:
        if high - low <= 1:
            scale, low, high = scale + 1, 2 * low, 2 * high
        middle = (low + high) // 2
        above = roots_above(polynomial, middle, scale)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    # One root is left between the two: a change of sign finds it.
    low, high = low << bits - scale, high << bits - scale
    at_high = _value_sign(polynomial, high, bits)
    while high - low > 1 and at_high:
        middle = (low + high) // 2
        sign = _value_sign(polynomial, middle, bits)
        if sign in (0, at_high):
            high, at_high = middle, sign
        else:
            low = middle
    return high


def null_vectors(matrix: np.ndarray, value: int, bits: int, count: int) -> list[list[float]]:
    """``count`` orthonormal eigenvectors for the eigenvalue ``value / 2**bits``.

    Inverse iteration with numbers of ``VECTOR_BITS`` fractional bits, which leave
    double precision even where neighbouring eigenvalues nearly meet.
    """
    size, one = len(matrix), 1 << VECTOR_BITS
    trace = int(np.trace(matrix))
    a = matrix * one // trace
    a[np.diag_indices(size)] -= (value << VECTOR_BITS) // (trace << bits)
    order = np.arange(size)
    for k in range(size):  # a holds both factors of the elimination
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1:, k] = a[k + 1:, k] * one // a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:]) // one

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for k in range(size):
            x[k + 1:] -= a[k + 1:, k] * x[k] // one
        for k in reversed(range(size)):
            x[k] = x[k] * one // a[k, k]
            x[:k] -= a[:k, k] * x[k] // one
        return x

    found: list[np.ndarray] = []
    for number in range(count):
        x = np.array([one // (1 + (i + number) % size) for i in range(size)], object)
        for _ in range(3):
            x = solve(x)
            for _ in range(2):
                x = x * one // math.isqrt(int((x * x).sum()) or 1)
                for other in found:
                    x = x - other * (int((x * other).sum()) // one) // one
        x = x * one // math.isqrt(int((x * x).sum()) or 1)
        found.append(x if max(x, key=abs) > 0 else -x)
    return [[float(entry / one) for entry in x] for x in found]


def components(spark: SparkSession, matrix: np.ndarray,
               count: int) -> tuple[list[float], np.ndarray]:
    """The largest eigenvalues of an integer scatter matrix and their unit vectors.

    Eigenvalues come in falling order, as parts of the trace; vectors are the
    columns of the result.  Eigenvalues of 0 have no component.
    """
    trace = int(np.trace(matrix)) if len(matrix) else 0
    if not trace:
        return [], np.zeros((len(matrix), 0))
    polynomial = characteristic_polynomial(spark, matrix)
    bits = max(1, ROOT_BITS - trace.bit_length())
    positive = next(i for i, value in enumerate(polynomial) if value)
    count = min(count, len(matrix) - positive)
    found = _spread(spark, list(range(1, count + 1)), lambda k: root(polynomial, k, bits))
    roots = [int(found[k]) for k in range(1, count + 1)]
    near = (trace << bits) >> EQUAL_BITS
    first = [0] * count  # number of the first of several equal roots
    for k in range(1, count):
        first[k] = first[k - 1] if roots[k - 1] - roots[k] <= near else k
    times = Counter(first)
    spaces = _spread(spark, list(times),
                     lambda k: null_vectors(matrix, roots[k], bits, times[k]))
    vectors = [np.array([float(entry) for entry in spaces[k].strip("[]").replace("[", "").replace(
        "]", "").split(",")]).reshape(times[k], -1) for k in times]
    return [value / (trace << bits) for value in roots], np.vstack(vectors).T


# ---------------------------------------------------------------- whitening

def _exact_squares(centred: np.ndarray) -> list[int | None]:
    """Sum of squares of every row; null if no 64-bit integer holds it."""
    if int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 2 ** 63:
        sums = (centred.astype(object) ** 2).sum(axis=1)
        return [int(value) if value < 2 ** 63 else None for value in sums]
    return (centred.astype(np.int64) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           count: int = COMPONENTS) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``.

    One row per vector and principal component, of which there are up to
    ``count``, numbered from 1 by falling variance.  All ``n`` usable vectors
    take part in the fit.  ``deviation`` is the sum of ``(n * x - S) ** 2`` over
    the grid entries ``x`` of the vector with their sums ``S`` (null beyond 64
    bits), ``whitened`` the centred vector along the component in standard
    deviations, ``explained`` the component's share of all variance.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity, which follows from the exact scatter
    matrix and the components as applied.

    Vectors that are null, empty, of an unusual length, or that hold a null or
    non-finite entry are left out.  Repeated rows count and return each time.
    Directions without variance have no component: equal vectors give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(vector_column).alias("vector"),
                             F.col(id_column).cast("bigint").alias("id"))
    n, sums, matrix = scatter(vectors.select("vector"))
    explained, directions = components(spark, matrix, count)
    if not explained:
        return spark.createDataFrame([], WHITENED)
    size, trace = len(matrix), int(np.trace(matrix))
    # Variance is the matrix over n squared; the square root is taken part by part.
    scale = np.sqrt(explained) * (math.sqrt(trace) / n)
    project = directions / scale
    covariance = (matrix / n ** 2).astype(float)
    error = float(np.abs(project.T @ covariance @ project - np.eye(len(scale))).max())
    small = n * max(2 ** 20, *map(abs, sums)) < 2 ** 62

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grid in grid_vectors(batch.column(0)):
                if grid.shape[1] != size:
                    continue
                exact = small and int(np.abs(grid).max(initial=0)) < 2 ** 20
                centred = (grid if exact else grid.astype(object)) * n - np.array(
                    sums, np.int64 if exact else object)
                white = (centred / n).astype(float) @ project
                many = len(scale)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).take(pa.array(np.repeat(rows, many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * many, n)),
                    pa.array(_exact_squares(centred), pa.int64()).take(
                        pa.array(np.repeat(np.arange(len(rows)), many))),
                    pa.array(white.ravel()), pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(rows) * many, error))],
                    [field.split()[0] for field in WHITENED.split(", ")])

    return vectors.mapInArrow(apply, WHITENED)
