"""Whitening of embeddings with principal components found exactly.

Entries become integers, so the scatter matrix of all vectors is exact however
Spark splits the sums.  Its characteristic polynomial is computed modulo many
primes, one task per share of the primes, and put together by the Chinese
remainder theorem.  The polynomial of a symmetric matrix has real roots only,
so counting sign changes isolates each eigenvalue without rounding; solving
the nearly singular system at that value yields its direction.

Left out are rows whose vector is null, empty or holds a null, NaN or infinite
entry, and those of another length than most.  Repeated rows each count.
Components without variance are not reported; hence fewer than the wanted
number for few or equal vectors, and no rows for an empty table.

What reaches the driver depends on the length of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Entries are cut to this size after scaling, so that exact sums fit 38 digits.
LARGEST = 1 << 52
#: Bits to which eigenvalues are known, counted from the largest one possible.
ROOT_BITS = 110
#: Decimal digits when solving for directions.
DIGITS = 70


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with integer ``sums`` per dimension; ``scaled`` holds one
    column per component: its unit direction over the square root of its
    eigenvalue of the scatter matrix; ``explained`` are their shares of the variance."""
    scale: int
    count: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: tuple[float, ...]


def fit_whitening(vectors: DataFrame, components: int = 8, scale: int = 1024, vector: str = "embedding") -> Whitening:
    """Find up to ``components`` principal components of ``floor(scale * entry)``.
    Adding a constant to these integers would change none of the results."""
    column = F.col(vector)
    lengths = (vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
               .orderBy(F.desc("count"), F.desc("length")).limit(1).collect())
    size = lengths[0]["length"] if lengths else 0
    count, sums, products = _sums(vectors.select(column.cast("array<double>").alias("vector")), size, scale)
    if not count:
        return Whitening(scale, 0, np.zeros(size, dtype=object), np.zeros((size, 0)), ())
    scatter = count * products - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    bits = max(0, ROOT_BITS - trace.bit_length())
    roots = largest_roots(polynomial, components, trace, bits)
    directions = null_directions(scatter, [Decimal(r) / (1 << bits) for r in roots])
    values = [r / (1 << bits) for r in roots]
    scaled = np.array([d / np.sqrt(v) for d, v in zip(directions, values)]).reshape(-1, size).T
    return Whitening(scale, count, sums, scaled, tuple(v / trace for v in values))


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: the number of vectors, the sum over
    dimensions of ``(count * entry - sum) ** 2`` (null beyond 64 bits), the
    whitened value and the component's share of the variance."""
    parts = len(fitted.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, entries in _integers(batches, len(fitted.sums), fitted.scale):
            centred = _centred(entries, fitted)
            distances = _squares(centred)
            values = centred.astype(float) @ fitted.scaled
            yield pa.RecordBatch.from_arrays([
                kept["key"].take(pa.array(np.repeat(np.arange(len(entries)), parts))),
                pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(entries))),
                pa.array(np.full(values.size, fitted.count)),
                pa.array([d for d in distances for _ in range(parts)], pa.int64()),
                pa.array(values.ravel()),
                pa.array(np.tile(np.array(fitted.explained, dtype=float), len(entries)))],
                names=["key", "component", "n", "deviation", "whitened", "explained"])

    return (vectors.select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
            .mapInArrow(project, "key bigint, component int, n bigint, deviation bigint, whitened double, "
                                 "explained double")
            .withColumnRenamed("key", key))


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened values is from the identity: the
    largest absolute difference of an entry, measured over all vectors."""
    parts = len(fitted.explained)
    if not parts:
        return 0.0

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, parts))
        for _, entries in _integers(batches, len(fitted.sums), fitted.scale):
            values = _centred(entries, fitted).astype(float) @ fitted.scaled
            total += values.T @ values
        yield _cells(total, pa.float64())

    cells = (vectors.select(F.col(vector).cast("array<double>").alias("vector"))
             .mapInArrow(multiply, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
             .collect())
    covariance = np.zeros(parts * parts)
    for place, value in cells:
        covariance[place] = value / fitted.count
    return float(np.abs(covariance.reshape(parts, parts) - np.eye(parts)).max())


def _integers(batches: Iterator[pa.RecordBatch], size: int,
              scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each batch and their entries as integers."""
    for batch in batches:
        kept = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), size), False))
        entries = kept["vector"].flatten().to_numpy(zero_copy_only=False).reshape(kept.num_rows, size)
        finite = np.isfinite(entries).all(axis=1)
        entries = np.floor(np.clip(entries[finite] * scale, -LARGEST, LARGEST)).astype(np.int64)
        yield kept.filter(pa.array(finite)), entries


def _product(entries: np.ndarray) -> np.ndarray:
    """``entries.T @ entries`` without rounding: in doubles or 64-bit integers as
    long as every partial sum fits them, else in Python integers."""
    top = int(np.abs(entries).max(initial=0)) ** 2 * len(entries)
    if top < 1 << 53:
        exact = entries.astype(float)
        return (exact.T @ exact).astype(np.int64).astype(object)
    exact = entries if top < 1 << 63 else entries.astype(object)
    return (exact.T @ exact).astype(object)


def _sums(vectors: DataFrame, size: int, scale: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of usable vectors, sum per dimension and sum of products per pair."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for _, entries in _integers(batches, size, scale):
            total += _product(np.hstack([np.ones((len(entries), 1), dtype=np.int64), entries]))
        yield _cells(total, pa.decimal128(38, 0))

    table = np.zeros((size + 1) ** 2, dtype=object)
    if size:
        cells = (vectors.mapInArrow(add, "place int, value decimal(38,0)").groupBy("place")
                 .agg(F.sum("value").alias("value")))
        for place, value in cells.collect():
            table[place] = int(value)
    table = table.reshape(size + 1, size + 1)
    return int(table[0, 0]), table[0, 1:], table[1:, 1:]


def _cells(table: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    values = table.ravel().tolist()
    if pa.types.is_decimal(kind):
        values = [Decimal(v) for v in values]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(table.size, dtype=np.int32)), pa.array(values, kind)],
                                      names=["place", "value"])


def _centred(entries: np.ndarray, fitted: Whitening) -> np.ndarray:
    """``count * entry - sum``, exact."""
    top = max(int(np.abs(entries).max(initial=0)) * fitted.count, *(abs(int(s)) for s in fitted.sums), 0)
    if top < 1 << 62:
        return fitted.count * entries - fitted.sums.astype(np.int64)
    return fitted.count * entries.astype(object) - fitted.sums


def _squares(centred: np.ndarray) -> list[int | None]:
    """Sum of squares of each row; none where it exceeds 64 bits."""
    top = int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1]
    if top < 1 << 63:
        return np.square(centred).sum(axis=1).tolist()
    sums = np.square(centred.astype(object)).sum(axis=1).tolist()
    return [s if s < 1 << 63 else None for s in sums]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(t - matrix)``, lowest power first, for a symmetric
    integer matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The elementary symmetric functions of the eigenvalues are largest where these are equal.
    bound = max(comb(size, k) * trace ** k // size ** k for k in range(size + 1)) + 1
    moduli, product = [], 1
    for prime in _primes():
        if product > 2 * bound:
            break
        moduli.append(prime)
        product *= prime

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["id"].to_pylist()
            found = [polynomial_modulo((matrix % moduli[i]).astype(np.int64), moduli[i]).tolist() for i in numbers]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))],
                                             names=["id", "coefficients"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    rests = dict(spark.range(0, len(moduli), 1, tasks).mapInArrow(reduce, "id bigint, coefficients array<bigint>")
                 .collect())
    values, product = [0] * (size + 1), 1
    for number, prime in enumerate(moduli):
        inverse = pow(product, -1, prime)
        values = [v + product * ((r - v) * inverse % prime) for v, r in zip(values, rests[number])]
        product *= prime
    return [v - product if 2 * v > product else v for v in values]


def _primes() -> Iterator[int]:
    """Primes below 2 ** 31, largest first: products of two residues fit 64 bits."""
    sieve = np.ones(1 << 16, dtype=bool)
    sieve[:2] = False
    for i in range(2, 1 << 8):
        if sieve[i]:
            sieve[i * i::i] = False
    small = np.flatnonzero(sieve)
    return (q for q in range((1 << 31) - 1, 1 << 30, -2) if (q % small).all())


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(t - matrix)`` modulo ``prime``, lowest power first:
    similar row and column steps leave one diagonal below the main one, from
    which the polynomial follows by recurrence over the leading blocks."""
    h, size = matrix % prime, len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    blocks = np.zeros((size + 1, size + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for m in range(size):
        weights, chain = np.zeros(m + 1, dtype=np.int64), 1
        weights[m] = h[m, m]
        for i in range(m - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % prime
            weights[i] = chain * int(h[i, m]) % prime
        blocks[m + 1] = (np.roll(blocks[m], 1) - (weights[:, None] * blocks[:m + 1] % prime).sum(axis=0)) % prime
    return blocks[size]


def roots_above(polynomial: list[int], start: int) -> int:
    """How many roots exceed ``start``, repeated ones counted each, if all are
    real: the sign changes among the coefficients around ``start``."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, first - 1, -1):
            shifted[i] += start * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int, limit: int, bits: int) -> list[int]:
    """The largest positive roots, in steps of ``2 ** -bits`` and rounded up; all
    roots are real and at most ``limit``."""
    size = len(polynomial) - 1
    fine = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    roots: list[int] = []
    for rank in range(1, min(wanted, roots_above(fine, 0)) + 1):
        low, high, above_low, above_high = 0, limit << bits, size, 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(fine, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        # One root is left above low, at most high: now the sign alone tells the side.
        right = _value(fine, high)
        while high - low > 1:
            middle = (low + high) // 2
            value = _value(fine, middle)
            if value == 0 or value * right > 0:
                high, right = middle, value
            else:
                low = middle
        roots.append(high)
    return roots


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for coefficient in reversed(polynomial):
        total = total * at + coefficient
    return total


def null_directions(matrix: np.ndarray, values: list[Decimal]) -> list[np.ndarray]:
    """A unit vector for each eigenvalue, orthogonal to those before it: solving
    ``(matrix - value) x = b`` repeatedly leaves the part of ``b`` that the
    matrix less the value all but cancels."""
    size = len(matrix)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
        for number, value in enumerate(values):
            solve = _solver(exact - np.diag([value] * size))
            # Any start will do that is not orthogonal to the direction.
            guess = np.array([Decimal(1) + Decimal((i * 7919 + number * 104729) % 1009) / 1009 for i in range(size)],
                             dtype=object)
            for _ in range(4):
                guess = solve(guess)
                for _ in range(2):
                    for other in found:
                        guess = guess - other * (other @ guess)
                    guess = guess / (guess @ guess).sqrt()
            found.append(guess)
    return [f.astype(float) for f in found]


def _solver(matrix: np.ndarray):
    """Elimination with row exchanges, kept for several right-hand sides."""
    rows, size = matrix.copy(), len(matrix)
    order = np.arange(size)
    tiny = max(abs(v) for v in rows.ravel()).scaleb(-DIGITS) or Decimal(1)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]], order[[k, pivot]] = rows[[pivot, k]], order[[pivot, k]]
        rows[k, k] = rows[k, k] or tiny
        rows[k + 1:, k] = rows[k + 1:, k] / rows[k, k]
        rows[k + 1:, k + 1:] = rows[k + 1:, k + 1:] - np.outer(rows[k + 1:, k], rows[k, k + 1:])

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for k in range(size):
            x[k + 1:] = x[k + 1:] - rows[k + 1:, k] * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = x[k] / rows[k, k]
            x[:k] = x[:k] - rows[:k, k] * x[k]
        return x

    return solve
