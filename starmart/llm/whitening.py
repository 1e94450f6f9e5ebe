"""Whitening of embeddings with components from an exact characteristic polynomial.

Vectors are first turned into whole numbers, so their scatter matrix is exact. Its characteristic polynomial
is computed modulo many primes, each by Hessenberg reduction in a task of its own, and put together by Chinese
remaindering: exact again. All roots of such a polynomial are real, so the sign changes of its coefficients,
shifted by some number, tell how many roots exceed that number. Bisection with that count isolates the largest
roots, repeated ones included, and inverse iteration at those roots gives the components.

Rounding enters only at the end, so nearly equal variances and long tables cost no digits. What reaches the
driver depends on the length of the vectors, never on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import lru_cache
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import settled

LIMB = 40  # bits of a large sum that travel in one row
ROOT_BITS = 64  # relative precision of roots


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down, as longs; null if one is null or not finite."""
    usable = ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(usable, F.transform(vector, lambda v: F.floor(scale * v.cast("double"))))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def product_sums(fit: DataFrame, size: int) -> np.ndarray:
    """Exact sums of products of all pairs of components, each vector ``x`` preceded by a one.

    So the first row holds the number of vectors and the sums of their components.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.insert(_matrix(batch["x"], size), 0, 1, axis=1)
            small = len(x) * float(np.abs(x.astype(float)).max(initial=0)) ** 2 < 2**53  # so doubles are exact
            total += (x.T.astype(float) @ x).astype(np.int64) if small else x.T.astype(object) @ x.astype(object)
        rows = []
        for i, j in zip(*np.triu_indices(size + 1)):
            value, limb = int(total[i, j]), 0
            while value:
                last = -1 < value >> LIMB < 1 or value >> LIMB == -1
                rows.append((int(i), int(j), limb, value if last else value & (1 << LIMB) - 1))
                value, limb = 0 if last else value >> LIMB, limb + 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4, ["i", "j", "limb", "value"])

    sums = np.zeros((size + 1, size + 1), object)
    for i, j, limb, value in (fit.select("x").mapInArrow(partial, "i long, j long, limb long, value long")
                              .groupBy("i", "j", "limb").agg(F.sum("value")).collect()):
        sums[i, j] += value << LIMB * limb
    return np.triu(sums) + np.triu(sums, 1).T


def primes_below(top: int, product: int) -> list[int]:
    """The largest primes below ``top`` whose product exceeds ``product``."""
    small = np.arange(2, int(top**0.5) + 1)
    small = small[[bool((s % small[small <= s**0.5] != 0).all()) for s in small]]
    found, done = [], 1
    while done <= product:
        top -= 1
        if (top % small != 0).all():
            found.append(top)
            done *= top
    return found


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo a prime below 2**31."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, n - 1):  # similar matrices with zeros below the first subdiagonal
        rows = np.flatnonzero(h[k:, k - 1])
        if len(rows) == 0:
            continue
        swap = k + rows[0]
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # polynomials of the leading submatrices
    leading[0, 0] = 1
    chain = np.ones(n, np.int64)  # products of the subdiagonal up to the current column
    for k in range(n):
        if k:
            chain[:k] = chain[:k] * h[k, k - 1] % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - ((chain[:k + 1] * h[:k + 1, k] % p)[:, None] * leading[:k + 1] % p).sum(0)) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix of whole numbers without negative eigenvalues."""
    n, trace = len(matrix), int(np.trace(matrix))
    # Coefficients are largest when all eigenvalues are equal.
    most = max(comb(n, k) * (trace // n + 1) ** k for k in range(n + 1))
    primes = primes_below(1 << 31, 2 * most)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([characteristic_modulo(matrix, p).tolist()])], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    spread = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    found = spread.mapInArrow(reduce, "p long, c array<long>").collect()
    modulus = prod(primes)
    lifts = [(modulus // r.p) * pow(modulus // r.p, -1, r.p) for r in found]
    values = [sum(lift * r.c[k] for lift, r in zip(lifts, found)) % modulus for k in range(n + 1)]
    return [v - modulus if 2 * v > modulus else v for v in values]


def _changes(coefficients: list[int]) -> int:
    signs = [c > 0 for c in coefficients if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int, int]]:
    """``(low, high, scale)`` of the largest roots: each lies above low and not above high, over 2**scale.

    The polynomial has only real roots, none of them negative. Equal roots have equal intervals; for the root
    zero both ends are 0.
    """
    n = len(polynomial) - 1

    @lru_cache(None)
    def above(at: int, scale: int) -> int:
        shifted = [c << scale * (n - k) for k, c in enumerate(polynomial)]
        for low in range(n):
            for k in range(n - 1, low - 1, -1):
                shifted[k] += at * shifted[k + 1]
        return _changes(shifted)

    found = []
    for k in range(1, count + 1):
        low, high, scale = 0, -polynomial[n - 1], 0  # no root exceeds their sum
        if above(0, 0) < k:
            high = 0
        while high and high - low > low >> ROOT_BITS:
            if high - low == 1:
                low, high, scale = 2 * low, 2 * high, scale + 1
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle, scale) >= k else (low, middle)
        found.append((low, high, scale))
    return found


def eigenvector(matrix: np.ndarray, root: Decimal, earlier: list[np.ndarray]) -> np.ndarray:
    """A unit vector that the matrix stretches by ``root``, at right angles to ``earlier`` ones.

    The matrix less the root is nearly singular; solving with it again and again leaves what it nearly
    annuls. Works in the precision of the current decimal context.
    """
    n, decimal = len(matrix), np.frompyfunc(Decimal, 1, 1)
    a = decimal(matrix)
    a[np.diag_indices(n)] -= root
    smallest = Decimal(10) ** -60
    order = []
    for k in range(n):
        pivot = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
        order.append(pivot)
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or smallest
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])

    def unit(v: np.ndarray) -> np.ndarray:
        for other in earlier * 2:
            v = v - other * (v @ other)
        v = v / (v @ v).sqrt()
        return v * (1 if v[int(np.argmax(np.abs(v)))] > 0 else -1)

    v = unit(decimal(np.random.default_rng(n + len(earlier)).integers(1, 1000, n).astype(object)))
    for _ in range(200):
        w = v.copy()
        for k in range(n):
            w[[k, order[k]]] = w[[order[k], k]]
            w[k + 1:] -= a[k + 1:, k] * w[k]
        for k in reversed(range(n)):
            w[k] = (w[k] - (a[k, k + 1:] @ w[k + 1:] if k < n - 1 else 0)) / a[k, k]
        w = unit(w)
        done, v = max(abs(w - v)) < Decimal(10) ** -25, w
        if done:
            break
    return v


@dataclass(frozen=True)
class Whitening:
    """Components fitted to ``n`` vectors with the given ``sums``; ``variance`` is in units of the scaled vectors.

    ``roots`` are the variances times the square of ``n``; ``total`` is the sum of all variances.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    roots: np.ndarray
    total: float

    @property
    def variance(self) -> np.ndarray:
        return self.roots / float(self.n) ** 2

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Whitened vectors, one per row; NaN for components without variance."""
        away = x.astype(object) * self.n - self.sums if self._wide(x) else x * self.n - self.sums.astype(np.int64)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.roots > 0, away.astype(float) @ self.components.T / np.sqrt(self.roots), np.nan)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of squares of ``n`` times a vector less ``sums``; None beyond 63 bits."""
        if self._wide(x):
            exact = ((x.astype(object) * self.n - self.sums) ** 2).sum(1)
            return [v if v < 1 << 63 else None for v in exact.tolist()]
        return ((x * self.n - self.sums.astype(np.int64)) ** 2).sum(1).tolist()

    def _wide(self, x: np.ndarray) -> bool:
        reach = self.n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, self.sums.tolist()))
        return reach**2 * x.shape[1] >= 1 << 63


def fit(vectors: DataFrame, size: int, count: int) -> Whitening | None:
    """Components with the largest variances over ``vectors``, whose column ``x`` holds ``size`` longs; None without rows."""
    sums = product_sums(vectors, size) if size else np.zeros((1, 1), object)
    n = int(sums[0, 0])
    if n == 0:
        return None
    scatter = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    intervals = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), min(count, size))
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = 80 + len(str(np.trace(scatter)))
        roots = [Decimal(low + high) / (2 << scale) for low, high, scale in intervals]
        for root in roots:
            found.append(eigenvector(scatter, root, found))
    return Whitening(n, sums[0, 1:], np.array(found, float), np.array(roots, float), int(np.trace(scatter)) / n**2)


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened ``components``: ``vec_id``, ``component`` from 1, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.

    Components are turned into ``floor(scale * x)``. The fit covers each distinct vector once, ``n`` in all.
    ``deviation`` is the exact sum of squares of ``n`` times the vector less the sums of all (null beyond a long);
    ``explained`` is the component's share of the variance; ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity. Rows whose vector is null or has null or non-finite components are
    left out; shorter vectors count as ending in zeros. A component without variance has null in ``whitened``.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("x")).where("x is not null")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), size - F.size("x"))))
    distinct = settled(rows.select("x").distinct())
    model = fit(distinct, size, count)
    if model is None:
        return rows.limit(0).selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0d whitened", "0d explained", "0d identity_error")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size)
            scores = pa.array(model.scores(x).ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(model.roots)), scores)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "x"), pa.array(model.deviations(x), pa.int64()), lists],
                                             [*(c for c in batch.schema.names if c != "x"), "deviation", "whitened"])

    used = [k for k, root in enumerate(model.roots) if root > 0]
    pairs = [(i, j) for i in used for j in used if i <= j]
    error = None
    if pairs:
        fitted = distinct.mapInArrow(convert, "deviation long, whitened array<double>")
        covariance = fitted.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    shares = F.array(*(F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.variance))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    out = rows.mapInArrow(convert, f"vec_id {id_type}, deviation long, whitened array<double>")
    out = out.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return out.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                      F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
