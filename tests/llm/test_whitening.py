"""Whitening against numpy, and its exact parts against direct computation."""

import math
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from starmart.llm import whitening


def whole(v):
    return tuple(math.floor(256 * float(x)) for x in v)


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, component int")


@pytest.mark.parametrize("size", [1, 2, 5, 24])
def test_equals_numpy(spark, size):
    r = np.random.default_rng(size)
    data = (r.normal(size=(300, size)) * np.linspace(1, 2, size)).astype(np.float32)
    rows = list(enumerate(data.tolist())) + [(i, data[i].tolist()) for i in range(40)] + [(900, data[3].tolist())]
    rows += [(1000, None), (1001, [None] * size), (1002, [float("nan")] * size), (1003, [float("inf")] * size)]
    got = whitening.whiten(table(spark, rows)).collect()

    kept = [(i, whole(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array(sorted({v for _, v in kept}))
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(size, size))
    count = min(4, size)
    assert len(got) == count * len(kept)
    expected = {i: v for i, v in kept}
    for row in got:
        v, k = np.array(expected[row.vec_id]), size - row.component
        assert row.n == n and row.deviation == int(((n * v - sums) ** 2).sum())
        assert abs(abs(row.whitened) - abs((v - sums / n) @ vectors[:, k]) / math.sqrt(values[k])) < 1e-7
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_odd_tables(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, []), (2, None)])).count() == 0
    alone = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (None, [1.0, 2.0])])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 1, 0, None, None), (2, 1, 0, None, None)] * 2
    lengths = [(1, [1.0]), (2, [1.0, 0.0]), (3, [2.0, 5.0]), (4, [7.0])]
    mixed = whitening.whiten(table(spark, lengths)).collect()
    assert len(mixed) == 8 and {r.n for r in mixed} == {3} and {r.identity_error < 1e-9 for r in mixed} == {True}
    huge = whitening.whiten(table(spark, [*lengths, (5, [3e38, -3e38])])).collect()
    assert len(huge) == 10 and {r.deviation for r in huge} == {None}


def test_equal_variances_give_orthogonal_components(spark):
    corners = [(i, [float(i == k) - float(i == k + 5) for k in range(5)]) for i in range(10)]
    got = whitening.whiten(table(spark, corners))
    assert got.agg({"identity_error": "max"}).first()[0] < 1e-12
    assert all(r.explained == pytest.approx(0.2) for r in got.collect())


def test_polynomial_and_roots_are_exact(spark):
    r = np.random.default_rng(4)
    x = r.integers(-9, 10, (6, 6)).astype(object) * 10**12
    matrix = x @ x.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for at in range(7):  # as many points as the polynomial has coefficients
        rows = [[Fraction(int((i == j) * at - matrix[i, j])) for j in range(6)] for i in range(6)]
        value = Fraction(1)
        for k in range(6):
            value *= rows[k][k]
            rows = [row if i <= k else [a - row[k] / rows[k][k] * b for a, b in zip(row, rows[k])] for i, row in enumerate(rows)]
        assert sum(c * at**k for k, c in enumerate(polynomial)) == value
    roots = [Decimal(a + b) / (2 << s) for a, b, s in whitening.largest_roots(polynomial, 3)]
    assert np.array(roots, float) == pytest.approx(np.linalg.eigvalsh(matrix.astype(float))[::-1][:3])


def test_repeated_and_close_roots():
    # (x - 3)^2 (x - 5) x, then roots that differ in the 16th digit.
    assert [s and (a + b) / (2 << s) for a, b, s in whitening.largest_roots([0, -45, 39, -11, 1], 4)] == pytest.approx([5, 3, 3, 0])
    a, b = 10**15, 10**15 + 1
    first, second = whitening.largest_roots([a * b, -a - b, 1], 2)
    assert first != second and first[0] < b << first[2] <= first[1] and second[0] < a << second[2] <= second[1]
