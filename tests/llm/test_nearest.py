"""Best matches against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import nearest


def direct(rows, k, scale=256):
    good = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            w = [math.floor(scale * x) for x in v]
            good[i] = min(w, good.get(i, w))
    out = []
    for q in good:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(good[q], w)), i) for i, w in good.items() if i != q and len(w) == len(good[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 3, 16, 50])
def test_equals_brute_force(spark, size):
    r = np.random.default_rng(size)
    centres = r.normal(size=(6, size))
    vectors = (centres[r.integers(0, 6, 300)] + 0.2 * r.normal(size=(300, size))).round(2).tolist()
    rows = list(enumerate(vectors)) + [(i, vectors[i]) for i in range(9)] + [(5, vectors[6])]
    rows += [(1000, None), (1005, [None] * size), (1010, [float("nan")] * size), (1015, [float("inf")] * size), (1020, []), (None, vectors[0]),
             (1025, [1.0] * (size + 7)), (1030, [2.0] * (size + 7)), (1035, [1e12] * size)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    got = nearest.best_matches(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == direct(rows, 5)


def test_many_blocks_give_the_same(spark, monkeypatch):
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(1).normal(size=(200, 8)).tolist())]
    monkeypatch.setattr(nearest, "BLOCK", 20)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest.best_matches(table, F.col("vec_id") % 5 == 0).collect())) == direct(rows, 5)
    assert nearest.best_matches(table.limit(0), F.lit(True)).count() == 0


def test_large_products_are_exact():
    r = np.random.default_rng(4)
    x = (2**29 + r.integers(0, 3, size=(60, 5))).astype(float)
    rows = [(i, (v / 256).tolist()) for i, v in enumerate(x)]
    (query, vec, score), = nearest.best_in_block(np.arange(60), x, np.arange(0, 60, 5), x[::5], 5)
    assert [(q, v, s) for q, v, s in zip(query.tolist(), vec.tolist(), score.tolist())] == [(q, v, s) for q, _, v, s in direct(rows, 5)]


def test_finer_levels_meet_only_open_candidates(monkeypatch):
    """Smooth made-up curves of few shapes: the coarse level already rules most of them out."""
    r = np.random.default_rng(3)
    shape = np.repeat(r.normal(size=(40, 4)) * 200, 16, axis=1)
    x = np.floor(shape[np.arange(2000) % 40] + r.normal(size=(2000, 64)))
    widths, statistics = [], nearest._still_open

    def watched(alive, column):
        alive, column = statistics(alive, column)
        widths.append(len(column))
        return alive, column

    monkeypatch.setattr(nearest, "_still_open", watched)
    ids = np.arange(2000)
    (query, vec, score), = nearest.best_in_block(ids, x, ids[:3], x[:3], 5)
    product = x[:3] @ x.T
    product[np.arange(3), np.arange(3)] = -np.inf
    assert sorted(score.tolist()) == sorted(np.sort(product, axis=1)[:, -5:].astype(int).ravel().tolist())
    assert widths == sorted(widths, reverse=True) and widths[-1] < 400


def test_statistics_bound_the_product():
    r = np.random.default_rng(2)
    x, y = r.normal(size=(2, 500, 30))
    for n in nearest.LEVELS:
        bound = (nearest.segment_statistics(x, n) * nearest.segment_statistics(y, n)).sum(1)
        assert (bound >= (x * y).sum(1) - 1e-9).all()
