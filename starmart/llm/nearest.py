"""Exact best matches by inner product, pruned by segment statistics.

The squared distance of two vectors is at least the sum, over segments of their components, of the segment
length times the squared differences of the segments' means and standard deviations. With the vectors'
lengths this bounds their inner product from above. The search starts with few wide segments and goes on
with twice as many. A finer level looks only at candidates that some query of its slice may still need,
as their bound reaches the query's k-th best known score; what survives the finest level is computed
exactly. Nothing is approximate. Vectors whose components vary alike, without a trend over neighbouring
ones, leave most candidates open until the exact products.

Candidates and queries both lie in blocks of bounded size. Every block of candidates meets every block of
queries in one group and reports its own best matches per query; the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192  # candidates, or queries
SLICE = 512  # queries compared at a time
LARGEST = 2**63 - 1  # score
LEVELS = (2, 4, 8, 16)  # segments


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and standard deviations of equal segments, times the root of the segment length.

    The product of two such rows is their vectors' largest possible inner product, given the statistics.
    """
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    root = np.sqrt(np.diff(edges))
    mean = np.add.reduceat(x, edges[:-1], axis=1) / root**2
    square = np.add.reduceat(x * x, edges[:-1], axis=1) / root**2
    return np.hstack([mean * root, np.sqrt(np.maximum(square - mean**2, 0)) * root])


def _still_open(alive: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the candidates that a query may still need."""
    needed = alive.any(0)
    return (alive, column) if needed.all() else (alive[:, needed], column[needed])


def best_in_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> Iterator[tuple]:
    """``query``, ``vec`` and ``score`` arrays of each slice's ``k`` best matches; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    wide = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1] >= 2**53
    exact_x, exact_q = (x.astype(np.int64).astype(object), q.astype(np.int64).astype(object)) if wide else (x, q)
    levels = [(segment_statistics(x, n), n) for n in LEVELS if n == LEVELS[0] or n <= x.shape[1]]
    length = np.sqrt((x * x).sum(1))
    for at in range(0, len(query_ids), SLICE):
        part = slice(at, at + SLICE)
        own = ids[None, :] == query_ids[part, None]
        bound = segment_statistics(q[part], levels[0][1]) @ levels[0][0].T
        bound[own] = -np.inf
        # The exact scores of the most promising candidates say what others must reach.
        first = np.argpartition(-bound, min(4 * k, len(ids)) - 1, axis=1)[:, :4 * k]
        score = np.einsum("ij,ikj->ik", q[part], x[first])
        score[np.take_along_axis(own, first, 1)] = -np.inf
        reach = np.sort(score, axis=1)[:, -k] if score.shape[1] >= k else np.full(len(score), -np.inf)
        slack = 1e-9 * np.sqrt((q[part] ** 2).sum(1))
        need = (reach - slack * length.max(initial=0) - 0.5)[:, None]
        alive, column = (bound >= need) & ~own, np.arange(len(ids))
        for statistics, n in levels[1:]:
            alive, column = _still_open(alive, column)
            alive &= segment_statistics(q[part], n) @ statistics[column].T >= need
        alive, column = _still_open(alive, column)
        product = np.where(alive, q[part] @ x[column].T, -np.inf)
        if len(column) > k:
            best = np.partition(product, len(column) - k, axis=1)[:, len(column) - k]
            need = np.maximum(need, (best - 2 * slack * length.max(initial=0))[:, None])
        row, col = np.nonzero(alive & (product >= need))
        if wide:  # beyond what doubles hold exactly
            score = [min(max(s, -LARGEST), LARGEST) for r in range(len(product))
                     for s in exact_x[column[col[row == r]]] @ exact_q[part][r]]
        else:
            score = product[row, col]
        col, score = column[col], np.array(score, np.int64)
        order = np.lexsort((col, -score, row))
        row, col, score = row[order], col[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        yield query_ids[part][row[rank < k]], ids[col[rank < k]], score[rank < k]


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    usable = ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(usable, F.transform(vector, lambda v: F.floor(scale * v.cast("double")).cast("double")))


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are first turned into whole numbers, ``floor(scale * x)``, and scores are their exact integer
    products. ``is_query`` marks queries; a row is no candidate for its own id. Ties go to smaller ids, and
    queries with fewer than ``k`` candidates return all. Rows without an id, with a null vector, or with
    a null or non-finite component take no part. Vectors meet only those of equal length. Of repeated ids
    one row counts, that with the smallest vector. Scores beyond 64 bits become the largest or smallest such number.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("x"), is_query.alias("asks"))
    rows = rows.where("vec_id is not null and x is not null and size(x) > 0")
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asked")).first()
    n_blocks, n_asked = size["all"] // BLOCK + 1, size["asked"] // BLOCK + 1

    def blocks(of: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return of.select("vec_id", "x", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def unique(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        found: dict[int, np.ndarray] = {}
        vectors = np.split(np.asarray(table["x"].combine_chunks().flatten()), np.cumsum(pc.list_value_length(table["x"]))[:-1])
        for i, v in zip(table["vec_id"].to_pylist(), vectors):
            if i not in found or v.tolist() < found[i].tolist():
                found[i] = v
        return np.fromiter(found, np.int64, len(found)), list(found.values())

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            (ids, x), (query_ids, q) = unique(candidates), unique(queries)
            of_x, of_q = np.array([len(v) for v in x]), np.array([len(v) for v in q])
            for size in np.intersect1d(of_x, of_q):
                same_x, same_q = np.flatnonzero(of_x == size), np.flatnonzero(of_q == size)
                found += best_in_block(ids[same_x], np.stack([x[i] for i in same_x]), query_ids[same_q], np.stack([q[i] for i in same_q]), k)
        columns = [np.concatenate([f[c] for f in found]) if found else np.empty(0, np.int64) for c in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    pair = "block", "asked_block"
    found = (blocks(rows, "block", n_blocks, "asked_block", n_asked).groupBy(*pair)
             .cogroup(blocks(rows.where("asks"), "asked_block", n_asked, "block", n_blocks).groupBy(*pair))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
