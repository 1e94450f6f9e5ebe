"""Rows of numbers shuffled as packed blocks.

Where tasks exchange hundreds of millions of small numbers, one Spark row per number costs more than
the numbers. Here a task sorts its numbers by bucket and emits one row per bucket that holds them as
little-endian bytes; Spark shuffles the rows by bucket and a task then handles one bucket at a time.
A bucket is a slice of a hash range, so buckets are even and small whatever the data's hot values.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: ``bucket`` and, as binary columns, its part of each of ``columns``."""
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    edges = np.flatnonzero(np.diff(ordered, prepend=-1))
    bounds = [*edges.tolist(), len(ordered)]
    arrays = [pa.array(ordered[edges].astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpack(values: Iterable[bytes], kind: str) -> np.ndarray:
    """The numbers of one packed column, over all rows of a bucket."""
    return np.frombuffer(b"".join(values), np.dtype(kind))


def spark_hash(ids: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64`` of 64-bit numbers, for tasks that must name the bucket Spark puts an id in."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = (p5 + np.uint64(42 + 8)) ^ (turned(ids.astype(np.int64).view(np.uint64) * p2, 31) * p1)
    h = turned(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return (h ^ (h >> np.uint64(32))).view(np.int64)
