"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Texts are laid
end to end in one buffer, so splitting, hashing and counting cost a few passes over the bytes however
many words there are. Word and window hashes have 64 bits and do not depend on the run or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_STRETCH = 1 << 20
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a list of texts (bytes; None has none).

    ``start`` and ``end`` are byte offsets into ``data``; ``text`` is the index of each word's text;
    ``text_start`` has the offset of each text and, last, the length of ``data``.
    """

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.raw = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_start = np.concatenate([[0], np.cumsum(sizes)])
        gap = SEPARATOR[self.data]
        before = np.concatenate([[True], gap[:-1]])
        self.start = np.flatnonzero(before & ~gap)
        self.end = np.flatnonzero(gap & ~before)
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.start, self.text_start)))

    def __len__(self) -> int:
        return len(self.start)

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Words per text or, with ``values`` (one per word), their sum per text."""
        return np.bincount(self.text, values, len(self.text_start) - 1).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self), np.uint64)
        cuts = np.unique(np.searchsorted(self.start, np.arange(0, len(self.data) + _STRETCH, _STRETCH)))
        for a, b in zip(cuts, cuts[1:]):  # a stretch at a time, as each byte takes some dozens meanwhile
            first, size = self.start[a:b] - self.start[a], self.end[a:b] - self.start[a:b]
            data = self.data[self.start[a]:self.end[b - 1]]
            jump = np.zeros(len(data), np.int64)
            jump[first[1:]] = np.diff(first)
            place = np.arange(len(data)) - np.cumsum(jump)
            # Each byte is scrambled together with its place, so that no pattern of bytes cancels out in the sum.
            value = _BYTE_CODES[data] + place.astype(np.uint64) * _BASE
            value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            value ^= value >> np.uint64(32)
            value[SEPARATOR[data]] = 0
            out[a:b] = mix(np.add.reduceat(value, first) + size.astype(np.uint64))
        return out

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` consecutive words of one text."""
        count = len(self) - n + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for k, power in enumerate(_powers(n)):
            total += hashes[k:k + count] * power
        first = np.flatnonzero(self.text[:count] == self.text[n - 1:])
        return first, mix(total[first])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in ascending order."""
    values = np.sort(values, axis=None)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def covered(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``n`` words that starts at one of ``first``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + n, -1)
    return np.cumsum(change[:size]) > 0


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of ``column``; one longer text is a slice by itself."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    part = np.cumsum(size, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
