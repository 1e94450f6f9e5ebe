"""Near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints of 64 bits link when at most four bits differ. Comparing all pairs is out of the question,
so fingerprints meet under shared keys that tolerate errors:

* A fingerprint has three segments of 23, 23 and 18 bits. The binary Golay code has 4,096 codewords of
  23 bits, and every 23-bit word lies within distance three of exactly one. The keys of a segment are the
  indices of all codewords within distance four (one or six); words that differ in at most two bits
  always share one.
* Four errors over three segments leave either one segment without an error and another with at most
  two, or all three with one or two. The first case joins on the clean segment's bits and the other's
  codeword; the second on the codewords of the long segments and a clean third of the short one.

Keys have 30 to 35 bits, so chance meetings stay rare. Every meeting is verified by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.components import connected, local_components
from starmart.llm.packed import pack, unpack
from starmart.llm.storage import settled
from starmart.llm.words import as_bytes, mix

SEED = 42
MAX_DISTANCE = 4
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_KEYS_PER_BUCKET = 1 << 20
_ALL_PAIRS = 48  # key groups up to this size compare all pairs, larger ones search


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Each bit is the majority over the XXH64 hashes of all runs of ``shingle`` lower-cased words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


@lru_cache(1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words, and per remainder the errors of weight up to four, padded."""
    single = [_remainder(1 << bit) for bit in range(23)]
    table = np.zeros(1, np.uint16)
    for value in single:
        table = np.concatenate([table, table ^ np.uint16(value)])
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors.setdefault(int(table[word]), []).append(word)
    padded = np.array([(errors[r] * 6)[:6] for r in range(2048)], np.int64)
    return table, padded, np.array([len(errors[r]) for r in range(2048)])


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within distance four of each 23-bit word: six columns and how many count."""
    table, errors, count = _code()
    remainder = table[words]
    return (words[:, None] ^ errors[remainder]) >> 11, count[remainder]


def meeting_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each fingerprint, and the fingerprint's index for each key."""
    value = prints.astype(np.uint64)
    segments = [(value >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in ((0, 23), (23, 23), (46, 18))]
    codes = [near_codewords(s) for s in segments]
    rows = np.arange(len(value))[:, None]
    keys, owner = [], []

    def add(kind: int, made: np.ndarray, valid: np.ndarray) -> None:
        keys.append((made | kind << 40)[valid])
        owner.append(np.broadcast_to(rows, made.shape)[valid])

    for clean in range(3):
        for other in range(3):
            if clean != other:
                code, count = codes[other]
                add(3 * clean + other, segments[clean][:, None] << 12 | code, np.arange(6) < count[:, None])
    (a, n_a), (b, n_b), _ = *codes[:2], None
    pairs = (a[:, :, None] << 18 | b[:, None, :] << 6).reshape(len(a), -1)
    valid = ((np.arange(6) < n_a[:, None])[:, :, None] & (np.arange(6) < n_b[:, None])[:, None, :]).reshape(len(a), -1)
    for part in range(3):
        add(9 + part, pairs | (segments[2] >> 6 * part & 63)[:, None], valid)
    return np.concatenate(keys), np.concatenate(owner)


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MAX_DISTANCE


def _search(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all close fingerprints of a large group: what is reached leaves the search."""
    left = group
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = _close(left, at)
            if close.any():
                found = left[close]
                yield np.full(len(found), at), found
                reached.extend(found)
                left = left[~close]


def _links(rows: pa.Table) -> pa.Table:
    """Close fingerprints that share a key in this bucket, each linked to the smallest it reaches."""
    key, value = unpack(rows["key"].to_pylist(), "<i8"), unpack(rows["print"].to_pylist(), "<u8")
    order = np.lexsort((value, key))
    key, value = key[order], value[order]
    edges = np.flatnonzero(np.diff(key, prepend=-1))
    size = np.diff(np.append(edges, len(key)))
    a, b = [], []
    for at, n in zip(edges[size > _ALL_PAIRS].tolist(), size[size > _ALL_PAIRS].tolist()):
        for x, y in _search(value[at:at + n]):
            a.append(x)
            b.append(y)
    few = np.repeat((size > 1) & (size <= _ALL_PAIRS), size)
    key, value = key[few], value[few]
    for gap in range(1, _ALL_PAIRS):
        both = np.flatnonzero(key[gap:] == key[:-gap]) if len(key) > gap else np.empty(0, np.int64)
        if not len(both):
            break
        both = both[_close(value[both], value[both + gap])]
        a.append(value[both])
        b.append(value[both + gap])
    if not a:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    node, root = local_components(np.concatenate(a), np.concatenate(b))
    return pa.table({"a": node[node != root].view(np.int64), "b": root[node != root].view(np.int64)})


def near_duplicates(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    The fingerprint covers all runs of ``shingle`` words of the whole text, A-Z lower-cased; a shorter
    text is one run, and a text without words (or null) has fingerprint zero. Documents link when at most
    four bits differ; ``component_id`` is the smallest id that a document reaches over such links, its own
    included. Rows without an id take part, and have a null ``component_id`` if no row of their component
    has an id. Repeated rows stay. Other columns are not read.
    """
    return _grouped(docs, shingle, id_col, text_col).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash`` and ``fingerprint``, and both of the first row of its component that has an id."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t, shingle) for t in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(made, pa.int64())],
                                             ["doc_id", "text_hash", "fingerprint"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    docs = settled(docs.mapInArrow(prints, "doc_id long, text_hash long, fingerprint long"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    distinct = settled(docs.groupBy("fingerprint").agg(F.min(named).alias("first")))
    n_buckets = distinct.count() * 120 // _KEYS_PER_BUCKET + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.asarray(batch["fingerprint"])
            key, owner = meeting_keys(value)
            bucket = (mix(key.astype(np.uint64)) >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            yield pack(bucket.astype(np.int64), key=key, print=value[owner])

    links = (distinct.select("fingerprint").mapInArrow(keyed, "bucket int, key binary, print binary")
             .groupBy("bucket").applyInArrow(_links, "a long, b long"))
    groups = connected(links).withColumnRenamed("node", "fingerprint")
    distinct = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = distinct.groupBy("component").agg(F.min("first").alias("first"))
    firsts = distinct.drop("first").join(smallest, "component").select("fingerprint", "first")
    return docs.join(firsts, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def one_of_each_group(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of each group stays, once.

    Rows are told apart by id and text, so different texts under one id are judged separately. Rows without
    an id stay: they can't be told from others that have none.
    """
    groups = _grouped(docs, shingle, id_col, text_col)
    copies = groups.where("doc_id is not null and struct(doc_id, text_hash) <> struct(first.doc_id, first.text_hash)")
    copies = copies.select(F.col("doc_id").alias(id_col), F.col("text_hash").alias("__text")).distinct()
    kept = docs.withColumn("__text", F.xxhash64(text_col)).join(copies, [id_col, "__text"], "left_anti")
    once = kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, "__text"])
    return once.union(kept.where(F.col(id_col).isNull())).select(*docs.columns)
