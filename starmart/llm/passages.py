"""Removal of passages that an earlier document already has.

A passage is a run of ``size`` consecutive words. Every word of a document that lies in a passage which
also starts in a document with a smaller id is removed; the first document keeps it.

1. *Find candidates.* Tasks hash every passage and exchange 32 bits of the hashes in packed buckets. A
   bucket knows all documents under a name, so it can tell which passages may recur. Different passages
   can share a name, so nothing is removed on its account.
2. *Confirm.* Documents lie in blocks of a few megabytes. Each block receives the names that it holds and
   reports the passages behind them by these names and an independent hash of 64 bits over their words.
   This tells which passages recur and which document was first.
3. *Compile automata.* Each block learns where it holds a passage to remove. It compiles these, a shard of
   bounded size at a time, into Aho-Corasick automata over words: not every passage, as they overlap, but
   phrases of about half the length, laid out so that each passage contains one.
4. *Locate.* All documents of the block stream through its automata, which report every occurrence of a
   phrase. The passages around it are compared word by word.

A passage that half of all documents share is one entry for each block, so no task grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.packed import pack, spark_hash, unpack
from starmart.llm.words import SEPARATOR, Words, as_bytes, covered, distinct, slices

BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
SHARD_PHRASES = 20_000
LETTERS = 64  # per place; a node of an automaton looks through its followers one by one
NO_ID = (1 << 63) - 1


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(n) >> np.uint64(24)).astype(np.int64)


def _names(low: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The low 32 bits of a hash with its bucket above them. Equal passages have equal names, but not only they."""
    return low.astype(np.uint32) | bucket.astype(np.uint64) << np.uint64(32)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows start that differ from the one before in any column."""
    return np.flatnonzero(np.any([np.append(True, c[1:] != c[:-1])[:len(c)] for c in columns], axis=0))


def _recurring(n_blocks: int):
    """A function that finds the names of a bucket that several documents have, for each block with one of these."""

    def find(rows: pa.Table) -> pa.Table:
        value, doc = unpack(rows["hash"].to_pylist(), "<u4"), unpack(rows["doc"].to_pylist(), "<i8")
        order = np.argsort(value)
        value, doc = value[order], doc[order]
        edges = _changes(value)
        first, last = np.minimum.reduceat(doc, edges), np.maximum.reduceat(doc, edges)
        group = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(value))))
        recurs = (first != last)[group]
        group, value, block = group[recurs], value[recurs], spark_hash(doc[recurs]) % n_blocks
        _, one = np.unique(group * n_blocks + block, return_index=True)
        found = pa.Table.from_batches([pack(block[one], hash=value[one])])
        return found.append_column("of", pa.array(np.full(len(found), rows["bucket"][0].as_py(), np.int32)))

    return find


def _removals(n_blocks: int):
    """A function that finds the first document of each passage of a bucket and tells the blocks that have later ones."""

    def find(rows: pa.Table) -> pa.Table:
        kinds = {"hash": "<u4", "check": "<u8", "doc": "<i8", "start": "<i4", "several": "?"}
        value, check, doc, start, several = (unpack(rows[c].to_pylist(), kind) for c, kind in kinds.items())
        order = np.lexsort((check, value))
        value, check, doc, start, several = value[order], check[order], doc[order], start[order], several[order]
        edges = _changes(value, check)
        owner = np.repeat(np.minimum.reduceat(doc, edges), np.diff(np.append(edges, len(doc))))
        later = several | (doc > owner)
        doc, owner, start = doc[later], owner[later], start[later]
        return pa.Table.from_batches([pack(spark_hash(doc) % n_blocks, start=start, home=doc == owner)])

    return find


def _spelled(words: Words, first: np.ndarray, size: int) -> Iterator[bytes]:
    """The ``size`` words from each of ``first``, with one space between them."""
    data, used = words.data.copy(), ~SEPARATOR[words.data]
    data[words.end], used[words.end] = 32, True
    joined = data[used].tobytes()
    edges = np.concatenate([[0], np.cumsum(words.end - words.start + 1)])
    return (joined[a:b] for a, b in zip(edges[first].tolist(), (edges[first + size] - 1).tolist()))


def _near_phrases(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    """Marks each word at which one of the passages that begin at ``start`` may occur, and few others.

    A word is spelled with as many letters as it takes to number the words of a shard. Each place has
    letters of its own, so that phrases match at the start of words only.
    """
    step = (size + 1) // 2
    length = size - step + 1
    run = np.flatnonzero(np.diff(start, prepend=-2) != 1)
    offset = start - np.repeat(start[run], np.diff(np.append(run, len(start))))
    phrases = distinct(start + -offset % step)
    near = np.zeros(len(words) + 1, np.int64)
    _, word = np.unique(words.hashes(), return_inverse=True)
    for at in range(0, len(phrases), SHARD_PHRASES):
        shard = phrases[at:at + SHARD_PHRASES]
        used = distinct(word[shard[:, None] + np.arange(length)])
        number = np.zeros(word.max() + 1, np.int64)  # 0: a word of none of these phrases
        number[used] = np.arange(1, len(used) + 1)
        places = 1
        while LETTERS**places <= len(used):
            places += 1
        spelled = number[word][:, None] // LETTERS ** np.arange(places) % LETTERS + LETTERS * np.arange(places) + 1
        text = spelled.astype("<u4").tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for first in (shard * places).tolist():
            automaton.add_word(text[first:first + length * places])
        automaton.make_automaton()
        found = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) // places - length + 1
        np.add.at(near, np.maximum(found - step + 1, 0), 1)
        np.add.at(near, found + 1, -1)
    return np.cumsum(near)[:-1] > 0


def _joined(words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, with one space between them."""
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.start[keep]] += 1
    change[words.end[keep] + 1] -= 1  # with the separator that follows each word
    data = words.data.copy()
    data[words.end] = 32
    used = np.cumsum(change[:-1], dtype=np.int8) > 0
    raw = data[used].tobytes()
    edges = np.concatenate([[0], np.cumsum(used, dtype=np.int64)])[words.text_start].tolist()
    return [raw[a:max(a, b - 1)] for a, b in zip(edges, edges[1:])]


def drop_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the passages of ``size`` words that a document with a smaller id has too.

    Returns, per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the kept
    words joined by one space). Passages are judged on the input, not on what is left of it. A null text
    has no words. Rows without an id come after all others; rows with equal ids, and texts shorter than
    ``size`` words, lose nothing to each other. Other columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_buckets = total // BLOCK_BYTES + 1, min(total // BUCKET_BYTES + 1, 1 << 24)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(n_blocks)).cast("int"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(as_bytes(part["text"]))
                first, value = words.windows(words.hashes(), size)
                text = words.text[first]
                yield pack(_buckets(value, n_buckets), hash=value.astype("<u4"), doc=np.asarray(part["doc"])[text])

    def parsed(rows: pa.Table) -> tuple[Words, np.ndarray]:
        rows = rows.sort_by([("doc", "ascending"), ("text", "ascending")])  # words have the same places each time
        return Words(as_bytes(rows["text"].combine_chunks())), np.asarray(rows["doc"])

    def reported(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        words, doc = parsed(rows)
        first, value = words.windows(words.hashes(), size)
        low = candidates["hash"].to_pylist()
        name = distinct(_names(unpack(low, "<u4"), np.repeat(np.asarray(candidates["of"]), [len(x) // 4 for x in low])))
        names = _names(value, _buckets(value, n_buckets))
        may = np.append(name, np.uint64(0))[np.searchsorted(name, names)] == names
        first, value = first[may], value[may]
        check = np.fromiter(map(xxh64_intdigest, _spelled(words, first, size)), np.uint64, len(first))
        order = np.lexsort((first, check, value))  # within a passage, this is the order of documents
        first, value, check = first[order], value[order], check[order]
        edges, holder = _changes(value, check), doc[words.text[first]]
        several = holder[edges] != holder[np.append(edges[1:], len(first))[:len(edges)] - 1]
        order = np.argsort(first[edges])  # neighbours with one document compress well
        edges, several = edges[order], several[order]
        return pa.Table.from_batches([pack(_buckets(value[edges], n_buckets), hash=value[edges].astype("<u4"), check=check[edges],
                                           doc=holder[edges], start=first[edges].astype("<i4"), several=several)])

    def located(rows: pa.Table, removals: pa.Table) -> pa.Table:
        words, doc = parsed(rows)
        keep = np.ones(len(words), bool)
        start, home = unpack(removals["start"].to_pylist(), "<i4"), unpack(removals["home"].to_pylist(), "?")
        if len(start):
            first = np.flatnonzero(_near_phrases(words, np.sort(start), size)[:len(words) - size + 1])
            first = first[words.text[first] == words.text[first + size - 1]]
            number = {passage: k for k, passage in enumerate(_spelled(words, start, size))}
            k = np.fromiter((number.get(passage, -1) for passage in _spelled(words, first, size)), np.int64, len(first))
            first, k = first[k >= 0], k[k >= 0]
            owner, holder = np.full(len(start), NO_ID), doc[words.text[first]]
            np.minimum.at(owner, k, holder)
            keep = ~covered(first[~home[k] | (holder > owner[k])], size, len(words))
        n_words = words.per_text()
        return pa.table({"doc_id": pa.array(doc, mask=doc == NO_ID), "n_words": n_words,
                         "n_removed": n_words - words.per_text(keep),
                         "kept_text": pa.array(_joined(words, keep), pa.binary()).cast(pa.string())})

    candidates = (docs.mapInArrow(hashed, "bucket int, hash binary, doc binary")
                  .groupBy("bucket").applyInArrow(_recurring(n_blocks), "bucket int, hash binary, of int").withColumnRenamed("bucket", "block"))
    removals = (docs.groupBy("block").cogroup(candidates.groupBy("block"))
                .applyInArrow(reported, "bucket int, hash binary, check binary, doc binary, start binary, several binary")
                .groupBy("bucket").applyInArrow(_removals(n_blocks), "bucket int, start binary, home binary").withColumnRenamed("bucket", "block"))
    return (docs.groupBy("block").cogroup(removals.groupBy("block"))
            .applyInArrow(located, "doc_id long, n_words long, n_removed long, kept_text string"))
