"""Byte-level byte-pair encoding and decoding, as SQL over token rows.

Spark splits the documents over tasks. Each task has an in-memory DuckDB with two tables made from a rank
file: the vocabulary, and the merges, which say what two adjacent tokens become. A recursive query starts
from the bytes of each piece of text, one row per token and position, joins adjacent tokens with the merges
and contracts every piece's leftmost pair of the lowest rank, until no pair is left. Pieces repeat a lot, so
only those a worker has not seen go through the query. Decoding joins ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import gc
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import slices

#: How texts are split before pairs are merged: the pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MOST_CHUNKS = 500_000  # distinct stretches of text remembered at a time
MOST_PIECES = 300_000
QUERY_PIECES = 50_000
LONGEST = 1_000  # bytes, below the 1,024 places of a piece; the query takes a round per merge, so longer pieces go to the tiktoken library

_PIECES = regex.compile(PATTERN)
_SPACE = "\t-\r \x85\xa0  -     　"
#: Stretches whose pieces don't depend on what is around them: a word with the space before it, or a gap.
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_TABLES = """
create table vocabulary as select token, bytes from ranks order by token;
create table merges as
select l.token as a, r.token as b, w.token
from (select token, bytes, unnest(range(1, length(bytes))) as cut from ranks) w
join ranks l on l.bytes = left(w.bytes, cut) join ranks r on r.bytes = substr(w.bytes, cut + 1)
"""

#: A token's ``place`` is its piece and position in one number, so one column sorts all tokens; a pair's
#: ``turn`` is the merged token and its position, so the smallest is the leftmost pair of the lowest rank.
ENCODE = """
with recursive state(done, place, token) as (
  select false, (piece << 10 | pos)::integer, token from bytes_of_pieces
  union all
  (with pairs as materialized (
     select s.place, s.token, s.next_place, m.token as merged, (m.token << 10 | (s.place & 1023))::integer as turn
     from (select place, token, lead(token) over next as next_token, lead(place) over next as next_place
           from state where not done window next as (order by place)) s
     left join merges m on m.a = s.token and m.b = s.next_token and s.place >> 10 = s.next_place >> 10),
   best as (select place >> 10 as piece, min(turn) as turn, arg_min(next_place, turn) as absorbed from pairs group by 1)
   select b.turn is null, p.place, case when p.turn = b.turn then merged else token end
   from pairs p join best b on p.place >> 10 = b.piece where b.turn is null or p.place <> b.absorbed)
)
select place >> 10 as piece, list(token) as ids from (select place, token from state where done order by place) group by 1 order by 1
"""

#: One sort of all tokens costs far less than one per text. The aggregate takes rows in that order, as the
#: database of a task has a single thread.
DECODE = """
select text, string_agg(bytes, '') as bytes
from (select text, bytes from tokens join vocabulary using (token) order by pos) group by text order by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token a line, base64 bytes and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``... of each run, on end."""
    at = np.repeat(start - np.cumsum(size) + size, size)
    return at + np.arange(len(at))


class Learnt:
    """Strings numbered as they appear, with the ids of each; all ids lie in one array."""

    def __init__(self) -> None:
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._ids, self._ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self._numbers)

    def number(self, strings: Iterable[str], learn: Callable[[list[str]], None]) -> np.ndarray:
        """The number of each string; ``learn`` must :meth:`add` the ids of new ones."""
        known = len(self)
        found = np.fromiter(map(self._numbers.__getitem__, strings), np.int64)
        if known < len(self):
            learn(list(islice(self._numbers, known, None)))
        return found

    def add(self, ids: np.ndarray, size: np.ndarray) -> None:
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(size)])

    def take(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered strings on end, and the number of ids of each."""
        size = np.diff(self._ends)[number]
        return self._ids[spread(self._ends[number], size)], size


class BytePairs:
    """Encodes and decodes with the rank file at ``path``."""

    def __init__(self, path: str):
        self._ranks = read_ranks(path)
        self._library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self._ranks, special_tokens={})
        self._byte = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        # Latin-1 gives each byte a character of its own, so bytes can be cut and joined as text.
        self._db.register("ranks", pa.table({"token": pa.array(self._ranks.values(), pa.int32()),
                                             "bytes": [b.decode("latin-1") for b in self._ranks]}))
        self._db.execute(_TABLES)
        self._chunks, self._pieces = Learnt(), Learnt()

    def _merge(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids on end and their number for pieces that are not themselves tokens, some thousands at a time."""
        for at in range(0, len(pieces), QUERY_PIECES):
            part = pieces[at:at + QUERY_PIECES]
            size = np.fromiter(map(len, part), np.int64, len(part))
            pos = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            self._db.register("bytes_of_pieces", pa.table({
                "piece": np.repeat(np.arange(len(part), dtype=np.int32), size), "pos": pos.astype(np.int32),
                "token": self._byte[np.frombuffer(b"".join(part), np.uint8)]}))
            ids = self._db.sql(ENCODE).to_arrow_table()["ids"].combine_chunks()
            yield np.asarray(ids.flatten()), np.asarray(pc.list_value_length(ids))

    def _learn_pieces(self, pieces: list[str]) -> None:
        raw = [p.encode() for p in pieces]
        token = [self._ranks.get(p, -1) for p in raw]
        merged = [k for k, t in enumerate(token) if t < 0 and len(raw[k]) <= LONGEST]
        ids, size = np.array(token, np.int32), np.ones(len(raw), np.int64)
        found = list(self._merge([raw[k] for k in merged]))
        for k, t in enumerate(token):
            if t < 0 and len(raw[k]) > LONGEST:
                merged.append(k)
                found.append((np.array(self._library.encode_ordinary(pieces[k]), np.int32), None))
        if merged:
            size[merged] = np.concatenate([[len(i)] if n is None else n for i, n in found])
            place = np.cumsum(size) - size
            out = np.repeat(ids, size)
            out[spread(place[merged], size[merged])] = np.concatenate([i for i, _ in found])
            ids = out
        self._pieces.add(ids, size)

    def _learn_chunks(self, chunks: list[str]) -> None:
        split = list(map(_PIECES.findall, chunks))
        if len(self._pieces) > MOST_PIECES:
            self._pieces = Learnt()
        number = self._pieces.number(chain.from_iterable(split), self._learn_pieces)
        ids, size = self._pieces.take(number)
        ends = np.append(0, np.cumsum(size))[np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))]
        self._chunks.add(ids, np.diff(ends, prepend=0))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and the number of ids of each; a null text has none."""
        if len(self._chunks) > MOST_CHUNKS:
            self._chunks = Learnt()
        chunks = [_CHUNKS.findall(t or "") for t in texts]
        ids, size = self._chunks.take(self._chunks.number(chain.from_iterable(chunks), self._learn_chunks))
        ends = np.append(0, np.cumsum(size))[np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))]
        return ids, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, size: np.ndarray) -> list[bytes]:
        """The bytes of each text, from the ids of all texts on end and the number of ids of each."""
        self._db.register("tokens", pa.table({"text": np.repeat(np.arange(len(size), dtype=np.int32), size),
                                              "pos": np.arange(len(ids), dtype=np.int32), "token": ids.astype(np.int32)}))
        found = self._db.sql(DECODE).to_arrow_table()
        out = [b""] * len(size)
        for text, raw in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[text] = raw.encode("latin-1")
        return out


@lru_cache(1)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a worker process; what it has learnt serves the next task too.

    Its many small lists hold no cycles, so the worker need not look for any.
    """
    gc.disable()
    return BytePairs(path)


def encode_and_decode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, the token ``ids`` of its whole text, and their bytes, ``decoded``.

    ``ranks`` is a rank file that every machine can open. Ids are those of the tiktoken library without
    special tokens. A null text counts as empty and has no ids. Other columns are not read.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, size = byte_pairs(ranks).encode(part["text"].to_pylist())
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), pa.array(ids, pa.int32()))
                decoded = pa.array(byte_pairs(ranks).decode(ids, size), pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, decoded], ["doc_id", "ids", "decoded"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(convert, "doc_id long, ids array<int>, decoded binary")
