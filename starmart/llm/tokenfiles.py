"""Token ids of a corpus in compact files.

The most frequent id has rank 0, the next rank 1, and so on. A rank takes one to four whole bytes. Their
number minus one is a two-bit code; the codes of four tokens form a control byte. Control and data bytes
lie apart, so a reader finds all tokens of a block with a table lookup and a running sum instead of a loop.

A folder of token files holds ``blocks`` (Parquet with binary columns: written and read by Spark's own
reader and committer, on any store) and ``ranks``, the ids in order of frequency. A block has about a
million tokens of whole documents; ``part`` and ``block`` number the blocks in ascending order of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import as_bytes, slices
from starmart.llm.wordtokens import word_tokens

BLOCK_TOKENS = 1 << 20
BLOCKS = "part int, block int, n_tokens long, doc_ids binary, sizes binary, control binary, data binary"

#: Bytes of each of the four tokens of a control byte.
_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
NO_ID = -(1 << 63)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = code
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= code[:, None]
    return control.sum(1, dtype=np.uint8).tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`encode_ranks` wrote."""
    size = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(size) - size
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = raw[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        out[longer] |= raw[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4") if kind == 4 else np.frombuffer(x, "<u2").astype(np.uint32)
            for x, kind in ((v[1:], v[0]) for v in column.to_pylist())]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to the new ``folder`` in ascending order of document ids.

    ``tokenizer`` is a file of the tokenizers library that every machine can open, and must drop white
    space. ``end_id`` follows each document; a null or empty text has nothing else. Rows without an id
    come first, repeated rows next to each other. Other columns are not read.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, size = word_tokens(tokenizer).encode(as_bytes(part["text"]))
                kind = "<u2" if max(ids.max(initial=0), end_id) < 1 << 16 else "<u4"
                raw, ends = ids.astype(kind), np.cumsum(size).tolist()
                mark, end = bytes([int(kind[2])]), np.array([end_id], kind).tobytes()
                made = [mark + raw[a:b].tobytes() + end for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(made, pa.binary())], ["doc_id", "ids"])

    staged = f"{folder}/staged"
    (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(encode, "doc_id long, ids binary").write.option("compression", "zstd").parquet(staged))
    encoded = spark.read.schema("doc_id long, ids binary").parquet(staged)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = np.bincount(np.concatenate(_ids(batch["ids"][at:at + 500])), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    ranked = (encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").collect())  # at most the tokenizer's vocabulary
    by_rank = [r.id for r in ranked]
    spark.createDataFrame([(by_rank,)], "ids array<long>").coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, doc_ids, held, tokens = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            control, data = encode_ranks(rank[np.concatenate(held)])
            sizes = np.fromiter(map(len, held), "<i8")
            row = (task, number, tokens, np.array(doc_ids, "<i8").tobytes(), sizes.tobytes(), control, data)
            kinds = (pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              ["part", "block", "n_tokens", "doc_ids", "sizes", "control", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _ids(batch["ids"])):
                doc_ids.append(doc_id)
                held.append(ids)
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    number, doc_ids, held, tokens = number + 1, [], [], 0
        if held:
            yield block()

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``crc32`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian numbers, the end id last, and ``crc32`` is their checksum.
    Without ``with_ids``, ``ids`` is null, for readers that only compare checksums.
    """
    by_rank = np.array(spark.read.parquet(f"{folder}/ranks").first()[0], np.uint32)
    stored = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    def before(w):
        return F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))  # one row per file
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = stored.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, sizes = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["sizes"], "<i8")
                ids = by_rank[decode_ranks(row["control"], row["data"], row["n_tokens"])].astype("<u4")
                ends = np.cumsum(sizes)
                made = [ids[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
                sums = pa.array([zlib.crc32(m) for m in made], pa.int64())
                made = made if with_ids else [None] * len(made)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["start"] + ends - sizes),
                                                  pa.array(sizes), sums, pa.array(made, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "crc32", "ids"])

    return (stored.join(starts, ["part", "block"]).select("n_tokens", "doc_ids", "sizes", "control", "data", "start")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, crc32 long, ids binary"))
