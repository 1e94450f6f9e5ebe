"""Web pages in WARC archives that can be read from the middle.

Archives are Zstandard files. Records are grouped into frames of about a megabyte, each compressed by itself,
and a seek table at the end of the file says where every frame lies, in the layout of Zstandard's seekable
format. An index (Parquet) maps record ids to file, frame and offset inside the frame, so one record costs
one frame, and any tool for ``.warc.zst`` can read a file from the start.

A payload is stored once: further pages with the same one become ``revisit`` records that refer to the first.
Tasks write files under names of their own and report them to the index only when they are complete. So a task
that is lost and repeated leaves at most a file that nothing refers to.

Archives lie in a folder that every machine can reach: a shared path, or a store that pyarrow can open.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import settled

FRAME_BYTES = 1 << 20  # of records
FILE_BYTES = 64 << 20  # of frames
TASK_BYTES = 64 << 20  # of records that one task reads
FREQUENT = 1000  # a payload of over one in so many pages is frequent, so there are fewer such payloads

INDEX = "record_id string, page_id long, file string, frame int, at long, size long"
RECORDS = ("page_id long, url string, record_id string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")

# Numbers of Zstandard's seekable format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def record_id(page_id: int | None, digest: str) -> str:
    """The id of a page's record; rows with equal page id and payload share one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, revisit: bool, date: str) -> bytes:
    """A WARC record. Its block is an HTTP response with the payload or, in a revisit, the header alone."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = header if revisit else header + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id, digest), "WARC-Date": date,
              "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
              "Page-Id": page_id, "WARC-Payload-Digest": f"sha256:{digest}"}
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": record_id(first, digest), "Refers-To-Page-Id": first}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"".join(["".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode(), block, b"\r\n\r\n"])


def parse_record(data: memoryview) -> dict:
    """The columns of :func:`read_archives` from a record at the start of ``data``; a damaged payload is an error."""
    def fields(at: int) -> tuple[dict[str, str], int]:
        size = 4096
        while (end := bytes(data[at:at + size]).find(b"\r\n\r\n")) < 0:
            size *= 4
        lines = bytes(data[at:at + end]).decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), at + end + 4

    warc, start = fields(0)
    http, body = fields(start)
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "revisit"
    payload = None if revisit else bytes(data[body:start + int(warc["Content-Length"])])
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} differs from its digest")
    numbers = (int(v) if (v := warc.get(name)) is not None else None for name in ("Page-Id", "Refers-To-Page-Id"))
    page_id, refers_to = numbers
    return {"page_id": page_id, "url": warc.get("WARC-Target-URI"), "record_id": warc["WARC-Record-ID"], "record_type": warc["WARC-Type"],
            "refers_to": refers_to, "payload_bytes": int(http["Content-Length"]) if revisit else len(payload), "payload_digest": digest,
            "payload": payload}


class Bundle:
    """A new archive file of frames, closed by their seek table."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        store, path = _open_store(folder)
        store.create_dir(path, recursive=True)
        self._out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self._packer = zstandard.ZstdCompressor(write_checksum=True)
        self._held, self._size, self._frames = [], 0, []
        self.index: list[tuple] = []

    @property
    def size(self) -> int:
        return sum(packed for packed, _ in self._frames)

    def add(self, record: bytes, *names) -> None:
        """Append a record, to be found under ``names``, its id and page id."""
        self.index.append((*names, self.name, len(self._frames), self._size, len(record)))
        self._held.append(record)
        self._size += len(record)
        if self._size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self._held:
            packed = self._packer.compress(b"".join(self._held))
            self._out.write(packed)
            self._frames.append((len(packed), self._size))
            self._held, self._size = [], 0

    def close(self) -> None:
        self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        footer = struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self._out.close()


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and packed size of each frame, from the seek table at the end of an archive."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != _SEEKABLE:
        raise ValueError("the archive has no seek table")
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read_at(8 * count, end - 9 - 8 * count))]
    return [(sum(sizes[:k]), size) for k, size in enumerate(sizes)]


def _with_first_page(pages: DataFrame, smallest: int) -> DataFrame:
    """``pages`` with ``first``, the smallest page id of their payload, and ``shared``, whether several rows have it.

    Few payloads can be frequent, so those are broadcast; the pages that have them need no partner in the
    second join and are spread evenly there.
    """
    alike = (pages.where(F.octet_length("payload") >= smallest).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    alike = settled(alike)
    often = F.col("copies") * FREQUENT > pages.count()
    frequent = alike.where(often).select("digest", F.col("first").alias("often_first"), F.lit(True).alias("often"))
    others = alike.where(~often).select(F.col("digest").alias("of"), "first", F.lit(True).alias("seldom"))
    marked = pages.join(F.broadcast(frequent), "digest", "left").withColumn("row", F.monotonically_increasing_id().cast("string"))
    joined = marked.join(others, F.when(F.col("often"), F.col("row")).otherwise(F.col("digest")) == F.col("of"), "left")
    return joined.select("page_id", "url", "payload", "digest", F.coalesce("often_first", "first").alias("first"),
                         F.coalesce("often", "seldom", F.lit(False)).alias("shared"))


def write_archives(pages: DataFrame, folder: str, smallest: int = 100, date: datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for each row to archives in the new ``folder``, and their index.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the smallest id is a response and
    the others revisit it; rows that repeat that id are responses too, and pages without an id revisit any page
    with one. A null payload counts as empty; a null url leaves its field out, and white space in urls is
    escaped. ``date`` is the capture time of all records, by default now. Other columns are not read.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = _with_first_page(rows.withColumn("digest", F.sha2("payload", 256)), smallest)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            bundle.close()
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            names = ["record_id", "page_id", "file", "frame", "at", "size"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*bundle.index), kinds)], names)

        bundle = None
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "payload", "digest", "first", "shared"))
            for page_id, url, payload, digest, first, shared in zip(*columns):
                page_id, digest, first = page_id.as_py(), digest.as_py(), first.as_py()
                revisit = shared.as_py() and page_id != first
                bundle = bundle or Bundle(f"{folder}/archives")
                bundle.add(make_record(page_id, url.as_py(), payload.as_py(), digest, first, revisit, stamp), record_id(page_id, digest), page_id)
                if bundle.size >= FILE_BYTES:
                    yield report()
                    bundle = None
        if bundle:
            yield report()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: ``record_id``, ``page_id``, ``file``, ``frame``, ``at`` (offset in the frame) and ``size``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str, index: DataFrame | None = None, with_payload: bool = True) -> DataFrame:
    """The records of a folder, or only those in ``index``, some rows of :func:`read_index`.

    Columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (the page a revisit refers to),
    ``payload_bytes``, ``payload_digest`` and ``payload``, null in revisits and without ``with_payload``. Only frames
    that hold a wanted record are read, and payloads are checked against their digests.
    """
    index = read_index(spark, folder) if index is None else index
    tasks = (index.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + spark.sparkContext.defaultParallelism
    frames = index.groupBy("file", "frame").agg(F.sort_array(F.collect_list("at")).alias("places"))
    frames = frames.repartition(tasks, "file", F.floor(F.col("frame") / 8)).sortWithinPartitions("file", "frame")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_store(f"{folder}/archives")
        name, file, frames_at, unpacker = None, None, [], zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, file = row["file"], store.open_input_file(f"{path}/{row['file']}")
                    frames_at = frame_places(file)
                at, size = frames_at[row["frame"]]
                data = memoryview(unpacker.decompress(file.read_at(size, at)))
                found = [parse_record(data[place:]) for place in row["places"]]
                if not with_payload:
                    found = [{**record, "payload": None} for record in found]
                yield pa.RecordBatch.from_pylist(found, schema)

    return frames.mapInArrow(read, RECORDS)
