"""Archives: exact round trips, revisits, single records, and files that other tools can read."""

import glob
import hashlib
import io

import pytest
import zstandard

from starmart.llm import warc

PAGES = [(5, "http://a/ b\r\nX: y", "<p>" + "same " * 30), (2, "http://a/2", "<p>" + "same " * 30), (9, None, "<p>" + "same " * 30),
         (None, "http://n", "<p>" + "same " * 30), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (6, "http://é", None), (7, "http://a/7", ""),
         (8, "http://a/8", "é\r\n\r\nWARC/1.1\r\n" * 40), (10, "http://a/10", "long 🙂 " * 300_000), (11, "http://a/11", "x" * 100),
         (12, "http://a/12", "x" * 100), (13, "http://a/13", "y" * 99), (14, "http://a/14", "y" * 99)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, first int")


def direct(rows):
    """page_id, payload bytes and digest, record type and the page referred to."""
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [i for i, _, other in rows if (other or "").encode() == payload and i is not None]
        first = min(same, default=None)
        revisit = len(payload) >= 100 and page_id != first
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_round_trip(spark, scratch, monkeypatch, frequent):
    monkeypatch.setattr(warc, "FREQUENT", frequent)
    warc.write_archives(table(spark, PAGES), f"{scratch}/out")
    rows = warc.read_archives(spark, f"{scratch}/out").collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str) == direct(PAGES)
    texts = {i: html or "" for i, _, html in PAGES}
    assert all(bytes(r.payload).decode() == texts[r.page_id] for r in rows if r.record_type == "response")
    urls = {r.page_id: r.url for r in rows}
    assert urls[5] == "http://a/%20b%0D%0AX:%20y" and urls[9] is None and urls[6] == "http://é"


def test_one_record_costs_one_frame(spark, scratch, monkeypatch):
    rows = [(i, f"http://p/{i}", f"page {i} " * 9000) for i in range(80)]
    warc.write_archives(table(spark, rows).coalesce(1), f"{scratch}/out")
    index = warc.read_index(spark, f"{scratch}/out")
    assert index.select("frame").distinct().count() > 3
    wanted = index.where("page_id = 41")
    (found,) = warc.read_archives(spark, f"{scratch}/out", wanted).collect()
    assert found.page_id == 41 and bytes(found.payload).decode() == rows[41][2] and found.record_id == wanted.first().record_id


def test_files_are_plain_zstandard(spark, scratch):
    warc.write_archives(table(spark, PAGES[:5]).coalesce(1), f"{scratch}/out")
    (path,) = glob.glob(f"{scratch}/out/archives/*.warc.zst")
    with open(path, "rb") as packed:
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(packed.read()), read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.count(b"WARC-Record-ID: ") == 5 and text.endswith(b"\r\n\r\n")


def test_damage_is_noticed():
    record = warc.make_record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, False, "2020-01-01T00:00:00Z")
    assert warc.parse_record(memoryview(record))["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(memoryview(record.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n")))


def test_repeated_rows_and_no_rows(spark, scratch):
    warc.write_archives(table(spark, [PAGES[1]] * 3 + [PAGES[0]]), f"{scratch}/out")
    rows = warc.read_archives(spark, f"{scratch}/out").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(2, "response", None)] * 3 + [(5, "revisit", 2)]
    warc.write_archives(table(spark, []), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
