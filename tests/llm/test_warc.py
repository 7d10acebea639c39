"""Archives: a round trip, and records recovered from damaged bytes made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import defaultdict

from keelson.llm.warc import Gap, archived_pages, read_archives, salvage, write_archives


def record(n, payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{n}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def test_salvage_of_damaged_archives():
    for pack in (bytes, gzip.compress):
        parts = [pack(record(i, f"payload {i} ".encode() * 20)) for i in range(5)]
        broken = bytearray(parts[1])
        broken[-60] ^= 0xFF
        data = parts[0] + bytes(broken) + parts[2] + b"stray bytes" + parts[3] + parts[4][:-9]
        found = list(salvage(data))
        starts = [sum(map(len, parts[:i])) for i in range(4)]
        # The last member lacks only its check sum: its record is whole and comes back beside the reported gap.
        last = [(starts[3] + 11 + len(parts[3]), len(data))] if pack is gzip.compress else []
        assert [(x.start, x.end) for x in found if not isinstance(x, Gap)] == [
            (0, starts[1]), (starts[2], starts[3]), (starts[3] + 11, starts[3] + 11 + len(parts[3])), *last]
        assert [(x.start, x.end) for x in found if isinstance(x, Gap)] == [
            (starts[1], starts[2]), (starts[3], starts[3] + 11), (starts[3] + 11 + len(parts[3]), len(data))]
    assert list(salvage(b"")) == []


def test_members_with_many_records():
    whole = [record(i, random.Random(i).randbytes(50_000)) for i in range(6)]
    packed = gzip.compress(b"".join(whole[:3]) + b"left over")
    found = list(salvage(packed + gzip.compress(whole[3])))
    records, (gap,) = ([x for x in found if isinstance(x, Gap) == g] for g in (False, True))
    assert [x.headers["warc-record-id"] for x in records] == [f"<urn:page:{i}>" for i in range(4)]
    assert {(x.start, x.end) for x in records[:3]} == {(0, len(packed))} == {(gap.start, gap.end)}
    assert f"bytes {sum(map(len, whole[:3]))} to" in gap.reason
    # Damage in the middle: what stands before it and in later members is read, and the loss is reported.
    packed = gzip.compress(b"".join(whole[:5]))
    for broken in (packed[:170_000] + b"\0" * 40 + packed[170_040:], packed[:170_000]):
        found = list(salvage(broken + gzip.compress(whole[5])))
        ids = [x.headers["warc-record-id"] for x in found if not isinstance(x, Gap)]
        assert ids[:2] == ["<urn:page:0>", "<urn:page:1>"] and ids[-1] == "<urn:page:5>"
        assert any("damaged" in x.reason for x in found if isinstance(x, Gap))


def test_files_of_any_name_and_large_pages(spark, tmp_path):
    (tmp_path / "crawl-00.warc").write_bytes(record(1, b"a"))
    (tmp_path / "crawl-01.warc.gz").write_bytes(gzip.compress(record(2, b"b") + record(3, b"c")))
    (tmp_path / "empty.warc").write_bytes(b"")
    assert {r.record_id for r in read_archives(spark, str(tmp_path)).collect()} == {f"urn:page:{i}" for i in (1, 2, 3)}
    pages = spark.createDataFrame([(i, "u", "x" * (i * 100)) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    path = str(tmp_path / "sized")
    write_archives(pages, path, file_bytes=8000, pages_per_file=10)
    got = read_archives(spark, path).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r.file] += r.payload_bytes
    assert sorted(r.payload_bytes for r in got) == [i * 100 for i in range(40)] and max(sizes.values()) <= 8000
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_round_trip(spark, tmp_path):
    rows = [(3, "http://a/ b\n", "é\r\n\r\nWARC/1.1\r\n"), (1, None, "same"), (2, "u", "same"), (9, "u", None), (8, "u", ""), (None, "u", "x")]
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in read_archives(spark, path, with_payload=True).collect()}
    assert all(r.gap is None for r in got.values()) and len(got) == 6
    assert bytes(got["urn:page:3"].payload).decode() == rows[0][2] and got["urn:page:3"].target_uri == "http://a/b"
    assert (got["urn:page:2"].record_type, got["urn:page:2"].refers_to, got["urn:page:2"].payload_bytes) == ("revisit", "urn:page:1", 4)
    assert (got["urn:page:9"].record_type, got["urn:page:9"].refers_to, got["urn:page:9"].payload_bytes) == ("revisit", "urn:page:8", 0)


def test_all_pages_come_back(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    digest = {p.page_id: base64.b32encode(hashlib.sha1((p.html or "").encode()).digest()).decode() for p in pages}
    first = {}
    for i in sorted(digest):
        first.setdefault(digest[i], i)
    want = {(p.page_id, len((p.html or "").encode()), d, "response" if first[d] == p.page_id else "revisit",
             None if first[d] == p.page_id else first[d]) for p in pages for d in [digest[p.page_id]]}
    assert {tuple(r) for r in archived_pages(spark, small_dir).collect()} == want
