"""Web archives: writing pages as WARC records and reading archives back, damaged ones included.

Pages with equal payloads are stored once; the others become revisit records that refer to it. The reader
checks each record's length, end mark and payload digest. Where a check fails it searches for the next
version line or gzip member that passes, goes on from there, and reports the bytes in between as a gap.
A gzip member may hold one record, as is usual, or many; of a damaged one, what stands before the damage is read.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.scratch import cut, small, text_table
from keelson.session import fresh_dir

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CHUNK = 1 << 16


def base32(hex_digest: Column) -> Column:
    """A 40-digit hexadecimal SHA-1 in base 32: ten digits, 40 bits, give eight."""
    groups = (F.lpad(F.conv(F.substring(hex_digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10))
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 1 << 28,
                   pages_per_file: int = 2000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to new WARC files in ``path``.

    The payload is the html in UTF-8, nothing for a null. Of pages with equal payloads the smallest id is a
    response, the others revisit it; equal ids are copies and all responses. White space in a url is
    dropped, and a null url or id is left out of its record. A file has at most ``pages_per_file`` pages, and
    their payloads at most ``file_bytes`` bytes, unless a single page has more."""
    page = pages.select(F.col("page_id").cast("long"), F.coalesce(F.regexp_replace("url", r"\s", ""), F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    digests = cut(page.select("page_id", "sha1", F.octet_length("html").alias("size")))
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    again = cut(digests.join(firsts, "sha1").where("page_id > first").select("page_id", F.col("first").alias("refers_to")).distinct())

    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    fields = F.array_compact(F.array(
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_URN}"), F.col("page_id").cast("string"), F.lit(">")),
        F.when(F.col("url") != "", F.concat(F.lit("WARC-Target-URI: "), "url")), F.lit(f"WARC-Date: {date}"),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit(f"WARC-Refers-To: <{PAGE_URN}"), F.col("refers_to").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))))
    records = page.join(small(again), "page_id", "left").withColumn("block", block)
    value = F.concat(F.array_join(fields, "\r\n"), F.lit(END), "block").alias("value")

    def write(rows: DataFrame, per_file: int, mode: str) -> None:
        rows.select(value).write.mode(mode).option("lineSep", END).option("maxRecordsPerFile", per_file).text(path)

    # Large pages go to files of their own, with fewer pages each.
    usual, largest = file_bytes // pages_per_file, digests.agg(F.max("size")).first()[0] or 0
    if largest <= usual:
        write(records, pages_per_file, "errorifexists")
    else:
        write(records.where(F.octet_length("html") <= usual), pages_per_file, "errorifexists")
        write(records.where(F.octet_length("html") > usual), max(1, file_bytes // largest), "append")


class Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


class Gap(NamedTuple):
    """Bytes that belong to no record that passes its checks."""

    start: int
    end: int
    reason: str


def _headers(raw: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in raw.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}


def _read_plain(data: bytes, at: int) -> Record | str:
    """The record whose version line stands at ``at``, or what is wrong with it."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "headers do not end"
    headers = _headers(data[at:head])
    if not headers.get("content-length", "").isdigit():
        return "no content length"
    start = head + 4
    end = start + int(headers["content-length"])
    if data[end: end + 4] != b"\r\n\r\n":
        return "no end mark after the content"
    payload, size = data[start:end], end - start
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            length = _headers(http).get("content-length", "")
            size = int(length) if length.isdigit() else size
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha1" and headers.get("warc-type") != "revisit" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return "payload digest differs"
    return Record(at, end + 4, headers, payload, size)


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds, where it ends, and what is wrong with it, if anything. Of a damaged
    member the part before the damage comes back, to the chunk."""
    member, out, view = zlib.decompressobj(31), [], memoryview(data)
    while not member.eof:
        if at >= len(data):
            return b"".join(out), at, "gzip member does not end"
        try:
            out.append(member.decompress(view[at: at + CHUNK]))
        except zlib.error:
            return b"".join(out), at, "gzip member is damaged"
        at = min(at + CHUNK, len(data))
    return b"".join(out), at - len(member.unused_data), ""


def _read_member(data: bytes, at: int) -> list[Record | Gap] | str:
    """The records of the gzip member at ``at``, and gaps for what else it holds, all with the member's place in
    the file. A damaged member ends where the damage was met."""
    inner, end, wrong = _inflate(data, at)
    found = list(_search(inner, packed=False))
    if not any(isinstance(x, Record) for x in found):
        return wrong or "gzip member holds no record"
    placed = [x._replace(start=at, end=end) if isinstance(x, Record) else
              Gap(at, end, f"{x.reason}, bytes {x.start} to {x.end} of the gzip member") for x in found]
    return placed + [Gap(at, end, f"{wrong}, its first {len(inner)} bytes were read")] * bool(wrong)


def _search(data: bytes, packed: bool) -> Iterator[Record | Gap]:
    at, bad, reason = 0, None, ""
    while at < len(data):
        found: Record | list[Record | Gap] | str = "no record starts here"
        if data.startswith(b"WARC/", at):
            found = _read_plain(data, at)
        elif packed and data.startswith(b"\x1f\x8b", at):
            found = _read_member(data, at)
        if not isinstance(found, str):
            if bad is not None:
                yield Gap(bad, at, reason)
                bad = None
            found = [found] if isinstance(found, Record) else found
            yield from found
            at = found[-1].end
            continue
        if bad is None:
            bad, reason = at, found
        marks = [b"WARC/1.", b"\x1f\x8b\x08"] if packed else [b"WARC/1."]
        at = min((p for m in marks if (p := data.find(m, at + 1)) > 0), default=len(data))
    if bad is not None:
        yield Gap(bad, len(data), reason)


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """All records of an archive that pass their checks, and the gaps between them, in order."""
    return _search(data, packed=True)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """A row per record or gap of all files in ``path``, whatever their names: ``(file, start, end, record_type, record_id,
    target_uri, refers_to, payload_bytes, payload_digest, gap)`` and ``payload`` if asked for. ``gap``
    says why bytes were set aside, and is null for records. An archive is read by one task and may have up to 2 GB;
    Spark raises an error for larger ones. An empty file gives no row."""
    fields = ["warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"]
    text = "record_type string, record_id string, target_uri string, refers_to string"
    schema = f"file string, start long, end long, {text}, payload_bytes long, payload_digest string, gap string" + ", payload binary" * with_payload
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for x in salvage(content.as_py()):
                    if isinstance(x, Gap):
                        rows.append((file, x.start, x.end, *[None] * 6, x.reason, None))
                    else:
                        digest = x.headers.get("warc-payload-digest", "").removeprefix("sha1:")
                        rows.append((file, x.start, x.end, *((x.headers.get(f) or "").strip("<>") or None for f in fields),
                                     x.payload_bytes, digest or None, None, x.payload if with_payload else None))
                if rows:
                    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.string(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)][: len(names)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the session's shared folder and list them as read back."""
    path = fresh_dir(spark, "warc")
    write_archives(text_table(spark, tables_dir, "pages"), path)
    ids = {c: F.regexp_extract(c, rf"^{PAGE_URN}(-?\d+)$", 1).try_cast("long").alias(name)
           for c, name in (("record_id", "page_id"), ("refers_to", "refers_to"))}
    return read_archives(spark, path).where("gap is null").select(
        ids["record_id"], "payload_bytes", "payload_digest", "record_type", ids["refers_to"])
