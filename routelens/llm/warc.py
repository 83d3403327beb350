"""Write pages as WARC archives, and read archives back even where they are damaged.

The reader checks every record: its header, its length, its end and its payload
digest.  After a failed check it searches for the next gzip member or version
line that starts a valid record, goes on there, and reports the bytes between
as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100  # shorter payloads are stored again rather than referred to
FILE_RECORDS = 5000
BATCH_BYTES = 32_000_000

_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = re.compile(rb"\x1f\x8b\x08")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member without content.  Between two records, which are members themselves, it changes nothing.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def warc_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """A column `record` with one WARC record per row of `pages` (page_id, url, html).

    The payload is the HTML in UTF-8, empty for null.  Of pages with equal payloads
    of MIN_REVISIT_BYTES or more, the one with the smallest page_id is a response
    and the others are revisits of it; equal means equal in length and SHA-256.
    Rows that repeat that page_id are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest, size = F.sha2(payload, 256), F.octet_length(payload)
    repeated = (
        pages.select(digest.alias("digest"), size.alias("size"), "page_id")
        .where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest", "size")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = pages.select("page_id", "url", "html", digest.alias("digest"), size.alias("size")).join(repeated, ["digest", "size"], "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    body = F.concat(F.lit(_HTTP), F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit(""))))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),  # null, and so left out, without a URL
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_IDENTICAL}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    end = F.lit(_END.decode())
    return rows.select(F.concat(F.concat_ws("\r\n", *fields), end, body, end).alias("record"))


def write_archives(records: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write a column `record` to gzip archives in the new folder `path`, each record a member of its own."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([gzip.compress(t.as_py().encode("utf-8", "surrogatepass"), 6, mtime=0) for t in texts], pa.binary())

    # The text writer copies bytes as they are; its line end is an empty member.
    members = records.select(packed("record").cast("string").alias("value"))
    options = {"lineSep": _EMPTY_MEMBER.decode("latin-1"), "encoding": "ISO-8859-1", "maxRecordsPerFile": file_records}
    members.write.options(**options).text(path)


def _parse(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record that starts at `at` and where it ends, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    head = data.find(_END, at)
    if head < 0:
        return "header without end"
    fields = {}
    for line in data[version.end() : head].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return "broken header line"
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
        return "no valid length"
    start = head + len(_END)
    end = start + int(fields["content-length"])
    if data[end : end + len(_END)] != _END:
        return "no record end where the length says"
    payload = data[start:end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_END)[2]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    kind = fields.get("warc-type")
    if kind == "response" and re.fullmatch("[0-9a-f]{64}", digest) and hashlib.sha256(payload).hexdigest() != digest:
        return "payload does not match its digest"
    full = fields.get("x-payload-length", "")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(full) if re.fullmatch(r"[0-9]{1,15}", full) else len(payload),
        "payload": payload,
    }, end + len(_END)


def _unpack(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at `at` gives, where reading it ended, and whether it is whole."""
    stream, parts, fed = zlib.decompressobj(31), [], at
    while not stream.eof:
        if fed >= len(data):
            return b"".join(parts), len(data), False
        try:
            parts.append(stream.decompress(data[fed : fed + 65536]))
        except zlib.error:
            # once more, and byte by byte at the end, for what lies before the damage
            again = zlib.decompressobj(31)
            again.decompress(data[at:fed])
            try:
                while True:
                    parts.append(again.decompress(data[fed : fed + 1]))
                    fed += 1
            except zlib.error:
                return b"".join(parts), fed, False
        fed += 65536
    return b"".join(parts), min(fed, len(data)) - len(stream.unused_data), True


def _member_rows(content: bytes) -> list[dict | str]:
    """The valid records of an unpacked member in order; what is wrong stands for each stretch between them."""
    rows: list[dict | str] = []
    at = 0
    while at < len(content):
        parsed = _parse(content, at)
        if not isinstance(parsed, str):
            rows.append(parsed[0])
            at = parsed[1]
            continue
        if not rows or not isinstance(rows[-1], str):
            rows.append(parsed)
        start = _VERSION.search(content, at + 1)
        at = start.start() if start else len(content)
    return rows


def read_records(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, packed or plain, and the gaps between them.

    Every row has `offset` and `length` in the archive; a gap has `problem` too and nothing else.
    Records and gaps inside a gzip member have the place of the member, up to where it could be read.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        whole = True
        if data.startswith(b"\x1f\x8b", at):
            content, end, whole = _unpack(data, at)
            rows = _member_rows(content)
            if not whole and rows and isinstance(rows[-1], str):
                rows.pop()  # the damage itself, reported below
        else:
            parsed = _parse(data, at)
            rows, end = ([parsed], at) if isinstance(parsed, str) else ([parsed[0]], parsed[1])
        if not any(isinstance(row, dict) for row in rows) and (rows or not whole):
            if gap is None:
                gap, problem = at, rows[0] if whole else "damaged gzip member"
            start = _START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for row in rows:
            yield (row if isinstance(row, dict) else {"problem": row}) | {"offset": at, "length": end - at}
        if whole:
            at = end
        else:
            # reading may have run on into later members, so only members are searched for up to its end
            gap, problem = at, "damaged gzip member"
            start = _MEMBER.search(data, at + 1, end) or _START.search(data, end)
            at = start.start() if start else len(data)
    if gap is not None:
        yield {"offset": gap, "length": at - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in the folder `path`, one row each.

    Columns: file, offset, length, problem (null for records), record_type,
    record_id, target_uri, refers_to, payload_digest, payload_bytes and payload.
    An archive is read whole by one task, so archives should stay well under its memory.
    """
    schema = (
        "file string, offset bigint, length bigint, problem string, record_type string, record_id string, "
        "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
    )
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for row in read_records(content.as_py()):
                    rows.append(row | {"file": file.as_py()})
                    held += len(row.get("payload", b""))
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Write `pages` to archives in the new folder `path`, read them back, and return a row per record.

    Columns: page_id, payload_bytes, payload_digest, record_type and refers_to, the page_id that a revisit refers to.
    """
    write_archives(warc_records(pages), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return read_archives(pages.sparkSession, path).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
