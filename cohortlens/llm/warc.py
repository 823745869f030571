"""Write web pages to sharded WARC archives and read them back.

Records are sorted by page id across shards; a shard rolls over to a new file by
compressed size. Record ids, dates and digests are derived from the pages alone, so a
repeated run writes the same bytes. Of pages with equal content, the one with the
smallest id is stored as a response and the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.files import NewFile, commit_manifest, one_task_per_file, open_input, read_manifest
from cohortlens.sources.tables import materialize

FILE_BYTES = 256 << 20
DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
RECORD_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit of page ``first`` unless that is null."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    target = "".join(c for c in url or "" if c.isprintable() and c != " ")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target or None,
        "WARC-Refers-To": None if first is None else _page_urn(first),
        "WARC-Profile": None if first is None else REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by page id, a page's revisit marks before its own rows."""
    part, number, records, out = TaskContext.get().partitionId(), 0, 0, None
    marks: dict[str, int] = {}
    marked = None

    def close() -> pa.RecordBatch:
        out.commit()
        return pa.RecordBatch.from_pylist([{"file": out.name, "records": records, "bytes": out.size}], FILES)

    for batch in batches:
        for row in batch.to_pylist():
            if row["page_id"] != marked:
                marks, marked = {}, row["page_id"]
            if row["first"] is not None:
                marks[row["digest"]] = row["first"]
                continue
            if out is None:
                out, records = NewFile(folder, f"pages-{part:06d}-{number:04d}.warc.gz"), 0
            first = marks.get(hashlib.sha1(row["payload"]).hexdigest()) if marks else None
            out.write(gzip.compress(record(row["page_id"], row["url"], row["payload"], first), 6, mtime=0))
            records += 1
            if out.size >= file_bytes:
                yield close()
                number, out = number + 1, None
    if out:
        yield close()


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per page to gzip-compressed archives in ``folder``, which must be new.

    Returns the manifest, a row per file. A null payload is stored as an empty one, a
    null URL leaves its header out. Payloads below ``min_revisit_bytes`` are always
    stored. Pages with a null id are stored and neither refer nor are referred to; where
    rows repeat both id and content, all are responses.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"))
    digests = rows.filter(F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)).select("page_id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    revisits = digests.join(first, "digest").filter("page_id > first").select("page_id", "digest", "first").distinct()
    # The marks travel with the pages, so that page content is shuffled once only.
    marks = materialize(revisits, "warc-revisits").withColumns({"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")})
    both = rows.withColumns({"digest": F.lit(None).cast("string"), "first": F.lit(None).cast("long")}).unionByName(marks)
    placed = both.repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("first").asc_nulls_last(), "url", F.length("payload"))
    return commit_manifest(placed.mapInArrow(partial(_write, folder=folder, file_bytes=file_bytes), "file string, records long, bytes long"), folder)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line."""
    found = {}
    for line in lines:
        if line in (b"\r\n", b""):
            break
        name, _, value = line.decode().partition(":")
        found[name] = value.strip()
    return found


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(stream) -> Iterator[dict]:
    """The records of an uncompressed WARC stream; block lengths and digests are checked."""
    while stream.readline():  # the version line
        fields = _fields(iter(stream.readline, b""))
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        if fields["WARC-Block-Digest"] != "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode():
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(iter(head.splitlines(keepends=True)[1:]))
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "page_id": _page_id(fields["WARC-Record-ID"]),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http["Content-Length"]),
            "payload": None if revisit else payload,
        }


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows, size = [], 0
            with open_input(folder, name) as file, gzip.open(file) as stream:
                for row in read_records(stream):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest lists; a revisit has no payload."""
    return one_task_per_file(read_manifest(spark, folder).select("file")).mapInArrow(partial(_read, folder=folder), RECORDS)
