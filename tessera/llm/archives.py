"""Web pages in WARC archives, with an index for reading single records.

Every task writes archives of its own, each record a gzip member, and notes
where it put each record. These notes are the index. Since only the rows of
tasks that succeeded reach it, archives of failed attempts are never read.
Reading starts from index rows: sorted by place, neighbouring ones are fetched
in one request. A page whose content another page has too is stored once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

INDEX = "archive string, offset bigint, length bigint, page_id bigint, url string, payload_digest string, record_type string"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload_bytes bigint, payload binary"
)
ARCHIVE_BYTES = 1 << 30
# A request fetches records that lie less than this apart, up to this many bytes unless one record is larger.
GAP_BYTES = 1 << 16
REQUEST_BYTES = 1 << 22

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers have it: four groups of 40 bits, eight characters each."""
    sha1 = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, url, payload, payload_digest, refers_to)``.

    Of pages with equal payloads of ``least_bytes`` or more, all refer to the one with the largest id;
    that one refers to none. Rows that repeat the largest id refer to none either, nor do rows with null
    ids only. The repeated payloads are stored first, so Spark sees how many there are before it decides
    how to join them.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", digest(F.col("payload")))
    path = scratch_path(pages.sparkSession, "repeated-payloads")
    latest = F.max("page_id")
    (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(latest.alias("latest"), F.min("page_id").alias("least"), F.count("*").alias("n"), F.count("page_id").alias("ids"))
        .where((F.col("least") < F.col("latest")) | ((F.col("ids") > 0) & (F.col("ids") < F.col("n"))))
        .select("payload_digest", "latest")
        .write.parquet(path)
    )
    repeated = pages.sparkSession.read.parquet(path)
    copy = ~F.col("latest").eqNullSafe(F.col("page_id"))
    return pages.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(copy, F.col("latest")).alias("refers_to")
    )


def _open(folder: str) -> tuple[FileSystem, str]:
    if re.match("file:/(?!/)", folder):
        folder = folder.replace("file:", "file://", 1)
    return FileSystem.from_uri(folder)


def _record(page: dict) -> bytes:
    """One WARC record. A revisit has the HTTP headers of the full payload and nothing after them."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<page:{page['page_id']}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page["url"] is not None:
        head["WARC-Target-URI"] = re.sub("[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if revisit:
        head |= {"WARC-Refers-To": f"<page:{page['refers_to']}>", "WARC-Profile": _SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def _write(folder: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = _open(folder)
        out, name = None, ""
        try:
            for batch in batches:
                rows = []
                for at in range(batch.num_rows):
                    page = batch.slice(at, 1).to_pylist()[0]
                    if out is None or out.tell() >= archive_bytes:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        fs.create_dir(top, recursive=True)
                        out = fs.open_output_stream(f"{top}/{name}", compression=None)
                    offset = out.tell()
                    out.write(gzip.compress(_record(page), 6))
                    rows.append(
                        {
                            "archive": name,
                            "offset": offset,
                            "length": out.tell() - offset,
                            "page_id": page["page_id"],
                            "url": page["url"],
                            "payload_digest": page["payload_digest"],
                            "record_type": "response" if page["refers_to"] is None else "revisit",
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, _schema(INDEX))
        finally:
            if out is not None:
                out.close()

    return write


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` below ``folder`` and returns the index, which is stored there too.

    The folder must be new, and one that all executors reach. A null html is an empty payload; a null url
    gives a record without one, and control characters in a url are percent-encoded in the archive.
    Repeated rows have records of their own. Other columns are ignored.
    """
    records = with_references(pages, least_bytes)
    records.mapInArrow(_write(f"{folder}/archives", archive_bytes), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = re.compile(r"<page:(-?\d+)>")
    own, other = page.match(fields["WARC-Record-ID"]), page.match(fields.get("WARC-Refers-To", ""))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(own[1]) if own else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(other[1]) if other else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _requests(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Neighbouring index rows, to be fetched together."""
    near: list[dict] = []
    for row in rows:
        if near:
            end = near[-1]["offset"] + near[-1]["length"]
            if (
                row["archive"] != near[0]["archive"]
                or not 0 <= row["offset"] - end <= GAP_BYTES
                or row["offset"] + row["length"] - near[0]["offset"] > REQUEST_BYTES
            ):
                yield near
                near = []
        near.append(row)
    if near:
        yield near


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = _open(folder)
        name, file = None, None
        for near in _requests(row for batch in batches for row in batch.to_pylist()):
            if near[0]["archive"] != name:
                if file is not None:
                    file.close()
                name = near[0]["archive"]
                file = fs.open_input_file(f"{top}/{name}")
            first = near[0]["offset"]
            data = file.read_at(near[-1]["offset"] + near[-1]["length"] - first, first)
            records = (data[r["offset"] - first : r["offset"] - first + r["length"]] for r in near)
            yield pa.RecordBatch.from_pylist([_parse(gzip.decompress(r)) for r in records], _schema(RECORDS))
        if file is not None:
            file.close()

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index of ``folder`` name, as :data:`RECORDS`.

    Digest and size of a response are those of the payload that was read. A revisit has no payload; its
    digest and size come from its headers.
    """
    places = index.select("archive", "offset", "length").repartitionByRange("archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(_read(f"{folder}/archives"), RECORDS)
