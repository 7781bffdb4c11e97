"""Web archive (WARC 1.1) files: one gzip member for each record, repeated payloads as revisits."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.files import create, new_file, open_stream
from loanflow.operators.components import staged

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records after which a task starts another file.
FILE_BYTES = 1 << 30


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers of the full payload but not the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (payload if refers_to is None else b""))
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
               "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    headers |= {"WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
                "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _members(stream) -> Iterator[bytearray]:
    """The content of each gzip member, decompressed piece by piece."""
    unpack, content, data = zlib.decompressobj(31), bytearray(), stream.read(1 << 16)
    while data:
        content += unpack.decompress(data)
        data = unpack.unused_data
        if unpack.eof:
            yield content
            unpack, content = zlib.decompressobj(31), bytearray()
        data = data or stream.read(1 << 16)
    if content:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_records(stream) -> Iterator[Record]:
    """Records of an archive in order; lengths and digests are verified."""
    for content in _members(stream):
        end = content.index(b"\r\n\r\n")
        headers = _fields(content[:end])
        length = int(headers["Content-Length"])
        block = bytes(content[end + 4: end + 4 + length])
        if not content.startswith(b"WARC/") or len(block) != length or content[end + 4 + length:] != b"\r\n\r\n":
            raise ValueError(f"broken record {headers.get('WARC-Record-ID')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        own = headers["WARC-Type"] == "response"
        if headers["WARC-Block-Digest"] != _digest(block) or own and headers["WARC-Payload-Digest"] != _digest(payload):
            raise ValueError(f"wrong digest in record {headers['WARC-Record-ID']}")
        yield Record(headers, _fields(http), payload)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id long, url string, html string) below ``folder``.

    The payload is the html in UTF-8; a null html is an empty one. Of equal payloads of
    ``revisit_bytes`` or more, the row with the largest page_id holds the payload and the
    others revisit it; rows that repeat that page_id hold it too, and rows without a
    page_id revisit it. Returns the manifest of the files: path, records.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("payload")).withColumn("digest", F.sha2("payload", 256)))
    holders = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))

    def write(batches):
        path, out, count, size, done = None, None, 0, 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    path, count, size = new_file(folder, TaskContext.get().partitionId(), "warc.gz"), 0, 0
                    out = create(path)
                record = record_bytes(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                out.write(record)
                count, size = count + 1, size + len(record)
                if size >= FILE_BYTES:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_pydict({"path": pa.array([x for x, _ in done], pa.string()),
                                          "records": pa.array([x for _, x in done], pa.int64())})

    written = (rows.join(holders, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))
               .mapInArrow(write, "path string, records long"))
    return staged(written, folder, "manifest")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "None") else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the archives back: page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type,
    refers_to. Sizes and digests are those of the full payload."""
    columns = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
               "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 7, columns.values())],
                                          list(columns))

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_stream(path) as stream:
                    for headers, http, payload in read_records(stream):
                        own = headers["WARC-Type"] == "response"
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"),
                                     payload if own else None, int(http["Content-Length"]), digest,
                                     headers["WARC-Type"], _page(headers.get("WARC-Refers-To"))))
                        size += len(payload)
                        if size > 8_000_000 or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    # a task for each file
    return (manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long"))
