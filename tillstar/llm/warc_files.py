"""Read and write ``.warc.gz`` files (WARC 1.1, ISO 28500) using Spark's file sources.

This works on any filesystem Spark can write to, and output from failed tasks is never committed.
Reads and writes are streamed, so a task holds one batch of records rather than a whole archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.batches import slice_by_bytes
from tillstar.sources import files

_SUFFIX = ".warc.gz"
_MAGIC = b"WARC/"
_DOUBLE_CRLF = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The characters that RFC 3986 allows in a URI besides letters, digits and "-._~".
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_PLACEHOLDER_URL = "about:blank"

# Maps record columns to WARC headers. The page id is an extension header.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADERS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_records(records: DataFrame, folder: str, compression_level: int = 4) -> None:
    """Write one archive per partition to a new folder, with one gzip member per record."""
    members = records.select(*_HEADERS, "payload").mapInArrow(
        partial(_compress_records, level=compression_level), "value binary"
    )
    # The text writer appends the line separator to each row, restoring the member's last byte.
    members.selectExpr("string(value)").write.text(
        folder, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    for name in list(files.list_names(spark, folder)):
        if name.endswith(".txt"):
            archive_name = name.removesuffix(".txt") + _SUFFIX
            files.rename(
                spark, files.join(folder, name), files.join(folder, archive_name)
            )


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a folder of archives, skipping other record types.

    Digests are unprefixed base32. The payload is the HTTP body as stored. A truncated record or
    a SHA-1 payload digest mismatch fails the job with an error that includes the file path.
    """
    # The separator only splits a file into rows; record boundaries come from Content-Length.
    reader = spark.read.options(lineSep=_MAGIC.decode(), pathGlobFilter=f"*{_SUFFIX}")
    chunks = reader.text(files.escape_glob(folder)).selectExpr(
        "_metadata.file_path", "binary(value)"
    )
    return chunks.mapInArrow(
        partial(_parse_archives, with_payloads=with_payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _compress_records(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Compress each record into a gzip member and strip the trailing zero byte."""
    empty_member = gzip.compress(b"", mtime=0)
    for batch in batches:
        for chunk in slice_by_bytes(batch["payload"], _BATCH_BYTES):
            records = map(_serialize_record, batch[chunk].to_pylist())
            members = (gzip.compress(record, level, mtime=0) for record in records)
            # A member ends with the high byte of its uncompressed size, nonzero at 16 MiB or more.
            rows = [
                (member + empty_member if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"value": pa.array(rows, pa.binary())})


def _serialize_record(record: dict) -> bytes:
    is_revisit = record["record_type"] == "revisit"
    record["payload_digest"] = f"sha1:{record['payload_digest']}"
    for name in ("url", "original_url") if is_revisit else ("url",):
        record[name] = quote(record[name] or _PLACEHOLDER_URL, safe=_URI_SAFE_CHARS)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if not is_revisit:
        block += b"\r\nContent-Length: %d" % len(record["payload"])
    block += _DOUBLE_CRLF + record["payload"]
    headers = {header: record[name] for name, header in _HEADERS.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{header}: {value}" for header, value in headers.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file from the rows produced by Spark's text reader."""

    def __init__(self, chunks: Iterator[bytes]):
        self._parts = chunks
        self._rest = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest and (chunk := next(self._parts, None)) is not None:
            self._rest = memoryview(_MAGIC + chunk)
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _parse_archives(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (path.as_py(), chunk)
        for batch in batches
        for path, chunk in zip(*batch.columns)
    )
    buffer, buffered_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(
            _ReassembledStream(chunk.as_py() for _, chunk in file_chunks)
        )
        for record in _iter_records(stream, path):
            buffer.append(record if with_payloads else record | {"payload": None})
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _iter_records(stream: io.BufferedReader, path: str) -> Iterator[dict]:
    for line in stream:
        if not line.strip():
            continue
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not line.startswith(_MAGIC) or not length.isdecimal():
            raise ValueError(f"{path} holds something that is not a WARC record")
        block = stream.read(int(length))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(
                f"{path} holds a record that does not end at its stated length"
            )
        record = {
            name: headers.get(header.lower()) for name, header in _HEADERS.items()
        }
        expected_digest = (record["payload_digest"] or "").upper().removeprefix("SHA1:")
        if record["record_type"] == "revisit":
            yield record | {"payload_digest": expected_digest, "payload": b""}
        elif record["record_type"] == "response":
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
            digest = b32encode(hashlib.sha1(payload).digest()).decode()
            if len(expected_digest) == len(digest) and expected_digest != digest:
                raise ValueError(
                    f"{path} holds a payload that does not have its stated digest"
                )
            yield record | dict(
                payload_digest=digest, payload_bytes=len(payload), payload=payload
            )


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers
