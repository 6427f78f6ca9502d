"""Tests for WARC archiving and deduplication. The pages and corrupt archives here are synthetic."""

import gzip
import hashlib
import zlib
from base64 import b32encode
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from tests.llm.support import sort_nulls_first, make_pages_df, read_table_rows
from tests.support.spark import collect_rows
from tillstar.errors import BadInputError
from tillstar.llm.jobs import page_archive
from tillstar.llm.revisits import archive_pages, deduplicate_archives, read_captures

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\0WARC/\r\n"
EDGE_CASE_PAGES = [
    (7, "https://a.example/7", WARC_LIKE_PAYLOAD),
    (-2, "https://a.example/a b\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "https://a.example/4", ""),
    (5, "https://a.example/5", "twice"),
    (5, "https://a.example/5", "twice"),
]


def compute_digest(payload):
    return b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(folder):
    """Yield the WARC headers and content block of each gzip member in the folder's archives."""
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header_bytes.decode("ascii").split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert decompressor.eof and version == "WARC/1.1"
            assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            yield headers, block[:-4]


def make_external_record(record_type, url, payload, stated=None):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + (payload if record_type == "response" else b"")
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{url}>\r\n"
        f"WARC-Target-URI:\r\n {url}\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Payload-Digest: sha1:{compute_digest(stated or payload)}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_sample_round_trips_with_expected_digests(spark, sample):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_table_rows(sample, "pages", "page_id", "html")):
        first_id = first_id_by_html.setdefault(html, page_id)
        payload = html.encode()
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), compute_digest(payload), *type_and_reference)
        )
    assert collect_rows(page_archive(spark, sample)) == expected


def test_edge_case_pages_round_trip_as_valid_warc_records(
    spark, tmp_path, no_broadcasts
):
    folder = tmp_path / "out [1]"
    captured_at = datetime(2024, 3, 5, tzinfo=timezone.utc)
    archive_pages(
        make_pages_df(spark, EDGE_CASE_PAGES).repartition(3),
        str(folder),
        captured_at=captured_at,
    )
    captures = read_captures(spark, str(folder))
    original_ids = [-2, None, -2, None, 3, None, None]
    expected = [
        (n, first_id, (html or "").encode())
        for (n, _, html), first_id in zip(EDGE_CASE_PAGES, original_ids)
    ]
    assert collect_rows(
        captures, "page_id", "refers_to", "payload"
    ) == sort_nulls_first(expected)

    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in read_gzip_members(folder)
    }
    assert len(records) == 6
    for headers, block in records.values():
        assert headers["WARC-Date"] == "2024-03-05T00:00:00Z"
        if headers["WARC-Type"] == "revisit":
            assert (
                block.endswith(b"utf-8\r\n\r\n")
                and "identical" in headers["WARC-Profile"]
            )
            original_headers, block = records[headers["WARC-Refers-To"]]
            assert (
                original_headers["WARC-Target-URI"]
                == headers["WARC-Refers-To-Target-URI"]
            )
        payload = block.partition(b"\r\n\r\n")[2]
        assert headers["WARC-Payload-Digest"] == f"sha1:{compute_digest(payload)}"


def test_deduplicates_large_payloads_and_skips_those_below_min_bytes(spark, tmp_path):
    html_expr = "repeat('ab', if(id < 2, 9000000, 1)) AS html"
    pages_df = spark.range(4, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", html_expr
    )
    archive_pages(pages_df, str(tmp_path / "out"), min_bytes=3)
    captures = read_captures(spark, str(tmp_path / "out"), with_payloads=False)
    assert collect_rows(captures, "page_id", "record_type", "payload_bytes") == [
        (0, "response", 18_000_000),
        (1, "revisit", 18_000_000),
        (2, "response", 2),
        (3, "response", 2),
    ]


def test_external_archives_are_resolved_and_deduplicated(spark, tmp_path):
    input_folder = tmp_path / "in"
    output_folder = str(tmp_path / "out")
    input_folder.mkdir()
    first_archive = make_external_record("request", "r", b"") + make_external_record(
        "revisit", "a", b"\xff"
    )
    (input_folder / "1.warc.gz").write_bytes(gzip.compress(first_archive))
    with pytest.raises(BadInputError, match="<urn:x:a> has no response"):
        deduplicate_archives(spark, str(input_folder), output_folder)

    second_archive = b"".join(
        make_external_record("response", url, b"\xff") for url in "bc"
    )
    (input_folder / "2.warc.gz").write_bytes(gzip.compress(second_archive))
    deduplicate_archives(spark, str(input_folder), output_folder)
    assert collect_rows(
        read_captures(spark, output_folder), "url", "record_type", "payload", "date"
    ) == [
        (url, record_type, b"\xff", "2020-01-02T03:04:05Z")
        for url, record_type in zip("abc", ["response", "revisit", "revisit"])
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_external_record("response", "a", b"text")[:-6], "stated length"),
        (
            make_external_record("response", "a", b"text", stated=b"other"),
            "stated digest",
        ),
        (b"<html>", "not a WARC record"),
    ],
    ids=["cut off", "changed", "no archive"],
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, content, complaint):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match=f"bad.warc.gz holds .*{complaint}"):
        read_captures(spark, str(tmp_path))
