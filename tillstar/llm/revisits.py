"""Deduplicated web archives: each payload is stored once, and duplicates become revisit records.

Only headers are shuffled by payload digest to find each payload's original capture. The originals
of duplicated payloads are then joined to the captures, using a broadcast join if they are small
enough and salting hot digests otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    isnull,
    length,
    lit,
    lpad,
    md5,
    min_by,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from tillstar.errors import BadInputError
from tillstar.llm.frames import materialize, utf8
from tillstar.llm.warc_files import read_records, write_records
from tillstar.operators.joins import lookup
from tillstar.runtime import scratch_folder

_DIGEST_KEY = ["payload_digest"]
# The base32hex alphabet that Spark's conv() emits, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` to a new directory of ``.warc.gz`` files.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Among identical payloads of at
    least ``min_bytes``, the smallest ``page_id`` becomes the response and the rest become revisits.
    Null ids sort last, and ties are broken by URL. Exact duplicate rows are written as identical
    records. URLs are percent-encoded where needed, and a missing one becomes ``about:blank``. Other
    columns are ignored, and an empty table produces archives with no records.
    """
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = lit(capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date")
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    captures = pages.select(page_id, url, date, utf8("html").alias("payload"))
    _write_deduplicated(captures, output_dir, min_bytes)


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_bytes: int = 0
) -> None:
    """Rewrite the archives in ``input_dir`` with new headers and deduplicated payloads.

    Captures keep their page id, URL and date. Raises ``BadInputError`` before anything is written
    if a revisit has no matching response in ``input_dir``.
    """
    with scratch_folder(spark, "revisits") as scratch:
        captures = _resolve_revisits(read_records(spark, input_dir), scratch)
        if (
            orphans := captures.filter("payload_bytes IS NULL")
            .select("record_id")
            .take(1)
        ):
            raise BadInputError(
                f"the revisit {orphans[0].record_id} has no response in {input_dir}"
            )
        _write_deduplicated(
            captures.select("page_id", "url", "date", "payload"), output_dir, min_bytes
        )


def read_captures(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per record, joining each revisit to the first response with its payload digest.

    A revisit takes ``payload`` and ``payload_bytes`` from that response, and ``refers_to`` holds
    the response's page id. All three are null if the archives contain no matching response.
    """
    return _resolve_revisits(read_records(spark, input_dir, with_payloads))


def _capture_order() -> Column:
    return struct(
        isnull("page_id").alias("has_no_id"), "page_id", "date", "url", "record_id"
    )


def _resolve_revisits(records: DataFrame, scratch: str | None = None) -> DataFrame:
    records = materialize(
        records.withColumn("page_id", col("page_id").try_cast("long")), scratch
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )
    content = struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    revisit_digests = materialize(revisits.select(*_DIGEST_KEY).distinct(), scratch)
    originals = (
        lookup(
            responses,
            revisit_digests,
            _DIGEST_KEY,
            spread_by="record_id",
            how="left_semi",
        )
        .groupBy(*_DIGEST_KEY)
        .agg(min_by(content, _capture_order()).alias("original"))
        .select(*_DIGEST_KEY, "original.*")
    )
    resolved = lookup(
        revisits, materialize(originals, scratch), _DIGEST_KEY, spread_by="record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_deduplicated(captures: DataFrame, output_dir: str, min_bytes: int) -> None:
    captures = _with_fresh_headers(captures)
    with scratch_folder(captures.sparkSession, "revisits") as scratch:
        is_eligible = (length("payload") >= min_bytes).alias("is_eligible")
        headers = captures.select(
            *_DIGEST_KEY, is_eligible, _capture_order().alias("capture")
        )
        headers = materialize(headers, scratch)
        originals = (
            headers.filter("is_eligible")
            .groupBy(*_DIGEST_KEY)
            .agg(F.min("capture").alias("original"), count("*").alias("n_captures"))
            .filter("n_captures > 1")
        )
        joined = lookup(
            captures,
            materialize(originals, scratch),
            _DIGEST_KEY,
            spread_by="record_id",
            keys_from=headers,
        )
        is_revisit = col("record_id") != col("original.record_id")
        columns = {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "original_id": when(is_revisit, col("original.record_id")),
            "original_url": when(is_revisit, col("original.url")),
            "original_date": when(is_revisit, col("original.date")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
        write_records(joined.withColumns(columns), output_dir)


def _with_fresh_headers(captures: DataFrame) -> DataFrame:
    """Add the base32 SHA-1 ``payload_digest``, and a name-based UUID as ``record_id``."""
    # Each group of 10 hex digits is 40 bits, which converts to 8 base32 digits.
    groups = (conv(substring("sha1", start, 10), 16, 32) for start in (1, 11, 21, 31))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    name_hash = md5(to_json(struct("page_id", "date", "url", "sha1")))
    uuid = regexp_replace(
        name_hash, "(.{8})(.{4}).(...).(...)(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return (
        captures.withColumn("sha1", sha1("payload"))
        .withColumns(
            {
                "payload_digest": translate(
                    digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET
                ),
                "record_id": uuid,
            }
        )
        .drop("sha1")
    )
