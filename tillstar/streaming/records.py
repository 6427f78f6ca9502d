"""Cleaning, validation and deduplication jobs that emit at most one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.record import FIELD_NAMES
from tillstar.model.star import typed_columns
from tillstar.operators.appending import FeedAppender, PositionRange
from tillstar.operators.survivors import first_per_key
from tillstar.runtime import cached
from tillstar.sources.locations import Location
from tillstar.sources.messages import MESSAGE_DIGEST, MESSAGES
from tillstar.streaming.replay import replay
from tillstar.streaming.runner import MESSAGE_FEED, Stream
from tillstar.streaming.sinks import (
    OUTCOMES,
    message_table,
    read_feed_rows,
    outcome_sink,
    quarantine_sink,
    table_sink,
)

CLEAN_RECORDS = message_table("clean_records", typed_columns(*FIELD_NAMES))
UNIQUE_MESSAGES = message_table("unique_messages", MESSAGES.columns)


def keep_clean_records(stream: Stream) -> DataStreamWriter:
    """Append each accepted message as 50 cleaned, typed fields, and quarantine the others."""
    records_sink = table_sink(stream, CLEAN_RECORDS, lambda batch: batch.accepted)
    return stream.into(records_sink, quarantine_sink(stream))


def keep_outcomes(stream: Stream) -> DataStreamWriter:
    """Write each message's outcome and status line, and quarantine rejected messages."""
    return stream.into(outcome_sink(stream), quarantine_sink(stream), fields=())


def keep_unique_messages(stream: Stream) -> DataStreamWriter:
    """Deduplicate messages by payload, keeping the first no matter how late a duplicate arrives.

    Payloads are compared by SHA-256. Spark's state store holds only the hashes and identifies the
    new ones in each batch, so the work per batch does not grow with history.
    """
    stream.target.create(UNIQUE_MESSAGES)
    appender = FeedAppender(stream.target, UNIQUE_MESSAGES, stream.feed, "msg_offset")

    def append_deduplicated(df: DataFrame, _: int) -> None:
        with cached(df):
            messages = df.filter("is_new IS NULL")
            unseen_hashes = df.filter("is_new").select("sha256")
            offset_range = PositionRange.of(messages, "msg_offset")
            appender.check(messages, offset_range)
            deduplicated = first_per_key(messages, ["sha256"], "msg_offset")
            appender.append(
                deduplicated.join(unseen_hashes, "sha256", "left_semi"), offset_range
            )

    hash_expr = "coalesce(unhex(sha2(payload, 256)), X'') AS sha256"
    hashed = stream.log.stream().selectExpr("*", MESSAGE_DIGEST, hash_expr)
    # dropDuplicates keeps an arbitrary row within a batch, so use it only to identify new hashes.
    new_hashes = (
        hashed.select("sha256").dropDuplicates().selectExpr("sha256", "true AS is_new")
    )
    combined = hashed.unionByName(new_hashes, allowMissingColumns=True)
    return combined.writeStream.foreachBatch(append_deduplicated)


def stream_clean_records(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return the accepted ones as cleaned, typed records."""
    warehouse = replay(spark, source, keep_clean_records, target, checkpoint, feed)
    return read_feed_rows(warehouse, CLEAN_RECORDS, feed)


def stream_message_outcomes(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return the outcome and status line of each."""
    warehouse = replay(spark, source, keep_outcomes, target, checkpoint, feed)
    return read_feed_rows(warehouse, OUTCOMES, feed)


def stream_resend_dedup(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return them deduplicated by payload."""
    warehouse = replay(spark, source, keep_unique_messages, target, checkpoint, feed)
    deduplicated = read_feed_rows(warehouse, UNIQUE_MESSAGES, feed)
    return deduplicated.selectExpr(
        "msg_offset", "sent_at", "length(payload) AS payload_length"
    )
