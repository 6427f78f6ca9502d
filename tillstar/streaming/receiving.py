"""Ingestion from a topic with at-least-once delivery into a deduplicated message log."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions import json_text
from tillstar.operators.survivors import first_per_key
from tillstar.plans.loads.publishing import publish_exports
from tillstar.runtime import cached
from tillstar.sources import files
from tillstar.sources.locations import open_target
from tillstar.sources.messages import FolderLog
from tillstar.sources.topics import ARRIVALS, FolderTopic, Topic

_SPOT_CHECK_KEYS = ("id", "sale_customer_id", "sale_total_price")


def ingest_topic(topic: Topic, log: FolderLog, checkpoint: str) -> None:
    """Stream new topic messages into the log, keyed by their producer-assigned offsets.

    Deduplicates on ``msg_offset``, keeping the first delivery. Identical records with different
    offsets are all kept. Offsets are checked against the log itself, so redeliveries are detected
    across restarts.
    """

    def append_deduplicated(batch_df: DataFrame, _: int) -> None:
        with cached(
            first_per_key(batch_df, ["msg_offset"], "topic_offset")
        ) as deduplicated:
            log.publish(log.unpublished(deduplicated))

    writer = topic.arrivals(streaming=True).writeStream.foreachBatch(
        append_deduplicated
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def topic_publish_resume(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pattern: str = "*.csv",
    topic: str | None = None,
) -> DataFrame:
    """Publish exports to a topic, restart producer and consumer, and return the ingested messages.

    In this recovery drill, the producer fails after sending half of its messages, before recording
    any progress, and resends them on restart. ``topic`` is a folder that simulates a broker, by
    default inside ``target``. The consumer writes to ``sale_messages`` in ``target``, where
    ``published_files`` holds the counts.
    """
    warehouse = open_target(spark, target, "topic")
    log = FolderLog.inside(warehouse)
    checkpoint = files.join(warehouse.address, "receiver_position")
    topic_log = FolderLog(spark, topic or files.join(warehouse.address, "topic"))

    def inject_failure() -> None:
        raise InterruptedError

    with suppress(InterruptedError):
        failing_topic = FolderTopic(
            replace(topic_log, min_segments=2, after_segment=inject_failure)
        )
        publish_exports(folder, failing_topic, warehouse, pattern)
    ingest_topic(FolderTopic(topic_log), log, checkpoint)
    publish_exports(folder, FolderTopic(topic_log), warehouse, pattern)
    ingest_topic(FolderTopic(topic_log), log, checkpoint)

    values_expr = (
        f"inline(array({json_text.extract_text_values('payload', _SPOT_CHECK_KEYS)}))"
    )
    ingested = log.read(ARRIVALS)
    return ingested.selectExpr(
        "msg_offset AS message_no", "file_name", "topic_offset", values_expr
    )
