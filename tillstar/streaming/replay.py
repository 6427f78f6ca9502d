"""Backfills that replay a stored message table through a streaming job in offset order.

A table is unordered and may be far too large for one micro-batch, so it is published to a log in
segments of consecutive offsets. Each segment is published once the job has processed the last one.

With a ``checkpoint`` folder, a backfill persists the log and the job's position there, and the next
run resumes with the unprocessed messages. Without one, it starts from the first message.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ConfigurationError
from tillstar.runtime import scratch_folder
from tillstar.sources import files
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.messages import MESSAGES, FolderLog
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import MESSAGE_FEED, Job, Stream

# Ensure that even a small test run carries state across batches, as a full backfill does.
MIN_SEGMENTS = 2


@contextmanager
def backfill_stream(
    target: Warehouse,
    checkpoint: str | None = None,
    min_segments: int = MIN_SEGMENTS,
    feed: str = MESSAGE_FEED,
) -> Iterator[Stream]:
    """Yield a stream from a dedicated log into the target.

    Without ``checkpoint``, the log and stream state are temporary and last only for the block.
    """
    folder_ctx = (
        nullcontext(checkpoint)
        if checkpoint
        else scratch_folder(target.spark, "replay")
    )
    with folder_ctx as folder:
        log = FolderLog(target.spark, files.join(folder, "log"), min_segments)
        yield Stream(log, target, files.join(folder, "position"), feed)


def replay_messages(
    messages: DataFrame,
    job: Job,
    target: Warehouse,
    checkpoint: str | None = None,
    min_segments: int = MIN_SEGMENTS,
    feed: str = MESSAGE_FEED,
) -> None:
    """Run the job over the messages. Its tables are created even if the input is empty."""
    with backfill_stream(target, checkpoint, min_segments, feed) as stream:
        pending = stream.log.unpublished(messages) if checkpoint else messages
        with stream.running(job) as catch_up:
            replace(stream.log, after_segment=catch_up).publish(pending)


def open_stream_target(
    spark: SparkSession, target: Location | None, checkpoint: str | None
) -> Warehouse:
    """Open the target warehouse. A checkpointed job needs an explicit target to resume into."""
    if checkpoint and target is None:
        raise ConfigurationError(
            "a checkpoint needs a target that the next run can go on filling"
        )
    return open_target(spark, target, "stream")


def replay(
    spark: SparkSession,
    source: Location,
    job: Job,
    target: Location | None,
    checkpoint: str | None,
    feed: str,
) -> Warehouse:
    """Run the job over the source's ``sale_messages`` and return the target warehouse."""
    warehouse = open_stream_target(spark, target, checkpoint)
    messages = open_warehouse(spark, source).read(MESSAGES)
    replay_messages(messages, job, warehouse, checkpoint, feed=feed)
    return warehouse
