"""The message log protocol and an implementation backed by a folder of Parquet segments.

A log streams from its earliest message, with the columns ``msg_offset`` (unique and increasing),
``sent_at`` and ``payload``.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, octet_length
from pyspark.sql.types import TimestampNTZType

from tillstar.errors import ConfigurationError
from tillstar.model.record import BIGINT, TEXT
from tillstar.model.star import DIGEST
from tillstar.model.table import Table
from tillstar.operators.appending import PositionRange, drop_replayed_rows
from tillstar.sources import files
from tillstar.sources.warehouse import ParquetWarehouse, Warehouse

MESSAGES = Table(
    "sale_messages",
    {"msg_offset": BIGINT, "sent_at": TimestampNTZType(), "payload": TEXT},
)

MESSAGE_DIGEST = f"xxhash64(payload) AS {DIGEST}"

_MIN_FILE_BYTES = 2 * 1024**2
_MAX_FILE_BYTES = 128 * 1024**2
_MESSAGE_OVERHEAD_BYTES = 32


def payload_bytes(messages_df: DataFrame) -> int:
    message_bytes = coalesce(octet_length("payload"), lit(0)) + _MESSAGE_OVERHEAD_BYTES
    return messages_df.agg(F.sum(message_bytes)).first()[0] or 0


class MessageLog(Protocol):
    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Return the messages published so far as a batch DataFrame."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the log."""

    def unpublished(self, messages_df: DataFrame) -> DataFrame:
        """Filter out messages known to be in the log already, for use when resuming a run."""


@dataclass(frozen=True)
class FolderLog:
    """A message log stored as segments: folders of Parquet files with disjoint offset ranges.

    Segments are staged under a hidden name and then renamed, and each micro-batch reads all new
    segments, so consumers get complete segments in publish order. If renames are not atomic, as
    on most object stores, run consumers only between publishes.

    Each publish is split into at least ``min_segments`` segments of at most 128 MB per core, and
    ``after_segment`` is called after each is committed. A producer can bound the micro-batch size
    by waiting for the consumer in that callback. A consumer with a large backlog can set
    ``files_per_batch`` instead. Spark then reads files by modification time, which the producer
    sets in offset order; ``ConfigurationError`` is raised if the two orders no longer match.
    """

    spark: SparkSession
    folder: str
    min_segments: int = 1
    after_segment: Callable[[], None] | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        files.make_folder(self.spark, self.folder)

    @classmethod
    def inside(cls, warehouse: Warehouse) -> FolderLog:
        """Open the log stored alongside a Parquet warehouse's tables."""
        if not isinstance(warehouse, ParquetWarehouse):
            raise ConfigurationError(
                "a message log needs a folder, not a catalog or database"
            )
        return cls(warehouse.spark, files.join(warehouse.folder, MESSAGES.name))

    def stream(self, table: Table = MESSAGES) -> DataFrame:
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_batch:
            self._require_files_in_order()
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(files.escape_glob(self.folder), recursiveFileLookup=True)

    def read(self, table: Table = MESSAGES) -> DataFrame:
        """Read all published messages. ``table`` may declare extra columns the producer wrote."""
        reader = self.spark.read.schema(table.schema)
        return reader.parquet(files.escape_glob(self.folder), recursiveFileLookup=True)

    def publish(self, messages_df: DataFrame) -> None:
        for _ in self.publish_gradually(messages_df):
            if self.after_segment:
                self.after_segment()

    def publish_gradually(self, messages_df: DataFrame) -> Iterator[None]:
        """Stage all messages, then commit one segment per iteration."""
        total_bytes = payload_bytes(messages_df)
        num_cores = self.spark.sparkContext.defaultParallelism
        if not total_bytes:
            return
        num_segments = max(
            math.ceil(total_bytes / (num_cores * _MAX_FILE_BYTES)), self.min_segments
        )
        files_per_segment = min(
            math.ceil(total_bytes / (num_segments * _MIN_FILE_BYTES)), num_cores
        )
        staging_path = self._new_path("_incoming")
        try:
            messages_df.repartitionByRange(
                num_segments * files_per_segment, "msg_offset"
            ).write.parquet(staging_path)
            yield from self._reveal(staging_path, files_per_segment)
        finally:
            files.remove(self.spark, staging_path)

    def _reveal(self, staging_path: str, files_per_segment: int) -> Iterator[None]:
        names = (
            name
            for name in files.list_names(self.spark, staging_path)
            if name.startswith("part-")
        )
        sorted_names = sorted(names, key=lambda name: int(name.split("-")[1]))
        for start in range(0, len(sorted_names), files_per_segment):
            segment_path = files.join(staging_path, "segment")
            files.make_folder(self.spark, segment_path)
            for name in sorted_names[start : start + files_per_segment]:
                files.rename(
                    self.spark,
                    files.join(staging_path, name),
                    files.join(segment_path, name),
                )
                files.touch(
                    self.spark, files.join(segment_path, name), _next_millisecond()
                )
            files.rename(self.spark, segment_path, self._new_path("segment"))
            yield

    def unpublished(self, messages_df: DataFrame) -> DataFrame:
        if (offset_range := PositionRange.of(messages_df, "msg_offset")) is None:
            return messages_df
        in_range_df = self.read().filter(
            col("msg_offset").between(offset_range.first, offset_range.last)
        )
        incoming_df, existing_df = (
            df.selectExpr("*", MESSAGE_DIGEST) for df in (messages_df, in_range_df)
        )
        return drop_replayed_rows(
            incoming_df, existing_df, "msg_offset", self.folder
        ).drop(DIGEST)

    def _require_files_in_order(self) -> None:
        by_file = self.read().groupBy(
            "_metadata.file_path",
            col("_metadata.file_modification_time").alias("modified"),
        )
        ranges_df = by_file.agg(
            F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
        )
        # Spark may read files with equal modification times in any order, so assume the worst case.
        read_order = Window.orderBy("modified", desc("first"))
        is_out_of_order = lag("last").over(read_order) >= col("first")
        if (
            out_of_order_row := ranges_df.withColumn("is_late", is_out_of_order)
            .filter("is_late")
            .first()
        ):
            raise ConfigurationError(
                f"{out_of_order_row.file_path} is not dated in offset order; read the log in one batch, or"
                " backfill from it"
            )

    def _new_path(self, prefix: str) -> str:
        return files.join(self.folder, f"{prefix}-{uuid.uuid4().hex}")


def _next_millisecond() -> int:
    time.sleep(0.001)
    return time.time_ns() // 1_000_000
