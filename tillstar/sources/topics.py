"""Topics: message logs that assign their own offsets and cannot detect duplicates on write.

Delivery is at-least-once, since a resumed producer resends some messages. Each message carries
its producer-side position, which consumers read as ``msg_offset`` and use to deduplicate.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillstar.model.record import BIGINT, TEXT
from tillstar.model.table import Table
from tillstar.operators.numbering import get_max_value, number_rows
from tillstar.runtime import scratch_folder, materialize_to_parquet
from tillstar.sources.messages import MESSAGES, FolderLog, payload_bytes

ARRIVALS = Table(
    MESSAGES.name,
    {**MESSAGES.columns, "file_name": TEXT, "topic_offset": BIGINT},
    optional=("file_name",),
)

_STORED_ARRIVALS = Table(
    "topic", {**MESSAGES.columns, "file_name": TEXT, "message_no": BIGINT}
)
_RANGE_BYTES = 256 * 1024**2


class Topic(ABC):
    @abstractmethod
    def arrivals(self, streaming: bool) -> DataFrame:
        """Return all messages, including duplicates, with the ``ARRIVALS`` schema."""

    @abstractmethod
    def publish(self, messages_df: DataFrame) -> None:
        """Publish the messages in offset order."""

    def stream(self) -> DataFrame:
        return MESSAGES.conform(self.arrivals(streaming=True)).dropDuplicates(
            ["msg_offset"]
        )

    def read(self) -> DataFrame:
        return MESSAGES.conform(self.arrivals(streaming=False)).dropDuplicates(
            ["msg_offset"]
        )

    def unpublished(self, messages_df: DataFrame) -> DataFrame:
        return messages_df


class FolderTopic(Topic):
    """A topic backed by a ``FolderLog``, whose offsets serve as the topic offsets."""

    def __init__(self, log: FolderLog) -> None:
        self._log = log

    def arrivals(self, streaming: bool) -> DataFrame:
        df = (self._log.stream if streaming else self._log.read)(_STORED_ARRIVALS)
        offset_columns = {
            "topic_offset": col("msg_offset"),
            "msg_offset": col("message_no"),
        }
        return ARRIVALS.conform(df.withColumns(offset_columns))

    def publish(self, messages_df: DataFrame) -> None:
        outgoing_df = messages_df.withColumnRenamed("msg_offset", "message_no")
        last_offset = get_max_value(self._log.read(), "msg_offset", default=-1)
        self._log.publish(
            number_rows(outgoing_df, ["message_no"], "msg_offset", last_offset)
        )


class KafkaLog(Topic):
    """A Kafka topic of UTF-8 payloads. Requires the ``spark-sql-kafka-0-10`` package.

    Kafka only guarantees ordering within a partition, so messages are sent to partition 0, one
    bounded offset range at a time. Do not mix them in one topic with messages from other
    producers, which have no ``msg_offset`` header and fall back to broker offsets. ``options`` are
    passed to Spark's Kafka connector; set ``maxOffsetsPerTrigger`` to limit the micro-batch size.
    """

    MAX_PARTITIONS = 2**14

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def reader_options(self) -> dict[str, str]:
        """Return options that read from the earliest offset.

        Reads use at least one task per core, regardless of the topic's partition count.
        """
        return {
            "subscribe": self._topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
            **self._options,
        }

    @classmethod
    def as_messages(cls, kafka_df: DataFrame) -> DataFrame:
        """Map Kafka records to ``ARRIVALS``, encoding partition and offset as one unique number."""

        def header_expr(name: str) -> str:
            return f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"

        topic_offset_expr = f"offset * {cls.MAX_PARTITIONS} + partition"
        return ARRIVALS.conform(
            kafka_df.selectExpr(
                f"coalesce(try_cast({header_expr('msg_offset')} AS BIGINT), {topic_offset_expr}) AS msg_offset",
                "timestamp AS sent_at",
                "value AS payload",
                f"{header_expr('file_name')} AS file_name",
                f"{topic_offset_expr} AS topic_offset",
            )
        )

    def arrivals(self, streaming: bool) -> DataFrame:
        reader = self._spark.readStream if streaming else self._spark.read
        return self.as_messages(
            reader.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        num_ranges = max(math.ceil(payload_bytes(messages_df) / _RANGE_BYTES), 1)
        headers = ", ".join(
            f"struct('{name}' AS key, binary(string({name})) AS value)"
            for name in ("msg_offset", "file_name")
            if name in messages_df.columns
        )
        columns = ("0 AS partition", "payload AS value", f"array({headers}) AS headers")
        with scratch_folder(self._spark, "publish") as scratch:
            partitioned_df = messages_df.repartitionByRange(num_ranges, "msg_offset")
            partitioned_df = materialize_to_parquet(
                scratch, partitioned_df.withColumn("range_no", spark_partition_id())
            )
            for range_no in range(num_ranges):
                range_df = partitioned_df.filter(
                    col("range_no") == range_no
                ).repartition(1)
                self.send(
                    range_df.sortWithinPartitions("msg_offset").selectExpr(*columns)
                )

    def send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(
            topic=self._topic, **self._options
        ).save()
