import os
from datetime import datetime

import pytest

from tests.support.rows import create_df, messages
from tests.support.spark import collect_rows, collect_values
from tillstar.errors import BadInputError, ConfigurationError
from tillstar.sources.messages import FolderLog
from tillstar.sources.topics import KafkaLog

KAFKA_SCHEMA = """partition int, offset bigint, timestamp timestamp, value binary,
    headers array<struct<key string, value binary>>"""


def test_segments_are_published_atomically_in_offset_order(spark, tmp_path):
    offset_snapshots = []
    log = FolderLog(
        spark,
        str(tmp_path),
        min_segments=3,
        after_segment=lambda: offset_snapshots.append(
            collect_values(log.read(), "msg_offset")
        ),
    )
    log.publish(messages(spark, ["Ёж"] * 30).repartition(4))
    assert offset_snapshots == [list(range(count)) for count in (10, 20, 30)]
    assert all(path.name.startswith("segment-") for path in tmp_path.iterdir())


def test_resumed_publisher_skips_published_messages(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    log.publish(messages(spark, ["a", None]))
    log.publish(log.unpublished(messages(spark, ["a", None, "a"])))
    assert collect_rows(log.read(), "msg_offset", "payload") == [
        (0, "a"),
        (1, None),
        (2, "a"),
    ]
    with pytest.raises(BadInputError, match="position 1 .* another record"):
        log.unpublished(messages(spark, ["a", "b"]))


def test_rate_limited_stream_requires_file_mtimes_in_offset_order(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path), min_segments=2, files_per_batch=1)
    log.publish(messages(spark, "ab"))
    log.stream()
    for path in tmp_path.glob("*/*.parquet"):
        os.utime(path, (0, 0))
    with pytest.raises(ConfigurationError, match="not dated in offset order"):
        log.stream()


def test_kafka_publish_sends_ordered_batches_with_position_headers(spark, monkeypatch):
    log = KafkaLog(spark, "broker.example:9092", "sales")
    sent_batches = []
    monkeypatch.setattr("tillstar.sources.topics._RANGE_BYTES", 100)
    monkeypatch.setattr(
        log, "send", lambda records_df: sent_batches.append(records_df.collect())
    )
    log.publish(messages(spark, "abcdef", start=7).repartition(4))
    assert ["".join(record.value for record in batch) for batch in sent_batches] == [
        "abc",
        "def",
    ]

    with_resends = enumerate(sent_batches[0] + sent_batches[0] + sent_batches[1])
    kafka_df = create_df(
        spark,
        KAFKA_SCHEMA,
        ((p, n, None, v.encode(), h) for n, (p, v, h) in with_resends),
    )
    monkeypatch.setattr(
        log, "arrivals", lambda streaming: KafkaLog.as_messages(kafka_df)
    )
    assert collect_rows(log.read(), "msg_offset", "payload") == list(
        enumerate("abcdef", 7)
    )


def test_kafka_message_offsets_are_unique_and_preserve_order_within_partition(spark):
    timestamp = datetime(2024, 3, 5)
    kafka_df = create_df(
        spark,
        KAFKA_SCHEMA,
        [
            (0, 1, timestamp, None),
            (1, 0, timestamp, "Ёж".encode()),
            (0, 0, timestamp, b"{}"),
        ],
    )
    assert collect_rows(KafkaLog.as_messages(kafka_df), "msg_offset", "payload") == [
        (0, "{}"),
        (1, "Ёж"),
        (KafkaLog.MAX_PARTITIONS, None),
    ]


def test_kafka_reader_uses_earliest_offsets_and_custom_options(spark):
    log = KafkaLog(spark, "broker.example:9092", "sales", {"maxOffsetsPerTrigger": "9"})
    assert log.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "9",
    }
