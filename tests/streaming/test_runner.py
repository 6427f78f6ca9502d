from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.rows import make_message, messages
from tests.support.spark import collect_rows, get_shuffle_file_sizes, collect_values
from tillstar.errors import ConfigurationError
from tillstar.model.star import BUYER, FACTS, VENDOR
from tillstar.plans.quality.repairs import star_compaction
from tillstar.sources.catalog import CatalogWarehouse
from tillstar.sources.database import DatabaseWarehouse
from tillstar.sources.messages import MESSAGES
from tillstar.sources.warehouse import ParquetWarehouse
from tillstar.streaming.aggregates import keep_top_item_names
from tillstar.streaming.counters import PROGRESS, TOTALS, keep_progress, totals_sink
from tillstar.streaming.records import keep_unique_messages
from tillstar.streaming.replay import replay_messages
from tillstar.streaming.sinks import OUTCOMES, QUARANTINE, member_sink
from tillstar.streaming.star import keep_star, stream_star_load


def make_offset_collector(batches):
    return lambda stream: stream.into(
        lambda batch: batches.append(collect_values(batch.messages, "msg_offset"))
    )


def test_replay_processes_unordered_table_in_offset_order(spark, target):
    batches = []
    messages_df = messages(spark, [make_message()] * 9).repartition(4)
    replay_messages(messages_df, make_offset_collector(batches), target, min_segments=3)
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


def test_replay_resumes_from_checkpoint_after_failure(spark, target, tmp_path):
    def fail_in_second_batch(stream):
        return stream.into(lambda batch: 1 / (1 - batch.number))

    checkpoint = str(tmp_path / "backfill")
    batches = []
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        replay_messages(
            messages(spark, ["{}"] * 9), fail_in_second_batch, target, checkpoint, 3
        )
    replay_messages(
        messages(spark, ["{}"] * 10),
        make_offset_collector(batches),
        target,
        checkpoint,
        1,
    )
    assert batches == [[3, 4, 5], [6, 7, 8, 9]]


def test_clean_load_rejects_existing_checkpoint(spark, source, target, tmp_path):
    (tmp_path / "used" / "position").mkdir(parents=True)
    with pytest.raises(ConfigurationError, match="new checkpoint"):
        stream_star_load(spark, source, target, str(tmp_path / "used"), clean=True)


def test_backlog_is_split_into_batches_with_observed_metrics(spark, stream):
    for offset, payload in enumerate([make_message(), "{}"]):
        stream.log.publish(messages(spark, [payload], start=offset))
    batches = []
    query = replace(stream, log=replace(stream.log, files_per_batch=1)).start(
        make_offset_collector(batches)
    )
    query.awaitTermination()
    assert batches == [[0], [1]]
    counts = [progress.observedMetrics["messages"] for progress in query.recentProgress]
    assert [(row.processed, row.errors) for row in counts] == [(1, 0), (0, 1)]


@pytest.mark.parametrize("kind", ["catalog", "database"])
def test_stream_reads_its_own_writes_in_any_warehouse(spark, kind):
    warehouse = DatabaseWarehouse.in_process(spark)
    if kind == "catalog":
        warehouse = CatalogWarehouse(spark, f"shop_{uuid4().hex}")

    def write_vendors_and_totals(stream):
        return stream.into(member_sink(stream, VENDOR), totals_sink(stream))

    messages_df = messages(spark, [make_message(vendor_name=name) for name in "BBAB"])
    replay_messages(messages_df, write_vendors_and_totals, warehouse)
    assert collect_rows(warehouse.read(VENDOR.table), "vendor_id", "vendor_name") == [
        (1, "B"),
        (2, "A"),
    ]
    assert collect_rows(warehouse.read(TOTALS), "processed", "errors") == [(4, 0)]


def test_stream_resumes_on_compacted_star_schema(spark, stream, tmp_path):
    stream.log.publish(messages(spark, ["{}", make_message(vendor_name="B")], start=-1))
    stream.run(keep_star)
    compacted = ParquetWarehouse(spark, str(tmp_path / "compacted"))
    star_compaction(spark, stream.target, compacted)

    stream.log.publish(
        messages(spark, [make_message(vendor_name=name) for name in "AB"], start=1)
    )
    replace(stream, target=compacted).run(keep_star)
    assert collect_values(compacted.read(FACTS), "trans_id") == [1, 2, 3]
    assert collect_rows(compacted.read(VENDOR.table), "vendor_id", "vendor_name") == [
        (1, "B"),
        (2, "A"),
    ]
    assert collect_rows(compacted.read(TOTALS), "processed", "errors") == [(3, 1)]
    assert collect_values(compacted.read(QUARANTINE), "payload") == ["{}"]
    assert collect_values(compacted.read(OUTCOMES), "msg_offset") == [-1, 0, 1, 2]


def test_different_log_with_reused_offsets_requires_new_feed(spark, source, target):
    source.overwrite(MESSAGES, messages(spark, ["{}"]))
    stream_star_load(spark, source, target)
    source.overwrite(MESSAGES, messages(spark, [make_message()]))
    with pytest.raises(StreamingQueryException, match="position 0 of feed messages"):
        stream_star_load(spark, source, target)
    assert target.read(BUYER.table).isEmpty()
    assert collect_values(
        stream_star_load(spark, source, target, feed="web shop"), "msg_offset"
    ) == [0]


@pytest.mark.parametrize("job", [keep_unique_messages, keep_top_item_names])
def test_batch_shuffle_size_does_not_grow_with_history(spark, stream, job):
    messages_df = messages(
        spark, (make_message(item_id=n + 1, item_name=uuid4().hex) for n in range(2000))
    )
    shuffle_bytes, seen_files = [], set()

    def measure_batch():
        catch_up()
        sizes = get_shuffle_file_sizes(spark)
        shuffle_bytes.append(sum(sizes[name] for name in sizes.keys() - seen_files))
        seen_files.update(sizes)

    with stream.running(job) as catch_up:
        replace(stream.log, min_segments=20, after_segment=measure_batch).publish(
            messages_df
        )
    # The first value includes the publisher's shuffle, and Spark may delete files before we measure.
    assert len(shuffle_bytes) == 20
    assert 0 < max(shuffle_bytes[-5:]) < 1.25 * max(shuffle_bytes[1:8])


def test_batches_are_cached_uncompressed_without_changing_caller_session(spark, stream):
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    conf_values = []

    def record_conf(batch):
        conf_values.append(
            (batch.messages.sparkSession.conf.get(conf_key), spark.conf.get(conf_key))
        )

    stream.log.publish(messages(spark, [make_message()]))
    stream.run(lambda stream: stream.into(record_conf))
    assert conf_values == [("false", "true")]
