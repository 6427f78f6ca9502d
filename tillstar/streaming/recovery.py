"""A recovery drill for the streaming load, used to validate new storage before relying on it."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.star import DIMENSIONS, FACTS
from tillstar.operators.measures import aggregate_sales
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.messages import MESSAGES
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.replay import backfill_stream
from tillstar.streaming.runner import MESSAGE_FEED, Batch, Stream
from tillstar.streaming.sinks import QUARANTINE, star_sink
from tillstar.streaming.star import keep_star

_INJECTED_FAILURE_MESSAGE = "planned stop of the recovery drill"
_REPLAYED_FILES_PER_CORE = 4


def _fail_mid_batch(stream: Stream) -> DataStreamWriter:
    """Write the dimension and fact rows of half a batch, then fail before Spark can commit it."""
    sink = star_sink(stream)

    def load_half_and_fail(batch: Batch) -> None:
        midpoint = (batch.span.first + batch.span.last) // 2
        sink(
            sink.admit(
                replace(
                    batch, messages=batch.messages.filter(f"msg_offset <= {midpoint}")
                )
            )
        )
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    return stream.into(load_half_and_fail)


def run_recovery_drill(
    messages: DataFrame, warehouse: Warehouse, feed: str = MESSAGE_FEED
) -> None:
    """Load the messages with an injected failure; the result must match an uninterrupted run.

    The load commits one batch and fails partway through the next, with input still pending. It
    then resumes from its checkpoint. Finally, the full log is replayed to simulate checkpoint loss.
    """
    with backfill_stream(warehouse, min_segments=3, feed=feed) as stream:
        segments = stream.log.publish_gradually(messages)
        next(segments, None)
        stream.run(keep_star)
        next(segments, None)
        try:
            stream.run(_fail_mid_batch)
        except StreamingQueryException as exc:
            if _INJECTED_FAILURE_MESSAGE not in str(exc):
                raise

        with stream.running(keep_star) as catch_up:
            for _ in segments:
                catch_up()

        cores = warehouse.spark.sparkContext.defaultParallelism
        replay_log = replace(
            stream.log, files_per_batch=cores * _REPLAYED_FILES_PER_CORE
        )
        Stream(replay_log, warehouse, f"{stream.checkpoint}-replay", feed).run(
            keep_star
        )


def stream_star_restart(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stop, resume and replay the streaming load, and return the control totals of its tables."""
    warehouse = open_target(spark, target, "recovery-drill")
    run_recovery_drill(open_warehouse(spark, source).read(MESSAGES), warehouse, feed)

    fact_totals = aggregate_sales(warehouse.read(FACTS)).selectExpr(
        "'fact_sales' AS table_name",
        "order_count AS row_count",
        "total_quantity",
        "total_revenue AS total_amount",
    )
    dimension_tables = {
        f"dim_{dimension.entity}": dimension.table for dimension in DIMENSIONS
    }
    row_counts = (
        warehouse.read(table).selectExpr(f"'{name}'", "count(*)", "NULL", "NULL")
        for name, table in (dimension_tables | {"quarantine": QUARANTINE}).items()
    )
    return reduce(DataFrame.union, row_counts, fact_totals)
