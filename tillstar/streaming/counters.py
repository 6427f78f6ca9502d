"""Running counts of processed and rejected messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.record import BIGINT
from tillstar.model.table import Table
from tillstar.operators.numbering import running_totals
from tillstar.sources.locations import Location
from tillstar.streaming.cleaning import IS_ACCEPTED
from tillstar.streaming.replay import replay
from tillstar.streaming.runner import MESSAGE_FEED, Batch, Sink, Stream
from tillstar.streaming.sinks import message_table, read_feed_rows, table_sink
from tillstar.streaming.state import CheckpointedState, LiveResult, live_table

log = logging.getLogger(__name__)

PROGRESS_REPORT_INTERVAL = 100

_COUNTERS = Table(
    "counters", {"msg_offset": BIGINT, "processed": BIGINT, "errors": BIGINT}
)
TOTALS = live_table("message_totals", _COUNTERS.columns)
PROGRESS = message_table("message_progress", _COUNTERS.columns)


def totals_sink(stream: Stream) -> Sink:
    """Build a sink that logs batch counts and updates the running totals in ``message_totals``."""
    state = CheckpointedState(stream, _COUNTERS)
    result = LiveResult(stream, TOTALS)

    def update_totals(batch: Batch) -> None:
        last_offset = batch.span.last if batch.span else "NULL"
        totals = state.after(batch.number - 1).selectExpr(
            f"greatest(max(msg_offset), bigint({last_offset})) AS msg_offset",
            f"coalesce(max(processed), 0) + {batch.processed} AS processed",
            f"coalesce(max(errors), 0) + {batch.errors} AS errors",
        )
        state.save(batch.number, totals.filter("msg_offset IS NOT NULL"))
        result.show(state.after(batch.number))
        log.info(
            "batch %d: %d processed, %d errors",
            batch.number,
            batch.processed,
            batch.errors,
        )

    return update_totals


def keep_progress(stream: Stream) -> DataStreamWriter:
    """Update the totals and append a row to ``message_progress`` every 100 accepted messages."""
    state = CheckpointedState(stream, _COUNTERS)

    def build_progress(batch: Batch) -> DataFrame:
        _, processed, errors = state.after(batch.number - 1).first() or (None, 0, 0)
        flags = batch.messages.selectExpr("msg_offset", f"{IS_ACCEPTED} AS ok")
        return (
            running_totals(flags, ["msg_offset"], good="int(ok)", bad="int(NOT ok)")
            .selectExpr(
                "*", f"good + {processed} AS processed", f"bad + {errors} AS errors"
            )
            .filter(f"ok AND processed % {PROGRESS_REPORT_INTERVAL} = 0")
        )

    return stream.into(
        totals_sink(stream), table_sink(stream, PROGRESS, build_progress), fields=()
    )


def stream_progress_counters(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return the counts at every 100th accepted message and at the end."""
    warehouse = replay(spark, source, keep_progress, target, checkpoint, feed)
    progress, final = (
        read_feed_rows(warehouse, table, feed).selectExpr(
            f"'{kind}' AS report_kind", *_COUNTERS.columns
        )
        for kind, table in (("progress", PROGRESS), ("final", TOTALS))
    )
    return progress.union(final)
