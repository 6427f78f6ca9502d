"""Composable sinks for streaming jobs. Each creates its tables if they do not exist."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DataType

from tillstar.model.record import BIGINT, TEXT
from tillstar.model.star import DIGEST, FEED, POSITION, STAR_TABLES, Dimension
from tillstar.model.table import Table
from tillstar.operators.appending import FeedAppender
from tillstar.operators.members import MemberInserter
from tillstar.operators.star_loader import StarLoader
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.cleaning import IS_ACCEPTED
from tillstar.streaming.runner import Batch, CheckedSink, Sink, Stream

MAX_REASON_LENGTH = 100


def message_table(name: str, columns: Mapping[str, DataType]) -> Table:
    """Define a table with at most one row per message, keyed by feed and offset."""
    key_columns = {FEED: TEXT, "msg_offset": BIGINT}
    return Table(name, {**key_columns, **columns, DIGEST: BIGINT}, optional=(DIGEST,))


QUARANTINE = message_table(
    "message_quarantine", {"outcome": TEXT, "reason": TEXT, "payload": TEXT}
)
OUTCOMES = message_table(
    "message_outcomes", {"outcome": TEXT, "record_id": TEXT, "status_line": TEXT}
)
REDRIVES = Table(
    "message_redrives",
    {"msg_offset": BIGINT, "recovered": BooleanType(), "reason": TEXT, FEED: TEXT},
    partition_by=(FEED,),
)


def read_feed_rows(warehouse: Warehouse, table: Table, feed: str) -> DataFrame:
    """Read one feed's rows from a table, dropping the load metadata columns."""
    return warehouse.read(table).filter(col(FEED) == feed).drop(FEED, DIGEST)


def get_quarantined_messages(warehouse: Warehouse, feed: str) -> DataFrame:
    """Return the feed's rejected messages, excluding those recovered by a redrive."""
    rejected = read_feed_rows(warehouse, QUARANTINE, feed)
    if not warehouse.exists(REDRIVES):
        return rejected
    recovered = read_feed_rows(warehouse, REDRIVES, feed).filter("recovered")
    return rejected.join(recovered, "msg_offset", "left_anti")


def table_sink(
    stream: Stream, table: Table, transform: Callable[[Batch], DataFrame]
) -> Sink:
    """Build a sink that appends rows derived from each batch, at most one per offset."""
    stream.target.create(table)
    appender = FeedAppender(stream.target, table, stream.feed, "msg_offset")

    def check_batch(batch: Batch) -> Batch:
        appender.check(batch.messages, batch.span)
        return batch

    return CheckedSink(
        check_batch, lambda batch: appender.append(transform(batch), batch.span)
    )


def quarantine_sink(stream: Stream) -> Sink:
    """Build a sink that stores each rejected message's raw payload and reason for later repair."""
    return table_sink(stream, QUARANTINE, lambda batch: batch.rejected)


def outcome_sink(stream: Stream) -> Sink:
    """Build a sink that writes one status line per message."""
    success_expr = "concat('OK: id=', coalesce(sent_id, 'None'))"
    failure_expr = f"concat('ERROR: ', left(reason, {MAX_REASON_LENGTH}))"
    columns = (
        "msg_offset",
        "outcome",
        f"if({IS_ACCEPTED}, sent_id, NULL) AS record_id",
        f"if({IS_ACCEPTED}, {success_expr}, {failure_expr}) AS status_line",
    )
    return table_sink(
        stream, OUTCOMES, lambda batch: batch.messages.selectExpr(*columns)
    )


def member_sink(stream: Stream, *dimensions: Dimension) -> Sink:
    """Build a sink that inserts new dimension members from accepted messages."""
    stream.target.create(*(dimension.table for dimension in dimensions))
    inserter = MemberInserter(stream.target, dimensions, stream.feed)
    return lambda batch: inserter.insert(batch.accepted)


def star_sink(stream: Stream) -> Sink:
    """Build a sink that adds new members to all six dimensions, then one fact per accepted message.

    A database target may reject a message, so it is loaded before the other sinks write, and they
    see that message as rejected. Pass this sink last so that their checks still run first.
    """
    stream.target.create(*STAR_TABLES)
    loader = StarLoader(stream.target, stream.feed)

    def check_batch(batch: Batch) -> Batch:
        loader.check(
            batch.messages.withColumnRenamed("msg_offset", POSITION), batch.span
        )
        return batch

    def check_and_load(batch: Batch) -> Batch:
        reasons = loader.load_unless_refused(check_batch(batch).accepted, batch.span)
        return batch.refusing(reasons, stream.log)

    if stream.target.may_refuse:
        return CheckedSink(check_and_load)
    return CheckedSink(
        check_batch,
        lambda batch: loader.load(batch.accepted, batch.accepted, batch.span),
    )
