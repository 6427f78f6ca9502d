"""Streaming load of messages into the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillstar.errors import ConfigurationError
from tillstar.model.star import (
    CALENDAR,
    DIMENSIONS,
    FEED,
    FINISHED_LOADS,
    OUTLET,
    POSITION,
    STAR_TABLES,
    VENDOR,
    WITHDRAWALS,
    typed_columns,
)
from tillstar.operators.members import with_surrogate_ids
from tillstar.operators.star_loader import facts_with
from tillstar.runtime import run_concurrently
from tillstar.sources import files
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.counters import TOTALS, totals_sink
from tillstar.streaming.replay import open_stream_target, replay
from tillstar.streaming.runner import MESSAGE_FEED, Sink, Stream
from tillstar.streaming.sinks import (
    OUTCOMES,
    QUARANTINE,
    REDRIVES,
    message_table,
    outcome_sink,
    quarantine_sink,
    star_sink,
    table_sink,
)

# Each message's outlet and vendor natural keys; a fact only links to its item's first vendor.
MESSAGE_MEMBERS = message_table(
    "message_members", typed_columns(*OUTLET.natural_key, *VENDOR.natural_key)
)

_SALE_COLUMNS = ("buyer_id", "agent_id", "item_id", "quantity_sold", "total_amount")
_MEMBER_LABEL_COLUMNS = (
    "buyer_email",
    "agent_email",
    "item_name",
    "vendor_name",
    "vendor_city",
    "outlet_name",
    "outlet_city",
    "outlet_phone",
    "full_date",
)


def reset_star_schema(warehouse: Warehouse) -> None:
    """Recreate the star schema and any existing audit tables, then verify the star tables exist."""
    audit_tables = (FINISHED_LOADS, WITHDRAWALS, QUARANTINE, REDRIVES, OUTCOMES, TOTALS)
    warehouse.recreate(*STAR_TABLES, *filter(warehouse.exists, audit_tables))
    warehouse.require(*STAR_TABLES)


def keep_star(stream: Stream, *more_sinks: Sink) -> DataStreamWriter:
    """Load accepted messages into the star schema, with a quarantine, status lines and totals.

    Dimension members are inserted on first occurrence and never updated. A rejected message creates
    no dimension or fact rows and never stops the stream.
    """
    factories = (quarantine_sink, outcome_sink, totals_sink, star_sink)
    sinks = run_concurrently(
        stream.target.spark, (partial(factory, stream) for factory in factories)
    )
    return stream.into(*more_sinks, *sinks)


def stream_star_load(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    clean: bool = False,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages into a star schema and return their facts joined to the dimensions.

    A temporary target always starts from an empty schema. An explicit ``target`` is reset only if
    ``clean`` is set, which drops its existing data.
    """
    warehouse = open_stream_target(spark, target, checkpoint)
    if clean or target is None:
        if checkpoint and any(files.list_names(spark, checkpoint)):
            raise ConfigurationError(
                "an empty star needs a new checkpoint, or it would miss sales"
            )
        reset_star_schema(warehouse)
    replay(spark, source, keep_star, warehouse, checkpoint, feed)
    facts = facts_with(warehouse, _MEMBER_LABEL_COLUMNS).filter(col(FEED) == feed)
    return facts.selectExpr(
        f"{POSITION} AS msg_offset", *_SALE_COLUMNS, *_MEMBER_LABEL_COLUMNS
    )


def _write_star_and_member_keys(stream: Stream) -> DataStreamWriter:
    return keep_star(
        stream, table_sink(stream, MESSAGE_MEMBERS, lambda batch: batch.accepted)
    )


def stream_stored_star_append(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream into a copy of the source star schema and report which members each message created.

    The report also includes the pre-existing surrogate keys of each message's outlet and vendor.
    """
    source_star = open_warehouse(spark, source)
    star = open_stream_target(spark, target, checkpoint)
    star.copy_from(source_star, *STAR_TABLES)
    replay(spark, source, _write_star_and_member_keys, star, checkpoint, feed)

    in_feed = col(FEED) == feed
    messages = (
        star.read(MESSAGE_MEMBERS)
        .filter(in_feed)
        .withColumnRenamed("msg_offset", POSITION)
    )
    report = with_surrogate_ids(messages, source_star, [OUTLET, VENDOR])
    for dimension in DIMENSIONS:
        flag = "new_day" if dimension is CALENDAR else f"new_{dimension.entity}"
        created = (
            star.read(dimension.table)
            .filter(in_feed)
            .selectExpr(POSITION, f"true AS {flag}")
        )
        report = report.join(created, POSITION, "left")
    flags = (
        "new_buyer",
        "new_agent",
        "new_item",
        "new_outlet",
        "new_vendor",
        "new_day",
    )
    return report.selectExpr(
        f"{POSITION} AS msg_offset",
        "outlet_id AS stored_outlet_id",
        "vendor_id AS stored_vendor_id",
        *(f"{flag} IS NOT NULL AS {flag}" for flag in flags),
    )
