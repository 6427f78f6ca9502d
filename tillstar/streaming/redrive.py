"""Reprocessing of messages quarantined only for overlong or out-of-range values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillstar.model.star import FEED, POSITION, STAR_TABLES
from tillstar.operators.appending import PositionRange
from tillstar.operators.star_loader import StarLoader, facts_with
from tillstar.runtime import cached
from tillstar.sources.locations import Location
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.cleaning import IS_ACCEPTED, validate_messages
from tillstar.streaming.replay import replay
from tillstar.streaming.runner import MESSAGE_FEED, reason_by_offset
from tillstar.streaming.sinks import QUARANTINE, REDRIVES, read_feed_rows
from tillstar.streaming.star import keep_star

_SALE_COLUMNS = ("buyer_id", "item_id", "quantity_sold", "total_amount")
_MEMBER_LABEL_COLUMNS = ("buyer_postal_code", "item_name", "full_date")


def redrive(target: Warehouse, feed: str = MESSAGE_FEED) -> None:
    """Repair the feed's quarantined messages and load those that then pass validation.

    Overlong text is truncated and out-of-range numbers become null. Existing dimension members are
    never updated. The quarantine retains every payload; ``message_redrives`` records which messages
    were recovered and why the others failed, including rejections by the target. Reruns are
    idempotent.
    """
    target.require(*STAR_TABLES, QUARANTINE)
    with cached(
        validate_messages(read_feed_rows(target, QUARANTINE, feed), repair=True)
    ) as validated:
        sales = validated.filter(IS_ACCEPTED).withColumn(POSITION, col("msg_offset"))
        rejections = StarLoader(target, feed).load_unless_refused(
            sales, PositionRange.of(sales, POSITION)
        )
        reason = coalesce("reason", reason_by_offset(rejections))
        columns = {"recovered": reason.isNull(), "reason": reason, FEED: lit(feed)}
        target.create(REDRIVES)
        target.replace_partitions(REDRIVES, validated.withColumns(columns))


def quarantine_redrive(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream into a star schema, redrive its quarantine, and return each retried message."""
    warehouse = replay(spark, source, keep_star, target, checkpoint, feed)
    redrive(warehouse, feed)
    facts = facts_with(warehouse, _MEMBER_LABEL_COLUMNS).filter(col(FEED) == feed)
    facts = facts.selectExpr(
        f"{POSITION} AS msg_offset", *_SALE_COLUMNS, *_MEMBER_LABEL_COLUMNS
    )
    return (
        read_feed_rows(warehouse, REDRIVES, feed)
        .drop("reason")
        .join(facts, "msg_offset", "left")
    )
