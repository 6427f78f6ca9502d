"""End-to-end batch and streaming pipelines, from a folder of CSV exports to a report.

A failed stage raises, so downstream stages don't start. Every stage is idempotent, so a failed
pipeline can be recovered by rerunning it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.errors import ReconciliationError
from tillstar.model.star import FACTS, FEED, STAGING
from tillstar.plans.loads.intake import PUBLISHED_FILES
from tillstar.plans.loads.publishing import publish_exports
from tillstar.plans.loads.staging import stage_exports
from tillstar.plans.loads.star import load_new_rows
from tillstar.plans.reports.items import REVENUE_BY_ITEM_GROUP
from tillstar.plans.reports.periods import monthly_sales_count
from tillstar.plans.reports.refresh import refresh_marts
from tillstar.runtime import run_concurrently
from tillstar.sources import files
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.messages import FolderLog
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.replay import open_stream_target
from tillstar.streaming.runner import Stream
from tillstar.streaming.sinks import get_quarantined_messages
from tillstar.streaming.star import keep_star


def csv_to_marts_run(
    spark: SparkSession,
    folder: str,
    target: Location | None = None,
    marts: Location | None = None,
    abort: bool = False,
) -> DataFrame:
    """Stage CSV files, load the star schema, refresh all eleven marts; return revenue by category.

    All tables are written to ``target``, unless ``marts`` gives a separate location for the marts.
    """
    warehouse = open_target(spark, target, "batch-chain")
    mart_warehouse = open_target(spark, marts or warehouse, "marts")
    stage_exports(folder, warehouse, abort)
    load_new_rows(warehouse.read(STAGING), warehouse)
    refresh_marts(warehouse, mart_warehouse)
    return mart_warehouse.read(REVENUE_BY_ITEM_GROUP.table)


def csv_to_stream_star_run(
    spark: SparkSession,
    folder: str,
    target: Location | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Publish CSV records as messages, stream them into the star schema and return monthly sales.

    The message log, published-file ledger and stream offsets are stored in the ``checkpoint``
    folder, which defaults to the star schema's folder. The run fails unless the number of messages
    ever published equals the number of facts plus quarantined messages.
    """
    star = open_stream_target(spark, target, checkpoint)
    ledger = open_warehouse(spark, checkpoint or star)
    stream = Stream(
        FolderLog.inside(ledger), star, files.join(ledger.address, "stream_position")
    )
    with stream.running(keep_star) as catch_up:
        publish_exports(folder, replace(stream.log, after_segment=catch_up), ledger)
    _reconcile_message_counts(ledger, stream)
    return monthly_sales_count(spark, star)


def _reconcile_message_counts(ledger: Warehouse, stream: Stream) -> None:
    feed_filter = col(FEED) == stream.feed
    sent_count, fact_count, rejected_count = run_concurrently(
        ledger.spark,
        [
            lambda: ledger.read(PUBLISHED_FILES).agg(F.sum("record_count")).first()[0]
            or 0,
            stream.target.read(FACTS).filter(feed_filter).count,
            get_quarantined_messages(stream.target, stream.feed).count,
        ],
    )
    if sent_count != fact_count + rejected_count:
        raise ReconciliationError(
            f"{sent_count} messages sent, but {fact_count} facts, {rejected_count} rejections"
        )
