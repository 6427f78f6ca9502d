"""Streaming sales aggregations, updated incrementally as messages arrive.

No watermark is set, so late-arriving sales are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, month, struct, year
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.record import BIGINT, INT, REVENUE, TEXT
from tillstar.model.table import Table
from tillstar.operators.joins import filter_new_keys
from tillstar.operators.measures import sum_revenue
from tillstar.operators.ranking import top_rows
from tillstar.runtime import cached
from tillstar.sources.locations import Location
from tillstar.streaming.cleaning import IS_ACCEPTED
from tillstar.streaming.replay import replay
from tillstar.streaming.runner import MESSAGE_FEED, Batch, Stream
from tillstar.streaming.sinks import read_feed_rows
from tillstar.streaming.state import CheckpointedState, LiveResult, live_table

# An item is frequent if it appears in at least one out of this many accepted messages.
FREQUENCY_THRESHOLD_DIVISOR = 100
SUMMARY_SIZE = 1000

LIVE_MONTHLY_SALES = live_table(
    "live_monthly_sales",
    {
        "year_num": INT,
        "month_num": INT,
        "sales_count": BIGINT,
        "total_revenue": REVENUE,
    },
)
_ITEM_NAME_TOTALS = Table(
    "name_totals", {"item_name": TEXT, "quantity": BIGINT, "revenue": REVENUE}
)
LIVE_TOP_ITEM_NAMES = live_table("live_top_item_names", _ITEM_NAME_TOTALS.columns)
_ITEM_SUMMARY = Table(
    "item_summary",
    {"item_id": BIGINT, "sales_estimate": BIGINT, "accepted_count": BIGINT},
)
LIVE_ITEM_SUMMARY = live_table("live_item_summary", _ITEM_SUMMARY.columns)


def keep_monthly_sales(stream: Stream) -> DataStreamWriter:
    """Maintain the sales count and total revenue per month."""
    monthly_df = (
        stream.judged.filter(IS_ACCEPTED)
        .groupBy(
            year("sale_date").alias("year_num"), month("sale_date").alias("month_num")
        )
        .agg(count("*").alias("sales_count"), sum_revenue().alias("total_revenue"))
    )
    result = LiveResult(stream, LIVE_MONTHLY_SALES)
    return monthly_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: result.show(df)
    )


def keep_top_item_names(stream: Stream) -> DataStreamWriter:
    """Maintain the top five item names by revenue, using each item's first-seen name.

    Spark's state store holds the first-seen names and emits only those of items in the current
    micro-batch. Product returns can move any name back into the top five, so running totals are
    kept for all names. Each batch's deltas are merged into them, and only the batch is shuffled.
    """
    state = CheckpointedState(stream, _ITEM_NAME_TOTALS)
    result = LiveResult(stream, LIVE_TOP_ITEM_NAMES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = (
            F.sum("quantity").alias("quantity"),
            sum_revenue("revenue").alias("revenue"),
        )
        first_seen_name = min_by("item_name", "msg_offset").alias("item_name")
        items_df = batch_df.groupBy("item_id").agg(first_seen_name, *sum_exprs)
        with cached(items_df.groupBy("item_name").agg(*sum_exprs)) as deltas_df:
            # Materialize the cache so the planner has accurate size statistics for the deltas.
            deltas_df.count()
            totals_df = (
                _merge_totals(state.after(batch_id - 1), deltas_df)
                if batch_id
                else deltas_df
            )
            state.save(batch_id, totals_df)
        result.show(top_rows(state.after(batch_id), 5, "revenue", "item_name"))

    measures = ("quantity_sold AS quantity", "total_amount AS revenue")
    accepted_df = stream.judged.filter(IS_ACCEPTED)
    sales_df = accepted_df.selectExpr("item_id", "item_name", "msg_offset", *measures)
    # Both branches of the union reuse this exchange, so each message is parsed only once.
    sales_df = sales_df.repartition("msg_offset")
    names_df = sales_df.groupBy("item_id").agg(
        min_by(struct("*"), "msg_offset").alias("first")
    )
    names_df = names_df.select("item_id", "first.item_name", "first.msg_offset")
    combined_df = sales_df.unionByName(names_df, allowMissingColumns=True)
    return combined_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _merge_totals(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Add the deltas to the totals per name. The join is null-safe; all-null sums stay null."""
    totals_df, deltas_df = (
        df.withColumn("key", struct("item_name")) for df in (totals_df, deltas_df)
    )
    increments_df = deltas_df.selectExpr(
        "key", "quantity AS more_quantity", "revenue AS more_revenue"
    )
    sum_exprs = (
        f"coalesce({c} + more_{c}, {c}, more_{c}) AS {c}"
        for c in ("quantity", "revenue")
    )
    updated_df = totals_df.join(increments_df, "key", "left").selectExpr(
        "item_name", *sum_exprs
    )
    return updated_df.union(filter_new_keys(deltas_df, totals_df, ["key"]).drop("key"))


def update_frequency_summary(
    summary_df: DataFrame, sales_df: DataFrame, size: int
) -> DataFrame:
    """Merge sales into a Misra-Gries summary of at most ``size`` items.

    Keeps the largest counts and subtracts the largest evicted count from each. Regardless of
    batching, an estimate undercounts by at most ``N / (size + 1)`` for N total sales (Agarwal
    et al., "Mergeable Summaries", 2012).
    """
    counts_df = (
        sales_df.selectExpr("item_id", "1L AS sales_estimate")
        .union(summary_df.select("item_id", "sales_estimate"))
        .groupBy("item_id")
        .agg(F.sum("sales_estimate").alias("sales"))
    )
    return (
        top_rows(counts_df, size + 1, "sales", "item_id")
        .agg(expr("sort_array(collect_list(struct(sales, item_id)), false) AS top"))
        .selectExpr(
            f"inline(slice(top, 1, {size}))", f"get(top, {size}).sales AS dropped"
        )
        .selectExpr("item_id", "sales - coalesce(dropped, 0) AS sales_estimate")
    )


def keep_item_summary(stream: Stream, size: int = SUMMARY_SIZE) -> DataStreamWriter:
    """Maintain a fixed-size summary of the most frequent items, regardless of item cardinality."""
    state = CheckpointedState(stream, _ITEM_SUMMARY)
    result = LiveResult(stream, LIVE_ITEM_SUMMARY)

    def process_batch(batch: Batch) -> None:
        previous_df = state.after(batch.number - 1)
        accepted_count_df = previous_df.selectExpr(
            f"coalesce(max(accepted_count), 0) + {batch.processed}"
        )
        summary_df = update_frequency_summary(previous_df, batch.accepted, size)
        state.save(
            batch.number,
            summary_df.withColumn("accepted_count", accepted_count_df.scalar()),
        )
        result.show(state.after(batch.number))

    return stream.into(process_batch, fields=["item_id"])


def get_frequent_items(summary_df: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Return the items whose estimate plus the maximum error meets the frequency threshold."""
    upper_bound = f"sales_estimate + accepted_count DIV {size + 1}"
    return summary_df.filter(
        f"({upper_bound}) * {FREQUENCY_THRESHOLD_DIVISOR} >= accepted_count"
    )


def stream_monthly_sales(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return the sales count and revenue per month."""
    warehouse = replay(spark, source, keep_monthly_sales, target, checkpoint, feed)
    return read_feed_rows(warehouse, LIVE_MONTHLY_SALES, feed)


def stream_top_five_item_names(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return the five item names with the highest revenue."""
    warehouse = replay(spark, source, keep_top_item_names, target, checkpoint, feed)
    return read_feed_rows(warehouse, LIVE_TOP_ITEM_NAMES, feed)


def stream_frequent_items(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    checkpoint: str | None = None,
    feed: str = MESSAGE_FEED,
) -> DataFrame:
    """Stream the messages and return all items with at least 1% of sales, and none below 0.9%."""
    warehouse = replay(spark, source, keep_item_summary, target, checkpoint, feed)
    summary_df = read_feed_rows(warehouse, LIVE_ITEM_SUMMARY, feed)
    return get_frequent_items(summary_df)
