"""Reconcile row counts and amounts between pipeline stages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tillstar.errors import ReconciliationError
from tillstar.functions.records import cast_records
from tillstar.model.record import FIELDS
from tillstar.model.star import (
    BUYER,
    CALENDAR,
    FACTS,
    FEED,
    ITEM,
    OUTLET,
    POSITION,
    VENDOR,
)
from tillstar.operators.joins import lookup
from tillstar.operators.measures import zero_if_null, sum_revenue, aggregate_sales
from tillstar.operators.sizing import repartition_small_table
from tillstar.plans.loads.star import STAGING_FEED, load_star, read_staging
from tillstar.runtime import checkpoint, run_concurrently
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.replay import replay_messages
from tillstar.streaming.star import keep_star


def reconcile_load(
    staging: DataFrame, star: Warehouse, feed: str = STAGING_FEED
) -> DataFrame:
    """Compare row counts and amounts between staging and the feed's facts, per source file.

    Raises ``ReconciliationError`` unless the fact totals match the staging rows that have a buyer.
    """
    staged_totals = (
        cast_records(staging)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS staged_rows"),
            expr("count_if(buyer_id IS NULL) AS dropped_rows"),
            sum_revenue().alias("staged_amount"),
            expr("sum(total_amount) FILTER (WHERE buyer_id IS NULL) AS dropped_amount"),
        )
    )
    fact_totals = (
        star.read(FACTS)
        .filter(col(FEED) == feed)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("count_if(item_id IS NULL) AS facts_without_item"),
            expr("count_if(outlet_id IS NULL) AS facts_without_outlet"),
            expr("count_if(calendar_id IS NULL) AS facts_without_date"),
            sum_revenue().alias("fact_amount"),
        )
    )
    count_columns = ("staged_rows", "dropped_rows", *fact_totals.columns[1:-1])
    amount_columns = ("staged_amount", "fact_amount", "dropped_amount")
    report = checkpoint(
        staged_totals.join(fact_totals, "source_file", "full").select(
            "source_file",
            *(zeroifnull(name).alias(name) for name in count_columns),
            *(zero_if_null(name).alias(name) for name in amount_columns),
        )
    )
    mismatch = report.filter(
        "staged_rows != fact_rows + dropped_rows OR staged_amount != fact_amount + dropped_amount"
    ).first()
    if mismatch:
        raise ReconciliationError(f"the load does not balance: {mismatch.asDict()}")
    return report.drop("dropped_amount")


def staging_load_reconciliation(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Load staging and verify per file that no sales or revenue were lost or duplicated."""
    staging = read_staging(spark, source)
    star = open_target(spark, target, "reconciled-star")
    load_star(staging, star)
    return reconcile_load(staging, star)


def _summarize_coverage(
    join_path: str, totals: DataFrame, valid_keys: DataFrame
) -> DataFrame:
    """Sum per-key totals separately for keys with and without a match in ``valid_keys``."""
    joined = totals.join(
        valid_keys.withColumn("covered", lit(True)), valid_keys.columns, "left"
    )

    def sum_by_coverage(measure: str, state: str) -> Column:
        return expr(f"sum({measure}) FILTER (WHERE covered IS {state})")

    return joined.agg(
        lit(join_path).alias("report_path"),
        zeroifnull(sum_by_coverage("order_count", "TRUE")).alias("covered_facts"),
        zeroifnull(sum_by_coverage("order_count", "NULL")).alias("lost_facts"),
        zero_if_null(sum_by_coverage("total_revenue", "TRUE")).alias("covered_revenue"),
        zero_if_null(sum_by_coverage("total_revenue", "NULL")).alias("lost_revenue"),
    )


def mart_revenue_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Report revenue lost to null or orphaned keys per join path, to explain mart discrepancies."""
    star = open_warehouse(spark, source)
    valid_keys = {
        dimension.entity: star.read(dimension.table).select(dimension.id_column)
        for dimension in (ITEM, BUYER, OUTLET, CALENDAR, VENDOR)
    }
    valid_keys["vendor"] = lookup(
        star.read(ITEM.table),
        valid_keys["vendor"],
        ["vendor_id"],
        "item_id",
        "left_semi",
    ).select("item_id")
    facts = star.read(FACTS)
    summaries = (
        _summarize_coverage(path, aggregate_sales(facts, *ids.columns), ids)
        for path, ids in valid_keys.items()
    )
    return reduce(DataFrame.union, summaries)


def _to_messages(staging: DataFrame) -> DataFrame:
    payload_fields = ", ".join(
        f"{field.name} AS {field.message_name}" for field in FIELDS
    )
    return repartition_small_table(staging, "load_seq").selectExpr(
        "load_seq AS msg_offset",
        "localtimestamp() AS sent_at",
        f"to_json(struct({payload_fields})) AS payload",
    )


def batch_stream_parity(spark: SparkSession, source: Location) -> DataFrame:
    """Load the same records in batch and as a stream, and compare the facts per source file.

    The validation rules differ: batch requires a buyer, while streaming requires an item, a date
    and in-range values. Use this to quantify the difference before migrating a feed between them.
    """
    staging = read_staging(spark, source)
    stars = {
        mode: open_target(spark, None, f"parity-{mode}") for mode in ("batch", "stream")
    }
    run_concurrently(
        spark,
        [
            lambda: load_star(staging, stars["batch"]),
            lambda: replay_messages(_to_messages(staging), keep_star, stars["stream"]),
        ],
    )
    comparison = staging.select("load_seq", "source_file")
    for mode, star in stars.items():
        facts = star.read(FACTS).selectExpr(
            f"{POSITION} AS load_seq",
            f"true AS in_{mode}",
            f"total_amount AS {mode}_amount",
        )
        comparison = comparison.join(facts, "load_seq", "left")
    return comparison.groupBy("source_file").agg(
        expr("count_if(in_batch AND in_stream) AS in_both"),
        expr("count_if(in_batch AND in_stream IS NULL) AS batch_only"),
        expr("count_if(in_batch IS NULL AND in_stream) AS stream_only"),
        expr("count_if(in_batch IS NULL AND in_stream IS NULL) AS in_neither"),
        *(
            zero_if_null(sum_revenue(f"{mode}_amount")).alias(f"{mode}_revenue")
            for mode in stars
        ),
    )
