"""Approximate metrics from sketches that can be merged across tasks and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from tillstar.model.record import BIGINT, DATE, TEXT
from tillstar.model.star import BUYER
from tillstar.model.table import Table
from tillstar.plans.analytics.assortment import MARKET_KEY, market_sales
from tillstar.plans.analytics.trends import dated_sales
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

BUYER_SKETCHES = Table(
    "monthly_buyer_sketches",
    {"country": TEXT, "month": DATE, "order_count": BIGINT, "buyers": BinaryType()},
)


def monthly_buyer_sketches(warehouse: Warehouse) -> DataFrame:
    """Build a HyperLogLog sketch of distinct buyers for each buyer country and month."""
    buyers_df = warehouse.read(BUYER.table).selectExpr(
        "buyer_id", "buyer_country AS country"
    )
    return (
        dated_sales(warehouse, buyers_df)
        .groupBy("country", "month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("buyer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def active_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers using only the monthly sketches."""
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL)"
    return (
        sketches_df.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("country", "grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )


def approx_active_buyers(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Store monthly buyer sketches, and estimate each country's distinct buyers from them."""
    sketch_store = open_target(spark, target, "sketches")
    sketch_store.overwrite(
        BUYER_SKETCHES, monthly_buyer_sketches(open_warehouse(spark, source))
    )
    return active_buyers(sketch_store.read(BUYER_SKETCHES))


def approx_check_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per outlet country and year."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        market_sales(open_warehouse(spark, source))
        .filter("total_amount IS NOT NULL")
        .groupBy(*MARKET_KEY)
        .agg(count("*").alias("amount_count"), quantiles.alias("cuts"))
        .selectExpr(
            *MARKET_KEY,
            "amount_count",
            "cuts[0] AS p50",
            "cuts[1] AS p90",
            "cuts[2] AS p99",
        )
    )
