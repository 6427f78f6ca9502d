"""Sales reports by outlet, city and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from tillstar.model.record import BIGINT, DOUBLE, TEXT
from tillstar.model.star import FACTS, OUTLET
from tillstar.model.table import Table
from tillstar.operators.joins import lookup
from tillstar.operators.measures import (
    average_order_value,
    aggregate_member_sales,
    safe_divide,
    sum_revenue,
    roll_up_sales,
)
from tillstar.operators.ranking import top_rows
from tillstar.plans.reports.mart import Mart
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse


def outlet_sales(star: Warehouse) -> DataFrame:
    """Aggregate sales to one row per outlet with at least one sale."""
    outlets = aggregate_member_sales(star, OUTLET).withColumn(
        "avg_transaction", average_order_value()
    )
    return outlets.drop(
        "outlet_location", "outlet_state", "outlet_phone", "outlet_email"
    )


TOP_FIVE_OUTLETS = Mart(
    Table(
        "top_five_outlets_report",
        {
            "outlet_id": BIGINT,
            "outlet_name": TEXT,
            "outlet_city": TEXT,
            "outlet_country": TEXT,
            "total_revenue": DOUBLE,
            "avg_transaction": DOUBLE,
            "order_count": BIGINT,
        },
    ),
    outlet_sales,
    lambda outlets: top_rows(outlets, 5, "total_revenue", "outlet_id"),
)
OUTLETS_BY_CITY = Mart(
    Table(
        "outlets_by_city_report",
        {
            "outlet_city": TEXT,
            "outlet_country": TEXT,
            "total_revenue": DOUBLE,
            "order_count": BIGINT,
        },
    ),
    outlet_sales,
    lambda outlets: roll_up_sales(outlets, "outlet_city", "outlet_country"),
)


def top_five_outlets_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of the top five outlets by revenue."""
    return TOP_FIVE_OUTLETS.refresh(spark, source, target)


def outlets_by_city_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of revenue and orders per city and country."""
    return OUTLETS_BY_CITY.refresh(spark, source, target)


def outlet_average_check(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each outlet's average order value with the average of all sales in its country."""
    # Wrap the join key in a struct to make the join on country null-safe.
    outlets = checkpoint(
        outlet_sales(open_warehouse(spark, source)).withColumn(
            "place", struct("outlet_country")
        )
    )
    country_averages = roll_up_sales(outlets, "place").select(
        "place", average_order_value().alias("country_avg_transaction")
    )
    return lookup(outlets, country_averages, ["place"], spread_by="outlet_id").select(
        "outlet_id",
        "outlet_name",
        "outlet_country",
        "order_count",
        "total_revenue",
        "avg_transaction",
        "country_avg_transaction",
    )


def sales_rollup_by_place(spark: SparkSession, source: Location) -> DataFrame:
    """Roll up orders, distinct buyers, revenue and revenue share by city, by country and overall.

    Spark computes the distinct count by shuffling on both location and buyer, so even the grand
    total is distributed across all tasks.
    """
    star = open_warehouse(spark, source)
    outlets = star.read(OUTLET.table).select(
        "outlet_id", "outlet_country", "outlet_city"
    )
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END"
    )
    rollup = checkpoint(
        lookup(
            star.read(FACTS), outlets, ["outlet_id"], spread_by="trans_id", how="inner"
        )
        .rollup("outlet_country", "outlet_city")
        .agg(
            expr(level_expr).alias("place_level"),
            count("*").alias("order_count"),
            count_distinct("buyer_id").alias("buyer_count"),
            sum_revenue().alias("total_revenue"),
        )
    )
    grand_total = (
        rollup.filter("place_level = 'all'").select(F.max("total_revenue")).scalar()
    )
    return rollup.withColumn("overall", grand_total).select(
        "place_level",
        "outlet_country",
        "outlet_city",
        "order_count",
        "buyer_count",
        "total_revenue",
        safe_divide("total_revenue", "overall").alias("revenue_share"),
    )
