"""Buyer and outlet trends: cohort retention and rolling revenue.

Facts are aggregated by day or month before applying window functions, so window partition size is
bounded by the calendar, regardless of how many sales a buyer or outlet has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, months_between, unix_date, year

from tillstar.model.star import BUYER, CALENDAR, FACTS, OUTLET
from tillstar.operators.joins import lookup_all
from tillstar.operators.measures import (
    zero_if_null,
    safe_divide,
    sum_revenue,
    aggregate_sales,
)
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse


def dated_sales(warehouse: Warehouse, *dimension_dfs: DataFrame) -> DataFrame:
    """Inner-join facts to the calendar (``full_date``, ``month``) and any extra dimensions."""
    calendar_df = warehouse.read(CALENDAR.table).selectExpr(
        "calendar_id", "full_date", "trunc(full_date, 'month') AS month"
    )
    return lookup_all(
        warehouse.read(FACTS),
        [calendar_df, *dimension_dfs],
        spread_by="trans_id",
        how="inner",
    )


def buyer_cohort_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first purchase month."""
    warehouse = open_warehouse(spark, source)
    cohorts_df = (
        aggregate_sales(dated_sales(warehouse), "buyer_id", "month")
        .join(warehouse.read(BUYER.table), "buyer_id", "left_semi")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_buyers"),
            sum_revenue("total_revenue").alias("total_revenue"),
        )
    )
    # All of a cohort's buyers are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_buyers",
        "cohort_size",
        safe_divide("active_buyers", "cohort_size").alias("retention"),
        "total_revenue",
    )


def outlet_rolling_revenue(spark: SparkSession, source: Location) -> DataFrame:
    """Compute daily, trailing 7-day, trailing 28-day and year-to-date revenue for each outlet."""
    warehouse = open_warehouse(spark, source)
    daily_sales_df = aggregate_sales(
        dated_sales(warehouse), "outlet_id", "full_date"
    ).join(warehouse.read(OUTLET.table), "outlet_id", "left_semi")
    outlet_window = Window.partitionBy("outlet_id").orderBy("day_no")
    windows = {
        "revenue_7d": outlet_window.rangeBetween(-6, 0),
        "revenue_28d": outlet_window.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("outlet_id", year("full_date")).orderBy(
            "day_no"
        ),
    }
    return daily_sales_df.withColumn("day_no", unix_date("full_date")).select(
        "outlet_id",
        "full_date",
        zero_if_null("total_revenue").alias("day_revenue"),
        *(
            zero_if_null(F.sum("total_revenue").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )
