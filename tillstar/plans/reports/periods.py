"""Sales reports by period. The first aggregation yields one row per day at any sales volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from tillstar.model.record import BIGINT, DOUBLE, INT
from tillstar.model.star import CALENDAR
from tillstar.model.table import Table
from tillstar.operators.measures import (
    average_order_value,
    aggregate_member_sales,
    safe_divide,
    sum_revenue,
    roll_up_sales,
)
from tillstar.plans.reports.mart import Mart
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def daily_sales(star: Warehouse) -> DataFrame:
    """Aggregate sales to one row per day with at least one sale."""
    return aggregate_member_sales(star, CALENDAR)


def _roll_up_to_months(days: DataFrame) -> DataFrame:
    monthly_totals = roll_up_sales(days, "year_num", "month_num")
    return monthly_totals.withColumn("avg_transaction_value", average_order_value())


MONTHLY_SALES = Mart(
    Table(
        "monthly_sales_analysis",
        {
            "year_num": INT,
            "month_num": INT,
            "total_revenue": DOUBLE,
            "total_quantity": BIGINT,
            "avg_transaction_value": DOUBLE,
        },
    ),
    daily_sales,
    _roll_up_to_months,
)
YEARLY_SALES = Mart(
    Table(
        "yearly_sales_analysis",
        {"year_num": INT, "total_revenue": DOUBLE, "total_quantity": BIGINT},
    ),
    daily_sales,
    lambda days: roll_up_sales(days, "year_num"),
)


def monthly_sales_analysis(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of revenue, units and average order value per month."""
    return MONTHLY_SALES.refresh(spark, source, target).orderBy("year_num", "month_num")


def yearly_sales_analysis(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of revenue and units per year."""
    return YEARLY_SALES.refresh(spark, source, target).orderBy("year_num")


def monthly_sales_count(spark: SparkSession, source: Location) -> DataFrame:
    """Return the sales count and exact revenue per month, as a post-load sanity check."""
    return (
        _roll_up_to_months(daily_sales(open_warehouse(spark, source)))
        .selectExpr(
            "year_num", "month_num", "order_count AS sales_count", "total_revenue"
        )
        .orderBy("year_num", "month_num")
    )


def period_revenue_comparison(spark: SparkSession, source: Location) -> DataFrame:
    """Compare revenue period over period and year over year for each month, quarter and year.

    The window frames use month offsets rather than row offsets, so a period without sales yields
    null instead of shifting the comparison.
    """
    grains = explode(array(*map(lit, _MONTHS_PER_PERIOD)))
    period_totals = (
        daily_sales(open_warehouse(spark, source))
        .withColumn("grain", grains)
        .groupBy("grain", expr("trunc(full_date, grain) AS period_start"))
        .agg(sum_revenue("total_revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("grain").orderBy(
        expr("year(period_start) * 12 + month(period_start)")
    )
    lagged = {
        grain: F.max("revenue").over(month_window.rangeBetween(-months, -months))
        for grain, months in _MONTHS_PER_PERIOD.items()
    }
    previous = coalesce(
        *(when(col("grain") == grain, lagged[grain]) for grain in lagged)
    )
    return period_totals.withColumns(
        {"previous_revenue": previous, "year_ago_revenue": lagged["year"]}
    ).withColumns(
        {
            "revenue_change": col("revenue") - col("previous_revenue"),
            "previous_ratio": safe_divide("revenue", "previous_revenue"),
            "year_ago_ratio": safe_divide("revenue", "year_ago_revenue"),
        }
    )
