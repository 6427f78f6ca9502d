"""Reports on item sales and their relationship to ratings and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from tillstar.model.record import BIGINT, DOUBLE, TEXT
from tillstar.model.star import ITEM
from tillstar.model.table import Table
from tillstar.operators.measures import (
    aggregate_member_sales,
    safe_divide,
    sum_revenue,
    roll_up_sales,
)
from tillstar.operators.ranking import rank_top_rows, top_rows
from tillstar.plans.reports.mart import Mart
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse


def item_sales(star: Warehouse) -> DataFrame:
    """Aggregate sales per sold item, keeping the columns used by the item and vendor reports."""
    return aggregate_member_sales(star, ITEM).selectExpr(
        "item_id",
        "item_name",
        "item_category",
        "item_price",
        "vendor_id",
        "item_rating AS avg_score",
        "item_reviews AS feedback_count",
        "order_count",
        "amount_count",
        "total_quantity",
        "total_revenue",
    )


_ITEM_COLUMNS = {"item_id": BIGINT, "item_name": TEXT, "item_category": TEXT}
_SALES_COLUMNS = {"total_quantity": BIGINT, "total_revenue": DOUBLE}
_REVIEW_COLUMNS = {"avg_score": DOUBLE, "feedback_count": BIGINT}

TOP_TEN_ITEMS = Mart(
    Table("top_ten_items_report", _ITEM_COLUMNS | _SALES_COLUMNS | _REVIEW_COLUMNS),
    item_sales,
    lambda items: top_rows(items, 10, "total_quantity", "item_id"),
)
REVENUE_BY_ITEM_GROUP = Mart(
    Table(
        "revenue_by_item_group",
        {
            "item_category": TEXT,
            "total_revenue": DOUBLE,
            "total_quantity": BIGINT,
            "item_count": BIGINT,
        },
    ),
    item_sales,
    lambda items: roll_up_sales(items, "item_category", item_count=count("*")),
)
ITEM_QUALITY = Mart(
    Table("item_quality_analysis", _ITEM_COLUMNS | _REVIEW_COLUMNS | _SALES_COLUMNS),
    item_sales,
    lambda items: items,
)


def top_ten_items_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of the top ten items by units sold."""
    return TOP_TEN_ITEMS.refresh(spark, source, target)


def revenue_by_item_group(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of revenue, units and distinct items sold per category."""
    return REVENUE_BY_ITEM_GROUP.refresh(spark, source, target)


def item_quality_analysis(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of rating, review count and sales totals per sold item."""
    return ITEM_QUALITY.refresh(spark, source, target)


def _rank_top_ten_items(
    spark: SparkSession, source: Location, order_by: Column
) -> DataFrame:
    items = ITEM_QUALITY.table.conform(item_sales(open_warehouse(spark, source)))
    return rank_top_rows(items, 10, [order_by, "item_id"])


def highest_rated_items(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ten highest-rated items with at least one sale."""
    return _rank_top_ten_items(spark, source, desc_nulls_last("avg_score"))


def lowest_rated_items(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ten lowest-rated items with at least one sale."""
    return _rank_top_ten_items(spark, source, asc_nulls_last("avg_score"))


def most_reviewed_items(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ten most-reviewed items with at least one sale."""
    return _rank_top_ten_items(spark, source, desc_nulls_last("feedback_count"))


def _correlation(x: str, y: str) -> str:
    """Build a SQL expression for the Pearson correlation over rows where both values are non-null.

    Unlike ``corr``, it yields null if either column is constant. This is detected by comparing
    min and max, since the computed variance of a constant column may not be exactly zero.
    """
    non_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {non_null} < max({col}) {non_null}" for col in (x, y)
    )
    stddev_product = f"stddev_pop({x}) {non_null} * stddev_pop({y}) {non_null}"
    return f"CASE WHEN {has_variance} THEN try_divide(covar_pop({x}, {y}), {stddev_product}) END"


def rating_sales_correlation(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the correlation of rating with units and with revenue across sold items."""
    rated_items = item_sales(open_warehouse(spark, source)).filter(
        "avg_score IS NOT NULL"
    )
    return rated_items.selectExpr(
        "count(*) AS item_count",
        f"{_correlation('avg_score', 'total_quantity')} AS quantity_correlation",
        f"{_correlation('avg_score', 'total_revenue')} AS revenue_correlation",
    )


def category_rating_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Return the average rating and total reviews per category, counting each sold item once."""
    return (
        item_sales(open_warehouse(spark, source))
        .groupBy("item_category")
        .agg(
            count("*").alias("item_count"),
            count("avg_score").alias("rated_count"),
            safe_divide("sum(avg_score)", "count(avg_score)").alias("avg_rating"),
            F.sum("feedback_count").alias("total_reviews"),
        )
    )


def best_five_names(item_totals: DataFrame) -> DataFrame:
    """Aggregate item totals by name and return the top five names by revenue."""
    totals_by_name = item_totals.groupBy("item_name").agg(
        F.sum("total_quantity").alias("quantity"),
        sum_revenue("total_revenue").alias("revenue"),
    )
    return top_rows(totals_by_name, 5, "revenue", "item_name")


def top_five_item_names(spark: SparkSession, source: Location) -> DataFrame:
    """Return the top five item names by revenue, combining items that share a name."""
    return best_five_names(item_sales(open_warehouse(spark, source)))
