"""Reports on buyer spend and buyer counts by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count

from tillstar.model.record import BIGINT, DOUBLE, TEXT
from tillstar.model.star import BUYER
from tillstar.model.table import Table
from tillstar.operators.measures import average_order_value, aggregate_member_sales
from tillstar.operators.ranking import top_rows
from tillstar.plans.reports.mart import Mart
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse


def buyer_sales(star: Warehouse) -> DataFrame:
    """Aggregate sales to one row per buyer with at least one purchase."""
    return aggregate_member_sales(star, BUYER).select(
        "buyer_id",
        concat_ws(" ", "buyer_first_name", "buyer_last_name").alias("full_name"),
        col("buyer_country").alias("country"),
        "order_count",
        col("total_revenue").alias("total_spent"),
        average_order_value().alias("avg_transaction"),
    )


TOP_TEN_BUYERS = Mart(
    Table(
        "top_ten_buyers_report",
        {
            "buyer_id": BIGINT,
            "full_name": TEXT,
            "country": TEXT,
            "total_spent": DOUBLE,
            "avg_transaction": DOUBLE,
            "order_count": BIGINT,
        },
    ),
    buyer_sales,
    lambda buyers: top_rows(buyers, 10, "total_spent", "buyer_id"),
)
BUYERS_BY_COUNTRY = Mart(
    Table("buyers_by_country_report", {"country": TEXT, "buyer_count": BIGINT}),
    buyer_sales,
    lambda buyers: buyers.groupBy("country").agg(count("*").alias("buyer_count")),
)


def top_ten_buyers_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of the top ten buyers by total spend."""
    return TOP_TEN_BUYERS.refresh(spark, source, target)


def buyers_by_country_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of buyer counts per country, excluding buyers with no purchases."""
    return BUYERS_BY_COUNTRY.refresh(spark, source, target)


def buyer_average_check(spark: SparkSession, source: Location) -> DataFrame:
    """Return order count, total spend and average order value for each buyer with a purchase."""
    return buyer_sales(open_warehouse(spark, source)).drop("full_name")
