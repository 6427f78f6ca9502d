"""Vendor sales reports. Sales are joined to vendors through the item dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillstar.model.record import BIGINT, DOUBLE, TEXT
from tillstar.model.star import ITEM, VENDOR
from tillstar.model.table import Table
from tillstar.operators.measures import safe_divide, roll_up_sales
from tillstar.operators.ranking import top_rows
from tillstar.plans.reports.items import item_sales
from tillstar.plans.reports.mart import Mart
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

_VENDOR_COLUMNS = {"vendor_id": BIGINT, "vendor_name": TEXT, "vendor_country": TEXT}


def vendor_sales(star: Warehouse, items: DataFrame | None = None) -> DataFrame:
    """Roll up ``item_sales`` to one row per vendor with at least one sale.

    ``avg_item_price`` is weighted by each item's order count.
    """
    priced_order_count = "sum(order_count) FILTER (WHERE item_price IS NOT NULL)"
    vendor_totals = roll_up_sales(
        item_sales(star) if items is None else items,
        "vendor_id",
        avg_item_price=safe_divide("sum(item_price * order_count)", priced_order_count),
    )
    return vendor_totals.join(
        star.read(VENDOR.table).select(*_VENDOR_COLUMNS), "vendor_id"
    )


TOP_FIVE_VENDORS = Mart(
    Table(
        "top_five_vendors_report",
        _VENDOR_COLUMNS
        | {"total_revenue": DOUBLE, "avg_item_price": DOUBLE, "order_count": BIGINT},
    ),
    vendor_sales,
    lambda vendors: top_rows(vendors, 5, "total_revenue", "vendor_id"),
)
VENDORS_BY_COUNTRY = Mart(
    Table(
        "vendors_by_country_report",
        {"vendor_country": TEXT, "total_revenue": DOUBLE, "order_count": BIGINT},
    ),
    vendor_sales,
    lambda vendors: roll_up_sales(vendors, "vendor_country"),
)


def top_five_vendors_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of the top five vendors by revenue."""
    return TOP_FIVE_VENDORS.refresh(spark, source, target)


def vendors_by_country_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Refresh the mart of revenue and orders per vendor country."""
    return VENDORS_BY_COUNTRY.refresh(spark, source, target)


def vendor_average_item_price(spark: SparkSession, source: Location) -> DataFrame:
    """Return each vendor's unweighted average list price, including unsold items."""
    star = open_warehouse(spark, source)
    item_stats = (
        star.read(ITEM.table)
        .groupBy("vendor_id")
        .agg(
            count("*").alias("item_count"),
            safe_divide("sum(item_price)", "count(item_price)").alias("avg_item_price"),
        )
    )
    return (
        star.read(VENDOR.table).select(*_VENDOR_COLUMNS).join(item_stats, "vendor_id")
    )
