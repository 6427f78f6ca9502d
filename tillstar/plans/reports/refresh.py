"""Full refresh of all eleven report marts in a single run."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.star import BUYER, CALENDAR, FACTS, ITEM, OUTLET, VENDOR
from tillstar.plans.reports import buyers, items, outlets, periods, vendors
from tillstar.plans.reports.mart import Mart
from tillstar.runtime import checkpoint, run_concurrently
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse

MARTS = (
    items.TOP_TEN_ITEMS,
    items.REVENUE_BY_ITEM_GROUP,
    buyers.TOP_TEN_BUYERS,
    buyers.BUYERS_BY_COUNTRY,
    periods.MONTHLY_SALES,
    periods.YEARLY_SALES,
    outlets.TOP_FIVE_OUTLETS,
    outlets.OUTLETS_BY_CITY,
    vendors.TOP_FIVE_VENDORS,
    vendors.VENDORS_BY_COUNTRY,
    items.ITEM_QUALITY,
)

# A mart's control total uses the first of these columns that exists in its schema.
_CONTROL_MEASURES = ("total_revenue", "total_spent", "buyer_count")


def refresh_marts(star: Warehouse, marts: Warehouse) -> None:
    """Overwrite every mart, creating missing tables with their declared schemas.

    The fact table is aggregated four times (by item, buyer, outlet and day), reading three
    columns per scan. All aggregates are checkpointed before any mart is overwritten, so the
    existing marts stay readable during the aggregation.
    """
    star.require(
        FACTS,
        *(dimension.table for dimension in (VENDOR, ITEM, BUYER, OUTLET, CALENDAR)),
    )
    scans = (
        items.item_sales,
        buyers.buyer_sales,
        outlets.outlet_sales,
        periods.daily_sales,
    )
    aggregates = run_concurrently(
        star.spark, (partial(checkpoint, scan(star)) for scan in scans)
    )
    totals = dict(zip(scans, aggregates))
    totals[vendors.vendor_sales] = vendors.vendor_sales(star, totals[items.item_sales])

    def write_mart(mart: Mart) -> None:
        marts.overwrite(mart.table, mart.shape(totals[mart.totals]))

    run_concurrently(star.spark, (partial(write_mart, mart) for mart in MARTS))


def control_totals(marts: Warehouse) -> DataFrame:
    """Return the row count and the sum of the main measure for each stored mart."""

    def compute_control_total(mart: Mart) -> DataFrame:
        measure = next(name for name in _CONTROL_MEASURES if name in mart.table.columns)
        return marts.read(mart.table).selectExpr(
            f"'{mart.table.name}' AS mart_name",
            "count(*) AS row_count",
            f"double(sum(CAST({measure} AS DECIMAL(28, 2)))) AS measure_total",
        )

    return reduce(DataFrame.union, map(compute_control_total, MARTS))


def report_marts_refresh(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rebuild all eleven marts from the star schema and return their control totals."""
    marts = open_target(spark, target, "marts")
    refresh_marts(open_warehouse(spark, source), marts)
    return control_totals(marts)
