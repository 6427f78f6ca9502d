"""Jobs that build a single dimension from staging, or merge staging into a copy of an existing one.

Each member takes all its attributes from its row with the lowest ``load_seq``. A merge flags all
members from its ``feed`` as new, so use a distinct feed per delivery to tell deliveries apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions.records import cast_records
from tillstar.model.star import (
    AGENT,
    BUYER,
    CALENDAR,
    FEED,
    ITEM,
    OUTLET,
    POSITION,
    VENDOR,
    Dimension,
)
from tillstar.operators.joins import lookup
from tillstar.operators.members import insert_members, with_surrogate_ids
from tillstar.plans.loads.star import STAGING_FEED, read_staging
from tillstar.sources.locations import Location, open_target, open_warehouse

MERGE_FEED = "merge"


def _build_dimensions(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    *dimensions: Dimension,
) -> DataFrame:
    """Populate the dimensions from staging and return the last one."""
    star = open_target(spark, target, "dimension")
    star.create(*(dimension.table for dimension in dimensions))
    insert_members(
        cast_records(read_staging(spark, source)), star, dimensions, STAGING_FEED
    )
    table = dimensions[-1].table
    return star.read(table).select(*table.required)


def _merge_dimensions(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    feed: str,
    *dimensions: Dimension,
) -> DataFrame:
    """Merge staging into copies of the dimensions and return the last with an ``is_new`` flag."""
    star = open_target(spark, target, "merge")
    star.copy_from(
        open_warehouse(spark, source), *(dimension.table for dimension in dimensions)
    )
    insert_members(cast_records(read_staging(spark, source)), star, dimensions, feed)
    table = dimensions[-1].table
    return star.read(table).select(
        *table.required, col(FEED).eqNullSafe(feed).alias("is_new")
    )


def dim_vendor_build(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build one vendor per name and city (null-safe), with surrogate keys from 1 in that order."""
    return _build_dimensions(spark, source, target, VENDOR)


def dim_outlet_build(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build one outlet per name and city (null-safe), with surrogate keys from 1 in that order."""
    return _build_dimensions(spark, source, target, OUTLET)


def dim_buyer_build(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build the buyer dimension, deduplicated by normalised id."""
    return _build_dimensions(spark, source, target, BUYER)


def dim_agent_build(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build the sales agent dimension, deduplicated by normalised id."""
    return _build_dimensions(spark, source, target, AGENT)


def dim_item_build(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build one typed item row per id, referencing the vendor from the item's first record."""
    return _build_dimensions(spark, source, target, VENDOR, ITEM)


def dim_calendar_build(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build one calendar row per sale date, keyed from 1, with day, month, year and quarter."""
    return _build_dimensions(spark, source, target, CALENDAR)


def dim_vendor_merge(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = MERGE_FEED,
) -> DataFrame:
    """Merge in new vendors from staging, assigning surrogate keys after the current maximum."""
    return _merge_dimensions(spark, source, target, feed, VENDOR)


def dim_item_merge(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = MERGE_FEED,
) -> DataFrame:
    """Merge in new items from staging, each referencing an existing or new vendor."""
    return _merge_dimensions(spark, source, target, feed, VENDOR, ITEM)


def dim_buyer_merge(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = MERGE_FEED,
) -> DataFrame:
    """Merge in new buyers from staging, leaving existing buyers unchanged."""
    return _merge_dimensions(spark, source, target, feed, BUYER)


def fact_key_lookup(spark: SparkSession, source: Location) -> DataFrame:
    """Look up each staged sale's current surrogate keys and flag which dimension members exist."""
    star = open_warehouse(spark, source)
    sales = cast_records(read_staging(spark, source)).filter("buyer_id IS NOT NULL")
    resolved = with_surrogate_ids(sales, star, [OUTLET, CALENDAR])
    flags = []
    for dimension in (BUYER, AGENT, ITEM):
        flag = f"{dimension.entity}_known"
        existing_ids = star.read(dimension.table).selectExpr(
            dimension.id_column, f"true AS {flag}"
        )
        resolved = lookup(
            resolved, existing_ids, [dimension.id_column], POSITION, keys_from=sales
        )
        flags.append(f"{flag} IS NOT NULL AS {flag}")
    return resolved.selectExpr("load_seq", "outlet_id", "calendar_id", *flags)
