"""Entity resolution: group members with different keys that are the same person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillstar.functions.fields import folded
from tillstar.model.star import BUYER, VENDOR
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import lookup
from tillstar.operators.measures import zero_if_null, sum_revenue, roll_up_sales
from tillstar.operators.spelling import one_edit_keys
from tillstar.plans.reports.items import item_sales
from tillstar.sources.locations import Location, open_warehouse


def _identity_keys(buyers_df: DataFrame) -> DataFrame:
    """Build match keys from email and from name plus postal code, dropping any with blank parts."""
    email_key = f"array({folded('buyer_email')})"
    name_key_parts = ", ".join(
        map(folded, ("buyer_first_name", "buyer_last_name", "buyer_postal_code"))
    )
    return (
        buyers_df.selectExpr(
            "buyer_id", f"explode(array({email_key}, array({name_key_parts}))) AS parts"
        )
        .filter("NOT array_contains(parts, '')")
        .selectExpr("buyer_id", "to_json(parts) AS key")
    )


def buyer_identity_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group buyer accounts that are transitively linked by email or by name and postal code."""
    buyers_df = open_warehouse(spark, source).read(BUYER.table)
    components_df = find_connected_components(
        buyers_df.select("buyer_id"), _identity_keys(buyers_df)
    )
    group_sizes_df = components_df.groupBy("group_id").agg(
        count("*").alias("group_size")
    )
    return lookup(
        components_df, group_sizes_df, ["group_id"], spread_by="buyer_id"
    ).select("buyer_id", "group_id", "group_size")


def _fuzzy_match_keys(vendors_df: DataFrame) -> DataFrame:
    """Build keys that vendors in a city share exactly when their names are within one edit."""
    normalized_df = vendors_df.selectExpr(
        "vendor_id",
        f"{folded('vendor_name')} AS name",
        f"{folded('vendor_city')} AS city",
    )
    return one_edit_keys(
        normalized_df.filter("name != ''"), "vendor_id", "name", within="city"
    )


def vendor_name_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group vendors in each city by transitive fuzzy name matches, and add each group's revenue."""
    warehouse = open_warehouse(spark, source)
    vendors_df = warehouse.read(VENDOR.table)
    components_df = find_connected_components(
        vendors_df.select("vendor_id"), _fuzzy_match_keys(vendors_df)
    )
    group_totals_df = (
        components_df.join(
            roll_up_sales(item_sales(warehouse), "vendor_id"), "vendor_id", "left"
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            zero_if_null(sum_revenue("total_revenue")).alias("group_revenue"),
        )
    )
    return lookup(
        components_df, group_totals_df, ["group_id"], spread_by="vendor_id"
    ).select("vendor_id", "group_id", "group_size", "group_revenue")
