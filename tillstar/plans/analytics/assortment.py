"""Assortment analytics: best sellers per market, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, when

from tillstar.model.star import CALENDAR, FACTS, ITEM, OUTLET
from tillstar.operators.joins import lookup, lookup_all
from tillstar.operators.measures import aggregate_member_sales, aggregate_sales
from tillstar.operators.numbering import running_totals
from tillstar.operators.pairs import find_repeated_pairs
from tillstar.operators.ranking import top_per_group
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

MARKET_KEY = ("outlet_country", "sale_year")
VISIT_KEY = ("buyer_id", "outlet_id", "calendar_id")


def market_sales(warehouse: Warehouse) -> DataFrame:
    """Return facts with a known outlet and date, adding their market (outlet country and year)."""
    outlets_df = warehouse.read(OUTLET.table).select("outlet_id", "outlet_country")
    calendar_df = warehouse.read(CALENDAR.table).selectExpr(
        "calendar_id", "year(full_date) AS sale_year"
    )
    return lookup_all(
        warehouse.read(FACTS),
        [calendar_df, outlets_df],
        spread_by="trans_id",
        how="inner",
    )


def top_items_per_market(spark: SparkSession, source: Location) -> DataFrame:
    """Return the top ten items by units sold for each outlet country and year."""
    warehouse = open_warehouse(spark, source)
    items_df = aggregate_sales(market_sales(warehouse), *MARKET_KEY, "item_id").join(
        warehouse.read(ITEM.table), "item_id"
    )
    top_items_df = top_per_group(
        items_df, MARKET_KEY, 10, [desc_nulls_last("total_quantity"), "item_id"]
    )
    return top_items_df.select(
        *MARKET_KEY,
        "rank_no",
        "item_id",
        "item_name",
        "total_quantity",
        "total_revenue",
    )


def item_abc_classes(spark: SparkSession, source: Location) -> DataFrame:
    """Rank items with positive revenue and classify each by the share of higher-ranked items.

    Class A makes up the first 80% of revenue, B the next 15% and C the rest.
    """
    items_df = aggregate_member_sales(open_warehouse(spark, source), ITEM).filter(
        "total_revenue > 0"
    )
    ranked_df = running_totals(
        items_df.select("item_id", "total_revenue"),
        [desc("total_revenue"), "item_id"],
        rank_no="1",
        so_far="total_revenue",
    )
    grand_total = ranked_df.select(F.sum("total_revenue")).scalar()
    prior_revenue_x100 = (col("so_far") - col("total_revenue")) * 100
    abc_class = (
        when(prior_revenue_x100 < grand_total * 80, "A")
        .when(prior_revenue_x100 < grand_total * 95, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "item_id",
        "total_revenue",
        "rank_no",
        col("so_far").cast("decimal(28,2)").alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def items_bought_together(spark: SparkSession, source: Location) -> DataFrame:
    """Return item pairs that co-occur in at least two visits, with their lift.

    A visit is one buyer at one outlet on one day. A lift above 1 means that the items co-occur
    more often than expected if they were bought independently.
    """
    facts_df = open_warehouse(spark, source).read(FACTS)
    basket_items_df = checkpoint(
        facts_df.selectExpr(*VISIT_KEY, "item_id AS item").dropna().distinct()
    )
    pair_counts_df, visit_count = find_repeated_pairs(basket_items_df, VISIT_KEY)
    pairs_df = pair_counts_df = checkpoint(pair_counts_df)
    item_visits_df = basket_items_df.groupBy("item").count()
    for side, other_side in ("ab", "ba"):
        side_visits_df = item_visits_df.toDF(f"item_{side}", f"visits_{side}")
        pairs_df = lookup(
            pairs_df,
            side_visits_df,
            [f"item_{side}"],
            spread_by=f"item_{other_side}",
            keys_from=pair_counts_df,
        )
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "shared AS pair_visits",
        "visits_a",
        "visits_b",
        f"double(shared) * {visit_count} / (double(visits_a) * visits_b) AS lift",
    )
