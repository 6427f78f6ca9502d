"""Additive sales measures.

Reports aggregate facts by key before joining the dimension. Map-side aggregation reduces a hot key
to one row per task, and the join is one-to-one. Monetary values stay decimal, so sums are exact in
any order of addition. Averages are carried as a sum and a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillstar.model.record import REVENUE
from tillstar.model.star import FACTS, Dimension
from tillstar.sources.warehouse import Warehouse


def sum_revenue(amount: str | Column = "total_amount") -> Column:
    """Return the exact decimal sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(REVENUE)


def zero_if_null(amount: str | Column) -> Column:
    return coalesce(amount, lit(0)).cast(REVENUE)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def average_order_value() -> Column:
    return safe_divide("total_revenue", "amount_count")


def aggregate_sales(
    facts_df: DataFrame, *keys: str | Column, **extra_aggs: Column
) -> DataFrame:
    """Aggregate facts by key. ``amount_count`` counts the orders with a non-null amount."""
    return facts_df.groupBy(*keys).agg(
        expr("count(*) AS order_count"),
        expr("count(total_amount) AS amount_count"),
        expr("sum(quantity_sold) AS total_quantity"),
        sum_revenue().alias("total_revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def roll_up_sales(
    totals_df: DataFrame, *keys: str | Column, **extra_aggs: Column
) -> DataFrame:
    """Roll up ``aggregate_sales`` output to a coarser grain, with optional extra aggregates."""
    return totals_df.groupBy(*keys).agg(
        expr("sum(order_count) AS order_count"),
        expr("sum(amount_count) AS amount_count"),
        expr("sum(total_quantity) AS total_quantity"),
        sum_revenue("total_revenue").alias("total_revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def aggregate_member_sales(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return attributes and totals per dimension member with sales, excluding unmatched facts."""
    key = dimension.id_column
    members_df = warehouse.read(dimension.table).selectExpr(*dimension.table.required)
    return aggregate_sales(warehouse.read(FACTS), key).join(members_df, key)
