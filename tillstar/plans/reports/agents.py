"""Sales agent performance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, zeroifnull

from tillstar.model.star import AGENT, FACTS
from tillstar.operators.measures import zero_if_null, sum_revenue
from tillstar.operators.ranking import rank_in_group
from tillstar.sources.locations import Location, open_warehouse


def agent_sales_report(spark: SparkSession, source: Location) -> DataFrame:
    """Return each agent's orders, distinct buyers, revenue and revenue rank in their country."""
    star = open_warehouse(spark, source)
    agent_totals = (
        star.read(FACTS)
        .groupBy("agent_id")
        .agg(
            count("*").alias("orders"),
            count_distinct("buyer_id").alias("buyers"),
            sum_revenue().alias("revenue"),
        )
    )
    agents = (
        star.read(AGENT.table)
        .join(agent_totals, "agent_id", "left")
        .select(
            "agent_id",
            "agent_country",
            zeroifnull("orders").alias("order_count"),
            zeroifnull("buyers").alias("buyer_count"),
            zero_if_null("revenue").alias("total_revenue"),
        )
    )
    return rank_in_group(
        agents, "agent_country", "total_revenue", "agent_id", "country_rank"
    )
