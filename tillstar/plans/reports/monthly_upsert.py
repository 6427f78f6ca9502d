"""Incremental upserts into the monthly sales mart, without rescanning the fact table.

Each contribution to a month is recorded with its feed and ``load_seq`` range, and a month's row is
the sum of its contributions. Only staging rows outside the recorded ranges are added, so staging
can keep growing, and the upsert is idempotent and safe to retry after a failure at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    lit,
    month,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import DecimalType

from tillstar.errors import BadInputError
from tillstar.functions.records import cast_records
from tillstar.model.record import BIGINT, INT, REVENUE, TEXT
from tillstar.model.star import DIGEST, FEED
from tillstar.model.table import Table
from tillstar.operators.joins import lookup
from tillstar.operators.measures import (
    average_order_value,
    roll_up_sales,
    aggregate_sales,
)
from tillstar.plans.loads.star import STAGING_FEED, read_staging
from tillstar.plans.reports.periods import MONTHLY_SALES, daily_sales
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse

_MONTH_KEY = ["year_num", "month_num"]
_OPENING_BALANCE = "stored facts"

MONTHLY_MART = Table(
    "monthly_sales", MONTHLY_SALES.table.columns, partition_by=tuple(_MONTH_KEY)
)
CONTRIBUTIONS = Table(
    "monthly_sales_contributions",
    {
        FEED: TEXT,
        "year_num": INT,
        "month_num": INT,
        "order_count": BIGINT,
        "amount_count": BIGINT,
        "total_quantity": BIGINT,
        "total_revenue": REVENUE,
        "first_seq": BIGINT,
        "last_seq": BIGINT,
        "checksum": DecimalType(38),
    },
    optional=("first_seq", "last_seq", "checksum"),
)


def _year_month_columns(date_column: str) -> list[Column]:
    return [year(date_column).alias("year_num"), month(date_column).alias("month_num")]


def _compute_new_contributions(sales: DataFrame, contributions: DataFrame) -> DataFrame:
    """Aggregate the sales outside each month's already processed ``load_seq`` range."""
    processed_ranges = contributions.groupBy(*_MONTH_KEY).agg(
        F.min("first_seq").alias("low"),
        F.max("last_seq").alias("high"),
        F.sum("checksum").alias("recorded_checksum"),
    )
    sales_with_ranges = lookup(
        sales.select("*", *_year_month_columns("sale_date")),
        processed_ranges,
        _MONTH_KEY,
        "load_seq",
    )
    subtotals = aggregate_sales(
        sales_with_ranges,
        *_MONTH_KEY,
        expr("if(load_seq BETWEEN low AND high, recorded_checksum, NULL) AS expected"),
        first_seq=F.min("load_seq"),
        last_seq=F.max("load_seq"),
        checksum=F.sum(xxhash64("load_seq", DIGEST).cast("decimal(28)")),
    )
    subtotals = checkpoint(subtotals)
    if mismatch := subtotals.filter("checksum != expected").first():
        raise BadInputError(
            f"the sales of {mismatch.year_num}-{mismatch.month_num} from load_seq {mismatch.first_seq}"
            " on are not those that were added; another staging table needs a feed of its own"
        )
    return subtotals.filter("expected IS NULL")


def upsert_months(marts: Warehouse, feed: str, new_contributions: DataFrame) -> None:
    """Append a feed's new contributions and overwrite missing or stale monthly partitions."""
    marts.append(CONTRIBUTIONS, new_contributions.withColumn(FEED, lit(feed)))
    totals = roll_up_sales(marts.read(CONTRIBUTIONS), *_MONTH_KEY)
    updates = MONTHLY_MART.conform(
        totals.withColumn("avg_transaction_value", average_order_value())
    )
    if marts.exists(MONTHLY_MART):
        updates = checkpoint(
            updates.subtract(MONTHLY_MART.conform(marts.read(MONTHLY_MART)))
        )
    marts.replace_partitions(MONTHLY_MART, updates)


def monthly_mart_upsert(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = STAGING_FEED,
) -> DataFrame:
    """Upsert staged sales into the monthly mart and return each month with its ``row_action``.

    If the mart does not exist, it is first backfilled from the fact table. ``feed`` identifies
    the staging table and must stay the same for all batches loaded into that table.
    """
    marts = open_target(spark, target, "monthly-mart")
    marts.create(CONTRIBUTIONS)
    if not marts.exists(MONTHLY_MART):
        monthly_totals = roll_up_sales(
            daily_sales(open_warehouse(spark, source)),
            *_year_month_columns("full_date"),
        )
        backfilled = marts.read(CONTRIBUTIONS).filter(col(FEED) == _OPENING_BALANCE)
        upsert_months(
            marts,
            _OPENING_BALANCE,
            monthly_totals.join(backfilled, _MONTH_KEY, "left_anti"),
        )
    records = cast_records(read_staging(spark, source))
    sales = records.filter("buyer_id IS NOT NULL AND sale_date IS NOT NULL")
    is_current_feed = col(FEED) == feed
    upsert_months(
        marts,
        feed,
        _compute_new_contributions(
            sales, marts.read(CONTRIBUTIONS).filter(is_current_feed)
        ),
    )

    action = (
        when(bool_and(is_current_feed), "inserted")
        .when(bool_or(is_current_feed), "updated")
        .otherwise("unchanged")
    )
    actions = (
        marts.read(CONTRIBUTIONS).groupBy(*_MONTH_KEY).agg(action.alias("row_action"))
    )
    return marts.read(MONTHLY_MART).join(actions, _MONTH_KEY)
