"""SCD Type 2 item history, tracking changes that the first-record-wins item dimension discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, max_by, struct

from tillstar.functions.records import cast_records
from tillstar.model.record import BIGINT, DATE, INT, REVENUE
from tillstar.model.star import typed_columns
from tillstar.model.table import Table
from tillstar.operators.joins import lookup
from tillstar.operators.measures import zero_if_null
from tillstar.plans.loads.star import read_staging
from tillstar.runtime import run_concurrently, scratch_folder, materialize_to_parquet
from tillstar.sources.locations import Location, open_target

_TRACKED_COLUMNS = ("item_name", "item_category", "item_price")
_VERSION_KEY_COLUMNS = {"item_id": BIGINT, "version_no": INT}

ITEM_VERSIONS = Table(
    "item_versions",
    _VERSION_KEY_COLUMNS
    | typed_columns(*_TRACKED_COLUMNS)
    | {
        "valid_from": DATE,
        "valid_to": DATE,
        "sales_count": BIGINT,
        "total_revenue": REVENUE,
    },
)
VERSIONED_SALES = Table(
    "versioned_sales",
    {"load_seq": BIGINT, **_VERSION_KEY_COLUMNS}
    | typed_columns("sale_date", "buyer_id", "quantity_sold", "total_amount"),
    primary_key="load_seq",
)


def item_version_history(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rebuild each item's name, category and price history, and link every sale to its version.

    An item's daily state comes from its last loaded record for that day. Each state change starts
    a new version, valid until ``valid_to`` (exclusive). A late-arriving record can split an
    existing version, so ``item_versions`` and ``versioned_sales`` are fully overwritten.
    """
    warehouse = open_target(spark, target, "history")
    records = cast_records(read_staging(spark, source))
    records = records.filter("item_id IS NOT NULL AND sale_date IS NOT NULL")
    with scratch_folder(spark, "history") as scratch:
        item_days = materialize_to_parquet(scratch, _aggregate_item_days(records))
        join_keys = ["item_id", "sale_date"]
        sales = records.filter("buyer_id IS NOT NULL")
        sales = lookup(
            sales,
            item_days.select(*join_keys, "version_no"),
            join_keys,
            spread_by="load_seq",
        )
        run_concurrently(
            spark,
            [
                lambda: warehouse.overwrite(
                    ITEM_VERSIONS, _build_item_versions(item_days)
                ),
                lambda: warehouse.overwrite(VERSIONED_SALES, sales),
            ],
        )
    return warehouse.read(ITEM_VERSIONS)


def _aggregate_item_days(records: DataFrame) -> DataFrame:
    """Aggregate to one row per item and day, then assign version numbers.

    Aggregating first bounds each window partition by the number of calendar days.
    """
    item_days = records.groupBy("item_id", "sale_date").agg(
        max_by(struct(*_TRACKED_COLUMNS), "load_seq").alias("state"),
        count("buyer_id").alias("sales_count"),
        expr("sum(total_amount) FILTER (WHERE buyer_id IS NOT NULL) AS revenue"),
    )
    window = Window.partitionBy("item_id").orderBy("sale_date")
    flagged = item_days.withColumn(
        "changed", ~col("state").eqNullSafe(lag("state").over(window))
    )
    return flagged.withColumn("version_no", count_if("changed").over(window))


def _build_item_versions(item_days: DataFrame) -> DataFrame:
    versions = item_days.groupBy(*_VERSION_KEY_COLUMNS, "state").agg(
        F.min("sale_date").alias("valid_from"),
        F.sum("sales_count").alias("sales_count"),
        zero_if_null(F.sum("revenue")).alias("total_revenue"),
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("item_id").orderBy("version_no")
    )
    return versions.select("*", "state.*", next_start.alias("valid_to"))
