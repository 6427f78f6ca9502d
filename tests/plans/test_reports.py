import re
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import duck
from tests.support.rows import add_rows, make_sale, stage_records
from tests.support.spark import get_query_plan, collect_rows
from tillstar import check_sql
from tillstar.errors import BadInputError, SchemaError
from tillstar.jobs import JOBS
from tillstar.model.star import CALENDAR, FACTS, ITEM, STAGING
from tillstar.model.table import Table
from tillstar.plans.reports import items
from tillstar.plans.reports.monthly_upsert import MONTHLY_MART, monthly_mart_upsert
from tillstar.plans.reports.refresh import MARTS, report_marts_refresh
from tillstar.sources.warehouse import ParquetWarehouse


def test_refresh_replaces_stale_rows_and_matches_reference_sql(spark, sample, target):
    for mart in MARTS[::2]:
        add_rows(target, mart.table, [{}])
    report_marts_refresh(spark, sample, target)
    for mart in MARTS:
        expected = duck.query(sample, check_sql.build_statement(mart.table.name))
        duck.assert_same_table(target.read(mart.table).toArrow(), expected)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table.name)
def test_mart_reads_at_most_three_fact_columns_and_aggregates_before_joining(
    spark, sample, mart
):
    mart_df = mart.table.conform(
        mart.shape(mart.totals(ParquetWarehouse(spark, sample)))
    )
    plan = get_query_plan(mart_df)
    (read_schema,) = re.findall(
        rf"{FACTS.name}.*?ReadSchema: struct<(.*?)>", plan, re.DOTALL
    )
    assert read_schema.count(":") <= 3
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators[:5] == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert ("TakeOrderedAndProject" in operators) == mart.table.name.startswith("top_")


def test_correlation_is_null_for_constant_ratings(spark, source):
    add_rows(
        source,
        ITEM.table,
        ({"item_id": n, "item_rating": Decimal("4.10")} for n in range(7)),
    )
    add_rows(
        source,
        FACTS,
        ({"trans_id": n, "item_id": n, "quantity_sold": n} for n in range(7)),
    )
    assert collect_rows(items.rating_sales_correlation(spark, source)) == [
        (7, None, None)
    ]


UPSERTED_MONTHS = [
    (2024, 2, 1.0, None, 1.0, "unchanged"),
    (2024, 3, 10.0, 2, 5.0, "updated"),
    (2024, 4, 9.0, 2, 9.0, "inserted"),
]


@pytest.fixture
def delivery(source):
    """Return a warehouse with February and March facts and staged March and April sales."""
    calendar_rows = [
        {"calendar_id": month, "full_date": date(2024, month, 1)} for month in (2, 3)
    ]
    add_rows(source, CALENDAR.table, calendar_rows)
    fact_rows = (
        {"trans_id": n, "calendar_id": n, "total_amount": Decimal(1)} for n in (2, 3)
    )
    add_rows(source, FACTS, fact_rows)
    stage_records(
        source, make_sale(), make_sale(sale_date="4/1/2024"), make_sale(buyer_id=None)
    )
    return source


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, delivery, target
):
    february_partition = Path(target.path(MONTHLY_MART), "year_num=2024", "month_num=2")
    assert collect_rows(monthly_mart_upsert(spark, delivery, target)) == UPSERTED_MONTHS
    february_files = set(february_partition.iterdir())
    assert collect_rows(monthly_mart_upsert(spark, delivery, target)) == UPSERTED_MONTHS
    assert set(february_partition.iterdir()) == february_files


def test_repeated_incremental_upserts_match_full_rebuild(spark, delivery, target):
    for start, sale_date in ((10, "3/9/2024"), (20, "2/1/2024"), (30, "3/9/2024")):
        stage_records(
            delivery,
            make_sale(sale_date=sale_date),
            make_sale(sale_date="5/1/2024"),
            start=start,
        )
        for _ in range(2):
            upserted = collect_rows(monthly_mart_upsert(spark, delivery, target))
    assert upserted == collect_rows(monthly_mart_upsert(spark, delivery))
    assert [row[1:4] for row in upserted] == [
        (2, 10, 2),
        (3, 28, 6),
        (4, 9, 2),
        (5, 27, 6),
    ]


def test_upsert_rejects_conflicting_sales_at_processed_positions(
    spark, delivery, target, tmp_path
):
    monthly_mart_upsert(spark, delivery, target)
    other_source = ParquetWarehouse(spark, str(tmp_path / "other"))
    stage_records(other_source, make_sale(total_amount="5"))
    with pytest.raises(BadInputError, match="sales of 2024-3"):
        monthly_mart_upsert(spark, other_source, target)
    assert collect_rows(monthly_mart_upsert(spark, other_source, target, "web shop"))[
        1
    ][:3] == (2024, 3, 15)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("yearly_sales_analysis", FACTS),
        ("period_revenue_comparison", FACTS),
        ("staging_column_profile", STAGING),
    ],
)
def test_report_raises_schema_error_for_missing_column(spark, source, job, table):
    add_rows(source, CALENDAR.table, [])
    columns = {
        name.replace("total_", ""): table.columns[name] for name in table.required
    }
    add_rows(source, Table(table.name, columns), [{}])
    with pytest.raises(SchemaError, match="no column total_amount"):
        JOBS[job](spark, source.folder)


def test_upsert_restores_missing_month_partition(spark, delivery):
    namespace = f"marts_{uuid.uuid4().hex}"
    monthly_mart_upsert(spark, delivery, f"catalog:{namespace}")
    spark.sql(
        f"ALTER TABLE {namespace}.monthly_sales DROP PARTITION (year_num=2024, month_num=2)"
    )
    assert (
        collect_rows(monthly_mart_upsert(spark, delivery, f"catalog:{namespace}"))
        == UPSERTED_MONTHS
    )
