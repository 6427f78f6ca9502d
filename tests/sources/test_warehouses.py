"""Tests for shared and backend-specific behavior of Parquet, catalog and database warehouses."""

import shutil
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.rows import add_rows, create_df
from tests.support.spark import (
    largest_task_share,
    get_query_plan,
    collect_rows,
    collect_values,
)
from tillstar.errors import SchemaError
from tillstar.model.record import AMOUNT, BIGINT, DATE, INT, TEXT
from tillstar.model.star import BUYER, FEED
from tillstar.model.table import Table
from tillstar.operators.joins import filter_new_keys
from tillstar.sources.catalog import CatalogWarehouse
from tillstar.sources.database import DatabaseWarehouse
from tillstar.sources.locations import open_warehouse
from tillstar.sources.warehouse import ParquetWarehouse

PAYMENTS = Table(
    "payments", {"id": BIGINT, "note": TEXT, "amount": AMOUNT, "paid": DATE}, "id"
)
BY_FEED = Table("by_feed", {FEED: TEXT, "total": INT}, partition_by=(FEED,))

ROWS = [
    (-(2**63), None, None, None),
    (0, "", Decimal("-0.01"), date(2024, 2, 29)),
    (2**63 - 1, "Ёж's \U0001f43e", Decimal("9999999999.99"), date(1999, 12, 31)),
]


@pytest.fixture
def database(spark):
    return DatabaseWarehouse.in_process(spark)


@pytest.fixture(params=["folder", "catalog", "database"])
def warehouse(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetWarehouse(spark, str(tmp_path / "odd [name] {1}"))
    if request.param == "catalog":
        return CatalogWarehouse(spark, f"shop_{uuid.uuid4().hex}")
    return request.getfixturevalue("database")


def make_payments_df(spark, rows):
    return create_df(spark, PAYMENTS.schema, rows)


def test_rows_round_trip_and_overwrite_preserves_schema(spark, warehouse):
    assert not warehouse.exists(PAYMENTS)
    warehouse.create(PAYMENTS)
    assert warehouse.read(PAYMENTS).isEmpty()

    warehouse.append(PAYMENTS, make_payments_df(spark, ROWS))
    warehouse.create(PAYMENTS)
    assert collect_rows(warehouse.read(PAYMENTS)) == ROWS

    warehouse.overwrite(
        PAYMENTS, spark.sql("SELECT NULL paid, 1.5 amount, 7 id, 8 note, 9 more")
    )
    warehouse.require(PAYMENTS)
    assert collect_rows(warehouse.read(PAYMENTS)) == [(7, "8", Decimal("1.50"), None)]


def test_supports_dynamic_partition_overwrite_and_full_overwrite(spark, warehouse):
    warehouse.replace_partitions(
        BY_FEED, create_df(spark, BY_FEED.schema, [("a", 1), ("b's", 2)])
    )
    warehouse.replace_partitions(
        BY_FEED, create_df(spark, BY_FEED.schema, [("b's", 3)])
    )
    assert collect_rows(warehouse.read(BY_FEED), FEED, "total") == [
        ("a", 1),
        ("b's", 3),
    ]
    warehouse.overwrite(BY_FEED, create_df(spark, BY_FEED.schema, [("c", 4)]))
    assert collect_rows(warehouse.read(BY_FEED), FEED, "total") == [("c", 4)]


def test_copy_inserts_only_missing_rows(spark, source, warehouse):
    source.append(PAYMENTS, make_payments_df(spark, ROWS[:2]))
    warehouse.append(PAYMENTS, make_payments_df(spark, ROWS[1:]))
    warehouse.copy_from(source, PAYMENTS)
    warehouse.copy_from(warehouse, PAYMENTS)
    assert collect_rows(warehouse.read(PAYMENTS)) == ROWS


def test_schema_validation_reports_all_errors_at_once(target):
    add_rows(target, Table("payments", {"id": INT, "note": INT, "amount": AMOUNT}), [])
    with pytest.raises(SchemaError) as exc_info:
        target.require(PAYMENTS, BY_FEED)
    assert str(exc_info.value).split("; ") == [
        "payments.note is int, not string",
        "payments has no column paid",
        "table by_feed does not exist",
    ]


def test_task_output_from_aborted_write_is_never_committed(spark, source, target):
    add_rows(source, PAYMENTS, [{"id": 1}])
    shutil.copytree(
        source.path(PAYMENTS), Path(target.path(PAYMENTS), "_temporary/0/task_1_m_0")
    )
    assert not target.exists(PAYMENTS)
    target.append(PAYMENTS, source.read(PAYMENTS))
    assert collect_values(target.read(PAYMENTS), "id") == [1]


def test_join_does_not_shuffle_bucketed_dimension(spark, no_broadcasts):
    catalog = CatalogWarehouse(spark, f"shop_{uuid.uuid4().hex}", buckets=8)
    catalog.append(BUYER.table, create_df(spark, BUYER.table.schema, zip(range(50))))
    batch_df = create_df(spark, "buyer_id bigint", [(49,), (50,)])
    new_keys_df = filter_new_keys(batch_df, catalog.read(BUYER.table), ["buyer_id"])
    assert get_query_plan(new_keys_df).count("hashpartitioning") == 1
    assert collect_rows(new_keys_df) == [(50,)]


def test_catalog_table_without_lineage_columns_is_readable_but_rejects_appends(spark):
    catalog = CatalogWarehouse(spark, f"shop_{uuid.uuid4().hex}")
    columns = {name: BUYER.table.columns[name] for name in BUYER.table.required}
    catalog.create(Table(BUYER.table.name, columns))
    assert catalog.read(BUYER.table).columns == list(BUYER.table.columns)
    with pytest.raises(SchemaError, match="needs the columns feed, feed_position"):
        catalog.append(BUYER.table, BUYER.table.empty(spark))


def test_failed_database_overwrite_preserves_existing_rows(spark, database):
    database.append(PAYMENTS, make_payments_df(spark, ROWS))
    failing_df = spark.range(1).selectExpr(
        "id", "raise_error('no') note", "0 amount", "NULL paid"
    )
    with pytest.raises(SparkRuntimeException):
        database.overwrite(PAYMENTS, failing_df)
    assert collect_rows(database.read(PAYMENTS)) == ROWS


def test_database_append_skips_already_committed_rows(spark, database):
    database.append(PAYMENTS, make_payments_df(spark, ROWS[:1]))
    database.append(PAYMENTS, make_payments_df(spark, ROWS))
    assert collect_rows(database.read(PAYMENTS)) == ROWS


def test_range_partitioned_database_read_covers_all_keys(spark, database):
    database.append(PAYMENTS, make_payments_df(spark, ROWS))
    for boundaries, num_partitions in ((None, database.connections), ([5, 0, 0], 3)):
        df = database.read(PAYMENTS, boundaries)
        assert f"numPartitions={num_partitions}" in get_query_plan(df)
        assert collect_rows(df) == ROWS


def test_database_read_without_key_is_partitioned_across_configured_connections(
    spark, database
):
    notes_table = Table("notes", {"first": TEXT, "second": TEXT})
    rows = [(None, None), *(("x" * (n % 30), "Ёж ") for n in range(60))]
    database.append(notes_table, create_df(spark, notes_table.schema, rows))
    result_df = open_warehouse(spark, database.address, {"connections": 3}).read(
        notes_table
    )
    assert (
        "numPartitions=3" in get_query_plan(result_df)
        and largest_task_share(result_df) < 0.4
    )
    assert collect_rows(result_df) == [rows[0], *sorted(rows[1:])]
