from decimal import Decimal

import pytest
from tests.support.rows import add_rows, make_sale, stage_records
from tests.support.spark import collect_rows, collect_values, written_plans
from tillstar.errors import BadInputError, SchemaError
from tillstar.functions.records import cast_records
from tillstar.model.record import BIGINT
from tillstar.model.star import (
    BUYER,
    DIMENSIONS,
    FACTS,
    OUTLET,
    STAGING,
    STAR_TABLES,
    VENDOR,
)
from tillstar.model.table import Table
from tillstar.operators.members import insert_members
from tillstar.plans.loads.dimensions import dim_vendor_merge
from tillstar.plans.loads.star import (
    STAGING_QUARANTINE,
    load_new_rows,
    load_star,
    load_star_strictly,
    snowflake_strict_load,
    star_batch_load,
)

SALES = (
    make_sale(buyer_id="007", buyer_email="first", outlet_city=""),
    make_sale(
        buyer_id="7.0", buyer_email="second", outlet_city=None, vendor_name="Other"
    ),
    make_sale(
        buyer_id="0", item_id="2", outlet_name="", sale_date="soon", total_amount="much"
    ),
    make_sale(buyer_id="", item_id="3", outlet_name="A"),
)
EXPECTED_FACTS = [
    (1, "first", 2, 1, "vendor_name", Decimal("9.00")),
    (2, "first", 2, 1, "vendor_name", Decimal("9.00")),
    (3, "buyer_email", None, None, "vendor_name", None),
]


def test_incremental_load_skips_processed_rows_unless_a_row_arrives_late(
    source, target, monkeypatch
):
    loaded_batches = []
    monkeypatch.setattr(
        "tillstar.plans.loads.star.load_star",
        lambda staging_df, *_: loaded_batches.append(
            collect_values(staging_df, "load_seq")
        ),
    )
    for load_seq in (5, 7, 6, 8):
        stage_records(source, make_sale(), start=load_seq)
        load_new_rows(source.read(STAGING), target)
    load_new_rows(source.read(STAGING), target)
    assert loaded_batches == [[5], [7], [5, 6, 7], [8]]


def test_surrogate_keys_do_not_collide_when_positions_span_64_bits(source, target):
    add_rows(target, FACTS, [{"trans_id": 2**62}])
    duplicate_outlets = [
        {"outlet_id": 8, "outlet_city": None},
        {"outlet_id": 5, "outlet_city": ""},
    ]
    add_rows(
        target,
        OUTLET.table,
        (outlet | {"outlet_name": "Twin"} for outlet in duplicate_outlets),
    )
    stage_records(
        source, make_sale(outlet_name="Twin", outlet_city=None), start=-(2**63)
    )
    stage_records(source, make_sale(outlet_name="New"), start=2**63 - 1)

    load_star(source.read(STAGING), target)
    fact_rows = collect_rows(target.read(FACTS), "trans_id", "outlet_id")
    assert fact_rows == [(2**62, None), (2**62 + 1, 5), (2**62 + 2, 9)]


def test_load_raises_schema_error_for_missing_staging_columns(spark, source):
    add_rows(source, Table(STAGING.name, {"load_seq": BIGINT}), [])
    with pytest.raises(SchemaError, match="no column buyer_age"):
        star_batch_load(spark, source)


def test_strict_load_quarantines_invalid_rows_once_and_excludes_them_from_dimensions(
    spark, source, target
):
    invalid_sale = make_sale(
        buyer_id="2", buyer_age="7.0", item_size="x" * 51, sale_date="2/30/2024"
    )
    stage_records(source, invalid_sale, make_sale(buyer_age=" "))
    for _ in range(2):
        assert collect_values(
            snowflake_strict_load(spark, source, target), "load_seq"
        ) == [2]
    assert collect_values(target.read(BUYER.table), "buyer_id") == [1]
    assert collect_rows(
        target.read(STAGING_QUARANTINE), "load_seq", "buyer_age", "problems"
    ) == [(1, "7.0", "buyer_age:not_whole,sale_date:unreadable,item_size:too_long")]


def test_aborted_strict_load_writes_nothing(spark, source, target):
    stage_records(source, make_sale(), make_sale(item_price="1e9"))
    with pytest.raises(BadInputError, match="row 2 .* item_price:out_of_range"):
        snowflake_strict_load(spark, source, target, abort=True)
    assert not any(map(target.exists, (*STAR_TABLES, STAGING_QUARANTINE)))


def test_merges_are_cumulative_and_leave_source_dimension_unchanged(
    spark, source, target
):
    add_rows(
        source,
        VENDOR.table,
        [{"vendor_id": 40, "vendor_name": "Old", "vendor_city": ""}],
    )
    stage_records(
        source,
        make_sale(vendor_name="Old", vendor_city=None),
        make_sale(vendor_name="B"),
    )
    dim_vendor_merge(spark, source, target)
    stage_records(source, make_sale(vendor_name="A"), start=3)
    merged_df = dim_vendor_merge(spark, source, target)
    assert collect_rows(merged_df, "vendor_id", "vendor_name", "is_new") == [
        (40, "Old", False),
        (41, "B", True),
        (42, "A", True),
    ]
    assert source.read(VENDOR.table).count() == 1


@pytest.mark.parametrize("load", [load_star, load_new_rows, load_star_strictly])
def test_batch_with_conflicting_positions_requires_separate_feed(source, target, load):
    stage_records(source, make_sale(), make_sale())
    original_df = source.read(STAGING)
    conflicting_df = original_df.replace("1", "2", "buyer_id")
    load(original_df, target)
    with pytest.raises(BadInputError, match="position 1 of feed staging"):
        load(conflicting_df, target)
    assert collect_values(target.read(BUYER.table), "buyer_id") == [1]

    load(conflicting_df, target, "web shop")
    load(original_df, target)
    assert collect_values(target.read(FACTS), "buyer_id") == [1, 1, 2, 2]


def test_insert_members_skips_writes_and_checkpoints_when_no_members_are_new(
    spark, source, target
):
    stage_records(source, *SALES)
    load_star(source.read(STAGING), target)
    with written_plans(spark, by="test.job") as plans:
        insert_members(cast_records(source.read(STAGING)), target, DIMENSIONS, "again")
    assert not plans
