import pytest

from tests.support.faults import SimulatedCrash
from tests.support.rows import make_sale, stage_records
from tests.support.spark import collect_rows, collect_values
from tillstar.errors import BadInputError
from tillstar.model.star import BUYER, FACTS, FEED, ITEM, POSITION, STAGING, VENDOR
from tillstar.plans.loads.rollback import delivery_rollback, withdraw_file
from tillstar.plans.loads.star import load_star
from tillstar.plans.quality.star_audits import assert_key_constraints


@pytest.fixture
def staging(source, target):
    stage_records(
        source,
        make_sale(
            buyer_id="1", item_name="Wrong", vendor_name="A", source_file="wrong.csv"
        ),
        make_sale(buyer_id="2", source_file="wrong.csv", vendor_name="A"),
        make_sale(buyer_id=None, item_name=None, vendor_name="B", source_file="b.csv"),
        make_sale(
            buyer_id="2", item_name="Third", vendor_name="C", source_file="c.csv"
        ),
    )
    load_star(source.read(STAGING), target)
    return source.read(STAGING)


def test_rerun_completes_rollback_after_crash_truncates_table(
    spark, staging, source, target, monkeypatch
):
    original_overwrite = target.overwrite

    def truncate_items_and_crash(table, rows):
        original_overwrite(table, rows.limit(0) if table is ITEM.table else rows)
        if table is ITEM.table:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, "overwrite", truncate_items_and_crash)
        withdraw_file(target, staging, "wrong.csv")
    with pytest.raises(BadInputError, match="finish withdrawing wrong.csv"):
        withdraw_file(target, staging, "b.csv")

    assert collect_rows(delivery_rollback(spark, source, target)) == collect_rows(
        delivery_rollback(spark, source, target)
    )
    assert collect_rows(target.read(FACTS), "trans_id", POSITION) == [(3, 4)]
    assert collect_rows(target.read(ITEM.table), "item_name", "vendor_id") == [
        (None, 2)
    ]
    assert collect_rows(target.read(VENDOR.table), "vendor_id", "vendor_name") == [
        (2, "B"),
        (3, "C"),
    ]
    assert collect_rows(target.read(BUYER.table), "buyer_id", POSITION) == [(2, 4)]
    assert_key_constraints(target)


def test_rollbacks_are_cumulative_and_preserve_members_referenced_by_other_feeds(
    staging, target
):
    load_star(staging.filter("load_seq = 1"), target, "web shop")
    for file_name in ("wrong.csv", "b.csv"):
        withdraw_file(target, staging, file_name)
    assert collect_rows(target.read(FACTS), FEED, POSITION) == [
        ("staging", 4),
        ("web shop", 1),
    ]
    assert collect_values(target.read(BUYER.table), "buyer_id") == [1, 2]
    assert collect_values(target.read(ITEM.table), "item_name") == ["Third"]
    assert_key_constraints(target)
    with pytest.raises(BadInputError, match="no row from typo.csv"):
        withdraw_file(target, staging, "typo.csv")
