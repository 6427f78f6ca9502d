import pytest

from tests.support.spark import (
    NO_COALESCING,
    largest_task_share,
    get_query_plan,
    collect_rows,
    settings,
)
from tillstar.operators import sizing
from tillstar.operators.joins import filter_new_keys, lookup
from tillstar.runtime import checkpoint


@pytest.fixture
def sales(spark):
    """Return skewed sales: a third of the rows have join key 1 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr(key_expr, "id")


@pytest.fixture
def members(spark):
    return spark.range(400).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(sales, members, no_broadcasts, how):
    salted = lookup(sales, members, ["key"], "id", how)
    assert "_salt" in get_query_plan(salted)
    assert collect_rows(salted) == collect_rows(sales.join(members, "key", how))


def test_hot_and_null_keys_are_distributed_across_tasks(
    spark, sales, members, no_broadcasts
):
    with settings(spark, NO_COALESCING):
        assert largest_task_share(sales.join(members, "key", "left")) > 1 / 3
        assert largest_task_share(lookup(sales, members, ["key"], "id")) < 1 / 5


def test_hot_keys_are_detected_from_sample_of_large_input(
    spark, sales, members, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(sizing, "_PLANNING_BYTES", sizing.input_bytes(sales) // 10)
    assert sizing.sample_for_planning(sales).count() < 1000
    with settings(spark, NO_COALESCING):
        joined = lookup(sales, members, ["key"], "id")
        assert largest_task_share(joined) < 1 / 5
        assert joined.count() == 6000


def test_hot_keys_are_detected_when_spark_overestimates_checkpoint_size(
    sales, members, no_broadcasts
):
    joined = sales
    for _ in range(3):
        joined = joined.join(sales.select("id"), "id")
    assert "_salt" in get_query_plan(lookup(checkpoint(joined), members, ["key"], "id"))


def test_lookup_table_is_broadcast_only_below_threshold(spark, sales, members):
    assert "BroadcastHashJoin" in get_query_plan(lookup(sales, members, ["key"], "id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_query_plan(lookup(sales, members, ["key"], "id"))


def test_large_table_is_prefiltered_by_small_batch_keys(spark):
    batch = spark.range(99_998, 100_002).toDF("key")
    existing = spark.range(100_000).selectExpr("id AS key", "-id AS label")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        new_keys = filter_new_keys(batch, existing, ["key"])
        joined = lookup(batch, existing, ["key"], "key")
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_keys)
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined)
        assert collect_rows(new_keys) == [(100_000,), (100_001,)]
        assert collect_rows(joined) == collect_rows(batch.join(existing, "key", "left"))
