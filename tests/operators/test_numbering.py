from decimal import Decimal
from itertools import accumulate
from random import Random

from pyspark.sql.functions import desc

from tests.support.faults import simulate_executor_loss
from tests.support.rows import create_df
from tests.support.spark import (
    NO_COALESCING,
    largest_task_share,
    collect_rows,
    settings,
)
from tillstar.operators.numbering import (
    number_rows,
    compute_quantile_boundaries,
    running_totals,
)


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    names = [
        None,
        "",
        "B",
        "a",
        "\uffed",
        "\U0001f43e",
        *(f"n{number}" for number in range(2000)),
    ]
    df = create_df(spark, "name string", zip(Random(1).sample(names, len(names))))
    with settings(spark, NO_COALESCING):
        numbered = number_rows(df, ["name"], "number", after=2**40)
        assert largest_task_share(numbered) < 1 / 4
    sorted_names = [None, *sorted(names[1:])]
    assert collect_rows(numbered, "number", "name") == list(
        enumerate(sorted_names, 2**40 + 1)
    )


def test_row_numbers_are_stable_after_executor_loss(spark):
    df = spark.range(5000).selectExpr("id % 50 AS tied", "id")
    with settings(spark, NO_COALESCING):
        numbered = number_rows(df, ["tied"], "number")
        before = collect_rows(numbered)
        simulate_executor_loss(spark)
        assert collect_rows(numbered) == before


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "number").collect() == []


def test_running_totals_are_exact_across_partitions(spark):
    rng = Random(2)
    amounts = [
        rng.choice([None, Decimal("0.10"), Decimal("-99.99")]) for _ in range(1000)
    ]
    df = create_df(spark, "id int, amount decimal(12,2)", enumerate(amounts))
    with settings(spark, NO_COALESCING):
        totals = running_totals(df, [desc("id")], place="1", so_far="amount")
    expected = accumulate(amount or 0 for amount in reversed(amounts))
    assert collect_rows(totals, "place", "so_far") == list(enumerate(expected, 1))


def test_quantile_boundaries_split_by_row_count_not_value_range(spark):
    ids = spark.range(1000).selectExpr("if(id = 999, 1000000000000, id) AS id")
    boundaries = compute_quantile_boundaries(ids, "id", 4)
    assert all(
        abs(actual - expected) < 10
        for actual, expected in zip(boundaries, [250, 500, 750], strict=True)
    )
    assert compute_quantile_boundaries(ids.limit(0), "id", 4) == []
