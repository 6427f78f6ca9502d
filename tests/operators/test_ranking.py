from pyspark.sql import Window
from pyspark.sql.functions import desc, rank

from tests.support.rows import create_df
from tests.support.spark import (
    NO_COALESCING,
    largest_task_share,
    get_query_plan,
    collect_rows,
    settings,
)
from tillstar.operators.ranking import rank_in_group, top_per_group, top_rows
from tillstar.operators.survivors import first_per_key, last_per_key


def test_top_rows_sorts_nulls_last_and_breaks_ties_by_lowest_id(spark):
    df = create_df(
        spark, "id int, score int", [(1, None), (4, 5), (3, 5), (2, -1), (5, 9)]
    )
    assert [row.id for row in top_rows(df, 4, "score", "id").collect()] == [5, 3, 4, 2]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS side", "id"), ["side"], 2, ["id"]
    )
    assert collect_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "row_number(), 2, Partial" in get_query_plan(top_df)


def test_rank_in_group_matches_window_rank_without_partition_skew(spark, no_broadcasts):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN '' WHEN 1 THEN 'a' END AS country",
        "id % 7 DIV 4 AS score",
    )
    expected = rank().over(Window.partitionBy("country").orderBy(desc("score")))
    with settings(spark, NO_COALESCING):
        ranked = rank_in_group(df, "country", "score", "id", "rank")
        assert largest_task_share(ranked) < 1 / 4
        assert collect_rows(ranked) == collect_rows(df.withColumn("rank", expected))


def test_first_and_last_per_key_keep_whole_rows_including_nulls(spark):
    df = create_df(
        spark,
        "key string, position int, name string",
        [("a", 2, "late"), ("a", 1, None), (None, 4, "y"), (None, 3, "x")],
    )
    assert collect_rows(first_per_key(df, ["key"], "position")) == [
        (None, 3, "x"),
        ("a", 1, None),
    ]
    assert collect_rows(last_per_key(df, ["key"], "position")) == [
        (None, 4, "y"),
        ("a", 2, "late"),
    ]
