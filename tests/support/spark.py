"""Helpers for inspecting Spark sessions and DataFrames."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` plan. Capturing stdout would mix plans across threads."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@contextmanager
def written_plans(
    spark: SparkSession, by: str
) -> Iterator[dict[str | None, list[str]]]:
    """Capture the plan of every write and checkpoint, grouped by thread-local property ``by``."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))

    def with_plan_capture(method):
        def record_and_call(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            plans[spark.sparkContext.getLocalProperty(by)].append(plan)
            return method(df)

        return record_and_call

    with (
        patch.object(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        ),
        patch.object(df_class, "checkpoint", with_plan_capture(df_class.checkpoint)),
    ):
        yield plans


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    folders = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    sizes = {}
    for path in (
        path
        for folder in folders
        for path in Path(str(folder)).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path.name] = path.stat().st_size
    return sizes
