"""Top-k and ranking operators that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    struct,
)

from tillstar.operators.joins import lookup
from tillstar.operators.numbering import Order, number_rows


def top_rows(df: DataFrame, limit: int, by: str, tie_break: str) -> DataFrame:
    """Return the top rows, ordered by ``by`` descending and ``tie_break`` ascending, nulls last."""
    return df.orderBy(desc_nulls_last(by), asc_nulls_last(tie_break)).limit(limit)


def rank_top_rows(df: DataFrame, limit: int, order: Order) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with ``rank_no`` as the first column.

    The limit is applied first, so the unpartitioned window processes at most ``limit`` rows.
    """
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("rank_no"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], limit: int, order: Order
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank_no``.

    Spark also applies the limit before the shuffle, so a task emits at most that many per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def rank_in_group(
    df: DataFrame, group_col: str, by: str, id_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``by``. Null keys form one group.

    Ties share a rank and leave gaps, as in SQL ``RANK``. A window would sort the largest group in
    a single task, so rows are numbered globally instead. The rank is 1 plus the offset from the
    group's first row to the first row with the same ``by`` value.
    """
    numbered_df = number_rows(df, [group_col, desc(by), id_col], "_place").withColumns(
        {"_group": struct(group_col), "_tie": struct(group_col, by)}
    )
    ranked_df = numbered_df
    for key in ("_tie", "_group"):
        starts_df = numbered_df.groupBy(key).agg(F.min("_place").alias(f"{key}_start"))
        ranked_df = lookup(
            ranked_df, starts_df, [key], spread_by=id_col, keys_from=numbered_df
        )
    return ranked_df.select(
        *df.columns, expr("_tie_start - _group_start + 1").alias(output_col)
    )
