"""Row numbers and running totals over a global order, without a single-partition sort.

Rows are range-partitioned. Each partition computes local values and adds the total of preceding
partitions as an offset; only the partition totals are collected. Range bounds are sampled, so the
partitions are checkpointed to keep them consistent across both passes and any task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx

from tillstar.operators.sizing import sample_for_planning
from tillstar.runtime import checkpoint, materialize_to_parquet

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_INDEX_MASK = (1 << 33) - 1


def _materialize_sorted_partitions(
    df: DataFrame, order: Order, scratch: str | None = None
) -> DataFrame:
    sorted_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    index_expr = f"monotonically_increasing_id() & {_INDEX_MASK}"
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() _slice", f"{index_expr} _index"
    )
    return (
        materialize_to_parquet(scratch, indexed_df)
        if scratch
        else checkpoint(indexed_df)
    )


def _preceding_partition_totals(
    indexed_df: DataFrame, aggs: Sequence[Column]
) -> list[Column]:
    totals_df = indexed_df.groupBy("_slice").agg(*aggs)
    by_partition = {row["_slice"]: row for row in totals_df.collect()}
    offsets = []
    for index, field in enumerate(totals_df.schema.fields[1:], start=1):
        totals = (
            by_partition[n][index] if n in by_partition else 0
            for n in range(max([0, *by_partition]))
        )
        dtype = field.dataType.simpleString()
        literals = ", ".join(
            f"CAST('{value}' AS {dtype})" for value in accumulate(totals, initial=0)
        )
        offsets.append(F.expr(f"array({literals})[_slice]"))
    return offsets


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    after: int = 0,
    scratch: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1`` in the given order.

    If ``scratch`` is set, partitions are materialized in that directory and no checkpoint is left
    behind. An empty ``order`` numbers the rows in their existing order, without a shuffle.
    """
    indexed_df = _materialize_sorted_partitions(df, order, scratch)
    (offset,) = _preceding_partition_totals(indexed_df, [count("*")])
    return indexed_df.withColumn(output_col, offset + col("_index") + (after + 1)).drop(
        "_slice", "_index"
    )


def running_totals(df: DataFrame, order: Order, **sum_exprs: str) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each ``name=expression``."""
    indexed_df = _materialize_sorted_partitions(df, order)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggs = [F.expr(f"sum(coalesce({expr}, 0))") for expr in sum_exprs.values()]
    offsets = _preceding_partition_totals(indexed_df, aggs)
    columns = {
        name: agg.over(window) + offset
        for name, agg, offset in zip(sum_exprs, aggs, offsets)
    }
    return indexed_df.withColumns(columns).drop("_slice", "_index")


def get_max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Return the maximum of a column, or ``default`` if it has no non-null values."""
    max_row = df.select(column).dropna().orderBy(desc(column)).first()
    return default if max_row is None else max_row[0]


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int
) -> list[int]:
    """Return ascending boundaries that split an integer column into buckets of similar size."""
    if num_buckets < 2:
        return []
    fractions = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = (
        sample_for_planning(df)
        .agg(percentile_approx(column, fractions, 100 * num_buckets))
        .first()[0]
    )
    return sorted(set(boundaries or []))
