"""Deduplication by key, using a position column so results do not depend on physical row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(df: DataFrame, key: Sequence[str], position_col: str) -> DataFrame:
    """Return the row with the lowest position for each key."""
    return _deduplicate_by_position(df, key, position_col, "min_by")


def last_per_key(df: DataFrame, key: Sequence[str], position_col: str) -> DataFrame:
    """Return the row with the highest position for each key."""
    return _deduplicate_by_position(df, key, position_col, "max_by")


def _deduplicate_by_position(
    df: DataFrame, key: Sequence[str], position_col: str, agg_func: str
) -> DataFrame:
    """Deduplicate by aggregation, so each task shuffles one row per key, even for hot keys."""
    value_cols = ", ".join(name for name in df.columns if name not in key)
    selected_row = expr(f"{agg_func}(struct({value_cols}), {position_col}) AS survivor")
    return df.groupBy(*key).agg(selected_row).select(*key, "survivor.*")
