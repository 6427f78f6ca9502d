"""Fact-to-dimension joins that handle large inputs and skewed join keys.

A side is broadcast only if its estimated size is within the session's broadcast threshold.
Otherwise a shuffle join is used, with hot keys salted to distribute them across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tillstar.operators.sizing import (
    sample_for_planning,
    fits_broadcast,
    fits_hash_join,
    shuffle_partitions,
)

_MIN_SALTS = 64
_MAX_SALTS = 2048


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
    get_hot_hashes: Callable[[], list[int]] | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Perform a many-to-one left, inner, semi or anti join against a lookup table.

    The join key columns must have the same types on both sides. ``spread_by`` is a column that
    varies within a key, such as a row id. Salts are derived from it deterministically, so task
    retries send each row to the same partition. ``keys_from`` is a cheaper DataFrame with the same
    keys, used for hot key detection when ``rows`` itself requires a shuffle. ``get_hot_hashes``
    lets several lookups share one detection pass. ``by_hash`` requests a shuffle hash join to
    avoid sorting, provided that each partition of the lookup table fits in memory.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), on, how)
    keys_df = (rows if keys_from is None else keys_from).select(*on)
    if fits_broadcast(keys_df):
        return rows.join(lookup_df.join(keys_df, on, "left_semi"), on, how)

    if by_hash and fits_hash_join(lookup_df):
        lookup_df = lookup_df.hint("shuffle_hash")
    salt_count = _get_salt_count(rows)
    hot_hashes = (
        get_hot_hashes() if get_hot_hashes else _find_hot_key_hashes(keys_df, [on])
    )
    if not hot_hashes:
        return rows.join(lookup_df, on, how)
    is_hot = f"{_key_hash(on)} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    row_salt = expr(f"if({is_hot}, pmod(hash({spread_by}), {salt_count}), 0)")
    exploded_salts = expr(f"explode(sequence(0, if({is_hot}, {salt_count - 1}, 0)))")
    return (
        rows.withColumn("_salt", row_salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def _get_salt_count(rows: DataFrame) -> int:
    return min(max(shuffle_partitions(rows), _MIN_SALTS), _MAX_SALTS)


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64('{key[0]}', {', '.join(key)})"


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[int]:
    """Return the hashes of key values that need salting, checking all join keys in one pass."""
    max_hot_keys = _get_salt_count(rows) * len(keys)
    hashes_df = rows.selectExpr(
        f"explode(array({', '.join(map(_key_hash, keys))})) AS key_hash"
    )
    counts_df = sample_for_planning(hashes_df).rollup("key_hash").count()
    top_counts = dict(counts_df.orderBy(desc("count")).take(max_hot_keys))
    total = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * max_hot_keys > total
    ]


def lookup_all(
    rows: DataFrame,
    dimension_dfs: Sequence[DataFrame],
    spread_by: str,
    how: str = "left",
    by_hash: bool = False,
) -> DataFrame:
    """Join the rows to several dimensions, using each dimension's first column as the join key."""
    join_keys = [dimension_df.columns[:1] for dimension_df in dimension_dfs]
    joined_df = rows
    get_hot_hashes = cache(partial(_find_hot_key_hashes, rows, join_keys))
    for dimension_df, key in zip(dimension_dfs, join_keys):
        joined_df = lookup(
            joined_df, dimension_df, key, spread_by, how, rows, get_hot_hashes, by_hash
        )
    return joined_df


def filter_new_keys(
    rows: DataFrame,
    existing_df: DataFrame,
    on: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Expects one input row per key.

    For a small batch and a large table, the table is first semi-joined to the batch's keys, so
    that it is scanned but not shuffled.
    """
    on = list(on)
    existing_keys_df = existing_df.select(*on)
    if not fits_broadcast(existing_keys_df):
        batch_keys_df = (rows if keys_from is None else keys_from).select(*on)
        if fits_broadcast(batch_keys_df):
            existing_keys_df = existing_keys_df.join(batch_keys_df, on, "left_semi")
    return rows.join(existing_keys_df, on, "left_anti")
