"""Dimension loading: look up the members that records reference and insert the missing ones.

Inputs are typed sales records with a ``feed_position``; the lowest position is the earliest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillstar.model.star import CALENDAR, FEED, ITEM, POSITION, VENDOR, Dimension
from tillstar.operators.joins import filter_new_keys, lookup
from tillstar.operators.numbering import get_max_value, number_rows
from tillstar.runtime import cached, run_concurrently, scratch_folder
from tillstar.sources.warehouse import Warehouse

_DATE_PARTS = {
    "day_num": "day",
    "month_num": "month",
    "year_num": "year",
    "quarter_num": "quarter",
}


def with_natural_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Normalize the natural key of records or dimension members for joining.

    Empty names become null. Null cities become empty strings, so that unknown cities match in an
    equi-join. For the calendar dimension, a record's natural key is its sale date.
    """
    if dimension.is_keyed_by_name_and_city:
        name, city = dimension.natural_key
        return df.withColumns(
            {name: expr(f"nullif({name}, '')"), city: expr(f"coalesce({city}, '')")}
        )
    return (
        df.withColumnRenamed("sale_date", "full_date") if dimension is CALENDAR else df
    )


def filter_has_natural_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows that have a natural key for the dimension."""
    return with_natural_key(df, dimension).filter(
        f"{dimension.natural_key[0]} IS NOT NULL"
    )


def ids_by_natural_key(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one id per natural key, choosing the lowest if the key has duplicates."""
    return (
        filter_has_natural_key(members_df, dimension)
        .groupBy(*dimension.natural_key)
        .agg(F.min(dimension.id_column).alias(dimension.id_column))
    )


def with_surrogate_ids(
    records_df: DataFrame,
    star: Warehouse,
    dimensions: Sequence[Dimension],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add each dimension's surrogate id, or null if unmatched, without duplicating rows."""
    key_source_df = records_df if keys_from is None else keys_from
    for dimension in dimensions:
        records_df = lookup(
            with_natural_key(records_df, dimension),
            ids_by_natural_key(star.read(dimension.table), dimension),
            dimension.natural_key,
            spread_by=POSITION,
            keys_from=with_natural_key(key_source_df, dimension),
        )
    return records_df


def get_attribute_fields(dimension: Dimension) -> list[str]:
    """Return the record fields needed to build a member, excluding its natural key."""
    if dimension is CALENDAR:
        return []
    if dimension is ITEM:
        return [
            *(name for name in ITEM.attributes if name != "vendor_id"),
            *VENDOR.natural_key,
        ]
    return dimension.attributes


class MemberInserter:
    """Inserts the new dimension members found in records. Existing members are never updated.

    New keys are first detected for all dimensions using only the key columns; usually there are
    none. Only the earliest record for each new key is then read and cast. Surrogate ids continue
    from the highest existing id, without gaps, in natural key order.
    """

    def __init__(
        self, star: Warehouse, dimensions: Sequence[Dimension], feed: str
    ) -> None:
        self._star = star
        self._dimensions = dimensions
        self._feed = feed
        self._highest_ids: dict[str, int] = {}

    def insert(self, records_df: DataFrame) -> None:
        with scratch_folder(self._star.spark, "members") as scratch:
            with cached(self._absent_keys(records_df)) as new_keys_df:
                if not (
                    counts := dict(new_keys_df.groupBy("entity").count().collect())
                ):
                    return
                # Numbering also materializes the keys; a warehouse write invalidates the cache.
                numbered_df = number_rows(
                    new_keys_df, ["entity", "key"], "place", scratch=scratch
                )
            self._append(records_df, numbered_df, counts)

    def _append(
        self, records_df: DataFrame, numbered_df: DataFrame, counts: dict[str, int]
    ) -> None:
        """Load dimensions concurrently, except that items load after the vendors they reference."""

        def append_sequentially(*chain: Dimension) -> None:
            for dimension in chain:
                entity = dimension.entity
                positions_df = numbered_df.filter(col("entity") == entity).select(
                    POSITION, "place"
                )
                members_df = build_members(
                    records_df, positions_df, self._star, dimension
                )
                if dimension.has_surrogate_id:
                    max_id = self._take_highest_id(dimension)
                    offset = max_id - sum(
                        count for name, count in counts.items() if name < entity
                    )
                    members_df = members_df.withColumn(
                        dimension.id_column, col("place") + offset
                    )
                self._star.append(
                    dimension.table, members_df.withColumn(FEED, lit(self._feed))
                )
                if dimension.has_surrogate_id:
                    self._highest_ids[entity] = max_id + counts[entity]

        dims_to_load = [
            dimension for dimension in self._dimensions if dimension.entity in counts
        ]
        snowflake_dims = [
            dimension for dimension in (VENDOR, ITEM) if dimension in dims_to_load
        ]
        chains = [
            snowflake_dims,
            *([dim] for dim in dims_to_load if dim not in snowflake_dims),
        ]
        run_concurrently(
            self._star.spark, (partial(append_sequentially, *chain) for chain in chains)
        )

    def _take_highest_id(self, dimension: Dimension) -> int:
        """Pop the cached maximum id, or read it from the table.

        The id is cached again only after a successful write, so a failure forces a fresh read.
        """
        if dimension.entity in self._highest_ids:
            return self._highest_ids.pop(dimension.entity)
        return get_max_value(self._star.read(dimension.table), dimension.id_column)

    def _absent_keys(self, records_df: DataFrame) -> DataFrame:
        """Return the ``entity``, ``key`` and earliest record position of each new member."""
        for dimension in self._dimensions:
            records_df = with_natural_key(records_df, dimension)
        existing_key_dfs = [
            _extract_natural_keys(
                with_natural_key(self._star.read(dimension.table), dimension),
                [dimension],
            )
            for dimension in self._dimensions
        ]
        batch_keys_df = _extract_natural_keys(records_df, self._dimensions)
        first_seen_df = batch_keys_df.groupBy("entity", "key").agg(
            F.min(POSITION).alias(POSITION)
        )
        return filter_new_keys(
            first_seen_df, reduce(DataFrame.union, existing_key_dfs), ["entity", "key"]
        )


def build_members(
    records_df: DataFrame,
    positions_df: DataFrame,
    star: Warehouse,
    dimension: Dimension,
) -> DataFrame:
    """Build a dimension member from the record at each position in ``positions_df``."""
    key = dimension.natural_key
    candidates_df = with_natural_key(records_df, dimension).select(
        *key, *get_attribute_fields(dimension), POSITION
    )
    members_df = candidates_df.join(positions_df, POSITION)
    if dimension.is_keyed_by_name_and_city:
        return members_df.withColumn(key[1], expr(f"nullif({key[1]}, '')"))
    if dimension is CALENDAR:
        date_parts = (
            f"{function}(full_date) AS {name}" for name, function in _DATE_PARTS.items()
        )
        return members_df.selectExpr("*", *date_parts)
    if dimension is ITEM:
        return with_surrogate_ids(members_df, star, [VENDOR], keys_from=candidates_df)
    return members_df


def _extract_natural_keys(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Extract natural keys into a common schema that preserves each dimension's sort order."""

    def build_key_struct(dimension: Dimension) -> str:
        first_col, *city_cols = dimension.natural_key
        numeric_expr = f"unix_date({first_col})" if dimension is CALENDAR else first_col
        parts = (
            ("0", first_col, *city_cols) if city_cols else (numeric_expr, "''", "''")
        )
        key = "named_struct('number', bigint({}), 'name', {}, 'city', {})".format(
            *parts
        )
        return f"struct('{dimension.entity}' AS entity, {key} AS key)"

    key_structs = ", ".join(map(build_key_struct, dimensions))
    keys_df = df.selectExpr(POSITION, f"inline(array({key_structs}))")
    return keys_df.filter("key.number IS NOT NULL AND key.name IS NOT NULL")


def insert_members(
    records_df: DataFrame, star: Warehouse, dimensions: Sequence[Dimension], feed: str
) -> None:
    """Insert the new dimension members from a single batch."""
    MemberInserter(star, dimensions, feed).insert(records_df)
