"""Data quality audits for the star schema. Parquet does not enforce key constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillstar.errors import IntegrityError
from tillstar.model.star import (
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    SALE_COLUMNS,
    STAR_TABLES,
    Dimension,
)
from tillstar.model.table import Table
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def count_rows(star: Warehouse, alias: str = "row_count") -> DataFrame:
    return _union(
        star.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"count(*) AS {alias}"
        )
        for table in STAR_TABLES
    )


def star_row_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Validate that all seven tables exist with their declared columns and return row counts."""
    star = open_warehouse(spark, source)
    star.require(*STAR_TABLES)
    return count_rows(star)


def _audit_foreign_key(star: Warehouse, child: Table, parent: Dimension) -> DataFrame:
    key = parent.id_column
    key_counts = star.read(child).groupBy(key).agg(count("*").alias("uses"))
    parent_keys = star.read(parent.table).selectExpr(key, "true AS is_member")
    is_orphan = f"{key} IS NOT NULL AND is_member IS NULL"
    return key_counts.join(parent_keys, key, "full").selectExpr(
        f"'{child.name}' AS child_table",
        f"'{key}' AS key_column",
        "coalesce(sum(uses), 0) AS row_count",
        f"coalesce(sum(uses) FILTER (WHERE {key} IS NULL), 0) AS null_rows",
        f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
        "count_if(uses IS NULL) AS unused_members",
    )


def star_foreign_key_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Count nulls, orphans and unreferenced dimension members for each foreign key."""
    star = open_warehouse(spark, source)
    return _union(
        _audit_foreign_key(star, child, parent) for child, parent in FOREIGN_KEYS
    )


def _audit_unique_key(
    star: Warehouse, table: Table, kind: str, key: Sequence[str]
) -> DataFrame:
    key_counts = (
        star.read(table).groupBy(*map(expr, key)).agg(count("*").alias("copies"))
    )
    return key_counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{kind}' AS key_kind",
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(max(copies), 0) AS max_copies",
    )


def _natural_key(dimension: Dimension) -> Sequence[str]:
    if dimension.is_keyed_by_name_and_city:
        name_column, city_column = dimension.natural_key
        return [name_column, f"coalesce({city_column}, '')"]
    return dimension.natural_key


def star_unique_key_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Count duplicated values and their maximum frequency for each primary and natural key.

    Fact rows that differ only by id count as duplicates, since they may indicate a replayed load.
    """
    star = open_warehouse(spark, source)
    key_specs = [(table, "primary", [table.primary_key]) for table in STAR_TABLES]
    key_specs += [
        (dimension.table, "natural", _natural_key(dimension))
        for dimension in DIMENSIONS
        if dimension.has_surrogate_id
    ]
    key_specs += [(FACTS, "natural", SALE_COLUMNS)]
    return _union(_audit_unique_key(star, *spec) for spec in key_specs)


def assert_key_constraints(star: Warehouse) -> None:
    """Raise ``IntegrityError`` listing any foreign key and uniqueness violations.

    Fact rows that differ only by id are allowed, since a buyer can repeat a purchase in one day.
    """
    star.require(*STAR_TABLES)
    orphans = star_foreign_key_audit(star.spark, star).filter("orphan_rows > 0")
    duplicates = star_unique_key_audit(star.spark, star).filter(
        f"repeated_keys > 0 AND (key_kind = 'primary' OR table_name != '{FACTS.name}')"
    )
    violations = [
        f"{row.child_table}.{row.key_column} names no member in {row.orphan_rows} rows"
        for row in orphans.collect()
    ] + [
        f"{row.table_name} repeats {row.repeated_keys} {row.key_kind} keys"
        for row in duplicates.collect()
    ]
    if violations:
        raise IntegrityError("; ".join(violations))
