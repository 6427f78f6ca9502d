"""Data quality checks and profiling to run on staged data before loading it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from tillstar.functions.fields import is_non_blank, cast_field
from tillstar.functions.records import (
    CHECKED_FIELDS,
    strict_validation_errors,
    cast_records,
)
from tillstar.model.record import FIELD_BY_NAME, FIELD_NAMES
from tillstar.model.star import AGENT, BUYER, ITEM, OUTLET, STAGING, VENDOR, Dimension
from tillstar.operators.joins import lookup
from tillstar.operators.members import get_attribute_fields, filter_has_natural_key
from tillstar.operators.sizing import repartition_small_table
from tillstar.operators.survivors import last_per_key
from tillstar.runtime import checkpoint, run_concurrently
from tillstar.sources.locations import Location, open_warehouse

_DRIFTING_FIELDS = (
    "item_name",
    "item_category",
    "item_price",
    "item_stock_qty",
    "item_rating",
    "item_reviews",
)


def _read_staging(spark: SparkSession, source: Location) -> DataFrame:
    return open_warehouse(spark, source).read(STAGING)


def staging_field_violations(spark: SparkSession, source: Location) -> DataFrame:
    """Return every staged value that fails strict validation, with the reason."""
    when_clauses = " ".join(
        f"WHEN '{field.name}' THEN {field.name}" for field in CHECKED_FIELDS
    )
    return (
        repartition_small_table(_read_staging(spark, source), "load_seq")
        .selectExpr(
            "*",
            f"explode(str_to_map({strict_validation_errors()})) AS (field_name, problem)",
        )
        .filter("problem IS NOT NULL")
        .selectExpr(
            "load_seq",
            "field_name",
            "problem",
            f"CASE field_name {when_clauses} END AS raw_value",
        )
    )


def staging_column_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile each raw field: missing values, exact distinct count, maximum length and mode.

    All metrics derive from per-field value counts computed in a single scan. A zero-weight
    placeholder row of nulls ensures every field is listed even when staging is empty.
    """
    staging = repartition_small_table(_read_staging(spark, source), "load_seq")
    records = staging.selectExpr("1L AS weight", *FIELD_NAMES)
    placeholder = spark.range(1).selectExpr("0L AS weight")
    value_counts = (
        records.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "weight", f"posexplode(array({', '.join(FIELD_NAMES)})) AS (field, value)"
        )
        .groupBy("field", "value")
        .agg(F.sum("weight").alias("copies"))
        .withColumn("filled", expr(is_non_blank("value")))
    )
    profile = value_counts.groupBy("field").agg(
        expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        expr("sum(if(NOT filled, copies, 0)) AS blank_count"),
        expr("sum(if(filled, copies, 0)) AS filled_count"),
        expr("count_if(filled) AS distinct_count"),
        expr("max(length(value)) FILTER (WHERE filled) AS max_length"),
        expr("min(struct(-copies AS fewer, value)) FILTER (WHERE filled) AS top"),
    )
    quoted_names = ", ".join(f"'{name}'" for name in FIELD_NAMES)
    return profile.selectExpr(
        f"array({quoted_names})[field] AS field_name",
        "* EXCEPT (field, top)",
        "top.value AS top_value",
        "coalesce(-top.fewer, 0) AS top_count",
    )


def staging_repeated_records(spark: SparkSession, source: Location) -> DataFrame:
    """Return groups of staged rows duplicated on all 50 fields, which would load as separate sales.

    Records are compared by the SHA-256 of their JSON, so 32 bytes are shuffled for each.
    """
    digest = expr(
        f"unhex(sha2(to_json(array({', '.join(FIELD_NAMES)})), 256)) AS digest"
    )
    return (
        _read_staging(spark, source)
        .groupBy(digest, "record_id")
        .agg(
            F.min("load_seq").alias("first_load_seq"),
            F.max("load_seq").alias("last_load_seq"),
            count("*").alias("copies"),
            count_distinct("source_file").alias("file_count"),
        )
        .filter("copies > 1")
        .select("first_load_seq", "last_load_seq", "record_id", "copies", "file_count")
    )


def _get_member_versions(staging: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's distinct attribute versions, with row count and first ``load_seq``."""
    key = dimension.natural_key
    fields = get_attribute_fields(dimension)
    keyed = staging.selectExpr(
        *(f"{cast_field(name, FIELD_BY_NAME[name])} AS {name}" for name in key),
        "load_seq",
        *fields,
    )
    return (
        filter_has_natural_key(keyed, dimension)
        .groupBy(*key, *fields)
        .agg(count("*").alias("copies"), F.min("load_seq").alias("load_seq"))
        .select(*key, "copies", "load_seq", struct(*fields).alias("own"))
    )


def _count_attribute_conflicts(staging: DataFrame, dimension: Dimension) -> DataFrame:
    key = dimension.natural_key
    fields = get_attribute_fields(dimension)
    versions = checkpoint(_get_member_versions(staging, dimension))
    first_versions = versions.groupBy(*key).agg(expr("min_by(own, load_seq) AS kept"))
    conflict_exprs = (
        f"sum(if(own.{name} <=> kept.{name}, 0, copies)) AS {name}" for name in fields
    )
    conflict_counts = (
        lookup(versions, first_versions, key, spread_by="load_seq", how="inner")
        .groupBy(*key)
        .agg(*map(expr, conflict_exprs))
    )
    field_structs = ", ".join(
        f"struct('{name}' AS field_name, count(*) AS member_count,"
        f" count_if({name} > 0) AS conflicting_members, coalesce(sum({name}), 0) AS overruled_rows)"
        for name in fields
    )
    return conflict_counts.selectExpr(f"array({field_structs}) AS fields").selectExpr(
        f"'{dimension.entity}' AS entity", "inline(fields)"
    )


def staging_attribute_conflicts(spark: SparkSession, source: Location) -> DataFrame:
    """Count, per attribute, members with conflicts and rows that differ from their first record.

    This shows how much a load discards by keeping one version of each member.
    """
    staging = _read_staging(spark, source)
    dimensions = (BUYER, AGENT, ITEM, VENDOR, OUTLET)
    tasks = (
        partial(_count_attribute_conflicts, staging, dimension)
        for dimension in dimensions
    )
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def stored_item_drift(spark: SparkSession, source: Location) -> DataFrame:
    """Return stored items that differ from their latest staged record, with the changed fields."""
    records = cast_records(_read_staging(spark, source)).filter("item_id IS NOT NULL")
    latest = last_per_key(
        records.select("item_id", "load_seq", *_DRIFTING_FIELDS),
        ["item_id"],
        "load_seq",
    )
    stored = open_warehouse(spark, source).read(ITEM.table)
    change_exprs = (
        f"if(stored.{name} <=> latest.{name}, NULL, '{name}')"
        for name in _DRIFTING_FIELDS
    )
    return (
        stored.alias("stored")
        .join(latest.alias("latest"), "item_id")
        .selectExpr(
            "item_id",
            "load_seq",
            f"concat_ws(',', {', '.join(change_exprs)}) AS changed_fields",
            "stored.item_price AS stored_price",
            "latest.item_price AS latest_price",
        )
        .filter("changed_fields != ''")
    )
