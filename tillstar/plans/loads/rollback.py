"""Roll back an incorrectly loaded file from the star schema.

A table cannot be overwritten while it is being read, and a run may fail at any point. Corrected
tables are therefore written to intermediate tables first, then copied over the originals.
``withdrawn_files`` logs each step, so a rerun can resume and later loads do not reload the file.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by

from tillstar.errors import BadInputError
from tillstar.functions.records import cast_records
from tillstar.model.star import (
    DIMENSIONS,
    FACTS,
    FEED,
    ITEM,
    POSITION,
    STAR_TABLES,
    VENDOR,
    WITHDRAWALS,
    Dimension,
)
from tillstar.model.table import Table
from tillstar.operators.joins import lookup
from tillstar.operators.members import (
    build_members,
    filter_has_natural_key,
    with_natural_key,
)
from tillstar.plans.loads.star import (
    STAGING_FEED,
    load_star,
    exclude_withdrawn_files,
    read_staging,
)
from tillstar.runtime import run_concurrently, scratch_folder, materialize_to_parquet
from tillstar.sources.locations import Location, open_target
from tillstar.sources.warehouse import Warehouse

_STARTED = "started"
_PREPARED = "prepared"
_FINISHED = "finished"
_CORRECTED = {
    table: replace(table, name=f"{table.name}_corrected") for table in STAR_TABLES
}
_DETAILS = {
    "buyer": "buyer_email",
    "agent": "agent_email",
    "item": "item_name",
    "vendor": "vendor_phone",
    "outlet": "outlet_phone",
}


def withdraw_file(
    star: Warehouse, staging: DataFrame, source_file: str, feed: str = STAGING_FEED
) -> None:
    """Roll back a file from the star schema, preserving the ids of remaining dimension members.

    The file's facts are deleted. A member loaded from the file is rebuilt from its first remaining
    record, or deleted if there is none and no other feed's rows reference it. The operation is
    idempotent. If interrupted, rerun it before any other job uses the star schema.
    """
    star.create(WITHDRAWALS)
    in_file = col("source_file") == source_file
    logged_steps = {
        row.step
        for row in star.read(WITHDRAWALS).filter(in_file & _is_of(feed)).collect()
    }

    def log_step(step: str) -> None:
        star.append(WITHDRAWALS, WITHDRAWALS.row(star.spark, feed, source_file, step))

    if _FINISHED in logged_steps:
        return
    if not logged_steps:
        if staging.filter(in_file).isEmpty():
            raise BadInputError(f"staging has no row from {source_file}")
        if pending := unfinished_withdrawal(star):
            raise BadInputError(f"finish withdrawing {pending} first")
        log_step(_STARTED)
    if _PREPARED not in logged_steps:
        remaining = cast_records(exclude_withdrawn_files(staging, star, feed))
        positions = staging.filter(in_file).selectExpr(f"load_seq AS {POSITION}")
        _prepare(star, positions, remaining, feed)
        log_step(_PREPARED)
    copy_tasks = (
        partial(star.overwrite, table, star.read(corrected))
        for table, corrected in _CORRECTED.items()
    )
    run_concurrently(star.spark, copy_tasks)
    log_step(_FINISHED)
    star.recreate(*_CORRECTED.values())


def unfinished_withdrawal(star: Warehouse) -> str | None:
    """Return the name of the file whose rollback was interrupted, if any."""
    if not star.exists(WITHDRAWALS):
        return None
    is_finished = bool_or(col("step") == _FINISHED).alias("is_finished")
    files = star.read(WITHDRAWALS).groupBy(FEED, "source_file").agg(is_finished)
    return (
        pending.source_file
        if (pending := files.filter("NOT is_finished").first())
        else None
    )


def _is_of(feed: str) -> Column:
    return col(FEED) == feed


def _prepare(
    star: Warehouse, positions: DataFrame, remaining: DataFrame, feed: str
) -> None:
    """Write the corrected tables, with child tables before the dimensions they reference."""
    with scratch_folder(star.spark, "rollback") as scratch_dir:
        withdrawn = materialize_to_parquet(
            scratch_dir, positions.withColumn(FEED, lit(feed))
        )

        def join_withdrawn(table: Table, how: str) -> DataFrame:
            return lookup(
                star.read(table), withdrawn, [FEED, POSITION], table.primary_key, how
            )

        def correct_dimensions(*dimensions: Dimension) -> None:
            for dimension in dimensions:
                affected = materialize_to_parquet(
                    scratch_dir, join_withdrawn(dimension.table, "left_semi")
                )
                child_rows = star.read(
                    _CORRECTED[ITEM.table if dimension is VENDOR else FACTS]
                )
                retained = _staying(
                    affected, remaining, child_rows, star, dimension, scratch_dir
                )
                unaffected = join_withdrawn(dimension.table, "left_anti")
                star.overwrite(
                    _CORRECTED[dimension.table], unaffected.unionByName(retained)
                )

        star.overwrite(_CORRECTED[FACTS], join_withdrawn(FACTS, "left_anti"))
        dependency_chains = [
            (ITEM, VENDOR),
            *((dim,) for dim in DIMENSIONS if dim not in (ITEM, VENDOR)),
        ]
        run_concurrently(
            star.spark,
            (partial(correct_dimensions, *chain) for chain in dependency_chains),
        )


def _staying(
    affected: DataFrame,
    remaining: DataFrame,
    child_rows: DataFrame,
    star: Warehouse,
    dimension: Dimension,
    scratch_dir: str,
) -> DataFrame:
    """Return the affected members that are rebuilt from remaining records or still referenced."""
    key = dimension.natural_key
    id_column = dimension.id_column
    ids = with_natural_key(affected, dimension).select(
        *key, col(id_column).alias("kept_id"), FEED
    )
    candidates = filter_has_natural_key(remaining, dimension).select(*key, POSITION)
    candidates = lookup(candidates, ids, key, spread_by=POSITION, how="inner")
    first_positions = materialize_to_parquet(
        scratch_dir,
        candidates.groupBy("kept_id", FEED).agg(F.min(POSITION).alias(POSITION)),
    )
    rebuilt = build_members(remaining, first_positions, star, dimension).withColumn(
        id_column, col("kept_id")
    )
    unmatched = affected.join(
        first_positions.selectExpr(f"kept_id AS {id_column}"), id_column, "left_anti"
    )
    referenced = unmatched.join(
        child_rows.select(id_column).distinct(), id_column, "left_semi"
    )
    return dimension.table.conform(rebuilt).unionByName(referenced)


def delivery_rollback(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    file: str | None = None,
    feed: str = STAGING_FEED,
) -> DataFrame:
    """Load staging, roll back one file (the first by default), and return the remaining rows.

    If ``target`` already holds the star schema, only missing rows are loaded before the rollback.
    """
    star = open_target(spark, target, "rollback")
    staging = read_staging(spark, source)
    if not unfinished_withdrawal(star):
        load_star(staging, star, feed)
    if file is None:
        file = staging.agg(min_by("source_file", "load_seq")).first()[0]
    if file is not None:
        withdraw_file(star, staging, file, feed)

    facts = star.read(FACTS).selectExpr("'fact'", POSITION, POSITION, "string(NULL)")
    members = (
        star.read(dim.table).selectExpr(
            f"'{dim.entity}'", dim.id_column, POSITION, _DETAILS.get(dim.entity, "NULL")
        )
        for dim in DIMENSIONS
    )
    return reduce(
        DataFrame.union, members, facts.toDF("entity", "row_id", "load_seq", "detail")
    )
