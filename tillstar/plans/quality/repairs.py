"""Star schema repair jobs. Each writes repaired copies and leaves the source unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, zeroifnull

from tillstar.errors import ConfigurationError, ReconciliationError
from tillstar.model.record import BIGINT
from tillstar.model.star import (
    FACTS,
    ITEM,
    LINEAGE,
    OUTLET,
    SALE_COLUMNS,
    STAR_TABLES,
    VENDOR,
    Dimension,
)
from tillstar.model.table import Table
from tillstar.operators.joins import lookup
from tillstar.operators.measures import aggregate_sales
from tillstar.operators.members import ids_by_natural_key, filter_has_natural_key
from tillstar.operators.survivors import first_per_key
from tillstar.plans.quality.star_audits import count_rows
from tillstar.plans.tables import TABLES
from tillstar.runtime import run_concurrently
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse


def _open_source_and_target(
    spark: SparkSession, source: Location, target: Location | None
) -> tuple[Warehouse, Warehouse]:
    star = open_warehouse(spark, source)
    repaired = open_target(spark, target, "repair")
    if repaired.address == star.address:
        raise ConfigurationError(
            "a repair writes copies, so its target must not be its source"
        )
    return star, repaired


def _rewrite_table(
    table: Table,
    df: DataFrame,
    star: Warehouse,
    repaired: Warehouse,
    changed: str | None = None,
) -> None:
    """Write a new version of a table, and fail if anything but the ``changed`` column differs."""
    checksum_columns = ", ".join(name for name in table.columns if name != changed)

    def compute_fingerprint(warehouse: Warehouse) -> Row:
        checksum_expr = (
            f"sum(CAST(xxhash64({checksum_columns}) AS DECIMAL(28, 0))) AS checksum"
        )
        return (
            warehouse.read(table)
            .selectExpr("count(*) AS row_count", checksum_expr)
            .first()
        )

    tasks = [partial(compute_fingerprint, star), partial(repaired.overwrite, table, df)]
    before, _ = run_concurrently(star.spark, tasks)
    if (after := compute_fingerprint(repaired)) != before:
        raise ReconciliationError(
            f"rewriting {table.name} changed it from {before} to {after}"
        )


def _merge_duplicate_members(
    star: Warehouse, repaired: Warehouse, dimension: Dimension, child_table: Table
) -> DataFrame:
    """Deduplicate members by name and city, keeping the lowest id, and remap child foreign keys.

    These duplicates arise when a unique constraint treats null cities as distinct. A table such as
    ``outlet_merges`` maps each merged id to its surviving id. Returns the surviving members.
    """
    id_column = dimension.id_column
    members = star.read(dimension.table)
    merge_table = Table(
        f"{dimension.entity}_merges",
        {id_column: BIGINT, "survivor_id": BIGINT},
        id_column,
    )
    survivors = ids_by_natural_key(members, dimension).withColumnRenamed(
        id_column, "survivor_id"
    )
    with_survivor_id = lookup(
        filter_has_natural_key(members, dimension),
        survivors,
        dimension.natural_key,
        id_column,
    )
    repaired.overwrite(
        merge_table, with_survivor_id.filter(f"{id_column} != survivor_id")
    )

    merges = repaired.read(merge_table)
    remapped = lookup(
        star.read(child_table), merges, [id_column], spread_by=child_table.primary_key
    ).withColumn(id_column, coalesce("survivor_id", id_column))
    run_concurrently(
        star.spark,
        [
            lambda: repaired.overwrite(
                dimension.table, members.join(merges, id_column, "left_anti")
            ),
            lambda: _rewrite_table(
                child_table, remapped, star, repaired, changed=id_column
            ),
        ],
    )
    return (
        repaired.read(dimension.table)
        .join(
            merges.groupBy(col("survivor_id").alias(id_column)).count(),
            id_column,
            "left",
        )
        .select(
            id_column, *dimension.natural_key, zeroifnull("count").alias("merged_count")
        )
    )


def outlet_duplicate_repair(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Merge duplicate outlets and return each surviving outlet with its sales totals."""
    star, repaired = _open_source_and_target(spark, source, target)
    outlets = _merge_duplicate_members(star, repaired, OUTLET, FACTS)
    return outlets.join(
        aggregate_sales(repaired.read(FACTS), "outlet_id"), "outlet_id", "left"
    ).select(
        *outlets.columns, zeroifnull("order_count").alias("fact_count"), "total_revenue"
    )


def vendor_duplicate_repair(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Merge duplicate vendors and return each surviving vendor with its item count."""
    star, repaired = _open_source_and_target(spark, source, target)
    vendors = _merge_duplicate_members(star, repaired, VENDOR, ITEM.table)
    item_counts = repaired.read(ITEM.table).groupBy("vendor_id").count()
    return vendors.join(item_counts, "vendor_id", "left").select(
        *vendors.columns, zeroifnull("count").alias("item_count")
    )


def fact_replay_repair(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Deduplicate facts that differ only by id, keeping the lowest, and return the dropped rows.

    This repairs a load that an external tool ran twice. Facts from different feeds or positions
    are distinct sales and are all kept. Facts without lineage can only be compared by content, so
    a genuine repeat purchase in the same visit is also dropped; review the output before using it.
    """
    star, repaired = _open_source_and_target(spark, source, target)
    facts = star.read(FACTS)
    repaired.overwrite(
        FACTS, first_per_key(facts, [*SALE_COLUMNS, *LINEAGE], "trans_id")
    )
    return facts.join(repaired.read(FACTS), "trans_id", "left_anti").select(
        *FACTS.required
    )


def star_compaction(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write a compacted copy of the star schema, sorted by key, and return verified row counts.

    Every micro-batch adds small files, which each later batch has to open. Sorting by key also
    enables data skipping for id lookups. Quarantine tables, ledgers, marts and other auxiliary
    tables are copied too, so that loads can continue against the copy.
    """
    star, compacted = _open_source_and_target(spark, source, target)
    star.require(*STAR_TABLES)

    def compact(table: Table) -> None:
        df = star.read(table)
        sort_key = table.primary_key or "msg_offset"
        df = df.orderBy(sort_key) if sort_key in table.columns else df.hint("rebalance")
        _rewrite_table(table, df, star, compacted)

    run_concurrently(
        spark, (partial(compact, table) for table in TABLES if star.exists(table))
    )
    return count_rows(compacted)
