"""Incrementally sync staging from a growing external table that has no key or ordering.

Duplicate records are indistinguishable, so they are compared by count: for each distinct record, a
sync appends the source's occurrences in excess of those already synced. Staging itself is the only
sync state, so an interrupted sync is completed by the next one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, regexp_extract

from tillstar.errors import SchemaError
from tillstar.model.record import FIELD_NAMES
from tillstar.model.star import RAW_FIELDS, STAGING
from tillstar.model.table import Table
from tillstar.operators.numbering import get_max_value, number_rows
from tillstar.operators.sizing import shuffle_partitions
from tillstar.runtime import scratch_folder
from tillstar.sources.database import DEFAULT_CONNECTIONS
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

EXTERNAL_STAGING = Table("flat_sales", RAW_FIELDS)

# Include the lengths to distinguish null from empty strings and keep field boundaries unambiguous.
_HASH_INPUTS = (
    *(f"coalesce(octet_length({name}), -1)" for name in FIELD_NAMES),
    *FIELD_NAMES,
)
_RECORD_HASH = (
    f"unhex(sha2(concat_ws(',', {', '.join(_HASH_INPUTS)}), 256)) AS record_hash"
)
_COPIES_PER_RUN = 10_000


def sync_staging(
    spark: SparkSession,
    source: Location,
    target: Location,
    table_name: str = EXTERNAL_STAGING.name,
    connections: int = DEFAULT_CONNECTIONS,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Stage new rows from a table of 50 text columns and return all rows synced from it so far.

    Columns are matched by position. A source given as a JDBC URL is read over ``connections``
    connections, with settings such as ``user`` passed in ``options``. Records are compared as raw
    text. New rows get a ``load_seq`` above the current maximum, and existing rows never change.
    """
    if str(source).startswith("jdbc:"):
        options = {"connections": connections, **(options or {})}
    source_rows = _read_external_table(
        open_warehouse(spark, source, options), table_name
    )
    warehouse = open_warehouse(spark, target)
    warehouse.create(STAGING)
    synced_rows = _read_synced_rows(warehouse, table_name)
    max_seq = get_max_value(warehouse.read(STAGING), "load_seq")
    with scratch_folder(spark, "sync") as scratch_dir:
        # Numbering materializes the rows, so the source is read exactly once even while it grows.
        missing = number_rows(
            _count_missing_copies(source_rows, synced_rows),
            [],
            "load_seq",
            max_seq,
            scratch_dir,
        )
        if distinct_count := missing.count():
            source_label = lit(
                f"{table_name}, pull {get_max_value(synced_rows, 'pull_no') + 1}"
            )
            duplicates = number_rows(
                _expand_duplicates(missing),
                [],
                "load_seq",
                max_seq + distinct_count,
                scratch_dir,
            )
            new_rows = missing.drop("copies").unionByName(duplicates)
            warehouse.append(STAGING, new_rows.withColumn("source_file", source_label))
    return _read_synced_rows(warehouse, table_name)


def _read_external_table(source: Warehouse, name: str) -> DataFrame:
    if not source.exists(Table(name, {})):
        raise SchemaError(f"table {name} does not exist")
    columns = {
        field.name: field.dataType for field in source.stored_schema(Table(name, {}))
    }
    if list(columns.values()) != list(RAW_FIELDS.values()):
        raise SchemaError(
            f"{name} must have exactly {len(RAW_FIELDS)} columns, all of them text"
        )
    return source.read(Table(name, columns)).toDF(*FIELD_NAMES)


def _read_synced_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    pull_no = regexp_extract(
        "source_file", rf"^{re.escape(table_name)}, pull (\d+)$", 1
    )
    rows = warehouse.read(STAGING).select(
        pull_no.try_cast("int").alias("pull_no"), *FIELD_NAMES
    )
    return rows.filter("pull_no IS NOT NULL")


def _count_missing_copies(source_rows: DataFrame, synced_rows: DataFrame) -> DataFrame:
    """Return each distinct record to append, with the number of missing ``copies``.

    Source records are shuffled once. On the staging side, only the hashes are shuffled.
    """
    record_expr = f"struct({', '.join(FIELD_NAMES)}) AS record"
    source_counts = source_rows.selectExpr(_RECORD_HASH, "1 AS copies", record_expr)
    synced_counts = synced_rows.selectExpr(
        _RECORD_HASH, "-1 AS copies", "NULL AS record"
    )
    return (
        source_counts.union(synced_counts)
        .groupBy("record_hash")
        .agg(
            first("record", ignorenulls=True).alias("record"),
            F.sum("copies").alias("copies"),
        )
        .filter("copies > 0")
        .select("record.*", "copies")
    )


def _expand_duplicates(missing: DataFrame) -> DataFrame:
    """Explode each record into ``copies - 1`` rows, splitting large counts across tasks."""
    chunk_starts_expr = f"explode(sequence(2, copies, {_COPIES_PER_RUN})) AS start"
    chunks = missing.filter("copies > 1").selectExpr("*", chunk_starts_expr)
    chunks = chunks.repartition(shuffle_partitions(missing), "load_seq", "start")
    copy_numbers_expr = (
        f"explode(sequence(start, least(start + {_COPIES_PER_RUN - 1}, copies)))"
    )
    return chunks.selectExpr("*", copy_numbers_expr).select(*FIELD_NAMES)
