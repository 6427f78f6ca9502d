"""Resolve a warehouse location: a folder path, ``catalog:NAMESPACE`` or a ``jdbc:`` URL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tillstar.runtime import scratch_path
from tillstar.sources.catalog import CatalogWarehouse
from tillstar.sources.database import DEFAULT_CONNECTIONS, DatabaseWarehouse
from tillstar.sources.warehouse import ParquetWarehouse, Warehouse

Location = str | Warehouse


def open_warehouse(
    spark: SparkSession, location: Location, options: Mapping[str, Any] | None = None
) -> Warehouse:
    """Open the warehouse at ``location``.

    ``options`` holds JDBC options and ``connections`` for a database, or ``buckets`` for a catalog.
    """
    if isinstance(location, Warehouse):
        return location
    uri = str(location)
    if uri.startswith("jdbc:"):
        jdbc_options = dict(options or {})
        connections = int(jdbc_options.pop("connections", DEFAULT_CONNECTIONS))
        return DatabaseWarehouse(spark, uri, jdbc_options, connections)
    if uri.startswith("catalog:"):
        return CatalogWarehouse(spark, uri.removeprefix("catalog:"), **(options or {}))
    return ParquetWarehouse(spark, uri)


def open_target(
    spark: SparkSession, location: Location | None, label: str
) -> Warehouse:
    """Open a job's target warehouse, defaulting to a new one in the shared scratch folder."""
    return open_warehouse(spark, location or scratch_path(spark, label))
