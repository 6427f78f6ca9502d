"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.table import Table
from tillstar.sources.warehouse import ParquetWarehouse


class SimulatedCrash(Exception):
    pass


class FailingWarehouse(ParquetWarehouse):
    """Simulates a partial write: appending to the given table stores one row and then fails."""

    def __init__(self, warehouse: ParquetWarehouse, failing_table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.folder)
        self._failing = failing_table

    def append(self, table: Table, df: DataFrame) -> None:
        if table is self._failing and not df.isEmpty():
            super().append(table, df.limit(1))
            raise SimulatedCrash(table.name)
        super().append(table, df)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when it loses an executor."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
