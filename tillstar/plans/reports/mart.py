"""Mart definition: a materialized report with a declared schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.table import Table
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A report table and the transformations that build it.

    ``totals`` aggregates the fact table and may be shared between marts. ``shape`` transforms
    those aggregates into the final report.
    """

    table: Table
    totals: Callable[[Warehouse], DataFrame]
    shape: Callable[[DataFrame], DataFrame]

    def refresh(
        self, spark: SparkSession, source: Location, target: Location | None
    ) -> DataFrame:
        """Recompute this mart from the star schema, overwrite it and return the stored rows."""
        marts = open_target(spark, target, "marts")
        marts.overwrite(
            self.table, self.shape(self.totals(open_warehouse(spark, source)))
        )
        return marts.read(self.table)
