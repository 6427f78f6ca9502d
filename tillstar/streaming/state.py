"""Small tables that persist a job's state across micro-batches or publish its latest results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tillstar.model.record import TEXT
from tillstar.model.star import FEED
from tillstar.model.table import Table
from tillstar.sources import files
from tillstar.sources.warehouse import ParquetWarehouse
from tillstar.streaming.runner import Stream


class CheckpointedState:
    """A state table that each micro-batch derives from the previous batch's state.

    State is stored in the checkpoint folder in two alternating slots, so a retried batch can still
    read the previous batch's state and storage stays bounded.
    """

    def __init__(self, stream: Stream, table: Table) -> None:
        folder = files.join(stream.checkpoint, "carried")
        self._warehouse = ParquetWarehouse(stream.target.spark, folder)
        self._slots = [
            Table(f"{table.name}_{slot}", table.columns) for slot in ("even", "odd")
        ]

    def after(self, batch_id: int) -> DataFrame:
        """Return the state saved by the given batch, or an empty state before the first batch."""
        slot = self._slots[batch_id % 2]
        return (
            slot.empty(self._warehouse.spark)
            if batch_id < 0
            else self._warehouse.read(slot)
        )

    def save(self, batch_id: int, df: DataFrame) -> None:
        self._warehouse.overwrite(self._slots[batch_id % 2], df)


def live_table(name: str, columns: Mapping[str, DataType]) -> Table:
    """Define a table, partitioned by feed, that holds each feed's latest result."""
    return Table(name, {**columns, FEED: TEXT}, partition_by=(FEED,))


class LiveResult:
    """Publishes results to a ``live_table``. Each stays readable until the next is complete."""

    def __init__(self, stream: Stream, table: Table) -> None:
        self._stream = stream
        self._table = table
        stream.target.create(table)

    def show(self, df: DataFrame) -> None:
        feed_rows = df.withColumn(FEED, lit(self._stream.feed))
        self._stream.target.replace_partitions(self._table, feed_rows)
