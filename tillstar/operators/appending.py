"""Idempotent appends: write each feed record to a table exactly once, even when replayed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.errors import BadInputError
from tillstar.model.star import DIGEST, FEED
from tillstar.model.table import Table
from tillstar.operators.joins import filter_new_keys
from tillstar.operators.numbering import get_max_value
from tillstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PositionRange:
    """The minimum and maximum position in a batch of records."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, position_column: str) -> PositionRange | None:
        """Return the position range of ``df``, or None if it is empty."""
        first, last = df.agg(F.min(position_column), F.max(position_column)).first()
        return None if first is None else cls(first, last)


def drop_replayed_rows(
    df: DataFrame, stored: DataFrame, position_column: str, feed: str
) -> DataFrame:
    """Drop rows whose position is already stored, after validating that they are replays."""
    _validate_replayed_records(df, stored, position_column, feed)
    return filter_new_keys(df, stored, [position_column])


def _validate_replayed_records(
    df: DataFrame, stored: DataFrame, position_column: str, feed: str
) -> None:
    stored_digests = stored.selectExpr(position_column, f"{DIGEST} AS stored_digest")
    conflicts = (
        df.select(position_column, DIGEST)
        .join(stored_digests, position_column)
        .filter(f"{DIGEST} != stored_digest")
    )
    if (first := conflicts.agg(F.min(position_column)).first()[0]) is not None:
        raise BadInputError(
            f"position {first} of {feed} already holds another record; a delivery whose positions"
            " start afresh needs a feed name, and a checkpoint, of its own"
        )


class FeedAppender:
    """Appends one feed's records to a table, writing each position exactly once.

    The target table is the source of truth for what was written, so retrying a batch completes a
    partial write. Batches above the feed's high-water mark, the common case, are appended without
    reading the table; a retried or replayed batch is compared only with the stored rows in its
    own position range.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, feed: str, position_column: str
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._feed = feed
        self._position = position_column
        # Upper bound on the feed's stored positions. Initialized lazily on the first batch.
        self._high_water: int | None = None

    def _stored_from(self, start: int) -> DataFrame:
        """Read the feed's rows from ``start`` onward; Parquet statistics prune earlier files."""
        stored = self._warehouse.read(self._table)
        return stored.filter((col(FEED) == self._feed) & (col(self._position) >= start))

    def _overlap(self, bounds: PositionRange) -> DataFrame | None:
        """Return the stored rows within ``bounds``, or None if that range is known to be empty."""
        if self._high_water is None:
            stored = self._stored_from(bounds.first)
            self._high_water = get_max_value(
                stored, self._position, default=bounds.first - 1
            )
        if self._high_water < bounds.first:
            return None
        return self._stored_from(bounds.first).filter(
            col(self._position) <= bounds.last
        )

    def check(self, records: DataFrame, bounds: PositionRange | None) -> None:
        """Raise ``BadInputError`` if a record's position is stored with a different digest."""
        if bounds is not None and (overlap := self._overlap(bounds)) is not None:
            _validate_replayed_records(
                records, overlap, self._position, f"feed {self._feed}"
            )

    def unwritten(self, df: DataFrame, bounds: PositionRange) -> DataFrame:
        """Return the rows that are not yet in the table."""
        overlap = self._overlap(bounds)
        return df if overlap is None else filter_new_keys(df, overlap, [self._position])

    def write(self, new_rows: DataFrame, bounds: PositionRange) -> None:
        """Append rows returned by ``unwritten``."""
        # Advance the high-water mark first so that a retry checks for partially written rows.
        self._high_water = max(self._high_water, bounds.last)
        self._warehouse.append(self._table, new_rows.withColumn(FEED, lit(self._feed)))

    def append(self, df: DataFrame, bounds: PositionRange | None) -> None:
        if bounds is not None:
            self.write(self.unwritten(df, bounds), bounds)
