"""Compact encoding for shuffling billions of tiny records, such as n-grams.

A trigram stored as a Spark row is several times the size of its text. Each task therefore packs
all of its records for a shard into one row, called a cell, with each column encoded as byte planes.
Spark partitions, shuffles and stores the cells; downstream tasks decode them into Arrow tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tillstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    run_bounds,
    split_words,
)

CELL_SCHEMA = "kind string, shard long, weight long, columns array<array<binary>>"
_CHUNK_BYTES = 8 << 20
_MALLOC_WARMUP_BYTES = 30 << 20
_KEY_BITS = 63
# Fibonacci hashing: 2**64 divided by the golden ratio distributes consecutive ids evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Cell = list[list[bytes]]
# Row indices in sorted order, or None if the rows are already sorted.
SortOrder = np.ndarray | None


@dataclass(frozen=True)
class RecordLayout:
    """Schema for one record kind. Columns are integers, except ``word`` (bytes without spaces).

    Records with equal ``keys`` can be merged by summing their ``sums`` columns. A cell's ``weight``
    is the total of the first ``sums`` column.
    """

    kind: str
    keys: tuple[str, ...]
    sums: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [*self.keys, *self.sums]

    def pack(self, records: pa.Table, shards: np.ndarray | int) -> pa.RecordBatch:
        """Encode the records as one cell per non-empty shard."""
        order, shards = _sort_keys(np.broadcast_to(shards, len(records)), stable=True)
        bounds = run_bounds(shards)
        weights = (
            _run_sums(records[self.sums[0]], order, bounds)
            if self.sums
            else np.diff(bounds)
        )
        return pa.record_batch(
            {
                "kind": pa.repeat(self.kind, len(bounds) - 1),
                "shard": pa.array(shards[bounds[:-1]].astype(np.int64)),
                "weight": pa.array(weights, pa.int64()),
                "columns": _nest_columns(
                    [
                        _encode_column(records[name], order, bounds)
                        for name in self.names
                    ]
                ),
            }
        )

    def unpack(self, cells: Sequence[Cell]) -> pa.Table:
        """Decode the cells' ``columns`` values into a table of records."""
        columns = {}
        for index, name in enumerate(self.names):
            parts = [cell[index] for cell in cells]
            is_text = name == "word"
            columns[name] = (
                split_words([p[0] for p in parts])[0]
                if is_text
                else decode_byte_planes(parts)
            )
        return pa.table(columns)

    def merged(self, tables: Iterable[pa.Table]) -> pa.Table:
        """Aggregate the tables into one record per key, with integer keys in ascending order.

        Only the running aggregate and one input table are held in memory at a time.
        """
        result = self.unpack([])
        for table in tables:
            combined = (
                pa.concat_tables([result, table.select(self.names)])
                if len(result)
                else table
            )
            key_rows, sums = _sum_by_key(
                _build_sort_keys(combined, self.keys), [combined[n] for n in self.sums]
            )
            keys = select_rows(combined.select(self.keys), key_rows)
            result = pa.table([*keys.columns, *sums], self.names)
        return result

    def places(self, merged: pa.Table, records: pa.Table) -> np.ndarray:
        """Look up each record's row index in ``merged`` by its integer keys; -1 if not found."""
        if not len(merged):
            return np.full(len(records), -1)
        build_keys = merged.select(self.keys)
        probe_keys = records.select(self.keys)
        # A small hash table resolves most lookups directly; only collisions need a fallback search.
        bits = len(build_keys).bit_length() + 1
        build_hashes = _hash_records(build_keys, bits)
        probe_hashes = _hash_records(probe_keys, bits)
        rows = np.arange(len(build_keys), dtype=np.min_scalar_type(len(build_keys)))
        hash_table = np.zeros(1 << bits, rows.dtype)
        hash_table[build_hashes] = rows
        indices = hash_table.take(probe_hashes).astype(np.int64)
        is_miss = np.zeros(len(probe_keys), bool)
        for name in self.keys:
            is_miss |= (
                build_keys[name].to_numpy().take(indices) != probe_keys[name].to_numpy()
            )
        missed_rows = np.flatnonzero(is_miss)
        indices[missed_rows] = -1

        evicted_rows = np.flatnonzero(hash_table.take(build_hashes) != rows)
        has_collision = np.zeros(1 << bits, bool)
        has_collision[build_hashes[evicted_rows]] = True
        fallback_rows = missed_rows[has_collision[probe_hashes[missed_rows]]]
        combined = pa.concat_tables(
            [
                select_rows(build_keys, evicted_rows),
                select_rows(probe_keys, fallback_rows),
            ]
        )
        keys = pa.array(_build_sort_keys(combined, self.keys))
        matches = pc.index_in(
            keys[len(evicted_rows) :], keys[: len(evicted_rows)]
        ).fill_null(-1)
        indices[fallback_rows] = np.append(evicted_rows, -1)[matches.to_numpy()]
        return indices

    def among(self, cells_df: DataFrame) -> DataFrame:
        return cells_df.filter(col("kind") == self.kind)

    def rows(self, cells_df: DataFrame) -> DataFrame:
        """Decode cells of this kind into a DataFrame with one row per record."""

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _chunk_cells(
                cell.as_py() for batch in batches for cell in batch["columns"]
            ):
                yield from self.unpack(chunk).to_batches()

        schema = ", ".join(
            f"{n} {'binary' if n == 'word' else 'long'}" for n in self.names
        )
        return self.among(cells_df).select("columns").mapInArrow(unpack_batches, schema)


ShardBatches = Iterator[tuple[RecordLayout, pa.Table]]


def map_shards(
    cells_df: DataFrame,
    layouts: Sequence[RecordLayout],
    process_shard: Callable[[int, ShardBatches], Iterator[pa.RecordBatch]],
    schema: str = CELL_SCHEMA,
) -> DataFrame:
    """Repartition cells by shard and call ``process_shard(shard, shard_batches)`` for each shard.

    Records are passed in tables of bounded size, grouped by kind in the order of ``layouts``.
    Record order and batch boundaries can change on task retry, so what ``process_shard`` emits to
    a shard must depend only on the records themselves.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        rows = (row for batch in batches for row in zip(*map(_as_lists, batch.columns)))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            shard_batches = (
                (layouts[layout_index], layouts[layout_index].unpack(chunk))
                for layout_index, layout_rows in groupby(shard_rows, itemgetter(1))
                for chunk in _chunk_cells(row[2] for row in layout_rows)
            )
            yield from process_shard(shard, shard_batches)

    layout_index = (
        array_position(lit([layout.kind for layout in layouts]), col("kind")) - 1
    )
    return (
        cells_df.select("shard", layout_index.alias("turn"), "columns")
        .repartition("shard")
        .sortWithinPartitions("shard", "turn")
        .mapInArrow(process_partition, schema)
    )


def reuse_freed_memory() -> None:
    """Warm up the allocator so that a task's temporary arrays reuse freed pages.

    glibc retains up to twice the size of the largest freed block (see mallopt(3)) and releases the
    rest to the OS. The warm-up block is never written to, so it uses no physical memory.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def select_rows(records: pa.Table, rows: np.ndarray) -> pa.Table:
    """Select records by row indices or a boolean mask."""
    rows = np.flatnonzero(rows) if rows.dtype == bool else rows
    return pc.take(records, rows, boundscheck=False)


def encode_byte_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the integers between consecutive bounds as byte planes, least significant first.

    All-zero high-order planes are omitted, and the rest compress much better than row-wise data.
    """
    return _zip_arrays(_split_byte_planes(_downcast_unsigned(values), bounds))


def decode_byte_planes(runs: Sequence[list[bytes]]) -> np.ndarray:
    """Decode the byte planes of several runs into one concatenated integer array."""
    n_planes = max(map(len, runs), default=0)
    values = np.zeros(
        sum(len(run[0]) for run in runs), np.min_scalar_type(256**n_planes - 1)
    )
    for plane in reversed(range(n_planes)):
        data = b"".join(
            [run[plane] if plane < len(run) else bytes(len(run[0])) for run in runs]
        )
        values <<= 8
        values |= np.frombuffer(data, np.uint8)
    # Cast in Arrow to reuse its memory pool; this long-lived array would otherwise need new pages.
    return pa.array(values).cast(pa.int64(), safe=False).to_numpy()


def _encode_column(
    column: pa.ChunkedArray, order: SortOrder, bounds: np.ndarray
) -> list[pa.Array]:
    if column.type != pa.binary():
        return _split_byte_planes(
            _apply_order(_downcast_unsigned(column.to_numpy()), order), bounds
        )
    words = _apply_order(column.combine_chunks(), order)
    return [pc.binary_join(pa.ListArray.from_arrays(bounds, words), b" ")]


def _split_byte_planes(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    shifts = range(0, _max_bit_length(values) or 1, 8)
    return [
        binary_array((values >> shift).astype(np.uint8), bounds) for shift in shifts
    ]


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Reinterpret as unsigned and downcast to the smallest dtype for faster copies and shifts."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _as_lists(array: pa.Array) -> list:
    """Convert a null-free array like ``to_pylist``, without creating an Arrow scalar per value."""
    if not pa.types.is_list(array.type):
        return array.to_numpy(zero_copy_only=False).tolist()
    values = _as_lists(array.flatten())
    offsets = array.offsets.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise((offsets - offsets[0]).tolist())
    ]


def _nest_columns(columns: Sequence[list[pa.Array]]) -> pa.Array:
    """Group byte planes by cell and then by column, copying the bytes in bulk."""
    cells = _zip_arrays([plane for planes in columns for plane in planes])
    plane_counts = np.tile([len(planes) for planes in columns], len(cells))
    by_column = pa.ListArray.from_arrays(lengths_to_offsets(plane_counts), cells.values)
    return pa.ListArray.from_arrays(np.arange(len(cells) + 1) * len(columns), by_column)


def _zip_arrays(arrays: Sequence[pa.Array]) -> pa.Array:
    """Zip the arrays into a list array with one list of values per row."""
    n_rows, n_arrays = len(arrays[0]), len(arrays)
    row_major_indices = np.arange(n_rows * n_arrays).reshape(n_arrays, n_rows).T.ravel()
    values = pa.concat_arrays(arrays).take(row_major_indices)
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_arrays, values)


def _sort_keys(keys: np.ndarray, stable: bool = False) -> tuple[SortOrder, np.ndarray]:
    """Sort non-negative keys, returning the sort order and the sorted keys."""
    if (keys[1:] >= keys[:-1]).all():
        return None, keys
    row_bits = len(keys).bit_length()
    if (bits := _max_bit_length(keys) + row_bits) > _KEY_BITS:
        order = np.argsort(keys, stable=stable)
        return order, keys.take(order)
    # Packing the row index into each key's low bits and sorting is much faster than an argsort.
    packed = keys.astype(np.uint32 if bits <= 32 else np.int64)
    packed <<= row_bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    return (packed & (1 << row_bits) - 1).astype(
        np.int64, copy=False
    ), packed >> row_bits


def _apply_order(
    values: np.ndarray | pa.Array, order: SortOrder
) -> np.ndarray | pa.Array:
    return values if order is None else values.take(order)


def _run_sums(
    column: pa.ChunkedArray, order: SortOrder, bounds: np.ndarray
) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(_apply_order(column.to_numpy(), order)).take(bounds)
    )


def _sum_by_key(
    keys: np.ndarray, columns: Sequence[pa.ChunkedArray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a representative row index and the column sums per key, in ascending key order."""
    key_range = int(keys.max(initial=-1)) + 1
    if key_range > 2 * len(keys):
        order, keys = _sort_keys(keys)
        bounds = run_bounds(keys)
        key_rows = bounds[:-1] if order is None else order.take(bounds[:-1])
        return key_rows, [_run_sums(column, order, bounds) for column in columns]
    # Dense keys can be used directly as array indices, which avoids a sort.
    key_rows = np.full(key_range, -1)
    sums = np.zeros((len(columns), key_range), np.int64)
    key_rows[keys] = np.arange(len(keys))
    for total, column in zip(sums, columns):
        np.add.at(total, keys, column.to_numpy())
    distinct_keys = np.flatnonzero(key_rows >= 0)
    return key_rows.take(distinct_keys), [total.take(distinct_keys) for total in sums]


def _build_sort_keys(records: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Pack the columns into one integer sort key per row. Words sort by first occurrence."""
    first = records[names[0]]
    others = [records[name].to_numpy() for name in names[1:]]
    bit_widths = [_max_bit_length(values) for values in others]
    if first.type == pa.binary():
        keys = (
            first.combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    else:
        keys = _compress_key_range(
            first.to_numpy(), _KEY_BITS - sum(bit_widths) - len(first).bit_length()
        )
    for values, bits in zip(others, bit_widths):
        if _max_bit_length(keys) + bits > _KEY_BITS:
            keys = np.unique(keys, return_inverse=True)[1]
        keys <<= bits
        keys |= values
    return keys


def _compress_key_range(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Return offsets from the minimum value, or dense ranks if the offsets exceed ``max_bits``."""
    min_value, max_value = (
        (int(values.min()), int(values.max())) if len(values) else (0, 0)
    )
    if (max_value - min_value).bit_length() <= max_bits:
        return values - np.int64(min_value)
    # Stored tables have long runs of equal values, so hash only one value per run.
    bounds = run_bounds(values)
    encoded = pa.array(values.take(bounds[:-1])).dictionary_encode()
    ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)[1]
    return np.repeat(ranks.take(encoded.indices.to_numpy()), np.diff(bounds))


def _hash_records(records: pa.Table, bits: int) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for column in records.columns:
        hashes += column.to_numpy().view(np.uint64)
        hashes *= HASH_MULTIPLIER
    hashes >>= 64 - bits
    return hashes.view(np.int64)


def _chunk_cells(cells: Iterable[Cell]) -> Iterator[list[Cell]]:
    chunk, size = [], 0
    for cell in cells:
        chunk.append(cell)
        size += sum(len(plane) + 64 for column in cell for plane in column)
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
