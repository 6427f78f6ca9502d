"""Helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_ROW_OVERHEAD_BYTES = 16


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a batch into runs of whole texts; each is within ``max_bytes`` but for its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    bounds = run_bounds((np.cumsum(sizes) - sizes) // max_bytes)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The slices of ``data`` between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_normalization_table(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns each of the separators into a space."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def split_words(
    texts: Sequence[bytes], table: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has. ``table`` is a ``folding``."""
    data = b" ".join([b"", *texts, b""]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2], edges[1::2]
    words = binary_array(data.translate(None, b" "), lengths_to_offsets(ends - starts))
    return words, np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
