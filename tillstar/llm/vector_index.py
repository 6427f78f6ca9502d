"""Inverted file (IVF) vector index, laid out for scanning one block of dimensions at a time.

Each vector is assigned to the inverted list of its nearest centroid. Vectors are normalized and
share one random rotation, so any block of dimensions gives a representative sample of the distance.
Lists are concatenated and split into equal-sized shards, so a large list spans multiple tasks. Each
stored row is a run of vectors from one list, with the rotated unit vectors in column blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, get, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.batches import lengths_to_offsets, run_bounds
from tillstar.llm.frames import materialize
from tillstar.runtime import scratch_folder

_RUN_ROWS = 256
_KMEANS_PASSES = 10
_SAMPLE_ROWS_PER_LIST = 8
_MAX_CHUNK_ELEMENTS = 1 << 21
_RUN_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "list_id": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
        "originals": pa.binary(),
    }
)


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata needed by every task. Its size does not depend on the row count."""

    centroids: np.ndarray
    rotation: np.ndarray
    list_starts: np.ndarray
    shard_rows: int
    block_dimensions: int

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate the vectors, returning one matrix per block of dimensions."""
        rotated = (l2_normalize(vectors) @ self.rotation).astype(np.float32)
        split_points = range(
            self.block_dimensions, self.dimensions, self.block_dimensions
        )
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, split_points, axis=1)
        ]

    def lists_by_nearness(self, vector: np.ndarray) -> np.ndarray:
        return np.argsort(-(self.centroids @ vector), kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    layout: IndexLayout
    runs: DataFrame


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, read from the ``embedding`` column.

    Drops rows with a null id, and vectors that are null, empty, all zeros or contain a null or
    non-finite component. Duplicate ids are resolved by keeping the maximum vector.
    """
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def build_index(
    df: DataFrame,
    sample_rows: int = 16_384,
    shard_rows: int = 4096,
    block_dimensions: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of ``select_valid_vectors``, zero-padding shorter vectors.

    About sqrt(row count) centroids are fitted on a hash-based sample of at most
    ``sample_rows`` vectors. Each task scans about ``shard_rows`` vectors at a time.
    """
    with scratch_folder(df.sparkSession, "vectors") as scratch:
        vectors = materialize(select_valid_vectors(df), scratch)
        n_rows, dimensions = vectors.selectExpr(
            "count(*)", "nvl(max(size(vector)), 1)"
        ).first()
        sample = (
            vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_rows).toArrow()
        )
        n_lists = max(min(isqrt(n_rows), sample_rows // _SAMPLE_ROWS_PER_LIST), 1)
        centroids = _spherical_kmeans(
            l2_normalize(as_matrix(sample["vector"], dimensions)), n_lists
        )

        @arrow_udf("int")
        def assign_list_id(batch: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(as_matrix(batch, dimensions), centroids),
                pa.int32(),
            )

        assigned = materialize(
            vectors.withColumn("list_id", assign_list_id("vector")), scratch
        )
        sizes = dict(assigned.groupBy("list_id").count().collect())
        offsets = lengths_to_offsets(
            [sizes.get(list_id, 0) for list_id in range(len(centroids))]
        )
        gaussian = np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        rotation = np.linalg.qr(gaussian).Q
        layout = IndexLayout(centroids, rotation, offsets, shard_rows, block_dimensions)

        start, stop = (get(lit(offsets), col("list_id") + step) for step in (0, 1))
        position = start + pmod(xxhash64("vec_id"), stop - start)
        shards = assigned.withColumn("shard", floor(position / shard_rows)).groupBy(
            "shard"
        )
        runs = shards.applyInArrow(
            lambda shard: _build_shard_runs(shard, layout),
            from_arrow_schema(_RUN_SCHEMA),
        )
        return VectorIndex(layout, materialize(runs))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as truncated or zero-padded rows, preserving inner products with the index."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-150)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / l2_norms(vectors)[:, None]


def row_chunks(n_rows: int, elements_per_row: int) -> Iterator[slice]:
    """Return row slices that limit an intermediate matrix to a few megabytes."""
    chunk_size = max(_MAX_CHUNK_ELEMENTS // max(elements_per_row, 1), 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(vectors), np.int64)
    for chunk in row_chunks(len(vectors), len(centroids)):
        nearest[chunk] = (vectors[chunk] @ centroids.T).argmax(axis=1)
    return nearest


def _spherical_kmeans(sample: np.ndarray, n_lists: int) -> np.ndarray:
    centroids = np.unique(sample[:n_lists], axis=0)
    for _ in range(_KMEANS_PASSES):
        sums = centroids * 1e-6
        np.add.at(sums, _find_nearest_centroids(sample, centroids), sample)
        centroids = l2_normalize(sums)
    return centroids


def _build_shard_runs(shard: pa.Table, layout: IndexLayout) -> pa.Table:
    shard = shard.sort_by([("list_id", "ascending"), ("vec_id", "ascending")])
    list_ids = shard["list_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["vector"], layout.dimensions)
    runs = [
        {
            "shard": shard["shard"][0].as_py(),
            "list_id": list_ids[start],
            "vec_ids": vec_ids[indices],
            "blocks": [
                block.tobytes() for block in layout.column_blocks(vectors[indices])
            ],
            "originals": vectors[indices].tobytes(),
        }
        for start, stop in pairwise(run_bounds(list_ids))
        for indices in np.array_split(
            np.arange(start, stop), -((start - stop) // _RUN_ROWS)
        )
    ]
    return pa.Table.from_pylist(runs, _RUN_SCHEMA)
