"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

To beat a query's k-th best score, a normalized candidate must lie within a known distance of the
normalized query. That distance is accumulated one block of rotated dimensions at a time, and after
each block a hypothesis test prunes candidates that are very unlikely to stay within it (Gao and
Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023). The rest are scored exactly.

The nearest inverted lists are scanned first, and their k-th best score is the lower bound used for
pruning in the other probed lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.batches import lengths_to_offsets, run_bounds
from tillstar.llm.frames import materialize
from tillstar.llm.vector_index import (
    IndexLayout,
    VectorIndex,
    as_matrix,
    l2_norms,
    row_chunks,
    select_valid_vectors,
)
from tillstar.operators.joins import lookup
from tillstar.runtime import scratch_folder

# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_PROBE_SCHEMA = (
    "query_id long, vector array<double>, floor double, shard long, list_ids array<int>"
)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    significance: float = 0.002,
    calibration_queries: int = 128,
    batch_queries: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``embedding``; those rejected by ``select_valid_vectors`` get no
    rows. A query never matches its own id, and gets ``k`` rows whenever there are that many
    candidates. Scores are inner products of the original vectors in double precision. Ties go to
    the smaller id, and other columns are ignored.

    At most ``calibration_queries`` are also answered by brute force, to estimate how many lists
    must be probed to reach ``target_recall``. Each test prunes a true neighbour with probability
    at most ``significance``. A task holds about ``batch_queries`` queries at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with scratch_folder(queries.sparkSession, "neighbours") as scratch:
        valid_queries = materialize(
            select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
            scratch,
        )
        sample = _sample_queries(valid_queries, calibration_queries)
        n_probes = _calibrate_n_probes(index, sample, k, target_recall)
        scan = partial(_scan_index, index, k, significance, batch_queries, scratch)

        first_pass = scan(
            valid_queries.withColumn("floor", lit(-np.inf)), n_probes=None
        )
        first_pass = materialize(_select_top_k(first_pass, k), scratch)
        min_scores = first_pass.where(col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        second_pass = scan(
            valid_queries.join(min_scores, "query_id"), n_probes=n_probes
        )
        top_k = _select_top_k(first_pass.drop("rank").union(second_pass), k)
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 128,
) -> float:
    """Estimate the recall@k of ``results`` on a sample of the queries.

    The sample is drawn independently of the calibration sample and compared with every indexed row.
    """
    valid_queries = select_valid_vectors(queries).withColumnRenamed(
        "vec_id", "query_id"
    )
    ground_truth = _brute_force_search(
        index, _sample_queries(valid_queries, max_queries, seed=1), k
    ).drop("score", "rank")
    recall_df = ground_truth.join(results, ground_truth.columns, "left").selectExpr(
        "avg(int(score IS NOT NULL))"
    )
    return 1.0 if (recall := recall_df.first()[0]) is None else recall


def _sample_queries(queries: DataFrame, size: int, seed: int = 0) -> pa.Table:
    return queries.orderBy(xxhash64(lit(seed), "query_id")).limit(size).toArrow()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    layout = index.layout

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker = _TopKTracker(queries, layout.dimensions, k)
        for batch in batches:
            for vec_ids, originals in zip(batch["vec_ids"], batch["originals"]):
                vec_ids = vec_ids.values.to_numpy()
                vectors = np.frombuffer(originals.as_py()).reshape(len(vec_ids), -1)
                scores = np.einsum("qd,cd->qc", tracker.vectors, vectors)
                query_idx, candidate_idx = np.nonzero(scores >= tracker.scores[:, -1:])
                tracker.offer(
                    query_idx, vec_ids[candidate_idx], scores[query_idx, candidate_idx]
                )
        yield from tracker.table().to_batches()

    runs = index.runs.select("vec_ids", "originals")
    return _select_top_k(
        runs.mapInArrow(search_partition, from_arrow_schema(_RESULT_SCHEMA)), k
    )


def _calibrate_n_probes(
    index: VectorIndex, sample: pa.Table, k: int, target_recall: float
) -> int:
    list_assignments = index.runs.select("list_id", explode("vec_ids").alias("vec_id"))
    ground_truth = (
        _brute_force_search(index, sample, k)
        .join(list_assignments, "vec_id")
        .select("query_id", "list_id")
    )
    vectors = as_matrix(sample["vector"], index.layout.dimensions)
    list_ranks_by_query = {
        query_id: np.argsort(index.layout.lists_by_nearness(vector))
        for query_id, vector in zip(sample["query_id"].to_pylist(), vectors)
    }
    ranks = [
        list_ranks_by_query[query_id][list_id]
        for query_id, list_id in ground_truth.collect()
    ]
    return int(np.quantile(ranks or [0], target_recall, method="higher")) + 1


def _scan_index(
    index: VectorIndex,
    k: int,
    significance: float,
    batch_queries: int,
    scratch: str,
    queries: DataFrame,
    n_probes: int | None,
) -> DataFrame:
    """Cogroup the queries with the shards they probe, and scan those shards."""
    layout = index.layout
    probes = queries.mapInArrow(
        partial(_generate_probes, layout=layout, k=k, n_probes=n_probes), _PROBE_SCHEMA
    )
    runs, probes = batch_probes(index.runs, probes, batch_queries, scratch)
    return (
        runs.groupBy("shard", "batch")
        .cogroup(probes.groupBy("shard", "batch"))
        .applyInArrow(
            lambda runs, probes: _scan_shard(runs, probes, layout, k, significance),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )


def batch_probes(
    runs: DataFrame, probes: DataFrame, batch_queries: int, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Hash each shard's probes into batches, and replicate the shard's runs for every ``batch``.

    Replication is proportional to a shard's own load, and shards without probes are not shuffled.
    """
    n_batches = ceil(count("*") / batch_queries).cast("int").alias("n_batches")
    batch_counts = materialize(probes.groupBy("shard").agg(n_batches), scratch)
    runs = lookup(runs, batch_counts, ["shard"], spread_by="vec_ids", how="inner")
    probes = lookup(probes, batch_counts, ["shard"], spread_by="query_id")
    return (
        runs.selectExpr("*", "explode(sequence(0, n_batches - 1)) AS batch").drop(
            "n_batches"
        ),
        probes.selectExpr("*", "pmod(hash(query_id), n_batches) AS batch").drop(
            "n_batches"
        ),
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, k: int, n_probes: int | None
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, with the ids of the lists to scan there."""
    first_shards = layout.list_starts[:-1] // layout.shard_rows
    shards_spanned = (
        (layout.list_starts[1:] - 1) // layout.shard_rows + 1 - first_shards
    )
    n_shards = layout.list_starts[-1] // layout.shard_rows + 1
    for batch in batches:
        for chunk in row_chunks(
            len(batch), layout.dimensions * n_shards + len(first_shards)
        ):
            vectors = as_matrix(batch["vector"][chunk], layout.dimensions)
            query_idx, list_ids = np.nonzero(_probe_mask(vectors, layout, k, n_probes))
            spans = shards_spanned[list_ids]
            shards = np.repeat(
                first_shards[list_ids] - lengths_to_offsets(spans)[:-1], spans
            )
            shards += np.arange(len(shards))
            query_idx = np.repeat(query_idx, spans)
            list_ids = np.repeat(list_ids, spans).astype(np.int32)
            bounds = run_bounds(query_idx * n_shards + shards)
            yield (
                batch[chunk]
                .take(query_idx[bounds[:-1]])
                .append_column("shard", pa.array(shards[bounds[:-1]]))
                .append_column("list_ids", pa.ListArray.from_arrays(bounds, list_ids))
            )


def _probe_mask(
    vectors: np.ndarray, layout: IndexLayout, k: int, n_probes: int | None
) -> np.ndarray:
    """Return a boolean (query, list) mask of the lists that each query probes.

    Without ``n_probes``, select the nearest lists that together hold more than ``k`` rows. With it,
    select the remaining lists among the ``n_probes`` nearest.
    """
    list_sizes = np.diff(layout.list_starts)
    mask = np.zeros((len(vectors), len(list_sizes)), bool)
    # Rank one query at a time: a matrix product's rounding, and so the order, depends on its shape.
    for query_idx, vector in enumerate(vectors):
        order = layout.lists_by_nearness(vector)
        n_first_pass = np.searchsorted(np.cumsum(list_sizes[order]), k + 1) + 1
        mask[
            query_idx,
            order[n_first_pass:n_probes] if n_probes else order[:n_first_pass],
        ] = True
    return mask


def compute_pruning_thresholds(layout: IndexLayout, significance: float) -> np.ndarray:
    """Return, per block, the ``1 - significance`` quantile of the squared distance fraction so far.

    Under a random rotation, the fraction in d of D dimensions follows Beta(d / 2, (D - d) / 2).
    """
    fractions = (np.arange(4096) + 0.5) / 4096
    thresholds = []
    for scanned_dims in range(
        layout.block_dimensions, layout.dimensions, layout.block_dimensions
    ):
        remaining_dims = layout.dimensions - scanned_dims
        log_density = (scanned_dims / 2 - 1) * np.log(fractions) + (
            remaining_dims / 2 - 1
        ) * np.log1p(-fractions)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            (
                np.searchsorted(
                    cumulative_mass, cumulative_mass[-1] * (1 - significance)
                )
                + 1
            )
            / len(fractions)
        )
    return np.array([*thresholds, 1], np.float32)


def prune_candidates(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    radii: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs not rejected as exceeding their squared radius."""
    left, right = query_blocks[0], candidate_blocks[0]
    distances = (
        (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    ).ravel()
    active_idx = np.flatnonzero(
        distances <= radii.ravel() * thresholds[0] + _ROUNDING_TOLERANCE
    )
    query_idx, candidate_idx = np.divmod(active_idx, len(right))
    distances = distances[active_idx]
    radii = radii.ravel()[active_idx]
    for left, right, threshold in zip(
        query_blocks[1:], candidate_blocks[1:], thresholds[1:]
    ):
        diffs = left.take(query_idx, axis=0)
        diffs -= right.take(candidate_idx, axis=0)
        distances += np.einsum("pd,pd->p", diffs, diffs)
        active_idx = np.flatnonzero(
            distances <= radii * threshold + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[active_idx]
        candidate_idx = candidate_idx[active_idx]
        distances = distances[active_idx]
        radii = radii[active_idx]
    return query_idx, candidate_idx


def _scan_shard(
    runs: pa.Table, probes: pa.Table, layout: IndexLayout, k: int, significance: float
) -> pa.Table:
    tracker = _TopKTracker(probes, layout.dimensions, k)
    query_blocks = layout.column_blocks(tracker.vectors)
    query_norms = l2_norms(tracker.vectors)
    min_scores = probes["floor"].to_numpy()
    thresholds = compute_pruning_thresholds(layout, significance)
    probe_lists = probes["list_ids"].combine_chunks()
    list_ids = probe_lists.flatten().to_numpy()
    probe_idx = pc.list_parent_indices(probe_lists).to_numpy()
    # Scan runs in a fixed order so that pruning, and so the result, is the same across retries.
    for run in sorted(runs.to_pylist(), key=lambda run: run["vec_ids"][0]):
        vec_ids = np.array(run["vec_ids"])
        candidate_blocks = [
            np.frombuffer(b, np.float32).reshape(len(vec_ids), -1)
            for b in run["blocks"]
        ]
        originals = np.frombuffer(run["originals"]).reshape(len(vec_ids), -1)
        candidate_norms = l2_norms(originals)
        run_queries = probe_idx[list_ids == run["list_id"]]
        for chunk in row_chunks(len(run_queries), originals.size):
            chunk_queries = run_queries[chunk]
            score_bounds = (
                np.maximum(min_scores[chunk_queries], tracker.scores[chunk_queries, -1])
                / query_norms[chunk_queries]
            )
            radii = (
                (2 - 2 * score_bounds[:, None] / candidate_norms)
                .clip(-1, 1e30)
                .astype(np.float32)
            )
            query_idx, candidate_idx = prune_candidates(
                [b[chunk_queries] for b in query_blocks],
                candidate_blocks,
                radii,
                thresholds,
            )
            scores = (
                tracker.vectors[chunk_queries[query_idx]] * originals[candidate_idx]
            ).sum(axis=1)
            tracker.offer(chunk_queries[query_idx], vec_ids[candidate_idx], scores)
    return tracker.table()


class _TopKTracker:
    """Tracks the running top ``k`` candidates for each query in a task."""

    def __init__(self, queries: pa.Table, dimensions: int, k: int):
        self.query_ids = queries["query_id"].to_numpy()
        self.vectors = as_matrix(queries["vector"], dimensions)
        self.vec_ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_eligible = (scores >= self.scores[query_idx, -1]) & (
            vec_ids != self.query_ids[query_idx]
        )
        affected_idx = np.unique(query_idx[is_eligible])
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(affected_idx, k), query_idx[is_eligible]])
        vec_ids = np.concatenate(
            [self.vec_ids[affected_idx].ravel(), vec_ids[is_eligible]]
        )
        scores = np.concatenate(
            [self.scores[affected_idx].ravel(), scores[is_eligible]]
        )
        order = np.lexsort((vec_ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected_idx)[:, None] + np.arange(k)
        ]
        self.vec_ids[affected_idx], self.scores[affected_idx] = (
            vec_ids[top_k_idx],
            scores[top_k_idx],
        )

    def table(self) -> pa.Table:
        query_idx, rank_idx = np.nonzero(self.scores > -np.inf)
        columns = [
            self.query_ids[query_idx],
            self.vec_ids[query_idx, rank_idx],
            self.scores[query_idx, rank_idx],
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)
