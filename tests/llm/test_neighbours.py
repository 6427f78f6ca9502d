import numpy as np
import pytest

from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support.rows import create_df
from tests.support.spark import collect_rows, collect_values
from tillstar.llm.jobs import embedding_neighbours
from tillstar.llm.neighbours import (
    compute_pruning_thresholds,
    batch_probes,
    find_nearest_neighbours,
    prune_candidates,
)
from tillstar.llm.vector_index import IndexLayout, build_index, l2_normalize


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def validate_and_compute_recall(neighbours, vectors, query_ids, k):
    """Validate each query's ranks, ordering and scores, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        _, ranks, ids, actual_scores = zip(
            *(row[:4] for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(ids) - {query_id}) == k
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(ids, key=lambda n: (-scores[n], n))
        hits += len(set(ids) & set(expected_ids))
    return hits / (k * len(query_ids))


def test_recall_on_sample(spark, sample):
    ids, vectors = zip(
        *sorted(read_table_rows(sample, "embeddings", "vec_id", "embedding"))
    )
    neighbours = collect_rows(embedding_neighbours(spark, sample))
    recall = validate_and_compute_recall(neighbours, np.array(vectors), ids[::20], 20)
    assert recall >= 0.9
    assert neighbours[0][-1] == pytest.approx(recall)


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 40))[np.arange(1500) % 12] + rng.normal(
        size=(1500, 40)
    )
    vectors = (
        (vectors * rng.lognormal(0, 0.5, (1500, 1))).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, sample_rows=400, shard_rows=200)
    shard_counts_df = (
        index.runs.selectExpr("shard", "explode(vec_ids)").groupBy("shard").count()
    )
    assert (
        sum(sizes := collect_values(shard_counts_df, "count")) == 1500
        and max(sizes) < 260
    )

    neighbours_df = find_nearest_neighbours(
        index,
        embeddings_df.filter("vec_id % 10 = 0"),
        10,
        calibration_queries=60,
        batch_queries=64,
    )
    assert (
        validate_and_compute_recall(
            collect_rows(neighbours_df), vectors, range(0, 1500, 10), 10
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert collect_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_prunes_far_candidates_early_and_retains_most_near_candidates():
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(128, 128))).Q
    layout = IndexLayout(
        np.empty((0, 128)), rotation, np.zeros(1), 1, block_dimensions=32
    )
    query = l2_normalize(rng.normal(size=(1, 128)))
    near = query + rng.normal(0, 0.05, (2000, 128))
    far = rng.normal(size=(2000, 128))
    radii = ((l2_normalize(near) - query) ** 2).sum(axis=1)[None].astype(np.float32)
    thresholds = compute_pruning_thresholds(layout, 0.002)
    query_blocks = layout.column_blocks(query)

    retained_near, _ = prune_candidates(
        query_blocks, layout.column_blocks(near), radii, thresholds
    )
    retained_far, _ = prune_candidates(
        query_blocks[:1], layout.column_blocks(far)[:1], radii, thresholds
    )
    assert len(retained_near) > 0.985 * len(near)
    assert len(retained_far) < 0.01 * len(far)


def test_shard_replication_scales_with_probe_count(spark, tmp_path, no_broadcasts):
    runs = create_df(
        spark,
        "shard long, vec_ids array<long>",
        [(shard, [shard]) for shard in range(3)],
    )
    probes = create_df(
        spark, "shard long, query_id long", [(0, 0), *((1, n) for n in range(400))]
    )
    runs, probes = batch_probes(runs, probes, 100, str(tmp_path))
    batch_counts = collect_rows(probes.groupBy("shard", "batch").count())
    assert collect_rows(runs, "shard", "batch") == [
        (0, 0),
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    assert [row[:2] for row in batch_counts] == collect_rows(runs, "shard", "batch")
    assert (
        sum(n for *_, n in batch_counts) == 401
        and max(n for *_, n in batch_counts) < 130
    )
