"""Near-duplicate detection using SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. Each distinct fingerprint is therefore indexed by (byte position, byte value). Within a
posting list, pairs with at least that many matching bytes are candidates and are verified by
Hamming distance. Each task emits only a spanning forest of the resulting edges.

A posting list that is too long for one task is intersected with the lists of later positions,
repeatedly if needed, until its key covers ``8 - d`` bytes. Lists that are still too long are
compared in tiles. No step loses a match. A list is keyed by ``mask``, which selects the bytes it
covers, and their ``value``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, expr

from tillstar.llm.frames import row_key, materialize, unwrap_rows, utf8, wrap_rows
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import lookup
from tillstar.runtime import scratch_folder

_FINGERPRINT_BYTES = 8
_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 256
_POSTING_LIST_KEY = ["mask", "value"]


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint_column(shingle_words: int) -> Column:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(utf8("text"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the group's ``component_id`` for each input row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is labeled with its smallest id. ``max_list_size`` limits how many
    fingerprints a task compares at once and does not affect the result.

    Text shorter than a shingle is treated as one shingle. Text that is null or has no words gets
    fingerprint zero and is linked as usual. Duplicate rows are preserved, a group's label is null
    only if all its ids are null, and other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance, max_list_size).select(
        "row_key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list_size: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    If several rows share that id, exactly one is kept. Rows are returned unchanged.
    """
    by_key = _assign_groups(docs, shingle_words, max_distance, max_list_size).groupBy(
        "row_key"
    )
    key_stats = by_key.agg(
        expr("bool_or(row_key = keeper) AS stays"), expr("count(*) AS n_rows")
    )
    duplicate_keys = materialize(key_stats.filter("NOT stays OR n_rows > 1"))
    rows = wrap_rows(docs, row_key=row_key())
    deduplicated = rows.join(duplicate_keys, "row_key", "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        representatives = rows.join(
            retained_keys, "row_key", "left_semi"
        ).dropDuplicates(["row_key"])
        deduplicated = deduplicated.unionByName(representatives)
    return unwrap_rows(deduplicated)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_list_size: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``keeper`` (its group's minimum key)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    with scratch_folder(docs.sparkSession, "simhash") as scratch:
        fingerprint_col = _fingerprint_column(shingle_words).alias("fingerprint")
        rows = materialize(
            docs.select(row_key().alias("row_key"), fingerprint_col), scratch
        )
        fingerprints = materialize(
            rows.groupBy("fingerprint").agg(F.min("row_key").alias("least")), scratch
        )
        groups = find_connected_components(
            fingerprints,
            build_link_keys(fingerprints, max_distance, max_list_size, scratch),
        )
        representatives = materialize(
            groups.groupBy("group_id").agg(F.min("least").alias("keeper")), scratch
        )
        labels = lookup(groups, representatives, ["group_id"], spread_by="fingerprint")
        labels = labels.select("fingerprint", "keeper")
        return materialize(lookup(rows, labels, ["fingerprint"], spread_by="row_key"))


def build_link_keys(
    fingerprints: DataFrame, max_distance: int, max_list_size: int, scratch: str
) -> DataFrame:
    """Build (``fingerprint``, ``key``) rows from distinct fingerprints.

    Shared keys produce exactly the connected components of the near-duplicate graph.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"the bit distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    min_shared = _FINGERPRINT_BYTES - max_distance
    n_fingerprints = fingerprints.count()
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    finalized = []
    for depth in range(1, min_shared + 1):
        pending = _extend_posting_keys(pending, last_position=max_distance + depth - 1)
        if n_fingerprints > max_list_size * 256**depth and depth < min_shared:
            continue
        lengths = pending.groupBy(*_POSTING_LIST_KEY).agg(count("*").alias("length"))
        oversized_lists = materialize(
            lengths.filter(col("length") > max_list_size), scratch
        )
        if oversized_lists.isEmpty():
            finalized.append(pending)
            break
        postings = materialize(
            lookup(
                pending, oversized_lists, _POSTING_LIST_KEY, spread_by="fingerprint"
            ),
            scratch,
        )
        finalized.append(
            postings if depth == min_shared else postings.filter("length IS NULL")
        )
        pending = postings.filter("length IS NOT NULL")
    postings = reduce(
        DataFrame.union, (_split_into_tiles(part, max_list_size) for part in finalized)
    )
    tiles = postings.groupBy(*_POSTING_LIST_KEY, "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    link_members = partial(
        _link_tile_members, min_shared=min_shared, max_distance=max_distance
    )
    return (
        tiles.filter("size(members) > 1")
        .select("members")
        .mapInArrow(link_members, "fingerprint long, key long")
    )


def _extend_posting_keys(postings: DataFrame, last_position: int) -> DataFrame:
    """Extend each posting key by one byte, once for each later position up to ``last_position``.

    A linked pair's n-th matching byte is at most ``max_distance`` positions past the n-th byte.
    """
    return (
        postings.selectExpr(
            "fingerprint",
            "mask",
            f"explode(sequence(position + 1, {last_position})) AS position",
        )
        .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("value", expr("fingerprint & mask"))
    )


def _split_into_tiles(postings: DataFrame, max_list_size: int) -> DataFrame:
    """Hash oversized lists into buckets, with a tile per bucket pair. Other lists get one tile."""
    length = "length" if "length" in postings.columns else "NULL"
    n_buckets = f"int(coalesce(ceil(2 * {length} / {max_list_size}), 1))"
    bucket = f"pmod(hash(fingerprint), {n_buckets})"
    return (
        postings.withColumn("other", expr(f"explode(sequence(0, {n_buckets} - 1))"))
        .filter(f"other != {bucket} OR {n_buckets} = 1")
        .selectExpr(
            *_POSTING_LIST_KEY,
            "fingerprint",
            f"sort_array(array({bucket}, other)) AS tile",
        )
    )


def _link_tile_members(
    batches: Iterator[pa.RecordBatch], min_shared: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            members = np.sort(tile.values.to_numpy())
            roots = _find_component_roots(
                members.view(np.uint64), min_shared, max_distance
            )
            is_linked = np.bincount(roots)[roots] > 1
            edges.append(np.stack([members[is_linked], members[roots[is_linked]]]))
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), ["fingerprint", "key"]
        )


def _find_component_roots(
    members: np.ndarray, min_shared: int, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within a tile."""
    by_position = np.ascontiguousarray(
        members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    )
    roots = np.arange(len(members))
    for start in range(0, len(members), _ROW_BATCH_SIZE):
        left_bytes = by_position[:, start : start + _ROW_BATCH_SIZE]
        right_bytes = by_position[:, start:]
        n_shared = (
            (left_bytes[:, :, None] == right_bytes[:, None, :])
            .view(np.uint8)
            .sum(0, dtype=np.uint8)
        )
        left, right = np.divmod(
            np.flatnonzero(n_shared >= min_shared), right_bytes.shape[1]
        )
        left, right = left + start, right + start
        is_match = np.bitwise_count(members[left] ^ members[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
