import re
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_documents_df,
    preserves_input_columns,
    sort_nulls_first,
    random_text,
    read_table_rows,
)
from tests.support.rows import create_df
from tests.support.spark import collect_rows, collect_values
from tillstar.llm.jobs import simhash_groups
from tillstar.llm.simhash import (
    drop_near_duplicates,
    build_link_keys,
    find_near_duplicate_groups,
)


def fingerprint_by_hand(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def brute_force_groups(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return label_components(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


def test_sample_groups_match_brute_force(spark, sample):
    ids, texts = zip(*sorted(read_table_rows(sample, "documents", "doc_id", "text")))
    fingerprints = list(map(fingerprint_by_hand, texts))
    groups = brute_force_groups(fingerprints, 4)
    expected = [
        (i, f"{value:016x}", ids[g]) for i, value, g in zip(ids, fingerprints, groups)
    ]
    assert collect_rows(simhash_groups(spark, sample)) == expected
    assert len(set(groups)) < len(set(fingerprints)) < len(ids)


@pytest.mark.parametrize(
    ("max_distance", "max_list"), [(4, 2048), (4, 6), (6, 2), (0, 6)]
)
def test_splitting_and_tiling_buckets_preserves_groups(
    spark, tmp_path, max_distance, max_list
):
    rng, fingerprints = Random(1), set()
    for walk in range(60):
        value = rng.getrandbits(64) if walk % 4 else rng.getrandbits(24)
        for _ in range(10):
            fingerprints.add(value - 2**63)
            # Flip one bit per sampled byte so only the guaranteed minimum number of bytes match.
            for byte in rng.sample(range(8), rng.randint(3, 7)):
                value ^= 1 << (8 * byte + rng.randrange(8))
    fingerprints = sorted(fingerprints)
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))

    adjacency = np.eye(len(fingerprints), dtype=bool)
    for fingerprint, key in build_link_keys(
        fingerprints_df, max_distance, max_list, str(tmp_path)
    ).collect():
        adjacency[fingerprints.index(fingerprint), fingerprints.index(key)] = True
    expected = brute_force_groups(fingerprints, max_distance)
    assert label_components(adjacency | adjacency.T) == expected


LONG_TEXT = random_text(1, 70_000)
EDGE_CASE_DOCS = [
    (9, None),
    (4, ""),
    (5, " \t\n"),
    (None, "Two Words"),
    (7, "two\vwords"),
    (-3, "ÉCOLE\xa0x"),
    (2, LONG_TEXT),
    (2, LONG_TEXT),
    (8, LONG_TEXT + " more"),
    (None, random_text(2, 30)),
]


def test_groups_edge_case_documents(spark, no_broadcasts):
    components = [4, 4, 4, 7, 7, -3, 2, 2, 2, None]
    signed_fingerprints = (
        (fingerprint_by_hand(text) + 2**63) % 2**64 - 2**63
        for _, text in EDGE_CASE_DOCS
    )
    expected = zip(
        (doc_id for doc_id, _ in EDGE_CASE_DOCS), signed_fingerprints, components
    )
    assert collect_rows(
        find_near_duplicate_groups(make_documents_df(spark, EDGE_CASE_DOCS))
    ) == sort_nulls_first(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCS)
    deduplicated = drop_near_duplicates(docs)
    assert collect_values(deduplicated, "doc_id") == [None, -3, 2, 4, 7]
    assert preserves_input_columns(deduplicated, docs)
