from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq

from tests.llm.support import (
    make_documents_df,
    preserves_input_columns,
    sort_nulls_first,
)
from tests.support.spark import get_query_plan, collect_rows
from tillstar.llm.jobs import document_shards, read_table
from tillstar.llm.sharding import assign_shards, write_shards


def reference_shards(docs, max_bytes):
    """Split on successive hash bits and return each document's shard prefix, ID and size."""

    def split(bucket, prefix):
        total = sum(size for _, _, size in bucket)
        if total <= max_bytes or len(bucket) == 1:
            return [
                (doc_id, prefix, int(f"1{prefix}", 2), total) for doc_id, _, _ in bucket
            ]
        halves = {
            bit: [row for row in bucket if row[1][len(prefix)] == bit] for bit in "01"
        }
        return [
            row for bit, half in halves.items() for row in split(half, prefix + bit)
        ]

    hash_bits = "lpad(bin(xxhash64(doc_id)), 64, '0')"
    return sorted(
        split(docs.selectExpr("doc_id", hash_bits, "octet_length(text)").collect(), "")
    )


def collect_assignments(shards):
    return collect_rows(shards, "doc_id", "shard_prefix", "shard_id", "shard_bytes")


def test_sample_shards_match_reference_without_python_udfs(spark, sample):
    docs = read_table(spark, sample, "documents")
    shards = assign_shards(docs, 80_000)
    assert collect_assignments(shards) == reference_shards(docs, 80_000)
    assert not any(
        word in get_query_plan(shards) for word in ("Python", "Arrow", "Pandas")
    )
    prefixes = shards.toArrow()["shard_prefix"].to_pylist()
    assert prefixes == sorted(prefixes) and len(set(map(len, prefixes))) > 1
    assert collect_assignments(document_shards(spark, sample)) == reference_shards(
        docs, 16 << 20
    )


def test_documents_near_size_limit_get_longer_prefixes(spark, no_broadcasts):
    docs = make_documents_df(
        spark, [(n, "é" * Random(n).choice([0, 3, 30, 45, 70])) for n in range(400)]
    )
    expected = reference_shards(docs, 100)
    assert collect_assignments(assign_shards(docs, 100)) == expected
    assert max(len(prefix) for _, prefix, _, _ in expected) > 12


def test_edge_case_shards_respect_size_limit_except_for_oversized_documents(spark):
    rows = [(1, None), (2, ""), (3, "x" * 1_000_000), (4, "ab"), (4, "cd")]
    rows += [(5, "copy" * 5)] * 60 + [(None, "no id" * 4)] * 30
    docs = make_documents_df(spark, rows)
    shards = assign_shards(docs, 100)
    assert collect_rows(shards, "doc_id", "text") == sort_nulls_first(rows)
    assert preserves_input_columns(
        shards, docs, "n_bytes", "shard_id", "shard_prefix", "shard_bytes"
    )
    sizes_by_shard = defaultdict(list)
    for shard_id, shard_bytes, n_bytes in collect_rows(
        shards, "shard_id", "shard_bytes", "n_bytes"
    ):
        sizes_by_shard[shard_id, shard_bytes].append(n_bytes)
    for (_, shard_bytes), sizes in sizes_by_shard.items():
        assert sum(sizes) == shard_bytes and (
            shard_bytes <= 100 or sizes == [1_000_000]
        )
    assert len(set(collect_rows(shards.where("doc_id = 4"), "shard_id"))) == 1


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    docs = make_documents_df(spark, [(n, "word " * 10) for n in range(40)])
    manifest = write_shards(docs, str(tmp_path / "shards"), 500)
    expected = Counter(
        (shard_id, size) for _, _, shard_id, size in reference_shards(docs, 500)
    )
    actual = collect_rows(manifest, "shard_id", "shard_bytes", "n_docs")
    assert actual == sorted((*shard, n_docs) for shard, n_docs in expected.items())
    assert len(list(tmp_path.glob("shards/shard_id=*/*.parquet"))) == len(expected)


def test_order_by_sorts_within_shards_without_changing_assignments(spark, tmp_path):
    docs = make_documents_df(spark, [(n, "word " * 10) for n in range(40)]).selectExpr(
        "*", "-doc_id step"
    )
    shards = assign_shards(docs, 500, order_by="step")
    assert collect_assignments(shards) == reference_shards(docs, 500)
    sort_keys = shards.select("shard_prefix", "step").collect()
    assert sort_keys == sorted(sort_keys)

    write_shards(docs, str(tmp_path / "shards"), 500, order_by="step")
    steps_per_file = [
        pq.read_table(path)["step"].to_pylist()
        for path in tmp_path.glob("*/*/*.parquet")
    ]
    assert sum(map(len, steps_per_file)) == 40 and all(
        steps == sorted(steps) for steps in steps_per_file
    )
