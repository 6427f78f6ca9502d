import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    preserves_input_columns,
    sort_nulls_first,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.rows import create_df
from tests.support.spark import collect_rows
from tillstar.llm.decontamination import (
    count_covered_words,
    drop_contaminated,
    find_contaminated_spans,
)
from tillstar.llm.jobs import benchmark_contamination
from tillstar.llm.suffix_array import SuffixArray


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_matches(docs, items, window):
    """Yield each document's id, word count, matched word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def test_sample_contamination_matches_brute_force(spark, sample):
    docs = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    matches = reference_matches(
        docs, read_table_rows(sample, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in matches
    ]
    assert [
        row[:6] for row in collect_rows(benchmark_contamination(spark, sample))
    ] == expected
    assert any(row[-1] for row in expected)


ITEMS = [(n, random_text(n, n, "ab", 2)) for n in range(2, 14)]
ITEMS += [
    (20, None),
    (21, "?!"),
    (22, "É_x"),
    (23, "z " * 50),
    (23, "z " * 50),
    (2, "q r"),
]
DOCS = [(n, random_text(100 + n, n, "aB", 2)) for n in range(60)]
DOCS += [(60, None), (61, "É-X"), (62, "é x"), (None, "Q, r."), (63, "z " * 100_000)]
DOCS += [(64, "q r"), (64, "q r"), (64, "q"), (65, "r")]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (200, 250)]
)
def test_edge_case_rows_across_shard_and_block_sizes(spark, shard_bytes, block_bytes):
    docs = make_documents_df(spark, DOCS)
    benchmark_df = make_benchmark_df(spark, ITEMS)
    spans_df = find_contaminated_spans(docs, benchmark_df, 4, shard_bytes, block_bytes)
    result_df = spans_df.withColumn("n_hit", count_covered_words("spans")).selectExpr(
        "doc_id", "n_words", "n_hit", "array_sort(array_distinct(spans.item_id))"
    )
    assert collect_rows(result_df) == sort_nulls_first(
        reference_matches(DOCS, ITEMS, 4)
    )


def test_drops_only_contaminated_rows(spark, no_broadcasts):
    docs = make_documents_df(spark, DOCS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, ITEMS), window=4)
    expected = [
        doc
        for doc, (_, _, n_hit, _) in zip(DOCS, reference_matches(DOCS, ITEMS, 4))
        if not n_hit
    ]
    assert collect_rows(clean_df, "doc_id", "text") == sort_nulls_first(expected)
    assert preserves_input_columns(clean_df, docs)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(DOCS)


def test_spans_report_longest_match_and_offsets(spark):
    docs = make_documents_df(spark, [(1, "x b c d x c d e f g c d x")])
    benchmark_df = make_benchmark_df(spark, [(None, "a b c d e f g h f g c d")])
    spans = find_contaminated_spans(docs, benchmark_df, window=3).first().spans
    assert list(map(tuple, spans)) == [(None, 1, 4, 3, 1, 1), (None, 5, 12, 5, 5, 2)]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2)))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected
