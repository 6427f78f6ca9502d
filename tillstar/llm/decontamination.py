"""Detect verbatim benchmark text in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is binary-searched in every shard to find its
longest matches and all their positions. The search never shuffles the corpus. The benchmark is
broadcast in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, xxhash64

from tillstar.llm.batches import (
    make_normalization_table,
    lengths_to_offsets,
    slice_by_bytes,
    run_bounds,
    split_words,
)
from tillstar.llm.frames import row_key, materialize, unwrap_rows, utf8, wrap_rows
from tillstar.llm.suffix_array import SuffixArray
from tillstar.operators.numbering import running_totals

_NORMALIZATION_TABLE = make_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPAN_INT_FIELDS = ("start", "end", "longest", "longest_start", "item_start")
_SPAN_TYPE = pa.struct(
    [("item_id", pa.string()), *((name, pa.int64()) for name in _SPAN_INT_FIELDS)]
)
_MATCHES_SCHEMA = f"n_words long, spans array<struct<item_id string, {', '.join(f'{n} long' for n in _SPAN_INT_FIELDS)}>>"


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` matching benchmark items for each input row.

    A match is at least ``window`` consecutive words shared by a document and an item, or an entire
    shorter item. Overlapping matches of the same item are merged into a span with ``item_id`` as a
    string, word offsets ``start`` and ``end`` (exclusive), and the length of its ``longest`` match,
    which begins at ``longest_start`` in the document and ``item_start`` in the item. Ties go to the
    first match. ``shard_bytes`` and ``block_bytes`` limit the corpus and benchmark text a task holds
    in memory, to within one text, and do not affect the result.

    Null texts have no words, and an item with no words matches nothing. Duplicate documents are
    preserved, benchmark items are deduplicated, and other columns are ignored.
    """
    matches = _find_matches(docs, benchmark, window, shard_bytes, block_bytes)
    return matches.select("row_key.doc_id", "n_words", "spans")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop rows in which ``find_contaminated_spans`` finds a match, leaving the rest unchanged."""
    matches = _find_matches(docs, benchmark, window, shard_bytes, block_bytes)
    contaminated_keys = materialize(matches.filter("size(spans) > 0").select("row_key"))
    return unwrap_rows(
        wrap_rows(docs, row_key=row_key()).join(
            contaminated_keys, "row_key", "left_anti"
        )
    )


def count_covered_words(spans_col: str) -> Column:
    """Count the words covered by at least one of a document's spans."""
    return expr(f"""aggregate(
            array_sort(transform({spans_col}, span -> struct(span.start AS start, span.end AS stop))),
            struct(0L AS reach, 0L AS total),
            (seen, span) -> struct(
                greatest(seen.reach, span.stop) AS reach,
                seen.total + greatest(span.stop - greatest(span.start, seen.reach), 0) AS total),
            seen -> seen.total)""")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    block_results = []
    for block in _benchmark_blocks(benchmark, block_bytes):
        broadcast_items = docs.sparkSession.sparkContext.broadcast(block)
        matches_col = _build_search_column(broadcast_items, window, shard_bytes).alias(
            "found"
        )
        matches = docs.select(row_key().alias("row_key"), matches_col)
        block_results.append(materialize(matches.select("row_key", "found.*")))
        broadcast_items.unpersist()
    if len(block_results) == 1:
        return block_results[0]
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("row_key", "n_words")
        .agg(expr("flatten(collect_set(spans)) AS spans"), count("*").alias("n_rows"))
        .withColumn(
            "copy", expr(f"explode(sequence(1, n_rows div {len(block_results)}))")
        )
    )


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    item_id = col("item_id").cast("string")
    items = benchmark.select(item_id, utf8("text").alias("text")).distinct()
    size_expr = "length(text) + coalesce(octet_length(item_id), 0) + 8"
    total_bytes = items.selectExpr(f"sum({size_expr})").first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items = running_totals(items, [xxhash64("item_id", "text")], through=size_expr)
    for block_idx in range((total_bytes - 1) // block_bytes + 1):
        table = items.filter(f"(through - 1) div {block_bytes} = {block_idx}").toArrow()
        if table.num_rows:
            yield table


def _build_search_column(items: Broadcast, window: int, shard_bytes: int) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark_index = _BenchmarkSuffixIndex(items.value, window)
        for texts in batches:
            n_words, spans = [], []
            for shard in slice_by_bytes(texts, shard_bytes):
                word_counts, shard_spans = benchmark_index.search(
                    texts[shard].to_pylist()
                )
                n_words.extend(word_counts)
                spans.extend(shard_spans)
            columns = [
                pa.array(n_words, pa.int64()),
                pa.array(spans, pa.list_(_SPAN_TYPE)),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "spans"])

    return search(utf8("text"))


class _BenchmarkSuffixIndex:
    """A block of concatenated benchmark items, each terminated by a sentinel that never matches."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.lengths = split_words(
            items["text"].to_pylist(), _NORMALIZATION_TABLE
        )
        self.item_starts = lengths_to_offsets(self.lengths + 1)
        self.item_at = np.repeat(np.arange(len(self.lengths)), self.lengths + 1)
        self.shortest = self.lengths.clip(1, window)[self.item_at]
        suffix_lengths = (
            self.item_starts[self.item_at + 1] - 1 - np.arange(len(self.item_at))
        )
        self.starts = np.flatnonzero(suffix_lengths >= self.shortest)

    def search(self, texts: Sequence[bytes]) -> tuple[list[int], list[list[tuple]]]:
        """Return the word count and matching spans for each text in a shard."""
        words, word_counts = split_words(texts, _NORMALIZATION_TABLE)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        benchmark_ids, corpus_ids = np.split(
            encoded.indices.to_numpy().astype(np.int64), [len(self.words)]
        )
        sentinels = len(encoded.dictionary) + np.arange(len(texts))
        suffix_array = SuffixArray(
            np.insert(corpus_ids, np.cumsum(word_counts), sentinels)
        )
        benchmark_ids = np.insert(benchmark_ids, np.cumsum(self.lengths), -1)
        matches = suffix_array.matches(benchmark_ids, self.starts, self.shortest)
        matches = matches[np.argsort(self.item_at[matches[:, 0]], kind="stable")]

        text_starts = lengths_to_offsets(word_counts + 1)
        spans: list[list[tuple]] = [[] for _ in texts]
        for run_start, run_end in pairwise(run_bounds(self.item_at[matches[:, 0]])):
            item_idx = self.item_at[matches[run_start, 0]]
            for start, end, longest, corpus_pos, query_pos in _merge_spans(
                suffix_array, matches[run_start:run_end]
            ):
                text_idx = np.searchsorted(text_starts, start, "right") - 1
                text_start = text_starts[text_idx]
                item_start = query_pos - self.item_starts[item_idx]
                span_fields = (
                    start - text_start,
                    end - text_start,
                    longest,
                    corpus_pos - text_start,
                    item_start,
                )
                spans[text_idx].append((self.item_ids[item_idx], *span_fields))
        return word_counts.tolist(), spans


def _merge_spans(suffix_array: SuffixArray, matches: np.ndarray) -> Iterator[tuple]:
    """Merge one item's matches into (start, end, longest match length, its corpus and query offsets)."""
    # Matches are sorted by ascending length, so the last write for each suffix is its longest match.
    match_ids = np.zeros(len(suffix_array.order), np.int32)
    for match_id, (_, low, high, _) in enumerate(matches.tolist(), start=1):
        match_ids[low:high] = match_id
    ranks = np.flatnonzero(match_ids != 0)
    ranks = ranks[np.argsort(suffix_array.order[ranks])]
    positions = suffix_array.order[ranks]
    query_positions, _, _, lengths = matches[match_ids[ranks] - 1].T
    max_ends = np.maximum.accumulate(positions + lengths)
    bounds = [0, *np.flatnonzero(positions[1:] >= max_ends[:-1]) + 1, len(positions)]
    for run_start, run_end in pairwise(bounds):
        best = run_start + lengths[run_start:run_end].argmax()
        yield positions[run_start], max_ends[run_end - 1], lengths[best], positions[
            best
        ], query_positions[best]
