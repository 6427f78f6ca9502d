"""A trigram language model with Good-Turing discounts and Katz backoff, stored in sharded tables.

    P(w | u v) = discounted(u v w) / count(u v)   if the trigram was seen,
                 weight(u v) * P(w | v)           otherwise,

and likewise from bigrams to unigrams, whose freed mass goes to unseen words. A context's backoff
weight is the mass freed by discounting, divided by the mass that the next lower order assigns to
words never seen in that context. Both masses are stored as integers, so each distribution sums to
exactly one. Nothing is pruned.

N-grams are sharded by ``v``, which co-locates each with its context and its backoff bigram (Brants
et al., "Large Language Models in Machine Translation", 2007). To limit skew, a frequent ``v`` is
split across shards in proportion to its count: its n-grams by ``w``, and its contexts by ``u``.
Bigrams and their contexts share the trigram tables, with ``NO_WORD`` for ``u``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillstar.llm.batches import run_bounds
from tillstar.llm.cells import (
    CELL_SCHEMA,
    HASH_MULTIPLIER,
    ShardBatches,
    RecordLayout,
    map_shards,
    select_rows,
)
from tillstar.llm.frames import materialize
from tillstar.llm.vocabulary import (
    BOUNDARY,
    NO_WORD,
    EncodedCorpus,
    Vocabulary,
    WordCounts,
    decode_blocks,
)

# Fixed-point scale: discounted counts are integer multiples of 1 / UNIT.
UNIT = 1024

NGRAMS = RecordLayout("ngrams", ("v", "u", "w"), ("count",))
CONTEXTS = RecordLayout("contexts", ("v", "u"), ("total", "freed", "lower"))
SPLIT_CONTEXTS = RecordLayout("split_contexts", CONTEXTS.keys, CONTEXTS.sums)
_COUNT_FREQUENCIES = RecordLayout("tallies", ("n", "count"), ("n_grams",))

_PIECES_PER_SHARD = 4
_MAX_HOT_SHARDS = 1000


@dataclass(frozen=True)
class ShardPartitioner:
    """Assigns records to shards. Shard ids that are equal modulo ``n_parts`` form a partition.

    ``replicas`` maps each hot shard to the number of tasks that share its lookups. Replica ids are
    offset from the shard id by multiples of ``n_shards``.
    """

    counts: WordCounts
    shard_tokens: int
    n_parts: int
    replicas: dict[int, int] = field(default_factory=dict)

    @property
    def n_shards(self) -> int:
        return (
            self.counts.n_tokens // (self.shard_tokens * self.n_parts) + 1
        ) * self.n_parts

    def is_split(self, v: np.ndarray) -> np.ndarray:
        is_frequent = self.counts.counts * _PIECES_PER_SHARD > self.shard_tokens
        return v < self.counts.first_ids[1:][is_frequent].max(initial=0)

    def part_of(self, v: np.ndarray) -> np.ndarray:
        return _modulo(v.astype(np.uint16), self.n_parts)

    def shards(self, v: np.ndarray, salt: np.ndarray) -> np.ndarray:
        split_idx = np.flatnonzero(self.is_split(v))
        n_splits = (
            self.counts.of(v[split_idx]) * _PIECES_PER_SHARD // self.shard_tokens + 1
        )
        hashes = (v.astype(np.uint64) * HASH_MULTIPLIER >> 24).view(np.int64)
        hashes[split_idx] += salt[split_idx] % n_splits
        return _modulo(
            hashes, self.n_shards // self.n_parts
        ) * self.n_parts + self.part_of(v)

    def copies_asked(self, requests: pa.Table, salt_column: str) -> np.ndarray:
        """Return each request's shard id or, for a hot shard, the replica serving its document."""
        shards = self.shards(requests["v"].to_numpy(), requests[salt_column].to_numpy())
        if not self.replicas:
            return shards
        hot_shards, replica_counts = np.array(sorted(self.replicas.items())).T
        hot_idx = np.flatnonzero(np.isin(shards, hot_shards))
        n_replicas = replica_counts[np.searchsorted(hot_shards, shards[hot_idx])]
        shards[hot_idx] += (
            requests["doc"].to_numpy()[hot_idx] % n_replicas * self.n_shards
        )
        return shards


@dataclass(frozen=True)
class Discounts:
    """``taken[n, r]`` is the discount for order n and count r; the last r covers higher counts."""

    taken: np.ndarray
    counts: WordCounts

    def kept(self, n: int, count: np.ndarray) -> np.ndarray:
        return count * UNIT - self.taken[n].take(count, mode="clip")

    @property
    def n_unseen_words(self) -> int:
        """Number of unseen words sharing the freed mass, so each is just rarer than any seen word.

        A single unknown token would be so likely that gibberish would score better than prose.
        """
        return self._freed_by_words // int(self.kept(1, 1)) + 1

    @property
    def _freed_by_words(self) -> int:
        discounted_total = np.diff(self.counts.first_ids) @ self.kept(
            1, self.counts.counts
        )
        return self.counts.n_tokens * UNIT - int(discounted_total)

    def word_probability(self, word_ids: np.ndarray) -> np.ndarray:
        if not (total := self.counts.n_tokens * UNIT):
            return np.ones(len(word_ids))
        count = self.counts.of(word_ids)
        unseen_mass = self._freed_by_words / self.n_unseen_words
        return np.where(count > 0, self.kept(1, count), unseen_mass) / total

    def backoff_weight(self, contexts: pa.Table) -> np.ndarray:
        v, u, total, freed_mass, lower_mass = (
            contexts[name].to_numpy() for name in CONTEXTS.names
        )
        lower_total = (
            np.where(u == NO_WORD, self.counts.n_tokens, self.counts.of(v)) * UNIT
        )
        return freed_mass / (total * UNIT) * lower_total / (lower_total - lower_mass)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``cells`` holds its tables, partitioned by ``kind`` and ``part``."""

    cells: DataFrame
    vocabulary: Vocabulary
    placement: ShardPartitioner
    discounts: Discounts


def fit_katz(
    corpus: EncodedCorpus,
    discount_cutoff: int = 5,
    shard_tokens: int = 400_000,
    n_parts: int = 4,
) -> KatzModel:
    """Count every trigram in the corpus's training documents and materialize the model.

    Each task holds the n-grams of about ``shard_tokens`` tokens. Scoring processes the ``n_parts``
    partitions sequentially to reduce peak shuffle space. Neither setting affects scores. If there
    are no training documents, every token has probability one.
    """
    counts = corpus.vocabulary.counts
    placement = ShardPartitioner(counts, shard_tokens, n_parts)
    partial_df = corpus.blocks.mapInArrow(
        partial(_count_block_ngrams, placement=placement), CELL_SCHEMA
    )
    merged_df = map_shards(
        partial_df,
        [NGRAMS],
        partial(_merge_shard_counts, max_count=discount_cutoff + 1),
    )
    counts_df = _materialize_partitioned(merged_df, n_parts)

    frequency_rows = (
        _COUNT_FREQUENCIES.rows(counts_df)
        .groupBy("n", "count")
        .sum("n_grams")
        .collect()
    )
    count_freqs = np.zeros((4, discount_cutoff + 2), np.int64)
    count_freqs[1] = [counts.types_seen(r) for r in range(discount_cutoff + 2)]
    for n, count, frequency in frequency_rows:
        count_freqs[n, count] = frequency
    discounts = Discounts(
        np.array([good_turing_discounts(row) for row in count_freqs.tolist()]), counts
    )

    ngrams_df = NGRAMS.among(counts_df)
    aggregate = partial(_aggregate_contexts, placement=placement, discounts=discounts)
    contexts_df = _materialize_partitioned(
        ngrams_df.select("shard", "columns").mapInArrow(aggregate, CELL_SCHEMA), n_parts
    )
    split_df = map_shards(
        SPLIT_CONTEXTS.among(contexts_df), [SPLIT_CONTEXTS], _merge_split_contexts
    )
    cells = ngrams_df.union(CONTEXTS.among(contexts_df)).union(
        _materialize_partitioned(split_df, n_parts)
    )
    placement = replace(placement, replicas=_plan_replicas(cells, shard_tokens))
    return KatzModel(cells, corpus.vocabulary, placement, discounts)


def good_turing_discounts(count_freqs: Sequence[int]) -> list[int]:
    """Return the discount for each count r, scaled by ``UNIT``.

    ``count_freqs[r]``, or n[r], is the number of n-grams seen r times. The adjusted count is
    (r + 1) * n[r + 1] / n[r]. If sparse or duplicated text puts it outside (0, r), the previous
    count's discount is reused. Counts beyond the last also reuse its discount, which is negligible
    relative to their size but leaves every context some mass for backoff.
    """
    discounts = [0]
    for r in range(1, len(count_freqs) - 1):
        discount = (
            round((r - (r + 1) * count_freqs[r + 1] / count_freqs[r]) * UNIT)
            if count_freqs[r]
            else 0
        )
        discounts.append(
            discount if 0 < discount < r * UNIT else discounts[-1] or UNIT // 2
        )
    return discounts


def extract_trigrams(
    token_ids: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the trigrams ending at ``positions``, left-padding each text with ``BOUNDARY``."""
    v = token_ids.take(positions - 1, mode="wrap")
    u = token_ids.take(positions - 2, mode="wrap")
    u[v == BOUNDARY] = BOUNDARY
    return {"v": v, "u": u, "w": token_ids[positions]}


def to_lower_order(records: pa.Table) -> pa.Table:
    """Convert trigram records to bigram records by setting ``u`` to ``NO_WORD``."""
    no_words = pa.repeat(NO_WORD, len(records))
    return records.set_column(records.column_names.index("u"), "u", no_words)


def split_by_order(records: pa.Table) -> dict[int, pa.Table]:
    """Split records by n-gram order. Each order is contiguous in a cell, so this is zero-copy."""
    is_bigram = records["u"].to_numpy() == NO_WORD
    runs: dict[int, list[pa.Table]] = {2: [], 3: []}
    for start, stop in pairwise(run_bounds(is_bigram).tolist()):
        runs[2 if is_bigram[start] else 3].append(records[start:stop])
    return {n: pa.concat_tables(slices or [records[:0]]) for n, slices in runs.items()}


def _modulo(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute the remainder via division, which NumPy does several times faster for a constant."""
    return values - values // divisor * divisor


def _materialize_partitioned(cells: DataFrame, n_parts: int) -> DataFrame:
    return materialize(
        cells.withColumn("part", col("shard") % n_parts), partition_by=["kind", "part"]
    )


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], placement: ShardPartitioner
) -> Iterator[pa.RecordBatch]:
    for documents, token_ids in decode_blocks(batches):
        token_ids = token_ids[
            np.repeat(documents["trains"].to_numpy(), documents["n_tokens"].to_numpy())
        ]
        trigrams = pa.table(
            extract_trigrams(token_ids, np.arange(len(token_ids)))
            | {"count": np.ones_like(token_ids)}
        )
        # Only n-grams of frequent words can be hot keys, so pre-aggregate just those map-side.
        may_be_hot = placement.is_split(trigrams["v"].to_numpy()) & placement.is_split(
            token_ids
        )
        hot_counts = NGRAMS.merged([select_rows(trigrams, may_be_hot)])
        counts = pa.concat_tables([hot_counts, select_rows(trigrams, ~may_be_hot)])
        yield NGRAMS.pack(
            counts, placement.shards(counts["v"].to_numpy(), counts["w"].to_numpy())
        )


def _merge_shard_counts(
    shard: int, arrivals: ShardBatches, max_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield one cell of the shard's merged n-grams, then count frequencies up to ``max_count``."""
    trigrams = NGRAMS.merged(records for _, records in arrivals)
    ngrams_by_order = {3: trigrams, 2: NGRAMS.merged([to_lower_order(trigrams)])}
    yield NGRAMS.pack(pa.concat_tables(ngrams_by_order.values()), shard)
    for n, ngrams in ngrams_by_order.items():
        counts = ngrams["count"].to_numpy()
        count_freqs = np.bincount(counts[counts <= max_count])
        columns = [
            np.full_like(count_freqs, n),
            np.arange(len(count_freqs)),
            count_freqs,
        ]
        yield _COUNT_FREQUENCIES.pack(
            pa.table(columns, _COUNT_FREQUENCIES.names), shard
        )


def _aggregate_contexts(
    batches: Iterator[pa.RecordBatch], placement: ShardPartitioner, discounts: Discounts
) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard by context. Sums for split words are partial and get resharded."""
    for shard, columns in (row for batch in batches for row in zip(*batch.columns)):
        ngrams = split_by_order(NGRAMS.unpack([columns.as_py()]))
        suffix_idx = NGRAMS.places(ngrams[2], to_lower_order(ngrams[3]))
        suffix_counts = {
            2: discounts.counts.of(ngrams[2]["w"].to_numpy()),
            3: ngrams[2]["count"].to_numpy()[suffix_idx],
        }
        for n, records in ngrams.items():
            count = records["count"].to_numpy()
            masses = {
                "total": count,
                "freed": count * UNIT - discounts.kept(n, count),
                "lower": discounts.kept(n - 1, suffix_counts[n]),
            }
            sums = CONTEXTS.merged(
                [pa.table({"v": records["v"], "u": records["u"], **masses})]
            )
            is_split = placement.is_split(sums["v"].to_numpy())
            yield CONTEXTS.pack(select_rows(sums, ~is_split), shard.as_py())
            partial_sums = select_rows(sums, is_split)
            target_shards = placement.shards(
                partial_sums["v"].to_numpy(), partial_sums["u"].to_numpy()
            )
            yield SPLIT_CONTEXTS.pack(partial_sums, target_shards)


def _merge_split_contexts(
    shard: int, arrivals: ShardBatches
) -> Iterator[pa.RecordBatch]:
    sums = SPLIT_CONTEXTS.merged(records for _, records in arrivals)
    yield SPLIT_CONTEXTS.pack(sums, shard)


def _plan_replicas(cells: DataFrame, shard_tokens: int) -> dict[int, int]:
    """Return replica counts for hot shards: a frequent bigram has few records but many lookups."""
    loads = (
        cells.groupBy("shard", "kind")
        .agg(F.sum("weight").alias("load"))
        .groupBy("shard")
    )
    # Each token counts once per order, and shards up to twice the usual size are not replicated.
    replicas_df = loads.agg(expr(f"max(load) div {4 * shard_tokens} + 1 AS replicas"))
    return dict(
        replicas_df.filter("replicas > 1")
        .orderBy(desc("replicas"))
        .take(_MAX_HOT_SHARDS)
    )
