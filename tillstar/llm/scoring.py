"""Document scoring with a sharded Katz backoff model.

Each token is shuffled once to its trigram's shard, where its probability is computed recursively
down to the unigram. Each context contributes a factor: the reciprocal of its count if the n-gram
was seen, otherwise its backoff weight. The contexts of split words are looked up in a second pass.
Log factors are summed as fixed-point integers, so scores do not depend on task order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillstar.llm.batches import lengths_to_offsets
from tillstar.llm.cells import (
    CELL_SCHEMA,
    ShardBatches,
    RecordLayout,
    map_shards,
    select_rows,
)
from tillstar.llm.frames import materialize
from tillstar.llm.katz import (
    CONTEXTS,
    NGRAMS,
    SPLIT_CONTEXTS,
    UNIT,
    Discounts,
    KatzModel,
    ShardPartitioner,
    split_by_order,
    to_lower_order,
    extract_trigrams,
)
from tillstar.llm.vocabulary import UNKNOWN, EncodedCorpus, WordCounts, decode_blocks
from tillstar.runtime import scratch_folder

_LOG_SCALE = 1 << 32
_DOCS_PER_SHARD = 2048
_TOKENS = RecordLayout("tokens", ("v", "u", "w", "doc"))
_CONTEXT_LOOKUPS = RecordLayout("visits", ("v", "u", "was_seen", "doc"))
_TERMS = RecordLayout("terms", ("doc",), ("log_factor",))


def score_documents(corpus: EncodedCorpus, model: KatzModel) -> DataFrame:
    """Score each document in a corpus encoded with the model's vocabulary.

    ``score`` is the model's log10 probability of the words and the end token. A word unseen in
    training is slightly less likely than one seen once. ``base_score`` is the log10 probability
    under a unigram model with add-0.5 smoothing. Each row also includes ``doc_id``, ``trains``,
    ``n_tokens`` and ``n_known``.

    Null or empty text is scored as a single end token. Null ids and duplicate rows are preserved,
    and other columns are ignored.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("the corpus has to be encoded with the model's vocabulary")
    documents = corpus.blocks.mapInArrow(
        partial(_base_scores, counts=model.vocabulary.counts),
        "doc long, doc_id long, trains boolean, n_tokens long, n_known long, base_score double",
    )
    with scratch_folder(documents.sparkSession, "scoring") as scratch:
        parts = range(model.placement.n_parts)
        terms = reduce(
            DataFrame.union,
            (materialize(_compute_terms(corpus, model, n), scratch) for n in parts),
        )
        scores = map_shards(terms, [_TERMS], _sum_terms, "doc long, score double")
        return materialize(documents.join(scores, "doc").drop("doc"))


def _compute_terms(corpus: EncodedCorpus, model: KatzModel, part: int) -> DataFrame:
    """Compute per-document log-probability terms for the tokens in one model partition."""
    model_kwargs = {"placement": model.placement, "discounts": model.discounts}
    tables = _replicate_hot_shards(
        model.cells.filter(col("part") == part).drop("part"), model.placement
    )
    tokens = corpus.blocks.mapInArrow(
        partial(_route_tokens, part=part, **model_kwargs), CELL_SCHEMA
    )
    backoff_input = NGRAMS.among(tables).union(CONTEXTS.among(tables)).union(tokens)
    lookups = map_shards(
        backoff_input,
        [NGRAMS, CONTEXTS, _TOKENS, _TERMS],
        partial(_back_off, **model_kwargs),
    )
    return map_shards(
        SPLIT_CONTEXTS.among(tables).union(lookups),
        [SPLIT_CONTEXTS, _CONTEXT_LOOKUPS, _TERMS],
        partial(_look_up_split_contexts, discounts=model.discounts),
    )


def _replicate_hot_shards(cells: DataFrame, placement: ShardPartitioner) -> DataFrame:
    if not placement.replicas:
        return cells
    replicas = ", ".join(
        f"{shard}L, {count}" for shard, count in placement.replicas.items()
    )
    last_replica = f"shard + (nvl(try_element_at(map({replicas}), shard), 1) - 1) * {placement.n_shards}L"
    replica_shards = expr(
        f"explode(sequence(shard, {last_replica}, {placement.n_shards}L))"
    )
    return cells.withColumn("shard", replica_shards)


def _route_tokens(
    batches: Iterator[pa.RecordBatch],
    part: int,
    placement: ShardPartitioner,
    discounts: Discounts,
) -> Iterator[pa.RecordBatch]:
    for documents, ids in decode_blocks(batches):
        doc = np.repeat(documents["doc"].to_numpy(), documents["n_tokens"].to_numpy())
        part_indices = np.flatnonzero(placement.part_of(np.roll(ids, 1)) == part)
        tokens = pa.table(
            extract_trigrams(ids, part_indices) | {"doc": doc[part_indices]}
        )
        # A token after an unknown word has no known context, so it needs no lookup.
        if (no_context := tokens["v"].to_numpy() == UNKNOWN).any():
            unigrams = select_rows(tokens, no_context)
            tokens = select_rows(tokens, ~no_context)
            yield _pack_terms(
                [
                    _as_terms(
                        unigrams, discounts.word_probability(unigrams["w"].to_numpy())
                    )
                ]
            )
        yield _TOKENS.pack(tokens, placement.copies_asked(tokens, "w"))


def _back_off(
    _: int, arrivals: ShardBatches, placement: ShardPartitioner, discounts: Discounts
) -> Iterator[pa.RecordBatch]:
    tables = {
        layout: split_by_order(layout.unpack([])) for layout in (NGRAMS, CONTEXTS)
    }
    deferred_lookups: list[pa.Table] = []

    def compute_probabilities(tokens: pa.Table, n: int) -> np.ndarray:
        """Return token probabilities at order ``n``, excluding ``deferred_lookups`` factors."""
        if n == 1:
            return discounts.word_probability(tokens["w"].to_numpy())
        ngrams = tables[NGRAMS][n]
        contexts = tables[CONTEXTS][n]
        count = np.append(ngrams["count"].to_numpy(), 0)[NGRAMS.places(ngrams, tokens)]
        result = discounts.kept(n, count) / UNIT
        unseen = np.flatnonzero(count == 0)
        result[unseen] = compute_probabilities(
            to_lower_order(select_rows(tokens, unseen)), n - 1
        )

        lookups = tokens.drop_columns("w").append_column(
            "was_seen", pa.array(np.sign(count))
        )
        is_split = placement.is_split(tokens["v"].to_numpy())
        local = np.flatnonzero(~is_split)
        result[local] *= _context_factors(
            select_rows(lookups, local), contexts, discounts
        )
        deferred_lookups.append(select_rows(lookups, is_split))
        return result

    for layout, group in groupby(arrivals, itemgetter(0)):
        chunks = (records for _, records in group)
        if layout in tables:
            tables[layout] = split_by_order(pa.concat_tables(chunks))
        elif layout == _TERMS:
            yield _pack_terms(chunks)
        else:
            for tokens in chunks:
                yield _pack_terms([_as_terms(tokens, compute_probabilities(tokens, 3))])
                remote_lookups = pa.concat_tables(deferred_lookups)
                deferred_lookups.clear()
                yield _CONTEXT_LOOKUPS.pack(
                    remote_lookups, placement.copies_asked(remote_lookups, "u")
                )


def _look_up_split_contexts(
    _: int, arrivals: ShardBatches, discounts: Discounts
) -> Iterator[pa.RecordBatch]:
    contexts = SPLIT_CONTEXTS.unpack([])
    for layout, records in arrivals:
        if layout == SPLIT_CONTEXTS:
            contexts = records
        elif layout == _CONTEXT_LOOKUPS:
            yield _pack_terms(
                [_as_terms(records, _context_factors(records, contexts, discounts))]
            )
        else:
            yield _pack_terms([records])


def _context_factors(
    lookups: pa.Table, contexts: pa.Table, discounts: Discounts
) -> np.ndarray:
    """Return the context factor for each lookup. Contexts unseen in training have weight 1."""
    indices = CONTEXTS.places(contexts, lookups)
    was_seen = lookups["was_seen"].to_numpy()
    factors = 1 / np.append(contexts["total"].to_numpy(), 1)[indices]
    backoff_rows = np.flatnonzero((was_seen == 0) & (indices >= 0))
    factors[backoff_rows] = discounts.backoff_weight(
        select_rows(contexts, indices[backoff_rows])
    )
    return factors


def _sum_terms(_: int, arrivals: ShardBatches) -> Iterator[pa.RecordBatch]:
    sums = _TERMS.merged(records for _, records in arrivals)
    scores = {
        "doc": sums["doc"].to_numpy(),
        "score": sums["log_factor"].to_numpy() / _LOG_SCALE,
    }
    yield pa.record_batch(scores)


def _as_terms(records: pa.Table, factors: np.ndarray) -> pa.Table:
    log_factors = np.rint(np.log10(factors) * _LOG_SCALE).astype(np.int64)
    return pa.table({"doc": records["doc"], "log_factor": log_factors})


def _pack_terms(terms: Iterable[pa.Table]) -> pa.RecordBatch:
    sums = _TERMS.merged(terms)
    return _TERMS.pack(sums, sums["doc"].to_numpy() // _DOCS_PER_SHARD)


def _base_scores(
    batches: Iterator[pa.RecordBatch], counts: WordCounts
) -> Iterator[pa.RecordBatch]:
    total = counts.n_tokens + 0.5 * (counts.n_types + 1)
    for documents, ids in decode_blocks(batches):
        count = counts.of(ids)
        offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())[:-1]
        n_known = np.add.reduceat(count > 0, offsets, dtype=np.int64)
        base_score = np.add.reduceat(np.log10((count + 0.5) / total), offsets)
        documents = documents.append_column("n_known", pa.array(n_known))
        yield from documents.append_column(
            "base_score", pa.array(base_score)
        ).to_batches()
