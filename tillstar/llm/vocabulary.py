"""Encode a corpus as word ids using a sharded vocabulary that need not fit on one machine.

Documents are tokenized in blocks, and only each block's distinct words are shuffled to the
vocabulary shards for lookup. Ids are assigned by descending count, so frequent words get small ids
and a word's count can be derived from its id: N tokens have fewer than sqrt(2 N) distinct counts.

Words are byte sequences delimited by ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
)

from tillstar.llm.batches import (
    make_normalization_table,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
)
from tillstar.llm.cells import (
    CELL_SCHEMA,
    ShardBatches,
    RecordLayout,
    decode_byte_planes,
    map_shards,
    reuse_freed_memory,
    encode_byte_planes,
)
from tillstar.llm.frames import materialize, utf8
from tillstar.operators.numbering import running_totals
from tillstar.operators.sizing import shuffle_partitions
from tillstar.runtime import scratch_folder

# Special token ids. BOUNDARY terminates each document and is the context for its first word.
NO_WORD, UNKNOWN, BOUNDARY, _FIRST_WORD = range(4)

_WORD_FOLDING = make_normalization_table(b" \t\n\v\f\r")
_BLOCK_BYTES = 4 << 20
_ID_LOOKUP_TABLE_SIZE = 1 << 16
_USAGE_LAYOUT = RecordLayout("uses", ("word", "block", "code"), ("count",))
_COUNT_LAYOUT = RecordLayout("counts", ("word",), ("count",))
_ENTRY_LAYOUT = RecordLayout("entries", ("word", "id"))
_LOOKUP_RESULT_LAYOUT = RecordLayout("answers", ("code", "id"))
_DOCUMENTS_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>"


@dataclass(frozen=True)
class WordCounts:
    """Training counts by id: ``counts[n]`` covers ids in ``[first_ids[n], first_ids[n + 1])``."""

    first_ids: np.ndarray
    counts: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._commonest.take(ids, mode="clip")
        is_rare = ids >= len(self._commonest)
        counts[is_rare] = self._searched(ids[is_rare])
        return counts

    @cached_property
    def _commonest(self) -> np.ndarray:
        return self._searched(np.arange(min(self.first_ids[-1], _ID_LOOKUP_TABLE_SIZE)))

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def types_seen(self, frequency: int) -> int:
        return int(np.diff(self.first_ids)[self.counts == frequency].sum())

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts)

    @property
    def n_types(self) -> int:
        return int(self.first_ids[-1]) - self.types_seen(0)


@dataclass(frozen=True)
class Vocabulary:
    """``words`` has one row per training word, with ``word``, ``id`` and ``shard`` columns."""

    words: DataFrame
    counts: WordCounts
    n_shards: int


@dataclass(frozen=True)
class EncodedCorpus:
    """Each row of ``blocks`` holds a few megabytes of documents, numbered from ``first_doc``.

    ``doc_ids``, ``trains`` and ``lengths`` have one entry per document. ``ids`` stores the block's
    token ids as byte planes, with each document terminated by ``BOUNDARY``.
    """

    blocks: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    docs: DataFrame, trains: Column | None = None, vocabulary: Vocabulary | None = None
) -> EncodedCorpus:
    """Encode ``text`` with the given vocabulary, or one built from rows where ``trains`` is true.

    All rows are training rows by default. Null text is treated as empty; rows are not deduplicated.
    """
    trains = lit(True) if trains is None else coalesce(trains, lit(False))
    n_shards = vocabulary.n_shards if vocabulary else shuffle_partitions(docs)
    texts = docs.select(col("doc_id").cast("long"), trains, utf8("text"))
    schema = f"block long, {_DOCUMENTS_SCHEMA}, codes array<binary>, uses array<struct<{CELL_SCHEMA}>>"
    with scratch_folder(docs.sparkSession, "vocabulary") as scratch:
        blocks = materialize(
            texts.mapInArrow(partial(_tokenize_blocks, n_shards=n_shards), schema),
            scratch,
        )
        usages = blocks.select(inline("uses"))
        vocabulary = vocabulary or _build_vocabulary(blocks, n_shards)

        entries = vocabulary.words.mapInArrow(_pack_entries, CELL_SCHEMA)
        lookup_results = map_shards(
            entries.union(usages), [_ENTRY_LAYOUT, _USAGE_LAYOUT], _lookup_word_ids
        )
        by_block = lookup_results.groupBy(col("shard").alias("block"))
        block_sizes = blocks.selectExpr("block", "size(doc_ids) AS n_docs")
        cumulative_sizes = running_totals(block_sizes, ["block"], through="n_docs")
        joined = (
            blocks.drop("uses")
            .join(
                cumulative_sizes.selectExpr("block", "through - n_docs AS first_doc"),
                "block",
            )
            .join(
                by_block.agg(collect_list("columns").alias("answers")), "block", "left"
            )
        )
        schema = f"first_doc long, {_DOCUMENTS_SCHEMA}, ids array<binary>"
        return EncodedCorpus(
            materialize(joined.mapInArrow(_map_codes_to_ids, schema)), vocabulary
        )


def decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the document table and token ids for each row of ``EncodedCorpus.blocks``."""
    reuse_freed_memory()
    for batch in batches:
        for first_doc, doc_ids, trains, lengths, ids in zip(*batch.columns):
            documents = {
                "doc": first_doc.as_py() + np.arange(len(lengths)),
                "doc_id": doc_ids.values,
                "trains": trains.values,
                "n_tokens": lengths.values,
            }
            yield pa.table(documents), decode_byte_planes([ids.as_py()])


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield dictionary-encoded blocks, each with its word id lookup requests packed into cells."""
    reuse_freed_memory()
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        doc_ids, trains, texts = batch.columns
        for chunk, block_id in zip(slice_by_bytes(texts, _BLOCK_BYTES), block_ids):
            words, lengths = split_words(texts[chunk].to_pylist(), _WORD_FOLDING)
            encoded = words.dictionary_encode()
            codes = encoded.indices.to_numpy()
            distinct_words = encoded.dictionary
            train_mask = np.repeat(
                trains[chunk].to_numpy(zero_copy_only=False), lengths
            )
            usages = {
                "word": distinct_words,
                "block": np.full(len(distinct_words), block_id),
                "code": np.arange(len(distinct_words)),
                "count": np.bincount(codes[train_mask], minlength=len(distinct_words)),
            }
            hashes = map(crc32, distinct_words.to_numpy(zero_copy_only=False))
            shards = np.fromiter(hashes, np.int64) % n_shards
            yield pa.record_batch(
                {
                    "block": pa.array([block_id], pa.int64()),
                    "doc_ids": _to_single_list(doc_ids[chunk]),
                    "trains": _to_single_list(trains[chunk]),
                    "lengths": _to_single_list(pa.array(lengths + 1)),
                    "codes": _to_single_run(codes),
                    "uses": _to_single_list(
                        _USAGE_LAYOUT.pack(pa.table(usages), shards).to_struct_array()
                    ),
                }
            )


def _to_single_run(values: np.ndarray) -> pa.Array:
    return encode_byte_planes(values, np.array([0, len(values)]))


def _to_single_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_vocabulary(blocks: DataFrame, n_shards: int) -> Vocabulary:
    usages = blocks.select(inline("uses"))
    schema = "word binary, count long, shard long, place long"
    word_counts = materialize(map_shards(usages, [_USAGE_LAYOUT], _count_words, schema))
    buckets = word_counts.groupBy("count", "shard").agg(F.count("*").alias("n_words"))
    buckets = running_totals(buckets, [desc("count"), "shard"], through="n_words")
    word_id = expr(f"{_FIRST_WORD} + through - n_words + place AS id")
    words = word_counts.join(materialize(buckets), ["count", "shard"]).select(
        "word", word_id, "shard"
    )
    count_histogram = sorted(
        buckets.groupBy("count").sum("n_words").collect(), reverse=True
    )
    n_train_docs = (
        blocks.select(explode("trains").alias("trains")).filter("trains").count()
    )
    counts, n_ids = zip((0, BOUNDARY), (n_train_docs, 1), *count_histogram)
    return Vocabulary(
        words, WordCounts(lengths_to_offsets(n_ids), np.array(counts)), n_shards
    )


def _count_words(shard: int, arrivals: ShardBatches) -> Iterator[pa.RecordBatch]:
    """Count the shard's training words; ``place`` is the rank among words with the same count."""
    words = _COUNT_LAYOUT.merged(
        usages.filter(pc.greater(usages["count"], 0)) for _, usages in arrivals
    )
    words = words.sort_by([("count", "ascending"), ("word", "ascending")])
    words = words.append_column("shard", pa.repeat(shard, len(words)))
    counts = words["count"].to_numpy()
    ranks = np.arange(len(words)) - np.searchsorted(counts, counts)
    yield from words.append_column("place", pa.array(ranks)).to_batches(1 << 16)


def _pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _ENTRY_LAYOUT.pack(pa.table(batch), batch["shard"].to_numpy())


def _lookup_word_ids(_: int, arrivals: ShardBatches) -> Iterator[pa.RecordBatch]:
    entries = _ENTRY_LAYOUT.unpack([])
    for layout, records in arrivals:
        if layout == _ENTRY_LAYOUT:
            entries = pa.concat_tables([entries, records])
            continue
        ids = (
            entries["id"]
            .take(pc.index_in(records["word"], entries["word"]))
            .fill_null(UNKNOWN)
        )
        yield _LOOKUP_RESULT_LAYOUT.pack(
            records.append_column("id", ids), records["block"].to_numpy()
        )


def _map_codes_to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lookup_results = _LOOKUP_RESULT_LAYOUT.unpack(
                batch["answers"][row].as_py() or []
            )
            code_to_id = np.empty(len(lookup_results), np.int64)
            code_to_id[lookup_results["code"].to_numpy()] = lookup_results[
                "id"
            ].to_numpy()
            word_ids = code_to_id[decode_byte_planes([batch["codes"][row].as_py()])]
            end_offsets = np.cumsum(batch["lengths"][row].values.to_numpy() - 1)
            ids = _to_single_run(np.insert(word_ids, end_offsets, BOUNDARY))
            documents = batch.select(
                ["first_doc", "doc_ids", "trains", "lengths"]
            ).take([row])
            yield documents.append_column("ids", ids)
