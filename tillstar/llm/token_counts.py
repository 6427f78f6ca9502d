"""Exact token counts, with long documents tokenized in parallel as overlapping chunks.

A chunk that starts mid-text is tokenized incorrectly at first, but matches the full-text
tokenization from the first stable boundary onward. Each chunk therefore reports the stable
boundaries in its two overlaps, and adjacent chunks are merged at their first common boundary. If
any adjacent pair has none, the document is re-chunked with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, expr, lead, lit, octet_length

from tillstar.llm.batches import slice_by_bytes
from tillstar.llm.encoders import Encoder, encoder_factory
from tillstar.llm.frames import row_key, materialize

_WIDENING_FACTOR = 8
_BATCH_BYTES = 1 << 20
_BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int32())
_ENCODED_CHUNK_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("head", _BOUNDARIES_TYPE), ("tail", _BOUNDARIES_TYPE)]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for each input row.

    ``n_tokens`` is the token count of the full text, without added special tokens, truncation or
    padding; chunk and overlap sizes do not affect it. ``tokenizer_path`` points to a SentencePiece
    ``.model`` or a ``tokenizers`` ``.json`` file, which only the submitting process needs to read.

    Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Null and duplicate ids are
    preserved, and other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most a chunk long")
    create_encoder = encoder_factory(tokenizer_path)
    texts = docs.selectExpr(
        "doc_id", "make_valid_utf8(coalesce(string(text), '')) AS text"
    )
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > chunk_chars + overlap_chars
    counts = texts.filter(~is_long).select(
        "doc_id",
        "n_bytes",
        _count_tokens_unchunked(create_encoder).alias("n_tokens"),
        lit(1).alias("n_chunks"),
    )
    pending = texts.filter(is_long).select(
        row_key().alias("row_key"), "n_bytes", "text"
    )
    while True:
        merged_counts = materialize(
            _count_tokens_chunked(pending, create_encoder, chunk_chars, overlap_chars)
        )
        aligned = merged_counts.filter("aligned").withColumn(
            "copy", expr("explode(sequence(1, count))")
        )
        counts = counts.union(
            aligned.select("row_key.doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        unaligned_keys = merged_counts.filter("NOT aligned").select("row_key")
        if unaligned_keys.isEmpty():
            return counts
        pending = pending.join(materialize(unaligned_keys), "row_key", "left_semi")
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _count_tokens_unchunked(create_encoder: Callable[[], Encoder]) -> Column:
    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or create_encoder()
            sub_batches = (
                texts[batch_slice].to_pylist()
                for batch_slice in slice_by_bytes(texts, _BATCH_BYTES)
            )
            yield pa.array(
                [n for sub_batch in sub_batches for n in encoder.counts(sub_batch)],
                pa.int64(),
            )

    return count("text")


def _count_tokens_chunked(
    texts: DataFrame,
    create_encoder: Callable[[], Encoder],
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Return each distinct document's row ``count``, ``n_tokens`` and ``aligned`` flag.

    ``aligned`` is true if every pair of adjacent chunks shares a stable boundary.
    """

    @arrow_udf("n_tokens long, head map<int, int>, tail map<int, int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for chunks in batches:
            encoder = encoder or create_encoder()
            rows = [
                _encode_chunk(encoder, text.as_py(), chunk_chars, overlap_chars)
                for text in chunks
            ]
            yield pa.array(rows, _ENCODED_CHUNK_TYPE)

    split_texts = partial(
        _split_into_chunks, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    chunks = texts.mapInArrow(split_texts, texts.withColumn("chunk_no", lit(0)).schema)
    # The groupBy shuffles a document's chunks across tasks and deduplicates rows before encoding.
    encoded = (
        chunks.groupBy(*chunks.columns)
        .count()
        .withColumn("own", encode("text"))
        .drop("text")
    )
    chunk_window = Window.partitionBy("row_key").orderBy("chunk_no")
    # Count a chunk's tokens up to the common boundary, minus the next chunk's tokens before it.
    net_tokens = "if(next_head IS NULL, own.n_tokens, own.tail[seam] - next_head[seam])"
    common_boundary = (
        "array_min(array_intersect(map_keys(own.tail), map_keys(next_head)))"
    )
    return (
        encoded.withColumn("next_head", lead("own.head").over(chunk_window))
        .withColumn("seam", expr(common_boundary))
        .groupBy("row_key", "n_bytes", "count")
        .agg(
            expr(f"sum({net_tokens}) AS n_tokens"),
            expr("int(count(*)) AS n_chunks"),
            expr("every(next_head IS NULL OR seam IS NOT NULL) AS aligned"),
        )
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, overlap_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            chunks = [
                (
                    row_index,
                    text[start : start + chunk_chars + overlap_chars],
                    start // chunk_chars,
                )
                for row_index, text in enumerate(
                    batch["text"][batch_slice].to_pylist(), batch_slice.start
                )
                for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars)
            ]
            row_indices, texts, chunk_numbers = map(list, zip(*chunks))
            yield (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column("text", pa.array(texts, batch["text"].type))
                .append_column("chunk_no", pa.array(chunk_numbers, pa.int32()))
            )


def _encode_chunk(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> tuple:
    """Return a chunk's token count and each overlap's (stable offset, preceding tokens) pairs."""
    head = range(1, min(overlap_chars, len(text)))
    tail = range(chunk_chars + 1, len(text))
    n_tokens, boundaries = encoder.boundaries(text, [*head, *tail])
    return (
        n_tokens,
        [(offset, boundaries[offset]) for offset in head if offset in boundaries],
        [
            (offset - chunk_chars, boundaries[offset])
            for offset in tail
            if offset in boundaries
        ],
    )
