"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows drawn by Spark. For prediction, each
document is split into overlapping windows that cover all of its bytes, and the window
probabilities are averaged, weighted by letter count. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, pmod, when, xxhash64

from tillstar.llm import byte_cnn
from tillstar.llm.batches import slice_by_bytes
from tillstar.llm.byte_cnn import WINDOW_BYTES, ByteNetwork
from tillstar.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    unwrap_rows,
    utf8,
    wrap_rows,
)
from tillstar.operators.joins import lookup
from tillstar.runtime import scratch_folder

UNDETERMINED = "und"

# Windows overlap by just enough for every filter to see every byte sequence.
_STRIDE = WINDOW_BYTES - byte_cnn.WIDEST + 1
_WINDOWS_PER_DOCUMENT = 16
_WINDOWS_PER_BATCH = 4096
_SLICE_BYTES = 1 << 20
# ASCII letters and all non-ASCII bytes count as letters.
_IS_LETTER = np.array(
    [byte > 127 or chr(byte).isalpha() for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled_df: DataFrame,
    max_windows: int = 65_536,
    filters_per_width: int = 16,
    steps: int = 1000,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Training uses at most ``max_windows`` distinct 64-byte windows, stratified evenly by language
    and sampled by text hash, so reruns are deterministic. Rows with a null ``lang`` or no letters
    are ignored; if none remain, the model has no languages. Increase ``filters_per_width`` and
    ``steps`` for more than about a dozen languages.
    """
    docs = labelled_df.filter(col("lang").isNotNull()).selectExpr(
        "string(lang) AS lang", "text"
    )
    with scratch_folder(labelled_df.sparkSession, "language") as scratch:
        doc_counts = materialize(
            docs.groupBy("lang").agg(F.count("*").alias("n_docs")), scratch
        )
        docs_per_language = (
            max_windows / _WINDOWS_PER_DOCUMENT / max(doc_counts.count(), 1)
        )
        hash_fraction = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)
        sampled_docs = lookup(docs, doc_counts, ["lang"], spread_by="text")
        sampled_docs = sampled_docs.filter(
            (hash_fraction * col("n_docs") < docs_per_language) & _has_letter()
        )
        sample = (
            _sample_windows(sampled_docs).distinct().orderBy(xxhash64("window"), "lang")
        )
        table = sample.limit(max_windows).toArrow()
    if not table.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    padded = b"".join(
        window.ljust(WINDOW_BYTES, b"\0") for window in table["window"].to_pylist()
    )
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return LanguageModel(
        list(languages), byte_cnn.train(windows, labels, filters_per_width, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over the whole text, to each row.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model has no languages. Ties go to the language whose name sorts first. All
    rows are preserved, including duplicates; existing columns with the two names are replaced.
    """
    return unwrap_rows(_predict_languages(docs, model), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows for which ``identify_languages`` finds a language scoring at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return unwrap_rows(_predict_languages(docs, model).filter(is_identified))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_windows(docs: DataFrame) -> DataFrame:
    """Sample up to ``_WINDOWS_PER_DOCUMENT`` evenly spaced windows from each text."""
    count_expr = f"least({_WINDOWS_PER_DOCUMENT}, ceil(length(bytes) / {WINDOW_BYTES}))"
    window_expr = (
        f"substring(bytes, int(1 + n * length(bytes) div {count_expr}), {WINDOW_BYTES})"
    )
    return docs.select(
        "lang", concat(lit(b" "), utf8("text")).alias("bytes")
    ).selectExpr(
        "lang",
        f"explode(transform(sequence(0, {count_expr} - 1), n -> {window_expr})) AS window",
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in slice_by_bytes(texts, _SLICE_BYTES) if model.languages else ():
            probabilities = _mean_probabilities(model.network, texts[chunk].to_pylist())
            labels[chunk] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[chunk] = probabilities.max(axis=1)
        labels[scores == 0] = UNDETERMINED
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into filters and evaluate it twice.
    prediction = predict.asNondeterministic()(
        when(_has_letter(), utf8("text")).otherwise(lit(b""))
    )
    return wrap_rows(docs, guess=prediction).select("row", "guess.*")


def _mean_probabilities(network: ByteNetwork, texts: Sequence[bytes]) -> np.ndarray:
    """Average each text's window probabilities, weighted by letter count (zeros if no letters)."""
    window_counts = np.array([len(text) // _STRIDE + 1 for text in texts])
    # Pad each text with an extra stride so its last window does not overlap the next text.
    padded = b"".join(
        (b" " + text).ljust((count + 1) * _STRIDE, b"\0")
        for text, count in zip(texts, window_counts)
    )
    views = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    window_starts = (np.arange(len(text_idx)) + text_idx) * _STRIDE
    totals = np.zeros((len(texts), len(network.output_bias)))
    for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = views[window_starts[batch]]
        letter_counts = (
            _IS_LETTER[windows].sum(axis=1, dtype=np.uint8).astype(np.float64)
        )
        np.add.at(
            totals,
            text_idx[batch],
            network.probabilities(windows) * letter_counts[:, None],
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)
