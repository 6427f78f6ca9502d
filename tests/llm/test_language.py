import zlib

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    preserves_input_columns,
    random_text,
    read_table_rows,
)
from tests.support.spark import collect_rows, collect_values
from tillstar.llm.byte_cnn import WINDOW_BYTES, ByteNetwork
from tillstar.llm.jobs import document_languages
from tillstar.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

# Alphabets for two synthetic languages.
LETTERS = {"aa": "abcde", "zz": "жзиклa"}


def make_labelled_df(spark):
    rows = [
        (n, random_text(n, 40, LETTERS[lang]), lang)
        for n, lang in enumerate(["aa", "zz"] * 20)
    ]
    return make_documents_df(
        spark, [*rows, (40, "abc", None), (41, None, "nn"), (42, "12 34", "nn")]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark), steps=150)


def test_held_out_accuracy_on_sample(spark, sample):
    labels = dict(read_table_rows(sample, "documents", "doc_id", "lang"))
    predictions = collect_rows(document_languages(spark, sample))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in predictions] == expected_split
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.95
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_classifies_and_filters_edge_case_rows(spark, model):
    mostly_zz_text = random_text(1, 3000, LETTERS["aa"]) + random_text(
        2, 200_000, LETTERS["zz"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "4 + 4 → 8"),
        (None, "ж"),
        (5, mostly_zz_text, "aa"),
    ]
    docs = make_documents_df(spark, [*rows, (6, "bad cab"), (6, "bad cab")])
    predictions_df = identify_languages(docs, model)
    predictions = collect_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "zz",
        "und",
        "und",
        "und",
        "zz",
        "aa",
        "aa",
    ]
    assert all((score == 0) == (lang == "und") for _, lang, score in predictions)
    assert preserves_input_columns(predictions_df, docs, "lang_pred", "score")

    filtered_df = filter_by_language_score(docs, model)
    assert collect_values(filtered_df, "doc_id") == [None, 5, 6, 6]
    assert preserves_input_columns(filtered_df, docs)


def test_training_ignores_ids_and_row_order(spark, model):
    retrained = fit_language_model(
        make_labelled_df(spark).drop("doc_id").repartition(3), steps=150
    )
    assert retrained.languages == model.languages == ["aa", "zz"]
    assert np.array_equal(retrained.network.filters, model.network.filters)


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    docs = make_documents_df(spark, [(1, "abc"), (2, "42")])
    model = fit_language_model(docs)
    assert (
        collect_rows(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_values(filter_by_language_score(docs, model), "doc_id") == [1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(5, WINDOW_BYTES))
    labels = rng.integers(3, size=5)
    layers = vars(ByteNetwork.untrained(3, filters_per_width=2, seed=0)).values()
    network = ByteNetwork(*(layer.astype(float) for layer in layers))

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in vars(network.gradients(windows, labels)).items():
        layer, baseline_loss = getattr(network, name), compute_loss()
        delta = rng.normal(0, 1e-7, layer.shape) * (gradient != 0)
        layer += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        layer -= delta
