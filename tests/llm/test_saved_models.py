import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import make_documents_df, random_text
from tests.support.rows import create_df
from tests.support.spark import collect_rows, settings
from tillstar.errors import BadInputError
from tillstar.llm import saved_models
from tillstar.llm.katz import fit_katz
from tillstar.llm.language import LanguageModel, fit_language_model, identify_languages
from tillstar.llm.neighbours import find_nearest_neighbours
from tillstar.llm.scoring import score_documents
from tillstar.llm.vector_index import build_index
from tillstar.llm.vocabulary import encode_corpus


def test_loaded_language_model_matches_original_predictions(spark, tmp_path):
    # Two synthetic languages, each labelled with its alphabet.
    docs = make_documents_df(
        spark,
        [(n, random_text(n, 40, lang), lang) for n, lang in enumerate(["ab", "жз"])],
    )
    model = fit_language_model(docs, steps=30)
    saved_models.save_language_model(spark, model, str(tmp_path))
    loaded = saved_models.load_language_model(spark, str(tmp_path))
    assert collect_rows(identify_languages(docs, loaded)) == collect_rows(
        identify_languages(docs, model)
    )


def test_loaded_index_finds_exact_neighbours(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(60, 24))
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    saved_models.save_index(build_index(embeddings_df, shard_rows=16), str(tmp_path))
    loaded = saved_models.load_index(spark, str(tmp_path))
    neighbours_df = find_nearest_neighbours(
        loaded, embeddings_df.filter("vec_id = 0"), 5, target_recall=1
    )
    expected_ids = np.argsort(-(vectors[1:] @ vectors[0]))[:5] + 1
    assert collect_rows(neighbours_df, "rank", "vec_id") == list(
        enumerate(expected_ids, start=1)
    )


def test_loaded_katz_model_scores_match_with_different_shuffle_partitions(
    spark, tmp_path
):
    docs = make_documents_df(
        spark, [(n, random_text(n, 30, "abc", 2) + " hot pair" * 20) for n in range(40)]
    )
    corpus = encode_corpus(docs)
    model = fit_katz(corpus, shard_tokens=150, n_parts=1)
    saved_models.save_katz(model, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        loaded = saved_models.load_katz(spark, str(tmp_path))
        scores = score_documents(
            encode_corpus(docs, vocabulary=loaded.vocabulary), loaded
        )
    assert loaded.placement.replicas == model.placement.replicas != {}
    assert collect_rows(scores) == collect_rows(score_documents(corpus, model))


def test_rejects_incomplete_save_wrong_model_type_and_overwrite(spark, tmp_path):
    folder = str(tmp_path)
    untrained = LanguageModel([], None)
    with pytest.raises(BadInputError, match="no completely saved"):
        saved_models.load_language_model(spark, folder)
    saved_models.save_language_model(spark, untrained, folder)
    assert saved_models.load_language_model(spark, folder) == untrained
    with pytest.raises(BadInputError, match="not a vector index"):
        saved_models.load_index(spark, folder)
    with pytest.raises(AnalysisException, match="already exists"):
        saved_models.save_language_model(spark, untrained, folder)
