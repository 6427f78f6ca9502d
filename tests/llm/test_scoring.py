import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    make_documents_df,
    sort_nulls_first,
    random_text,
    read_table_rows,
)
from tests.support.spark import collect_rows, collect_values
from tillstar.llm.cells import RecordLayout
from tillstar.llm.jobs import document_scores
from tillstar.llm.katz import (
    NGRAMS,
    UNIT,
    split_by_order,
    fit_katz,
    good_turing_discounts,
)
from tillstar.llm.scoring import score_documents
from tillstar.llm.vocabulary import encode_corpus


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_trigrams(text):
    tokens = ["start", "start", *tokenize(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def fit_reference_katz(texts):
    """Fit a textbook Katz backoff model in pure Python and return its probability function."""
    counts = Counter(
        gram[n:] for text in texts for gram in extract_trigrams(text) for n in range(3)
    )
    count_freqs = Counter((len(gram), count) for gram, count in counts.items())
    discounts = {
        n: good_turing_discounts([count_freqs[n, count] for count in range(7)])
        for n in (1, 2, 3)
    }
    by_context = defaultdict(list)
    for gram in counts:
        by_context[gram[:-1]].append(gram)
    totals = {
        context: sum(map(counts.get, grams)) for context, grams in by_context.items()
    }
    discounted_mass = sum(discounts[1][min(counts[word], 5)] for word in by_context[()])
    n_unseen = discounted_mass // (UNIT - discounts[1][1]) + 1

    @cache
    def backoff_weight(context):
        leftover_mass = 1 - sum(map(probability, by_context[context]))
        return leftover_mass / (
            1 - sum(probability(gram[1:]) for gram in by_context[context] if context)
        )

    def probability(gram):
        if gram in counts:
            discount = discounts[len(gram)][min(counts[gram], 5)] / UNIT
            return (counts[gram] - discount) / totals[gram[:-1]]
        return backoff_weight(gram[:-1]) * (
            probability(gram[1:]) if gram[1:] else 1 / n_unseen
        )

    return probability


def reference_score(text, probability):
    return sum(log10(probability(gram)) for gram in extract_trigrams(text))


def test_sample_scores_match_reference(spark, data_folder):
    folder = str(data_folder / "sf0.001")
    texts = dict(read_table_rows(folder, "documents", "doc_id", "text"))
    training = {n: text for n, text in texts.items() if zlib.crc32(b"%d" % n) % 5 != 1}
    counts = Counter(token for text in training.values() for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    reference_model = fit_reference_katz(training.values())

    actual = collect_rows(document_scores(spark, folder))
    assert [row[0] for row in actual] == sorted(texts)
    for n, *values in actual:
        token_counts = [counts[token] for token in tokenize(texts[n])]
        unigram_score = sum(log10((count + 0.5) / total) for count in token_counts)
        assert values[:4] == [
            n not in training,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        ]
        assert values[4:] == pytest.approx(
            [unigram_score, reference_score(texts[n], reference_model)], rel=1e-8
        )


TRAINING = [(n, random_text(n, 30, "abC", 2) + " hot pair" * 20) for n in range(40)]
TRAINING += [(40, None), (41, ""), (42, "É\xa0x\vonce"), (43, "twice"), (43, "twice")]
HELD_OUT = [
    (None, "hot pair new"),
    (100, random_text(99, 60_000, "abcd", 2)),
    (101, " "),
]


@pytest.fixture(scope="module")
def fitted(spark):
    corpus = encode_corpus(
        make_documents_df(spark, TRAINING + HELD_OUT), trains=col("doc_id") < 100
    )
    return corpus, fit_katz(corpus, shard_tokens=150, n_parts=2)


def test_scores_match_reference_with_split_words_hot_shards_and_edge_cases(fitted):
    corpus, model = fitted
    assert (
        model.placement.replicas
        and model.placement.is_split(np.arange(3, 30)).sum() > 5
    )
    reference_model = fit_reference_katz([text for _, text in TRAINING])
    rows = TRAINING + HELD_OUT
    expected = sort_nulls_first(
        (n, len(tokenize(text)), reference_score(text, reference_model))
        for n, text in rows
    )
    actual = collect_rows(score_documents(corpus, model), "doc_id", "n_tokens", "score")
    assert actual == [
        (*row, pytest.approx(value, rel=1e-8)) for *row, value in expected
    ]


def test_unseen_texts_are_scored_with_normalized_distributions(spark, fitted):
    _, model = fitted
    reference_model = fit_reference_katz([text for _, text in TRAINING])
    words = [*collect_values(model.vocabulary.words, "word"), b"?"]
    contexts = ["", "hot", "hot pair", "pair hot", "a b", "ca once", "? a", "a ?"]
    for u, v, end in (extract_trigrams(context)[-1] for context in contexts):
        outcomes = [*words, *[b"?"] * (model.discounts.n_unseen_words - 1), end]
        assert sum(reference_model((u, v, w)) for w in outcomes) == pytest.approx(
            1, abs=1e-12
        )

    texts = contexts + [
        f"{context} {word.decode()}" for context in contexts for word in words
    ]
    corpus = encode_corpus(
        make_documents_df(spark, enumerate(texts)), vocabulary=model.vocabulary
    )
    _, scores = zip(*collect_rows(score_documents(corpus, model), "doc_id", "score"))
    assert scores == pytest.approx(
        [reference_score(text, reference_model) for text in texts], abs=1e-8
    )
    assert scores[texts.index("a ? ?")] < scores[texts.index("a ? once")]


def test_empty_training_set_gives_every_token_probability_one(spark):
    corpus = encode_corpus(
        make_documents_df(spark, [(1, "a b"), (2, None)]), trains=lit(False)
    )
    scores_df = score_documents(corpus, fit_katz(corpus, n_parts=1))
    assert collect_rows(scores_df) == [
        (1, False, 3, 0, 0.0, 0.0),
        (2, False, 1, 0, 0.0, 0.0),
    ]


def test_discounts_use_good_turing_estimates_where_valid():
    discounts = good_turing_discounts([0, 1000, 250, 100, 90, 63])
    estimates = [r - discount / UNIT for r, discount in enumerate(discounts)]
    assert estimates == pytest.approx([0, 0.5, 1.2, 3 - 0.8, 3.5], abs=1 / UNIT)


RECORDS = st.tuples(
    st.binary(min_size=1).map(lambda word: word.replace(b" ", b"_")),
    st.integers(0, 2**63 - 1),
    st.integers(-(2**50), 2**50),
    st.integers(0, 2**40),
)


@settings(database=None, deadline=None)
@given(st.lists(RECORDS))
def test_pack_and_unpack_round_trip_records_per_shard(records):
    layout = RecordLayout("trial", ("word", "key"), ("amount",))
    columns = [[record[index] for record in records] for index in range(4)]
    table = pa.table(columns[:3], schema=layout.unpack([]).schema)
    actual = [
        (*row.values(), cell["shard"])
        for cell in layout.pack(table, np.array(columns[3], np.int64)).to_pylist()
        for row in layout.unpack([cell["columns"]]).to_pylist()
    ]
    assert actual == sorted(records, key=lambda record: record[3])


KEYS = st.tuples(*[st.sampled_from([0, 1, 7, 2**36])] * 3)


@settings(database=None, deadline=None)
@given(st.lists(KEYS, min_size=1), st.lists(KEYS, min_size=1))
def test_merge_and_lookup_support_keys_wider_than_64_bits(stored_keys, query_keys):
    def make_table(keys):
        return pa.table([*zip(*keys), [1] * len(keys)], NGRAMS.names)

    merged = NGRAMS.merged([make_table(stored_keys), make_table(stored_keys)])
    counts = np.append(merged["count"], 0)[
        NGRAMS.places(merged, make_table(query_keys))
    ]
    assert counts.tolist() == [2 * stored_keys.count(keys) for keys in query_keys]


def random_ngrams(n_rows, n_words):
    keys = np.random.default_rng(n_words).integers(0, n_words, (3, n_rows))
    return pa.table([*keys, np.arange(n_rows) - 100], NGRAMS.names)


def get_ngram_keys(ngrams):
    return list(zip(*ngrams.select(NGRAMS.keys).to_pydict().values()))


@pytest.mark.parametrize("n_words", [4, 60, 2**22, 2**40])
def test_merge_sums_counts_and_sorts_by_key(n_words):
    ngrams = random_ngrams(5000, n_words)
    sums = Counter()
    for key, count in zip(get_ngram_keys(ngrams), ngrams["count"].to_pylist()):
        sums[key] += 2 * count
    merged = NGRAMS.merged([ngrams, ngrams[:0], ngrams])
    assert list(zip(get_ngram_keys(merged), merged["count"].to_pylist())) == sorted(
        sums.items()
    )


def test_lookup_handles_unordered_records_without_sorting(monkeypatch):
    queries = random_ngrams(40_000, 60)
    stored = NGRAMS.merged([queries[:20_000]])
    stored = stored.take(np.random.default_rng(0).permutation(len(stored)))
    index_by_key = {key: index for index, key in enumerate(get_ngram_keys(stored))}
    monkeypatch.delattr(np, "argsort")
    assert NGRAMS.places(stored, queries).tolist() == [
        index_by_key.get(key, -1) for key in get_ngram_keys(queries)
    ]


def test_split_by_order_separates_bigrams_and_trigrams_without_copying():
    ngrams = pa.table([[5, 5, 5], [7, 8, 0], [9, 9, 9], [1, 2, 3]], NGRAMS.names)
    counts = {
        n: records["count"].to_numpy() for n, records in split_by_order(ngrams).items()
    }
    assert {n: values.tolist() for n, values in counts.items()} == {2: [3], 3: [1, 2]}
    assert all(
        np.shares_memory(values, ngrams["count"].to_numpy())
        for values in counts.values()
    )
