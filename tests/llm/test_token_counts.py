import os
from pathlib import Path
from random import Random

import pytest
import sentencepiece
import tokenizers

from tests.llm.support import (
    make_documents_df,
    sort_nulls_first,
    random_text,
    read_table_rows,
)
from tests.support.spark import collect_rows
from tillstar.llm.jobs import document_token_counts
from tillstar.llm.token_counts import count_tokens

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_reference_counter(name):
    if name == SENTENCEPIECE_MODEL:
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_sample_token_counts_match_reference_tokenizer(spark, sample):
    count = make_reference_counter(SENTENCEPIECE_MODEL)
    docs = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    actual = collect_rows(document_token_counts(spark, sample))
    expected = [
        (n, len(text.encode()), count(text), count(text) > 4096) for n, text in docs
    ]
    assert [row[:4] for row in actual] == expected
    assert max(n_chunks for *_, n_chunks in actual) > 1


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_unchunked_counts_on_adversarial_text(spark, name):
    parts = [
        "the",
        "ing",
        "a",
        " ",
        " ",
        "    ",
        "\n",
        "'s",
        "12",
        "é",
        "é",
        "日本",
        "▁",
    ]
    parts += ["\U0001f43e", "\0", "<s>", "</s>", "<|endoftext|>", "....", "İ", "ΟΔΟΣ"]
    texts = ["".join(Random(seed).choices(parts, k=seed * 5)) for seed in range(100)]
    rows = [
        *enumerate([None, *texts]),
        (None, texts[-1]),
        (7, texts[50]),
        (7, texts[50]),
    ]
    count = make_reference_counter(name)
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_file(name), 40, overlap_chars=20
    )
    expected = [(n, len((text or "").encode()), count(text)) for n, text in rows]
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_nulls_first(
        expected
    )


def test_chunk_overlap_grows_only_for_documents_that_need_it(spark):
    words = random_text(1, 2000)[:6400]
    texts = [words, words[:1000] + "=" * 300 + words[1300:], "a" * 6400]
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_file(SENTENCEPIECE_MODEL),
        128,
        16,
    )
    expected = zip(
        range(3), map(make_reference_counter(SENTENCEPIECE_MODEL), texts), [50, 6, 1]
    )
    assert collect_rows(counts_df, "doc_id", "n_tokens", "n_chunks") == list(expected)


def test_counts_tokens_in_very_long_text(spark):
    text = random_text(2, 400_000)
    actual = count_tokens(
        make_documents_df(spark, [(1, text)]), tokenizer_file(SENTENCEPIECE_MODEL)
    ).first()
    assert (
        actual.n_tokens == make_reference_counter(SENTENCEPIECE_MODEL)(text)
        and actual.n_chunks > 90
    )
