"""Report jobs that run each corpus operator on a folder of input tables.

Each job takes a SparkSession and a folder containing ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet`` and ``benchmark.parquet``, and processes every row of its input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
)

from tillstar.errors import ConfigurationError
from tillstar.llm.curriculum import (
    PLAN_KEYS,
    plan_curriculum,
    build_rotating_schedules,
    build_training_order,
)
from tillstar.llm.decontamination import count_covered_words, find_contaminated_spans
from tillstar.llm.katz import fit_katz
from tillstar.llm.language import fit_language_model, identify_languages
from tillstar.llm.neighbours import measure_recall, find_nearest_neighbours
from tillstar.llm.revisits import archive_pages, read_captures
from tillstar.llm.scoring import score_documents
from tillstar.llm.sharding import assign_shards
from tillstar.llm.simhash import find_near_duplicate_groups
from tillstar.llm.site_templates import extract_main_text
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.vector_index import build_index
from tillstar.llm.vocabulary import encode_corpus
from tillstar.operators.sizing import repartition_small_table
from tillstar.runtime import scratch_path
from tillstar.sources import files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(files.join(folder, f"{name}.parquet")))


def _read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = read_table(spark, folder, name)
    return repartition_small_table(df, df.columns[0])


def _is_held_out(n_buckets: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % n_buckets == 1, lit(False))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash of 4-word shingles and group those within Hamming distance 4."""
    groups = find_near_duplicate_groups(
        _read_repartitioned(spark, folder, "documents"), 4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for every 20th id and report recall."""
    embeddings = read_table(spark, folder, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(index, queries, k)
    recall = measure_recall(index, queries, neighbours, k)
    return neighbours.withColumn("sample_recall", lit(recall)).orderBy(
        "query_id", "rank"
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(_read_repartitioned(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    model = fit_language_model(
        read_table(spark, folder, "documents").filter(~_is_held_out(3))
    )
    docs = _read_repartitioned(spark, folder, "documents").select("doc_id", "text")
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(3).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled words and first step in a curriculum with source weights 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    plan = plan_curriculum(docs, build_rotating_schedules(docs))
    first_step = F.min("step").alias("first_step")
    sample_stats = (
        build_training_order(plan)
        .groupBy(*PLAN_KEYS)
        .agg(F.sum("size").alias("taken"), first_step)
    )
    report = plan.join(sample_stats, PLAN_KEYS, "left").selectExpr(
        "*", "explode(sequence(1, n_rows))"
    )
    return report.fillna(0, "taken").select(
        "doc_id", "size", "source_size", "target", "taken", "first_step"
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Each document's bytes and tokens, by default under ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("name a tokenizer file or set TOKENIZER_DIR")
        tokenizer_path = os.path.join(
            os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    counts = count_tokens(
        _read_repartitioned(spark, folder, "documents"), tokenizer_path
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard of at most 16 MiB of text."""
    return assign_shards(read_table(spark, folder, "documents"))


def page_archive(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, then read back the record metadata."""
    target = target or scratch_path(spark, "warc")
    archive_pages(read_table(spark, folder, "pages"), target, min_bytes=0)
    return read_captures(spark, target, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model fit on 80% of the corpus."""
    corpus = encode_corpus(
        _read_repartitioned(spark, folder, "documents"), trains=~_is_held_out(5)
    )
    return score_documents(corpus, fit_katz(corpus)).selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        f"{corpus.vocabulary.counts.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count, matched benchmark items and longest match."""
    benchmark = read_table(spark, folder, "benchmark")
    matches = find_contaminated_spans(
        _read_repartitioned(spark, folder, "documents"), benchmark, window=10
    )
    item_ids = array_sort(array_distinct("spans.item_id"))
    return matches.withColumns(
        {"n_hit": count_covered_words("spans"), "items": item_ids}
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "nvl(array_max(spans.longest), 0) AS longest_match",
    )


JOBS = (
    simhash_groups,
    embedding_neighbours,
    page_main_texts,
    document_languages,
    source_mix,
    document_token_counts,
    document_shards,
    page_archive,
    document_scores,
    benchmark_contamination,
)
