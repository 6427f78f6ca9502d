"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row row_key hash size count score position shard slot fingerprint host a.b".split()
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefgh", max_word_length: int = 5
) -> str:
    rng = Random(seed)
    lengths = (rng.randint(1, max_word_length) for _ in range(n_words))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build (doc_id, text, lang, source) plus conflicting columns, padding short rows with nulls."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, lang string, source string", rows)
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_input_columns(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> bool:
    """Check for the input columns followed by the added ones, with conflicting values intact."""
    expected_columns = list(dict.fromkeys([*input_df.columns, *added_columns]))
    values = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS if name not in added_columns)
    ).first()
    return result_df.columns == expected_columns and set(values) == {"mine"}


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
