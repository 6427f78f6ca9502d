"""Main text extraction from web pages using per-host template detection.

Each page is parsed once into blocks with subtree hashes. Spark counts the subtrees per host and
removes those that recur on many of the host's pages, regardless of their markup. Boilerplate that
varies between pages, such as rotating ads and reader comments, cannot be detected by frequency,
so of the remaining blocks, only the zone most clearly marked up as content is kept.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    expr,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from tillstar.llm.batches import slice_by_bytes
from tillstar.llm.frames import materialize, utf8
from tillstar.llm.html_blocks import ARTICLE, FURNITURE, extract_text_blocks
from tillstar.operators.joins import lookup

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
_BATCH_BYTES = 1 << 20
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "zone": pa.int32(),
            "is_headline": pa.bool_(),
            "subtree": pa.int64(),
        }
    )
)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    min_fraction: float = 0.4,
    min_article_fraction: float = 0.8,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_template_blocks`` for each page.

    A subtree belongs to a host's template if it appears on at least ``min_pages`` of the host's
    pages and on at least ``min_fraction`` of them (``min_article_fraction`` inside article markup).
    Pages with the same main text count once, so duplicates never turn an article into a template.
    The text contains the remaining blocks in page order, one per line; ``<br>`` ends a block.

    Null HTML and boilerplate-only pages produce empty text. Malformed markup is parsed on a
    best-effort basis. Pages whose URL is null or has no host have no template. Null and duplicate
    ids are preserved, and other columns are ignored.
    """
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host")
    parsed = materialize(
        pages.select("page_id", "url", host, _blocks_column().alias("blocks"))
    )
    templates = materialize(
        _find_template_subtrees(parsed, min_pages, min_fraction, min_article_fraction)
    )
    non_template_blocks = (
        "filter(blocks, block -> array_contains(template, block.subtree) IS NOT TRUE)"
    )
    cleaned = lookup(parsed, templates, ["host"], spread_by="page_id").selectExpr(
        "page_id", "url", "size(blocks) AS n_blocks", f"{non_template_blocks} AS blocks"
    )
    return _with_main_text(cleaned).selectExpr(
        "page_id", "url", "text", "n_blocks - size(blocks) AS n_template_blocks"
    )


def _blocks_column() -> Column:
    @arrow_udf(
        "array<struct<text string, zone int, is_headline boolean, subtree long>>"
    )
    def parse(pages: pa.Array) -> pa.Array:
        arrays = [pa.array([], _BLOCKS_TYPE)]
        for batch_slice in slice_by_bytes(pages, _BATCH_BYTES):
            texts = (
                html.decode(errors="replace") for html in pages[batch_slice].to_pylist()
            )
            arrays.append(
                pa.array(
                    [list(map(vars, extract_text_blocks(html))) for html in texts],
                    _BLOCKS_TYPE,
                )
            )
        return pa.concat_arrays(arrays)

    return parse(utf8("html"))


def _with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` from the page's highest-ranked zone and any headline in another content zone."""
    is_content = (
        f"block.zone > {FURNITURE} AND (block.zone = best_zone OR block.is_headline)"
    )
    # As a separate column, best_zone would be inlined and recomputed for every block.
    content = f"""transform(array(array_max(blocks.zone)), best_zone ->
        filter(blocks, block -> {is_content}))[0]"""
    return pages.withColumn("text", array_join(expr(f"{content}.text"), "\n"))


def _find_template_subtrees(
    parsed: DataFrame, min_pages: int, min_fraction: float, min_article_fraction: float
) -> DataFrame:
    """Collect each host's recurring subtrees.

    Each list is bounded by the host's average subtrees per page divided by the minimum fraction.
    """
    pages = _with_main_text(parsed.filter("host != ''")).select(
        "host", "blocks", xxhash64("text").alias("content")
    )
    n_distinct = count_distinct("content")
    host_counts = materialize(pages.groupBy("host").agg(n_distinct.alias("host_pages")))
    recurring = materialize(
        pages.selectExpr("host", "content", "inline(blocks)")
        .groupBy("host", "subtree")
        .agg(n_distinct.alias("n_pages"), F.max("zone").alias("zone"))
        .filter(col("n_pages") >= min_pages)
    )
    threshold = when(col("zone") == ARTICLE, min_article_fraction).otherwise(
        min_fraction
    )
    return (
        lookup(recurring, host_counts, ["host"], spread_by="subtree", how="inner")
        .filter(col("n_pages") / col("host_pages") >= threshold)
        .groupBy("host")
        .agg(collect_list("subtree").alias("template"))
    )
