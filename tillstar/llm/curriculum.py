"""Curriculum sampling: mix sources using weights that vary over training.

A source's schedule is a piecewise linear weight function with evenly spaced knots from the start of
training (0) to the end (1). Its integral determines the source's target word count, and its
cumulative integral is the demand up to each position. Each source's documents are queued in hash
order, repeating for multiple epochs, and each document is assigned the position at which the demand
reaches its midpoint. Sorting by that position gives the training order.

Words are delimited by ASCII whitespace. All steps are distributed DataFrame operations: neither the
sources nor the documents of one source are collected on a single node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.frames import row_key, materialize, unwrap_rows, wrap_rows
from tillstar.operators.numbering import number_rows
from tillstar.operators.sizing import shuffle_partitions
from tillstar.runtime import scratch_folder

# Composite key of a plan row; neither column is ever null.
PLAN_KEYS = ["source_key", "row_key"]

_WORD = r"[^\x20\x09-\x0D]+"
_ORDER = ["position", "row_key", "source_key"]


def build_rotating_schedules(docs: DataFrame) -> DataFrame:
    """Build schedules with mean weights 1, 2, 3, 1, ... for sources in code point order, nulls last.

    Weights start halfway between these means and a uniform mix, then diverge linearly.
    """
    sources = docs.select("source").distinct()
    weight = (col("place") - 1) % 3 + 1
    return number_rows(sources, [asc_nulls_last("source")], "place").select(
        "source", array((weight + 2) / 2, (3 * weight - 2) / 2).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and at which training positions.

    ``schedules`` has one row per ``source`` with its ``weights``. ``budget`` is the number of words
    to allocate across sources and defaults to the corpus word count. Each target is capped at
    ``max_epochs`` times the source size; the excess is redistributed by weight, preserving schedule
    shapes. Documents are never split, so a source misses its target by at most half a document.

    Returns one row per distinct (``source``, ``doc_id``, text), with ``n_rows``, ``size``,
    ``source_size``, ``target`` and the sampled ``positions``. Duplicate rows each count toward their
    source and are sampled together. A null source is treated as a regular source. Null texts, texts
    with no words and sources without a schedule are never sampled. The result is deterministic.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    unique_docs = (
        _with_plan_keys(docs, size=word_count)
        .groupBy(*PLAN_KEYS, "size")
        .agg(count("*").alias("n_rows"))
    )
    with scratch_folder(docs.sparkSession, "curriculum") as scratch_dir:
        doc_sizes = materialize(
            unique_docs.withColumn("words", expr("size * n_rows")), scratch_dir
        )
        source_sizes = doc_sizes.groupBy("source_key").agg(
            F.sum("words").alias("source_size")
        )
        sources = source_sizes.join(
            _integrate_schedules(schedules), "source_key", "left"
        ).fillna(0, "weight")
        sources = _with_targets(materialize(sources, scratch_dir), budget, max_epochs)
        plan = _with_positions(
            _with_queue_offsets(doc_sizes, sources, seed, scratch_dir)
        )
        value_cols = ["n_rows", "size", "source_size", "target", "positions"]
        return materialize(
            plan.select("row_key.doc_id", "source_key.source", *value_cols, *PLAN_KEYS)
        )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per sampled position, range-sorted into training order.

    Adds ``epoch`` (0-based), ``position`` and ``step``, the 1-based row number in that order. Ties
    on position are broken by ``doc_id``.
    """
    return number_rows(_explode_epochs(plan), _ORDER, "step")


def mix_documents(
    docs: DataFrame, plan: DataFrame, with_positions: bool = True
) -> DataFrame:
    """Return full rows of ``docs``, once per sampled position, sorted as in ``build_training_order``.

    ``with_positions`` adds ``epoch`` and ``position``, overwriting existing columns of those names.
    """
    position_cols = ("epoch", "position")
    sampled = _with_plan_keys(docs).join(
        _explode_epochs(plan).select(*PLAN_KEYS, *position_cols), PLAN_KEYS
    )
    return unwrap_rows(
        sampled.orderBy(*_ORDER), *(position_cols if with_positions else ())
    )


def _explode_epochs(plan: DataFrame) -> DataFrame:
    return plan.select("*", posexplode("positions").alias("epoch", "position")).drop(
        "positions"
    )


def _with_plan_keys(docs: DataFrame, **columns: Column) -> DataFrame:
    return wrap_rows(docs, source_key=struct("source"), row_key=row_key(), **columns)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``demand``, the schedule's cumulative integral at each knot, and its mean ``weight``."""
    is_valid = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    validation = schedules.groupBy("source").agg(
        expr(f"count(*) = 1 AND every({is_valid}) AS ok")
    )
    if invalid_rows := validation.filter("ok IS NOT TRUE").take(1):
        raise ValueError(
            f"source {invalid_rows[0].source!r} needs one schedule of non-negative weights"
        )
    knots = "CAST(if(size(weights) = 1, weights || weights, weights) AS array<double>)"
    demand = """aggregate(sequence(1, size(weights) - 1), array(0d), (areas, knot) ->
        array_append(areas, areas[knot - 1] + (weights[knot - 1] + weights[knot]) / 2))"""
    return (
        schedules.selectExpr("struct(source) AS source_key", f"{knots} AS weights")
        .withColumn("demand", expr(demand))
        .withColumn("weight", expr("element_at(demand, -1) / (size(weights) - 1)"))
    )


def _with_targets(sources: DataFrame, budget: int | None, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = next_level


def _with_queue_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int, scratch_dir: str
) -> DataFrame:
    """Add the source columns and ``ahead``, the document's word offset in its source's queue.

    Running totals are computed per hash range, then shifted by each range's starting offset.
    """
    range_bits = (4 * shuffle_partitions(doc_sizes)).bit_length()
    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), "row_key"))
    hashed_docs = hashed_docs.withColumn("range", shiftright("draw", 64 - range_bits))
    source_window = Window.partitionBy("source_key").orderBy("range")
    range_window = Window.partitionBy("source_key", "range").orderBy("draw", "row_key")
    range_offsets = (
        hashed_docs.groupBy("source_key", "range")
        .agg(F.sum("words").alias("words"))
        .withColumn("range_start", F.sum("words").over(source_window) - col("words"))
        .drop("words")
        .join(sources, "source_key")
    )
    return hashed_docs.join(
        materialize(range_offsets, scratch_dir), ["source_key", "range"]
    ).withColumn(
        "ahead", col("range_start") + F.sum("words").over(range_window) - col("words")
    )


def _with_positions(queued_docs: DataFrame) -> DataFrame:
    """Add ``positions`` by inverting the piecewise quadratic demand at the document's midpoint per epoch."""
    n_epochs = "if(size = 0, 0, int(ceil((target - middle) / source_size)))"
    areas = f"""transform(array_repeat(middle, {n_epochs}), (word, epoch) ->
        (epoch * source_size + word) / target * element_at(demand, -1))"""
    knots = (
        "transform(areas, area -> size(filter(demand, reached -> reached < area)) - 1)"
    )
    remaining_area = "(area - demand[knot])"
    slope = "(weights[knot + 1] - weights[knot])"
    weight_at_position = (
        f"sqrt(greatest(pow(weights[knot], 2) + 2 * {slope} * {remaining_area}, 0))"
    )
    positions = f"""zip_with(areas, knots, (area, knot) ->
        (knot + 2 * {remaining_area} / (weights[knot] + {weight_at_position})) / (size(weights) - 1))"""
    return (
        queued_docs.withColumn("middle", expr("ahead + words / 2"))
        .withColumn("areas", expr(areas))
        .withColumn("knots", expr(knots))
        .withColumn("positions", expr(positions))
    )
