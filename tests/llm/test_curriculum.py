from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    preserves_input_columns,
    read_table_rows,
)
from tests.support.rows import create_df
from tests.support.spark import collect_rows, settings
from tillstar.llm.curriculum import (
    mix_documents,
    plan_curriculum,
    build_rotating_schedules,
    build_training_order,
)
from tillstar.llm.jobs import source_mix


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped,
        )
        allocations = {
            s: remaining * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in allocations if allocations[s] > 3 * sizes[s]
            }
        ):
            return allocations | capped
        capped |= newly_capped


def make_schedules_df(spark, **weights):
    return create_df(spark, "source string, weights array<double>", weights.items())


def test_sample_sources_are_within_half_a_document_of_target(spark, sample):
    docs = {
        n: rest
        for n, *rest in read_table_rows(sample, "documents", "doc_id", "source", "text")
    }
    by_source = defaultdict(list)
    for doc_id, size, source_size, target, sampled_tokens, _ in source_mix(
        spark, sample
    ).collect():
        source, text = docs.pop(doc_id)
        assert size == len(text.encode().split()) and sampled_tokens in (
            0,
            size,
            2 * size,
            3 * size,
        )
        by_source[source].append((size, source_size, target, sampled_tokens))
    assert not docs
    targets = reference_targets(
        {source: rows[0][1] for source, rows in by_source.items()}
    )
    for source, rows in by_source.items():
        sizes, source_sizes, actual_targets, sampled_tokens = zip(*rows)
        assert set(source_sizes) == {sum(sizes)}
        assert actual_targets == pytest.approx([targets[source]] * len(rows))
        assert abs(sum(sampled_tokens) - targets[source]) <= max(sizes) / 2


def test_handles_edge_case_rows_and_redistributes_excess(spark, no_broadcasts):
    texts = {
        "Z": "a " * 200_000,
        "a": "a\xa0b c",
        "b": None,
        "é": "a " * 30_000,
        None: "a\tb\nc",
    }
    rows = [(n, text, None, source) for n, (source, text) in enumerate(texts.items())]
    docs = make_documents_df(
        spark, [*rows, rows[1], (None, "x", None, "a"), (9, "", None, "a")]
    )
    plan = plan_curriculum(docs, build_rotating_schedules(docs))
    sizes = {"Z": 200_000, "a": 5, "b": 0, "é": 30_000, None: 3}
    assert dict(collect_rows(plan, "source", "source_size")) == sizes
    assert dict(collect_rows(plan, "source", "target")) == pytest.approx(
        reference_targets(sizes)
    )

    mixed_df = mix_documents(docs, plan)
    assert Counter(n for (n,) in collect_rows(mixed_df, "doc_id")) == {
        0: 1,
        1: 6,
        3: 3,
        4: 3,
        None: 3,
    }
    assert preserves_input_columns(mixed_df, docs, "epoch", "position")


def test_training_order_follows_schedules_and_is_deterministic(spark):
    sources = ["rising", "falling", "late", "unscheduled"]
    docs = make_documents_df(
        spark, [(n, "a b", None, sources[n % 4]) for n in range(800)]
    )
    schedules_df = make_schedules_df(
        spark, rising=[0, 2], falling=[4, 0], late=[0, 0, 4]
    )
    demand_curves = {
        "rising": lambda t: 200 * t**2,
        "falling": lambda t: 400 * (1 - (1 - t) ** 2),
        "late": lambda t: 200 * (2 * t - 1) ** 2,
    }
    plan = plan_curriculum(docs, schedules_df)
    order = mix_documents(docs, plan).select("source", "position", "doc_id").collect()
    steps = collect_rows(build_training_order(plan), "step", "doc_id")
    assert steps == [(step, row.doc_id) for step, row in enumerate(order, start=1)]
    assert len(order) == 800 and order == sorted(order, key=lambda row: row[1:])
    for source, cumulative_demand in demand_curves.items():
        positions = np.array([row.position for row in order if row.source == source])
        assert cumulative_demand(positions) == pytest.approx(
            np.arange(cumulative_demand(1)) + 0.5
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = mix_documents(
            docs, plan_curriculum(docs.repartition(5), schedules_df)
        )
        assert rerun_df.select("source", "position", "doc_id").collect() == order


@pytest.mark.parametrize("weights", [[], [-1.0], [1.0, None], [float("nan")]])
def test_rejects_invalid_schedule_weights(spark, weights):
    with pytest.raises(ValueError, match="source 'a'"):
        plan_curriculum(
            make_documents_df(spark, []), make_schedules_df(spark, a=weights)
        )
