from collections import Counter
from random import Random

from tests.support import duck
from tests.support.rows import create_df
from tests.support.spark import collect_rows
from tillstar import check_sql
from tillstar.streaming.aggregates import (
    update_frequency_summary,
    stream_frequent_items,
)


def test_frequency_summary_stays_within_capacity_and_error_bound(spark):
    rng = Random(6)
    capacity = 9
    exact_counts = Counter()
    summary = []
    for heavy_hitter in (1, 2, 1):
        sales = [
            heavy_hitter if rng.random() < 0.3 else rng.randrange(200)
            for _ in range(500)
        ]
        exact_counts.update(sales)
        previous_df = create_df(spark, "item_id bigint, sales_estimate bigint", summary)
        summary = collect_rows(
            update_frequency_summary(
                previous_df, create_df(spark, "item_id bigint", zip(sales)), capacity
            )
        )
        assert len(summary) <= capacity
        for item, count in exact_counts.items():
            assert (
                0
                <= count - dict(summary).get(item, 0)
                <= exact_counts.total() / (capacity + 1)
            )


def test_reports_all_frequent_items_and_excludes_rare_items(spark, sample):
    accepted = duck.query(sample, check_sql.build_statement("accepted_messages"))
    exact_counts = Counter(accepted["item_id"].to_pylist())
    total = accepted.num_rows
    reported = collect_rows(stream_frequent_items(spark, sample))
    assert {item for item in exact_counts if exact_counts[item] >= 0.01 * total} <= {
        row[0] for row in reported
    }
    for item, estimate, accepted_count in reported:
        assert accepted_count == total
        assert exact_counts[item] >= 0.009 * total
        assert abs(estimate - exact_counts[item]) <= 0.001 * total
