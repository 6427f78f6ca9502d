import pyarrow.parquet as pq
import pytest
from tillstar.errors import SchemaError
from tillstar.plans.quality.repairs import (
    fact_replay_repair,
    outlet_duplicate_repair,
    star_compaction,
)
from tillstar.plans.quality.star_audits import star_row_counts

OUTLETS = [
    (1, "Twin", ""),
    (2, "Twin", None),
    (3, "Twin", "Ash"),
    (4, "", None),
    (5, "", None),
]


def test_row_counts_raise_schema_error_for_missing_table(spark, source):
    with pytest.raises(SchemaError, match="table ref_agent does not exist"):
        star_row_counts(spark, source)
