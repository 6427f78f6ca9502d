"""Lenient casting and strict validation of staging records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.fields import strict_validation_error, cast_field
from tillstar.model.record import FIELD_NAMES, FIELDS
from tillstar.model.star import DIGEST, POSITION

CHECKED_FIELDS = tuple(
    field for field in FIELDS if field.max_length or not field.is_text
)

# Hash of a fact's source columns. Rows with the same values and position are the same sale.
SALE_HASH = """xxhash64(source_file, record_id, sale_date, buyer_id, agent_id, item_id,
    quantity_sold, total_amount, outlet_name, outlet_city)"""


def cast_records(staging_df: DataFrame) -> DataFrame:
    """Cast numeric and date fields, using null for invalid values. Text fields are unchanged.

    ``load_seq`` becomes the position column. Spark prunes the casts of unused fields.
    """
    return staging_df.selectExpr(
        f"load_seq AS {POSITION}",
        f"{SALE_HASH} AS {DIGEST}",
        *(name for name in staging_df.columns if name not in FIELD_NAMES),
        *(f"{cast_field(field.name, field)} AS {field.name}" for field in FIELDS),
    )


def strict_validation_errors() -> str:
    """Return SQL for a row's comma-separated ``field:error`` pairs; empty for a valid row."""
    errors = (
        f"concat('{field.name}:', {strict_validation_error(field.name, field)})"
        for field in CHECKED_FIELDS
    )
    return f"concat_ws(',', {', '.join(errors)})"
