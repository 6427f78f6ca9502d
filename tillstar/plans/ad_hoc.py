"""Ad-hoc SQL over a warehouse.

Tables are queried by name. For users familiar with the source messages, the star schema is also
exposed under source names, such as ``fact_sales.sale_total_price`` or ``dim_product.product_name``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tillstar.model.record import FIELDS
from tillstar.model.star import DIMENSIONS, FACTS
from tillstar.plans.tables import TABLES
from tillstar.sources.warehouse import Warehouse

# Top-k reports also have a numeric alias, such as top10_items_report.
_TABLES_BY_NAME = {
    name: table
    for table in TABLES
    for name in (
        table.name,
        table.name.replace("top_ten", "top10").replace("top_five", "top5"),
    )
}

# Maps warehouse entity names to source system names.
_SOURCE_ENTITY_NAMES = {
    "vendor": "supplier",
    "item": "product",
    "buyer": "customer",
    "agent": "seller",
    "outlet": "store",
    "calendar": "date",
}
_TABLES_BY_SOURCE_NAME = {"fact_sales": FACTS} | {
    f"dim_{_SOURCE_ENTITY_NAMES[dimension.entity]}": dimension.table
    for dimension in DIMENSIONS
}
_SOURCE_COLUMN_NAMES = (
    {field.name: field.message_name for field in FIELDS}
    | {
        f"{entity}_id": f"{source_name}_id"
        for entity, source_name in _SOURCE_ENTITY_NAMES.items()
    }
    | {f"{part}_num": part for part in ("day", "month", "year", "quarter")}
    | {"trans_id": "sale_id"}
)


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Register a temporary view for each existing table the query mentions, then run the query.

    Other tables are skipped, because opening a table lists all of its files.
    """
    for name in set(re.findall(r"\w+", query.lower())):
        table = _TABLES_BY_NAME.get(name) or _TABLES_BY_SOURCE_NAME.get(name)
        if table and warehouse.exists(table):
            column_mapping = (
                _SOURCE_COLUMN_NAMES if name in _TABLES_BY_SOURCE_NAME else {}
            )
            warehouse.read(table).withColumnsRenamed(
                column_mapping
            ).createOrReplaceTempView(name)
    return warehouse.spark.sql(query)
