"""Staging table and star schema: one fact table, five dimensions and a vendor outrigger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType

from tillstar.model.record import (
    AMOUNT,
    BIGINT,
    DATE,
    FIELD_BY_NAME,
    FIELD_NAMES,
    INT,
    TEXT,
)
from tillstar.model.table import Table

# Lineage columns trace each row loaded into the star schema to its source record: the feed (a
# staging table or a message log) and the record's position in that feed.
FEED = "feed"
POSITION = "feed_position"
LINEAGE = {FEED: TEXT, POSITION: BIGINT}
# Record hash, used to distinguish a replay from a different record at the same position.
DIGEST = "record_digest"

RAW_FIELDS = dict.fromkeys(FIELD_NAMES, TEXT)

STAGING = Table(
    "staging_sales",
    {"load_seq": BIGINT, "source_file": TEXT, **RAW_FIELDS, "record_no": BIGINT},
    primary_key="load_seq",
    optional=("record_no",),
)
FINISHED_LOADS = Table(
    "finished_loads",
    {FEED: TEXT, "last_position": BIGINT, "row_count": BIGINT, DIGEST: BIGINT},
    optional=(DIGEST,),
)
WITHDRAWALS = Table("withdrawn_files", {FEED: TEXT, "source_file": TEXT, "step": TEXT})


def typed_columns(*names: str) -> dict[str, DataType]:
    """Map the given record field names to their data types."""
    return {name: FIELD_BY_NAME[name].data_type for name in names}


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the natural key that identifies its members.

    Members are immutable (SCD Type 0): all attributes come from the first record with that key.
    """

    entity: str
    table: Table
    natural_key: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.table.primary_key

    @property
    def has_surrogate_id(self) -> bool:
        """Whether ids are generated at load time rather than taken from source records."""
        return self.natural_key != (self.id_column,)

    @property
    def is_keyed_by_name_and_city(self) -> bool:
        return self.natural_key == (f"{self.entity}_name", f"{self.entity}_city")

    @property
    def attributes(self) -> list[str]:
        keys = {self.id_column, *self.natural_key}
        return [name for name in self.table.required if name not in keys]


def _dimension(
    entity: str, natural_key: tuple[str, ...], columns: dict[str, DataType]
) -> Dimension:
    table = Table(
        f"ref_{entity}",
        {f"{entity}_id": BIGINT, **columns, **LINEAGE},
        primary_key=f"{entity}_id",
        optional=tuple(LINEAGE),
    )
    return Dimension(entity, table, natural_key)


VENDOR = _dimension(
    "vendor",
    ("vendor_name", "vendor_city"),
    typed_columns(
        "vendor_name",
        "vendor_contact",
        "vendor_email",
        "vendor_phone",
        "vendor_address",
        "vendor_city",
        "vendor_country",
    ),
)
ITEM = _dimension(
    "item",
    ("item_id",),
    typed_columns(
        "item_name",
        "item_category",
        "item_price",
        "item_stock_qty",
        "item_weight",
        "item_color",
        "item_size",
        "item_brand",
        "item_material",
        "item_description",
        "item_rating",
        "item_reviews",
        "item_release_date",
        "item_expiry_date",
        "pet_category",
    )
    | {"vendor_id": BIGINT},
)
BUYER = _dimension(
    "buyer",
    ("buyer_id",),
    typed_columns(
        "buyer_first_name",
        "buyer_last_name",
        "buyer_age",
        "buyer_email",
        "buyer_country",
        "buyer_postal_code",
        "buyer_pet_type",
        "buyer_pet_name",
        "buyer_pet_breed",
    ),
)
AGENT = _dimension(
    "agent",
    ("agent_id",),
    typed_columns(
        "agent_first_name",
        "agent_last_name",
        "agent_email",
        "agent_country",
        "agent_postal_code",
    ),
)
OUTLET = _dimension(
    "outlet",
    ("outlet_name", "outlet_city"),
    typed_columns(
        "outlet_name",
        "outlet_location",
        "outlet_city",
        "outlet_state",
        "outlet_country",
        "outlet_phone",
        "outlet_email",
    ),
)
CALENDAR = _dimension(
    "calendar",
    ("full_date",),
    {
        "full_date": DATE,
        "day_num": INT,
        "month_num": INT,
        "year_num": INT,
        "quarter_num": INT,
    },
)

FACTS = Table(
    "fact_transactions",
    {
        "trans_id": BIGINT,
        "buyer_id": BIGINT,
        "agent_id": BIGINT,
        "item_id": BIGINT,
        "outlet_id": BIGINT,
        "calendar_id": BIGINT,
        "quantity_sold": INT,
        "total_amount": AMOUNT,
        **LINEAGE,
        "source_file": TEXT,
        DIGEST: BIGINT,
    },
    primary_key="trans_id",
    optional=(*LINEAGE, "source_file", DIGEST),
)
# The fact table's foreign keys and measures, excluding its primary key and lineage columns.
SALE_COLUMNS = tuple(name for name in FACTS.required if name != FACTS.primary_key)

DIMENSIONS = (VENDOR, ITEM, BUYER, AGENT, OUTLET, CALENDAR)
STAR_TABLES = (FACTS, *(dimension.table for dimension in DIMENSIONS))

# Foreign keys as (child table, parent dimension); each has the same name as the parent's id column.
FOREIGN_KEYS = (
    (FACTS, BUYER),
    (FACTS, AGENT),
    (FACTS, ITEM),
    (FACTS, OUTLET),
    (FACTS, CALENDAR),
    (ITEM.table, VENDOR),
)
