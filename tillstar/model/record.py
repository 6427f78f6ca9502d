"""Schema of the flat sales record: 50 fields ingested as text from CSV files or JSON messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
PRICE = DecimalType(10, 2)
WEIGHT = DecimalType(10, 2)
RATING = DecimalType(4, 2)
AMOUNT = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)


@dataclass(frozen=True)
class Field:
    """Field definition: staging column name, JSON key, data type and maximum string length."""

    name: str
    message_name: str
    data_type: DataType = TEXT
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.data_type == TEXT

    @property
    def is_number(self) -> bool:
        return isinstance(self.data_type, NumericType)

    @property
    def is_integer(self) -> bool:
        return isinstance(self.data_type, IntegralType)


# The record layout, in the column order of a CSV export.
FIELDS = (
    Field("record_id", "id"),
    Field("buyer_first_name", "customer_first_name", max_length=100),
    Field("buyer_last_name", "customer_last_name", max_length=100),
    Field("buyer_age", "customer_age", INT),
    Field("buyer_email", "customer_email", max_length=255),
    Field("buyer_country", "customer_country", max_length=100),
    Field("buyer_postal_code", "customer_postal_code", max_length=20),
    Field("buyer_pet_type", "customer_pet_type", max_length=100),
    Field("buyer_pet_name", "customer_pet_name", max_length=100),
    Field("buyer_pet_breed", "customer_pet_breed", max_length=100),
    Field("agent_first_name", "seller_first_name", max_length=100),
    Field("agent_last_name", "seller_last_name", max_length=100),
    Field("agent_email", "seller_email", max_length=255),
    Field("agent_country", "seller_country", max_length=100),
    Field("agent_postal_code", "seller_postal_code", max_length=20),
    Field("item_name", "product_name", max_length=255),
    Field("item_category", "product_category", max_length=100),
    Field("item_price", "product_price", PRICE),
    Field("item_stock_qty", "product_quantity", INT),
    Field("sale_date", "sale_date", DATE),
    Field("buyer_id", "sale_customer_id", BIGINT),
    Field("agent_id", "sale_seller_id", BIGINT),
    Field("item_id", "sale_product_id", BIGINT),
    Field("quantity_sold", "sale_quantity", INT),
    Field("total_amount", "sale_total_price", AMOUNT),
    Field("outlet_name", "store_name", max_length=255),
    Field("outlet_location", "store_location", max_length=255),
    Field("outlet_city", "store_city", max_length=100),
    Field("outlet_state", "store_state", max_length=100),
    Field("outlet_country", "store_country", max_length=100),
    Field("outlet_phone", "store_phone", max_length=50),
    Field("outlet_email", "store_email", max_length=255),
    Field("pet_category", "pet_category", max_length=100),
    Field("item_weight", "product_weight", WEIGHT),
    Field("item_color", "product_color", max_length=100),
    Field("item_size", "product_size", max_length=50),
    Field("item_brand", "product_brand", max_length=100),
    Field("item_material", "product_material", max_length=100),
    Field("item_description", "product_description"),
    Field("item_rating", "product_rating", RATING),
    Field("item_reviews", "product_reviews", INT),
    Field("item_release_date", "product_release_date", DATE),
    Field("item_expiry_date", "product_expiry_date", DATE),
    Field("vendor_name", "supplier_name", max_length=255),
    Field("vendor_contact", "supplier_contact", max_length=255),
    Field("vendor_email", "supplier_email", max_length=255),
    Field("vendor_phone", "supplier_phone", max_length=50),
    Field("vendor_address", "supplier_address", max_length=500),
    Field("vendor_city", "supplier_city", max_length=100),
    Field("vendor_country", "supplier_country", max_length=100),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
FIELD_BY_NAME = {field.name: field for field in FIELDS}
