"""Declared schemas. Non-nullable fields are required in every valid record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lanewise.functions.definitions import MONEY

ID = LongType()
TEXT = StringType()
INT = IntegerType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has the wrong type."""


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def _change_feed_schema(table_schema: StructType) -> StructType:
    """Build a change feed schema: update id, full new row, and update and receipt timestamps."""
    timestamp_fields = [_required("updated_at", TIME), _required("received_at", TIME)]
    return StructType(
        [_required("update_id", ID), *table_schema.fields, *timestamp_fields]
    )


CUSTOMERS = StructType(
    [_required("customer_id", ID), _optional("city", TEXT), _optional("segment", TEXT)]
)
SELLERS = StructType(
    [
        _required("seller_id", ID),
        _optional("seller_name", TEXT),
        _optional("city", TEXT),
    ]
)
PRODUCTS = StructType(
    [_required("product_id", ID), _optional("title", TEXT), _optional("category", TEXT)]
)
ORDERS = StructType(
    [
        _required("order_id", ID),
        _required("customer_id", ID),
        _required("created_at", TIME),
        _required("status", TEXT),
        _optional("promised_delivery_date", DATE),
        _optional("is_fast_delivery_eligible", INT),
    ]
)
ORDER_ITEMS = StructType(
    [
        _required("order_item_id", ID),
        _required("order_id", ID),
        _required("product_id", ID),
        _required("seller_id", ID),
        _required("quantity", INT),
        _optional("unit_price", DecimalType(12, 2)),
        _optional("platform_fee_pct", DecimalType(5, 4)),
    ]
)
SHIPMENTS = StructType(
    [
        _required("shipment_id", ID),
        _required("order_id", ID),
        _required("carrier", TEXT),
        _optional("ship_to_city", TEXT),
        _optional("delivered_at", TIME),
        _optional("delivery_status", TEXT),
    ]
)
EXPORT_LINES = StructType(
    [
        _required("line_id", ID),
        _required("table_name", TEXT),
        _required("file_name", TEXT),
        _required("line_no", INT),
        _required("line_text", TEXT),
    ]
)
DASHBOARD_VIEWS = StructType(
    [
        _required("view_id", ID),
        _optional("start_date", DATE),
        _optional("end_date", DATE),
        _optional("cities", ArrayType(TEXT)),
        _optional("categories", ArrayType(TEXT)),
        _optional("carriers", ArrayType(TEXT)),
        _required("metric", TEXT),
        _required("breakdown", TEXT),
    ]
)
ORDER_MART = StructType(
    [
        _required("order_id", ID),
        _required("created_at", TIME),
        _required("month", TEXT),
        _required("customer_id", ID),
        _required("city", TEXT),
        _required("category", TEXT),
        _required("carrier", TEXT),
        _required("gmv", MONEY),
        _required("is_delivered", INT),
        _required("has_outcome", INT),
        _required("is_delayed", INT),
        _required("is_repeat_customer", INT),
    ]
)

# The six marketplace base tables. The first column of each is its id.
BASE_TABLES = {
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "market_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "shipments": SHIPMENTS,
}

# These tables may contain exact duplicate rows. Ids are unique in all other tables.
TABLES_WITH_DUPLICATES = ("order_items", "shipments")

INPUT_SCHEMAS = {
    **BASE_TABLES,
    "order_updates": _change_feed_schema(ORDERS),
    "shipment_updates": _change_feed_schema(SHIPMENTS),
    "export_lines": EXPORT_LINES,
    "dashboard_views": DASHBOARD_VIEWS,
}


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of input ``name``. Raises :class:`SchemaError` on a mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in INPUT_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*INPUT_SCHEMAS[name].names)
