"""Declared schemas of the bronze tables.

Timestamps and coordinates are strings, so malformed values become null in silver instead of failing a load. Zip
prefixes are strings to preserve leading zeros. All columns are nullable and keys may have duplicates.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INTEGER = LongType()
_MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine exported tables in load order. Column names match the exports, including the 'lenght' misspelling.
BRONZE_SCHEMAS = {
    "raw_orders": _build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TEXT,
        order_approved_at=_TEXT,
        order_delivered_carrier_date=_TEXT,
        order_delivered_customer_date=_TEXT,
        order_estimated_delivery_date=_TEXT,
    ),
    "raw_order_items": _build_schema(
        order_id=_TEXT,
        order_item_id=_INTEGER,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TEXT,
        price=_MONEY,
        freight_value=_MONEY,
    ),
    "raw_order_payments": _build_schema(
        order_id=_TEXT,
        payment_sequential=_INTEGER,
        payment_type=_TEXT,
        payment_installments=_INTEGER,
        payment_value=_MONEY,
    ),
    "raw_order_reviews": _build_schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INTEGER,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TEXT,
        review_answer_timestamp=_TEXT,
    ),
    "raw_customers": _build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "raw_sellers": _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "raw_products": _build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_name_lenght=_INTEGER,
        product_description_lenght=_INTEGER,
        product_photos_qty=_INTEGER,
        product_weight_g=_INTEGER,
        product_length_cm=_INTEGER,
        product_height_cm=_INTEGER,
        product_width_cm=_INTEGER,
    ),
    "raw_geolocation": _build_schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=_TEXT,
        geolocation_lng=_TEXT,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "raw_product_category": _build_schema(string_field_0=_TEXT, string_field_1=_TEXT),
}

# Change feed of re-exported order headers. Delivery is at-least-once; rows sharing an update_id are exact duplicates.
ORDER_UPDATES_SCHEMA = StructType(
    _build_schema(update_id=_INTEGER, exported_at=TimestampType()).fields
    + BRONZE_SCHEMAS["raw_orders"].fields
)

SOURCE_SCHEMAS = {**BRONZE_SCHEMAS, "raw_order_updates": ORDER_UPDATES_SCHEMA}
