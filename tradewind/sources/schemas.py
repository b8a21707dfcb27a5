"""Declared schemas of the nine raw marketplace exports.

These are the columns and Spark types the jobs read. Text stays text at the
raw layer: order milestones arrive as strings and are parsed later, so a bad
value is reported rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "decimal(18,2)": DecimalType(18, 2),
    "timestamp_ntz": TimestampNTZType(),
}

RAW_TABLE_DDL: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "buyers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"
    ),
    "order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value decimal(18,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_length bigint, "
        "product_description_length bigint, product_photos_qty bigint, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "category_names": "product_category_name string, product_category_name_english string",
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_TABLE_DDL)


def expected_columns(name: str) -> list[tuple[str, str]]:
    """``(column, Spark simple type name)`` pairs of a raw table, in declared order."""
    pairs = []
    for part in RAW_TABLE_DDL[name].split(", "):
        col, typ = part.split(" ", 1)
        pairs.append((col, typ))
    return pairs


def raw_schema(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType([StructField(c, _TYPES[t], True) for c, t in expected_columns(name)])
