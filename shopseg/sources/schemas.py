"""Declared schemas of the marketplace source tables.

Every reader selects these columns by name and casts them to these types, so
extra columns in a file are ignored and a column stored with another physical
type (say a CSV string) still arrives typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURCHASE_ORDERS = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

CUSTOMERS = _schema(
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.IntegerType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", T.StringType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", T.StringType()),
    ("order_id", T.StringType()),
    ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

PRODUCTS = _schema(
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_name_lenght", T.IntegerType()),
    ("product_description_lenght", T.IntegerType()),
    ("product_photos_qty", T.IntegerType()),
    ("product_weight_g", T.IntegerType()),
    ("product_length_cm", T.DoubleType()),
    ("product_height_cm", T.DoubleType()),
    ("product_width_cm", T.DoubleType()),
)

SELLERS = _schema(
    ("seller_id", T.StringType()),
    ("seller_zip_code_prefix", T.IntegerType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", T.IntegerType()),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
    ("geolocation_city", T.StringType()),
    ("geolocation_state", T.StringType()),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
)

CATEGORY_GROUPS = _schema(
    ("category", T.StringType()),
    ("main_category", T.StringType()),
)

# Table name -> declared schema, in the order the audit reports them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": PURCHASE_ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
    "category_groups": CATEGORY_GROUPS,
}

# Natural keys of the tables that have one.
TABLE_KEYS: dict[str, list[str]] = {
    "purchase_orders": ["order_id"],
    "customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
    "category_groups": ["category"],
}
