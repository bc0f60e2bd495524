"""Declared schemas of the five raw marketplace tables and the three order-record tables.

Reading with these schemas (never inferring) keeps timestamps zone-free
(TIMESTAMP_NTZ), money exact (DECIMAL(18,2)) and zip prefixes as text.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


PURCHASES = _schema(
    ("order_id", StringType(), False),
    ("customer_id", StringType(), False),
    ("order_status", StringType(), True),
    ("order_purchase_timestamp", TimestampNTZType(), False),
    ("order_approved_at", TimestampNTZType(), True),
    ("order_delivered_carrier_date", TimestampNTZType(), True),
    ("order_delivered_customer_date", TimestampNTZType(), True),
    ("order_estimated_delivery_date", TimestampNTZType(), False),
)

BUYERS = _schema(
    ("customer_id", StringType(), False),
    ("customer_unique_id", StringType(), False),
    ("customer_zip_code_prefix", StringType(), False),
    ("customer_city", StringType(), False),
    ("customer_state", StringType(), False),
)

PURCHASE_UNITS = _schema(
    ("order_id", StringType(), False),
    ("order_item_id", IntegerType(), False),
    ("product_id", StringType(), False),
    ("seller_id", StringType(), False),
    ("shipping_limit_date", TimestampNTZType(), False),
    ("price", MONEY, False),
    ("freight_value", MONEY, True),
)

CATALOG = _schema(
    ("product_id", StringType(), False),
    ("product_category_name", StringType(), True),
    ("product_name_length", IntegerType(), True),
    ("product_description_length", IntegerType(), True),
    ("product_photos_qty", IntegerType(), True),
    ("product_weight_g", IntegerType(), True),
    ("product_length_cm", IntegerType(), True),
    ("product_height_cm", IntegerType(), True),
    ("product_width_cm", IntegerType(), True),
)

MERCHANTS = _schema(
    ("seller_id", StringType(), False),
    ("seller_zip_code_prefix", StringType(), False),
    ("seller_city", StringType(), False),
    ("seller_state", StringType(), False),
)

# Raw table name -> declared schema; the names are also the file stems.
RAW_SCHEMAS = {
    "purchases": PURCHASES,
    "buyers": BUYERS,
    "purchase_units": PURCHASE_UNITS,
    "catalog": CATALOG,
    "merchants": MERCHANTS,
}

STATUS_CHANGES = _schema(
    ("order_id", StringType(), False),
    ("change_no", IntegerType(), False),
    ("order_status", StringType(), False),
    ("changed_at", TimestampNTZType(), False),
)

PAYMENTS = _schema(
    ("order_id", StringType(), False),
    ("payment_no", IntegerType(), False),
    ("payment_type", StringType(), True),
    ("installments", IntegerType(), True),
    ("amount", MONEY, False),
    ("paid_at", TimestampNTZType(), False),
)

REVIEWS = _schema(
    ("review_id", LongType(), False),
    ("order_id", StringType(), False),
    ("review_score", IntegerType(), True),
    ("created_at", TimestampNTZType(), False),
)

# What happened to each order after it was placed; read only by the reports that need them.
RECORD_SCHEMAS = {
    "status_changes": STATUS_CHANGES,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}

# Raw table name -> the columns whose values identify a row.
KEYS = {
    "purchases": ("order_id",),
    "buyers": ("customer_id",),
    "purchase_units": ("order_id", "order_item_id"),
    "catalog": ("product_id",),
    "merchants": ("seller_id",),
}
