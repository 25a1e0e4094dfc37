"""Declared schemas of the tables the jobs read.

Delimited exports carry no types, so jobs read them by position with these
schemas instead of inferring (inference costs an extra pass and turns a zip
code such as ``00725`` into the number 725).
"""

from pyspark.sql.types import (BooleanType, ByteType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _schema(
    ("customer_id", LongType()), ("customer_fname", StringType()), ("customer_lname", StringType()),
    ("customer_email", StringType()), ("customer_password", StringType()),
    ("customer_street", StringType()), ("customer_city", StringType()),
    ("customer_state", StringType()), ("customer_zipcode", StringType()))

ORDERS = _schema(
    ("order_id", LongType()), ("order_date", StringType()),
    ("order_customer_id", LongType()), ("order_status", StringType()))

# Orders as staged for the status and month jobs: the date as epoch milliseconds.
ORDERS_EPOCH = _schema(
    ("order_id", LongType()), ("order_date", LongType()),
    ("order_customer_id", LongType()), ("order_status", StringType()))

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()), ("order_item_order_id", LongType()),
    ("order_item_product_id", LongType()), ("order_item_quantity", ByteType()),
    ("order_item_subtotal", DoubleType()), ("order_item_product_price", DoubleType()))

PRODUCTS = _schema(
    ("product_id", LongType()), ("product_category_id", LongType()), ("product_name", StringType()),
    ("product_description", StringType()), ("product_price", DoubleType()),
    ("product_image", StringType()))

CATEGORIES = _schema(
    ("category_id", LongType()), ("category_department_id", LongType()),
    ("category_name", StringType()))

ACCOUNTS = _schema(
    ("account_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("address", StringType()), ("city", StringType()), ("state", StringType()),
    ("zipcode", StringType()), ("phone_number", StringType()),
    ("created_at", TimestampNTZType()), ("closed_at", TimestampNTZType()),
    ("balance", DoubleType()))

MODEL_BRANDS = _schema(("model_code", StringType()), ("brand", StringType()))

LINES = _schema(("value", StringType()))

DEVICE_LOG_TYPED = _schema(
    ("logged_at", TimestampNTZType()), ("model", StringType()), ("device_id", StringType()),
    *[(f"metric_{i}", IntegerType()) for i in range(1, 7)],
    ("flag", BooleanType()), ("status_1", StringType()), ("status_2", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()))

QUARANTINE = _schema(("value", StringType()), ("reason", StringType()))

# Retail tables by name, in the order they are usually listed.
RETAIL = {
    "retail_customers": CUSTOMERS,
    "retail_orders": ORDERS,
    "retail_order_items": ORDER_ITEMS,
    "retail_products": PRODUCTS,
    "retail_categories": CATEGORIES,
}

# Field separator of each retail table's delimited export.
RETAIL_SEPARATORS = {
    "retail_customers": "\t",
    "retail_orders": ",",
    "retail_order_items": ",",
    "retail_products": ",",
    "retail_categories": ",",
}

# Tables whose text people type in, so that a field of an export may hold a line break.
FREE_TEXT = {"retail_customers", "retail_products", "retail_categories"}
