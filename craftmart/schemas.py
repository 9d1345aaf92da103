"""Declared schemas of the source extracts, the star, the mart and the load log."""

from __future__ import annotations

from pyspark.sql import types as T

SRC_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
])

SRC_CRAFT_ORDERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", T.DecimalType(15, 2)),
])

D_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("load_dttm", T.TimestampNTZType()),
])

D_CRAFTSMAN = T.StructType([
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
    T.StructField("load_dttm", T.TimestampNTZType()),
])

D_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", T.DecimalType(15, 2)),
    T.StructField("load_dttm", T.TimestampNTZType()),
])

F_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("load_dttm", T.TimestampNTZType()),
])

# The load log as the warehouse keeps it: one date per refresh.
LOAD_LOG = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("load_dttm", T.DateType()),
])

# The load log as written by the refresh: marks at full timestamp precision.
LOAD_LOG_PRECISE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("load_dttm", T.TimestampNTZType()),
])

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
]

# Report columns in mart order, with their declared types; id is prepended in the mart.
REPORT_FIELDS = [
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_address", T.StringType()),
    ("customer_birthday", T.DateType()),
    ("customer_email", T.StringType()),
    ("customer_money", T.DecimalType(15, 2)),
    ("platform_money", T.DecimalType(10, 2)),
    ("count_order", T.LongType()),
    ("avg_price_order", T.DecimalType(10, 2)),
    ("median_time_order_completed", T.DecimalType(10, 1)),
    ("top_product_category", T.StringType()),
    ("top_craftsman_id", T.LongType()),
    ("count_order_created", T.LongType()),
    ("count_order_in_progress", T.LongType()),
    ("count_order_delivery", T.LongType()),
    ("count_order_done", T.LongType()),
    ("count_order_not_done", T.LongType()),
    ("report_period", T.StringType()),
]
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]
REPORT = T.StructType([T.StructField(n, t) for n, t in REPORT_FIELDS])
MART = T.StructType([T.StructField("id", T.LongType())] + list(REPORT.fields))
MART_COLUMNS = ["id"] + REPORT_COLUMNS
MART_KEY = ["customer_id", "report_period"]
# Only the median may be NULL in the mart.
MART_NULLABLE = {"median_time_order_completed"}

# Natural keys and overwritten attributes of the three dimensions.
CUSTOMER_KEY = ["customer_name", "customer_email"]
CUSTOMER_ATTRS = ["customer_address", "customer_birthday"]
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
CRAFTSMAN_ATTRS = ["craftsman_address", "craftsman_birthday"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
PRODUCT_ATTRS = ["product_type"]

# The business columns a fact is matched on during a load.
FACT_BUSINESS_KEY = [
    "product_id", "craftsman_id", "customer_id",
    "order_created_date", "order_completion_date", "order_status",
]

FACT_COLUMNS = F_ORDER.fieldNames()

STAR_SCHEMAS = {
    "d_customer": D_CUSTOMER,
    "d_craftsman": D_CRAFTSMAN,
    "d_product": D_PRODUCT,
    "f_order": F_ORDER,
}
SOURCE_SCHEMAS = {
    "src_customers": SRC_CUSTOMERS,
    "src_craft_orders": SRC_CRAFT_ORDERS,
}
