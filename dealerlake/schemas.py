"""Declared schemas of the raw tables, the clean tables and the address feed.

Lengths of the text columns are the limits the warehouse enforces on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw")
FEED_TABLE = "address_feed"
BILLS_TABLE = "service_bills_raw"

CUSTOMERS_RAW = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False, {"max_length": 100}),
        T.StructField("dob", T.StringType(), True, {"max_length": 20}),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

SALES_RAW = T.StructType(
    [
        T.StructField("vin", T.StringType(), False, {"max_length": 20}),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("model", T.StringType(), False, {"max_length": 50}),
        T.StructField("invoice_date", T.DateType(), False),
        T.StructField("price", T.StringType(), False, {"max_length": 20}),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

AFTER_SALES_RAW = T.StructType(
    [
        T.StructField("service_ticket", T.StringType(), False, {"max_length": 20}),
        T.StructField("vin", T.StringType(), False, {"max_length": 20}),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("model", T.StringType(), False, {"max_length": 50}),
        T.StructField("service_date", T.DateType(), False),
        T.StructField("service_type", T.StringType(), False, {"max_length": 10}),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

CUSTOMER_ADDRESSES_RAW = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("address", T.StringType(), False, {"max_length": 255}),
        T.StructField("city", T.StringType(), False, {"max_length": 100}),
        T.StructField("province", T.StringType(), False, {"max_length": 100}),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

RAW_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "sales_raw": SALES_RAW,
    "after_sales_raw": AFTER_SALES_RAW,
    "customer_addresses_raw": CUSTOMER_ADDRESSES_RAW,
}

# Columns of a daily address CSV file, in the order the files are written.
FEED_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at")

# Required feed columns with their length limits (None: no limit).
FEED_TEXT_LIMITS = (("address", 255), ("city", 100), ("province", 100))

# A feed file as read: every field as text, bound by header name.
FEED_TEXT = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

# A feed file as read, typed: ids as integers, text unchanged, created_at as text.
FEED_READ = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("created_at", T.StringType(), True),
    ]
)

# The address table as loaded from feed files, partitioned by business day.
ADDRESS_LOAD = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("biz_date", T.DateType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
