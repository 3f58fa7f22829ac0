"""Explicit schemas and readers for the input tables.

Inputs are read with declared schemas, never inferred, so a job sees the same
types on every file and Parquet can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANGE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

_AUDIT = [
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("updated_by", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("created_by", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
]

CUSTOMER_EXPORTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("customer_address", T.StringType()),
    *_AUDIT,
])

PRODUCT_EXPORTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("unity_price", T.DecimalType(27, 9)),
    T.StructField("is_active", T.BooleanType()),
    *_AUDIT,
])

ORDER_EXPORTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    *_AUDIT,
])

ORDER_ITEM_EXPORTS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quanity", T.IntegerType()),
    *_AUDIT,
])

SCHEMAS = {
    "change_events": CHANGE_EVENTS,
    "customer_exports": CUSTOMER_EXPORTS,
    "product_exports": PRODUCT_EXPORTS,
    "order_exports": ORDER_EXPORTS,
    "order_item_exports": ORDER_ITEM_EXPORTS,
}

# Source table name -> (export table, primary key). The export tables carry
# the source's own column names, including the misspelt `quanity`.
EXPORTS = {
    "customers": ("customer_exports", "customer_id"),
    "products": ("product_exports", "product_id"),
    "orders": ("order_exports", "order_id"),
    "order_items": ("order_item_exports", "order_item_id"),
}


def table_path(root: str, name: str) -> str:
    """Location of a named input table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_change_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw change log: one row per delivered message, copies included."""
    return read_table(spark, root, "change_events")


def read_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All four export tables keyed by source table name."""
    return {src: read_table(spark, root, name) for src, (name, _) in EXPORTS.items()}
