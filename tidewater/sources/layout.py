"""Layout of the stored warehouse tables: schemas, row keys and bucket keys.

Rows of a table with a row key replace earlier rows of the same key; other
tables only grow. Tables with a bucket key are split into hash buckets of it, so
a batch reads only the buckets that hold its keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Layout:
    schema: str
    row_key: str | None = None
    bucket_key: str | None = None


LAYOUTS = {
    "dim_customer": Layout(
        "customer_sk bigint, customer_id bigint, customer_name string, customer_address string, is_active boolean, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, seq_from bigint, seq_to bigint",
        "customer_sk", "customer_id"),
    "dim_product": Layout(
        "product_sk bigint, product_id bigint, product_name string, barcode string, unity_price decimal(27,9), "
        "is_active boolean, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, seq_from bigint, seq_to bigint",
        "product_sk", "product_id"),
    "order_history": Layout(
        "seq bigint, order_id bigint, customer_sk bigint, order_date_sk int, delivery_date_sk int, status_sk smallint, "
        "updated_at timestamp_ntz", None, "order_id"),
    "fact_orders": Layout(
        "order_id bigint, customer_sk bigint, order_date_sk int, delivery_date_sk int, status_sk smallint, "
        "updated_at timestamp_ntz, seq bigint", "order_id", "order_id"),
    "fact_order_items": Layout(
        "order_item_id bigint, order_id bigint, product_sk bigint, customer_sk bigint, delivery_date_sk int, "
        "status_sk smallint, quantity int, unity_price decimal(27,9), line_value decimal(38,9), updated_at timestamp_ntz, "
        "seq bigint, applied_at bigint", "order_item_id", "order_item_id"),
    # Orders per delivery date and status; group_key is count_key() of both.
    "order_counts": Layout("group_key bigint, delivery_date_sk int, status_sk smallint, order_count bigint", "group_key"),
    # The last accepted row of every order with its arrival, and those that stalled, in stores that watch for them.
    "order_waits": Layout("order_id bigint, seq bigint, status_sk smallint, arrived_at timestamp_ntz", "order_id", "order_id"),
    "stalled_orders": Layout("seq bigint, order_id bigint, status_sk smallint, arrived_at timestamp_ntz"),
    "order_lines": Layout("order_id bigint, order_item_id bigint", None, "order_id"),
    "pending_items": Layout(
        "seq bigint, order_item_id bigint, order_id bigint, product_id bigint, quantity int, updated_at timestamp_ntz, "
        "reason string", "seq"),
    "rejects": Layout("seq bigint, topic string, reason string, entity_id bigint"),
    "change_log": Layout(
        "seq bigint, topic string, log_partition int, record_key string, value string, ingest_ts timestamp_ntz"),
    "late_changes": Layout(
        "seq bigint, topic string, log_partition int, record_key string, value string, ingest_ts timestamp_ntz"),
}


def store_buckets(spark: SparkSession) -> int:
    """Hash buckets per stored table (setting tidewater.store.buckets)."""
    return int(spark.conf.get("tidewater.store.buckets", "16"))
