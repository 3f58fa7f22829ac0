"""Replicas of the source tables rebuilt from the change log, and their
reconciliation against the full exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import date_key, epoch_days_to_date, epoch_millis_to_timestamp, is_json_object, timestamp_to_epoch_millis
from tidewater.operators.history import latest_by
from tidewater.plans import decode
from tidewater.plans.dimensions import STATUS_CODES
from tidewater.plans.exports import at_export, export_time

_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}


def _image_struct(table: str, side: str) -> Column:
    ddl = f"{side} struct<{decode.IMAGE_DDL[table]}>"
    return F.from_json("value", ddl).getField(side)


def change_records(landed: DataFrame, table: str, prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Usable records of one table with deletes kept: seq, is_delete, typed image, commit ms.

    Upserts are what the table's decoder keeps; a delete is an op d whose old
    image is an object carrying the primary key.
    """
    key = _KEYS[table]
    rows = decode.classify(landed.filter(F.col("topic") == decode.topic(table, prefix)), prefix)
    before_keys = F.from_json("value", "before map<string,string>").getField("before")
    is_delete = (F.col("op") == "d") & F.map_contains_key(before_keys, key)
    if table in decode.AFTER_ONLY:
        upsert = F.col("reason").isNull()
        delete = F.col("reason").isin("no_image", "missing_key") & is_delete
    else:
        upsert = F.col("reason").isNull() & (F.col("op") != "d")
        delete = F.col("reason").isNull() & (F.col("op") == "d")
    kept = rows.filter(upsert | delete).withColumn("is_delete", ~upsert)
    img = F.when(F.col("is_delete"), _image_struct(table, "before")).otherwise(
        F.when(F.col("side") == "before", _image_struct(table, "before")).otherwise(_image_struct(table, "after")))
    return kept.select("seq", "op", "is_delete", "source_ts_ms", "image_keys", img.alias("img"))


def _order_row(c: str = "img") -> list[Column]:
    return [
        F.col(f"{c}.order_id").alias("order_id"),
        epoch_days_to_date(F.col(f"{c}.order_date")).alias("order_date"),
        epoch_days_to_date(F.col(f"{c}.delivery_date")).alias("delivery_date"),
        F.col(f"{c}.customer_id").alias("customer_id"),
        F.col(f"{c}.status").alias("status"),
        epoch_millis_to_timestamp(F.col(f"{c}.updated_at")).alias("updated_at"),
        F.col(f"{c}.updated_by").alias("updated_by"),
        epoch_millis_to_timestamp(F.col(f"{c}.created_at")).alias("created_at"),
        F.col(f"{c}.created_by").alias("created_by"),
    ]


def _item_row(c: str = "img") -> list[Column]:
    return [
        F.col(f"{c}.order_item_id").alias("order_item_id"),
        F.col(f"{c}.order_id").alias("order_id"),
        F.col(f"{c}.product_id").alias("product_id"),
        F.col(f"{c}.quanity").alias("quanity"),
        epoch_millis_to_timestamp(F.col(f"{c}.updated_at")).alias("updated_at"),
        F.col(f"{c}.updated_by").alias("updated_by"),
        epoch_millis_to_timestamp(F.col(f"{c}.created_at")).alias("created_at"),
        F.col(f"{c}.created_by").alias("created_by"),
    ]


ORDER_MIRROR_COLUMNS = ["order_id", "order_date", "delivery_date", "customer_id", "status", "updated_at", "updated_by",
                        "created_at", "created_by"]
ITEM_MIRROR_COLUMNS = ["order_item_id", "order_id", "product_id", "quanity", "updated_at", "updated_by", "created_at",
                       "created_by"]


def _mirror(records: DataFrame, key: str, row: list[Column], columns: list[str]) -> DataFrame:
    flat = records.select("seq", "is_delete", *row)
    latest = latest_by(flat, key, "seq", ["seq", "is_delete", *[c for c in columns if c != key]])
    return latest.filter(~F.col("is_delete")).select(*columns)


def mirror_orders_from_log(landed: DataFrame, prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """The source orders table replayed from its change records (last arrival wins; deletes remove)."""
    return _mirror(change_records(landed, "orders", prefix), "order_id", _order_row(), ORDER_MIRROR_COLUMNS)


def mirror_order_items_from_log(landed: DataFrame, prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """The source order-items table replayed from its change records."""
    return _mirror(change_records(landed, "order_items", prefix), "order_item_id", _item_row(), ITEM_MIRROR_COLUMNS)


def merge_into_mirror(mirror: DataFrame, records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply one batch of change records to a stored mirror: insert, update, delete.

    The batch's last record per key decides; untouched keys keep their row.
    """
    touched = records.select(key).distinct()
    latest = latest_by(records, key, "seq", ["seq", "is_delete", *[c for c in columns if c != key]])
    kept = mirror.join(touched, key, "left_anti")
    return kept.unionByName(latest.filter(~F.col("is_delete")).select(*columns))


def _log_state(records: DataFrame, at: dt.datetime, cols: list[Column], key: str) -> DataFrame:
    at_ms = timestamp_to_epoch_millis(F.lit(at).cast("timestamp_ntz"))
    rows = records.filter(F.col("source_ts_ms").isNotNull() & (F.col("source_ts_ms") <= at_ms)).select(
        "seq", "source_ts_ms", "is_delete", *cols)
    value_cols = [c for c in rows.columns if c not in (key,)]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.struct("source_ts_ms", "seq")).alias("_r")).select(
        key, "_r.*")
    return latest.filter(~F.col("is_delete"))


def _reconcile(log_state: DataFrame, export: DataFrame, key: str, compared: list[str]) -> DataFrame:
    a = log_state.select(key, F.struct(*compared).alias("_log"))
    b = export.select(key, F.struct(*compared).alias("_exp"))
    j = a.join(b, key, "full_outer")
    issue = (F.when(F.col("_exp").isNull(), F.lit("missing_in_export")).when(F.col("_log").isNull(), F.lit("missing_in_log"))
             .when(~F.col("_log").eqNullSafe(F.col("_exp")), F.lit("differs")))
    return j.select(key, issue.alias("issue")).filter(F.col("issue").isNotNull())


def reconcile_customers_log_export(landed: DataFrame, customers: DataFrame, at: dt.datetime | None = None,
                                   prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Customers on which the log (as committed by the export time) and the export disagree."""
    at = export_time(customers, at)
    records = change_records(landed, "customers", prefix)
    cols = [F.col("img.customer_id").alias("customer_id"), F.col("img.customer_name").alias("customer_name"),
            F.col("img.customer_address").alias("customer_address"), F.col("img.is_active").alias("is_active")]
    state = _log_state(records, at, cols, "customer_id")
    return _reconcile(state, at_export(customers, at), "customer_id", ["customer_name", "customer_address", "is_active"])


def reconcile_orders_log_export(landed: DataFrame, orders: DataFrame, at: dt.datetime | None = None,
                                prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Orders on which the log (as committed by the export time) and the export disagree."""
    at = export_time(orders, at)
    records = change_records(landed, "orders", prefix)
    cols = _order_row()[:5]
    state = _log_state(records, at, cols, "order_id")
    return _reconcile(state, at_export(orders, at), "order_id", ["order_date", "delivery_date", "customer_id", "status"])


def committed_by(raw: DataFrame, at: dt.datetime) -> DataFrame:
    """Log records whose envelope says that the source committed them at or before a time."""
    source = F.from_json("value", "source struct<ts_ms: bigint>").getField("source")
    committed = F.when(is_json_object(F.col("value")), source.getField("ts_ms"))
    return raw.where(committed <= timestamp_to_epoch_millis(F.lit(at).cast("timestamp_ntz")))


def reconcile_warehouse_with_export(tables: Mapping[str, DataFrame], orders: DataFrame, items: DataFrame, at: dt.datetime) -> DataFrame:
    """Orders and order lines on which the warehouse and an export disagree: table_name, entity_id, issue.

    tables: fact_orders, fact_order_items, dim_customer and dim_product of a
    warehouse with the records committed by the export time.
    """
    customers = tables["dim_customer"].select("customer_sk", "customer_id")
    products = tables["dim_product"].select("product_sk", "product_id")
    loaded_orders = tables["fact_orders"].join(customers, "customer_sk").withColumn("status", F.element_at(F.array(*map(F.lit, STATUS_CODES)), F.col("status_sk").cast("int")))
    sent_orders = at_export(orders, at).withColumns({"order_date_sk": date_key(F.col("order_date")), "delivery_date_sk": date_key(F.col("delivery_date"))})
    loaded_items = tables["fact_order_items"].join(products, "product_sk")
    sent_items = at_export(items, at).withColumnRenamed("quanity", "quantity")
    compared = {
        "orders": _reconcile(loaded_orders, sent_orders, "order_id", ["customer_id", "order_date_sk", "delivery_date_sk", "status"]),
        "order_items": _reconcile(loaded_items, sent_items, "order_item_id", ["order_id", "product_id", "quantity"]),
    }
    found = [rows.select(F.lit(name).alias("table_name"), F.col(_KEYS[name]).alias("entity_id"),
                         F.regexp_replace("issue", "missing_in_log", "missing_in_warehouse").alias("issue")) for name, rows in compared.items()]
    return found[0].unionByName(found[1])
