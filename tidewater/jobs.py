"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, plus its own parameters, and returns the job's DataFrame.

Log jobs land the raw change log once (copies removed) and build only the
warehouse parts they need; each part that several steps read is persisted, so
it is computed once per job. The batch load (`load_warehouse_from_log`)
writes every step to storage instead.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality as rules
from tidewater.operators.sequence import PositionSpace
from tidewater.plans import baskets, decode, dimensions, exports, facts, forecasts, log_analytics, mirror, quality, reports, warehouse
from tidewater.plans.load import backfill, load_warehouse
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.store import WarehouseStore
from tidewater.sources.tables import read_change_events, read_exports, read_table, table_path
from tidewater.streaming import runner


class LogWarehouse:
    """The warehouse derived from one change log, built part by part on demand."""

    def __init__(self, spark: SparkSession, raw: DataFrame, prefix: str = decode.DEFAULT_PREFIX,
                 materialize: warehouse.Materialize = warehouse.persisted):
        self.spark = spark
        self.raw = raw
        self.prefix = prefix
        self.materialize = materialize

    @classmethod
    def of(cls, spark: SparkSession, root: str, up_to_seq: int | None = None) -> "LogWarehouse":
        raw = read_change_events(spark, root)
        if up_to_seq is not None:
            raw = raw.filter(F.col("seq") <= F.lit(up_to_seq))
        return cls(spark, raw)

    @cached_property
    def landed(self) -> DataFrame:
        return self.materialize(decode.land_changes(self.raw), "change_log")

    @cached_property
    def space(self) -> PositionSpace:
        return PositionSpace.of(self.landed)

    @cached_property
    def classified(self) -> DataFrame:
        """Every landed record with its table, operation, typed image and reject reason (one JSON pass)."""
        return self.materialize(decode.typed_images(self.landed, self.prefix), "classified")

    @cached_property
    def customer_rows(self) -> tuple[DataFrame, DataFrame]:
        changes = self.materialize(decode.decode_customer_changes(self.classified, self.prefix), "customer_changes")
        return dimensions.split_customer_rows(changes)

    @cached_property
    def product_rows(self) -> tuple[DataFrame, DataFrame]:
        changes = self.materialize(decode.decode_product_changes(self.classified, self.prefix), "product_changes")
        return dimensions.split_product_rows(changes)

    @cached_property
    def order_rows(self) -> DataFrame:
        return self.materialize(decode.decode_order_changes(self.classified, self.prefix), "order_changes")

    @cached_property
    def item_rows(self) -> DataFrame:
        return self.materialize(decode.decode_order_item_changes(self.classified, self.prefix), "item_changes")

    @cached_property
    def dim_customer(self) -> DataFrame:
        dim = dimensions.customer_dimension(self.customer_rows[0], self.space).select(*dimensions.CUSTOMER_COLUMNS)
        return self.materialize(dim, "dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        dim = dimensions.product_dimension(self.product_rows[0], self.space).select(*dimensions.PRODUCT_COLUMNS)
        return self.materialize(dim, "dim_product")

    @cached_property
    def resolved_orders(self) -> DataFrame:
        return self.materialize(facts.resolve_orders(self.order_rows, self.dim_customer, self.space), "resolved_orders")

    @cached_property
    def order_history(self) -> DataFrame:
        return facts.accepted_order_history(self.resolved_orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.materialize(facts.order_facts(self.order_history), "fact_orders")

    @cached_property
    def applied_items(self) -> tuple[DataFrame, DataFrame]:
        applied, pending = facts.apply_items(self.item_rows, self.order_history, self.dim_product, self.space)
        return self.materialize(applied, "applied_items"), pending

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.materialize(facts.item_facts(self.applied_items[0], self.fact_orders), "fact_order_items")

    @property
    def pending_items(self) -> DataFrame:
        return self.applied_items[1]

    @property
    def rejects(self) -> DataFrame:
        return warehouse.rejects_table(self.classified, self.customer_rows[1], self.product_rows[1],
                                       facts.rejected_order_changes(self.resolved_orders), self.prefix)

    def quality_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": dimensions.calendar_dimension(self.spark),
            "dim_order_status": dimensions.order_status_dimension(self.spark),
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
        }


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).landed


# Change log: landing, decoding and audits.

def dedupe_change_events(spark: SparkSession, root: str) -> DataFrame:
    return decode.land_changes(read_change_events(spark, root))


def decode_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_customer_changes(_landed(spark, root))


def decode_product_changes(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_product_changes(_landed(spark, root))


def decode_order_changes(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_order_changes(_landed(spark, root))


def decode_order_item_changes(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_order_item_changes(_landed(spark, root))


def change_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return decode.change_event_rejects(_landed(spark, root))


def duplicate_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return log_analytics.duplicate_delivery_summary(read_change_events(spark, root))


def late_change_events(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    return log_analytics.late_change_events(_landed(spark, root), threshold_seconds)


def most_changed_records(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    return log_analytics.most_changed_records(_landed(spark, root), top)


def daily_order_flow(spark: SparkSession, root: str) -> DataFrame:
    return log_analytics.daily_order_flow(LogWarehouse.of(spark, root).order_rows)


def status_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return log_analytics.status_dwell_time(w.order_rows, w.space)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return log_analytics.order_status_transitions(w.order_rows, w.space)


def order_completion_days(spark: SparkSession, root: str) -> DataFrame:
    return log_analytics.order_completion_days(LogWarehouse.of(spark, root).order_rows)


def items_before_parent(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return log_analytics.items_before_parent(w.item_rows, w.order_rows)


def moved_order_items(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return log_analytics.moved_order_items(w.item_rows, w.space)


# Dimensions.

def build_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).dim_customer


def build_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).dim_product


def current_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.current_customers(LogWarehouse.of(spark, root).dim_customer)


def current_product_versions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.current_products(LogWarehouse.of(spark, root).dim_product)


def customer_as_of_time(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    return dimensions.customers_as_of(LogWarehouse.of(spark, root).dim_customer, at)


def product_price_summary(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return dimensions.product_price_summary(w.dim_product, w.space)


# Facts.

def build_order_facts(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).fact_orders.select(*facts.FACT_ORDER_COLUMNS)


def accepted_order_history(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).order_history


def rejected_order_changes(spark: SparkSession, root: str) -> DataFrame:
    return facts.rejected_order_changes(LogWarehouse.of(spark, root).resolved_orders)


def build_order_item_facts(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).fact_order_items.select(*facts.FACT_ITEM_COLUMNS)


def pending_order_items(spark: SparkSession, root: str) -> DataFrame:
    return LogWarehouse.of(spark, root).pending_items.select(*facts.PENDING_COLUMNS)


def default_as_of_seq(raw: DataFrame, before: dt.datetime = dt.datetime(2026, 4, 1)) -> int | None:
    """The highest seq whose ingest_ts is before the given time."""
    return raw.filter(F.col("ingest_ts") < F.lit(before).cast("timestamp_ntz")).agg(F.max("seq")).first()[0]


def fact_orders_as_of(spark: SparkSession, root: str, at_seq: int | None = None) -> DataFrame:
    if at_seq is None:
        at_seq = default_as_of_seq(read_change_events(spark, root))
    if at_seq is None:
        at_seq = -(2 ** 63)
    return LogWarehouse.of(spark, root, up_to_seq=at_seq).fact_orders.select(*facts.FACT_ORDER_COLUMNS)


# Reports.

def orders_by_delivery_date_status(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    return reports.orders_by_delivery_date_status(LogWarehouse.of(spark, root).fact_orders, status)


def top_delivery_dates(spark: SparkSession, root: str, limit: int = 3, status: str = "open") -> DataFrame:
    return reports.top_delivery_dates(LogWarehouse.of(spark, root).fact_orders, limit, status)


def pending_items_by_product(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.pending_items_by_product(w.fact_order_items, w.dim_product, status)


def backlog_including_superseded(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.backlog_including_superseded(w.fact_order_items, w.dim_product, status)


def top_customers(spark: SparkSession, root: str, limit: int = 3, status: str = "open") -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.top_customers(w.fact_orders, w.dim_customer, limit, status)


def orders_hidden_by_superseded_customer(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.orders_hidden_by_superseded_customer(w.fact_orders, w.dim_customer)


def lines_hidden_by_superseded_product(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.lines_hidden_by_superseded_product(w.fact_order_items, w.dim_product)


# Whole warehouse and its checks.

def load_warehouse_from_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the whole log into a warehouse store; by default a new store under the checkpoint folder."""
    out_root = out_root or f"{ensure_checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    return load_warehouse(spark, read_change_events(spark, root), out_root)


def quality_suite_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_suite_warehouse(LogWarehouse.of(spark, root).quality_tables())


def warehouse_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return quality.warehouse_integrity_checks(w.dim_customer, w.dim_product, w.fact_orders, w.fact_order_items)


def _new_store(spark: SparkSession, store_root: str | None) -> WarehouseStore:
    return WarehouseStore(spark, store_root or f"{ensure_checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}")


def report_pack_from_stored_warehouse(spark: SparkSession, root: str, store_root: str | None = None, status: str = "open",
                                      limit: int = 3) -> DataFrame:
    """All four reports from the warehouse stored at store_root, as JSON records; without one, the log is loaded first."""
    reports.status_codes(status)
    reports.check_limit(limit)
    store = _new_store(spark, store_root)
    if not store.current():
        load_warehouse(spark, read_change_events(spark, root), store.root)
    return reports.report_pack(store.tables(), status, limit)


def publish_warehouse_if_checks_pass(spark: SparkSession, root: str, n: int = 10, store_root: str | None = None) -> DataFrame:
    return runner.publish_if_checks_pass(_new_store(spark, store_root), read_change_events(spark, root), n)


def warehouse_table_history(spark: SparkSession, root: str, n: int = 10, store_root: str | None = None) -> DataFrame:
    """Row counts of every table after each of n slices of the log."""
    store = _new_store(spark, store_root)
    runner.apply_in_slices(store, read_change_events(spark, root), n)
    return runner.warehouse_table_history(store)


def continue_warehouse_from_new_stream(spark: SparkSession, root: str, cut: int | None = None, store_root: str | None = None,
                                       checkpoint: str | None = None) -> DataFrame:
    """Load the log up to position cut into a store, unless it is filled, and carry it on by a stream from the first record."""
    store, raw = _new_store(spark, store_root), read_change_events(spark, root)
    if not store.current():
        cut = default_as_of_seq(raw) if cut is None else cut
        load_warehouse(spark, raw.where(F.col("seq") <= F.lit(cut)), store.root)
    checkpoint = checkpoint or f"{ensure_checkpoint_dir(spark)}/stream-{uuid.uuid4().hex}"
    return runner.continue_warehouse(store, _log_source(root), checkpoint, files_per_trigger=None)


def warehouse_change_feed(spark: SparkSession, root: str, n: int = 10, store_root: str | None = None) -> DataFrame:
    """Which warehouse rows each of n slices of the log added or changed."""
    store = _new_store(spark, store_root)
    runner.apply_in_slices(store, read_change_events(spark, root), n)
    return runner.warehouse_change_feed(store)


def backfill_lagging_partition(spark: SparkSession, root: str, partition: int = 2, store_root: str | None = None) -> DataFrame:
    """Load the log without one of its partitions, then add that one; one row per table with its row count before and after."""
    store, raw = _new_store(spark, store_root), read_change_events(spark, root)
    missed = F.col("log_partition") == partition
    before = load_warehouse(spark, raw.where(~missed), store.root).withColumnRenamed("row_count", "loaded_rows")
    return before.join(backfill(store, raw.where(missed)), "table_name")


def stream_rejects_per_batch(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return runner.stream_rejects_per_batch(spark, read_change_events(spark, root), n)


def daily_open_backlog(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.daily_open_backlog(w.order_history.join(w.landed.select("seq", "ingest_ts"), "seq"), status)


def monthly_customer_value(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return reports.monthly_customer_value(w.fact_order_items, w.dim_customer)


def predict_order_completion(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2026, 4, 20), days: int = 7) -> DataFrame:
    """Learned from the records that arrived before `at`, for the orders open then."""
    raw = read_change_events(spark, root).where(F.col("ingest_ts") < F.lit(at).cast("timestamp_ntz"))
    w = LogWarehouse(spark, raw)
    return forecasts.completion_probability(w.order_history.join(w.landed.select("seq", "ingest_ts"), "seq"), w.space, at, days)


def lost_change_detection(spark: SparkSession, root: str) -> DataFrame:
    w = LogWarehouse.of(spark, root)
    return log_analytics.lost_changes(w.landed, w.space)


def reconcile_warehouse_with_export(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Compare an export with the warehouse built from what the source had committed by then."""
    e = _exports(spark, root)
    at = exports.export_time(e["orders"], at)
    w = LogWarehouse(spark, mirror.committed_by(read_change_events(spark, root), at))
    return mirror.reconcile_warehouse_with_export(w.quality_tables(), e["orders"], e["order_items"], at)


# Exports.

def _exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_exports(spark, root)


def snapshot_orders_by_delivery_date_status(spark: SparkSession, root: str, at: dt.datetime | None = None,
                                            status: str = "open") -> DataFrame:
    e = _exports(spark, root)
    return exports.snapshot_orders_by_delivery_date_status(e["orders"], e["customers"], at, status)


def snapshot_top_delivery_dates(spark: SparkSession, root: str, at: dt.datetime | None = None, limit: int = 3,
                                status: str = "open") -> DataFrame:
    e = _exports(spark, root)
    return exports.snapshot_top_delivery_dates(e["orders"], e["customers"], at, limit, status)


def snapshot_pending_items_by_product(spark: SparkSession, root: str, at: dt.datetime | None = None,
                                      status: str = "open") -> DataFrame:
    e = _exports(spark, root)
    return exports.snapshot_pending_items_by_product(e["order_items"], e["orders"], e["products"], e["customers"], at, status)


def snapshot_top_customers(spark: SparkSession, root: str, at: dt.datetime | None = None, limit: int = 3,
                           status: str = "open") -> DataFrame:
    e = _exports(spark, root)
    return exports.snapshot_top_customers(e["orders"], e["customers"], at, limit, status)


def open_backlog_value_by_delivery_date(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    e = _exports(spark, root)
    return exports.open_backlog_value_by_delivery_date(e["order_items"], e["orders"], e["products"], e["customers"], at)


def order_line_values(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    e = _exports(spark, root)
    return exports.order_line_values(e["order_items"], e["products"], at)


def customer_name_duplicates(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return exports.customer_name_duplicates(read_table(spark, root, "customer_exports"), at)


def barcode_conflicts(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return exports.barcode_conflicts(read_table(spark, root, "product_exports"), at)


def export_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_constraint_violations(_exports(spark, root))


def orphan_export_references(spark: SparkSession, root: str) -> DataFrame:
    return exports.orphan_export_references(_exports(spark, root))


def snapshot_load_changes(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return exports.snapshot_load_changes(_exports(spark, root), at)


def diff_export_changes(spark: SparkSession, root: str, old: dt.datetime | None = None,
                        new: dt.datetime | None = None) -> DataFrame:
    return exports.diff_export_changes(_exports(spark, root), old, new)


def quality_suite_exports(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return quality.quality_suite_exports(_exports(spark, root), at)


def quality_violation_rows(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return quality.quality_violation_rows(_exports(spark, root), at)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return rules.check(read_change_events(spark, root), rules.not_null("value"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return rules.check(read_change_events(spark, root), rules.unique("seq"))


def check_in_set(spark: SparkSession, root: str) -> DataFrame:
    return rules.check(read_table(spark, root, "order_exports"), rules.in_set("status", dimensions.STATUS_CODES))


def check_between_mostly(spark: SparkSession, root: str) -> DataFrame:
    return rules.check(read_table(spark, root, "product_exports"),
                       rules.between("unity_price", 0, strict_min=True, mostly=0.99))


def approx_distinct_customers_by_delivery_date(spark: SparkSession, root: str, at: dt.datetime | None = None,
                                               status: str = "open") -> DataFrame:
    e = _exports(spark, root)
    return exports.approx_distinct_customers_by_delivery_date(e["orders"], e["customers"], at, status)


def approx_item_quantity_quantiles(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return exports.approx_item_quantity_quantiles(read_table(spark, root, "order_item_exports"), at)


def products_ordered_together(spark: SparkSession, root: str, at: dt.datetime | None = None, min_orders: int = 5) -> DataFrame:
    return baskets.products_ordered_together(read_table(spark, root, "order_item_exports"), at, min_orders)


def heavy_hitter_products(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return exports.heavy_hitter_products(read_table(spark, root, "order_item_exports"), at)


# Replicas and reconciliation.

def mirror_orders_from_log(spark: SparkSession, root: str) -> DataFrame:
    return mirror.mirror_orders_from_log(_landed(spark, root))


def mirror_order_items_from_log(spark: SparkSession, root: str) -> DataFrame:
    return mirror.mirror_order_items_from_log(_landed(spark, root))


def reconcile_customers_log_export(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return mirror.reconcile_customers_log_export(_landed(spark, root), read_table(spark, root, "customer_exports"), at)


def reconcile_orders_log_export(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return mirror.reconcile_orders_log_export(_landed(spark, root), read_table(spark, root, "order_exports"), at)


# Streaming and incremental maintenance. Stream jobs read the folder's
# change_events table as a file stream, in micro-batches of many files.

def _log_source(root: str) -> str:
    return table_path(root, "change_events")


def stream_warehouse_apply(spark: SparkSession, root: str) -> DataFrame:
    return runner.stream_warehouse_apply(spark, _log_source(root), files_per_trigger=None)


def resume_stream_after_stop(spark: SparkSession, root: str) -> DataFrame:
    return runner.resume_stream_after_stop(spark, _log_source(root), files_per_trigger=None)


def stream_pending_items(spark: SparkSession, root: str) -> DataFrame:
    return runner.stream_pending_items(spark, _log_source(root), files_per_trigger=None)


def stream_stalled_orders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return runner.stream_stalled_orders(spark, _log_source(root), days, files_per_trigger=None)


def stream_orders_by_date_status(spark: SparkSession, root: str) -> DataFrame:
    return runner.stream_orders_by_date_status(spark, _log_source(root), files_per_trigger=None)


def change_counts_by_topic_op(spark: SparkSession, root: str) -> DataFrame:
    return runner.change_counts_by_topic_op(spark, _log_source(root), files_per_trigger=None)


def approx_changed_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    return runner.approx_changed_keys_per_day(spark, _log_source(root), files_per_trigger=None)


def incremental_batch_apply(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return runner.incremental_batch_apply(spark, read_change_events(spark, root), n)


def bootstrap_from_export_then_stream(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    return runner.bootstrap_from_export_then_stream(spark, read_change_events(spark, root), _exports(spark, root), at)


def warehouse_refresh_from_export_diff(spark: SparkSession, root: str, old: dt.datetime | None = None,
                                       new: dt.datetime | None = None) -> DataFrame:
    return runner.warehouse_refresh_from_export_diff(spark, _exports(spark, root), old, new)


def quality_verdict_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """One row: whether all twelve warehouse checks passed, and how many ran."""
    return rules.verdict(quality_suite_warehouse(spark, root))


def pending_queue_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log into a new store and report the waiting-lines queue size after every batch."""
    return runner.pending_queue_sizes(runner.run_stream_to_new_store(spark, _log_source(root), files_per_trigger=None))
