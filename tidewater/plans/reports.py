"""The warehouse reports: orders by delivery date and status, busiest dates,
product backlog and top customers, plus the views that explain what the
current-version reports leave out.

Every report joins facts to the two fixed-size lookups (4 statuses; dates are
computed from their keys), filters, and aggregates with partial (map-side)
aggregation, so its shuffle carries one row per group per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.codec import date_from_key
from tidewater.operators.sequence import ranked_rows
from tidewater.plans.dimensions import CLOSED_CODES, OPEN_CODES, STATUS_CODES, STATUSES, order_status_dimension
from tidewater.plans.facts import order_counts
from tidewater.plans.warehouse import checkpointed
from tidewater.sources.store import StoredTables

MAX_LIMIT = 100


def status_codes(status: str) -> list[str]:
    """Status filter: open, closed or one of the four codes, matched case-insensitively."""
    if not isinstance(status, str):
        raise ValueError(f"status must be text, got {status!r}")
    s = status.lower()
    if s == "open":
        return list(OPEN_CODES)
    if s == "closed":
        return list(CLOSED_CODES)
    for code in STATUS_CODES:
        if s == code.lower():
            return [code]
    raise ValueError(f"unknown status {status!r}: use open, closed or one of {', '.join(STATUS_CODES)}")


def check_limit(limit: int) -> int:
    """Top-N size: an integer from 1 to 100."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}, got {limit!r}")
    return limit


def _with_status(facts: DataFrame, spark: SparkSession, status: str) -> DataFrame:
    codes = status_codes(status)
    statuses = F.broadcast(order_status_dimension(spark).filter(F.col("status_code").isin(*codes)))
    return facts.join(statuses, "status_sk", "inner")


def orders_by_delivery_date_status(facts: DataFrame, status: str = "open") -> DataFrame:
    """Orders per (delivery date, status) for the status filter; null dates left out."""
    return order_counts_report(order_counts(facts), status)


def order_counts_report(counts: DataFrame, status: str = "open") -> DataFrame:
    """The same report from counts per delivery date and status, which a stored warehouse keeps current."""
    rows = _with_status(counts, counts.sparkSession, status).filter(F.col("delivery_date_sk").isNotNull())
    return rows.select(
        F.date_format(date_from_key(F.col("delivery_date_sk")), "yyyy-MM-dd").alias("delivery_date"),
        F.col("status_code").alias("status"),
        F.col("order_count").cast("int").alias("order_count"),
    ).orderBy("delivery_date", "status")


def top_delivery_dates(facts: DataFrame, limit: int = 3, status: str = "open") -> DataFrame:
    """The `limit` delivery dates with most orders; ties go to the earlier date."""
    check_limit(limit)
    spark = facts.sparkSession
    rows = _with_status(facts, spark, status).filter(F.col("delivery_date_sk").isNotNull())
    grouped = rows.groupBy("delivery_date_sk").agg(F.count(F.lit(1)).cast("int").alias("order_count"))
    top = grouped.orderBy(F.desc("order_count"), F.asc("delivery_date_sk")).limit(limit)
    return top.select(
        F.date_format(date_from_key(F.col("delivery_date_sk")), "yyyy-MM-dd").alias("delivery_date"), "order_count"
    ).orderBy(F.desc("order_count"), F.asc("delivery_date"))


def _backlog(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("product_id", "product_name").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("int").alias("pending_quantity"),
        F.count(F.lit(1)).cast("int").alias("item_count"),
    )
    return grouped.orderBy(F.desc("pending_quantity"), F.asc("product_id"))


def pending_items_by_product(items: DataFrame, products: DataFrame, status: str = "open") -> DataFrame:
    """Open quantity and line count per product, counting lines loaded under its current version."""
    spark = items.sparkSession
    current = products.filter(F.col("is_current")).select("product_sk", "product_id", "product_name")
    lines = _with_status(items, spark, status).join(current, "product_sk", "inner")
    return _backlog(lines)


def backlog_including_superseded(items: DataFrame, products: DataFrame, status: str = "open") -> DataFrame:
    """As pending_items_by_product, also counting lines of older versions under the current one."""
    spark = items.sparkSession
    versions = products.select("product_sk", "product_id")
    current = products.filter(F.col("is_current")).select("product_id", "product_name")
    lines = _with_status(items, spark, status).join(versions, "product_sk", "inner").join(current, "product_id", "inner")
    return _backlog(lines)


def top_customers(facts: DataFrame, customers: DataFrame, limit: int = 3, status: str = "open") -> DataFrame:
    """Customers with most orders loaded under their current version; ties to the lower id."""
    check_limit(limit)
    spark = facts.sparkSession
    current = customers.filter(F.col("is_current")).select("customer_sk", "customer_id", "customer_name")
    rows = _with_status(facts, spark, status).join(current, "customer_sk", "inner")
    grouped = rows.groupBy("customer_id", "customer_name").agg(F.count_distinct("order_id").cast("int").alias("order_count"))
    return grouped.orderBy(F.desc("order_count"), F.asc("customer_id")).limit(limit)


def orders_hidden_by_superseded_customer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact orders loaded under a customer version that is no longer current."""
    old = customers.filter(~F.col("is_current")).select(F.col("customer_sk").alias("loaded_customer_sk"), "customer_id")
    current = customers.filter(F.col("is_current")).select("customer_id", F.col("customer_sk").alias("current_customer_sk"))
    hidden = facts.select("order_id", F.col("customer_sk").alias("loaded_customer_sk")).join(old, "loaded_customer_sk")
    return hidden.join(current, "customer_id", "left").select("order_id", "customer_id", "loaded_customer_sk", "current_customer_sk")


def lines_hidden_by_superseded_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines loaded under a product version that is no longer current."""
    old = products.filter(~F.col("is_current")).select(F.col("product_sk").alias("loaded_product_sk"), "product_id")
    current = products.filter(F.col("is_current")).select("product_id", F.col("product_sk").alias("current_product_sk"))
    hidden = items.select("order_item_id", F.col("product_sk").alias("loaded_product_sk")).join(old, "loaded_product_sk")
    return hidden.join(current, "product_id", "left").select("order_item_id", "product_id", "loaded_product_sk", "current_product_sk")


def as_json_records(report: DataFrame) -> DataFrame:
    """A report as typed JSON records, one string per row, in the report's order."""
    return report.select(F.to_json(F.struct(*report.columns)).alias("record"))


def report_pack(tables: StoredTables, status: str = "open", limit: int = 3) -> DataFrame:
    """All four reports over one stored state of the warehouse: report, position in its order (from 1), record as JSON."""
    pack = {
        "orders_by_delivery_date_status": (orders_by_delivery_date_status(tables["fact_orders"], status), ["delivery_date", "status"]),
        "top_delivery_dates": (top_delivery_dates(tables["fact_orders"], limit, status), [F.desc("order_count"), "delivery_date"]),
        "pending_items_by_product": (pending_items_by_product(tables["fact_order_items"], tables["dim_product"], status),
                                     [F.desc("pending_quantity"), "product_id"]),
        "top_customers": (top_customers(tables["fact_orders"], tables["dim_customer"], limit, status), [F.desc("order_count"), "customer_id"]),
    }
    records, held = [], []
    for name, (report, order) in pack.items():
        ranked, kept = ranked_rows(report, order)
        held.append(kept)
        record = F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})
        records.append(ranked.select(F.lit(name).alias("report"), (F.col("_rank") + 1).cast("int").alias("position"), record.alias("record")))
    result = checkpointed(reduce(DataFrame.unionByName, records), "report_pack")
    for rows in held:
        rows.unpersist()
    return result


def daily_open_backlog(accepted: DataFrame, status: str = "open") -> DataFrame:
    """Orders per status at the end of every day: day, status, order_count.

    accepted: accepted order rows (order_id, seq, status_sk) with their arrival
    (ingest_ts). An order counts on the day it enters a status and is taken off
    on the day it leaves it; running totals over the calendar give the backlog.
    An order has one row per day at most by then, so no order is a long group.
    """
    last = accepted.groupBy("order_id", F.to_date("ingest_ts").alias("day")).agg(F.max(F.struct("seq", "status_sk")).alias("last"))
    days = Window.partitionBy("order_id").orderBy("day")
    # A record that arrived late doesn't undo a later one: the highest seq so far counts.
    now = F.max("last").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))["status_sk"]
    states = last.select("order_id", "day", now.alias("now")).withColumn("before", F.lag("now").over(days)).where("before IS NULL OR before <> now")
    moves = states.select("day", F.inline(F.array(F.struct(F.col("now").alias("status_sk"), F.lit(1).alias("n")),
                                                  F.struct(F.col("before").alias("status_sk"), F.lit(-1).alias("n")))))
    moves = moves.where("status_sk IS NOT NULL").groupBy("day", "status_sk").agg(F.sum("n").alias("n"))
    span = last.agg(F.min("day").alias("first"), F.max("day").alias("end")).where("first IS NOT NULL")
    keys = F.array(*(F.struct(F.lit(sk).cast("short").alias("status_sk"), F.lit(code).alias("status")) for sk, code, _ in STATUSES if code in status_codes(status)))
    calendar = span.select(F.explode(F.sequence("first", "end")).alias("day")).select("day", F.inline(keys))
    total = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("status").orderBy("day"))
    return calendar.join(moves, ["day", "status_sk"], "left").select("day", "status", total.alias("order_count")).where("order_count > 0")


def monthly_customer_value(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Value of order lines per customer and month of delivery, open and completed; lines without a date have no month."""
    year, month = (F.col("delivery_date_sk") / 10000).cast("short"), (F.col("delivery_date_sk") / 100 % 100).cast("short")
    open_keys = [sk for sk, _, is_open in STATUSES if is_open]
    value = lambda is_open: F.coalesce(F.sum(F.when(F.col("status_sk").isin(open_keys) == is_open, F.col("line_value"))), F.lit(0)).cast("decimal(38,9)")
    lines = items.join(customers.select("customer_sk", "customer_id"), "customer_sk")
    return lines.groupBy("customer_id", year.alias("year"), month.alias("month")).agg(
        F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("line_count"),
        value(True).alias("open_value"), value(False).alias("completed_value"))
