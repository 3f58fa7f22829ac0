"""Order and order-line facts from decoded change rows.

The source's loader applied one record at a time against whatever was current
at that moment. Over a whole log that becomes an as-of lookup on log position:
an order row takes the customer version current at its seq; an order line
takes the first product version still open when both the line and its order
exist, and the order's accepted row current at that point. These lookups are
unions of the two sides followed by a skew-safe scan, so no pair of rows
within a key is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import date_key
from tidewater.operators.history import MAX_POSITION, latest_by
from tidewater.operators.sequence import PositionSpace, scan_last
from tidewater.plans.dimensions import CALENDAR_END, CALENDAR_START, status_key

HISTORY_COLUMNS = ["seq", "order_id", "customer_sk", "order_date_sk", "delivery_date_sk", "status_sk", "updated_at"]
FACT_ORDER_COLUMNS = ["order_id", "customer_sk", "order_date_sk", "delivery_date_sk", "status_sk", "updated_at", "seq"]
FACT_ITEM_COLUMNS = ["order_item_id", "order_id", "product_sk", "customer_sk", "delivery_date_sk", "status_sk",
                     "quantity", "unity_price", "line_value", "updated_at", "seq"]
PENDING_COLUMNS = ["seq", "order_item_id", "order_id", "product_id", "quantity", "reason"]
# The stored queue also keeps updated_at, so a released row loads as it would have on arrival.
PENDING_STATE_COLUMNS = ["seq", "order_item_id", "order_id", "product_id", "quantity", "updated_at", "reason"]
ITEM_ROW_COLUMNS = ["seq", "order_item_id", "order_id", "product_id", "quantity", "updated_at"]


def _in_calendar(d):
    return d.isNull() | d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def resolve_orders(orders: DataFrame, customers: DataFrame, space: PositionSpace) -> DataFrame:
    """Tag every order row with its customer version and the reason it is refused, if any.

    A row at seq s is accepted when, in this order: a customer version with
    seq_from < s and (seq_to null or > s) exists; the status is exactly one of
    the four codes; both dates are null or inside the calendar.
    """
    rows = orders.select(
        "seq", "order_id", "order_date", "delivery_date", "customer_id", "status", "updated_at",
        F.col("seq").alias("_pos"), F.lit(1).alias("_kind"), F.lit(None).cast("struct<customer_sk:bigint,seq_to:bigint>").alias("_ver"))
    keyed = rows.filter(F.col("customer_id").isNotNull())
    versions = customers.select(
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("date").alias("delivery_date"),
        "customer_id", F.lit(None).cast("string").alias("status"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.col("seq_from").alias("_pos"), F.lit(0).alias("_kind"),
        F.struct(F.col("customer_sk"), F.col("seq_to")).alias("_ver"))
    looked = scan_last(keyed.unionByName(versions), ["customer_id"], [F.col("_pos"), F.col("_kind")], F.col("_pos"),
                       F.col("_ver"), "_cur", space).filter(F.col("_kind") == 1)
    unkeyed = rows.filter(F.col("customer_id").isNull()).withColumn("_cur", F.col("_ver"))
    both = looked.unionByName(unkeyed)
    cur = F.col("_cur")
    has_customer = cur.isNotNull() & (cur.getField("seq_to").isNull() | (cur.getField("seq_to") > F.col("seq")))
    sk = status_key(F.col("status"))
    reason = (
        F.when(~has_customer, F.lit("unknown_customer"))
        .when(sk.isNull(), F.lit("unknown_status"))
        .when(~(_in_calendar(F.col("order_date")) & _in_calendar(F.col("delivery_date"))), F.lit("date_out_of_range"))
    )
    return both.select(
        "seq", "order_id",
        cur.getField("customer_sk").alias("customer_sk"),
        date_key(F.col("order_date")).alias("order_date_sk"),
        date_key(F.col("delivery_date")).alias("delivery_date_sk"),
        sk.alias("status_sk"),
        "updated_at",
        reason.alias("reason"),
    )


def accepted_order_history(resolved: DataFrame) -> DataFrame:
    """Every accepted order row with its resolved keys."""
    return resolved.filter(F.col("reason").isNull()).select(*HISTORY_COLUMNS)


def rejected_order_changes(resolved: DataFrame) -> DataFrame:
    """Order rows the warehouse refuses, with the first failing test."""
    return resolved.filter(F.col("reason").isNotNull()).select("seq", "order_id", "reason")


def order_facts(history: DataFrame) -> DataFrame:
    """fact_orders: per order, its accepted row with the highest seq (later arrival wins)."""
    return latest_by(history, "order_id", "seq", [c for c in FACT_ORDER_COLUMNS if c != "order_id"]).select(*FACT_ORDER_COLUMNS)


def apply_items(items: DataFrame, history: DataFrame, products: DataFrame, space: PositionSpace) -> tuple[DataFrame, DataFrame]:
    """Resolve item rows against accepted order rows and product versions.

    Returns (applied rows, pending rows). For an item row at seq s of order o:
    t0 = max(s, first accepted seq of o); the product version is the one with
    the lowest seq_from among those open after t0; applied_at = max(t0, its
    seq_from); the order values are those of o's accepted row current at
    applied_at. Rows without an accepted order or a suitable version wait.
    """
    first = history.groupBy("order_id").agg(F.min("seq").alias("_first"))
    rows = items.select(*ITEM_ROW_COLUMNS).join(first, "order_id", "left")
    no_order = rows.filter(F.col("_first").isNull()).withColumn("reason", F.lit("no_order"))
    staged = rows.filter(F.col("_first").isNotNull()).withColumn("t0", F.greatest("seq", "_first")).drop("_first")

    vtype = "struct<product_sk:bigint,unity_price:decimal(27,9),seq_from:bigint>"
    item_side = staged.filter(F.col("product_id").isNotNull()).select(
        *ITEM_ROW_COLUMNS, "t0", F.col("t0").alias("_pos"), F.lit(1).alias("_kind"), F.lit(None).cast(vtype).alias("_v"))
    version_side = products.select(
        *[F.lit(None).cast(t).alias(c) for c, t in [("seq", "bigint"), ("order_item_id", "bigint"), ("order_id", "bigint")]],
        "product_id",
        F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("bigint").alias("t0"),
        F.coalesce(F.col("seq_to"), F.lit(MAX_POSITION)).alias("_pos"), F.lit(0).alias("_kind"),
        F.struct("product_sk", "unity_price", "seq_from").alias("_v"))
    priced = scan_last(item_side.unionByName(version_side), ["product_id"], [F.col("_pos"), F.col("_kind")], F.col("_pos"),
                       F.col("_v"), "_ver", space, reverse=True,
                       counted=items.select("product_id").unionByName(products.select("product_id"))).filter(F.col("_kind") == 1)
    null_product = staged.filter(F.col("product_id").isNull()).withColumn("_ver", F.lit(None).cast(vtype))
    priced = priced.drop("_pos", "_kind", "_v").unionByName(null_product)
    no_product = priced.filter(F.col("_ver").isNull()).withColumn("reason", F.lit("no_product"))
    found = priced.filter(F.col("_ver").isNotNull()).withColumn(
        "applied_at", F.greatest(F.col("t0"), F.col("_ver.seq_from")))

    ptype = "struct<customer_sk:bigint,delivery_date_sk:int,status_sk:smallint>"
    line_side = found.select(*ITEM_ROW_COLUMNS, "applied_at", "_ver", F.col("applied_at").alias("_pos"),
                             F.lit(1).alias("_kind"), F.lit(None).cast(ptype).alias("_p"))
    order_side = history.select(
        *[F.lit(None).cast(t).alias(c) for c, t in [("seq", "bigint"), ("order_item_id", "bigint")]],
        "order_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [("product_id", "bigint"), ("quantity", "int"),
                                                      ("updated_at", "timestamp_ntz"), ("applied_at", "bigint"), ("_ver", vtype)]],
        F.col("seq").alias("_pos"), F.lit(0).alias("_kind"),
        F.struct("customer_sk", "delivery_date_sk", "status_sk").alias("_p"))
    parented = scan_last(line_side.unionByName(order_side), ["order_id"], [F.col("_pos"), F.col("_kind")], F.col("_pos"),
                         F.col("_p"), "_parent", space,
                         counted=items.select("order_id").unionByName(history.select("order_id"))).filter(F.col("_kind") == 1)
    applied = parented.select(
        *ITEM_ROW_COLUMNS, "applied_at",
        F.col("_ver.product_sk").alias("product_sk"), F.col("_ver.unity_price").alias("unity_price"),
        F.col("_parent.customer_sk").alias("customer_sk"), F.col("_parent.delivery_date_sk").alias("delivery_date_sk"),
        F.col("_parent.status_sk").alias("status_sk"))
    pending = no_order.select(*PENDING_STATE_COLUMNS).unionByName(no_product.select(*PENDING_STATE_COLUMNS))
    return applied, pending


APPLIED_COLUMNS = ["seq", "order_item_id", "order_id", "product_id", "quantity", "updated_at", "applied_at",
                   "product_sk", "unity_price", "customer_sk", "delivery_date_sk", "status_sk"]


def count_key() -> Column:
    """Key of an order's group in the counts per delivery date and status; a missing date counts as 0."""
    return F.coalesce("delivery_date_sk", F.lit(0)).cast("bigint") * 10 + F.col("status_sk")


def order_counts(facts: DataFrame) -> DataFrame:
    """Orders per delivery date and status, the date possibly null."""
    counts = facts.groupBy("delivery_date_sk", "status_sk").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select(count_key().alias("group_key"), "delivery_date_sk", "status_sk", "order_count")


def item_facts(applied: DataFrame, facts: DataFrame) -> DataFrame:
    """fact_order_items from applied rows: the highest seq wins, order_id stays the first.

    The line keeps its first order (lowest applied_at, then seq) but takes the
    winning row's values; when that order has accepted rows after the winner
    was applied, the line carries the order's latest status. `applied_at` is
    kept so later slices can repeat this test.
    """
    value_cols = [c for c in APPLIED_COLUMNS if c not in ("order_item_id", "order_id")]
    per_item = applied.groupBy("order_item_id").agg(
        F.max_by(F.struct(*value_cols), "seq").alias("_w"),
        F.min_by("order_id", F.struct("applied_at", "seq")).alias("order_id"),
    ).select("order_item_id", "order_id", "_w.*")
    return cascade_status(per_item, facts)


def cascade_status(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Carry an order's latest accepted status to its lines applied before it."""
    latest = facts.select("order_id", F.col("seq").alias("_oseq"), F.col("status_sk").alias("_ostatus"))
    joined = lines.join(latest, "order_id", "left")
    status = F.when(F.col("_oseq") > F.col("applied_at"), F.col("_ostatus")).otherwise(F.col("status_sk"))
    line_value = (F.col("quantity") * F.col("unity_price")).cast("decimal(38,9)")
    return joined.select(
        "order_item_id", "order_id", "product_sk", "customer_sk", "delivery_date_sk",
        status.cast("short").alias("status_sk"), "quantity", "unity_price", line_value.alias("line_value"),
        "updated_at", "seq", "applied_at")
