"""Jobs over the nightly full exports of the source tables.

An export holds every row that existed at `exported_at`. These jobs report
straight from one export, turn exports into change records (a snapshot load
or the net difference of two exports) and find rows that would break the
warehouse's rules or reference rows missing from the same export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import date_to_epoch_days, timestamp_to_epoch_millis
from tidewater.plans.dimensions import (
    ADDRESS_MAX,
    BARCODE_MAX,
    CALENDAR_END,
    CALENDAR_START,
    NAME_MAX,
    STATUS_CODES,
)
from tidewater.plans.reports import check_limit, status_codes
from tidewater.sources.tables import EXPORTS, SCHEMAS


def export_time(df: DataFrame, at: dt.datetime | None = None, latest: bool = True) -> dt.datetime | None:
    """The export time to use: `at` when given, else the latest (or earliest) exported_at."""
    if at is not None:
        return at
    agg = F.max("exported_at") if latest else F.min("exported_at")
    return df.agg(agg.alias("e")).first()["e"]


def at_export(df: DataFrame, at: dt.datetime | None) -> DataFrame:
    """Rows of one export (a pushed-down equality filter on exported_at)."""
    if at is None:
        return df.limit(0)
    return df.filter(F.col("exported_at") == F.lit(at).cast("timestamp_ntz"))


def _in_calendar(c: Column) -> Column:
    return c.isNull() | c.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def countable_orders(orders: DataFrame, customers: DataFrame, at: dt.datetime | None, status: str) -> DataFrame:
    """Orders of export `at` that the warehouse would load and that pass the status filter.

    The customer must be in the same export, the status exactly one of the
    four codes, and both dates null or inside the calendar.
    """
    codes = status_codes(status)
    cust = at_export(customers, at).select("customer_id")
    rows = at_export(orders, at).filter(
        F.col("status").isin(*STATUS_CODES) & _in_calendar(F.col("order_date")) & _in_calendar(F.col("delivery_date"))
        & F.col("status").isin(*codes))
    return rows.join(cust, "customer_id", "left_semi")


def snapshot_orders_by_delivery_date_status(orders: DataFrame, customers: DataFrame, at: dt.datetime | None = None,
                                            status: str = "open") -> DataFrame:
    """Orders per (delivery date, status) from one export."""
    at = export_time(orders, at)
    rows = countable_orders(orders, customers, at, status).filter(F.col("delivery_date").isNotNull())
    grouped = rows.groupBy("delivery_date", "status").agg(F.count(F.lit(1)).cast("int").alias("order_count"))
    return grouped.select(F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"), "status",
                          "order_count").orderBy("delivery_date", "status")


def snapshot_top_delivery_dates(orders: DataFrame, customers: DataFrame, at: dt.datetime | None = None,
                                limit: int = 3, status: str = "open") -> DataFrame:
    """The busiest delivery dates of one export; ties go to the earlier date."""
    check_limit(limit)
    at = export_time(orders, at)
    rows = countable_orders(orders, customers, at, status).filter(F.col("delivery_date").isNotNull())
    grouped = rows.groupBy("delivery_date").agg(F.count(F.lit(1)).cast("int").alias("order_count"))
    top = grouped.orderBy(F.desc("order_count"), F.asc("delivery_date")).limit(limit)
    return top.select(F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"), "order_count").orderBy(
        F.desc("order_count"), F.asc("delivery_date"))


def countable_lines(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
                    at: dt.datetime | None, status: str) -> DataFrame:
    """Lines of export `at` whose order counts (null delivery allowed) and whose product exists."""
    ords = countable_orders(orders, customers, at, status).select("order_id", "delivery_date")
    prods = at_export(products, at).select("product_id", "product_name", "unity_price")
    return at_export(items, at).join(ords, "order_id", "inner").join(prods, "product_id", "inner")


def snapshot_pending_items_by_product(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
                                      at: dt.datetime | None = None, status: str = "open") -> DataFrame:
    """Open quantity and line count per product from one export."""
    at = export_time(orders, at)
    lines = countable_lines(items, orders, products, customers, at, status)
    grouped = lines.groupBy("product_id", "product_name").agg(
        F.coalesce(F.sum("quanity"), F.lit(0)).cast("int").alias("pending_quantity"),
        F.count(F.lit(1)).cast("int").alias("item_count"))
    return grouped.orderBy(F.desc("pending_quantity"), F.asc("product_id"))


def snapshot_top_customers(orders: DataFrame, customers: DataFrame, at: dt.datetime | None = None, limit: int = 3,
                           status: str = "open") -> DataFrame:
    """Customers with most countable orders in one export; ties go to the lower id."""
    check_limit(limit)
    at = export_time(orders, at)
    rows = countable_orders(orders, customers, at, status)
    names = at_export(customers, at).select("customer_id", "customer_name")
    grouped = rows.join(names, "customer_id").groupBy("customer_id", "customer_name").agg(
        F.count_distinct("order_id").cast("int").alias("order_count"))
    return grouped.orderBy(F.desc("order_count"), F.asc("customer_id")).limit(limit)


def open_backlog_value_by_delivery_date(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
                                        at: dt.datetime | None = None) -> DataFrame:
    """Open line count, quantity and exact value per delivery date (null dates form one row)."""
    at = export_time(orders, at)
    lines = countable_lines(items, orders, products, customers, at, "open")
    value = (F.col("quanity") * F.col("unity_price")).cast("decimal(38,9)")
    return lines.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.col("quanity").cast("long")), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,9)").alias("backlog_value"),
    )


def order_line_values(items: DataFrame, products: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Every line of one export valued at that export's price (lines of unknown products left out)."""
    at = export_time(items, at)
    prods = at_export(products, at).select("product_id", "unity_price")
    lines = at_export(items, at).join(prods, "product_id", "inner")
    return lines.select(
        "order_item_id", "order_id", "product_id", F.col("quanity").alias("quantity"), "unity_price",
        (F.col("quanity") * F.col("unity_price")).cast("decimal(38,9)").alias("line_value"))


def normalized_name(name: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case; nothing else changes.

    Each character is lower-cased for itself: in a whole text, a capital sigma
    depends on its place, and a dotted capital I becomes two characters.
    """
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    text = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    single = F.transform(F.split(text, ""), lambda c: F.when(c == "\u0130", "i").otherwise(F.lower(c)))
    return F.when(text.rlike("[\u03a3\u0130]"), F.array_join(single, "")).otherwise(F.lower(text))


def customer_name_duplicates(customers: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Names held by two or more customers once case and spacing are ignored."""
    at = export_time(customers, at)
    rows = at_export(customers, at).select(normalized_name(F.col("customer_name")).alias("normalized_name"), "customer_id")
    grouped = rows.groupBy("normalized_name").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return grouped.select("normalized_name", F.size("customer_ids").cast("long").alias("customer_count"),
                          "customer_ids").filter(F.col("customer_count") >= 2)


def barcode_conflicts(products: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Barcodes (compared exactly as text) carried by two or more products."""
    at = export_time(products, at)
    grouped = at_export(products, at).groupBy("barcode").agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    return grouped.select("barcode", F.size("product_ids").cast("long").alias("product_count"), "product_ids").filter(
        F.col("product_count") >= 2)


def export_constraint_violations(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per (export row, broken warehouse rule) over all rows of all exports."""
    def rules_for(table: str) -> list[tuple[str, Column]]:
        if table == "customers":
            return [("name_null", F.col("customer_name").isNull()),
                    ("name_too_long", F.length("customer_name") > NAME_MAX),
                    ("address_too_long", F.length("customer_address") > ADDRESS_MAX)]
        if table == "products":
            return [("name_null", F.col("product_name").isNull()),
                    ("name_too_long", F.length("product_name") > NAME_MAX),
                    ("barcode_null", F.col("barcode").isNull()),
                    ("barcode_too_long", F.length("barcode") > BARCODE_MAX),
                    ("price_null", F.col("unity_price").isNull())]
        if table == "orders":
            return [("order_date_out_of_range", ~_in_calendar(F.col("order_date"))),
                    ("delivery_date_out_of_range", ~_in_calendar(F.col("delivery_date")))]
        return [("order_id_null", F.col("order_id").isNull()), ("product_id_null", F.col("product_id").isNull())]

    out = None
    for table, (_, key) in EXPORTS.items():
        rules = rules_for(table)
        broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
        rows = exports[table].select(F.lit(table).alias("table_name"), F.col(key).alias("entity_id"), "exported_at",
                                     F.explode(broken).alias("violation"))
        out = rows if out is None else out.unionByName(rows)
    return out


def loadable_export_rows(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The export rows that break none of the warehouse's rules, per table."""
    bad = export_constraint_violations(exports).select("table_name", "entity_id", "exported_at").distinct()
    out = {}
    for table, (_, key) in EXPORTS.items():
        mine = bad.filter(F.col("table_name") == table).select(F.col("entity_id").alias(key), "exported_at")
        out[table] = exports[table].join(mine, [key, "exported_at"], "left_anti")
    return out


def orphan_export_references(exports: dict[str, DataFrame]) -> DataFrame:
    """Export rows whose references are null or missing from the same export."""
    cust = exports["customers"].select("exported_at", "customer_id")
    ords = exports["orders"].select("exported_at", "order_id")
    prods = exports["products"].select("exported_at", "product_id")

    def orphans(rows: DataFrame, ref: DataFrame, col: str, key: str, table: str, missing: str) -> DataFrame:
        absent = rows.join(ref, ["exported_at", col], "left_anti")
        return absent.select(F.lit(table).alias("table_name"), F.col(key).alias("entity_id"), "exported_at",
                             F.lit(missing).alias("missing"))

    o = exports["orders"].select("exported_at", "order_id", "customer_id")
    i = exports["order_items"].select("exported_at", "order_item_id", "order_id", "product_id")
    return (orphans(o, cust, "customer_id", "order_id", "orders", "customer")
            .unionByName(orphans(i, ords, "order_id", "order_item_id", "order_items", "order"))
            .unionByName(orphans(i, prods, "product_id", "order_item_id", "order_items", "product")))


def source_columns(table: str) -> list[str]:
    """The source table's own columns, as the export carries them (without exported_at)."""
    return [f.name for f in SCHEMAS[EXPORTS[table][0]].fields if f.name != "exported_at"]


def image_json(df: DataFrame, table: str) -> Column:
    """A row as a change-record image: epoch days for dates, epoch ms for timestamps, nulls kept."""
    fields = []
    for f in SCHEMAS[EXPORTS[table][0]].fields:
        if f.name == "exported_at":
            continue
        c = F.col(f.name)
        kind = f.dataType.typeName()
        if kind == "date":
            c = date_to_epoch_days(c)
        elif kind.startswith("timestamp"):
            c = timestamp_to_epoch_millis(c)
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def snapshot_load_changes(exports: dict[str, DataFrame], at: dt.datetime | None = None) -> DataFrame:
    """Snapshot-read (op r) change records for every row of one export (default the earliest)."""
    at = export_time(exports["customers"], at, latest=False)
    out = None
    for table, (_, key) in EXPORTS.items():
        rows = at_export(exports[table], at)
        part = rows.select(F.lit(table).alias("source_table"), F.col(key).alias("entity_id"), F.lit("r").alias("op"),
                           image_json(rows, table).alias("image"))
        out = part if out is None else out.unionByName(part)
    return out


def diff_export_changes(exports: dict[str, DataFrame], old: dt.datetime | None = None,
                        new: dt.datetime | None = None) -> DataFrame:
    """Net insert, update and delete records between two exports of each table."""
    old = export_time(exports["customers"], old, latest=False)
    new = export_time(exports["customers"], new, latest=True)
    out = None
    for table, (_, key) in EXPORTS.items():
        cols = source_columns(table)
        a = at_export(exports[table], old)
        b = at_export(exports[table], new)
        a = a.select(F.col(key).alias("_k"), F.struct(*cols).alias("_a"), image_json(a, table).alias("before"))
        b = b.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"), image_json(b, table).alias("after"))
        j = a.join(b, "_k", "full_outer")
        op = (F.when(F.col("_a").isNull(), F.lit("c")).when(F.col("_b").isNull(), F.lit("d"))
              .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("u")))
        part = j.withColumn("op", op).filter(F.col("op").isNotNull()).select(
            F.lit(table).alias("source_table"), F.col("_k").alias("entity_id"), "op",
            F.when(F.col("op") != "c", F.col("before")).alias("before"),
            F.when(F.col("op") != "d", F.col("after")).alias("after"))
        out = part if out is None else out.unionByName(part)
    return out


def approx_distinct_customers_by_delivery_date(orders: DataFrame, customers: DataFrame, at: dt.datetime | None = None,
                                               status: str = "open", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per delivery date (about 1% standard error)."""
    at = export_time(orders, at)
    rows = countable_orders(orders, customers, at, status).filter(F.col("delivery_date").isNotNull())
    return rows.groupBy("delivery_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_item_quantity_quantiles(items: DataFrame, at: dt.datetime | None = None, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line quantity from a mergeable quantile sketch.

    The rank error is about 1/accuracy of the row count; every returned value
    is an input value.
    """
    at = export_time(items, at)
    q = F.percentile_approx("quanity", [0.5, 0.9, 0.99], accuracy)
    return at_export(items, at).filter(F.col("quanity").isNotNull()).agg(q.alias("_q")).select(
        F.col("_q")[0].cast("int").alias("q50"), F.col("_q")[1].cast("int").alias("q90"),
        F.col("_q")[2].cast("int").alias("q99"))


def heavy_hitter_products(items: DataFrame, at: dt.datetime | None = None, share: float = 0.01) -> DataFrame:
    """Products carrying at least `share` of all ordered quantity in one export.

    Per-product totals are exact: a grouped sum combines map-side, so even a
    product in a third of all lines costs one partial sum per task.
    """
    at = export_time(items, at)
    totals = at_export(items, at).groupBy("product_id").agg(
        F.coalesce(F.sum(F.col("quanity").cast("long")), F.lit(0)).alias("total"))
    grand = totals.select(F.sum("total")).scalar()
    return totals.filter((grand > 0) & (F.col("total") >= grand * F.lit(share))).select(
        "product_id", F.col("total").cast("double").alias("est_quantity"))




# Reference SQL (DuckDB, input tables as views under their own names) stating
# the results of the jobs above for their default parameters.

_LATEST_ORDERS_SQL = """
WITH e AS (SELECT max(exported_at) AS at FROM order_exports),
cust AS (SELECT customer_id FROM customer_exports, e WHERE exported_at = e.at),
ords AS (
  SELECT o.* FROM order_exports o, e
  WHERE o.exported_at = e.at
    AND o.status IN ('PENDING', 'PROCESSING', 'REPROCESSING', 'COMPLETED')
    AND (o.order_date IS NULL OR o.order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31')
    AND (o.delivery_date IS NULL OR o.delivery_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31')
    AND o.customer_id IN (SELECT customer_id FROM cust)
)"""

SNAPSHOT_ORDERS_BY_DELIVERY_DATE_STATUS_SQL = _LATEST_ORDERS_SQL + """
SELECT strftime(delivery_date, '%Y-%m-%d') AS delivery_date, status, CAST(count(*) AS INTEGER) AS order_count
FROM ords
WHERE status IN ('PENDING', 'PROCESSING', 'REPROCESSING') AND delivery_date IS NOT NULL
GROUP BY delivery_date, status
ORDER BY 1, 2
"""

SNAPSHOT_TOP_DELIVERY_DATES_SQL = _LATEST_ORDERS_SQL + """
SELECT strftime(delivery_date, '%Y-%m-%d') AS delivery_date, CAST(count(*) AS INTEGER) AS order_count
FROM ords
WHERE status IN ('PENDING', 'PROCESSING', 'REPROCESSING') AND delivery_date IS NOT NULL
GROUP BY delivery_date
ORDER BY order_count DESC, delivery_date ASC
LIMIT 3
"""

SNAPSHOT_TOP_CUSTOMERS_SQL = _LATEST_ORDERS_SQL + """
SELECT o.customer_id, c.customer_name, CAST(count(DISTINCT o.order_id) AS INTEGER) AS order_count
FROM ords o JOIN customer_exports c ON c.customer_id = o.customer_id AND c.exported_at = o.exported_at
WHERE o.status IN ('PENDING', 'PROCESSING', 'REPROCESSING')
GROUP BY o.customer_id, c.customer_name
ORDER BY order_count DESC, o.customer_id ASC
LIMIT 3
"""

_OPEN_LINES_SQL = _LATEST_ORDERS_SQL + """,
lines AS (
  SELECT i.*, o.delivery_date, p.product_name, p.unity_price
  FROM order_item_exports i
  JOIN ords o ON o.order_id = i.order_id AND o.exported_at = i.exported_at
  JOIN product_exports p ON p.product_id = i.product_id AND p.exported_at = i.exported_at
  WHERE o.status IN ('PENDING', 'PROCESSING', 'REPROCESSING')
)"""

SNAPSHOT_PENDING_ITEMS_BY_PRODUCT_SQL = _OPEN_LINES_SQL + """
SELECT product_id, product_name, CAST(coalesce(sum(quanity), 0) AS INTEGER) AS pending_quantity,
       CAST(count(*) AS INTEGER) AS item_count
FROM lines
GROUP BY product_id, product_name
ORDER BY pending_quantity DESC, product_id ASC
"""

OPEN_BACKLOG_VALUE_BY_DELIVERY_DATE_SQL = _OPEN_LINES_SQL + """
SELECT delivery_date, count(*) AS line_count, CAST(coalesce(sum(quanity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(CAST(quanity AS DECIMAL(38, 0)) * unity_price), 0) AS DECIMAL(38, 9)) AS backlog_value
FROM lines
GROUP BY delivery_date
"""

ORDER_LINE_VALUES_SQL = """
WITH e AS (SELECT max(exported_at) AS at FROM order_item_exports)
SELECT i.order_item_id, i.order_id, i.product_id, i.quanity AS quantity, p.unity_price,
       CAST(CAST(i.quanity AS DECIMAL(38, 0)) * p.unity_price AS DECIMAL(38, 9)) AS line_value
FROM order_item_exports i, e
JOIN product_exports p ON p.product_id = i.product_id AND p.exported_at = i.exported_at
WHERE i.exported_at = e.at
"""

BARCODE_CONFLICTS_SQL = """
WITH e AS (SELECT max(exported_at) AS at FROM product_exports)
SELECT barcode, count(DISTINCT product_id) AS product_count, list_sort(list(DISTINCT product_id)) AS product_ids
FROM product_exports, e
WHERE exported_at = e.at
GROUP BY barcode
HAVING count(DISTINCT product_id) >= 2
"""

CUSTOMER_NAME_DUPLICATES_SQL = """
WITH e AS (SELECT max(exported_at) AS at FROM customer_exports),
n AS (
  SELECT lower(regexp_replace(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized_name,
         customer_id
  FROM customer_exports, e WHERE exported_at = e.at
)
SELECT normalized_name, count(DISTINCT customer_id) AS customer_count, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM n
GROUP BY normalized_name
HAVING count(DISTINCT customer_id) >= 2
"""

EXPORT_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, customer_id AS entity_id, exported_at, 'name_null' AS violation FROM customer_exports WHERE customer_name IS NULL
UNION ALL SELECT 'customers', customer_id, exported_at, 'name_too_long' FROM customer_exports WHERE length(customer_name) > 500
UNION ALL SELECT 'customers', customer_id, exported_at, 'address_too_long' FROM customer_exports WHERE length(customer_address) > 500
UNION ALL SELECT 'products', product_id, exported_at, 'name_null' FROM product_exports WHERE product_name IS NULL
UNION ALL SELECT 'products', product_id, exported_at, 'name_too_long' FROM product_exports WHERE length(product_name) > 500
UNION ALL SELECT 'products', product_id, exported_at, 'barcode_null' FROM product_exports WHERE barcode IS NULL
UNION ALL SELECT 'products', product_id, exported_at, 'barcode_too_long' FROM product_exports WHERE length(barcode) > 26
UNION ALL SELECT 'products', product_id, exported_at, 'price_null' FROM product_exports WHERE unity_price IS NULL
UNION ALL SELECT 'orders', order_id, exported_at, 'order_date_out_of_range' FROM order_exports
  WHERE order_date IS NOT NULL AND order_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
UNION ALL SELECT 'orders', order_id, exported_at, 'delivery_date_out_of_range' FROM order_exports
  WHERE delivery_date IS NOT NULL AND delivery_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
UNION ALL SELECT 'order_items', order_item_id, exported_at, 'order_id_null' FROM order_item_exports WHERE order_id IS NULL
UNION ALL SELECT 'order_items', order_item_id, exported_at, 'product_id_null' FROM order_item_exports WHERE product_id IS NULL
"""

ORPHAN_EXPORT_REFERENCES_SQL = """
SELECT 'orders' AS table_name, o.order_id AS entity_id, o.exported_at, 'customer' AS missing
FROM order_exports o
WHERE NOT EXISTS (SELECT 1 FROM customer_exports c WHERE c.exported_at = o.exported_at AND c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items', i.order_item_id, i.exported_at, 'order'
FROM order_item_exports i
WHERE NOT EXISTS (SELECT 1 FROM order_exports o WHERE o.exported_at = i.exported_at AND o.order_id = i.order_id)
UNION ALL
SELECT 'order_items', i.order_item_id, i.exported_at, 'product'
FROM order_item_exports i
WHERE NOT EXISTS (SELECT 1 FROM product_exports p WHERE p.exported_at = i.exported_at AND p.product_id = i.product_id)
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH e AS (SELECT max(exported_at) AS at FROM order_item_exports),
t AS (
  SELECT product_id, coalesce(sum(quanity), 0) AS total FROM order_item_exports, e
  WHERE exported_at = e.at GROUP BY product_id
)
SELECT product_id, CAST(total AS DOUBLE) AS est_quantity
FROM t
WHERE (SELECT sum(total) FROM t) > 0 AND total >= 0.01 * (SELECT sum(total) FROM t)
"""
