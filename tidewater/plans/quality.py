"""The warehouse and export quality suites, built from the reusable rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import quality as q
from tidewater.plans.dimensions import STATUS_CODES
from tidewater.plans.exports import at_export, export_time
from tidewater.sources.tables import EXPORTS

WAREHOUSE_SUITE = [
    ("dim_date", q.not_null("date_sk")),
    ("dim_date", q.unique("date_sk")),
    ("dim_order_status", q.in_set("status_code", STATUS_CODES)),
    ("dim_order_status", q.not_null("is_open")),
    ("dim_customer", q.not_null("customer_id")),
    ("dim_customer", q.unique("customer_sk")),
    ("dim_product", q.not_null("product_id")),
    ("dim_product", q.between("unity_price", 0, strict_min=True, mostly=0.99)),
    ("fact_orders", q.unique("order_id")),
    ("fact_orders", q.not_null("status_sk")),
    ("fact_order_items", q.unique("order_item_id")),
    ("fact_order_items", q.not_null("order_id")),
]

EXPORT_SUITE = [
    ("customer_exports", q.not_null("customer_id")),
    ("customer_exports", q.unique("customer_id")),
    ("customer_exports", q.not_null("customer_name")),
    ("product_exports", q.unique("product_id")),
    ("product_exports", q.between("unity_price", 0, strict_min=True, mostly=0.99)),
    ("order_exports", q.unique("order_id")),
    ("order_exports", q.in_set("status", STATUS_CODES)),
    ("order_exports", q.not_null("customer_id")),
    ("order_item_exports", q.unique("order_item_id")),
    ("order_item_exports", q.not_null("order_id")),
]

_KEYS = {name: key for name, key in EXPORTS.values()}


def quality_suite_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """The twelve warehouse checks over whole tables, one verdict each."""
    return q.run_suite(tables, WAREHOUSE_SUITE)


def _export_tables(exports: dict[str, DataFrame], at: dt.datetime | None) -> dict[str, DataFrame]:
    at = export_time(exports["customers"], at)
    return {name: at_export(exports[src], at) for src, (name, _) in EXPORTS.items()}


def quality_suite_exports(exports: dict[str, DataFrame], at: dt.datetime | None = None) -> DataFrame:
    """The export checks over one whole export before it is loaded."""
    return q.run_suite(_export_tables(exports, at), EXPORT_SUITE)


def quality_violation_rows(exports: dict[str, DataFrame], at: dt.datetime | None = None) -> DataFrame:
    """One row per export row counted as unexpected by each export check."""
    tables = _export_tables(exports, at)
    out = None
    for table, rule in EXPORT_SUITE:
        rows = q.failing_rows(tables[table], rule, _KEYS[table]).select(
            F.lit(table).alias("table_name"), F.lit(rule.check_name).alias("check_name"),
            F.lit(rule.column).alias("column_name"), "entity_id")
        out = rows if out is None else out.unionByName(rows)
    return out


def quarantine_violations(exports: dict[str, DataFrame], path: str, at: dt.datetime | None = None) -> DataFrame:
    """Write the failing export rows to a quarantine table at `path` and return it as read back."""
    rows = quality_violation_rows(exports, at)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def warehouse_integrity_checks(dim_customer: DataFrame, dim_product: DataFrame, fact_orders: DataFrame,
                               fact_items: DataFrame) -> DataFrame:
    """Structural laws: one current version per key, and fact keys that resolve."""
    def more_than_one_current(dim: DataFrame, key: str) -> DataFrame:
        per_key = dim.filter(F.col("is_current")).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(F.count_if(F.col("_n") > 1).cast("long").alias("violations"))

    def unresolved(facts: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
        keys = dim.select(F.col(dim_col).alias(col))
        return facts.join(keys, col, "left_anti").agg(F.count(F.lit(1)).cast("long").alias("violations"))

    parts = [
        ("customer_one_current", more_than_one_current(dim_customer, "customer_id")),
        ("product_one_current", more_than_one_current(dim_product, "product_id")),
        ("order_customer_resolves", unresolved(fact_orders, "customer_sk", dim_customer, "customer_sk")),
        ("item_product_resolves", unresolved(fact_items, "product_sk", dim_product, "product_sk")),
        ("item_order_resolves", unresolved(fact_items, "order_id", fact_orders, "order_id")),
    ]
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias("check_name"), "violations", (F.col("violations") == 0).alias("success"))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the single-rule checks and the export suite.

CHECK_NOT_NULL_SQL = """
SELECT count(*) AS element_count, count(*) FILTER (WHERE value IS NULL) AS unexpected_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) END
         AS unexpected_percent,
       count(*) FILTER (WHERE value IS NULL) = 0 AS success
FROM change_events
"""

CHECK_UNIQUE_SQL = """
WITH g AS (SELECT seq, count(*) AS n FROM change_events GROUP BY seq)
SELECT (SELECT count(*) FROM change_events) AS element_count,
       coalesce(sum(n) FILTER (WHERE seq IS NOT NULL AND n > 1), 0) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE seq IS NOT NULL), 0) = 0 THEN 0.0
            ELSE 100.0 * coalesce(sum(n) FILTER (WHERE seq IS NOT NULL AND n > 1), 0) / sum(n) FILTER (WHERE seq IS NOT NULL)
       END AS unexpected_percent,
       coalesce(sum(n) FILTER (WHERE seq IS NOT NULL AND n > 1), 0) = 0 AS success
FROM g
"""

CHECK_IN_SET_SQL = """
WITH s AS (
  SELECT count(*) AS e, count(status) AS nn,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'PROCESSING', 'REPROCESSING', 'COMPLETED')) AS u
  FROM order_exports
)
SELECT e AS element_count, u AS unexpected_count, CASE WHEN nn = 0 THEN 0.0 ELSE 100.0 * u / nn END AS unexpected_percent,
       u = 0 AS success
FROM s
"""

CHECK_BETWEEN_MOSTLY_SQL = """
WITH s AS (
  SELECT count(*) AS e, count(unity_price) AS nn, count(*) FILTER (WHERE unity_price IS NOT NULL AND unity_price <= 0) AS u
  FROM product_exports
)
SELECT e AS element_count, u AS unexpected_count, CASE WHEN nn = 0 THEN 0.0 ELSE 100.0 * u / nn END AS unexpected_percent,
       (nn = 0 OR (nn - u) * 1.0 / nn >= 0.99) AS success
FROM s
"""
