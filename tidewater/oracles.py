"""Reference SQL for jobs whose result plain SQL over the input tables states.

Each statement is DuckDB SQL over the input tables registered as views under
their own names, kept beside the job it describes; the tests compare the Spark
job with it.
"""

from __future__ import annotations

from tidewater.plans import baskets, exports, quality

ORACLE_SQL: dict[str, str] = {
    "snapshot_orders_by_delivery_date_status": exports.SNAPSHOT_ORDERS_BY_DELIVERY_DATE_STATUS_SQL,
    "snapshot_top_delivery_dates": exports.SNAPSHOT_TOP_DELIVERY_DATES_SQL,
    "snapshot_top_customers": exports.SNAPSHOT_TOP_CUSTOMERS_SQL,
    "snapshot_pending_items_by_product": exports.SNAPSHOT_PENDING_ITEMS_BY_PRODUCT_SQL,
    "open_backlog_value_by_delivery_date": exports.OPEN_BACKLOG_VALUE_BY_DELIVERY_DATE_SQL,
    "order_line_values": exports.ORDER_LINE_VALUES_SQL,
    "barcode_conflicts": exports.BARCODE_CONFLICTS_SQL,
    "customer_name_duplicates": exports.CUSTOMER_NAME_DUPLICATES_SQL,
    "export_constraint_violations": exports.EXPORT_CONSTRAINT_VIOLATIONS_SQL,
    "orphan_export_references": exports.ORPHAN_EXPORT_REFERENCES_SQL,
    "heavy_hitter_products": exports.HEAVY_HITTER_PRODUCTS_SQL,
    "products_ordered_together": baskets.PRODUCTS_ORDERED_TOGETHER_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_in_set": quality.CHECK_IN_SET_SQL,
    "check_between_mostly": quality.CHECK_BETWEEN_MOSTLY_SQL,
}
