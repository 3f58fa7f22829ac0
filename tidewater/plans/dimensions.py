"""Calendar, order-status and type-2 customer and product dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.codec import date_key
from tidewater.operators.history import scd2
from tidewater.operators.sequence import PositionSpace, scan_last

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# The order workflow's status codes with their keys and open flags, as the
# warehouse seeds them.
STATUSES = [
    (1, "PENDING", True),
    (2, "PROCESSING", True),
    (3, "REPROCESSING", True),
    (4, "COMPLETED", False),
]
STATUS_CODES = [code for _, code, _ in STATUSES]
OPEN_CODES = [code for _, code, is_open in STATUSES if is_open]
CLOSED_CODES = [code for _, code, is_open in STATUSES if not is_open]

NAME_MAX = 500
ADDRESS_MAX = 500
BARCODE_MAX = 26


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive (dim_date).

    Week is the ISO week, stored next to the calendar year; day_of_week counts
    from Sunday = 0; month and day names are written out in full.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    dow = (F.dayofweek("full_date") - 1).cast("short")
    return days.select(
        date_key(F.col("full_date")).alias("date_sk"),
        "full_date",
        F.year("full_date").cast("short").alias("year"),
        F.quarter("full_date").cast("short").alias("quarter"),
        F.month("full_date").cast("short").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").cast("short").alias("week"),
        F.dayofmonth("full_date").cast("short").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def order_status_dimension(spark: SparkSession) -> DataFrame:
    """The four order statuses with their keys and open flags (dim_order_status).

    Built as an inline VALUES relation, so it is planned and evaluated in the
    JVM with no Python worker involved.
    """
    rows = ", ".join(f"(CAST({sk} AS SMALLINT), '{code}', {str(is_open).lower()})" for sk, code, is_open in STATUSES)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(status_sk, status_code, is_open)")


def status_key(status):
    """status_sk of an exact status code, null for anything else (case and spaces count)."""
    expr = None
    for sk, code, _ in STATUSES:
        cond = status == F.lit(code)
        expr = F.when(cond, F.lit(sk)) if expr is None else expr.when(cond, F.lit(sk))
    return expr.cast("short")


CUSTOMER_ATTRS = ["customer_name", "customer_address", "is_active"]
PRODUCT_ATTRS = ["product_name", "barcode", "unity_price", "is_active"]


def split_customer_rows(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid customer change rows and the rows the warehouse refuses, with a reason."""
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("customer_id_null"))
        .when(F.col("customer_name").isNull(), F.lit("customer_name_null"))
        .when(F.col("is_active").isNull(), F.lit("is_active_null"))
        .when(F.length("customer_name") > NAME_MAX, F.lit("customer_name_too_long"))
        .when(F.length("customer_address") > ADDRESS_MAX, F.lit("customer_address_too_long"))
    )
    tagged = changes.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def split_product_rows(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid product change rows and the refused ones, with a reason."""
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("product_id_null"))
        .when(F.col("product_name").isNull(), F.lit("product_name_null"))
        .when(F.col("barcode").isNull(), F.lit("barcode_null"))
        .when(F.col("unity_price").isNull(), F.lit("unity_price_null"))
        .when(F.length("product_name") > NAME_MAX, F.lit("product_name_too_long"))
        .when(F.length("barcode") > BARCODE_MAX, F.lit("barcode_too_long"))
    )
    tagged = changes.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def customer_dimension(valid: DataFrame, space: PositionSpace, stored: DataFrame | None = None) -> DataFrame:
    """Type-2 customer versions (dim_customer) from valid customer change rows."""
    tracked = [F.col(c) for c in CUSTOMER_ATTRS]
    return scd2(valid, "customer_id", CUSTOMER_ATTRS, tracked, space, "customer_sk", stored)


def product_dimension(valid: DataFrame, space: PositionSpace, stored: DataFrame | None = None) -> DataFrame:
    """Type-2 product versions (dim_product); prices compare at 6 decimals, stored exact."""
    tracked = [F.col("product_name"), F.col("barcode"), F.round(F.col("unity_price"), 6), F.col("is_active")]
    return scd2(valid, "product_id", PRODUCT_ATTRS, tracked, space, "product_sk", stored)


CUSTOMER_COLUMNS = ["customer_sk", "customer_id", *CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current", "seq_from", "seq_to"]
PRODUCT_COLUMNS = ["product_sk", "product_id", *PRODUCT_ATTRS, "valid_from", "valid_to", "is_current", "seq_from", "seq_to"]


def current_customers(dim: DataFrame) -> DataFrame:
    """The current version of every customer that is not deleted."""
    return dim.filter(F.col("is_current")).select(
        "customer_id", "customer_sk", "customer_name", "customer_address", "is_active", "valid_from")


def current_products(dim: DataFrame) -> DataFrame:
    """The current version and exact price of every product that is not deleted."""
    return dim.filter(F.col("is_current")).select(
        "product_id", "product_sk", "product_name", "barcode", "unity_price", "is_active", "valid_from")


def customers_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """Each customer's version valid at `at` (valid_from <= at < valid_to); the highest key on overlaps."""
    at_col = F.lit(at).cast("timestamp_ntz")
    valid = dim.filter((F.col("valid_from") <= at_col) & (F.col("valid_to").isNull() | (at_col < F.col("valid_to"))))
    cols = ["customer_sk", "customer_name", "customer_address", "is_active"]
    return valid.groupBy("customer_id").agg(F.max_by(F.struct(*cols), "customer_sk").alias("_v")).select("customer_id", "_v.*")


def product_price_summary(dim: DataFrame, space: PositionSpace) -> DataFrame:
    """Per product: versions, first and last price, real price changes and percentage change.

    A real change is a pair of consecutive versions (by product_sk) whose prices
    differ at 6 decimals. The previous version comes from the skew-safe scan, so
    a product with a very long history does not land in one task.
    """
    rounded = F.round(F.col("unity_price"), 6)
    staged = dim.select("product_id", "product_sk", "unity_price", rounded.alias("_r"))
    with_prev = scan_last(staged, ["product_id"], [F.col("product_sk")], F.col("product_sk"), F.col("_r"), "_prev", space)
    changed = (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_r"))).cast("long")
    agg = with_prev.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min_by("unity_price", "product_sk").alias("first_price"),
        F.max_by("unity_price", "product_sk").alias("last_price"),
        F.sum(changed).alias("price_changes"),
    )
    first, last = F.col("first_price"), F.col("last_price")
    pct = F.when(first != 0, (last - first).cast("double") / first.cast("double") * 100.0)
    return agg.select("product_id", "version_count", "first_price", "last_price", "price_changes", pct.alias("pct_change"))


# Reference SQL (DuckDB) for the two fixed dimensions.

CALENDAR_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
       monthname(d) AS month_name, CAST(weekofyear(d) AS SMALLINT) AS week, CAST(day(d) AS SMALLINT) AS day_of_month,
       CAST(dayofweek(d) AS SMALLINT) AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
"""

ORDER_STATUS_DIMENSION_SQL = """
SELECT CAST(status_sk AS SMALLINT) AS status_sk, status_code, is_open
FROM (VALUES (1, 'PENDING', true), (2, 'PROCESSING', true), (3, 'REPROCESSING', true), (4, 'COMPLETED', false))
  AS t(status_sk, status_code, is_open)
"""
