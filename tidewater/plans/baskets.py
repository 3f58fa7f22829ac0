"""Products that are ordered together, from one full export of the order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.exports import at_export, export_time
from tidewater.plans.warehouse import checkpointed

# At most so many of the largest orders are counted without forming their pairs.
SET_ASIDE = 100


def products_ordered_together(items: DataFrame, at: dt.datetime | None = None, min_orders: int = 5) -> DataFrame:
    """Pairs of products that at least min_orders orders contain together, with their lift.

    An order counts a product once; lines without an order or a product are left
    out. lift compares the orders with both products with those expected if
    products were ordered independently.

    A standing order of thousands of products has millions of pairs, most of them
    found nowhere else. A pair in min_orders orders is in at least one order besides
    the min_orders - 1 largest, so pairs are formed from the other orders only and
    then looked up in the largest.
    """
    if min_orders < 1:
        raise ValueError(f"min_orders must be at least 1, got {min_orders}")
    lines = at_export(items, export_time(items, at)).where("order_id IS NOT NULL AND product_id IS NOT NULL")
    lines = checkpointed(lines.select("order_id", "product_id").distinct(), "order_products")
    n_orders = lines.agg(F.count_distinct("order_id")).first()[0]
    largest = lines.groupBy("order_id").count().orderBy(F.desc("count"), "order_id").limit(min(min_orders - 1, SET_ASIDE)).select("order_id", F.lit(True).alias("is_large"))
    sized = lines.join(F.broadcast(largest), "order_id", "left")
    products = checkpointed(sized.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.collect_list(F.when(F.col("is_large"), F.col("order_id"))).alias("large")).where(F.col("orders") >= min_orders), "products")

    # Products in too few orders can't be in a pair.
    usual = sized.where("is_large IS NULL").join(products.select("product_id"), "product_id", "left_semi")
    pairs = usual.select("order_id", F.col("product_id").alias("product_a")).join(usual.select("order_id", F.col("product_id").alias("product_b")), "order_id")
    pairs = pairs.where("product_a < product_b").groupBy("product_a", "product_b").count()
    side = lambda s: products.select(F.col("product_id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}"), F.col("large").alias(f"large_{s}"))
    both = pairs.join(side("a"), "product_a").join(side("b"), "product_b")
    order_count = F.col("count") + F.size(F.array_intersect("large_a", "large_b"))
    lift = F.col("order_count") * F.lit(float(n_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.withColumn("order_count", order_count).where(F.col("order_count") >= min_orders).select(
        "product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT order_id, product_id FROM order_item_exports
  WHERE exported_at = (SELECT max(exported_at) FROM order_item_exports) AND order_id IS NOT NULL AND product_id IS NOT NULL
),
p AS (SELECT product_id, count(*) AS orders FROM l GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count, any_value(pa.orders) AS orders_a,
       any_value(pb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM l)::DOUBLE / (any_value(pa.orders)::DOUBLE * any_value(pb.orders)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN p pa ON pa.product_id = a.product_id JOIN p pb ON pb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 5
"""
