"""The whole warehouse as one set of DataFrames built from a landed change log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import PositionSpace
from tidewater.plans import decode, dimensions, facts

REJECT_COLUMNS = ["seq", "topic", "reason", "entity_id"]


@dataclass
class Built:
    """Warehouse tables and the intermediate tables other jobs read."""

    dim_customer: DataFrame
    dim_product: DataFrame
    order_history: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    pending_items: DataFrame
    rejects: DataFrame
    order_rejects: DataFrame


Materialize = Callable[[DataFrame, str], DataFrame]


def lazy(df: DataFrame, name: str) -> DataFrame:
    """Keep a table as a lazy plan."""
    return df


def persisted(df: DataFrame, name: str) -> DataFrame:
    """Keep a table in executor memory (spilling to disk) once the first job computes it.

    Later steps reuse it without recomputation; if an executor is lost, Spark
    recomputes the lost blocks from the table's lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def checkpointed(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's reliable checkpoint folder and read it from there.

    This cuts the lineage of tables that several later steps read, so they are
    computed once and survive the loss of the executors that computed them.
    The input is persisted while the checkpoint is written, so it is computed
    once rather than once for the job and again for the write.
    """
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def build(landed: DataFrame, space: PositionSpace | None = None, prefix: str = decode.DEFAULT_PREFIX,
          materialize: Materialize = lazy) -> Built:
    """Build every warehouse table from a landed (copy-free) change log.

    `materialize` is applied to each table that later steps read more than
    once: `lazy` keeps one plan, `checkpointed` or a table writer computes each
    step once.
    """
    space = space or PositionSpace.of(landed)
    landed = materialize(decode.typed_images(landed, prefix), "classified")
    cust_ok, cust_bad = dimensions.split_customer_rows(
        materialize(decode.decode_customer_changes(landed, prefix), "customer_changes"))
    prod_ok, prod_bad = dimensions.split_product_rows(
        materialize(decode.decode_product_changes(landed, prefix), "product_changes"))
    dim_customer = materialize(dimensions.customer_dimension(cust_ok, space).select(*dimensions.CUSTOMER_COLUMNS),
                               "dim_customer")
    dim_product = materialize(dimensions.product_dimension(prod_ok, space).select(*dimensions.PRODUCT_COLUMNS),
                              "dim_product")
    order_rows = materialize(decode.decode_order_changes(landed, prefix), "order_changes")
    resolved = materialize(facts.resolve_orders(order_rows, dim_customer, space), "resolved_orders")
    history = facts.accepted_order_history(resolved)
    fact_orders = materialize(facts.order_facts(history), "fact_orders")
    item_rows = materialize(decode.decode_order_item_changes(landed, prefix), "item_changes")
    applied, pending = facts.apply_items(item_rows, history, dim_product, space)
    applied = materialize(applied, "applied_items")
    fact_items = facts.item_facts(applied, fact_orders)
    order_rejects = facts.rejected_order_changes(resolved)
    rejects = rejects_table(landed, cust_bad, prod_bad, order_rejects, prefix)
    return Built(dim_customer, dim_product, history, fact_orders, fact_items, pending, rejects, order_rejects)


def rejects_table(classified: DataFrame, cust_bad: DataFrame, prod_bad: DataFrame, order_rejects: DataFrame,
                  prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Records the load refuses: unreadable ones, refused orders and invalid dimension rows.

    Tombstones, unsupported operations, unknown topics and records without a
    usable image are skipped without a trace, as at the source.
    """
    unreadable = classified.filter(F.col("reason").isin("malformed", "missing_key"))
    unreadable = unreadable.select("seq", "topic", "reason", F.lit(None).cast("bigint").alias("entity_id"))
    cust = cust_bad.select("seq", F.lit(decode.topic("customers", prefix)).alias("topic"), "reason",
                           F.col("customer_id").alias("entity_id"))
    prod = prod_bad.select("seq", F.lit(decode.topic("products", prefix)).alias("topic"), "reason",
                           F.col("product_id").alias("entity_id"))
    orders = order_rejects.select("seq", F.lit(decode.topic("orders", prefix)).alias("topic"), "reason",
                                  F.col("order_id").alias("entity_id"))
    return unreadable.unionByName(cust).unionByName(prod).unionByName(orders)
