"""The whole batch load: raw change log in, complete warehouse out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.sequence import PositionSpace
from tidewater.plans import decode, warehouse
from tidewater.plans.dimensions import calendar_dimension, order_status_dimension
from tidewater.plans.facts import order_counts
from tidewater.sources.layout import LAYOUTS
from tidewater.sources.store import StoredTables, WarehouseStore

WAREHOUSE_TABLES = ["dim_date", "dim_order_status", "dim_customer", "dim_product", "fact_orders",
                    "fact_order_items", "pending_items", "rejects"]


def load_warehouse(spark: SparkSession, raw: DataFrame, out_root: str, prefix: str = decode.DEFAULT_PREFIX, **progress) -> DataFrame:
    """Land, decode, validate and load the whole log; publish all tables at once.

    In a store that has runs already, the new tables replace all others. Each step's output is written under the run's folder
    and read back, so later steps start from stored data (short lineage,
    recoverable after an executor loss). Returns one row per warehouse table
    with its row count. `progress` is kept with the run (see backfill).
    """
    store = WarehouseStore(spark, out_root)
    draft = store.draft(empty=True)
    log = draft.append("change_log", decode.land_changes(raw))
    space = PositionSpace.of(log)
    draft.added["change_log"] |= {"low": space.low, "high": space.high}
    staged: list[DataFrame] = []

    def materialize(df: DataFrame, name: str) -> DataFrame:
        # Warehouse tables that later steps read are written once, in dependency
        # order, and read back; decoded staging rows are only persisted.
        if name in LAYOUTS:
            return draft.append(name, df)
        staged.append(warehouse.persisted(df, name))
        return staged[-1]

    built = warehouse.build(log, space, prefix, materialize=materialize)
    draft.append("order_history", built.order_history)
    draft.append("order_counts", order_counts(built.fact_orders))
    lines = draft.append("fact_order_items", built.fact_order_items)
    draft.append("order_lines", lines.select("order_id", "order_item_id"))
    draft.append("pending_items", built.pending_items)
    draft.append("rejects", built.rejects)
    draft.replace("dim_date", calendar_dimension(spark))
    draft.replace("dim_order_status", order_status_dimension(spark))
    for df in staged:
        df.unpersist()
    empty = space.low == space.high and log.isEmpty()
    draft.publish(**progress, records=None, last_seq=None if empty else space.high)
    return table_sizes(store.tables())


def backfill(store: WarehouseStore, missed: DataFrame, prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Add records that the log has passed, such as those of a reader that failed, as if they had never been missing.

    Every record takes effect at its own position: histories get versions in
    their middle, refused orders are accepted, lines get the price of their
    time. As old records can change any later row, all tables are built anew
    from the stored log with the missed records and those in late_changes, and
    become visible together. Records that are stored already change nothing, so
    parts may come in any order or twice. Streams go on where they were. Stores
    that watch for stalled orders are refused.
    """
    newest = store.newest()
    if newest and "arrived_until" in newest:
        raise ValueError("alerts for stalled orders are never withdrawn, so a store that has them can't be backfilled")
    progress = {name: newest[name] for name in ("streams", "offsets") if name in newest} if newest else {}
    stored = store.tables(newest)
    columns = stored.read("change_log").columns
    log = reduce(DataFrame.unionByName, [stored.read("change_log"), stored.read("late_changes"), missed.select(*columns)])
    return load_warehouse(store.spark, log, store.root, prefix, **progress)


def table_sizes(tables: StoredTables) -> DataFrame:
    """One row per warehouse table with its row count, as kept with the run that wrote it last."""
    counts = tables.manifest["counts"]
    rows = [(name, counts.get(name, 0)) for name in WAREHOUSE_TABLES]
    return tables.spark.createDataFrame(rows, "table_name string, row_count bigint")
