"""Apply the change log to a stored warehouse one slice at a time.

`apply_slice` continues the stored warehouse with the records of one slice
(a micro-batch or a range of log positions), reading back only the stored
rows of the keys the slice touches and appending only rows that change:

- dimensions: the latest stored version of each touched key re-enters the
  type-2 rules as an opening (and closing) row, so a version opened earlier
  is closed by this slice;
- orders: new rows are resolved against the updated customer versions and
  appended to the accepted history; the order fact keeps the latest row;
- order lines: new item rows are resolved together with those waiting rows
  whose order or product this slice brings; stored lines of touched items
  compete with newly applied rows (highest seq wins, the first order stays),
  and stored lines of orders with new accepted rows take the order's latest
  status.

After the last slice every table equals the one-pass load, whatever the slice
boundaries. Slices must arrive in log order. Records that the store holds
already are ignored, so applying a slice twice changes nothing. Records that
come after the log has passed them can't be applied in order any more; they go
to the table late_changes. A slice's tables become visible together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import PositionSpace, default_chunks, rows_per_task, scan_last
from tidewater.plans import decode, dimensions, facts, warehouse
from tidewater.plans.dimensions import STATUSES, calendar_dimension, order_status_dimension
from tidewater.sources.store import CHANGE, Draft, WarehouseStore


def together(*steps: Callable[[], object]) -> list:
    """Results of independent steps whose Spark jobs run at the same time."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def late_records(draft: Draft, records: DataFrame, last_seq: int) -> DataFrame | None:
    """Records at or before last_seq that the stored log doesn't hold; None if there are no records that old.

    Only log parts that reach into the records' range of positions are read.
    """
    old = records.where(F.col("seq") <= last_seq)
    low, high = old.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return None
    parts = [part for part in draft.manifest["tables"]["change_log"] if part["low"] <= high and part["high"] >= low]
    known = draft.files("change_log", parts, None).select("seq").unionByName(draft.read("late_changes").select("seq"))
    return decode.land_changes(old).join(known, "seq", "left_anti")


def changed_versions(versions: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """New versions, and stored ones that have been closed since."""
    before = stored.select(key, F.col("seq_to").alias("_seq_to"), F.lit(True).alias("_stored"))
    found = versions.join(before, key, "left").where("_stored IS NULL OR NOT (_seq_to <=> seq_to)")
    return found.withColumn(CHANGE, F.when(F.col("_stored"), 0).otherwise(1)).drop("_seq_to", "_stored")


def changed(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows that aren't stored just so, noted as new unless their key is stored."""
    values = F.struct(*(c for c in rows.columns if c != key))
    before = stored.select(key, F.struct(*(F.col(c) for c in rows.columns if c != key)).alias("_before"))
    found = rows.withColumn("_now", values).join(before, key, "left").where("_before IS NULL OR NOT (_now <=> _before)")
    return found.withColumn(CHANGE, F.when(F.col("_before").isNull(), 1).otherwise(0)).drop("_now", "_before")


def changed_counts(latest: DataFrame, before: DataFrame, stored: DataFrame) -> DataFrame:
    """New totals of the groups that orders entered or left: latest and before hold the same orders' rows after and before a run."""
    moves = latest.select("delivery_date_sk", "status_sk", F.lit(1).alias("n")).unionByName(before.select("delivery_date_sk", "status_sk", F.lit(-1).alias("n")))
    moves = moves.groupBy("delivery_date_sk", "status_sk").agg(F.sum("n").alias("n")).where("n <> 0").withColumn("group_key", facts.count_key())
    total = moves.join(stored.select("group_key", F.col("order_count").alias("_old")), "group_key", "left").withColumn("order_count", F.coalesce("_old", F.lit(0)) + F.col("n"))
    change = F.when(F.col("order_count") == 0, -1).when(F.col("_old").isNull(), 1).otherwise(0)
    return total.withColumn(CHANGE, change).select("group_key", "delivery_date_sk", "status_sk", "order_count", CHANGE)


def marked(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows, noted as new unless their key is stored."""
    known = stored.select(key, F.lit(0).alias("_known"))
    return rows.join(known, key, "left").withColumn(CHANGE, F.coalesce("_known", F.lit(1))).drop("_known")


def apply_slice(store: WarehouseStore, records: DataFrame, prefix: str = decode.DEFAULT_PREFIX,
                batch_id: int | None = None, stream: str = "", offsets: dict | None = None,
                release: bool = True, stalled_after: dt.timedelta | None = None) -> dict | None:
    """Apply one slice of raw change records to the stored warehouse.

    Returns the run's manifest, or None when the slice held nothing new. With
    release=False readers keep the state they see until the run is released.
    With `stalled_after`, open orders without a change for longer are appended
    to the table stalled_orders; a store needs it from its first slice on.

    Batch ids count within `stream` (its checkpoint folder), and a batch is
    skipped only if the same stream has applied it. `offsets` is kept with the
    run, for sources that number records by partition.
    """
    spark, draft = store.spark, store.draft()
    last_seq = draft.manifest.get("last_seq")
    applied_batches = dict(draft.manifest.get("streams", {}))
    if batch_id is not None and batch_id <= applied_batches.get(stream, -1):
        if release:
            store.release(store.newest())  # if the run ended between its manifest and its release
        return None
    if last_seq is not None and (stalled_after is None) != ("arrived_until" not in draft.manifest):
        raise ValueError("stalled orders are watched from a store's first slice to its last, or never")
    late, fresh = None, records
    if last_seq is not None:
        late, fresh = late_records(draft, records, last_seq), records.where(F.col("seq") > last_seq)
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        # Staging tables are read by several steps of this slice only.
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    try:
        # The stored log is what later steps read, so the texts are never kept in memory.
        log = draft.append("change_log", decode.land_changes(fresh))
        bounds = log.agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.count("*").alias("n")).first()
        draft.added["change_log"] |= {"low": bounds["low"], "high": bounds["high"]}
        is_late = late is not None and not late.isEmpty()
        if is_late:
            draft.append("late_changes", late)
        if not bounds["n"] and not is_late:
            return None
        facts_of_run = {"batch_id": batch_id, "records": bounds["n"], "streams": applied_batches | ({stream: batch_id} if batch_id is not None else {}),
                        "offsets": offsets or draft.manifest.get("offsets", {})}
        if bounds["n"]:
            history = apply_records(draft, log, bounds, prefix, keep)
            if stalled_after is not None:
                facts_of_run["arrived_until"] = append_stalled(draft, history, log, stalled_after)
            facts_of_run["last_seq"] = bounds["high"]
        return draft.publish(release, **facts_of_run)
    finally:
        for df in kept:
            df.unpersist()


def apply_records(draft: Draft, log: DataFrame, bounds, prefix: str, keep) -> DataFrame:
    """Append what the landed records change in every other table, and return the accepted order rows."""
    spark = draft.spark
    small = bounds["n"] * 2 + draft.manifest["counts"].get("pending_items", 0) <= rows_per_task(spark)
    space = PositionSpace(bounds["low"], bounds["high"], 1 if small else default_chunks(spark), rows_per_task(spark))

    classified = keep(decode.typed_images(log, prefix))
    cust_ok, cust_bad = dimensions.split_customer_rows(keep(decode.decode_customer_changes(classified, prefix)))
    prod_ok, prod_bad = dimensions.split_product_rows(keep(decode.decode_product_changes(classified, prefix)))
    order_rows = keep(decode.decode_order_changes(classified, prefix))
    item_rows = keep(decode.decode_order_item_changes(classified, prefix)).select(*facts.ITEM_ROW_COLUMNS)
    early = draft.buckets_of({"dim_customer": (cust_ok, "customer_id"), "dim_product": (prod_ok, "product_id"),
                              "order_customers": (order_rows, "customer_id")})

    def append_versions(name: str, rows: DataFrame, build: Callable, columns: list[str], key: str) -> None:
        if early[name]:
            stored = draft.stage(draft.read(name, early[name]).join(rows.select(f"{key}_id").distinct(), f"{key}_id", "left_semi"))
            draft.append(name, changed_versions(build(rows, space, stored).select(*columns), stored, f"{key}_sk"))

    together(lambda: append_versions("dim_customer", cust_ok, dimensions.customer_dimension, dimensions.CUSTOMER_COLUMNS, "customer"),
             lambda: append_versions("dim_product", prod_ok, dimensions.product_dimension, dimensions.PRODUCT_COLUMNS, "product"))

    # Orders: resolve against the customers they name; append accepted rows.
    resolved = draft.stage(facts.resolve_orders(order_rows, draft.read("dim_customer", early["order_customers"]), space))
    new_history = facts.accepted_order_history(resolved)
    new_latest = draft.stage(facts.order_facts(new_history))
    reordered = draft.buckets_of({"orders": (new_latest, "order_id")})["orders"]
    order_rejects = facts.rejected_order_changes(resolved)
    before = draft.stage(draft.read("fact_orders", reordered).join(new_latest.select("order_id"), "order_id", "left_semi"))
    together(lambda: draft.append("fact_orders", changed(new_latest, before, "order_id")),
             lambda: draft.append("order_counts", changed_counts(new_latest, before, draft.read("order_counts"))),
             lambda: draft.append("order_history", new_history),
             lambda: draft.append("rejects", warehouse.rejects_table(classified, cust_bad, prod_bad, order_rejects, prefix)))

    # Order lines: new rows, and waiting ones whose order or product this slice brings.
    waiting = draft.read("pending_items").select(*facts.ITEM_ROW_COLUMNS)
    woken = draft.stage(waiting.join(new_latest.select("order_id"), "order_id", "left_semi").select(*facts.ITEM_ROW_COLUMNS).unionByName(
        waiting.join(prod_ok.select("product_id").distinct(), "product_id", "left_semi").select(*facts.ITEM_ROW_COLUMNS)).distinct())
    candidates = item_rows.unionByName(woken)
    needed = draft.buckets_of({"orders": (candidates, "order_id"), "products": (candidates, "product_id")})
    history = draft.read("order_history", needed["orders"]).join(candidates.select("order_id").distinct(), "order_id", "left_semi")
    applied, pending = facts.apply_items(candidates, history, draft.read("dim_product", needed["products"]), space)
    applied, pending = together(lambda: draft.stage(applied), lambda: draft.stage(pending.select(*facts.PENDING_STATE_COLUMNS)))
    released = woken.join(pending.select("seq"), "seq", "left_anti").select(*facts.ITEM_ROW_COLUMNS, F.lit(None).cast("string").alias("reason"))
    together(lambda: draft.append("pending_items", marked(pending, woken, "seq").unionByName(released.withColumn(CHANGE, F.lit(-1)))),
             lambda: apply_lines(draft, applied, new_latest, reordered))

    if "dim_date" not in draft.manifest["whole"]:
        draft.replace("dim_date", calendar_dimension(spark))
        draft.replace("dim_order_status", order_status_dimension(spark))
    return new_history


def append_stalled(draft: Draft, history: DataFrame, landed: DataFrame, after: dt.timedelta) -> str:
    """Append orders that stalled up to the last arrival of this slice, and return that arrival's time.

    An open order stalls when more than `after` passes between its accepted row
    and the next one. Records arrive in log order, so whether a row stalled is
    settled once that time has passed, and no later slice changes it.
    """
    until = landed.agg(F.max("ingest_ts")).first()[0]
    due = F.col("arrived_at") + F.lit(after)
    rows = history.join(landed.select("seq", F.col("ingest_ts").alias("arrived_at")), "seq").select("order_id", "seq", "status_sk", "arrived_at")
    rows = draft.stage(rows)
    waits = draft.read("order_waits")
    known = draft.manifest.get("arrived_until")
    open_waits = waits if known is None else waits.where(due >= F.lit(known).cast("timestamp_ntz"))  # the others have been judged
    candidates = open_waits.unionByName(rows)
    low, high, n = candidates.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    if n:
        space = PositionSpace(low, high, 1 if n <= rows_per_task(draft.spark) else default_chunks(draft.spark), rows_per_task(draft.spark))
        followed = scan_last(candidates, ["order_id"], [F.col("seq")], F.col("seq"), F.col("arrived_at"), "_next", space, reverse=True)
        stalled = followed.where(F.col("status_sk").isin([sk for sk, _, is_open in STATUSES if is_open]) & (F.coalesce("_next", F.lit(until)) > due))
        draft.append("stalled_orders", stalled.drop("_next"))
        last = rows.groupBy("order_id").agg(F.max(F.struct("seq", "status_sk", "arrived_at")).alias("last")).select("order_id", "last.*")
        draft.append("order_waits", changed(last, waits, "order_id"))
    return until.isoformat(sep=" ")


def apply_lines(draft: Draft, applied: DataFrame, new_latest: DataFrame, reordered: set[int]) -> None:
    """Append order lines that got a new row, or whose order got a new status."""
    touched = applied.select("order_item_id").distinct()
    lines = draft.read("order_lines", reordered).join(new_latest.select("order_id"), "order_id", "left_semi")
    recascade = draft.stage(lines.select("order_item_id").distinct())
    found = draft.buckets_of({"touched": (touched, "order_item_id"), "recascade": (recascade, "order_item_id")})
    buckets = found["touched"] | found["recascade"]
    if not buckets:
        return
    stored = draft.read("fact_order_items", buckets)
    again = stored.join(recascade, "order_item_id", "left_semi").join(touched, "order_item_id", "left_anti")
    prior, again = together(lambda: draft.stage(stored.join(touched, "order_item_id", "left_semi")), lambda: draft.stage(again))
    contenders = prior.select(
        "seq", "order_item_id", "order_id", F.lit(None).cast("bigint").alias("product_id"), "quantity",
        "updated_at", "applied_at", "product_sk", "unity_price", "customer_sk", "delivery_date_sk", "status_sk",
        F.lit(0).alias("_new")).unionByName(applied.withColumn("_new", F.lit(1)))
    values = [c for c in facts.APPLIED_COLUMNS if c not in ("order_item_id", "order_id")]
    per_item = draft.stage(contenders.groupBy("order_item_id").agg(
        F.max_by(F.struct(*values), "seq").alias("_w"),
        F.min_by("order_id", F.struct("_new", "applied_at", "seq")).alias("order_id"),
    ).select("order_item_id", "order_id", "_w.*"))
    needed = draft.buckets_of({"lines": (per_item, "order_id"), "again": (again, "order_id")})
    orders_now = draft.read("fact_orders", needed["lines"] | needed["again"])
    lines_now = facts.cascade_status(per_item, orders_now).unionByName(facts.cascade_status(again, orders_now))
    new_lines = per_item.join(prior.select("order_item_id"), "order_item_id", "left_anti").select("order_id", "order_item_id")
    together(lambda: draft.append("fact_order_items", changed(lines_now, prior.unionByName(again), "order_item_id")), lambda: draft.append("order_lines", new_lines))

