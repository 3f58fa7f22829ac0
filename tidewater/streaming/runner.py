"""Structured Streaming drivers of the warehouse and streaming log counters."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.codec import is_json_object, timestamp_to_epoch_millis
from tidewater.operators.sequence import ranked_rows
from tidewater.plans import decode, exports, reports
from tidewater.plans.dimensions import STATUSES
from tidewater.plans.facts import PENDING_COLUMNS
from tidewater.plans.load import WAREHOUSE_TABLES, table_sizes
from tidewater.plans.quality import quality_suite_warehouse
from tidewater.plans.warehouse import checkpointed
from tidewater.sources.layout import LAYOUTS
from tidewater.sources.store import WarehouseStore
from tidewater.sources.tables import CHANGE_EVENTS
from tidewater.streaming.apply import apply_slice
from tidewater.streaming.offsets import unapplied, with_batch


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if "." in name and not any(ch in name for ch in "*?[{"):
        return f"{path.rstrip('/')[:-1]}[{name[-1]}]"
    return path


# Size of the files in a micro-batch whose number of files isn't given: 16 GB.
BATCH_BYTES = 16 * 2 ** 30


def read_change_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The change log as a stream of files, with the log's explicit schema.

    A micro-batch has a fixed cost whatever it holds. With files_per_trigger=None
    it takes files up to BATCH_BYTES, so a log in many files needs no more batches
    than the same log in one.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(CHANGE_EVENTS).option(*limit).parquet(stream_path(path))


def kafka_change_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                        starting_offsets: str = "earliest") -> DataFrame:
    """The change topics read from Kafka from the earliest offset on first start.

    Needs Spark's Kafka connector on the classpath. Each micro-batch is turned
    into the change log's layout by `kafka_batch_as_changes`.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())


def kafka_batch_as_changes(batch: DataFrame, first_position: int, prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """One micro-batch of Kafka records in the change log's layout.

    Kafka orders records only within a partition, so the batch's records are
    ranked by time, then by table (customers and products before the orders and
    lines that name them), partition and offset. Positions start at
    first_position, the one after the store's last, so a batch that is replayed
    before it was applied gets the same positions again.
    """
    rank = F.array_position(F.array(*(F.lit(decode.topic(t, prefix)) for t in ("customers", "products", "orders", "order_items"))), F.col("topic"))
    rows = batch.select(
        "topic", F.col("partition").alias("log_partition"), "offset", "timestamp", rank.alias("_table"),
        F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("value"))
    ranked, held = ranked_rows(rows, ["timestamp", "_table", "topic", "log_partition", "offset"])
    changes = ranked.select(
        (F.lit(first_position).cast("long") + F.col("_rank")).alias("seq"), "topic",
        "log_partition", "record_key", "value", F.col("timestamp").cast("timestamp_ntz").alias("ingest_ts"))
    # The caller unpersists the returned batch once it has been applied.
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    changes.count()
    held.unpersist()
    return changes


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop the stream at a chosen point."""


def run_warehouse_stream(spark: SparkSession, source: str | None, store_root: str, checkpoint: str,
                         files_per_trigger: int | None = 1, stalled_after: dt.timedelta | None = None,
                         stop: Callable[[int, str], bool] | None = None, stream: DataFrame | None = None,
                         prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> WarehouseStore:
    """Apply every available micro-batch of the change log to the store, then return.

    Each batch is applied once: the store's manifest records the last batch of
    every stream (by checkpoint), so a batch replayed after a restart is skipped
    and a new stream can carry on a store that others have filled.
    `stop(batch_id, phase)` may end the run before ("before") or after
    ("after") a batch's tables are published, as a stop or crash would.
    `stream` replaces the file source (for example `kafka_change_stream`),
    with `prepare` (for example `kafka_batch_as_changes`) turning each of its
    micro-batches into the change log's layout, given the next free position.
    The store remembers the offsets applied, so a new stream may start at the
    earliest record without loading anything twice.
    """
    store = WarehouseStore(spark, store_root)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        if stop and stop(batch_id, "before"):
            raise StopRequested(f"stopped during batch {batch_id}")
        offsets = None
        if prepare is not None:
            newest = store.newest() or {}
            applied = newest.get("offsets", {})
            offsets = with_batch(applied, df, continues=checkpoint in newest.get("streams", {}))
            df = prepare(unapplied(df, applied), (newest.get("last_seq") or -1) + 1)
        apply_slice(store, df, batch_id=batch_id, stream=checkpoint, offsets=offsets, stalled_after=stalled_after)
        if prepare is not None:
            df.unpersist()
        if stop and stop(batch_id, "after"):
            raise StopRequested(f"stopped after batch {batch_id}")

    source_stream = stream if stream is not None else read_change_stream(spark, source, files_per_trigger)
    query = (source_stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def _scratch(spark: SparkSession, label: str) -> str:
    from tidewater.session import ensure_checkpoint_dir
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def run_stream_to_new_store(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> WarehouseStore:
    """Stream the log into a fresh store under the checkpoint folder and return the store."""
    base = _scratch(spark, "stream-store")
    return run_warehouse_stream(spark, source, f"{base}/store", f"{base}/checkpoint", files_per_trigger)


def stream_warehouse_apply(spark: SparkSession, source: str, store_root: str | None = None,
                           checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the log into a warehouse store; one row per table with its row count."""
    base = _scratch(spark, "stream-warehouse")
    store = run_warehouse_stream(spark, source, store_root or f"{base}/store", checkpoint or f"{base}/checkpoint",
                                 files_per_trigger)
    return table_sizes(store.tables())


def resume_stream_after_stop(spark: SparkSession, source: str, store_root: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the log with a crash inside the first batch and a stop right after it, restarting each time.

    The first attempt dies before the first batch's writes are visible; the
    second publishes that batch and stops before its offsets are committed;
    the third replays it (skipped as already applied) and runs to the end.
    """
    base = _scratch(spark, "stream-resume")
    store_root, checkpoint = store_root or f"{base}/store", checkpoint or f"{base}/checkpoint"
    plans = [lambda b, phase: b == 0 and phase == "before", lambda b, phase: b == 0 and phase == "after", None]
    for stop in plans:
        try:
            store = run_warehouse_stream(spark, source, store_root, checkpoint, files_per_trigger, stop=stop)
        except Exception as err:
            if "StopRequested" not in str(err) and not isinstance(err, StopRequested):
                raise
    return table_sizes(store.tables())


def stream_pending_items(spark: SparkSession, source: str, store_root: str | None = None,
                         checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """The durable queue of item changes still waiting for a parent, after the whole stream."""
    base = _scratch(spark, "stream-pending")
    store = run_warehouse_stream(spark, source, store_root or f"{base}/store", checkpoint or f"{base}/checkpoint",
                                 files_per_trigger)
    return store.read("pending_items").select(*PENDING_COLUMNS)


def pending_queue_sizes(store: WarehouseStore) -> DataFrame:
    """Queue size after every applied batch, as kept with the store's runs."""
    return store.history().select("batch_id", "last_seq", F.coalesce(F.col("counts")["pending_items"], F.lit(0)).alias("pending_count"))


def stream_orders_by_date_status(spark: SparkSession, source: str, store_root: str | None = None,
                                 checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """The open-orders report from counts that every applied batch keeps current; the final report."""
    base = _scratch(spark, "stream-report")
    store = run_warehouse_stream(spark, source, store_root or f"{base}/store", checkpoint or f"{base}/checkpoint",
                                 files_per_trigger)
    return reports.order_counts_report(store.read("order_counts"))


def stream_stalled_orders(spark: SparkSession, source: str, days: int = 7, store_root: str | None = None,
                          checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the log and alert for every open order without an accepted change for more than `days` days."""
    base, after = _scratch(spark, "stream-stalled"), dt.timedelta(days=days)
    store = run_warehouse_stream(spark, source, store_root or f"{base}/store", checkpoint or f"{base}/checkpoint",
                                 files_per_trigger, stalled_after=after)
    status = F.element_at(F.create_map(*(F.lit(v) for sk, code, _ in STATUSES for v in (sk, code))), F.col("status_sk").cast("int"))
    return store.read("stalled_orders").select("seq", "order_id", status.alias("status"), F.col("arrived_at").alias("stalled_since"),
                                               (F.col("arrived_at") + F.lit(after)).alias("alerted_at"))


def _source_rows(df: DataFrame, prefix: str) -> DataFrame:
    return df.filter(F.col("topic").isin(*[decode.topic(t, prefix) for t in decode.SOURCE_TABLES]))


COUNTED = "seq long, topic string, op string, batch long"


def change_counts_by_topic_op(spark: SparkSession, source: str, output: str | None = None,
                              checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Count records per (topic, op) while reading the log as a stream.

    Every record counts once, however late it arrives: a batch is compared with
    the records counted before within its own range of positions. Counted records
    are kept under `output` by batch; a replayed batch replaces its own, and a
    restart resumes from the checkpoint.
    """
    base = _scratch(spark, "stream-counts")
    output, checkpoint = output or f"{base}/counts", checkpoint or f"{base}/checkpoint"
    spark.createDataFrame([], COUNTED).write.mode("append").partitionBy("batch").parquet(output)
    counted = lambda: spark.read.schema(COUNTED).parquet(output)
    op = F.variant_get(F.try_parse_json("value"), "$.op", "variant")
    is_text = is_json_object(F.col("value")) & (F.schema_of_variant(op) == "STRING")

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "topic", F.when(is_text, F.from_json("value", "op string").getField("op")).alias("op")).distinct()
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        known = counted().where((F.col("batch") < batch_id) & F.col("seq").between(low, high)).select("seq")
        rows.join(known, "seq", "left_anti").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (read_change_stream(spark, source, files_per_trigger).writeStream.foreachBatch(count)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return counted().groupBy("topic", "op").agg(F.count("*").alias("record_count"))


def approx_changed_keys_per_day(spark: SparkSession, source: str, output: str | None = None,
                                checkpoint: str | None = None, rsd: float = 0.01,
                                prefix: str = decode.DEFAULT_PREFIX, files_per_trigger: int | None = 1) -> DataFrame:
    """Streaming HyperLogLog++ estimate of distinct changed rows per (day, topic).

    Copies and re-sends carry the same record_key, so the sketch counts them
    once without any deduplication state.
    """
    base = _scratch(spark, "stream-keys")
    output, checkpoint = output or f"{base}/keys", checkpoint or f"{base}/checkpoint"
    rows = _source_rows(read_change_stream(spark, source, files_per_trigger), prefix).filter(F.col("value").isNotNull())
    est = rows.groupBy(F.to_date("ingest_ts").alias("day"), "topic").agg(
        F.approx_count_distinct("record_key", rsd).cast("double").alias("distinct_keys"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (est.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(output)


def slice_bounds(landed: DataFrame, n: int) -> list[tuple[int, int, int]]:
    """Cut the distinct log positions into n consecutive slices of near-equal size.

    Earlier slices take the extra records. Positions are ranked with
    `ranked_rows` (no single-partition sort); only the partition counts and
    the n slice ends reach the driver. Returns (batch_no, last_seq, records)
    per non-empty slice.
    """
    total = landed.count()
    if total == 0 or n <= 0:
        return []
    ranked, held = ranked_rows(landed.select("seq"), ["seq"])
    try:
        base, extra = divmod(total, n)
        cut = (base + 1) * extra
        idx = F.col("_rank")
        slice_no = F.when(idx < cut, (idx / (base + 1)).cast("int") + 1).otherwise(
            ((idx - cut) / F.lit(max(base, 1))).cast("int") + extra + 1)
        ends = ranked.groupBy(slice_no.alias("b")).agg(F.max("seq").alias("last"), F.count(F.lit(1)).alias("n")).collect()
        return sorted((int(r["b"]), int(r["last"]), int(r["n"])) for r in ends)
    finally:
        held.unpersist()


def log_slices(raw: DataFrame, n: int) -> Iterator[tuple[int, int, int, DataFrame]]:
    """(number, last_seq, records, rows) of n consecutive slices of the log; copies stay with their record."""
    landed = checkpointed(decode.land_changes(raw), "change_log")
    previous = None
    for number, last, records in slice_bounds(landed, n):
        rows = landed.where(F.col("seq") <= last)
        yield number, last, records, rows if previous is None else rows.where(F.col("seq") > previous)
        previous = last


def apply_in_slices(store: WarehouseStore, raw: DataFrame, n: int) -> None:
    """Apply the log in n consecutive slices, each as a run of its own."""
    for number, _, _, rows in log_slices(raw, n):
        apply_slice(store, rows, batch_id=number)


def incremental_batch_apply(spark: SparkSession, raw: DataFrame, n: int = 10, store_root: str | None = None) -> DataFrame:
    """Apply the log to a new stored warehouse in n consecutive slices; one row per slice."""
    store = WarehouseStore(spark, store_root or _scratch(spark, "incremental"))
    apply_in_slices(store, raw, n)
    count = lambda table: F.coalesce(F.col("counts")[table], F.lit(0))
    return store.history().select(F.col("batch_id").cast("int").alias("batch_no"), "last_seq", "records",
                                  count("fact_orders").alias("fact_order_rows"), count("pending_items").alias("pending_items"))


# Tables whose changes other systems follow, with their row keys.
FEED_KEYS = {name: LAYOUTS[name].row_key for name in ("dim_customer", "dim_product", "fact_orders", "fact_order_items")}


def warehouse_change_feed(store: WarehouseStore, after: int = 0) -> DataFrame:
    """Rows that each run after the given one added or changed: run_no, table_name, row_key and change.

    `store.changes(table_name)` has them with all their columns.
    """
    feeds = [store.changes(name, after).select(F.col("run_no").cast("int").alias("run_no"), F.lit(name).alias("table_name"),
                                               F.col(key).alias("row_key"), "change") for name, key in FEED_KEYS.items()]
    return reduce(DataFrame.unionByName, feeds)


def warehouse_table_history(store: WarehouseStore) -> DataFrame:
    """Rows of every warehouse table after each run, and by how many they grew, from the counts kept with the runs."""
    tables = F.array(*map(F.lit, WAREHOUSE_TABLES))
    rows = store.history().select("number", "last_seq", "counts", F.explode(tables).alias("table_name"))
    rows = rows.select(F.col("number").alias("run_no"), "table_name", "last_seq", F.coalesce(F.col("counts")[F.col("table_name")], F.lit(0)).alias("row_count"))
    before = rows.select((F.col("run_no") + 1).alias("run_no"), "table_name", F.col("row_count").alias("before"))
    return rows.join(before, ["run_no", "table_name"], "left").select(
        "run_no", "table_name", "last_seq", "row_count", (F.col("row_count") - F.coalesce("before", F.lit(0))).alias("growth"))


def publish_if_checks_pass(store: WarehouseStore, raw: DataFrame, n: int = 10) -> DataFrame:
    """Apply the log in n slices; readers see a slice's state only if all warehouse checks pass on the stored tables.

    The next slice builds on the newest state in any case. The names of failed
    checks are kept with each run (`store.verdicts()`).
    """
    rows, readable = [], None
    for number, last, _, part in log_slices(raw, n):
        run = apply_slice(store, part, batch_id=number, release=False)
        verdicts = quality_suite_warehouse(store.tables(run)).where("NOT success").collect()
        failed = sorted(f"{row['table_name']}.{row['column_name']} {row['check_name']}" for row in verdicts)
        store.judge(run, failed)
        if not failed:
            store.release(run)
            readable = last
        rows.append((number, last, len(failed), not failed, readable))
    return store.spark.createDataFrame(rows, "run_no int, last_seq bigint, failed_checks int, published boolean, readable_seq bigint")


def continue_warehouse(store: WarehouseStore, source: str, checkpoint: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Carry on a filled warehouse with a new stream from the log's earliest record.

    One row per warehouse table with its row count before and after.
    """
    before = table_sizes(store.tables()).withColumnRenamed("row_count", "loaded_rows")
    run_warehouse_stream(store.spark, source, store.root, checkpoint, files_per_trigger)
    return before.join(table_sizes(store.tables()), "table_name")


# Records in a file of a replayed log.
REPLAY_FILE_ROWS = 1_000_000


def replay_log(raw: DataFrame, n: int, folder: str) -> int:
    """Write the log as n consecutive deliveries for a file stream; returns the files per delivery.

    Every slice has the same number of files, and files of later slices are
    newer, so a stream that takes so many files at a time gets slice by slice.
    """
    files = None
    for _, _, records, rows in log_slices(raw, n):
        files = files or -(-records // REPLAY_FILE_ROWS)
        rows.repartition(files).write.mode("append").parquet(folder)
    return files or 1


REJECT_REASONS = ["malformed", "missing_key", "unknown_customer", "unknown_status", "date_out_of_range"]


def rejects_per_batch(store: WarehouseStore) -> DataFrame:
    """Every rejected record with the number of the run that judged it; rows refused by a dimension are constraint violations."""
    reason = F.when(F.col("reason").isin(REJECT_REASONS), F.col("reason")).otherwise("constraint_violation")
    return store.tables().read("rejects", with_run=True).select(F.col("run_no").cast("int").alias("batch_no"), "seq", "topic", reason.alias("reason"))


def stream_rejects_per_batch(spark: SparkSession, raw: DataFrame, n: int = 10, store_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the log in n micro-batches into a new store, and list what each of them rejected."""
    base = _scratch(spark, "stream-rejects")
    files = replay_log(raw, n, f"{base}/log")
    return rejects_per_batch(run_warehouse_stream(spark, f"{base}/log", store_root or f"{base}/store", checkpoint or f"{base}/checkpoint", files))


def _envelopes(changes: DataFrame, base_seq: int, ts: dt.datetime, prefix: str) -> DataFrame:
    """Change records in the log's own layout from (source_table, entity_id, op, before, after) rows."""
    rank = F.when(F.col("source_table") == "customers", 0).when(F.col("source_table") == "products", 1).when(
        F.col("source_table") == "orders", 2).otherwise(3)
    seq = F.lit(base_seq) + rank.cast("long") * F.lit(2 ** 50) + F.col("entity_id")
    ms = timestamp_to_epoch_millis(F.lit(ts).cast("timestamp_ntz"))
    value = F.concat(F.lit('{"before":'), F.coalesce(F.col("before"), F.lit("null")), F.lit(',"after":'),
                     F.coalesce(F.col("after"), F.lit("null")), F.lit(',"source":{"ts_ms":'), ms.cast("string"),
                     F.lit('},"op":"'), F.col("op"), F.lit('"}'))
    return changes.select(
        seq.alias("seq"), F.concat(F.lit(prefix + "."), F.col("source_table")).alias("topic"),
        F.lit(0).alias("log_partition"), F.to_json(F.struct(F.col("entity_id").alias("id"))).alias("record_key"),
        value.alias("value"), F.lit(ts).cast("timestamp_ntz").alias("ingest_ts"))


def bootstrap_from_export_then_stream(spark: SparkSession, raw: DataFrame, export_tables: dict[str, DataFrame],
                                      at: dt.datetime | None = None, store_root: str | None = None,
                                      prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Seed the store from one full export, then apply only the records committed after it.

    The export becomes snapshot-read records placed before every later record
    (customers, products, orders, then items); the log records whose source
    commit is after the export time follow. One row per table with its count.
    """
    at = exports.export_time(export_tables["customers"], at, latest=False)
    store = WarehouseStore(spark, store_root or _scratch(spark, "bootstrap"))
    later = _committed_after(raw, at)
    first = later.agg(F.min("seq")).first()[0] or 0
    snap = exports.snapshot_load_changes(export_tables, at).select(
        "source_table", "entity_id", "op", F.lit(None).cast("string").alias("before"), F.col("image").alias("after"))
    apply_slice(store, _envelopes(snap, first - 5 * 2 ** 50, at, prefix), batch_id=0)
    apply_slice(store, later, batch_id=1)
    return table_sizes(store.tables())


def _committed_after(raw: DataFrame, at: dt.datetime) -> DataFrame:
    at_ms = timestamp_to_epoch_millis(F.lit(at).cast("timestamp_ntz"))
    ts_ms = F.when(is_json_object(F.col("value")),
                   F.from_json("value", "source struct<ts_ms: bigint>").getField("source").getField("ts_ms"))
    keep = F.coalesce(ts_ms > at_ms, F.col("ingest_ts") > F.lit(at).cast("timestamp_ntz"))
    return raw.filter(keep)


def warehouse_refresh_from_export_diff(spark: SparkSession, export_tables: dict[str, DataFrame],
                                       old: dt.datetime | None = None, new: dt.datetime | None = None,
                                       store_root: str | None = None, prefix: str = decode.DEFAULT_PREFIX) -> DataFrame:
    """Seed the store from the older export, then refresh it with the net changes to the newer one.

    Only net changes are visible this way: several updates between the
    exports arrive as one update. One row per table with its count.
    """
    old = exports.export_time(export_tables["customers"], old, latest=False)
    new = exports.export_time(export_tables["customers"], new, latest=True)
    store = WarehouseStore(spark, store_root or _scratch(spark, "refresh"))
    snap = exports.snapshot_load_changes(export_tables, old).select(
        "source_table", "entity_id", "op", F.lit(None).cast("string").alias("before"), F.col("image").alias("after"))
    apply_slice(store, _envelopes(snap, 0, old, prefix), batch_id=0)
    diff = exports.diff_export_changes(export_tables, old, new)
    apply_slice(store, _envelopes(diff, 10 * 2 ** 50, new, prefix), batch_id=1)
    return table_sizes(store.tables())
