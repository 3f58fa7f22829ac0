"""Slice-by-slice and streaming application equal the one-pass load."""

import os

import pyarrow.parquet as pq
import pytest

from tidewater import jobs
from tidewater.plans import facts
from tidewater.sources.store import WarehouseStore
from tidewater.sources.tables import read_change_events, table_path
from tidewater.streaming import runner
from tidewater.streaming.apply import apply_slice

TABLES = {
    "dim_customer": ("dim_customer", ["customer_sk", "customer_id", "customer_name", "customer_address", "is_active",
                                      "valid_from", "valid_to", "is_current", "seq_from", "seq_to"]),
    "dim_product": ("dim_product", ["product_sk", "product_id", "product_name", "barcode", "unity_price", "is_active",
                                    "valid_from", "valid_to", "is_current", "seq_from", "seq_to"]),
    "fact_orders": ("fact_orders", facts.FACT_ORDER_COLUMNS),
    "fact_order_items": ("fact_order_items", facts.FACT_ITEM_COLUMNS),
    "pending_items": ("pending_items", facts.PENDING_COLUMNS),
}


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _assert_same(store, one_pass):
    for name, (attr, cols) in TABLES.items():
        assert _rows(store.read(name), cols) == _rows(getattr(one_pass, attr), cols), name
    assert store.read("rejects").count() == one_pass.rejects.count()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def log_case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, jobs.LogWarehouse.of(spark, root)


def test_slices_equal_one_pass(spark, log_case, scratch):
    root, one_pass = log_case
    counts = runner.incremental_batch_apply(spark, read_change_events(spark, root), n=4, store_root=f"{scratch}/store")
    rows = counts.orderBy("batch_no").collect()
    assert [r["batch_no"] for r in rows] == [1, 2, 3, 4]
    assert sum(r["records"] for r in rows) == one_pass.landed.count()
    store = WarehouseStore(spark, f"{scratch}/store")
    _assert_same(store, one_pass)
    assert rows[-1]["fact_order_rows"] == one_pass.fact_orders.count()
    before = store.newest()
    last_slice = one_pass.landed
    assert apply_slice(store, last_slice, batch_id=99) is None
    assert store.newest() == before


def _split_log(root, folder, parts):
    """Write the log as `parts` files in seq order, so a file stream sees several batches."""
    table = pq.read_table(table_path(root, "change_events")).sort_by("seq")
    size = -(-table.num_rows // parts)
    os.makedirs(folder)
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def test_stream_with_restarts_equals_one_pass(spark, log_case, scratch):
    root, one_pass = log_case
    source = _split_log(root, f"{scratch}/log", 3)
    counts = runner.resume_stream_after_stop(spark, source, f"{scratch}/store", f"{scratch}/ckpt")
    store = WarehouseStore(spark, f"{scratch}/store")
    _assert_same(store, one_pass)
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert got["fact_orders"] == one_pass.fact_orders.count()
    assert got["dim_date"] == 4018
    sizes = runner.pending_queue_sizes(store).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in sizes] == [0, 1, 2]
    assert sizes[-1]["pending_count"] == one_pass.pending_items.count()


def test_stream_continues_a_batch_loaded_store(spark, log_case, scratch):
    root, one_pass = log_case
    from pyspark.sql import functions as F

    from tidewater.plans.load import load_warehouse

    raw = read_change_events(spark, root)
    seqs = sorted(r["seq"] for r in one_pass.landed.select("seq").collect())
    middle = seqs[len(seqs) // 2]
    load_warehouse(spark, raw.filter(F.col("seq") <= middle), f"{scratch}/store")
    store = WarehouseStore(spark, f"{scratch}/store")
    apply_slice(store, raw.filter(F.col("seq") > middle), batch_id=1)
    _assert_same(store, one_pass)


@pytest.mark.parametrize("total,n", [(1, 1), (7, 3), (10, 10), (23, 4), (5, 8)])
def test_slice_bounds_are_consecutive_and_balanced(spark, total, n):
    landed = spark.createDataFrame([(s * 3 + 1,) for s in range(total)], "seq long")
    bounds = runner.slice_bounds(landed, n)
    sizes = [b[2] for b in bounds]
    assert sum(sizes) == total
    assert sizes == sorted(sizes, reverse=True) and max(sizes) - min(sizes) <= 1
    seqs = sorted(s * 3 + 1 for s in range(total))
    done = 0
    for (batch_no, last, records), want_no in zip(bounds, range(1, len(bounds) + 1)):
        done += records
        assert batch_no == want_no and last == seqs[done - 1]


def test_kafka_batches_take_the_log_layout(spark):
    import datetime as dt

    from tidewater.plans import decode
    from tidewater.sources.tables import CHANGE_EVENTS

    base = dt.datetime(2026, 3, 2)
    value = '{"before":null,"after":{"customer_id":7,"customer_name":"Made Up","is_active":true},"op":"c"}'
    # Kafka-shaped rows (key and value as bytes) made up for the test.
    rows = [("shopdb.public.customers", p, o, base + dt.timedelta(seconds=(o * 7 + p) % 5),
             b'{"customer_id":7}', value.encode()) for p in range(3) for o in range(4)]
    batch = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    changes = runner.kafka_batch_as_changes(batch, 300)
    assert [f.name for f in changes.schema.fields] == [f.name for f in CHANGE_EVENTS.fields]
    got = changes.collect()
    seqs = [r["seq"] for r in got]
    assert len(set(seqs)) == len(rows) and min(seqs) == 300
    order = sorted(got, key=lambda r: (r["ingest_ts"], r["log_partition"]))
    assert [r["seq"] for r in order] == sorted(seqs)
    assert decode.decode_customer_changes(changes).count() == len(rows)


def test_kafka_order_follows_its_customer(spark):
    import datetime as dt

    # Kafka-shaped rows made up for the test: the order's partition comes first.
    at = dt.datetime(2026, 3, 2)
    rows = [("shopdb.public.orders", 0, 0, at, b"{}", b"{}"), ("shopdb.public.customers", 1, 0, at, b"{}", b"{}")]
    batch = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    ordered = runner.kafka_batch_as_changes(batch, 0).orderBy("seq").collect()
    assert [r["topic"] for r in ordered] == ["shopdb.public.customers", "shopdb.public.orders"]


def customer_record(seq):
    import datetime as dt

    value = '{"after":{"customer_id":%d,"customer_name":"Made Up","is_active":true},"op":"c"}' % seq
    return (seq, "shopdb.public.customers", 0, '{"customer_id":%d}' % seq, value, dt.datetime(2026, 3, 2))


def test_new_stream_continues_a_filled_store(spark, scratch):
    from tidewater.sources.store import WarehouseStore
    from tidewater.sources.tables import CHANGE_EVENTS

    rows = lambda *seqs: spark.createDataFrame([customer_record(s) for s in seqs], CHANGE_EVENTS)
    store = WarehouseStore(spark, f"{scratch}/store")
    apply_slice(store, rows(1, 2), batch_id=1, stream="first")
    for batch, seq in enumerate((3, 4)):
        apply_slice(store, rows(2, seq), batch_id=batch, stream="second")
    assert apply_slice(store, rows(5), batch_id=1, stream="second") is None
    assert sorted(r["customer_id"] for r in store.read("dim_customer").collect()) == [1, 2, 3, 4]
    assert sorted(r["seq"] for r in store.read("change_log").collect()) == [1, 2, 3, 4]
    for batch in (2, 3):  # a record that the log has passed is kept apart, once
        apply_slice(store, rows(0, 1, 6), batch_id=batch, stream="second")
    assert [r["seq"] for r in store.read("late_changes").collect()] == [0]
    assert sorted(r["customer_id"] for r in store.read("dim_customer").collect()) == [1, 2, 3, 4, 6]
