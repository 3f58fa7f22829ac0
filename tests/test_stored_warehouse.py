"""Reports, checks, publication and continued streams over a stored warehouse, and log audits, against plain versions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import rules_model as model
from tidewater import jobs
from tidewater.plans import quality, reports
from tidewater.plans.load import backfill, load_warehouse
from tidewater.sources.store import MAX_PARTS, WarehouseStore, first_to_merge
from tidewater.sources.tables import CHANGE_EVENTS, read_change_events, table_path
from tidewater.streaming import runner
from tidewater.streaming.apply import apply_slice
from tidewater.streaming.offsets import unapplied, with_batch


@pytest.fixture(scope="module")
def filled(spark, odd_root, tmp_path_factory):
    """A stored warehouse of the whole odd log, and the tables built from the log in one go."""
    root = str(tmp_path_factory.mktemp("filled"))
    load_warehouse(spark, read_change_events(spark, odd_root), root)
    return WarehouseStore(spark, root), jobs.LogWarehouse.of(spark, odd_root)


def test_report_pack_equals_the_reports(filled):
    store, w = filled
    want = {
        "orders_by_delivery_date_status": reports.orders_by_delivery_date_status(w.fact_orders),
        "top_delivery_dates": reports.top_delivery_dates(w.fact_orders),
        "pending_items_by_product": reports.pending_items_by_product(w.fact_order_items, w.dim_product),
        "top_customers": reports.top_customers(w.fact_orders, w.dim_customer),
    }
    found = defaultdict(dict)
    pack = reports.report_pack(store.tables())
    for row in pack.collect():
        found[row["report"]][row["position"]] = json.loads(row["record"])
    for name, report in want.items():
        assert [found[name][i + 1] for i in range(len(found[name]))] == [row.asDict() for row in report.collect()]


def test_report_pack_refuses_bad_parameters(spark, odd_root):
    for bad in ({"status": "shipped"}, {"limit": 0}, {"limit": 101}):
        with pytest.raises(ValueError):
            jobs.report_pack_from_stored_warehouse(spark, odd_root, **bad)


def test_checks_of_stored_tables(filled):
    store, w = filled
    rows = lambda tables: sorted(map(tuple, quality.quality_suite_warehouse(tables).collect()))
    assert rows(store.tables()) == rows(w.quality_tables()) and len(rows(store.tables())) == 12


def customer(seq, name="Made Up", key=None, op="c"):
    """A customer record made up for the tests."""
    image = json.dumps({"customer_id": seq if key is None else key, "customer_name": name, "is_active": True})
    return (seq, "shopdb.public.customers", 0, "{}", '{"after":%s,"op":"%s"}' % (image, op), dt.datetime(2026, 3, 2))


def product(seq, price):
    """A product record made up for the tests."""
    image = json.dumps({"product_id": seq, "product_name": "Made Up", "barcode": "1", "unity_price": price})
    return (seq, "shopdb.public.products", 0, "{}", '{"after":%s,"op":"c"}' % image, dt.datetime(2026, 3, 2))


def test_readers_keep_the_last_state_that_passed(spark, scratch):
    log = spark.createDataFrame([product(1, 5), product(2, -1), *(product(i, 5) for i in range(3, 103))], CHANGE_EVENTS)
    store = WarehouseStore(spark, f"{scratch}/store")
    seen = []
    for last in (1, 2, 102):
        run = apply_slice(store, log.where(F.col("seq") <= last), release=False)
        if quality.quality_suite_warehouse(store.tables(run)).where("NOT success").isEmpty():
            store.release(run)
        seen.append(store.read("dim_product").count())
    assert seen == [1, 1, 102]
    found = runner.publish_if_checks_pass(WarehouseStore(spark, f"{scratch}/other"), log.where("seq <= 2"), n=2)
    assert list(map(tuple, found.orderBy("run_no").collect())) == [(1, 1, 0, True, 1), (2, 2, 1, False, 1)]
    verdicts = WarehouseStore(spark, f"{scratch}/other").verdicts().orderBy("number").collect()
    assert [row["failed_checks"] for row in verdicts] == [[], ["dim_product.unity_price between"]]


def test_small_runs_write_little_and_parts_stay_few(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/store")
    draft = store.draft()
    draft.append("fact_orders", spark.range(5000).selectExpr("id AS order_id", *(f"CAST(null AS {t}) {c}" for c, t in (
        ("customer_sk", "bigint"), ("order_date_sk", "int"), ("delivery_date_sk", "int"))), "CAST(1 AS smallint) status_sk", "CAST(null AS timestamp_ntz) updated_at", "id AS seq"))
    draft.publish()
    first = store.read("fact_orders")
    for number in range(2, 14):
        draft = store.draft()
        draft.append("fact_orders", first.where("order_id < 3").withColumns({"status_sk": F.lit(number).cast("short"), "_tw_change": F.lit(0)}))
        run = draft.publish()
        assert [part["rows"] for part in run["tables"]["fact_orders"]][0] == 5000 and len(run["tables"]["fact_orders"]) <= MAX_PARTS
        assert draft.added["fact_orders"]["rows"] == 3 and run["counts"]["fact_orders"] == 5000
    assert {tuple(r) for r in store.read("fact_orders").groupBy("status_sk").count().collect()} == {(1, 4997), (13, 3)}


def test_parts_are_merged_from_the_first_of_like_size():
    assert first_to_merge([1000, 10, 10, 10]) == 1
    assert first_to_merge([1000, 400, 30, 9, 1]) == 3
    assert first_to_merge([5, 5]) == 0


def test_new_stream_adds_only_what_is_new(spark, odd_root, filled, scratch):
    found = jobs.continue_warehouse_from_new_stream(spark, odd_root, store_root=f"{scratch}/store", checkpoint=f"{scratch}/checkpoint")
    counts = {row["table_name"]: (row["loaded_rows"], row["row_count"]) for row in found.collect()}
    whole = filled[0].current()["counts"]
    assert {name: after for name, (_, after) in counts.items()} == {name: whole.get(name, 0) for name in counts}
    assert counts["fact_orders"][0] < counts["fact_orders"][1]


def test_partitioned_source_is_applied_once(spark):
    # Records in the layout of a partitioned source, made up for the test.
    batch = lambda *rows: spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    applied = with_batch({}, batch(("a", 0, 0), ("a", 0, 4), ("a", 1, 7)), continues=False)
    assert applied == {"a/0": [[0, 4]], "a/1": [[7, 7]]}
    assert [tuple(r) for r in unapplied(batch(("a", 0, 3), ("a", 0, 5), ("a", 1, 6), ("b", 0, 1)), applied).sort("topic", "partition").collect()] == [("a", 0, 5), ("a", 1, 6), ("b", 0, 1)]
    # Offsets may have gaps; between two batches of one stream nothing is missing.
    assert with_batch(applied, batch(("a", 0, 9)), continues=True)["a/0"] == [[0, 9]]
    assert with_batch(applied, batch(("a", 0, 9)), continues=False)["a/0"] == [[0, 4], [9, 9]]


def test_rejects_per_micro_batch(spark, scratch, odd_root, filled):
    found = runner.stream_rejects_per_batch(spark, read_change_events(spark, odd_root), 3, f"{scratch}/store", f"{scratch}/checkpoint").collect()
    slices = {number: last for number, last, _ in runner.slice_bounds(filled[1].landed, 3)}
    reasons = {row["seq"]: row["reason"] for row in filled[1].rejects.collect()}
    assert {row["seq"]: row["batch_no"] for row in found} == {seq: min(n for n, last in slices.items() if seq <= last) for seq in reasons}
    assert len(found) == len(reasons)
    assert all(row["reason"] == (reasons[row["seq"]] if reasons[row["seq"]] in runner.REJECT_REASONS else "constraint_violation") for row in found)


def test_table_history(spark, scratch):
    log = spark.createDataFrame([customer(1), customer(2), customer(3, "Other", key=1, op="u"), customer(4)], CHANGE_EVENTS)
    store = WarehouseStore(spark, f"{scratch}/store")
    runner.apply_in_slices(store, log, 2)
    apply_slice(store, log, batch_id=3)
    found = {(r["run_no"], r["table_name"]): (r["last_seq"], r["row_count"], r["growth"]) for r in runner.warehouse_table_history(store).collect()}
    assert len(found) == 16
    assert (found[1, "dim_customer"], found[2, "dim_customer"]) == ((2, 2, 2), (4, 4, 2))
    assert (found[1, "dim_date"], found[2, "dim_date"], found[2, "rejects"]) == ((2, 4018, 4018), (4, 4018, 0), (4, 0, 0))


def test_daily_backlog(filled):
    w = filled[1]
    accepted = w.order_history.join(w.landed.select("seq", "ingest_ts"), "seq")
    rows = sorted((r["seq"], r["order_id"], r["ingest_ts"].date(), r["status_sk"]) for r in accepted.collect())
    codes = {1: "PENDING", 2: "PROCESSING", 3: "REPROCESSING"}
    want, day = {}, min(r[2] for r in rows)
    while day <= max(r[2] for r in rows):
        state = {order: status for _, order, arrived, status in rows if arrived <= day}
        want |= {(day, codes[status]): n for status, n in Counter(state.values()).items() if status in codes}
        day += dt.timedelta(days=1)
    assert {(r["day"], r["status"]): r["order_count"] for r in reports.daily_open_backlog(accepted).collect()} == want


def test_monthly_customer_value(filled):
    w = filled[1]
    ids = {r["customer_sk"]: r["customer_id"] for r in w.dim_customer.collect()}
    groups = defaultdict(lambda: [set(), 0, Decimal(0), Decimal(0)])
    for r in w.fact_order_items.collect():
        date = r["delivery_date_sk"]
        group = groups[ids[r["customer_sk"]], date and date // 10000, date and date // 100 % 100]
        group[0].add(r["order_id"])
        group[1] += 1
        group[3 if r["status_sk"] == 4 else 2] += r["line_value"] or 0
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.monthly_customer_value(w.fact_order_items, w.dim_customer).collect()}
    assert found == {key: (len(orders), n, value, done) for key, (orders, n, value, done) in groups.items()}


def test_lost_changes(spark, odd_root):
    keys = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}
    log = {r["seq"]: r for r in model.load_log(table_path(odd_root, "change_events"))}
    sent, state, want = set(), {}, set()
    for seq, record in sorted(log.items()):
        table = record["topic"].removeprefix("shopdb.public.")
        try:
            value = json.loads(record["value"], parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        if table not in keys or not isinstance(value, dict) or value.get("op") not in ("c", "u", "d", "r") or (table, record["value"]) in sent:
            continue
        sent.add((table, record["value"]))
        before, after = value.get("before") or {}, value.get("after") or {}
        entity = (after or before).get(keys[table])
        if entity is None:
            continue
        previous = state.get((table, entity))
        if value["op"] in ("u", "d"):
            same = lambda k: model.price(before[k]) == model.price(previous[2][k]) if k == "unity_price" else before[k] == previous[2][k]
            skipped = lambda k: k == "updated_at" and None in (before[k], previous[2][k])
            if previous is None:
                want.add((seq, record["topic"], entity, value["op"], "no_history", None))
            elif previous[1] == "d":
                want.add((seq, record["topic"], entity, value["op"], "after_delete", previous[0]))
            elif not all(same(k) or skipped(k) for k in before.keys() & previous[2].keys()):
                want.add((seq, record["topic"], entity, value["op"], "state_differs", previous[0]))
        state[table, entity] = seq, value["op"], after
    assert {tuple(r) for r in jobs.lost_change_detection(spark, odd_root).collect()} == want
    assert {row[4] for row in want} >= {"no_history", "state_differs"}


def test_warehouse_against_export(spark, odd_root):
    found = jobs.reconcile_warehouse_with_export(spark, odd_root).collect()
    export = spark.read.parquet(os.path.join(odd_root, "order_exports.parquet"))
    ids = {r[0] for r in export.where(F.col("exported_at") == export.agg(F.max("exported_at")).first()[0]).select("order_id").collect()}
    orders = {r["entity_id"]: r["issue"] for r in found if r["table_name"] == "orders"}
    assert all((entity in ids) != (issue == "missing_in_export") for entity, issue in orders.items())
    assert {r["issue"] for r in found} == {"missing_in_export", "missing_in_warehouse", "differs"} and len({tuple(r)[:2] for r in found}) == len(found)


@pytest.fixture(scope="module")
def sliced(spark, odd_root, tmp_path_factory):
    """The odd log applied in three slices, watching for stalled orders."""
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("sliced")))
    for number, _, _, rows in runner.log_slices(read_change_events(spark, odd_root), 3):
        apply_slice(store, rows, batch_id=number, stalled_after=dt.timedelta(days=7))
    return store


def test_change_feed_rebuilds_the_tables(sliced, filled):
    feed = Counter((r["run_no"], r["table_name"], r["row_key"], r["change"]) for r in runner.warehouse_change_feed(sliced).collect())
    assert set(feed.values()) == {1}
    for name, key in runner.FEED_KEYS.items():
        columns = [c for c in filled[0].read(name).columns if c != "applied_at"]
        state = {}
        for row in sorted(sliced.changes(name).collect(), key=lambda r: r["run_no"]):
            values = tuple(row[c] for c in columns)
            assert row["change"] == ("update" if row[key] in state else "insert") and state.get(row[key]) != values
            state[row[key]] = values
        assert sorted(state.values(), key=repr) == sorted((tuple(r) for r in filled[0].read(name).select(columns).collect()), key=repr)
    assert {r["run_no"] for r in runner.warehouse_change_feed(sliced, after=1).collect()} == {2, 3}


def test_kept_counts_equal_the_report(sliced, filled):
    for status in ("open", "closed"):
        want = reports.orders_by_delivery_date_status(filled[1].fact_orders, status).collect()
        assert reports.order_counts_report(sliced.read("order_counts"), status).collect() == want
        assert reports.order_counts_report(filled[0].read("order_counts"), status).collect() == want


def test_stalled_orders(sliced, filled):
    w, week = filled[1], dt.timedelta(days=7)
    end = w.landed.agg(F.max("ingest_ts")).first()[0]
    want, following = set(), {}
    for row in w.order_history.join(w.landed.select("seq", "ingest_ts"), "seq").orderBy(F.desc("seq")).collect():
        if row["status_sk"] != 4 and following.get(row["order_id"], end) > row["ingest_ts"] + week:
            want.add((row["seq"], row["order_id"], row["status_sk"], row["ingest_ts"]))
        following[row["order_id"]] = row["ingest_ts"]
    found = [(r["seq"], r["order_id"], r["status_sk"], r["arrived_at"]) for r in sliced.read("stalled_orders").collect()]
    assert want and sorted(found) == sorted(want)


def test_watch_for_stalled_orders_is_never_interrupted(spark, sliced, odd_root):
    with pytest.raises(ValueError):
        apply_slice(sliced, read_change_events(spark, odd_root))
    with pytest.raises(ValueError):
        backfill(sliced, read_change_events(spark, odd_root))


def test_backfill_equals_a_whole_load(spark, odd_root, filled, scratch):
    raw = read_change_events(spark, odd_root)
    store = WarehouseStore(spark, f"{scratch}/store")
    apply_slice(store, raw.where("log_partition <> 2"), batch_id=5, stream="made-up")
    apply_slice(store, raw.where("log_partition = 2 AND seq % 2 = 0"))  # goes to late_changes
    backfill(store, raw.where("log_partition = 2 AND seq % 2 = 1"))
    for name in (*runner.FEED_KEYS, "pending_items", "rejects", "order_counts"):
        columns = [c for c in filled[0].read(name).columns if c != "applied_at"]
        rows = lambda s: sorted((tuple(r) for r in s.read(name).select(columns).collect()), key=repr)
        assert rows(store) == rows(filled[0]), name
    assert store.read("late_changes").isEmpty() and store.newest()["streams"] == {"made-up": 5}
