"""Log analyses, replicas and sketches against brute-force versions."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import rules_model as model
from tidewater import jobs
from tidewater.sources.tables import table_path


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def logs(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    log = model.load_log(table_path(root, "change_events"))
    return root, log, model.decode(log)


def _set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_order_workflow_analyses(spark, logs):
    root, log, d = logs
    orders = sorted(d["orders"], key=lambda r: r["seq"])
    by_order = defaultdict(list)
    for r in orders:
        if r["order_id"] is not None:
            by_order[r["order_id"]].append(r)
    transitions = defaultdict(int)
    stints = defaultdict(list)
    for rows in by_order.values():
        for a, b in zip(rows, rows[1:]):
            if a["status"] != b["status"]:
                transitions[(a["status"], b["status"])] += 1
        starts = [r for i, r in enumerate(rows) if i == 0 or rows[i - 1]["status"] != r["status"]]
        for a, b in zip(starts, starts[1:]):
            stints[a["status"]].append((b["updated_at"] - a["updated_at"]).total_seconds() / 3600)
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in jobs.order_status_transitions(spark, root).collect()}
    assert got == dict(transitions)
    dwell = {r["status"]: (r["stints"], r["avg_hours"], r["max_hours"]) for r in jobs.status_dwell_time(spark, root).collect()}
    assert set(dwell) == set(stints)
    for status, hours in stints.items():
        n, avg, mx = dwell[status]
        assert n == len(hours)
        assert avg == pytest.approx(sum(hours) / len(hours), rel=1e-9, abs=1e-9)
        assert mx == pytest.approx(max(hours), rel=1e-9, abs=1e-9)

    done = {}
    for r in orders:
        if r["status"] == "COMPLETED" and r["order_id"] not in done:
            done[r["order_id"]] = r
    got = {r["order_id"]: r for r in jobs.order_completion_days(spark, root).collect()}
    assert set(got) == set(done)
    for oid, r in done.items():
        day = r["updated_at"].date()
        want_days = None if r["order_date"] is None else (day - r["order_date"]).days
        want_on_time = None if r["delivery_date"] is None else day <= r["delivery_date"]
        assert (got[oid]["days_to_complete"], got[oid]["on_time"], got[oid]["completed_at"]) == (
            want_days, want_on_time, r["updated_at"])

    created = defaultdict(set)
    for r in orders:
        if r["op"] == "c":
            created[r["updated_at"].date()].add(r["order_id"])
    completed = defaultdict(set)
    for oid, r in done.items():
        completed[r["updated_at"].date()].add(oid)
    want = {day: (len(created.get(day, ())), len(completed.get(day, ()))) for day in set(created) | set(completed)}
    got = {r["day"]: (r["orders_created"], r["orders_completed"]) for r in jobs.daily_order_flow(spark, root).collect()}
    assert got == want


def test_item_analyses(spark, logs):
    root, log, d = logs
    first_order_seq = {}
    for r in sorted(d["orders"], key=lambda r: r["seq"]):
        first_order_seq.setdefault(r["order_id"], r["seq"])
    want = sorted((r["seq"], r["order_item_id"], r["order_id"], first_order_seq.get(r["order_id"]))
                  for r in d["order_items"]
                  if first_order_seq.get(r["order_id"]) is None or first_order_seq[r["order_id"]] > r["seq"])
    got = sorted(_set(jobs.items_before_parent(spark, root), ["seq", "order_item_id", "order_id", "parent_seq"]))
    assert got == want
    by_item = defaultdict(list)
    for r in sorted(d["order_items"], key=lambda r: r["seq"]):
        by_item[r["order_item_id"]].append(r["order_id"])
    want = sorted((i, ids[0], ids[-1], sum(1 for a, b in zip(ids, ids[1:]) if a != b))
                  for i, ids in by_item.items() if i is not None and len({x for x in ids if x is not None}) > 1)
    got = sorted(_set(jobs.moved_order_items(spark, root), ["order_item_id", "first_order_id", "last_order_id", "moves"]))
    assert got == want


def test_order_mirror_replays_the_log(spark, logs):
    root, log, d = logs
    state = {}
    for r in log:
        table, reason, op, img = model.classify(r)
        if table != "orders":
            continue
        if reason is None:
            state[img["order_id"]] = (img.get("customer_id"), img.get("status"), img.get("updated_by"))
        elif reason == "no_image" and op == "d":
            env = json.loads(r["value"])
            before = env.get("before")
            if isinstance(before, dict) and "order_id" in before:
                state.pop(before["order_id"], None)
    got = {r["order_id"]: (r["customer_id"], r["status"], r["updated_by"])
           for r in jobs.mirror_orders_from_log(spark, root).collect()}
    assert got == state


def test_raw_log_audits(spark, logs):
    root, log, d = logs
    lag = {}
    for r in log:
        table, reason, op, img = model.classify(r)
        if table is None or reason in ("tombstone", "malformed"):
            continue
        ts = json.loads(r["value"]).get("source", {}).get("ts_ms")
        if isinstance(ts, int):
            secs = (r["ingest_ts"] - (model.EPOCH + dt.timedelta(milliseconds=ts))).total_seconds()
            if secs > 3600:
                lag[r["seq"]] = secs
    got = {r["seq"]: r["lag_seconds"] for r in jobs.late_change_events(spark, root).collect()}
    assert set(got) == set(lag)
    for seq, secs in lag.items():
        assert got[seq] == pytest.approx(secs, abs=1e-6)


def test_sketches_stay_within_their_bounds(spark, logs):
    root, log, d = logs
    items = pq.read_table(table_path(root, "order_item_exports")).to_pylist()
    latest = max(r["exported_at"] for r in items)
    qty = sorted(r["quanity"] for r in items if r["exported_at"] == latest and r["quanity"] is not None)
    row = jobs.approx_item_quantity_quantiles(spark, root).first()
    n = len(qty)
    for p, got in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
        target = -(-int(p * n * 1000000) // 1000000)
        positions = [i + 1 for i, v in enumerate(qty) if v == got]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n
    totals = defaultdict(int)
    for r in items:
        if r["exported_at"] == latest:
            totals[r["product_id"]] += r["quanity"] or 0
    grand = sum(totals.values())
    hitters = {r["product_id"]: r["est_quantity"] for r in jobs.heavy_hitter_products(spark, root).collect()}
    for pid, total in totals.items():
        if grand and total >= 0.01 * grand:
            assert pid in hitters and abs(hitters[pid] - total) <= 0.05 * total
        if total < 0.005 * grand:
            assert pid not in hitters


def test_mirror_merged_batch_by_batch_equals_whole_log(spark, logs):
    root, log, d = logs
    from pyspark.sql import functions as F

    from tidewater.plans import mirror

    landed = jobs.LogWarehouse.of(spark, root).landed
    records = mirror.change_records(landed, "orders").select("seq", "is_delete", *mirror._order_row())
    seqs = sorted(r["seq"] for r in records.select("seq").collect())
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    state = spark.createDataFrame([], jobs.mirror_orders_from_log(spark, root).schema)
    lo = None
    for hi in cuts + [None]:
        part = records
        if lo is not None:
            part = part.filter(F.col("seq") > lo)
        if hi is not None:
            part = part.filter(F.col("seq") <= hi)
        state = mirror.merge_into_mirror(state, part, "order_id", mirror.ORDER_MIRROR_COLUMNS).cache()
        lo = hi
    cols = mirror.ORDER_MIRROR_COLUMNS
    assert _set(state, cols) == _set(jobs.mirror_orders_from_log(spark, root), cols)


def test_quarantine_holds_every_failing_row(spark, logs, scratch):
    root, log, d = logs
    from tidewater.plans import quality
    from tidewater.sources.tables import read_exports

    held = quality.quarantine_violations(read_exports(spark, root), f"{scratch}/quarantine")
    suite = {(r["table_name"], r["check_name"], r["column_name"]): r["unexpected_count"]
             for r in jobs.quality_suite_exports(spark, root).collect()}
    counts = {}
    for r in held.collect():
        k = (r["table_name"], r["check_name"], r["column_name"])
        counts[k] = counts.get(k, 0) + 1
    assert {k: v for k, v in suite.items() if v} == counts
