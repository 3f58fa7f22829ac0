"""Jobs derived from the dimensions and facts, against brute force over the rules model."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import rules_model as model
from tidewater import jobs
from tidewater.plans import dimensions, reports
from tidewater.sources.tables import table_path


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    log = model.load_log(table_path(root, "change_events"))
    return root, log, jobs.LogWarehouse.of(spark, root), model.build(log)


def test_customers_as_of_a_time(case):
    root, log, w, m = case
    at = dt.datetime(2026, 4, 1)
    want = {}
    for v in m["dim_customer"]:
        if v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"]):
            if v["customer_id"] not in want or v["sk"] > want[v["customer_id"]][0]:
                want[v["customer_id"]] = (v["sk"], v["customer_name"], v["customer_address"], v["is_active"])
    got = {r["customer_id"]: (r["customer_sk"], r["customer_name"], r["customer_address"], r["is_active"])
           for r in dimensions.customers_as_of(w.dim_customer, at).collect()}
    assert got == want


def test_current_versions(case):
    root, log, w, m = case
    want = {v["customer_id"]: v["sk"] for v in m["dim_customer"] if v["is_current"]}
    got = {r["customer_id"]: r["customer_sk"] for r in dimensions.current_customers(w.dim_customer).collect()}
    assert got == want
    want = {v["product_id"]: (v["sk"], v["unity_price"]) for v in m["dim_product"] if v["is_current"]}
    got = {r["product_id"]: (r["product_sk"], r["unity_price"]) for r in dimensions.current_products(w.dim_product).collect()}
    assert got == want


def test_price_summary(case):
    root, log, w, m = case
    by_product = {}
    for v in sorted(m["dim_product"], key=lambda v: v["sk"]):
        by_product.setdefault(v["product_id"], []).append(v["unity_price"])
    got = {r["product_id"]: r for r in dimensions.product_price_summary(w.dim_product, w.space).collect()}
    assert set(got) == set(by_product)
    for pid, prices in by_product.items():
        r = got[pid]
        rounded = [p.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for p in prices]
        assert r["version_count"] == len(prices)
        assert (r["first_price"], r["last_price"]) == (prices[0], prices[-1])
        assert r["price_changes"] == sum(1 for a, b in zip(rounded, rounded[1:]) if a != b)
        if prices[0] == 0:
            assert r["pct_change"] is None
        else:
            assert r["pct_change"] == pytest.approx(float((prices[-1] - prices[0]) / prices[0] * 100), rel=1e-12)


def test_hidden_by_superseded_versions(case):
    root, log, w, m = case
    current_c = {v["customer_id"]: v["sk"] for v in m["dim_customer"] if v["is_current"]}
    old_c = {v["sk"]: v["customer_id"] for v in m["dim_customer"] if not v["is_current"]}
    want = sorted((o, old_c[f["customer_sk"]], f["customer_sk"], current_c.get(old_c[f["customer_sk"]]))
                  for o, f in m["fact_orders"].items() if f["customer_sk"] in old_c)
    got = sorted(tuple(r) for r in reports.orders_hidden_by_superseded_customer(w.fact_orders, w.dim_customer).collect())
    assert got == want
    current_p = {v["product_id"]: v["sk"] for v in m["dim_product"] if v["is_current"]}
    old_p = {v["sk"]: v["product_id"] for v in m["dim_product"] if not v["is_current"]}
    want = sorted((i["order_item_id"], old_p[i["product_sk"]], i["product_sk"], current_p.get(old_p[i["product_sk"]]))
                  for i in m["fact_items"] if i["product_sk"] in old_p)
    got = sorted(tuple(r) for r in reports.lines_hidden_by_superseded_product(w.fact_order_items, w.dim_product).collect())
    assert got == want


def test_fact_orders_as_of_a_position(spark, case):
    root, log, w, m = case
    at_seq = log[len(log) // 2]["seq"]
    prefix = model.build([r for r in log if r["seq"] <= at_seq])
    cols = ["order_id", "customer_sk", "order_date_sk", "delivery_date_sk", "status_sk", "updated_at", "seq"]
    want = sorted(tuple(f[c] for c in cols) for f in prefix["fact_orders"].values())
    got = sorted(tuple(r[c] for c in cols) for r in jobs.fact_orders_as_of(spark, root, at_seq).collect())
    assert got == want


def test_reconcile_customers_with_export(spark, case):
    import json

    import pyarrow.parquet as pq

    root, log, w, m = case
    exports = pq.read_table(table_path(root, "customer_exports")).to_pylist()
    at = max(r["exported_at"] for r in exports)
    at_ms = int((at - model.EPOCH).total_seconds() * 1000)
    state = {}
    for r in log:
        table, reason, op, img = model.classify(r)
        if table != "customers" or reason is not None:
            continue
        ts = json.loads(r["value"]).get("source", {}).get("ts_ms")
        if not isinstance(ts, int) or ts > at_ms:
            continue
        cid = img["customer_id"]
        key = (ts, r["seq"])
        if cid not in state or key > state[cid][0]:
            row = None if op == "d" else (img["customer_name"], img.get("customer_address"), img["is_active"])
            state[cid] = (key, row)
    log_side = {cid: row for cid, (_, row) in state.items() if row is not None}
    export_side = {r["customer_id"]: (r["customer_name"], r["customer_address"], r["is_active"])
                   for r in exports if r["exported_at"] == at}
    want = {}
    for cid in set(log_side) | set(export_side):
        if cid not in export_side:
            want[cid] = "missing_in_export"
        elif cid not in log_side:
            want[cid] = "missing_in_log"
        elif log_side[cid] != export_side[cid]:
            want[cid] = "differs"
    got = {r["customer_id"]: r["issue"] for r in jobs.reconcile_customers_log_export(spark, root).collect()}
    assert got == want


def test_reconcile_orders_with_export(spark, case):
    import json

    import pyarrow.parquet as pq

    root, log, w, m = case
    exports = pq.read_table(table_path(root, "order_exports")).to_pylist()
    at = max(r["exported_at"] for r in exports)
    at_ms = int((at - model.EPOCH).total_seconds() * 1000)
    state = {}
    for r in log:
        table, reason, op, img = model.classify(r)
        if table != "orders":
            continue
        env = json.loads(r["value"]) if reason not in ("tombstone", "malformed", "unknown_topic") else {}
        before = env.get("before") if isinstance(env, dict) else None
        if reason is None:
            oid, row = img["order_id"], (model._days(img.get("order_date")), model._days(img.get("delivery_date")),
                                         img.get("customer_id"), img.get("status"))
        elif reason == "no_image" and op == "d" and isinstance(before, dict) and "order_id" in before:
            oid, row = before["order_id"], None
        else:
            continue
        ts = env.get("source", {}).get("ts_ms")
        if not isinstance(ts, int) or ts > at_ms:
            continue
        if oid not in state or (ts, r["seq"]) > state[oid][0]:
            state[oid] = ((ts, r["seq"]), row)
    log_side = {oid: row for oid, (_, row) in state.items() if row is not None}
    export_side = {r["order_id"]: (r["order_date"], r["delivery_date"], r["customer_id"], r["status"])
                   for r in exports if r["exported_at"] == at}
    want = {}
    for oid in set(log_side) | set(export_side):
        if oid not in export_side:
            want[oid] = "missing_in_export"
        elif oid not in log_side:
            want[oid] = "missing_in_log"
        elif log_side[oid] != export_side[oid]:
            want[oid] = "differs"
    got = {r["order_id"]: r["issue"] for r in jobs.reconcile_orders_log_export(spark, root).collect()}
    assert got == want


def test_integrity_checks_pass_and_detect_breaks(spark, case):
    from pyspark.sql import functions as F

    from tidewater.plans import quality

    root, log, w, m = case
    ok = {r["check_name"]: r["violations"] for r in quality.warehouse_integrity_checks(
        w.dim_customer, w.dim_product, w.fact_orders, w.fact_order_items).collect()}
    assert ok == {"customer_one_current": 0, "product_one_current": 0, "order_customer_resolves": 0,
                  "item_product_resolves": 0, "item_order_resolves": 0}
    # A second current version and an order under an unknown customer key, made up for the test.
    broken_dim = w.dim_customer.unionByName(w.dim_customer.filter(F.col("is_current")).limit(1)
                                            .withColumn("customer_sk", F.lit(-1).cast("long")))
    broken_facts = w.fact_orders.unionByName(w.fact_orders.limit(1).withColumn("order_id", F.lit(-5).cast("long"))
                                             .withColumn("customer_sk", F.lit(-7).cast("long")))
    bad = {r["check_name"]: r["violations"] for r in quality.warehouse_integrity_checks(
        broken_dim, w.dim_product, broken_facts, w.fact_order_items).collect()}
    assert bad["customer_one_current"] == 1 and bad["order_customer_resolves"] == 1
