"""The chunked (skew-safe) scans give the same warehouse as the row-at-a-time model.

Large inputs split every key's rows into position chunks; forcing that path
on small logs checks the carry of values across chunk boundaries.
"""

import os

import pytest
from pyspark.sql import functions as F

from tests import rules_model as model
from tests.test_warehouse_model import _model_rows, _rows
from tidewater import jobs
from tidewater.operators.sequence import PositionSpace, scan_last
from tidewater.sources.tables import table_path


@pytest.fixture()
def chunked(spark):
    spark.conf.set("tidewater.scan.rowsPerTask", "0")
    yield
    spark.conf.unset("tidewater.scan.rowsPerTask")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_chunked_warehouse_equals_model(spark, chunked, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    m = model.build(model.load_log(table_path(root, "change_events")))
    w = jobs.LogWarehouse.of(spark, root)
    assert w.space.chunks > 1
    cols = ["customer_sk", "customer_id", "customer_name", "customer_address", "is_active", "valid_from", "valid_to",
            "is_current", "seq_from", "seq_to"]
    assert _rows(w.dim_customer, cols) == _model_rows(m["dim_customer"], cols, {"customer_sk": "sk"})
    cols = ["seq", "order_id", "customer_sk", "order_date_sk", "delivery_date_sk", "status_sk", "updated_at"]
    assert _rows(w.order_history, cols) == _model_rows(m["history"], cols)
    cols = ["order_item_id", "order_id", "product_sk", "customer_sk", "delivery_date_sk", "status_sk", "quantity",
            "unity_price", "line_value", "updated_at", "seq"]
    assert _rows(w.fact_order_items, cols) == _model_rows(m["fact_items"], cols)


def test_scan_carries_across_chunks_for_one_hot_key(spark):
    # One key holds every row and spans all chunks; values are null on most rows.
    rows = [(1, i, i if i % 7 == 0 else None) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "k int, pos long, v long")
    space = PositionSpace(1, 199, 16)
    got = scan_last(df, ["k"], [F.col("pos")], F.col("pos"), F.col("v"), "prev", space).orderBy("pos").collect()
    last = None
    for r in got:
        assert r["prev"] == last
        if r["v"] is not None:
            last = r["v"]
    back = scan_last(df, ["k"], [F.col("pos")], F.col("pos"), F.col("v"), "nxt", space, reverse=True).orderBy("pos")
    nxt = None
    for r in reversed(back.collect()):
        assert r["nxt"] == nxt
        if r["v"] is not None:
            nxt = r["v"]


def test_only_crowded_keys_are_cut(spark):
    # One key holds 180 of 200 rows; the others hold two each.
    rows = [(0 if i < 180 else i // 2, i, i if i % 5 == 0 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, pos long, v long")
    cut = scan_last(df, ["k"], [F.col("pos")], F.col("pos"), F.col("v"), "prev", PositionSpace(0, 199, 8, 100), keep_chunk=True)
    chunks = {r["k"]: r["n"] for r in cut.groupBy("k").agg(F.count_distinct("_tw_chunk").alias("n")).collect()}
    assert chunks.pop(0) == 8 and set(chunks.values()) == {1}
    whole = scan_last(df, ["k"], [F.col("pos")], F.col("pos"), F.col("v"), "prev", PositionSpace(0, 199, 8, 500))
    assert sorted(map(tuple, cut.select("k", "pos", "v", "prev").collect()), key=lambda r: r[1]) == sorted(
        map(tuple, whole.select("k", "pos", "v", "prev").collect()), key=lambda r: r[1])
    assert "Join" not in whole._jdf.queryExecution().executedPlan().toString()
