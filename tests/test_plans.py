"""Plan shape of the main jobs: JVM-only expressions, no pair-forming joins,
no window without a partition key, pushed-down export filters."""

import os

import pytest

from tidewater import jobs
from tidewater.plans import reports


@pytest.fixture(scope="module")
def warehouse(spark):
    spark.conf.set("tidewater.scan.rowsPerTask", "0")
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    w = jobs.LogWarehouse(spark, jobs.read_change_events(spark, root), materialize=lambda df, name: df)
    yield root, w
    spark.conf.unset("tidewater.scan.rowsPerTask")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _check(plan: str) -> int:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    windows = 0
    for line in plan.splitlines():
        if line.strip().lstrip("+- :").startswith("Window ["):
            windows += 1
            assert "], [], [" not in line, line
    return windows


def test_warehouse_plans(warehouse):
    root, w = warehouse
    assert w.space.chunks > 1
    for df in (w.dim_customer, w.dim_product, w.fact_orders, w.fact_order_items, w.pending_items,
               reports.top_customers(w.fact_orders, w.dim_customer),
               reports.pending_items_by_product(w.fact_order_items, w.dim_product)):
        windows = _check(_plan(df))
        assert windows > 0


def test_export_filters_reach_the_scan(spark, warehouse):
    root, _ = warehouse
    plan = _plan(jobs.snapshot_pending_items_by_product(spark, root))
    _check(plan)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 4
    for line in scans:
        assert "EqualTo(exported_at," in line
