"""The Spark warehouse equals the row-at-a-time model on real and odd logs."""

import os

import pytest

from tests import rules_model as model
from tidewater import jobs
from tidewater.sources.tables import table_path


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _model_rows(rows, cols, rename=None):
    rename = rename or {}
    return sorted((tuple(r[rename.get(c, c)] for c in cols) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001", "sf0.01"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    log = model.load_log(table_path(root, "change_events"))
    return root, jobs.LogWarehouse.of(spark, root), model.build(log)


def test_decoders(case):
    root, w, m = case
    cols = ["seq", "op", "customer_id", "customer_name", "customer_address", "is_active", "updated_at"]
    from tidewater.plans import decode
    assert _rows(decode.decode_customer_changes(w.landed), cols) == _model_rows(m["decoded"]["customers"], cols)
    cols = ["seq", "op", "product_id", "product_name", "barcode", "unity_price", "is_active", "updated_at"]
    assert _rows(decode.decode_product_changes(w.landed), cols) == _model_rows(m["decoded"]["products"], cols)
    cols = ["seq", "op", "order_id", "order_date", "delivery_date", "customer_id", "status", "updated_at"]
    assert _rows(w.order_rows, cols) == _model_rows(m["decoded"]["orders"], cols)
    cols = ["seq", "op", "order_item_id", "order_id", "product_id", "quantity", "updated_at"]
    assert _rows(w.item_rows, cols) == _model_rows(m["decoded"]["order_items"], cols)
    cols = ["seq", "topic", "reason"]
    assert _rows(decode.change_event_rejects(w.landed), cols) == _model_rows(m["decoded"]["rejects"], cols)


def test_dimensions(case):
    root, w, m = case
    cols = ["customer_sk", "customer_id", "customer_name", "customer_address", "is_active", "valid_from", "valid_to",
            "is_current", "seq_from", "seq_to"]
    assert _rows(w.dim_customer, cols) == _model_rows(m["dim_customer"], cols, {"customer_sk": "sk"})
    cols = ["product_sk", "product_id", "product_name", "barcode", "unity_price", "is_active", "valid_from", "valid_to",
            "is_current", "seq_from", "seq_to"]
    assert _rows(w.dim_product, cols) == _model_rows(m["dim_product"], cols, {"product_sk": "sk"})


def test_order_facts(case):
    root, w, m = case
    cols = ["seq", "order_id", "customer_sk", "order_date_sk", "delivery_date_sk", "status_sk", "updated_at"]
    assert _rows(w.order_history, cols) == _model_rows(m["history"], cols)
    assert _rows(w.fact_orders, cols) == _model_rows(m["fact_orders"].values(), cols)
    from tidewater.plans import facts
    cols = ["seq", "order_id", "reason"]
    assert _rows(facts.rejected_order_changes(w.resolved_orders), cols) == _model_rows(m["rejected"], cols)


def test_item_facts_and_pending(case):
    root, w, m = case
    cols = ["order_item_id", "order_id", "product_sk", "customer_sk", "delivery_date_sk", "status_sk", "quantity",
            "unity_price", "line_value", "updated_at", "seq"]
    assert _rows(w.fact_order_items, cols) == _model_rows(m["fact_items"], cols)
    cols = ["seq", "order_item_id", "order_id", "product_id", "quantity", "reason"]
    assert _rows(w.pending_items, cols) == _model_rows(m["pending"], cols)
