"""Exports turned into change records decode back to the export rows."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.plans import decode
from tidewater.sources.tables import table_path

KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}
EXPORT = {"customers": "customer_exports", "products": "product_exports", "orders": "order_exports",
          "order_items": "order_item_exports"}


def _as_log(df, image_col="image"):
    value = F.concat(F.lit('{"before":null,"after":'), F.col(image_col), F.lit(',"op":"r"}'))
    return df.select(F.monotonically_increasing_id().alias("seq"),
                     F.concat(F.lit("shopdb.public."), F.col("source_table")).alias("topic"),
                     F.lit(0).alias("log_partition"), F.lit(None).cast("string").alias("record_key"),
                     value.alias("value"), F.lit(None).cast("timestamp_ntz").alias("ingest_ts"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_snapshot_records_decode_to_export_rows(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = jobs.snapshot_load_changes(spark, root).cache()
    log = _as_log(records)
    earliest = min(r["exported_at"] for r in pq.read_table(table_path(root, "customer_exports")).to_pylist())
    decoded = {
        "customers": decode.decode_customer_changes(log),
        "products": decode.decode_product_changes(log),
        "orders": decode.decode_order_changes(log),
        "order_items": decode.decode_order_item_changes(log),
    }
    compare = {
        "customers": ["customer_id", "customer_name", "customer_address", "is_active"],
        "products": ["product_id", "product_name", "barcode", "unity_price", "is_active"],
        "orders": ["order_id", "order_date", "delivery_date", "customer_id", "status"],
        "order_items": ["order_item_id", "order_id", "product_id", ("quanity", "quantity")],
    }
    for table, cols in compare.items():
        rows = [r for r in pq.read_table(table_path(root, EXPORT[table])).to_pylist() if r["exported_at"] == earliest]
        src = [c if isinstance(c, str) else c[0] for c in cols]
        dst = [c if isinstance(c, str) else c[1] for c in cols]
        want = sorted((tuple(r[c] for c in src) for r in rows), key=repr)
        got = sorted((tuple(r[c] for c in dst) for r in decoded[table].collect()), key=repr)
        assert got == want, table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_diff_turns_old_export_into_new(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    diff = jobs.diff_export_changes(spark, root).collect()
    for table, key in KEYS.items():
        rows = pq.read_table(table_path(root, EXPORT[table])).to_pylist()
        times = sorted({r["exported_at"] for r in rows})
        old, new = times[0], times[-1]

        def image(r):
            return {k: v for k, v in r.items() if k != "exported_at"}

        a = {r[key]: image(r) for r in rows if r["exported_at"] == old}
        b = {r[key]: image(r) for r in rows if r["exported_at"] == new}
        state = {k: json.dumps(v, default=str, sort_keys=True) for k, v in a.items()}
        target = {k: json.dumps(v, default=str, sort_keys=True) for k, v in b.items()}
        changed = {k for k in set(a) | set(b) if a.get(k) != b.get(k)}
        mine = [r for r in diff if r["source_table"] == table]
        assert {r["entity_id"] for r in mine} == changed
        for r in mine:
            if r["op"] == "d":
                state.pop(r["entity_id"])
            else:
                state[r["entity_id"]] = target[r["entity_id"]]
                assert json.loads(r["after"])[key] == r["entity_id"]
        assert state == target
