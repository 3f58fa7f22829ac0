"""Streaming counters against exact counts over the whole log."""

import json
import os
from collections import defaultdict

import pytest

from tests import rules_model as model
from tidewater.plans import reports
from tidewater.sources.tables import table_path
from tidewater.streaming import runner


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_change_counts_count_each_record_once(spark, root, scratch):
    log = model.load_log(table_path(root, "change_events"))
    want = defaultdict(int)
    for r in log:
        op = None
        try:
            env = json.loads(r["value"]) if r["value"] is not None else None
            if isinstance(env, dict) and isinstance(env.get("op"), str):
                op = env["op"]
        except ValueError:
            pass
        want[(r["topic"], op)] += 1
    got = runner.change_counts_by_topic_op(spark, table_path(root, "change_events"), f"{scratch}/out", f"{scratch}/ck")
    assert {(r["topic"], r["op"]): r["record_count"] for r in got.collect()} == dict(want)


def test_changed_keys_estimates_within_bounds(spark, root, scratch):
    log = model.load_log(table_path(root, "change_events"))
    exact = defaultdict(set)
    for r in log:
        if r["value"] is not None and r["topic"].startswith("shopdb.public."):
            keys = exact[(r["ingest_ts"].date(), r["topic"])]
            if r["record_key"] is not None:
                keys.add(r["record_key"])
    got = runner.approx_changed_keys_per_day(spark, table_path(root, "change_events"), f"{scratch}/out", f"{scratch}/ck")
    got = {(r["day"], r["topic"]): r["distinct_keys"] for r in got.collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.05 * len(keys)


def test_reports_render_as_typed_json(spark):
    facts = spark.createDataFrame([(1, 1, 20240111, 1), (2, 1, 20240111, 1), (3, 2, None, 2)],
                                  "order_id bigint, customer_sk bigint, delivery_date_sk int, status_sk smallint")
    rows = [json.loads(r["record"]) for r in reports.as_json_records(reports.orders_by_delivery_date_status(facts)).collect()]
    assert rows == [{"delivery_date": "2024-01-11", "status": "PENDING", "order_count": 2}]


def test_late_records_count(spark, scratch):
    """Three files of made-up records; one in the last file arrived hours before the others, one is a copy."""
    import datetime as dt

    from tidewater.sources.tables import CHANGE_EVENTS

    at = dt.datetime(2026, 3, 2, 12)
    rows = [(1, at, '{"op":"c"}'), (2, at + dt.timedelta(hours=1), '{"op":5}'), (3, at - dt.timedelta(hours=9), '{"op":"c"} x'), (1, at, '{"op":"c"}')]
    for seq, when, value in rows:
        spark.createDataFrame([(seq, "t", 0, "{}", value, when)], CHANGE_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    got = runner.change_counts_by_topic_op(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck")
    assert {(r["op"], r["record_count"]) for r in got.collect()} == {("c", 1), (None, 2)}


def write_log(spark, folder, rows):
    """One file per (seq, record_key, ingest_ts) of made-up records."""
    from tidewater.sources.tables import CHANGE_EVENTS

    for seq, key, when in rows:
        record = (seq, "shopdb.public.orders", 0, key, '{"op":"c"}', when)
        spark.createDataFrame([record], CHANGE_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_changed_keys_join_over_batches_of_any_size(spark, scratch):
    import datetime as dt

    day = dt.datetime(2026, 3, 2)
    write_log(spark, f"{scratch}/log", [(1, "a", day), (2, "b", day), (3, "a", day), (4, "a", day + dt.timedelta(days=1))])
    for files, batches in [(1, 4), (None, 1)]:
        got = runner.approx_changed_keys_per_day(spark, f"{scratch}/log", f"{scratch}/out-{files}", f"{scratch}/ck-{files}", files_per_trigger=files)
        assert {(r["day"].day, round(r["distinct_keys"])) for r in got.collect()} == {(2, 2), (3, 1)}
        assert len([name for name in os.listdir(f"{scratch}/ck-{files}/commits") if name.isdigit()]) == batches


def test_counted_records_take_one_folder_whatever_their_days(spark, scratch):
    import datetime as dt

    day = dt.datetime(2026, 3, 2)
    write_log(spark, f"{scratch}/log", [(n, "a", day + dt.timedelta(days=n)) for n in range(3)])
    got = runner.change_counts_by_topic_op(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck", files_per_trigger=None)
    assert [r["record_count"] for r in got.collect()] == [3]
    assert [name for name in os.listdir(f"{scratch}/out") if name.startswith("batch=")] == ["batch=0"]
    assert all(name.endswith(".parquet") for name in os.listdir(f"{scratch}/out/batch=0") if name[0] not in "._")
