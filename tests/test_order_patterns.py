"""Products ordered together and the forecast of completed orders, against plain versions."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.operators.sequence import PositionSpace
from tidewater.plans import baskets, forecasts

AT = dt.datetime(2026, 4, 20)


@pytest.mark.parametrize("min_orders", [1, 2, 4])
def test_pairs_with_standing_orders(spark, min_orders):
    # Made up: two orders with all products, several small ones, an empty order, a missing product and a repeated line.
    orders = {1: range(40), 2: range(40), 3: [1, 2, 3], 4: [1, 2], 5: [2, 3, 39], 6: [1, 2, 3], 7: [5]}
    lines = [(order, product) for order, products in orders.items() for product in products] + [(None, 1), (3, None), (3, 1)]
    items = spark.createDataFrame([(*line, AT) for line in lines], "order_id bigint, product_id bigint, exported_at timestamp_ntz")
    count = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    single = Counter(product for products in orders.values() for product in products)
    want = {(a, b, n, single[a], single[b], round(n * 7 / (single[a] * single[b]), 9)) for (a, b), n in count.items() if n >= min_orders}
    found = baskets.products_ordered_together(items, min_orders=min_orders).collect()
    assert {(*tuple(r)[:5], round(r["lift"], 9)) for r in found} == want and len(found) == len(want)


def test_pairs_of_an_empty_export(spark):
    items = spark.createDataFrame([], "order_id bigint, product_id bigint, exported_at timestamp_ntz")
    assert baskets.products_ordered_together(items).collect() == []
    with pytest.raises(ValueError):
        baskets.products_ordered_together(items, min_orders=0)


def accepted(spark, rows):
    """Accepted order rows made up for the tests: (order_id, status_sk, days before AT)."""
    rows = sorted(rows, key=lambda r: -r[2])
    rows = [(seq, order, status, AT - dt.timedelta(days=days)) for seq, (order, status, days) in enumerate(rows)]
    return spark.createDataFrame(rows, "seq bigint, order_id bigint, status_sk smallint, ingest_ts timestamp_ntz")


def test_forecast_learns_from_earlier_orders(spark):
    # Orders are completed after two days or never.
    past = [(i, 1, 30.5 + i % 20) for i in range(400)] + [(i, 4, 28.5 + i % 20) for i in range(0, 400, 2)]
    rows = accepted(spark, past + [(1000, 1, 0.5), (1001, 1, 9.5), (1002, 2, 1.5), (1002, 4, 0.5)])
    found = [forecasts.completion_probability(rows, PositionSpace(0, 1000, chunks), AT).collect() for chunks in (1, 7)]
    one, many = ({r["order_id"]: r for r in part} for part in found)
    assert one == many and one.keys() == {*range(1, 400, 2), 1000, 1001}
    assert 0.4 < one[1000]["probability"] < 0.6 and one[1001]["probability"] < 0.05 and one[1000]["status"] == "PENDING"


def test_forecast_without_history(spark):
    assert [tuple(r) for r in forecasts.completion_probability(accepted(spark, [(1, 2, 1)]), PositionSpace(0, 1, 1), AT).collect()] == [(1, "PROCESSING", 0.5)]
    assert forecasts.completion_probability(accepted(spark, []), PositionSpace(0, 1, 1), AT).collect() == []


def test_forecast_on_the_log(spark, small_root):
    found = {r["order_id"]: r["status"] for r in jobs.predict_order_completion(spark, small_root, AT).collect()}
    w = jobs.LogWarehouse.of(spark, small_root)
    rows = w.order_history.join(w.landed.select("seq", "ingest_ts"), "seq").where(F.col("ingest_ts") < F.lit(AT).cast("timestamp_ntz")).collect()
    last = {r["order_id"]: r["status_sk"] for r in sorted(rows, key=lambda r: r["seq"])}
    assert found == {order: {1: "PENDING", 2: "PROCESSING", 3: "REPROCESSING"}[status] for order, status in last.items() if status != 4}
