"""A hand-traced change log with every rule's edge case and its worked results.

All names, ids and values below are made up for the test.
"""

import base64
import datetime as dt
import json
from decimal import Decimal

import pytest

from tidewater import jobs
from tidewater.plans import reports
from tidewater.sources.tables import CHANGE_EVENTS

T0 = dt.datetime(2024, 1, 1)


def T(n):
    return T0 + dt.timedelta(seconds=n)


def ms(n):
    return int((T(n) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def days(d):
    return (d - dt.date(1970, 1, 1)).days


def encoded(value, scale):
    unscaled = int(Decimal(value).scaleb(scale))
    raw = unscaled.to_bytes((unscaled.bit_length() + 8) // 8 or 1, "big", signed=True)
    return {"scale": scale, "value": base64.b64encode(raw).decode()}


def customer(seq, cid, name, address, active):
    return {"customer_id": cid, "customer_name": name, "customer_address": address, "is_active": active,
            "updated_at": ms(seq)}


def product(seq, pid, name, price, active="absent"):
    img = {"product_id": pid, "product_name": name, "barcode": f"{pid:04d}", "unity_price": price, "updated_at": ms(seq)}
    if active != "absent":
        img["is_active"] = active
    return img


def order(seq, oid, cid, delivery, status):
    return {"order_id": oid, "order_date": days(dt.date(2024, 1, 1)),
            "delivery_date": None if delivery is None else days(delivery), "customer_id": cid, "status": status,
            "updated_at": ms(seq)}


def item(seq, iid, oid, pid, qty):
    return {"order_item_id": iid, "order_id": oid, "product_id": pid, "quanity": qty, "updated_at": ms(seq)}


D11, D12 = dt.date(2024, 1, 11), dt.date(2024, 1, 12)
EVENTS = [
    (1, "customers", "r", None, customer(1, 1, "Ada", "North", True)),
    (2, "customers", "r", None, customer(2, 2, "Bolt", None, True)),
    (3, "products", "r", None, product(3, 10, "Nut", encoded("10.50", 2), True)),
    (4, "products", "c", None, product(4, 20, "Gear", 2.50)),
    (5, "order_items", "c", None, item(5, 100, 1000, 10, 3)),
    (6, "orders", "c", None, order(6, 1000, 1, D11, "PENDING")),
    (7, "order_items", "c", None, item(7, 101, 1000, 20, 4)),
    (8, "orders", "c", None, order(8, 1001, 2, D11, "PENDING")),
    (9, "order_items", "c", None, item(9, 102, 1001, 20, None)),
    (10, "customers", "u", None, customer(10, 2, "Bolt", None, True)),
    (11, "products", "u", None, product(11, 10, "Nut", "10.5000001", True)),
    (12, "orders", "u", None, order(12, 1000, 1, D12, "PROCESSING")),
    (13, "customers", "u", None, customer(13, 1, "Ada", "South", False)),
    (14, "orders", "c", None, order(14, 1002, 1, None, "PENDING")),
    (15, "products", "u", None, product(15, 10, "Nut", encoded("12.00", 2), True)),
    (16, "order_items", "c", None, item(16, 103, 1002, 10, 5)),
    (17, "orders", "c", None, order(17, 1003, 9, D11, "PENDING")),
    (18, "order_items", "c", None, item(18, 104, 1003, 20, 1)),
    (19, "orders", "u", None, order(19, 1001, 2, D11, "CANCELLED")),
    (20, "orders", "c", None, order(20, 1004, 2, dt.date(2031, 1, 1), "PENDING")),
    (21, "orders", "c", None, order(21, 1005, 2, D11, "COMPLETED")),
    (22, "order_items", "c", None, item(22, 105, 1005, 30, 7)),
    (23, "products", "c", None, product(23, 30, "Cog", encoded("5.00", 2), None)),
    (24, "orders", "d", order(19, 1001, 2, D11, "CANCELLED"), None),
    (25, "order_items", "d", item(9, 102, 1001, 20, None), None),
    (26, "products", "d", product(23, 30, "Cog", encoded("5.00", 2), None), None),
    (27, "products", None, None, None),
    (28, "customers", "t", None, customer(28, 4, "Dee", "West", True)),
    (29, "customers", "c", None, customer(29, 3, "Cy", "East", True)),
    (30, "customers", "d", customer(29, 3, "Cy", "East", True), None),
    (31, "customers", "c", None, customer(31, 3, "Cy", "East", True)),
    (32, "order_items", "u", item(7, 101, 1000, 20, 4), item(32, 101, 1005, 20, 6)),
]


@pytest.fixture(scope="module")
def traced(spark):
    rows = []
    for seq, table, op, before, after in EVENTS:
        value = None if op is None else json.dumps({"before": before, "after": after, "op": op,
                                                    "source": {"ts_ms": ms(seq)}})
        rows.append((seq, f"shopdb.public.{table}", 0, None, value, T(seq)))
    rows.append((27, "shopdb.public.products", 0, None, None, T(27)))  # a copy of one delivery
    raw = spark.createDataFrame(rows, CHANGE_EVENTS)
    return jobs.LogWarehouse(spark, raw)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_versions(traced):
    got = _rows(traced.dim_customer, ["customer_sk", "customer_id", "customer_name", "customer_address", "is_active",
                                      "valid_from", "valid_to", "is_current"])
    assert got == [(1, 1, "Ada", "North", True, T(1), T(13), False), (2, 2, "Bolt", None, True, T(2), None, True),
                   (13, 1, "Ada", "South", False, T(13), None, True), (29, 3, "Cy", "East", True, T(29), T(29), False),
                   (31, 3, "Cy", "East", True, T(31), None, True)]


def test_product_versions(traced):
    got = _rows(traced.dim_product, ["product_sk", "product_id", "product_name", "unity_price", "is_active",
                                     "valid_from", "valid_to", "is_current"])
    assert got == [(3, 10, "Nut", Decimal("10.5"), True, T(3), T(15), False),
                   (4, 20, "Gear", Decimal("2.5"), True, T(4), None, True),
                   (15, 10, "Nut", Decimal("12"), True, T(15), None, True),
                   (23, 30, "Cog", Decimal("5"), None, T(23), T(23), False)]


def test_order_facts_and_rejects(traced):
    got = _rows(traced.fact_orders, ["order_id", "customer_sk", "delivery_date_sk", "status_sk", "updated_at"])
    assert got == [(1000, 1, 20240112, 2, T(12)), (1001, 2, 20240111, 1, T(8)), (1002, 13, None, 1, T(14)),
                   (1005, 2, 20240111, 4, T(21))]
    from tidewater.plans.facts import rejected_order_changes
    assert _rows(rejected_order_changes(traced.resolved_orders), ["seq", "reason"]) == [
        (17, "unknown_customer"), (19, "unknown_status"), (20, "date_out_of_range")]


def test_order_lines_and_pending(traced):
    got = _rows(traced.fact_order_items, ["order_item_id", "order_id", "product_sk", "customer_sk", "delivery_date_sk",
                                          "status_sk", "quantity", "unity_price", "line_value", "updated_at"])
    assert got == [
        (100, 1000, 3, 1, 20240111, 2, 3, Decimal("10.5"), Decimal("31.5"), T(5)),
        (101, 1000, 4, 2, 20240111, 4, 6, Decimal("2.5"), Decimal("15"), T(32)),
        (102, 1001, 4, 2, 20240111, 1, None, Decimal("2.5"), None, T(9)),
        (103, 1002, 15, 13, None, 1, 5, Decimal("12"), Decimal("60"), T(16)),
        (105, 1005, 23, 2, 20240111, 4, 7, Decimal("5"), Decimal("35"), T(22)),
    ]
    assert _rows(traced.pending_items, ["order_item_id", "reason"]) == [(104, "no_order")]


def test_reports(traced):
    f, i, c, p = traced.fact_orders, traced.fact_order_items, traced.dim_customer, traced.dim_product
    def cols(df):
        return [tuple(r) for r in df.collect()]
    assert cols(reports.orders_by_delivery_date_status(f)) == [("2024-01-11", "PENDING", 1), ("2024-01-12", "PROCESSING", 1)]
    assert cols(reports.orders_by_delivery_date_status(f, "closed")) == [("2024-01-11", "COMPLETED", 1)]
    assert cols(reports.top_delivery_dates(f)) == [("2024-01-11", 1), ("2024-01-12", 1)]
    assert cols(reports.pending_items_by_product(i, p)) == [(10, "Nut", 5, 1), (20, "Gear", 0, 1)]
    assert cols(reports.pending_items_by_product(i, p, "closed")) == [(20, "Gear", 6, 1)]
    assert cols(reports.backlog_including_superseded(i, p)) == [(10, "Nut", 8, 2), (20, "Gear", 0, 1)]
    assert cols(reports.top_customers(f, c)) == [(1, "Ada", 1), (2, "Bolt", 1)]
    for bad in ("cancelled", "opened"):
        with pytest.raises(ValueError):
            reports.orders_by_delivery_date_status(f, bad)
    for limit in (0, 101, True, 2.5):
        with pytest.raises(ValueError):
            reports.top_customers(f, c, limit=limit)
