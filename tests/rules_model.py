"""A row-at-a-time model of the warehouse rules, used as the tests' oracle.

It reads the change log with pyarrow and applies the rules record by record
in log order, the way a single consumer would, with exact decimals. It shares
no code with the Spark jobs.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

PREFIX = "shopdb.public"
TABLES = ("customers", "products", "orders", "order_items")
REQUIRED = {
    "customers": ("customer_id", "customer_name", "is_active"),
    "products": ("product_id", "product_name", "barcode", "unity_price"),
    "orders": ("order_id", "customer_id", "status"),
    "order_items": ("order_item_id", "order_id", "product_id"),
}
STATUS = {"PENDING": 1, "PROCESSING": 2, "REPROCESSING": 3, "COMPLETED": 4}
CAL_START, CAL_END = dt.date(2020, 1, 1), dt.date(2030, 12, 31)
EPOCH = dt.datetime(1970, 1, 1)
Q9 = Decimal("0.000000001")


def load_log(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _ms(v):
    v = _int(v)
    return None if v is None else EPOCH + dt.timedelta(milliseconds=v)


def _days(v):
    v = _int(v)
    return None if v is None else dt.date(1970, 1, 1) + dt.timedelta(days=v)


def price(v):
    if isinstance(v, dict):
        try:
            raw = base64.b64decode(v["value"], validate=True)
            unscaled = int.from_bytes(raw, "big", signed=True)
            return (Decimal(unscaled).scaleb(-int(v["scale"]))).quantize(Q9)
        except Exception:
            return None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v).quantize(Q9)
    if isinstance(v, str):
        try:
            return Decimal(v.strip()).quantize(Q9)
        except Exception:
            return None
    return None


def classify(r: dict):
    """(table, reason, op, image) for one landed record."""
    table = next((t for t in TABLES if r["topic"] == f"{PREFIX}.{t}"), None)
    if table is None:
        return None, "unknown_topic", None, None
    v = r["value"]
    if v is None or re.fullmatch(r"\s*(null)?\s*", v):
        return table, "tombstone", None, None
    try:
        env = json.loads(v, parse_float=Decimal)
    except Exception:
        return table, "malformed", None, None
    if not isinstance(env, dict):
        return table, "malformed", None, None
    op = env.get("op")
    if not isinstance(op, str) or op not in ("c", "u", "d", "r"):
        return table, "unsupported_op", op, None
    after, before = env.get("after"), env.get("before")
    img = None
    if isinstance(after, dict) and after:
        img = after
    elif table in ("customers", "products") and isinstance(before, dict) and before:
        img = before
    if img is None:
        return table, "no_image", op, None
    if any(k not in img for k in REQUIRED[table]):
        return table, "missing_key", op, None
    return table, None, op, img


def decode(log: list[dict]) -> dict[str, list[dict]]:
    out = defaultdict(list)
    for r in log:
        table, reason, op, img = classify(r)
        if reason is not None:
            out["rejects"].append({"seq": r["seq"], "topic": r["topic"], "reason": reason})
            continue
        ts = _ms(img.get("updated_at")) or r["ingest_ts"]
        row = {"seq": r["seq"], "op": op, "updated_at": ts}
        if table == "customers":
            row.update(customer_id=_int(img["customer_id"]), customer_name=_str(img["customer_name"]),
                       customer_address=_str(img.get("customer_address")), is_active=_bool(img["is_active"]))
        elif table == "products":
            row.update(product_id=_int(img["product_id"]), product_name=_str(img["product_name"]),
                       barcode=_str(img["barcode"]), unity_price=price(img["unity_price"]),
                       is_active=_bool(img["is_active"]) if "is_active" in img else True)
        elif table == "orders":
            row.update(order_id=_int(img["order_id"]), order_date=_days(img.get("order_date")),
                       delivery_date=_days(img.get("delivery_date")), customer_id=_int(img["customer_id"]),
                       status=_str(img["status"]))
        else:
            row.update(order_item_id=_int(img["order_item_id"]), order_id=_int(img["order_id"]),
                       product_id=_int(img["product_id"]), quantity=_int(img.get("quanity")))
        out[table].append(row)
    return out


def _round6(p: Decimal) -> Decimal:
    from decimal import ROUND_HALF_UP
    return p.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def scd2(rows: list[dict], key: str, attrs: list[str], cmp) -> list[dict]:
    versions = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[key]].append(r)
    for k, rs in by_key.items():
        prev = None
        current = None
        for r in sorted(rs, key=lambda x: x["seq"]):
            if r["op"] == "d":
                if prev is not None and prev["op"] != "d" and current is not None:
                    current["seq_to"], current["valid_to"] = r["seq"], r["updated_at"]
                    current = None
            else:
                if prev is None or prev["op"] == "d" or cmp(r) != cmp(prev):
                    if current is not None:
                        current["seq_to"], current["valid_to"] = r["seq"], r["updated_at"]
                    current = {"sk": r["seq"], key: k, **{a: r[a] for a in attrs}, "valid_from": r["updated_at"],
                               "valid_to": None, "seq_from": r["seq"], "seq_to": None}
                    versions.append(current)
            prev = r
    for v in versions:
        v["is_current"] = v["seq_to"] is None
    return versions


def _len(s):
    return len(s) if s is not None else 0


def build(log: list[dict]) -> dict:
    d = decode(log)
    cust = [r for r in d["customers"] if r["customer_id"] is not None and r["customer_name"] is not None
            and r["is_active"] is not None and _len(r["customer_name"]) <= 500 and _len(r["customer_address"]) <= 500]
    prod = [r for r in d["products"] if r["product_id"] is not None and r["product_name"] is not None
            and r["barcode"] is not None and r["unity_price"] is not None and _len(r["product_name"]) <= 500
            and _len(r["barcode"]) <= 26]
    cattrs = ["customer_name", "customer_address", "is_active"]
    pattrs = ["product_name", "barcode", "unity_price", "is_active"]
    dim_c = scd2(cust, "customer_id", cattrs, lambda r: tuple(r[a] for a in cattrs))
    dim_p = scd2(prod, "product_id", pattrs,
                 lambda r: (r["product_name"], r["barcode"], _round6(r["unity_price"]), r["is_active"]))
    cv = defaultdict(list)
    for v in dim_c:
        cv[v["customer_id"]].append(v)
    pv = defaultdict(list)
    for v in dim_p:
        pv[v["product_id"]].append(v)

    def dkey(x):
        return None if x is None else x.year * 10000 + x.month * 100 + x.day

    history, rejected = [], []
    for r in d["orders"]:
        s = r["seq"]
        match = [v for v in cv.get(r["customer_id"], []) if v["seq_from"] < s and (v["seq_to"] is None or v["seq_to"] > s)]
        reason = None
        if r["customer_id"] is None or not match:
            reason = "unknown_customer"
        elif r["status"] not in STATUS:
            reason = "unknown_status"
        elif any(x is not None and not (CAL_START <= x <= CAL_END) for x in (r["order_date"], r["delivery_date"])):
            reason = "date_out_of_range"
        if reason:
            rejected.append({"seq": s, "order_id": r["order_id"], "reason": reason})
            continue
        history.append({"seq": s, "order_id": r["order_id"], "customer_sk": match[0]["sk"],
                        "order_date_sk": dkey(r["order_date"]), "delivery_date_sk": dkey(r["delivery_date"]),
                        "status_sk": STATUS[r["status"]], "updated_at": r["updated_at"]})
    hist_by_order = defaultdict(list)
    for h in history:
        hist_by_order[h["order_id"]].append(h)
    fact_orders = {o: max(hs, key=lambda h: h["seq"]) for o, hs in hist_by_order.items()}

    applied, pending = [], []
    for r in d["order_items"]:
        o, p, s = r["order_id"], r["product_id"], r["seq"]
        hs = hist_by_order.get(o, [])
        if not hs:
            pending.append({**r, "reason": "no_order"})
            continue
        t0 = max(s, min(h["seq"] for h in hs))
        cands = [v for v in pv.get(p, []) if v["seq_to"] is None or v["seq_to"] > t0]
        if not cands:
            pending.append({**r, "reason": "no_product"})
            continue
        v = min(cands, key=lambda x: x["seq_from"])
        at = max(t0, v["seq_from"])
        parent = max((h for h in hs if h["seq"] <= at), key=lambda h: h["seq"])
        applied.append({**r, "applied_at": at, "product_sk": v["sk"], "unity_price": v["unity_price"],
                        "customer_sk": parent["customer_sk"], "delivery_date_sk": parent["delivery_date_sk"],
                        "status_sk": parent["status_sk"]})
    by_item = defaultdict(list)
    for a in applied:
        by_item[a["order_item_id"]].append(a)
    fact_items = []
    for i, rs in by_item.items():
        w = max(rs, key=lambda x: x["seq"])
        first = min(rs, key=lambda x: (x["applied_at"], x["seq"]))
        order_id = first["order_id"]
        status = w["status_sk"]
        fo = fact_orders.get(order_id)
        if fo is not None and fo["seq"] > w["applied_at"]:
            status = fo["status_sk"]
        q, up = w["quantity"], w["unity_price"]
        fact_items.append({"order_item_id": i, "order_id": order_id, "product_sk": w["product_sk"],
                           "customer_sk": w["customer_sk"], "delivery_date_sk": w["delivery_date_sk"],
                           "status_sk": status, "quantity": q, "unity_price": up,
                           "line_value": None if q is None else (q * up).quantize(Q9),
                           "updated_at": w["updated_at"], "seq": w["seq"]})
    return {"decoded": d, "dim_customer": dim_c, "dim_product": dim_p, "history": history, "rejected": rejected,
            "fact_orders": fact_orders, "fact_items": fact_items, "pending": pending}
