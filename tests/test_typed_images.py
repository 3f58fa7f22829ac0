"""Records are read once where that shows that they are usable, and judged by their keys otherwise."""

from tidewater.plans import decode
from tidewater.sources.tables import CHANGE_EVENTS

ORDER = '"order_id":7,"customer_id":3,"status":"PENDING"'
PRODUCT = '"product_id":1,"product_name":"Nail","barcode":"12","unity_price":2.5'
CUSTOMER = '"customer_id":3,"customer_name":"Ann","is_active":true'

# Made-up records: (table, text, expected reason, expected id in the image, whether their keys are kept).
RECORDS = [
    ("orders", f'{{"op":"c","after":{{{ORDER}}}}}', None, 7, False),
    ("orders", f'{{"op":"c","after":{{{ORDER},"updated_at":"late"}}}}', None, 7, False),
    ("orders", f'{{"op":"c","after":{{{ORDER}}},"tags":["a]"]}}', None, 7, False),
    ("orders", f'{{"op":"c","after":{{{ORDER}}}}} behind', "malformed", None, False),
    ("orders", f'{{"op":"c","after":{{{ORDER}}}}},{{}}', "malformed", None, False),
    ("orders", f'{{"op":"c","after":{{{ORDER}}}}}] [', "malformed", None, False),
    ("orders", "{'op':'c','after':{'order_id':7,'customer_id':3,'status':'PENDING'}}", None, 7, False),
    ("orders", f'{{"op":"c","after":{{{ORDER}}},"size":NaN}}', "malformed", None, False),
    ("orders", f'{{"op":"x","after":{{{ORDER}}}}}', "unsupported_op", None, False),
    ("orders", f'{{"op":"d","before":{{{ORDER}}},"after":null}}', "no_image", None, False),
    ("orders", '{"op":"c","after":{"order_id":7,"customer_id":null,"status":"PENDING"}}', None, 7, False),
    ("orders", '{"op":"c","after":{"order_id":7,"status":"PENDING"}}', "missing_key", None, False),
    ("orders", None, "tombstone", None, False),
    ("customers", f'{{"op":"d","before":{{{CUSTOMER}}},"after":null}}', None, 3, False),
    ("customers", f'{{"op":"d","before":{{{CUSTOMER}}},"after":{{}}}}', None, 3, False),
    ("products", f'{{"op":"c","after":{{{PRODUCT},"is_active":false}}}}', None, 1, False),
    ("products", f'{{"op":"c","after":{{{PRODUCT}}}}}', None, 1, True),
    ("other", f'{{"op":"c","after":{{{ORDER}}}}}', "unknown_topic", None, False),
]
ID = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}


def test_reason_and_image_of_every_record(spark):
    rows = [(i, decode.topic(table), 0, None, text, None) for i, (table, text, *_) in enumerate(RECORDS)]
    found = decode.typed_images(spark.createDataFrame(rows, CHANGE_EVENTS)).orderBy("seq").collect()
    seen = [(r["reason"], r["image"] and r["image"][ID[RECORDS[r["seq"]][0]]], r["image_keys"] is not None) for r in found]
    assert seen == [tuple(expected) for _, _, *expected in RECORDS]


def test_absent_and_null_is_active_differ(spark):
    texts = [f'{{"op":"c","after":{{{PRODUCT}{active}}}}}' for active in ("", ',"is_active":null', ',"is_active":false', ',"is_active":true')]
    rows = [(i, decode.topic("products"), 0, None, text, None) for i, text in enumerate(texts)]
    changes = decode.decode_product_changes(decode.typed_images(spark.createDataFrame(rows, CHANGE_EVENTS)))
    assert [r["is_active"] for r in changes.orderBy("seq").collect()] == [True, None, False, True]
