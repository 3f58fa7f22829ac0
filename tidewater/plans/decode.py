"""Landing and decoding of raw change records.

A record is a JSON envelope {before, after, source, op, ...}. Decoding keeps
one typed row per usable record and explains every other record with a single
reason, so the four decoders and `change_event_rejects` together account for
every distinct log position exactly once.

`classify` parses a record with the row images as string maps, to see which
keys are present, since a missing key and an explicit null differ; typed images
take another pass. `typed_images` needs one pass for nearly all records. Prices are parsed
straight into decimal(27,9) because copying a JSON number into a string goes
through a double and loses digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import (
    epoch_days_to_date,
    epoch_millis_to_timestamp,
    is_json_object,
    is_tombstone,
    variable_scale_decimal,
)

DEFAULT_PREFIX = "shopdb.public"
SOURCE_TABLES = ("customers", "products", "orders", "order_items")
OPS = ("c", "u", "d", "r")

_AUDIT = "updated_at bigint, updated_by bigint, created_at bigint, created_by bigint"
IMAGE_DDL = {
    "customers": f"customer_id bigint, customer_name string, customer_address string, is_active boolean, {_AUDIT}",
    "products": f"product_id bigint, product_name string, barcode string, unity_price decimal(27,9), is_active boolean, {_AUDIT}",
    "orders": f"order_id bigint, order_date bigint, delivery_date bigint, customer_id bigint, status string, {_AUDIT}",
    "order_items": f"order_item_id bigint, order_id bigint, product_id bigint, quanity int, {_AUDIT}",
}
REQUIRED_KEYS = {
    "customers": ("customer_id", "customer_name", "is_active"),
    "products": ("product_id", "product_name", "barcode", "unity_price"),
    "orders": ("order_id", "customer_id", "status"),
    "order_items": ("order_item_id", "order_id", "product_id"),
}
# Dimensions fall back to the old image (so deletes carry their row); facts use
# the new image only, so their deletes have no image.
AFTER_ONLY = {"orders", "order_items"}

_ENVELOPE = "op string, before map<string,string>, after map<string,string>, source struct<ts_ms: bigint>"


def topic(table: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Topic of a source table."""
    return f"{prefix}.{table}"


def land_changes(raw: DataFrame) -> DataFrame:
    """One row per log position: rows equal in seq are copies of one delivery.

    Re-sends under a new seq and tombstones stay. Idempotent: landing a landed
    log changes nothing. Copies are equal in every column, so a hash distinct
    over the whole row (combined map-side, no per-row buffers) keeps exactly
    one row per seq.
    """
    return raw.distinct()


def _table_of(topic_col: Column, prefix: str) -> Column:
    expr = None
    for t in SOURCE_TABLES:
        cond = topic_col == F.lit(topic(t, prefix))
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def _non_empty(m: Column) -> Column:
    return m.isNotNull() & (F.size(m) > 0)


def classify(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add `table`, `op`, `side` (chosen image) and `reason` (null when usable).

    Reasons, first that applies: unknown_topic, tombstone, malformed,
    unsupported_op, no_image, missing_key.
    """
    env = F.when(~is_tombstone(F.col("value")), F.from_json("value", _ENVELOPE))
    df = (
        landed.withColumn("table", _table_of(F.col("topic"), prefix))
        .withColumn("_tomb", is_tombstone(F.col("value")))
        .withColumn("_obj", F.when(~F.col("_tomb"), is_json_object(F.col("value"))))
        .withColumn("_env", F.when(F.col("_obj"), env))
        .withColumn("op", F.col("_env.op"))
        .withColumn("source_ts_ms", F.col("_env.source.ts_ms"))
    )
    after_ok = _non_empty(F.col("_env.after"))
    before_ok = _non_empty(F.col("_env.before"))
    after_only = F.col("table").isin(*AFTER_ONLY)
    side = F.when(after_ok, F.lit("after")).when(~after_only & before_ok, F.lit("before"))
    df = df.withColumn("side", side)
    image = F.when(F.col("side") == "after", F.col("_env.after")).when(F.col("side") == "before", F.col("_env.before"))
    df = df.withColumn("image_keys", image)
    missing = None
    for t, keys in REQUIRED_KEYS.items():
        lacks = None
        for k in keys:
            c = ~F.map_contains_key(F.col("image_keys"), k)
            lacks = c if lacks is None else (lacks | c)
        cond = F.col("table") == t
        missing = F.when(cond, lacks) if missing is None else missing.when(cond, lacks)
    reason = (
        F.when(F.col("table").isNull(), F.lit("unknown_topic"))
        .when(F.col("_tomb"), F.lit("tombstone"))
        .when(~F.col("_obj"), F.lit("malformed"))
        .when(F.col("op").isNull() | ~F.col("op").isin(*OPS), F.lit("unsupported_op"))
        .when(F.col("side").isNull(), F.lit("no_image"))
        .when(missing, F.lit("missing_key"))
    )
    return df.withColumn("reason", reason).drop("_tomb", "_obj", "_env")


def _typed_image(table: str) -> Column:
    ddl = f"before struct<{IMAGE_DDL[table]}>, after struct<{IMAGE_DDL[table]}>"
    parsed = F.from_json("value", ddl)
    return F.when(F.col("side") == "after", parsed.getField("after")).otherwise(parsed.getField("before"))


def _classified(df: DataFrame, prefix: str) -> DataFrame:
    return df if "reason" in df.columns else classify(df, prefix)


# Any table's image: no column name has two types.
_ANY_IMAGE = "struct<" + ", ".join(dict.fromkeys(column for ddl in IMAGE_DDL.values() for column in ddl.split(", "))) + ">"
# With this option from_json takes no text that is_json_object refuses.
_STRICT = {"allowNonNumericNumbers": "false"}


def _complete(image: Column) -> Column:
    """Whether an image has a value for everything its table requires, and products their is_active."""
    checks = None
    for table, keys in REQUIRED_KEYS.items():
        values = [image.getField(key).isNotNull() for key in dict.fromkeys((*keys, "is_active") if table == "products" else keys)]
        found = reduce(Column.__and__, values)
        checks = F.when(F.col("table") == table, found) if checks is None else checks.when(F.col("table") == table, found)
    return F.coalesce(checks, F.lit(False))


def typed_images(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Classified records with the typed image of every usable one instead of their text.

    They are a small part of the log's size, so they can be kept for the four
    decoders and the reject audit. Parsing is the largest cost of a load, so a
    record is parsed once: if its typed image has every required value, it is
    usable. Only the others are classified by the keys they hold.

    The text is read as the one element of a list, so anything behind the record
    shows. A text with a closing bracket could end that list itself and is left
    to `classify`.
    """
    records = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), f"array<struct<op string, before {_ANY_IMAGE}, after {_ANY_IMAGE}>>", _STRICT)
    rows = landed.withColumn("table", _table_of(F.col("topic"), prefix)).withColumn("_records", records)
    rows = rows.withColumn("_record", F.when((F.size("_records") == 1) & ~F.contains("value", F.lit("]")), F.get("_records", F.lit(0))))
    after, before = F.col("_record.after"), F.col("_record.before")
    image = F.when(_complete(after), after).when(after.isNull() & ~F.col("table").isin(*AFTER_ONLY) & _complete(before), before)
    rows = rows.withColumns({"_image": F.when(F.col("_record.op").isin(*OPS), image), "_op": F.col("_record.op")}).drop("_records", "_record")

    done = F.col("_image").isNotNull()
    rows = classify(rows.withColumn("value", F.when(~done, F.col("value"))), prefix)  # a missing text costs no parsing
    parsed = F.from_json("value", f"before {_ANY_IMAGE}, after {_ANY_IMAGE}")
    usable = ~done & F.col("reason").isNull()
    late_image = F.when(F.col("side") == "after", parsed.getField("after")).otherwise(parsed.getField("before"))
    result = F.struct(F.when(done, F.col("_op")).otherwise(F.col("op")).alias("op"), F.when(~done, F.col("reason")).alias("reason"),
                      F.when(usable & (F.col("table") == "products"), F.col("image_keys")).alias("image_keys"),
                      F.when(done, F.col("_image")).when(usable, late_image).alias("image"))
    # As the output of a generator, the results stay out of filters that readers set, which would parse again.
    return rows.select("seq", "topic", "ingest_ts", "table", F.inline_outer(F.array(result)))


def usable_records(landed: DataFrame, table: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records of one table that a decoder accepts, with the typed image as `img`.

    `landed` may already be classified (see `classify` and `typed_images`), so one
    classification pass serves all four decoders and the reject audit.
    """
    rows = landed.filter(F.col("topic") == topic(table, prefix))
    image = F.col("image") if "image" in landed.columns else _typed_image(table)
    return _classified(rows, prefix).filter(F.col("reason").isNull()).withColumn("img", image)


def _updated_at() -> Column:
    return F.coalesce(epoch_millis_to_timestamp(F.col("img.updated_at")), F.col("ingest_ts"))


def decode_customer_changes(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed customer change rows, one per usable record; text exactly as sent."""
    return usable_records(landed, "customers", prefix).select(
        "seq",
        "op",
        F.col("img.customer_id").alias("customer_id"),
        F.col("img.customer_name").alias("customer_name"),
        F.col("img.customer_address").alias("customer_address"),
        F.col("img.is_active").alias("is_active"),
        _updated_at().alias("updated_at"),
    )


def price_of_image() -> Column:
    """unity_price from a typed image: plain number or numeric string, else {scale, value}."""
    obj = F.from_json(F.col("image_keys").getItem("unity_price"), "scale int, value string")
    return F.coalesce(F.col("img.unity_price"), variable_scale_decimal(obj.getField("scale"), obj.getField("value")))


def decode_product_changes(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed product change rows with exact decimal prices; an absent is_active means true."""
    is_sent = F.coalesce(F.map_contains_key(F.col("image_keys"), "is_active"), F.lit(False))
    active = F.coalesce("img.is_active", F.when(~is_sent, F.lit(True)))
    return usable_records(landed, "products", prefix).select(
        "seq",
        "op",
        F.col("img.product_id").alias("product_id"),
        F.col("img.product_name").alias("product_name"),
        F.col("img.barcode").alias("barcode"),
        price_of_image().alias("unity_price"),
        active.alias("is_active"),
        _updated_at().alias("updated_at"),
    )


def decode_order_changes(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed order rows from the new image; deletes never appear."""
    return usable_records(landed, "orders", prefix).select(
        "seq",
        "op",
        F.col("img.order_id").alias("order_id"),
        epoch_days_to_date(F.col("img.order_date")).alias("order_date"),
        epoch_days_to_date(F.col("img.delivery_date")).alias("delivery_date"),
        F.col("img.customer_id").alias("customer_id"),
        F.col("img.status").alias("status"),
        _updated_at().alias("updated_at"),
    )


def decode_order_item_changes(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Typed order-item rows; the source's `quanity` becomes `quantity`."""
    return usable_records(landed, "order_items", prefix).select(
        "seq",
        "op",
        F.col("img.order_item_id").alias("order_item_id"),
        F.col("img.order_id").alias("order_id"),
        F.col("img.product_id").alias("product_id"),
        F.col("img.quanity").alias("quantity"),
        _updated_at().alias("updated_at"),
    )


def change_event_rejects(landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every landed record no decoder accepts, with the first reason that applies."""
    return _classified(landed, prefix).filter(F.col("reason").isNotNull()).select("seq", "topic", "reason", "value")
