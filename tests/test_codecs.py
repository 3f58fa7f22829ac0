"""Wire-format codecs and calendar facts on fixed vectors."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions.codec import date_key, epoch_days_to_date, epoch_millis_to_timestamp, is_json_object, variable_scale_decimal
from tidewater.plans import decode
from tidewater.plans.dimensions import calendar_dimension
from tidewater.sources.tables import CHANGE_EVENTS


@pytest.mark.parametrize("scale,encoded,want", [
    (2, "BNI=", "12.34"), (2, "+y4=", "-12.34"), (0, "AA==", "0"), (2, "AIA=", "1.28"), (0, "gA==", "-128"),
    (-2, "BQ==", "500"), (9, "BrFOn4EvNmw1", "123456789012.345678901"), (2, "not base64!", None), (2, "", None)])
def test_variable_scale_decimal(spark, scale, encoded, want):
    df = spark.createDataFrame([(scale, encoded)], "s int, v string")
    got = df.select(variable_scale_decimal(F.col("s"), F.col("v")).alias("d")).first()["d"]
    assert got == (None if want is None else Decimal(want))


def test_epoch_days_and_keys(spark):
    df = spark.createDataFrame([(0,), (-1,), (19723,), (None,), (18262,), (22279,), (22280,)], "d int")
    got = [r["k"] for r in df.select(date_key(epoch_days_to_date(F.col("d"))).alias("k")).collect()]
    assert got == [19700101, 19691231, 20240101, None, 20200101, 20301231, 20310101]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_millis_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1704067200123,), (-1,)], "ms long")
        got = [r["t"] for r in df.select(epoch_millis_to_timestamp(F.col("ms")).alias("t")).collect()]
        assert got == [dt.datetime(2024, 1, 1, 0, 0, 0, 123000), dt.datetime(1969, 12, 31, 23, 59, 59, 999000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar(spark):
    cal = calendar_dimension(spark)
    assert cal.count() == 4018
    assert cal.filter("is_weekend").count() == 1148
    rows = {r["date_sk"]: r for r in cal.filter(F.col("date_sk").isin(20210103, 20241230)).collect()}
    a, b = rows[20210103], rows[20241230]
    assert (a["year"], a["week"], a["day_of_week"], a["day_name"], a["is_weekend"]) == (2021, 53, 0, "Sunday", True)
    assert (b["year"], b["week"], b["day_of_week"], b["day_name"], b["month_name"]) == (2024, 1, 1, "Monday", "December")


@pytest.mark.parametrize("text,whole", [
    ('{"a":{"b":[1]}}', True), (' {} \n', True), ('{"a":1}]', False), ('{"a":1} x', False), ('{"a":1},{"a":2}', False),
    ('{"a":1},2] {}', False), ('{"a":1}] , {"b":2}', False), ('{"a":1}}', False), ("[]", False), ("7", False), ('{"a":', False)])
def test_only_a_whole_object_counts(spark, text, whole):
    assert spark.createDataFrame([(text,)], "v string").select(is_json_object(F.col("v"))).first()[0] is whole


def test_dates_far_out_are_refused_not_missing(spark):
    # An order record made up for the test, with a day number beyond 32 bits.
    value = '{"after":{"order_id":1,"customer_id":1,"status":"PENDING","order_date":3000000000,"delivery_date":null},"op":"c"}'
    log = spark.createDataFrame([(1, decode.topic("orders"), 0, "{}", value, dt.datetime(2026, 3, 2))], CHANGE_EVENTS)
    row = decode.decode_order_changes(log).first()
    assert (row["order_date"], row["delivery_date"]) == (dt.date(9999, 12, 31), None)
