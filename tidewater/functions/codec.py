"""Column expressions that decode the wire formats of change records.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch instants outside years 1..9999 cannot be represented; they decode to
# null instead of failing the job under ANSI arithmetic.
_MAX_EPOCH_MS = 253_402_300_799_999
_MIN_EPOCH_DAYS, _MAX_EPOCH_DAYS = -719_162, 2_932_896
# Decimal images carry an unscaled integer; 15 bytes keep it inside decimal(38,0).
_MAX_DECIMAL_BYTES = 15



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Milliseconds since 1970-01-01 as a zoneless UTC timestamp; null passes through.

    Adding to a zoneless epoch keeps the result independent of the session zone.
    """
    return F.when(F.abs(ms) <= F.lit(_MAX_EPOCH_MS), F.timestamp_add("MILLISECOND", ms, _epoch()))


def epoch_days_to_date(days: Column) -> Column:
    """Integer days since 1970-01-01 as a date; null passes through.

    Days beyond years 1 to 9999 become the first or last of these dates, so that
    a later range check refuses them instead of seeing no date.
    """
    nearest = F.greatest(F.least(days, F.lit(_MAX_EPOCH_DAYS)), F.lit(_MIN_EPOCH_DAYS))
    return F.when(days.isNotNull(), F.date_from_unix_date(nearest.cast("int")))


def date_key(d: Column) -> Column:
    """A date as its yyyyMMdd integer key, as the calendar dimension stores it."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column) -> Column:
    """Inverse of date_key."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def timestamp_to_epoch_millis(ts: Column) -> Column:
    """A zoneless timestamp as milliseconds since 1970-01-01."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def date_to_epoch_days(d: Column) -> Column:
    """A date as integer days since 1970-01-01."""
    return F.unix_date(d)


def variable_scale_decimal(scale: Column, encoded: Column) -> Column:
    """Decode {scale, value}: base64 big-endian two's-complement integer times 10^-scale.

    The bytes are folded into decimal(38,0) starting from -1 when the top bit
    is set, which yields the signed value directly; the result is exact and
    never passes through binary floating point.
    """
    raw = F.try_to_binary(encoded, F.lit("base64"))
    hexed = F.hex(raw)
    n = F.length(raw)
    first = F.conv(F.substring(hexed, 1, 2), 16, 10).cast("int")
    init = F.when(first >= 128, F.lit(-1)).otherwise(F.lit(0)).cast("decimal(38,0)")
    unscaled = F.aggregate(
        F.sequence(F.lit(1), n),
        init,
        lambda acc, i: (acc * 256 + F.conv(F.substring(hexed, i * 2 - 1, 2), 16, 10).cast("int")).cast("decimal(38,0)"),
    )
    text = F.concat(unscaled.cast("string"), F.lit("E"), (-scale).cast("string"))
    ok = raw.isNotNull() & (n > 0) & (n <= _MAX_DECIMAL_BYTES) & scale.isNotNull() & (F.abs(scale) <= 30)
    return F.when(ok, text.try_cast("decimal(27,9)"))


def is_tombstone(value: Column) -> Column:
    """Null, empty, white space only, or the JSON literal null."""
    return value.isNull() | value.rlike(r"^\s*(null)?\s*$")


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object.

    The parser stops at the first complete value and ignores what follows. Only a
    text that is one value makes a list of one element alone, and of two with
    another behind it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone & followed, F.lit(False))
