"""Type-2 history, as-of lookups and latest-row upserts as set-based operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import PositionSpace, scan_last

MAX_POSITION = 9_223_372_036_854_775_807


def scd2(
    rows: DataFrame,
    key: str,
    attrs: list[str],
    tracked: list[Column],
    space: PositionSpace,
    sk: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build type-2 versions from change rows (key, seq, op, *attrs, updated_at).

    Per key in seq order: a non-delete opens a version when it is the first
    row, follows a delete, or differs null-safely from the previous row in the
    `tracked` expressions; a delete closes the open version when the previous
    row exists and is not a delete. Each version runs from its opening row to
    the next opening or closing row. The surrogate key is the opening seq.

    With `stored` (earlier versions in the same layout), the latest stored
    version of every key present in `rows` re-enters as an opening row (and a
    closing row if it was closed), so a slice of the log continues the stored
    history; the result is the full, updated version table.
    """
    events = rows.select(
        key, "seq", (F.col("op") == "d").alias("_del"), *attrs, F.col("updated_at").alias("_ts"), F.lit(False).alias("_stored")
    )
    latest = None
    if stored is not None:
        touched = rows.select(key).distinct()
        cols = [sk, *attrs, "valid_from", "valid_to", "seq_from", "seq_to"]
        latest = (
            stored.join(touched, key, "left_semi")
            .groupBy(key)
            .agg(F.max_by(F.struct(*cols), "seq_from").alias("_v"))
            .select(key, "_v.*")
        )
        opened = latest.select(key, F.col("seq_from").alias("seq"), F.lit(False).alias("_del"), *attrs,
                               F.col("valid_from").alias("_ts"), F.lit(True).alias("_stored"))
        closed = latest.filter(F.col("seq_to").isNotNull()).select(
            key, F.col("seq_to").alias("seq"), F.lit(True).alias("_del"), *attrs,
            F.col("valid_to").alias("_ts"), F.lit(True).alias("_stored"))
        events = events.unionByName(opened).unionByName(closed)
    events = events.withColumn("_cmp", F.struct(*[c.alias(f"t{i}") for i, c in enumerate(tracked)]))
    prev = scan_last(events, [key], [F.col("seq")], F.col("seq"), F.struct(F.col("_del"), F.col("_cmp")), "_prev", space,
                     keep_chunk=True, counted=events)
    p = F.col("_prev")
    opens = ~F.col("_del") & (p.isNull() | p.getField("_del") | ~F.col("_cmp").eqNullSafe(p.getField("_cmp")))
    closes = F.col("_del") & p.isNotNull() & ~p.getField("_del")
    bounds = prev.filter(F.col("_stored") | opens | closes).drop("_prev", "_cmp")
    nxt = scan_last(bounds, [key], [F.col("seq")], F.col("seq"), F.struct(F.col("seq"), F.col("_ts")), "_next", space,
                    reverse=True, counted=events)
    versions = nxt.filter(~F.col("_del")).select(
        F.col("seq").alias(sk),
        key,
        *attrs,
        F.col("_ts").alias("valid_from"),
        F.col("_next._ts").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        F.col("seq").alias("seq_from"),
        F.col("_next.seq").alias("seq_to"),
    )
    if stored is None:
        return versions
    kept = stored.join(latest.select(sk), sk, "left_anti")
    return kept.unionByName(versions)


def latest_by(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the highest `order` (an upsert where the last arrival wins).

    A grouped max_by combines partially on the map side, so a hot key costs
    one small partial state per task instead of one huge task.
    """
    return df.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_r")).select(key, "_r.*")
