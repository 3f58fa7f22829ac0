"""Skew-safe scans along a key's sequence of rows.

Many warehouse rules look at the previous or next row of the same key in log
order (a change against the row before it, a version closed by the next one),
or at the last row of another kind before a position (the customer version
current when an order arrives). Spark expresses these with windows
partitioned by the key, but one window partition is one task, and one key
(a standing order, a best-selling product) may hold a third of the log.

`scan_last` therefore splits the rows of such keys into ranges of the position
column ("chunks") and windows over (key, chunk). The last value of each chunk
is then carried into the following chunks of the same key through a small
per-chunk summary. No task holds more than one chunk of such a key, the summary
holds at most `chunks` rows per key, and the result is the same as a single
window over the whole key. All other keys use that single window directly.
Keys are counted by hash group, so finding the crowded ones takes no shuffle of
the keys themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK = "_tw_chunk"
_IN = "_tw_in_chunk"
_PREV = "_tw_prev_chunks"
_LAST = "_tw_chunk_last"
HASH_GROUPS = 4096


@dataclass(frozen=True)
class PositionSpace:
    """The range of log positions a job works on, cut into equal-width chunks.

    Only keys in hash groups of more than `whole` rows are cut.
    """

    low: int
    high: int
    chunks: int
    whole: int = 0

    @property
    def width(self) -> int:
        return max(1, (self.high - self.low) // max(1, self.chunks) + 1)

    def chunk(self, position: Column) -> Column:
        """Chunk number of a position; positions outside the range clamp to the ends."""
        raw = F.floor((position - F.lit(self.low)) / F.lit(self.width))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.chunks - 1)).cast("int")

    @staticmethod
    def of(df: DataFrame, column: str = "seq", chunks: int | None = None, extra_rows: int = 0) -> "PositionSpace":
        """Measure the position range and size of a table (one small aggregate).

        When the table (plus `extra_rows` that will join it in scans) is no
        larger than one task's budget, no key can exceed that budget, so a
        single chunk is used and scans are plain keyed windows.
        """
        row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("n")).first()
        lo = row["lo"] if row["lo"] is not None else 0
        hi = row["hi"] if row["hi"] is not None else 0
        spark = df.sparkSession
        if chunks is None:
            chunks = 1 if row["n"] + extra_rows <= rows_per_task(spark) else default_chunks(spark)
        return PositionSpace(int(lo), int(hi), chunks, rows_per_task(spark))


def rows_per_task(spark: SparkSession) -> int:
    """Rows one task may window on its own (setting tidewater.scan.rowsPerTask)."""
    return int(spark.conf.get("tidewater.scan.rowsPerTask", "2000000"))


def default_chunks(spark: SparkSession) -> int:
    """Chunks per key range: a few per shuffle partition, so a hot key spreads over all tasks."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) * 4)


def _hash_group(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_GROUPS))


def crowded_keys(rows: DataFrame, keys: list[str], space: PositionSpace) -> Column | None:
    """Whether a row's key may have too many rows for one task; None if no key has."""
    if space.chunks <= 1:
        return None
    if not space.whole:
        return F.lit(True)
    sizes = rows.groupBy(_hash_group(keys).alias("hash_group")).agg(F.count(F.lit(1)).alias("n"))
    found = [row["hash_group"] for row in sizes.where(F.col("n") > space.whole).collect()]
    return _hash_group(keys).isin(found) if found else None


def scan_last(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    position: Column,
    value: Column,
    out: str,
    space: PositionSpace,
    inclusive: bool = False,
    reverse: bool = False,
    keep_chunk: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add `out`: the last non-null `value` among earlier rows of the same keys.

    Rows are ordered by `order` (ascending; descending with `reverse`, which
    turns "last before" into "first after"). `position` must agree with the
    first element of `order`; it decides the chunk. With `inclusive` the row
    itself counts. With `keep_chunk` the chunk column stays on the result, so a
    following scan over the same keys and positions reuses its partitioning
    instead of shuffling again. `counted` has at least as many rows of every key
    as `df`, for finding crowded keys where `df` is costly to compute twice.
    """
    crowded = crowded_keys(df if counted is None else counted, keys, space)
    if crowded is None:
        sort = [c.desc() for c in order] if reverse else [c.asc() for c in order]
        upper = Window.currentRow if inclusive else -1
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, upper)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    had_chunk = CHUNK in df.columns
    chunk_of = F.col(CHUNK) if had_chunk else F.when(crowded, space.chunk(position)).otherwise(0)
    if reverse:
        sort = [c.desc() for c in order]
        chunk_sort = F.col(CHUNK).desc()
    else:
        sort = [c.asc() for c in order]
        chunk_sort = F.col(CHUNK).asc()
    upper = Window.currentRow if inclusive else -1
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*sort).rowsBetween(Window.unboundedPreceding, upper)
    staged = (
        df.withColumn("_tw_value", value)
        .withColumn(CHUNK, chunk_of)
        .withColumn(_IN, F.last("_tw_value", ignorenulls=True).over(in_chunk))
    )
    # Last non-null value of each (key, chunk): the order struct picks the latest row.
    order_struct = F.struct(*order)
    pick = F.when(F.col("_tw_value").isNotNull(), order_struct)
    summary_agg = F.min_by("_tw_value", pick) if reverse else F.max_by("_tw_value", pick)
    summary = staged.where(crowded).groupBy(*keys, CHUNK).agg(summary_agg.alias(_LAST))
    across = Window.partitionBy(*keys).orderBy(chunk_sort).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(_PREV, F.last(_LAST, ignorenulls=True).over(across)).drop(_LAST)
    joined = staged.join(summary, on=[*keys, CHUNK], how="left")
    result = joined.withColumn(out, F.coalesce(F.col(_IN), F.col(_PREV))).drop("_tw_value", _IN, _PREV)
    return result if keep_chunk else result.drop(CHUNK)


def ranked_rows(df: DataFrame, order: list[str | Column]) -> tuple[DataFrame, DataFrame]:
    """Add `_rank` (0, 1, ...) in `order` without funnelling rows through one partition.

    Rows are range-partitioned by the order; each partition's row count gives
    its starting rank (only one count per partition reaches the driver), and a
    row's rank is that start plus its row number inside the partition. The
    partitioned rows are persisted so ranks and counts agree; the second value
    returned is that persisted frame, for the caller to unpersist when done.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, running = [], 0
    for pid, c in counts:
        starts += [F.lit(pid), F.lit(running)]
        running += c
    if not starts:
        return ranged.withColumn("_rank", F.lit(0).cast("long")).drop("_pid"), ranged
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1
    ranked = ranged.withColumn("_rank", (F.create_map(*starts)[F.col("_pid")] + within).cast("long")).drop("_pid")
    return ranked, ranged
