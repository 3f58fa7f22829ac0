"""Which records of a partitioned source a store has applied already.

The store keeps ranges of offsets for every topic partition. A stream reads a
partition in order, so a batch's first and last offset tell what it covered, and
what lies between two batches of one stream holds no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ranges = dict[str, list[list[int]]]


def partition_name() -> Column:
    return F.concat_ws("/", "topic", "partition")


def unapplied(batch: DataFrame, applied: Ranges) -> DataFrame:
    """The batch's records outside the applied ranges. There are a few ranges per partition, so they are broadcast."""
    rows = [(name, low, high) for name, ranges in applied.items() for low, high in ranges]
    known = batch.sparkSession.createDataFrame(rows, "applied_partition string, low bigint, high bigint")
    is_known = (partition_name() == F.col("applied_partition")) & F.col("offset").between(F.col("low"), F.col("high"))
    return batch.join(F.broadcast(known), is_known, "left_anti")


def with_range(ranges: list[list[int]], low: int, high: int, continues: bool) -> list[list[int]]:
    """The ranges and a new one, joined where they touch; continues: nothing lies between it and the range before."""
    joined: list[list[int]] = []
    for first, last in sorted([*ranges, [low, high]]):
        touches = joined and (first <= joined[-1][1] + 1 or (continues and first == low))
        if touches:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def with_batch(applied: Ranges, batch: DataFrame, continues: bool) -> Ranges:
    """The applied ranges after a micro-batch; continues: the stream has applied a batch before."""
    covered = batch.groupBy(partition_name().alias("name")).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    return applied | {row["name"]: with_range(applied.get(row["name"], []), row["low"], row["high"], continues) for row in covered}
