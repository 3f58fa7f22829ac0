"""Comparing rows that share a group, without a task that holds a large group.

Groups of up to BLOCK_ROWS rows are one block. A larger group is dealt into
parts of about that size, and every two parts meet in a block of their own, so
all pairs are still compared, in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 128
# `side` of rows that are compared with all others of their block; else rows of side 0 meet those of side 1.
EVERY = 2


def group_sizes(members: DataFrame) -> DataFrame:
    """Rows of members (group_key, id) in groups of two or more, with the group's size as n_members."""
    sizes = members.groupBy("group_key").agg(F.count("*").alias("n_members")).where("n_members > 1")
    return members.join(sizes, "group_key")


def comparison_blocks(sized: DataFrame) -> DataFrame:
    """(block, side, other columns) from rows with group_key, n_members and id."""
    parts = F.ceil(F.col("n_members") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    dealt = sized.withColumn("parts", parts).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("own") == F.col("other"), EVERY).when(F.col("own") < F.col("other"), 0).otherwise(1)
    # Rows of one part alone meet there, and cross blocks hold the rows of both parts.
    block = F.xxhash64("group_key", F.least("own", "other"), F.greatest("own", "other"))
    rest = [c for c in sized.columns if c not in ("group_key", "n_members")]
    return dealt.select(block.alias("block"), side.cast("int").alias("side"), *rest)


def part_of(n: str) -> Column:
    """A row's part, of as many as n rows fill."""
    return F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col(n) / BLOCK_ROWS)).cast("int")


def sample_blocks(sized: DataFrame) -> DataFrame:
    """(block, side, other columns): each row once, so those of a large group meet only the rows of their own part."""
    rest = [c for c in sized.columns if c not in ("group_key", "n_members")]
    return sized.select(F.xxhash64("group_key", part_of("n_members")).alias("block"), F.lit(EVERY).alias("side"), *rest)


def main_components(members: DataFrame) -> DataFrame:
    """(group_key, main, n_main, n_rest) of groups with several components; main is the most frequent one there."""
    counts = members.groupBy("group_key", "component").agg(F.count("*").alias("n"))
    main = F.max(F.struct("n", "component")).alias("most")
    groups = counts.groupBy("group_key").agg(main, F.sum("n").alias("n"))
    return groups.select("group_key", F.col("most.component").alias("main"), F.col("most.n").alias("n_main"), (F.col("n") - F.col("most.n")).alias("n_rest")).where("n_rest > 0")


def component_blocks(members: DataFrame) -> DataFrame:
    """(block, side, other columns) in which all rows of a group meet, but for those of its main component among themselves.

    members: those of main_components() and id, component. Where nearly all rows
    of a large group are linked already, only the few others are repeated.
    """
    small = F.col("n_main") + F.col("n_rest") <= BLOCK_ROWS
    is_main = F.col("component") == F.col("main")
    main_parts, rest_parts = (F.ceil(F.col(n) / BLOCK_ROWS).cast("int") for n in ("n_main", "n_rest"))
    # Parts of the rest are numbered from 0, those of the main component from -1 down.
    own = F.when(small, 0).when(is_main, -1 - part_of("n_main")).otherwise(part_of("n_rest"))
    first, last = F.when(small | is_main, 0).otherwise(-main_parts), F.when(small, 0).otherwise(rest_parts - 1)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(first, last)))
    side = F.when(F.col("own") == F.col("other"), EVERY).when(F.col("own") < F.col("other"), 0).otherwise(1)
    block = F.xxhash64("group_key", F.least("own", "other"), F.greatest("own", "other"))
    rest = [c for c in members.columns if c not in ("group_key", "main", "n_main", "n_rest")]
    return dealt.select(block.alias("block"), side.cast("int").alias("side"), *rest)


def blocks_around(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """(block, side, id, component) in which each inner row of a group meets each outer one, and none of its own kind.

    Both have group_key, id, component and the group's numbers of rows, n_inner and n_outer.
    """

    def dealt(rows: DataFrame, side: int, own: str, other: str) -> DataFrame:
        parts = F.explode(F.sequence(F.lit(0), F.ceil(F.col(other) / BLOCK_ROWS).cast("int") - 1))
        found = rows.select("group_key", "id", "component", part_of(own).alias("own"), parts.alias("other"))
        places = ("own", "other") if side == 0 else ("other", "own")
        return found.select(F.xxhash64("group_key", *places, F.lit("around")).alias("block"), F.lit(side).alias("side"), "id", "component")

    return dealt(inner, 0, "n_inner", "n_outer").unionByName(dealt(outer, 1, "n_outer", "n_inner"))


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows with each block together in one task, in order."""
    return rows.repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where a block ends, from batches in order of their first column, `block`."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        block = table["block"].to_numpy()
        end = int(np.searchsorted(block, block[-1])) if len(block) else 0
        if end:
            yield table.slice(0, end)
        rest = table.slice(end)
    if rest is not None and len(rest):
        yield rest


def pairs_in_blocks(block: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the rows to compare: each pair of a block once, in steps of equal distance."""
    for step in range(1, len(block)):
        first = np.flatnonzero(block[:-step] == block[step:])
        if not len(first):
            return
        second = first + step
        meets = (side[first] == EVERY) | (side[first] != side[second])
        yield first[meets], second[meets]
