"""The k-th row of an order, and ranks, without sorting all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import written

# Keys tried in each round.
PIVOTS = 32


def key_literal(key: Row, columns: list[str]) -> Column:
    return F.struct(*(F.lit(key[name]).cast("long").alias(name) for name in columns))


def kth_key(rows: DataFrame, columns: list[str], k: int) -> Row:
    """The k-th smallest (from 1) of the rows' keys, which the given long columns form in this order; nulls come first.

    Quickselect: each round takes some of the remaining keys at random as pivots,
    counts the keys equal to each pivot and those between neighbours, and goes on
    with the part that holds the k-th key.
    """
    rows, key = rows.select(*columns), F.struct(*columns)
    while True:
        pivots = rows.orderBy(F.rand()).limit(PIVOTS).distinct().sort(*columns).collect()
        tried = F.array(*(key_literal(pivot, columns) for pivot in pivots))
        smaller_pivots = F.size(F.filter(tried, lambda pivot: pivot < key))
        parts = rows.groupBy(smaller_pivots.alias("at"), F.array_contains(tried, key).alias("equal")).count().collect()
        for at, equal, size in sorted(map(tuple, parts)):
            if k <= size:
                break
            k -= size
        else:
            raise ValueError("there are fewer than k rows")
        if equal:
            return pivots[at]
        if at > 0:
            rows = rows.where(key > key_literal(pivots[at - 1], columns))
        if at < len(pivots):
            rows = rows.where(key < key_literal(pivots[at], columns))


def ranked(rows: DataFrame, columns: list[str], output: str) -> DataFrame:
    """The rows with their rank (1, 2, 3, ...) by the given columns, ascending, nulls first; equal rows in any order.

    Rows are sorted in ranges. Only the number of rows per range is summed up in one place.
    """
    place = F.monotonically_increasing_id()  # the range's number, then 33 bits for the row's number within it
    sorted_rows = rows.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn(output, place)
    placed = written(sorted_rows, "ranked-rows")
    part = F.shiftright(output, 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("part").alias("ranked_part"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ranked_start"))
    within = F.col(output).bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), part == F.col("ranked_part")).select(*rows.columns, (F.col("ranked_start") + within + 1).alias(output))
