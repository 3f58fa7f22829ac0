"""Vectors that point nearly the same way, by lattice hashing.

A table projects each unit vector to 8 random dimensions, LATTICES times, and
rounds every projection to the nearest point of the E8 lattice. The points name
a cell. A vector also enters the cells next to its own whose borders are
closest. Vectors that meet in a cell of any of TABLES tables are compared by
their exact cosine in double precision.

Only vectors of one label are compared. Equal vectors of a label form one class
that is compared once and counts with its size. Vectors without a label, null,
empty or zero vectors, and those with a null or non-finite component are linked
with nothing; so are vectors of different lengths. Large cells are compared in
blocks. Rows with equal ids count as vectors of their own. No vectors give an
empty table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import comparison_blocks, group_sizes, in_blocks, pairs_in_blocks, whole_blocks
from tidewater.llm.components import connected_components
from tidewater.llm.memory import lean
from tidewater.llm.scratch import written

TABLES = 12
LATTICES = 2
# Lattice steps per unit of projected length: larger cells find more and compare more.
SCALE = 0.45
MIX = np.uint64(0x9E3779B97F4A7C15)


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    halves = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array([*whole, *halves], float)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum: where it is odd, the worst rounded coordinate goes the other way."""
    near = np.round(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest points of E8: integer points with an even sum, or those shifted by one half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cell_names(unit: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    """For each table, the vectors' own cells and then the closest cells beside them."""
    around = lattice_neighbours()

    def name(table: int, cells: list[np.ndarray]) -> np.ndarray:
        key = labels.astype(np.int64).view(np.uint64) * MIX + np.uint64(table)
        for column in np.concatenate(cells, axis=1).T:
            key = (key ^ (key >> np.uint64(29))) * MIX + (2 * column).astype(np.int64).view(np.uint64)
        return (key ^ (key >> np.uint64(31))).view(np.int64)

    for table in range(TABLES):
        projections = np.random.default_rng((table, unit.shape[1])).normal(size=(LATTICES, unit.shape[1], 8)) * SCALE
        places = [unit @ p for p in projections]
        own = [nearest_lattice_points(p) for p in places]
        yield name(table, own)
        for k in range(LATTICES):
            beside = own[k] + around[((places[k] - own[k]) @ around.T).argmax(axis=1)]
            yield name(table, [*own[:k], beside, *own[k + 1 :]])


def matrix(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their unit vectors), for each length of vector in a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = column.flatten().to_numpy()
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        vectors = values[starts[rows][:, None] + np.arange(n)].astype(float)
        largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
        vectors = vectors / largest
        yield rows, vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def cells(classes: DataFrame) -> DataFrame:
    """(group_key, id) of every cell that a class enters."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for rows, unit in matrix(batch.column(2)):
                for names in cell_names(unit, labels[rows]):
                    yield pa.RecordBatch.from_arrays([pa.array(names), batch.column(0).take(pa.array(rows))], names=["group_key", "id"])

    return classes.select("id", "label", "vector").mapInArrow(lean(enter), "group_key long, id long").distinct()


def similar_pairs(classes: DataFrame, cosine: float) -> DataFrame:
    """(a, b) of classes with one label that meet in a cell and have at least this cosine."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            block, side, ids, labels = (table[c].to_numpy() for c in ("block", "side", "id", "label"))
            for rows, unit in matrix(table["vector"]):
                for first, second in pairs_in_blocks(block[rows], side[rows]):
                    alike = np.einsum("ij,ij->i", unit[first], unit[second]) >= cosine
                    one, two = rows[first[alike]], rows[second[alike]]
                    same = labels[one] == labels[two]
                    one, two = ids[one[same]], ids[two[same]]
                    yield pa.RecordBatch.from_arrays([np.minimum(one, two), np.maximum(one, two)], names=["a", "b"])

    members = group_sizes(cells(classes)).join(classes.select("id", "label", "vector"), "id")
    blocks = comparison_blocks(members).select("block", "side", "id", "label", "vector")
    return in_blocks(blocks).mapInArrow(lean(compare), "a long, b long").distinct()


def group_similar_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Every vector with its links: vec_id, n_links, component_id.

    n_links: other vectors linked directly; component_id: the smallest id that
    can be reached over links, the vector's own included.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull(), F.lit(False))
    # Equal vectors share a digest of their components.
    rows = rows.withColumn("digest", F.when(usable, F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    usable_rows = rows.where("digest IS NOT NULL")
    classes = written(usable_rows.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vector-classes")
    pairs = written(similar_pairs(classes, cosine), "vector-links")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(classes.select(F.col("id").alias("b"), "n"), "b").groupBy("a").agg(F.sum("n").alias("n_other"))
    groups = connected_components(pairs)
    found = classes.join(linked, classes["id"] == linked["a"], "left").join(groups, "id", "left").select(
        "digest", (F.col("n") - 1 + F.coalesce("n_other", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.select("vec_id", "digest").join(found, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
