"""Documents that are nearly the same, by MinHash signatures in an LSH forest.

Two documents are linked if the Jaccard similarity of their sets of word
shingles reaches a threshold. The steps:

  1. Each document's set gives a MinHash signature, a parity sketch of the set
     and a key of its word sequence. Copies with equal sequences form one class,
     and only the one with the smallest id goes on.
  2. Each tree of the forest orders documents by its own choice of signature
     values. Documents with a common prefix are candidates. Where a prefix is
     crowded, its documents go on to more trees with prefixes twice as long, so
     depth follows the density of the region. Groups that stay large are
     compared whole, in blocks.
  3. Parity sketches bound the difference of two sets from below and sort out
     nearly all false candidates.
  4. Links are confirmed on the full sets: first each document's with its nearest
     candidate in its part of a group, then with its nearest one in another
     component, then every candidate pair that these leave in different
     components. Links inside a known component would change nothing.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text with fewer words than a shingle has the whole sequence as its one
element. Texts without words (also null and empty ones) have an empty set and
are linked with nothing. Rows with equal ids are one document. No documents give
an empty table.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import BLOCK_ROWS, blocks_around, component_blocks, group_sizes, in_blocks, main_components, pairs_in_blocks, sample_blocks, whole_blocks
from tidewater.llm.components import connected_components
from tidewater.llm.memory import lean
from tidewater.llm.scratch import written
from tidewater.llm.word_encoder import large_strings, text_groups, text_offsets

SIGNATURE = 256
DEPTH = 5
SKETCH_BITS = 2048
# Share of links that may have no common prefix in any tree.
MISSED = 1e-5
# Documents whose texts are needed are sent to all executors up to this many ids, and joined by shuffle beyond.
BROADCAST_IDS = 4_000_000

# Bytes of texts, and sets, that are handled at once.
PIECE_BYTES = 1 << 20
SKETCHED_ROWS = 512

HASH_BITS = 48
MIX = np.uint64(0x9E3779B97F4A7C15)
POWER = np.uint64(0x5851F42D4C957F2D)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
BYTE_VALUES[SPACE] = 0
FACTORS = np.random.default_rng(2).integers(0, 2**31, (SIGNATURE, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@lru_cache(maxsize=1)
def powers(count: int) -> np.ndarray:
    out = np.full(count, POWER, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def pieces_between_words(data: np.ndarray, at: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of about PIECE_BYTES that end at white space."""
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        while stop < end and not SPACE[data[stop]]:
            spaces = np.flatnonzero(SPACE[data[stop : stop + PIECE_BYTES]])
            stop = stop + int(spaces[0]) if len(spaces) else min(stop + PIECE_BYTES, end)
        yield at, stop
        at = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word, in order."""
    offsets = text_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in pieces_between_words(data, int(offsets[0]), int(offsets[-1])):
        piece = data[low:high]
        space = SPACE[piece]
        begins = np.concatenate([[True], space[:-1]])
        begins[offsets[slice(*np.searchsorted(offsets, [low, high]))] - low] = True
        starts = np.flatnonzero(begins & ~space)
        if not len(starts):
            continue
        # A word's hash is a polynomial in its bytes; the white space behind it counts nothing.
        sizes = np.diff(starts, append=len(piece))
        place = np.arange(starts[0], len(piece)) - np.repeat(starts, sizes)
        values = BYTE_VALUES[piece[starts[0] :]] * powers(1 << int(sizes.max()).bit_length())[place]
        owners.append(np.searchsorted(offsets, starts + low, side="right") - 1)
        hashes.append(mixed(np.add.reduceat(values, starts - starts[0])))
    return np.concatenate(owners), np.concatenate(hashes)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes): the set of text i is hashes[starts[i]:starts[i + 1]], without repeats. Up to 65,536 texts."""
    text, word = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    shingle = word[: max(len(word) - width + 1, 0)].copy()
    for k in range(1, width):
        shingle = shingle * POWER + word[k : len(word) - width + 1 + k]
    inside = text[: len(shingle)] == text[width - 1 :][: len(shingle)]
    owners, hashes = [text[: len(shingle)][inside]], [mixed(shingle[inside])]
    ends = np.cumsum(counts)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = int.from_bytes(blake2b(word[ends[i] - counts[i] : ends[i]].tobytes(), digest_size=8).digest(), "big")
        owners.append(np.array([i]))
        hashes.append(np.array([own], np.uint64))
    keys = (np.concatenate(owners).astype(np.uint64) << np.uint64(HASH_BITS)) | (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    starts = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return starts, keys & np.uint64((1 << HASH_BITS) - 1)


def small_groups(texts: pa.Array) -> Iterator[pa.Array]:
    for group in text_groups(texts, PIECE_BYTES):
        for first in range(0, len(group), 1 << 16):
            yield group.slice(first, 1 << 16)


def signatures(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The least value of each set under SIGNATURE hash functions, by its low 16 bits; rows of non-empty sets."""
    own = mixed(hashes).astype(np.uint32)
    first = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(first), SIGNATURE), np.uint16)
    for k, (a, b) in enumerate(FACTORS):
        out[:, k] = np.minimum.reduceat(own * a + b, first).astype(np.uint16) if len(first) else 0
    return out


def parity_sketches(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each non-empty set, which of SKETCH_BITS places hold an odd number of its elements."""
    ends = starts[1:][np.diff(starts) > 0]
    out = np.empty((len(ends), SKETCH_BITS // 8), np.uint8)
    for first in range(0, len(ends), SKETCHED_ROWS):
        own_ends = ends[first : first + SKETCHED_ROWS]
        begin = ends[first - 1] if first else 0
        own = hashes[begin : own_ends[-1]]
        place = ((mixed(own + np.uint64(1)) >> np.uint64(40)) % np.uint64(SKETCH_BITS)).astype(np.int64)
        row = np.repeat(np.arange(len(own_ends)), np.diff(own_ends, prepend=begin))
        odd = np.bincount(row * SKETCH_BITS + place, minlength=len(own_ends) * SKETCH_BITS) & 1
        out[first : first + SKETCHED_ROWS] = np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)
    return out


def fixed_binary(rows: np.ndarray) -> pa.Array:
    """A binary column with one value per row of a 2-D array."""
    data = np.ascontiguousarray(rows)
    width = data.shape[1] * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(np.arange(len(data) + 1, dtype=np.int32) * width), pa.py_buffer(data)])


DESCRIBED = "doc_id long, n_shingles long, copy_key binary, signature binary, sketch binary"


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Set size, key of the word sequence, signature and sketch of every document; null for empty sets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = large_strings(batch.column(1)), 0
            for group in small_groups(texts):
                starts, hashes = shingle_sets(group, width)
                sizes = np.diff(starts)
                place = pa.array(np.where(sizes > 0, np.cumsum(sizes > 0) - 1, 0), mask=sizes == 0)
                keys = [blake2b(b" ".join(t.as_buffer().to_pybytes().lower().split()), digest_size=16).digest() if n else None for t, n in zip(group, sizes, strict=True)]
                columns = [batch.column(0).slice(at, len(group)), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                           fixed_binary(signatures(starts, hashes)).take(place), fixed_binary(parity_sketches(starts, hashes)).take(place)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "copy_key", "signature", "sketch"])
                at += len(group)

    return docs.mapInArrow(lean(rows), DESCRIBED)


def missed_share(similarity: float, depth: int, trees: int) -> float:
    """Probability that a pair of this similarity has no common prefix in any tree.

    All trees choose from the same values, so this is the average over the number
    of values in which the pair agrees.
    """
    total = math.comb(SIGNATURE, depth)
    return sum(math.comb(SIGNATURE, k) * similarity**k * (1 - similarity) ** (SIGNATURE - k) * (1 - math.comb(k, depth) / total) ** trees for k in range(SIGNATURE + 1))


@lru_cache(maxsize=16)
def trees_for(similarity: float, depth: int) -> int:
    """Trees until a pair of this similarity misses a common prefix in all of them with probability MISSED."""
    most = 1 << 20
    trees = bisect_left(range(most), True, key=lambda n: missed_share(similarity, depth, n) <= MISSED)
    if trees == most:
        raise ValueError(f"similarity {similarity} is too low for signatures of {SIGNATURE} values")
    return trees


def tree_values(similarity: float, depth: int) -> np.ndarray:
    """The places in the signature that each tree of this depth reads, one row per tree."""
    return np.stack([np.random.default_rng((depth, t)).permutation(SIGNATURE)[:depth] for t in range(trees_for(similarity, depth))])


def prefix_groups(described: DataFrame, similarity: float, depth: int) -> DataFrame:
    """(group_key, id): the prefix of each document's label in every tree of this depth."""
    choice = tree_values(similarity, depth)
    trees = len(choice)

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, SIGNATURE)
            for tree, columns in enumerate(choice):
                key = np.full(len(values), tree + trees * depth, np.uint64)
                for c in columns:
                    key = mixed(key * POWER + values[:, c])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["group_key", "id"])

    return described.select("doc_id", "signature").mapInArrow(lean(labels), "group_key long, id long")


def close_pairs(blocks: DataFrame, described: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """(a, b, distance) of documents that meet in a block, but of different components, whose sketches allow the similarity.

    blocks: block, side, id, component. nearest: for each document, only its
    nearest one with a smaller id; else all pairs.
    """
    share = (1 - similarity) / (1 + similarity)  # of both sizes together, the most that sets may differ in

    def near_pairs(block: np.ndarray, side: np.ndarray, component: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> Iterator[tuple]:
        for first, second in pairs_in_blocks(block, side):
            open_ = component[first] != component[second]
            first, second = first[open_], second[open_]
            near = np.minimum(size[first], size[second]) >= similarity * np.maximum(size[first], size[second])
            first, second = first[near], second[near]
            apart = np.bitwise_count(sketch[first] ^ sketch[second]).sum(axis=1, dtype=np.int64)
            most = np.floor(share * (size[first] + size[second]) + 1e-9)
            # `most` differences set at most so many places, and about `odd` of them where they fall together.
            odd = SKETCH_BITS / 2 * (1 - np.exp(-2 * most / SKETCH_BITS))
            near = apart <= np.minimum(most, odd + 5 * np.sqrt(odd) + 5)
            yield first[near], second[near], apart[near]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            block, side, ids, component, size = (table[c].to_numpy() for c in ("block", "side", "id", "component", "n_shingles"))
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
            least, partner = np.full(len(table), SKETCH_BITS + 1), np.zeros(len(table), np.int64)
            for first, second, apart in near_pairs(block, side, component, size, sketch):
                small, large = np.where(ids[first] < ids[second], (first, second), (second, first))
                if nearest:  # a row is `large` at most twice in a step
                    for part in (large == second, large == first):
                        row, other, value = large[part], small[part], apart[part]
                        better = value < least[row]
                        least[row[better]], partner[row[better]] = value[better], ids[other[better]]
                else:
                    yield pa.RecordBatch.from_arrays([ids[small], ids[large], apart], names=["a", "b", "distance"])
            if nearest:
                row = np.flatnonzero(least <= SKETCH_BITS)
                yield pa.RecordBatch.from_arrays([partner[row], ids[row], least[row]], names=["a", "b", "distance"])

    wide = blocks.join(described.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "id")
    compared = wide.select("block", "side", "id", "component", "n_shingles", "sketch")
    return in_blocks(compared).mapInArrow(lean(compare), "a long, b long, distance long")


def candidate_groups(described: DataFrame, similarity: float) -> DataFrame:
    """(group_key, n_members, id) of documents that share a prefix in some tree."""
    members = written(group_sizes(prefix_groups(described, similarity, DEPTH)), "prefix-groups")
    crowded = members.where(F.col("n_members") > BLOCK_ROWS).select(F.col("id").alias("doc_id")).distinct()
    deeper = group_sizes(prefix_groups(described.join(crowded, "doc_id", "left_semi"), similarity, 2 * DEPTH))
    return members.where(F.col("n_members") <= BLOCK_ROWS).unionByName(written(deeper, "prefix-groups"))


def some_groups(members: DataFrame, turn: int) -> DataFrame:
    """The groups of turn 0 or 1: similar documents meet in many, so these already link nearly all of them.

    The rows of a large group meet again in most others of that region, so fewer of those are taken.
    """
    one_of = F.when(F.col("n_members") > BLOCK_ROWS, 8).otherwise(2)
    return members.where(F.pmod(F.xxhash64("group_key"), one_of) == turn)


def open_blocks(members: DataFrame, known: DataFrame) -> DataFrame:
    """Blocks in which documents of a group meet that aren't in one component yet.

    A large component fills a group in nearly every tree, and a few documents near
    it would bring all its rows each time. Where it costs less, they are compared
    with the whole component once instead. A row that is sent counts as much as
    BLOCK_ROWS comparisons.
    """
    now = members.drop("n_members").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = written(main_components(now), "open-groups")
    mixed = now.join(groups, "group_key")

    large = known.groupBy(F.col("component").alias("main")).agg(F.count("*").alias("n_inner")).where(F.col("n_inner") > BLOCK_ROWS)
    near = written(mixed.where("component <> main").join(large, "main").select("main", "n_inner", "id", "component").distinct(), "near-components")
    in_groups = groups.groupBy("main").agg(F.sum(F.col("n_main") * (F.col("n_rest") + BLOCK_ROWS)).alias("in_groups"))
    at_once = F.col("n_inner") * F.col("n_outer") + BLOCK_ROWS * (F.col("n_inner") + F.col("n_outer"))
    whole = near.groupBy("main", "n_inner").agg(F.count("*").alias("n_outer")).join(in_groups, "main").where(at_once < F.col("in_groups"))
    whole = written(whole.select("main", "n_inner", "n_outer"), "whole-components")

    inner = known.join(whole, F.col("component") == F.col("main")).withColumn("group_key", F.col("main"))
    outer = near.drop("n_inner").join(whole, "main").withColumn("group_key", F.col("main"))
    # The other documents of these groups still meet each other there.
    left = mixed.join(whole.select("main", F.lit(True).alias("is_whole")), "main", "left").where("is_whole IS NULL OR (component <> main AND n_rest > 1)")
    left = left.withColumn("n_main", F.when(F.col("is_whole"), 0).otherwise(F.col("n_main"))).drop("is_whole")
    return component_blocks(left).unionByName(blocks_around(inner, outer))


def texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of all documents in some pairs, as a table."""
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return written(docs.join(ids, "doc_id", "left_semi"), "texts-of-candidates")


def confirmed_links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                for group in range(0, part.num_rows, 64):
                    few = part.slice(group, 64)
                    both = pa.concat_arrays([large_strings(few.column(2)), large_strings(few.column(3))])
                    starts, hashes = shingle_sets(both, width)
                    for i in range(few.num_rows):
                        j = i + few.num_rows
                        one, two = hashes[starts[i] : starts[i + 1]], hashes[starts[j] : starts[j + 1]]
                        shared = len(np.intersect1d(one, two, assume_unique=True))
                        keep.append(shared > 0 and 100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = texts_of(docs, pairs)
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(lean(confirm), "a long, b long")


def nearest_pairs(found: DataFrame) -> DataFrame:
    """For each document, the nearest of those that its groups gave, as a table."""
    return written(found.groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("a")), "nearest-pairs")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its group: doc_id, n_shingles, component_id.

    component_id is the smallest id that can be reached over links, the
    document's own included. width: words per shingle; percent: the least
    Jaccard similarity.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    described = written(describe(rows, width), "signatures")
    classes = described.where("copy_key IS NOT NULL").groupBy("copy_key").agg(F.min("doc_id").alias("class_id"))
    classes = written(described.select("doc_id", "n_shingles", "copy_key").join(classes, "copy_key", "left")
                      .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "copy-classes")
    firsts = classes.where("doc_id = class_id AND n_shingles > 0").select("doc_id").distinct()
    alone = written(described.join(firsts, "doc_id", "left_semi"), "classes")

    similarity = percent / 100
    members = candidate_groups(alone, similarity)
    found = close_pairs(sample_blocks(some_groups(members, 0).withColumn("component", F.col("id"))), alone, similarity, nearest=True)
    known = connected_components(confirmed_links(nearest_pairs(found), rows, width, percent))

    def joined(pairs: DataFrame) -> DataFrame:
        stars = known.select(F.col("component").alias("a"), F.col("id").alias("b"))
        return connected_components(stars.unionByName(confirmed_links(pairs, rows, width, percent)))

    known = joined(nearest_pairs(close_pairs(open_blocks(some_groups(members, 1), known), alone, similarity, nearest=True)))
    known = joined(written(close_pairs(open_blocks(members, known), alone, similarity, nearest=False).select("a", "b").distinct(), "open-pairs"))
    groups = known.select(F.col("id").alias("class_id"), "component")
    return classes.join(groups, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
