"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces, of which only the
first may be shorter. How pieces share sequences depends on their lengths
alone, so the plan is made from one counter per length (at most `capacity` of
them, however many documents there are) and then applied to all pieces at once.

The plan comes from bin completion: take the largest length left, search the
fillings that complete its sequence, and use the best one for as many sequences
as the counters allow. The search starts from the best-fit filling and skips
branches that can't waste less. A plan of best-fit fillings alone is the
incumbent; the plan with fewer sequences wins. If the total length leaves room for
a better plan, a search with a limited number of steps tries several fillings per
largest length and takes choices back.

A null or empty text is a document that has only the end id. Documents with
equal keys are packed each. Other columns are ignored. No documents give an
empty table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.packed_ids import with_end_ids
from tidewater.llm.scratch import written
from tidewater.llm.word_encoder import large_strings, shared_encoder, text_groups

# Fillings tried for one sequence before the best one so far is taken.
SEARCH_STEPS = 20_000
# Rank offsets are broadcast up to this many rows (of about 24 bytes) and joined by shuffle beyond.
BROADCAST_ROWS = 2_000_000
# Choices of a filling in the search over whole plans, alternatives for each, and steps to find these.
PLAN_STEPS = 2_000
ALTERNATIVES = 6
ALTERNATIVE_STEPS = 1_000

Filling = list[int]


def best_filling(room: int, lengths: list[int], left: dict[int, int], steps: int) -> Filling:
    """Lengths (descending) that fill `room` with least waste, within a number of search steps.

    Fillings are searched with larger pieces first: a filling is dominated by one
    that has a single piece in place of several smaller ones of that total.
    """
    best: Filling = []
    best_waste = room
    smallest = lengths[-1] if lengths else room + 1
    tried = 0

    # Depth first, without recursion: next_places[i] is the next length to try after the first i chosen ones.
    chosen, next_places, space = [], [0], room
    while next_places:
        if space < best_waste:
            best, best_waste = list(chosen), space
        if space in left and left[space] > chosen.count(space):
            best, best_waste = [*chosen, space], 0
        k = next_places[-1]
        if k == len(lengths) or best_waste == 0 or tried >= steps or space < smallest:
            next_places.pop()
            space += chosen.pop() if chosen else 0
            continue
        next_places[-1] += 1
        size = lengths[k]
        if size <= space and left[size] > chosen.count(size):
            tried += 1
            chosen.append(size)
            next_places.append(k)
            space -= size
    return best


def plan_fillings(counts: dict[int, int], capacity: int, steps: int) -> list[tuple[Filling, int]]:
    """(filling, number of sequences) until every piece has a place; steps 0 takes best-fit fillings."""
    left = {n: c for n, c in counts.items() if c}
    plan = []
    while left:
        largest = max(left)
        left[largest] -= 1
        lengths = sorted((n for n, c in left.items() if c and n <= capacity - largest), reverse=True)
        if steps:
            rest = best_filling(capacity - largest, lengths, left, steps)
        else:
            rest, space = [], capacity - largest
            for n in lengths:
                fit = min(space // n, left[n])
                rest, space = rest + [n] * fit, space - n * fit
        left[largest] += 1
        filling = [largest, *rest]
        times = min(left[n] // filling.count(n) for n in set(filling))
        plan.append((filling, times))
        for n in filling:
            left[n] -= times
            if not left[n]:
                del left[n]
    return plan


def alternative_fillings(room: int, left: dict[int, int]) -> list[Filling]:
    """A few fillings of `room` that take no further piece, least waste first.

    Left out are those dominated by one with a single piece in place of two of that total.
    """
    lengths = sorted((n for n, c in left.items() if c and n <= room), reverse=True)
    found: list[tuple[int, Filling]] = []
    open_: list[tuple[int, int, Filling]] = [(room, 0, [])]
    for _ in range(ALTERNATIVE_STEPS):
        if not open_ or sum(waste == 0 for waste, _ in found) == ALTERNATIVES:
            break
        space, first, chosen = open_.pop()
        free = lambda n, chosen=chosen: left.get(n, 0) > chosen.count(n)
        if not any(n <= space and free(n) for n in reversed(lengths)):
            if not any(free(a + b) for i, a in enumerate(chosen) for b in chosen[:i]):
                found.append((space, chosen))
            continue
        first = max(first, bisect_left(lengths, -space, key=lambda n: -n))
        k = next((k for k in range(first, len(lengths)) if free(lengths[k])), None)
        if k is not None:
            open_ += [(space, k + 1, chosen), (space - lengths[k], k, [*chosen, lengths[k]])]
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])[:ALTERNATIVES]]


def revised_plan(counts: dict[int, int], capacity: int, known: list[tuple[Filling, int]]) -> list[tuple[Filling, int]]:
    """A plan with fewer sequences than the known one if the search finds any, else the known one."""
    needed = lambda left: -(-sum(n * c for n, c in left.items()) // capacity)
    best, fewest, least = known, sum(times for _, times in known), needed(counts)
    # What was left before a choice, sequences with it, and the choices up to it, the last one first.
    open_: list[tuple[dict[int, int], int, tuple | None]] = [({n: c for n, c in counts.items() if c}, 0, None)]
    for _ in range(PLAN_STEPS):
        if not open_ or fewest == least:
            break
        left, used, before = open_.pop()
        if before:
            (filling, times), _ = before
            left = {n: rest for n, c in left.items() if (rest := c - times * filling.count(n))}
        if used + needed(left) >= fewest:
            continue
        if not left:
            best, fewest = [], used
            while before:
                best.append(before[0])
                before = before[1]
            best.reverse()
            continue
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        for rest in reversed(alternative_fillings(capacity - largest, others)):
            filling = [largest, *rest]
            times = min(left[n] // filling.count(n) for n in set(filling))
            open_.append((left, used + times, ((filling, times), before)))
    return best


def packing_plan(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """The better of the completion plan and the best-fit plan, revised where fewer sequences may do."""
    sequences = lambda plan: sum(times for _, times in plan)
    incumbent = plan_fillings(counts, capacity, 0)
    if sequences(incumbent) == -(-sum(n * c for n, c in counts.items()) // capacity):
        return incumbent  # no packing can have fewer
    return revised_plan(counts, capacity, min(incumbent, plan_fillings(counts, capacity, steps), key=sequences))


def plan_slots(plan: list[tuple[Filling, int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset): where the pieces of a length go by rank."""
    taken: dict[int, int] = {}
    slots, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for n in filling:
            rank = taken.get(n, 0)
            slots.append((n, rank, rank + times, sequence, offset))
            taken[n], offset = rank + times, offset + n
        sequence += times
    return slots


PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.large_binary()), ("part", pa.int32()), ("own_rank", pa.int64()),
])


def ranks_within(lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rank of each length among equal ones, continued from the counts in `before`, which grow."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    runs = np.diff(np.append(new, len(ordered)))
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(ordered)) - np.repeat(new, runs) + before[ordered]
    np.add.at(before, lengths, 1)
    return ranks


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, key: str, text: str) -> DataFrame:
    """Encoded pieces with their ids as little-endian unsigned 32-bit integers, and their rank by length in a part."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts, first = large_strings(batch.column(1)), 0
            for group in text_groups(texts):
                keys = batch.column(0).slice(first, len(group))
                first += len(group)
                counts, ids = with_end_ids(*encoder.encode(group), end_id)
                n_pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(group)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                head = counts - (n_pieces - 1) * capacity  # length of the first piece
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[doc], capacity)
                bounds = np.concatenate([[0], np.cumsum(length)]) * 4
                packed = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
                columns = [keys.take(pa.array(doc)), piece, start, length, packed, np.full(len(doc), part), ranks_within(length, before)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary, part int, own_rank long"
    return rows.mapInArrow(lean(pieces), schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pieces of all documents with their ids and their place in the packed sequences.

    doc_id, piece, start, length, ids (binary), sequence_id, offset. A sequence is
    its pieces in order of offset, without gaps.
    """
    spark = docs.sparkSession
    pieces = written(cut_into_pieces(docs, tokenizer_json, end_id, capacity, key, text), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(packing_plan(counts, capacity)), "length long, first_rank long, end_rank long, first_sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if by_part.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    ranked = pieces.join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("own_rank"))
    # A plan has a few slots for each of at most `capacity` lengths.
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= first_rank and rank < end_rank")
    return placed.select("doc_id", "piece", "start", "length", "ids",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
