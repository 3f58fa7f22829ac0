"""Token ids of documents in files with fixed-width bit packing.

Every id takes the fewest bits that hold the vocabulary's largest id. Rows of a
file are segments of consecutive documents. A segment's payload consists of
blocks of BLOCK_IDS ids whose byte offsets are stored, so a reader can unpack
any range of ids with array operations and without the ids before it.

Files lie in ascending order of the document key. A null text is an empty one
and has the end id alone; a null key sorts first; documents with equal keys
stay apart, in any order. Other columns of the input are ignored. No documents
give an empty table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.word_encoder import large_strings, shared_encoder, text_groups, vocabulary_size

BLOCK_IDS = 4096
SEGMENT_SCHEMA = (
    "shard int, start_in_shard long, doc_ids array<bigint>, counts array<bigint>, bits int, "
    "block_offsets array<bigint>, payload binary"
)
SEGMENT_ARROW = pa.schema([
    ("shard", pa.int32()), ("start_in_shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("bits", pa.int32()), ("block_offsets", pa.list_(pa.int64())),
    ("payload", pa.binary()),
])


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of unsigned ids at `bits` (up to 25) each, low bits first; the last group of 8 is filled with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits + 4), np.uint8)  # 8 ids take `bits` bytes
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for j in range((shift + bits + 7) // 8):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out[:, :bits].reshape(-1)


def unpack(data: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of packed bytes."""
    groups = data.reshape(-1, bits)
    out = np.zeros((len(groups), 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(groups), np.uint64)
        for j in range((shift + bits + 7) // 8):
            value |= groups[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


def ids_between(segment: dict, first: int, last: int) -> np.ndarray:
    """The ids [first, last) of one segment; only the blocks that hold them are unpacked."""
    if last <= first:
        return np.zeros(0, np.uint32)
    low, high = first // BLOCK_IDS, -(-last // BLOCK_IDS)
    offsets = [*segment["block_offsets"], len(segment["payload"])]
    data = np.frombuffer(segment["payload"], np.uint8)[offsets[low] : offsets[high]]
    return unpack(data, segment["bits"], last - low * BLOCK_IDS)[first - low * BLOCK_IDS :]


def with_end_ids(starts: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(counts, ids) of texts after the end id is put behind each."""
    return np.diff(starts) + 1, np.insert(ids, starts[1:], end_id)


def write_packed_ids(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id",
                     text: str = "text") -> None:
    """Encode whole texts, append end_id to each and write the ids to `folder` in key order."""
    bits = max(1, max(vocabulary_size(tokenizer_json) - 1, end_id).bit_length())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, keys, first = large_strings(batch.column(1)), batch.column(0), 0
            for group in text_groups(texts):
                counts, ids = with_end_ids(*encoder.encode(group), end_id)
                offsets = np.arange(0, len(ids), BLOCK_IDS) // 8 * bits
                row = [shard, start, keys.slice(first, len(group)).to_pylist(), counts, bits, offsets, pack(ids, bits).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT_ARROW, strict=True)], schema=SEGMENT_ARROW)
                first, start = first + len(group), start + len(ids)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(lean(segments), SEGMENT_SCHEMA).write.option("compression", "none").parquet(folder)


def read_packed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The packed segments, for ids_between and packed_id_digests."""
    return spark.read.schema(SEGMENT_SCHEMA).parquet(folder)


def packed_id_digests(segments: DataFrame) -> DataFrame:
    """Place, length and checksum of every document's ids, from the packed files.

    doc_id; start: number of ids of all documents before it; n_tokens: with the
    end id; ids_crc32: of the ids as little-endian unsigned 32-bit integers.
    """
    arrow = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("own_start", pa.int64()),
                       ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                counts = np.array(segment["counts"], np.int64)
                ends = np.cumsum(counts)
                ids = ids_between(segment, 0, int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                columns = [segment["doc_ids"], np.full(len(counts), segment["shard"]), segment["start_in_shard"] + ends - counts, counts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    # One row per written file part: the running total over them gives each part's start.
    sizes = segments.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rows = segments.mapInArrow(lean(digests), "doc_id long, shard int, own_start long, n_tokens long, ids_crc32 long")
    return rows.join(bases, "shard").select("doc_id", (F.col("base") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")
