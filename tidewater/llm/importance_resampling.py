"""Drawing documents that resemble a target collection.

Words are hashed into buckets. A bucket's gain is 1000 times the logarithm of
its share of the target's words over its share of the documents' words, both
counted over all texts. A document's weight is the mean gain of its words. The
draw without replacement adds Gumbel noise, fixed by a seed and the document's
id, to each weight and takes the highest sums: a quickselect over the scores
finds the last one to take, and only the drawn documents are sorted.

Gains and weights are rounded down to whole numbers, so results don't depend on
the order of addition. Null and empty texts have no words and weight 0, and are
never drawn if words are required. Rows with equal ids are documents of their
own; equal scores are drawn by ascending id, a null id first. No documents give
an empty table, and an empty target makes frequent words costly. Other columns
are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.scratch import written
from tidewater.llm.selection import key_literal, kth_key, ranked
from tidewater.llm.terms import crc32s, term_pieces


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Words per bucket over all texts, the only column. One row per task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words in term_pieces(batch.column(0)):
                total += np.bincount(crc32s(words) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([used, total[used]], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(lean(count), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 * ln(share in the target / share in the source) of every bucket, each count raised by one."""
    ratio = (target + 1.0) * float(target.size + source.sum()) / ((source + 1.0) * float(target.size + target.sum()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight) of documents (doc_id, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for text, words in term_pieces(batch.column(1)):
                gain = gains[crc32s(words) % len(gains)]
                first = np.flatnonzero(np.diff(text, prepend=-1))
                if len(first):
                    count[text[first]] += np.diff(first, append=len(text))
                    total[text[first]] += np.add.reduceat(gain, first)
            yield pa.RecordBatch.from_arrays([batch.column(0), count, total // np.maximum(count, 1)], names=["doc_id", "n_features", "weight"])

    return docs.mapInArrow(lean(rows), "doc_id long, n_features long, weight long")


def noise(seed: int, key: str) -> Column:
    """1000 times a standard Gumbel value, fixed by the seed and the row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, buckets: int = 10_000,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with doc_id, n_features (its words), weight, score and rank; rank is null unless it is drawn.

    Of the documents with at least min_words words, percent % (rounded down) are
    drawn. target: a table with a column of the same name as text.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), buckets), bucket_counts(target.select(F.col(text).cast("string")), buckets))
    scored = written(weigh(rows, gains).withColumn("score", F.col("weight") + noise(seed, "doc_id")), "scores")
    # Rows that are equal in all of these are interchangeable.
    order = ["negative_score", "doc_id", "n_features", "weight"]
    keyed = scored.withColumn("negative_score", -F.col("score"))
    usable = F.col("n_features") >= min_words
    wanted = percent * scored.where(usable).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = kth_key(keyed.where(usable).select(*order), order, wanted)
    drawn = usable & (F.struct(*order) <= key_literal(last, order))
    winners = ranked(keyed.where(drawn), order, "rank").select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return winners.unionByName(keyed.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
