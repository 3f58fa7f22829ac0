"""Repeated lines of documents, found with levelled sorted runs of line digests.

A line's digest is that of the line without outer white space and with A-Z in
lower case. Each batch of documents writes one sorted run: its digests, with the
number of documents that hold them and the largest id of those. Before that, a
merge anti-join with the runs at hand leaves out what can't change a result, so
the most frequent lines aren't written again and again. Two runs of one level
are merged into one of the next level. Runs are bucketed tables: joins read them
in place, so merging shuffles nothing and a batch shuffles only its own rows.

Repeated lines are those of enough documents. They stay in the document with the
largest id alone. A null text is one empty line. Rows with equal ids are
documents of their own, and keep a line together if their id is the largest; a
null id counts as the smallest. Equal lines of one document stay or go together.
Texts of any length are handled whole. No documents give an empty table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.scratch import new_folder, written
from tidewater.llm.word_encoder import large_strings

# Lines in more than one of so many places are sent to all executors: at most so many lines.
BROADCAST_LINES = 50_000
NO_ID = -(2**63)

SPACE = b" \t\n\v\f\r"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def line_digests(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, row_a, row_b, at, digest, is_first) of each line with at least min_length characters.

    docs: doc_id, row_a, row_b, text. at: the line's place in its document;
    is_first: whether no earlier line there is equal.
    """

    def long_lines(text: bytes) -> Iterator[tuple[int, bytes]]:
        for at, line in enumerate(text.split(b"\n")):
            line = line.strip(SPACE)
            if len(line) >= min_length and (len(line) >= 4 * min_length or len(line.decode()) >= min_length):
                yield at, blake2b(line.translate(LOWER), digest_size=16).digest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(large_strings(batch.column(3))):
                seen, places, digests, firsts = set(), [], [], []
                for at, digest in long_lines(text.as_buffer().to_pybytes() if len(text.as_buffer()) else b""):
                    places.append(at)
                    digests.append(digest)
                    firsts.append(digest not in seen)
                    seen.add(digest)
                if places:
                    same = [batch.column(c).take(pa.array(np.full(len(places), row))) for c in range(3)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(places, pa.int32()), pa.array(digests), pa.array(firsts)],
                                                     names=["doc_id", "row_a", "row_b", "at", "digest", "is_first"])

    return docs.mapInArrow(lean(rows), "doc_id long, row_a long, row_b long, at int, digest binary, is_first boolean")


class LineRuns:
    """How many documents hold each line, and the largest id of those, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []

    def write(self, lines: DataFrame, level: int) -> None:
        """Add a run (digest, n_docs, last_id), dealt by digest, and merge it with the level's other run."""
        name = f"line_run_{uuid.uuid4().hex}"
        own = lines.write.bucketBy(self.buckets, "digest").sortBy("digest").option("path", new_folder(self.spark, "line-run"))
        own.saveAsTable(name, format="parquet")
        if level == len(self.levels):
            self.levels.append(None)
        other, self.levels[level] = self.levels[level], name
        if other:
            self.levels[level] = None
            self.write(self.merged([other, name]), level + 1)
            self.forget([other, name])

    def merged(self, names: list[str]) -> DataFrame:
        rows = self.spark.table(names[0])
        for name in names[1:]:
            other = self.spark.table(name).withColumnsRenamed({"n_docs": "more_docs", "last_id": "other_id"})
            n_docs = F.coalesce("n_docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            rows = rows.hint("merge").join(other, "digest", "full").select("digest", n_docs.alias("n_docs"), F.greatest("last_id", "other_id").alias("last_id"))
        return rows

    def forget(self, names: list[str]) -> None:
        """Take runs out of the session's catalog. Their files stay in the shared folder, as other scratch tables do."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, digests: DataFrame) -> None:
        """Add a batch of documents, given by their distinct (doc_id, digest)."""
        own = digests.groupBy("digest").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        for name in filter(None, self.levels):
            # Where a run alone settles that a line is repeated, only a larger id changes anything.
            settled = self.spark.table(name).where(F.col("n_docs") >= self.min_docs).select("digest", F.col("last_id").alias("known_id"))
            own = own.join(settled.hint("merge"), (own["digest"] == settled["digest"]) & (own["last_id"] <= settled["known_id"]), "left_anti")
        self.write(own.repartition(self.buckets, "digest"), 0)

    def repeated(self) -> DataFrame:
        """(digest, n_docs, last_id) of all lines in at least min_docs documents; takes the runs out of the catalog."""
        names = list(filter(None, self.levels))
        lines = written(self.merged(names).where(F.col("n_docs") >= self.min_docs), "repeated-lines")
        self.forget(names)
        self.levels = []
        return lines


def lines_to_drop(digests: DataFrame, repeated: DataFrame) -> DataFrame:
    """(row_a, row_b, dropped): places of the lines that a later document keeps."""
    total = repeated.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    is_frequent = F.col("n_docs") > total / BROADCAST_LINES
    frequent = F.broadcast(repeated.where(is_frequent).select("digest", "last_id"))
    found = digests.join(frequent, "digest", "left").select(*digests.columns, "last_id")
    rare = repeated.where(~is_frequent).select("digest", F.col("last_id").alias("rare_last_id"))
    rest = found.where("last_id IS NULL").drop("last_id").join(rare, "digest").withColumnRenamed("rare_last_id", "last_id")
    older = found.where("last_id IS NOT NULL").unionByName(rest).where("doc_id < last_id")
    return older.groupBy("row_a", "row_b").agg(F.collect_set("at").alias("dropped"))


def without_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of documents (doc_id, text, dropped) without the lines at the dropped places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = large_strings(batch.column(1)), batch.column(2)
            shorter = []
            for row in np.flatnonzero(dropped.is_valid()):
                lines = np.array(texts[row].as_py().split("\n"), object)
                shorter.append("\n".join(np.delete(lines, dropped[row].values.to_numpy())))
            kept = pc.replace_with_mask(texts, dropped.is_valid(), pa.array(shorter, pa.large_string()))
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1).cast(pa.int64())
            n_dropped = pc.list_value_length(dropped).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_lines, n_dropped, kept.cast(pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])

    return docs.select("doc_id", "text", "dropped").mapInArrow(lean(rows), "doc_id long, n_lines long, n_dropped long, text string")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the lines that at least min_docs documents hold, but for the one with the largest id.

    Returns doc_id, n_lines (before), n_dropped and text; other columns are
    ignored. Lines count from min_length characters on. Documents are added to
    the runs in so many batches, dealt by a hash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Two hashes name a row, as ids may be null or repeated.
    rows = rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row_a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("row_b"), "text")
    digests = line_digests(rows, min_length).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    folder = new_folder(spark, "line-digests")
    digests.withColumn("batch", F.pmod("row_a", F.lit(batches))).write.partitionBy("batch").option("compression", "zstd").parquet(folder)
    digests = spark.read.schema(digests.withColumn("batch", F.lit(0).cast("long")).schema).parquet(folder)
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(digests.where((F.col("batch") == batch) & F.col("is_first")).select("doc_id", "digest"))
    dropped = lines_to_drop(digests.select("doc_id", "row_a", "row_b", "at", "digest"), runs.repeated())
    return without_lines(rows.join(dropped, ["row_a", "row_b"], "left"))
