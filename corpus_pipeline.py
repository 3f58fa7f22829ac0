"""From raw documents to packed training sequences, stage by stage.

STAGES names the steps in order. Each takes (spark, docs, folder), where folder
holds the input tables, and returns a DataFrame; all but the last keep the
columns of docs. run() writes every stage's result to the cluster's shared
folder and reads it back, so a lost executor never repeats an earlier stage.

    from corpus_pipeline import run
    sequences = run(spark, "hdfs:///corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_benchmark_items, plain_tokens
from tidewater.llm.near_duplicates import group_near_duplicates
from tidewater.llm.personal_data import mask_identifiers
from tidewater.llm.queries import TOXIC_FROM, table, tokenizer, toxicity_model
from tidewater.llm.scratch import written
from tidewater.llm.sequence_packing import pack_documents
from tidewater.llm.shipping import ship_package
from tidewater.llm.toxicity import score_toxicity

# Ids to remove are sent to all executors up to this many, and joined by shuffle beyond.
BROADCAST_IDS = 4_000_000
# A benchmark item is a reason to remove a document from so many words or numbers on.
SHORTEST_ITEM = 4


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ids."""
    ids = written(ids.select("doc_id").distinct(), "removed-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of those with equal doc_id and text. Only the rows of repeated ids are shuffled."""
    ids = written(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    ids_to_send = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return without(docs, ids).unionByName(docs.join(ids_to_send, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject."""
    ship_package(spark)
    model = toxicity_model(table(spark, folder, "documents"), spark, folder)
    score = "score_" + "_".join(docs.columns)  # a name that no column has
    return score_toxicity(docs, model, output=score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of its five-word shingles.

    Rows repeated with the same id and text are left once.
    """
    ship_package(spark)
    groups = group_near_duplicates(docs, width=5, percent=80)
    return without_repeated_rows(without(docs, groups.where("doc_id <> component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items, also in other words for numbers, names and units.

    Items of less than SHORTEST_ITEM words or numbers remove nothing: any document can hold them.
    """
    items = table(spark, folder, "benchmark").where(F.size(plain_tokens(F.col("text"))) >= SHORTEST_ITEM)
    return without(docs, find_benchmark_items(docs, items))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for personal identifiers; n_chars follows the new text."""
    ship_package(spark)
    masked = mask_identifiers(docs)
    if "n_chars" not in docs.columns:
        return masked
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(size, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    ship_package(spark)
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
