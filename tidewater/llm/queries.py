"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_benchmark_items
from tidewater.llm.importance_resampling import resample
from tidewater.llm.line_runs import drop_repeated_lines
from tidewater.llm.main_text import extract_main_text
from tidewater.llm.near_duplicates import group_near_duplicates
from tidewater.llm.packed_ids import packed_id_digests, read_packed_ids, write_packed_ids
from tidewater.llm.personal_data import KINDS, find_identifiers, span_list
from tidewater.llm.ranked_search import search_documents
from tidewater.llm.scratch import new_folder
from tidewater.llm.section_tokens import tokens_by_line
from tidewater.llm.sequence_packing import pack_documents
from tidewater.llm.shipping import ship_package
from tidewater.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidewater.llm.vector_duplicates import group_similar_vectors
from tidewater.llm.web_archive import describe_records, write_archive
from tidewater.llm.word_encoder import tokenizer_text


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table. Jobs start here, so this also sends their code to the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A public tokenizer from the folder that TOKENIZER_DIR names."""
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents bit-packed, and describe them from the files."""
    files = new_folder(spark, "packed-ids")
    write_packed_ids(table(spark, folder, "documents"), files, tokenizer("word_bpe_49k.json"), end_id=1)
    return packed_id_digests(read_packed_ids(spark, files))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as counted within the whole document."""
    return tokens_by_line(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, each payload once, and describe the records read back."""
    archive = new_folder(spark, "web-archive")
    write_archive(table(spark, folder, "pages"), archive)
    return describe_records(spark, archive)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document.

    The counts and base_sha256 are of plain identifiers; spans also lists those
    found in disguise, which n_disguised counts.
    """
    found = find_identifiers(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s.plain)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.plain & (s.kind == kind))).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: ~s.plain)).cast("long").alias("n_disguised"))


# Scores from this on count as toxic.
TOXIC_FROM = 0.3


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the keys, whose labels only measure."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(docs, table(spark, folder, "labels"), usable=~held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, spark, folder), output="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles; one of each group is kept."""
    groups = group_near_duplicates(table(spark, folder, "documents"), width=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, verbatim or with other values."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.98 inside a label; one of each group is kept."""
    groups = group_similar_vectors(table(spark, folder, "embeddings"), cosine=0.98)
    return groups.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, by their common terms."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after those go that three or more documents hold, with a digest of the rest."""
    docs = drop_repeated_lines(table(spark, folder, "documents"), min_docs=3, min_length=20)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark's words, and the rank of the tenth drawn by it."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, min_words=20, seed=2024)
