"""Stages of the corpus pipeline."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_short_benchmark_items_remove_nothing(spark, scratch):
    # Items and documents are made up for the test.
    items = [(1, "Paris"), (2, "A farmer has 12 red hens and sells 5 of them at the market. How many hens are left?"), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["We went to Paris in spring.", f"Homework: {items[1][1]} Think first.", None, "", "Paris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("other"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]


def test_all_stages(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, odd_root).collect()
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    packed = {r["doc_id"] for r in pieces}
    assert packed < ids and len(packed) > len(ids) / 3
    fill = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 1024
