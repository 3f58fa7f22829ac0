"""Exact ranked search over all documents with sparse ball trees.

A document's score for a query is the sum of whole numbers over the query's
terms: the term's weight, by how few documents hold it, times its frequency in
the document, damped by the document's length. That is an inner product of two
sparse vectors. Tasks arrange their documents in ball trees. A ball's centre and
radius bound the score of all documents in it, so the search opens the most
promising balls first and stops at the first whose bound can't reach the
results any more. Documents are scored in whole numbers, so results are exact.

Queries are taken in groups of bounded text. Only their terms matter, so the
documents' vectors leave out all others. Equal rows of queries are one query.
Documents with equal ids are ranked on their own; a null id comes before all
others. Null and empty texts have no terms: such documents are never found, and
such queries find nothing. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.scratch import written
from tidewater.llm.terms import term_pieces
from tidewater.llm.word_encoder import text_groups, large_strings

# Texts of the queries answered together.
QUERY_BYTES = 1 << 18
# Documents of a tree, and of a leaf at most.
TREE_DOCS = 2048
LEAF_DOCS = 32
# Relative error that sums of doubles may have here, with a wide margin.
ROUNDING = 1e-9
NO_ID = -(2**63)


def counted_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(n_terms of each text, and the text, term and count of each vocabulary term in a text), sorted by text and term."""
    n_terms, found = np.zeros(len(texts), np.int64), [np.zeros((2, 0), np.int64)]
    for text, terms in term_pieces(texts):
        n_terms += np.bincount(text, minlength=len(texts))
        code = pc.index_in(terms, value_set=vocabulary)
        known = code.is_valid().to_numpy(zero_copy_only=False)
        keys, counts = np.unique(text[known] * len(vocabulary) + code.drop_null().to_numpy(), return_counts=True)
        found.append(np.stack([keys, counts]))
    keys, counts = np.concatenate(found, axis=1)
    keys, at = np.unique(keys, return_inverse=True)
    text, term = np.divmod(keys, max(len(vocabulary), 1))
    return n_terms, text, term, np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)


def as_lists(text: np.ndarray, values: np.ndarray, size: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(size + 1)), pa.int32()), pa.array(values))


def term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of documents (doc_id, text); terms are places in the vocabulary."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(large_strings(batch.column(1))):
                n_terms, text, term, count = counted_terms(group, vocabulary)
                columns = [batch.column(0).slice(at, len(group)), pa.array(n_terms), as_lists(text, term.astype(np.int32), len(group)), as_lists(text, count, len(group))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "counts"])
                at += len(group)

    return docs.mapInArrow(lean(rows), "doc_id long, n_terms long, terms array<int>, counts array<bigint>")


@dataclass
class Queries:
    """Distinct queries of one group; each has terms (places in the vocabulary) with counts."""

    rows: list
    vocabulary: pa.Array
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Queries:
        texts = pa.array([row["text"] for row in rows], pa.large_string())
        words = [terms for _, terms in term_pieces(texts)]
        vocabulary = pa.concat_arrays(words).unique() if words else pa.array([], pa.large_binary())
        _, text, term, count = counted_terms(texts, vocabulary)
        cuts = np.searchsorted(text, np.arange(1, len(rows)))
        return cls(rows, vocabulary, np.split(term, cuts), np.split(count, cuts))


class BallTree:
    """Documents in a binary tree of balls around sparse vectors.

    starts, terms and values hold the documents' vectors one after another;
    every document has a term. Vectors are scaled by the roots of the terms'
    weights, and so are queries: that leaves inner products as they are and
    narrows the bounds.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray):
        self.depth = max(0, math.ceil(math.log2(len(ids) / LEAF_DOCS)))
        order, sizes = np.arange(len(ids)), np.diff(starts)
        self.centres, self.radii, self.bounds = [], [], []
        owner, scaled = np.repeat(order, sizes), values * scale[terms]
        square = np.bincount(owner, scaled**2, len(ids))
        for level in range(self.depth + 1):
            cuts = np.linspace(0, len(ids), 2**level + 1).astype(np.int64)
            node = np.empty(len(ids), np.int64)
            node[order] = np.repeat(np.arange(2**level), np.diff(cuts))

            def products(points: np.ndarray) -> np.ndarray:
                """Of each document with its node's point."""
                return np.bincount(owner, scaled * points[node[owner], terms], len(ids))

            def distances(points: np.ndarray) -> np.ndarray:
                """Squares, rounded up, of each document's distance to its node's point."""
                sum_of_squares = square + (points**2).sum(axis=1)[node]
                return np.maximum(sum_of_squares - 2 * products(points), 0) + ROUNDING * sum_of_squares

            def farthest(distance: np.ndarray) -> np.ndarray:
                """Per node, the vector of the document with the largest distance."""
                last = np.lexsort((distance, node))[cuts[1:] - 1]
                points = np.zeros((2**level, len(scale)))
                chosen = np.isin(owner, last)
                points[node[owner[chosen]], terms[chosen]] = scaled[chosen]
                return points

            centres = np.bincount(node[owner] * len(scale) + terms, scaled, 2**level * len(scale)).reshape(2**level, -1) / np.diff(cuts)[:, None]
            apart = distances(centres)
            self.centres.append(centres)
            self.radii.append(np.sqrt(np.maximum.reduceat(apart[order], cuts[:-1])))
            if level < self.depth:
                one = farthest(apart)
                other = farthest(distances(one))
                order = np.lexsort((products(one - other), node))
        self.centres, self.radii = np.concatenate(self.centres), np.concatenate(self.radii)
        self.cuts, self.ids = cuts, ids[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        entries = np.repeat(starts[:-1][order] - self.starts[:-1], sizes[order]) + np.arange(self.starts[-1])
        self.terms, self.values = terms[entries], values[entries]

    def search(self, terms: np.ndarray, factors: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put the k best (score, -id) of this tree and `best` into `best`, a heap.

        factors: the query's scaled values; weights: for every term, the whole
        number that a document's value is multiplied by.
        """
        bounds = self.centres[:, terms] @ factors + math.sqrt(factors @ factors) * self.radii
        bounds = bounds * (1 + ROUNDING) + 1
        leaves = 2**self.depth
        open_balls = [(-bounds[0], 0)]
        while open_balls:
            bound, node = heapq.heappop(open_balls)
            if len(best) == k and -bound < best[0][0]:
                return
            if node < leaves - 1:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_balls, (max(bound, -bounds[child]), child))
                continue
            first, last = self.cuts[node - leaves + 1 : node - leaves + 3]
            low, high = self.starts[first], self.starts[last]
            scores = np.add.reduceat(weights[self.terms[low:high]] * self.values[low:high], self.starts[first:last] - low)
            for at in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                entry = int(scores[at]), -int(self.ids[first + at])
                if len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)


def best_documents(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, score): for every query of the group, the k best documents of each task and more."""
    totals = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_docs, all_terms = map(int, totals)
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    terms, counts = queries.terms, queries.counts

    def trees(batch: pa.RecordBatch, scale: np.ndarray) -> Iterator[BallTree]:
        for at in range(0, batch.num_rows, TREE_DOCS):
            ids, n_terms, lists, repeats = batch.slice(at, TREE_DOCS).columns
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            length = 75 + 25 * n_terms.to_numpy() * n_docs // all_terms
            count = repeats.flatten().to_numpy()
            values = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(length, np.diff(starts)))
            yield BallTree(ids.fill_null(NO_ID).to_numpy(), starts, lists.flatten().to_numpy(), values, scale)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = np.sqrt(weights)
        best = [[] for _ in terms]
        own_weights = np.zeros(len(weights), np.int64)
        for batch in batches:
            for tree in trees(batch, scale):
                for own, count, found in zip(terms, counts, best, strict=True):
                    own_weights[own] = weights[own] * count
                    tree.search(own, scale[own] * count, own_weights, found, k)
                    own_weights[own] = 0
        rows = [(query, None if -key == NO_ID else -key, score) for query, found in enumerate(best) for score, key in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["query", "doc_id", "score"])

    holding = vectors.where(F.size("terms") > 0)
    return holding.mapInArrow(lean(search), "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id") -> DataFrame:
    """The k best documents with a score above 0 for every query: query_key, rank (from 1), doc_id, score.

    Equal scores are ranked by ascending id. queries: a table with query_key and
    a column of the same name as text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    asked = queries.select(query_key, F.col(text).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // QUERY_BYTES + 1
    group = F.pmod(F.xxhash64(query_key, "text"), F.lit(groups))
    result = None
    for number in range(groups):
        own = Queries.of(asked.where(group == number).collect())
        found = best_documents(written(term_vectors(rows, own.vocabulary), "term-vectors"), own, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row[query_key]) for i, row in enumerate(own.rows)], f"query long, {query_key} {queries.schema[query_key].dataType.simpleString()}")
        ranked = written(top.join(F.broadcast(names), "query").select(query_key, "rank", "doc_id", "score"), "ranked-documents")
        result = ranked if result is None else result.unionByName(ranked)
    return result
