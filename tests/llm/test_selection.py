"""Ranked search, line removal and resampling against plain versions, on small and odd rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tidewater.llm import importance_resampling, line_runs, ranked_search
from tidewater.llm.selection import kth_key, ranked

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]


def invented_texts(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeÉß9") for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(120)], k=rng.randint(1, 90))) for _ in range(n)]
    return [None, "", " \n-- ", "a", "A", "É-é", *texts, *texts[:5], "long " * 300_000 + "x" * 2_000_000]


@pytest.fixture(params=[2048, 16], ids=["one tree", "many trees"])
def small_trees(request, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_DOCS", request.param)
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 4)


def test_search_equals_scoring_of_all_documents(spark, small_trees):
    texts = invented_texts(300)
    items = [(1, texts[40]), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "unheard"), (None, texts[50] + " long long"), (6, "É é A")]
    docs = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(bool(d) for d in docs), sum(sum(d.values()) for d in docs)
    holders = Counter(t for d in docs for t in d)
    truth = set()
    for item, text in set(items):
        scores = []
        for i, doc in enumerate(docs):
            m = 75 + 25 * sum(doc.values()) * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * doc[t] // (1000 * doc[t] + 12 * m)) for t in terms(text) if t in doc), i))
        truth |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1) if score}
    corpus = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int").repartition(3)
    found = ranked_search.search_documents(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row) for row in found.collect()} == truth and found.count() == len(truth)


def test_many_queries_are_answered_in_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "one two"), (7, "two three"), (7, "two three"), (8, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(i, "two") for i in range(9)], "item_id long, text string")
    whole = ranked_search.search_documents(docs, items).collect()
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 8)
    assert sorted(ranked_search.search_documents(docs, items).collect()) == sorted(whole)
    assert [(row["rank"], row["doc_id"]) for row in sorted(whole) if row["item_id"] == 4] == [(1, None), (2, 7), (3, 7)]


def test_repeated_lines_stay_in_the_last_document(spark, monkeypatch):
    rng = random.Random(2)
    shared = ["a sentence of twenty s", "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", "nineteen characters", *(f"line number {i} of the stock" for i in range(30))]
    texts = [None, "", "\n\n"]
    for _ in range(150):
        lines = [rng.choice(shared) for _ in range(rng.randint(1, 8))] + [f"only here {rng.random()}"]
        texts.append("\n".join(rng.choice(["", " ", "\t\r"]) + (line.upper() if line[0] != "É" and rng.random() < 0.3 else line) for line in lines))
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    last = {line: max(ids) for line, ids in holders.items() if len(line) >= 20 and len(ids) >= 3}
    truth = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), i) == i]
        truth[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int")
    for places in (line_runs.BROADCAST_LINES, 20):  # all lines are frequent, or few are
        monkeypatch.setattr(line_runs, "BROADCAST_LINES", places)
        found = line_runs.drop_repeated_lines(docs, batches=5).collect()
        assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found} == truth and len(found) == len(texts)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_lines_of_rows_with_equal_or_no_ids(spark):
    line = "a line that many documents hold"
    docs = spark.createDataFrame([(None, line), (None, line), (3, line), (3, line + "\nrest"), (3, line)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in line_runs.drop_repeated_lines(docs).collect())
    assert found == [(0, ""), (0, ""), (3, line), (3, line), (3, line + "\nrest")]


def test_draw_equals_sorting_all_scores(spark):
    texts, target = invented_texts(400, seed=3), invented_texts(20, seed=4)[:-1]
    buckets = lambda text: [zlib.crc32(t.encode()) % 10_000 for t in terms(text)]
    docs = [buckets(t) for t in texts]
    source, wanted = Counter(b for d in docs for b in d), Counter(b for t in target for b in buckets(t))
    n, m = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((source[b] + 1) * (m + 10_000))))
    truth = {}
    for i, doc in enumerate(docs):
        weight = sum(map(gain, doc)) // len(doc) if doc else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        truth[i] = [len(doc), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    usable = sorted((-score, i) for i, (size, _, score, _) in truth.items() if size >= 20)
    for rank, (_, i) in enumerate(usable[: len(usable) // 10], 1):
        truth[i][3] = rank
    corpus = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = importance_resampling.resample(corpus, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == truth and len(found) == len(truth)


def test_ranks_with_ties_and_nulls(spark):
    values = [None, None, *(random.Random(6).randrange(40) for _ in range(500))]
    rows = spark.createDataFrame([(v, 1) for v in values], "a long, b long").repartition(5)
    ordered = sorted(values, key=lambda v: -1 if v is None else v)
    assert [kth_key(rows, ["a", "b"], k)["a"] for k in (1, 2, 3, 250, 502)] == [ordered[k - 1] for k in (1, 2, 3, 250, 502)]
    with pytest.raises(ValueError):
        kth_key(rows, ["a", "b"], 503)
    found = sorted((r["place"], r["a"]) for r in ranked(rows, ["a", "b"], "place").collect())
    assert found == list(enumerate(ordered, 1))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(none, items).count() == 0
    assert ranked_search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    assert line_runs.drop_repeated_lines(none).count() == 0
    assert importance_resampling.resample(none, items).count() == 0
    assert importance_resampling.resample(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 1
