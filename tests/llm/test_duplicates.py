"""Near-duplicate groups against comparisons of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tidewater.llm.blocks import component_blocks, main_components, pairs_in_blocks
from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import DEPTH, SIGNATURE, group_near_duplicates, open_blocks, tree_values
from tidewater.llm.vector_duplicates import group_similar_vectors, nearest_lattice_points


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (200, 201)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    truth = smallest_reachable({i for link in links for i in link}, links)
    assert found == truth


def test_blocks_hold_every_pair_outside_the_main_component(spark):
    sizes = {1: (300, 150), 2: (5, 3), 3: (4, 0), 4: (1, 400)}  # per group: rows of component 0, rows of other components
    rows = [(g, i, 0 if i < main else i // 2) for g, (main, rest) in sizes.items() for i in range(main + rest)]
    members = spark.createDataFrame(rows, "group_key long, id long, component long").withColumn("group_name", F.col("group_key"))
    table = component_blocks(members.join(main_components(members), "group_key")).orderBy("block").toPandas()
    group, ids = table["group_name"].to_numpy(), table["id"].to_numpy()
    met = [(group[a], *sorted((ids[a], ids[b]))) for x, y in pairs_in_blocks(table["block"].to_numpy(), table["side"].to_numpy()) for a, b in zip(x, y)]
    component = {(g, i): c for g, i, c in rows}
    apart = {(g, i, j) for g, j, c in rows for i in range(j) if component[g, i] != c}
    assert len(met) == len(set(met)) and apart <= set(met)
    assert len(table) < 6 * len(rows)


def test_a_large_component_is_sent_once_for_all_its_groups(spark):
    # 300 linked documents fill 60 groups, each with two others; and two small groups.
    rows = [(g, i) for g in range(60) for i in [*range(300), 1000 + g, 2000 + g]] + [(70, 5000), (70, 5001), (71, 0), (71, 5001)]
    members = spark.createDataFrame(rows, "group_key long, id long").withColumn("n_members", F.lit(302))
    known = spark.createDataFrame([(i, 0) for i in range(300)], "id long, component long")
    table = open_blocks(members, known).orderBy("block").toPandas()
    ids = table["id"].to_numpy()
    met = {tuple(sorted((ids[a], ids[b]))) for x, y in pairs_in_blocks(table["block"].to_numpy(), table["side"].to_numpy()) for a, b in zip(x, y)}
    apart = {(i, other) for g in range(60) for other in (1000 + g, 2000 + g) for i in range(300)} | {(1000 + g, 2000 + g) for g in range(60)}
    assert apart | {(5000, 5001), (0, 5001)} <= met
    assert len(table) < 2000 < len(rows)


def test_similar_pairs_share_a_prefix_at_each_depth():
    equal = np.random.default_rng(3).random((20_000, SIGNATURE)) < 0.8  # values in which pairs at the threshold agree
    for depth in (DEPTH, 2 * DEPTH):
        met = np.zeros(len(equal), bool)
        for places in tree_values(0.8, depth):
            met |= equal[:, places].all(axis=1)
        assert (~met).sum() <= 3


def invented_texts():
    """Texts made up for the test: copies with few changed words, a dense group, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \t\n", "Two words", "two  WORDS", "É É É", "é é é"]
    for group in range(8):
        base = [word() for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(160 if group == 0 else 6):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_document_groups_equal_all_pairs(spark):
    texts = invented_texts()
    for width, percent in ((3, 85), (5, 80)):
        sets = []
        for t in texts:
            words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
            sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
        links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        truth = smallest_reachable(range(len(texts)), links)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
        found = group_near_duplicates(docs, width, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), truth[i]) for i, s in enumerate(sets)}


def test_repeated_rows_are_left_once(spark):
    rows = [(1, "one short text of seven words here"), (1, "one short text of seven words here"), (2, "one short text of seven words here"), (3, "something else"), (4, None), (4, None)]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 4]


def test_no_documents_and_no_vectors(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert group_similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(3).normal(size=(500, 8)) * 2
    found = nearest_lattice_points(points)
    # Points of E8: all whole or all half, with an even sum, and never farther than its covering radius.
    assert ((found * 2) % 2 == (found[:, :1] * 2) % 2).all()
    assert (found.sum(axis=1) % 2 == 0).all()
    assert (((points - found) ** 2).sum(axis=1) <= 1 + 1e-9).all()


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = [(b + rng.normal(size=16) * 0.12).astype("float32").tolist() for b in base for _ in range(25)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0] * 8]
    labels = [None if i == 3 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    usable = [(i, np.array(v, float)) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda x, y: x @ y / np.linalg.norm(x) / np.linalg.norm(y) if len(x) == len(y) else 0
    links = [(i, j) for i, x in usable for j, y in usable if j < i and labels[i] == labels[j] and cosine(x, y) >= 0.98]
    truth = smallest_reachable(range(len(rows)), links)
    counts = {i: sum(i in link for link in links) for i in range(len(rows))}
    found = group_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert links
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (counts[i], truth[i]) for i in counts}
