import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faregauge.llm import components as graph
from faregauge.llm import near_duplicates
from faregauge.llm.components import components
from faregauge.llm.near_duplicates import KEY_BYTES, SHARED, Parts, similar_documents


def sets_of(docs, width):
    out = {}
    for k, text in docs:
        words = (text or "").lower().split()
        out[k] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    return out


def expected(docs, width, num, den):
    sets = sets_of(docs, width)
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {(k, len(sets[k]), root[k]) for k in sets}


def made_up(seed, n):
    """Texts in groups of copies with a few changed words, and unrelated ones that share a passage."""
    rng = random.Random(seed)
    passage = [f"p{k}" for k in range(30)]
    docs = [(0, None), (1, ""), (2, "two words"), (3, "Two  words")]
    while len(docs) < n:
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 12, 40, 130, 300]))]
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            words = list(base) + passage * rng.choice([0, 0, 1])
            for _ in range(rng.randrange(1 + len(base) // 40 + 1)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            docs.append((len(docs), " ".join(words)))
    return docs


@pytest.mark.parametrize(("width", "similarity", "block"), [(4, (85, 100), 256), (5, (80, 100), 8)])
def test_components_match_all_pairs(spark, monkeypatch, width, similarity, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = made_up(width, 260)
    rows = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), width, similarity).collect()
    assert {tuple(r) for r in rows} == expected(docs, width, *similarity)


@pytest.mark.parametrize("seed", [0, 3])
def test_linked_sets_share_a_part(seed):
    rng = np.random.default_rng(1)
    parts = Parts((80, 100), seed)
    for size in [4, 5, 9, 20, 60, 200, 1000]:
        for _ in range(40):
            a = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
            changed = size * 20 // 180  # of each set; the largest number that keeps the similarity
            b = np.concatenate([a[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)])
            assert changed == 0 or set(parts.keys(np.unique(a))) & set(parts.keys(np.unique(b)))
            longer = np.concatenate([a, rng.integers(0, 2**63, size // 4, dtype=np.uint64)])
            assert size < 4 or set(parts.keys(np.unique(a))) & set(parts.keys(np.unique(longer)))


def test_linked_sets_share_several_parts_of_one_band():
    rng = np.random.default_rng(2)
    parts = Parts((80, 100))
    for size in [9, 20, 60, 200, 1000]:
        for _ in range(40):
            a = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
            changed = size * 20 // 180
            b = np.concatenate([a[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)])
            keys = [set(parts.keys(np.unique(x)).tolist()) for x in (a, b)]
            assert max(Counter(k % 8 for k in keys[0] & keys[1]).values()) >= SHARED
            # No more parts are offered than that takes, however many are equally small.
            offered = {parts._differing(top) + SHARED for top in parts.tops}
            assert set(Counter(k % 8 for k in keys[0]).values()) <= offered


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


@pytest.mark.parametrize("task_edges", [20, 10**6])
def test_components_of_random_edges(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(k, k + 1) for k in range(500, 600)] + [(450, 450)]
    root = {k: k for pair in edges if pair[0] != pair[1] for k in pair}
    for a, b in edges:
        if a != b:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if r == old else r for k, r in root.items()}
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


def test_small_graphs_take_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(graph, "stored", lambda df, name, keep=graph.stored: steps.append(name) or keep(df, name))
    edges = spark.range(300).selectExpr("id + 1 as a", "id as b").repartition(40)
    assert {r["root"] for r in components(edges).collect()} == {0}
    assert len(steps) == 2


def test_keys_of_shuffled_texts_take_few_rows(spark, monkeypatch):
    """Near copies from many partitions form one large cluster, whose texts are cut again after a shuffle."""
    rows, clusters = [], near_duplicates._clusters

    def counted(offers, classes):
        dealt = offers.mapInArrow(near_duplicates._dealt(8), "bucket long, base long, keys binary, owners binary")
        keys = offers.selectExpr(f"sum(length(keys)) div {KEY_BYTES}").first()[0]
        assert dealt.selectExpr("sum(length(keys)) div 4").first()[0] == keys
        rows.append((dealt.count(), offers.rdd.getNumPartitions()))
        return clusters(offers, classes)

    monkeypatch.setattr(near_duplicates, "_clusters", counted)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    words = [f"w{k}" for k in range(200)]
    docs = [(k, " ".join([*words[:k], f"x{k}", *words[k + 1 :]])) for k in range(120)]
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(30)).collect()
    assert {r["component_id"] for r in found} == {0}
    assert len(rows) == 2  # the second cut splits nothing, so there is no third
    dealt, tasks = rows[1]
    assert dealt <= 8 * 2 * tasks


def test_odd_rows(odd_documents):
    rows = similar_documents(odd_documents).collect()
    assert len(rows) == 10 and {r["component_id"] for r in rows if r["doc_id"] in (7, 8)} == {7}
    assert similar_documents(odd_documents.limit(0)).count() == 0
