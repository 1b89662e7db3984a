import hashlib
import itertools

import numpy as np

from faregauge.llm import clustering
from faregauge.llm.clustering import clustered, hilbert_places, possible_centroids


def plain(rows, clusters, rounds, seed):
    ids, v = [r[0] for r in rows], np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"{seed}:{ids[k]}".encode()).hexdigest())
    centroids = v[order[:clusters]]
    for step in range(rounds + 1):
        distances = ((v[:, None] - centroids) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([v[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    best = distances.min(axis=1)
    return {(i, int(k), int(d), int(best[own == k].sum()), int(best.sum()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for i, k, d in zip(ids, own, best, strict=True)}


def made_up(n, groups=12):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(groups, 64))
    return [(k, (middles[k % groups] + rng.normal(size=64) * 0.05).tolist()) for k in range(n)]


def test_clusters_match_plain_numpy(spark):
    rows = made_up(600)
    rows += [(600 + k, rows[5][1]) for k in range(40)]  # equal vectors
    found = clustered(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=15, rounds=3, seed=7)
    assert {tuple(r) for r in found.collect()} == plain(rows, 15, 3, 7)


def test_the_curve_moves_by_single_steps(monkeypatch):
    monkeypatch.setattr(clustering, "AXES", 3)
    monkeypatch.setattr(clustering, "BITS", 3)
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = hilbert_places(cells)
    assert sorted(places.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    v = np.array([r[1] for r in made_up(240)])
    centroids = v[:12]
    left = 0
    for k in range(12):
        own = v[k::12]
        possible = possible_centroids(own.min(axis=0), own.max(axis=0), centroids)
        assert set(((own[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(possible.tolist())
        left += len(possible)
    assert left < 24


def test_odd_vectors(spark):
    good = [0.5] * 64
    rows = [(1, good, 1), (1, good, 1), (None, good, 1), (2, None, 1), (3, good[:63], 1), (4, [*good[:63], None], 1), (5, [*good[:63], float("nan")], 1),
            (6, [*good[:63], float("-inf")], 1), (7, [1e30] * 64, 1), (8, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in clustered(df).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert clustered(df.limit(0)).count() == 0
    assert clustered(df.where("vec_id = 8")).columns == clustered(df).columns
