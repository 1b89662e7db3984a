import random
from collections import defaultdict

import numpy as np
import pytest

from faregauge.llm.mixing import fit_rest, mix_report, mixed_documents, targets


def test_excess_is_shared_by_weight():
    assert targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 200, "b": 250 / 3, None: 500 / 3})
    assert targets({}) == {}


def test_rest_is_fitted_exactly():
    take = fit_rest(np.array([3, 7, 11]), np.array([5, 5, 5]), 52)
    assert (take * [3, 7, 11]).sum() == 52 and (take <= 5).all()
    big = fit_rest(np.array([999, 1001]), np.array([10**6, 10**6]), 10**8 + 1)
    assert abs((big * [999, 1001]).sum() - 10**8) < 1001


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mix_report(docs)
    taken, sizes, goal = defaultdict(int), defaultdict(int), {}
    of = {k: s for k, _, s in rows}
    first = report.collect()
    for r in first:
        assert r["taken"] % r["size"] == 0 and r["taken"] <= 2 * r["size"]
        taken[of[r["doc_id"]]] += r["taken"]
        sizes[of[r["doc_id"]]] += r["size"]
        goal[of[r["doc_id"]]] = r["target"]
    assert goal == pytest.approx(targets(sizes))
    assert all(abs(taken[s] - goal[s]) <= 1 for s in goal)
    assert sorted(first) == sorted(report.collect()) == sorted(mix_report(docs).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())


def test_odd_rows(odd_documents):
    rows = mix_report(odd_documents).collect()
    assert len(rows) == 10 and all(r["taken"] == 0 for r in rows if r["size"] == 0)
    assert mixed_documents(odd_documents).columns == odd_documents.columns
    assert mix_report(odd_documents.limit(0)).count() == 0
