import zlib
from collections import Counter, defaultdict

import numpy as np

from faregauge.llm.sharding import communication_matrix, draw_hypergeometric, shard_documents


def test_matrix_has_exact_margins():
    matrix = np.array(communication_matrix([10, 0, 33, 7], 6, seed=1))
    assert matrix.sum(axis=1).tolist() == [10, 0, 33, 7]
    assert sorted(matrix.sum(axis=0)) == [8, 8, 8, 8, 9, 9]


def test_draws_follow_the_distribution():
    rng = np.random.default_rng(2)
    draws = [draw_hypergeometric(rng, 6, 4, 5) for _ in range(4000)]
    expected = {1: 6 / 252, 2: 60 / 252, 3: 120 / 252, 4: 60 / 252, 5: 6 / 252}
    assert all(abs(Counter(draws)[k] / 4000 - p) < 0.03 for k, p in expected.items())
    assert abs(draw_hypergeometric(rng, 10**12, 10**12, 10**10) - 5 * 10**9) < 10**6


def test_shards_are_even_and_gapless(spark):
    rows = [(k, "text é" * (k % 5)) for k in range(1003)]
    out = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    slots = defaultdict(list)
    for r in out:
        text = rows[r["doc_id"]][1].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 8, zlib.crc32(text), "rows")
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(24)) and {len(v) for v in slots.values()} == {41, 42}
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_odd_rows(odd_documents):
    assert shard_documents(odd_documents).count() == 10
    assert shard_documents(odd_documents.limit(0)).count() == 0
