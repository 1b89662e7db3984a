import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from faregauge.llm import exact_dedup
from faregauge.llm.exact_dedup import chunk_terms, exact_copies, without_exact_copies
from faregauge.llm.near_duplicates import without_near_copies


def expected(docs):
    groups = defaultdict(list)
    for k, t in docs:
        groups[t or ""].append(k)
    return sorted((k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
                  for k, t in docs)


def test_chunks_combine_to_the_whole():
    text = b"some bytes of a text that is cut in three"
    whole = [int(x[0]) for x in chunk_terms(pa.array([text]), np.array([0]))]
    parts = chunk_terms(pa.array([text[:7], text[7:20], text[20:]]), np.array([len(text) - 7, len(text) - 20, 0]))
    assert whole == [int(x.sum() % p) for x, p in zip(parts, exact_dedup.PRIMES)]


@pytest.mark.parametrize("chunk", [4, 1 << 20])
def test_copies_match_plain_python(spark, chunk):
    rng = random.Random(2)
    texts = [None, ""] + ["".join(rng.choice("aé\n") for _ in range(rng.randrange(12))) for _ in range(60)]
    docs = [(k, rng.choice(texts)) for k in range(200)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in exact_copies(df, chunk).collect()) == expected(docs)


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    def weak(documents, chunk):
        return original(documents, chunk).selectExpr("doc_id", "text_sha256", "n_bytes", "first % 2 as first", "0L as second")

    original = exact_dedup.fingerprints
    monkeypatch.setattr(exact_dedup, "fingerprints", weak)
    docs = [(k, t) for k, t in enumerate(["ab", "cd", "ab", "ef", "cd", "gh", "ij", "ab"])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in exact_copies(df).collect()) == expected(docs)


def test_odd_rows(odd_documents):
    rows = exact_copies(odd_documents).collect()
    assert len(rows) == 10 and sum(r["kept"] for r in rows) == 7
    kept = without_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 7
    assert exact_copies(odd_documents.limit(0)).count() == 0


def test_clashing_names_are_kept(spark):
    rows = spark.createDataFrame([(1, "x", 1, 2), (2, "x", 3, 4)], "doc_id long, text string, _stays int, _dropped int")
    assert [tuple(r) for r in without_exact_copies(rows).collect()] == [(2, "x", 3, 4)]
    assert [tuple(r)[0] for r in without_near_copies(rows).collect()] == [1]
