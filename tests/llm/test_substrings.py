import random

from faregauge.llm.substrings import LENGTH, without_repeated_strings


def plain(docs):
    out, seen = {}, {}
    for k, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        strings = [data[j : j + LENGTH] for j in range(len(data) - LENGTH + 1)]
        for j, s in enumerate(strings):
            if seen.setdefault(s, k) < k:
                gone[j : j + LENGTH] = [True] * LENGTH
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[k] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_removals_match_plain_python(spark):
    rng = random.Random(9)
    passages = ["".join(rng.choice("ab é\n") for _ in range(rng.choice([20, 45, 49, 50, 51, 70, 200]))) for _ in range(25)] + ["a" * 130]
    docs = [(0, None), (1, ""), (2, "short"), (3, "short")]
    docs += [(k, "".join(rng.choice(passages) + rng.choice(["", "x", str(k)]) for _ in range(rng.randrange(7)))) for k in range(4, 120)]
    docs += [(k, docs[k - 100][1]) for k in range(120, 130)]
    rows = without_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == plain(docs)


def test_odd_rows(odd_documents):
    rows = without_repeated_strings(odd_documents).collect()
    assert len(rows) == 10 and all(r["n_removed"] == 0 for r in rows)
    assert without_repeated_strings(odd_documents.limit(0)).count() == 0
