import random
from collections import defaultdict

from faregauge.llm.line_runs import LineRuns, without_common_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def plain(docs, min_documents=3, min_chars=20):
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        rest = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(rest), len(lines), len(lines) - len(rest))
    return out


def made_up(n):
    rng = random.Random(n)
    shared = [f"{'É' * rng.randrange(3)}Line number {k} of {rng.choice(['some', 'several'])} texts" for k in range(25)]
    docs = [(0, None), (1, ""), (2, "\n\n")]
    for k in range(3, n):
        lines = [rng.choice([str, str.upper, lambda x: f"\t{x} \x0b"])(rng.choice(shared)) for _ in range(rng.randrange(7))]
        docs.append((k, "\n".join([*lines, "short", *rng.sample(lines, len(lines) // 2), f"only document {k} has this line"])))
    return docs


def test_lines_match_plain_python(spark):
    docs = made_up(120)
    rows = without_common_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows} == plain(docs)
    assert sum(r["n_dropped"] for r in rows) > 100


def test_runs_are_merged_and_found_again(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path))
    for batch in range(5):
        rows = [(bytes([k]), 10 * batch + k, 10 * batch + k) for k in range(batch, batch + 3)]
        runs.add(spark.createDataFrame(rows * 2, "line binary, document long, doc_id long"))
    assert runs.current() == [(0, 2), (3, 3), (4, 4)]
    again = LineRuns(spark, str(tmp_path))  # as a later process does
    assert again.current() == runs.current()
    found = {r["line"][0]: (r["docs"], r["keeper"]) for r in again.totals().collect()}
    assert found == {k: (min(k, 4) - max(0, k - 2) + 1, 10 * min(k, 4) + k) for k in range(7)}
    runs.close()
    again.close()


def test_odd_rows(spark, odd_documents):
    found = without_common_lines(odd_documents)
    assert found.columns == [*odd_documents.columns, "n_lines", "n_dropped"] and found.count() == odd_documents.count()
    assert without_common_lines(odd_documents.limit(0)).count() == 0
    line = "a line that no id and two ids hold"
    rows = spark.createDataFrame([(None, line, 1), (4, line, 2), (5, f"{line}\n{line}", 3), (5, f"{line}\n{line}", 3)], "doc_id long, text string, n_lines int")
    assert sorted((r["text"], r["n_dropped"]) for r in without_common_lines(rows).collect()) == [("", 1), ("", 1), (f"{line}\n{line}", 0), (f"{line}\n{line}", 0)]
