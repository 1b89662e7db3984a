import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from faregauge.llm.quality import LANGUAGE_WEIGHT, MEASURES, REACH, count_text, drop_low_quality, fences, quality_report, text_counts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)]


def test_counts_match_plain_python():
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "a", "a b a b a b a b", "é\x1fü\x85x y\x0bz"]
    texts += ["".join(rng.choice(["ab", "c", "é", " ", " ", "\n", "#", "\t"]) for _ in range(rng.randrange(200))) for _ in range(300)]
    assert count_text(pa.array(texts)).tolist() == [plain_counts(t) for t in texts]


def made_up(spark, words, n, lang):
    rng = random.Random(lang)
    rows = [(k, " ".join(rng.choice(words) + str(rng.randrange(90)) for _ in range(80)), lang, f"s{k % 3}") for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_each_language_has_its_own_fences(spark):
    short, long = made_up(spark, ["ab", "cde", "fg"], 60, "xx"), made_up(spark, ["abcdefghijkl", "mnopqrstuvwxy"], 60, "yy")
    stray = long.limit(1).select(F.lit(999).cast("long").alias("doc_id"), "text", F.lit("xx").alias("lang"), "source")
    noisy = short.limit(1).select(F.lit(998).cast("long").alias("doc_id"), F.regexp_replace("text", " ", " ## ").alias("text"), "lang", "source")
    report = quality_report(short.unionByName(long).unionByName(stray).unionByName(noisy)).collect()
    assert [r["doc_id"] for r in report if not r["kept"]] in ([998, 999], [999, 998])
    assert not any(r["base_failed"] for r in report)


def test_fences_follow_exact_quartiles(spark):
    """Groups of different spread and size; sketches of so few values are exact."""
    rng, rows = random.Random(5), []
    for source, n, widest in (("even", 90, 6), ("uneven", 60, 12), ("small", 3, 12), (None, 1, 6)):
        for _ in range(n):
            length = rng.uniform(4, widest)
            rows.append((len(rows), " ".join(f"{k:03d}" + "x" * round(rng.uniform(0, 2 * length)) for k in range(60)), "xx", source))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    lengths = {}
    for _, text, _, source in rows:
        lengths.setdefault(source, []).append(len(text.replace(" ", "")) / 60)

    def quartiles(values):
        return [sorted(values)[-(-len(values) * k // 4) - 1] for k in (1, 2, 3)]

    whole = quartiles([v for values in lengths.values() for v in values])
    widths = {}
    for r in fences(documents.select("lang", "source", text_counts("text").alias("counts"))).collect():
        own, n = quartiles(lengths[r["source"]]), len(lengths[r["source"]])
        low, mid, high = ((n * a + LANGUAGE_WEIGHT * b) / (n + LANGUAGE_WEIGHT) for a, b in zip(own, whole))
        reach = max(MEASURES["word_length"][1] * mid, REACH * min(mid - low, high - mid))
        assert abs(r["word_length_low"] - (mid - reach)) < 1e-9 and abs(r["word_length_high"] - (mid + reach)) < 1e-9
        widths[r["source"]] = reach
    assert len(widths) == 4 and widths["even"] < widths["uneven"]


def test_odd_rows(spark, odd_documents):
    report = quality_report(odd_documents).collect()
    assert len(report) == 10 and {r["doc_id"] for r in report if r["kept"]} == {6}
    kept = drop_low_quality(odd_documents)
    assert kept.columns == odd_documents.columns and [r["doc_id"] for r in kept.collect()] == [6]
    assert quality_report(odd_documents.limit(0)).count() == 0
