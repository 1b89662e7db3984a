import random
import re

from faregauge.llm.lines import MIN_WORDS, PASSAGE_WORDS, repeated_lines, without_repeated_lines


WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def passages(text):
    """(kind, words), start, end of each run of lines with enough words and of each long passage."""
    data = text.encode()
    words = [(m.start(), m.end(), m[0]) for m in WORD.finditer(data.lower())]
    lines = [(m.start(), m.end()) for m in re.finditer(rb"[^\n]+", data) if WORD.search(m[0].lower())]
    for k, (start, own_end) in enumerate(lines):
        for _, end in lines[k:]:
            inside = tuple(w for a, b, w in words if start <= a and b <= end)
            if len(inside) >= MIN_WORDS and (end == own_end or len(inside) < PASSAGE_WORDS):
                yield ("lines", inside), start, end
    for k in range(len(words) - PASSAGE_WORDS + 1):
        own = words[k : k + PASSAGE_WORDS]
        yield ("words", tuple(w for *_, w in own)), own[0][0], own[-1][1]


def plain(docs):
    seen, out, kept = {}, set(), {}
    for doc_id, text in sorted(docs):
        found = sorted(((start, end, key) for key, start, end in passages(text)), key=lambda x: x[:2])
        ranges = []
        for start, end, key in found:
            first = seen.setdefault(key, (doc_id, start, end))
            if first[0] == doc_id and first[2] > start:
                continue
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = max(end, ranges[-1][1])
                if start == ranges[-1][0]:
                    ranges[-1][2] = min(first[:2], ranges[-1][2])
            else:
                ranges.append([start, end, first[:2]])
        data, at, rest = text.encode(), 0, b""
        for start, end, first in ranges:
            out.add((doc_id, start, end - start, *first))
            rest, at = rest + data[at:start], end + (data[end : end + 1] in (b" ", b"\n"))
        kept[doc_id] = (rest + data[at:]).decode()
    return out, kept


def removed_from(spark, *texts):
    rows = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted((r["doc_id"], texts[r["doc_id"]].encode()[r["start"] : r["start"] + r["length"]].decode()) for r in rows)


def test_repeats_match_plain_python(spark):
    rng = random.Random(4)
    lines = [" ".join(f"{rng.choice('abcé')}{rng.randrange(9)}" for _ in range(rng.choice([3, 25, 30]))) for _ in range(40)]
    docs = [(k, "\n".join(rng.choice([str, str.upper])(rng.choice(lines)) for _ in range(rng.randrange(6)))) for k in range(80)]
    docs = [(k, t.replace("É", "é")) for k, t in docs]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    removed, kept = plain(docs)
    assert {tuple(r) for r in repeated_lines(df).collect()} == removed and removed
    rest = {r["doc_id"]: r["text"].rstrip("\n") for r in without_repeated_lines(df).collect()}
    assert rest == {k: t.rstrip("\n") for k, t in kept.items()}


def test_passages_match_plain_python(spark):
    rng = random.Random(5)
    parts = [[f"{rng.choice('abcé')}{rng.randrange(99)}" for _ in range(rng.choice([5, 12, 30, 49, 50, 70]))] for _ in range(25)]
    parts += [["again"] * 130, ["to", "and", "fro"] * 40]
    docs = [(k, "".join(w + rng.choice([" ", " ", ", ", " ", "\n"]) for _ in range(rng.randrange(7)) for w in rng.choice(parts))) for k in range(60)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    removed, kept = plain(docs)
    assert {tuple(r) for r in repeated_lines(df).collect()} == removed and removed
    assert {r["doc_id"]: r["text"] for r in without_repeated_lines(df).collect()} == kept


def test_a_passage_inside_longer_lines_is_found(spark):
    passage = " ".join(f"p{k}" for k in range(52))
    texts = [" ".join(f"{side}{k}" for k in range(90)) + f" {passage} " + " ".join(f"{side}{k}" for k in range(90, 140)) for side in "ab"]
    assert removed_from(spark, *texts) == [(1, passage)]


def test_short_lines_count_by_their_whole_run(spark):
    wrapped = "\n".join(" ".join(f"w{n}x{k}" for k in range(12)) for n in range(3))
    lone = " ".join(f"lone{k}" for k in range(12))
    assert removed_from(spark, f"{lone}\none\n{wrapped}\ntwo", f"three\n{wrapped}\nfour\n{lone}") == [(1, wrapped)]


def test_odd_rows(odd_documents):
    assert repeated_lines(odd_documents).count() == 0
    assert without_repeated_lines(odd_documents).columns == odd_documents.columns
    assert repeated_lines(odd_documents.limit(0)).count() == 0
