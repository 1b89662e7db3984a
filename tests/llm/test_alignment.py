import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faregauge.llm import alignment
from faregauge.llm.alignment import Aligner, aligned_documents, default_tokenizers, joined
from faregauge.llm.textops import buffer_of

ZERO = (0, 0, 0, 0, 0, 0, "")


def tokens_of(text):
    """Ids and byte lengths of both tokenizers' tokens over the whole text; None if the bytes differ."""
    a, b = Tokenizer.from_file(default_tokenizers()[0]), SentencePieceProcessor(model_file=default_tokenizers()[1])
    a.encode_special_tokens = True
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    pieces = [bytes([int(b.id_to_piece(k)[1:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
    if b"".join(pieces) != f" {text}".encode():
        return None
    return [(k, len(a.id_to_token(k))) for k in ids_a], [(k, len(p)) for k, p in zip(ids_b, pieces, strict=True)]


def plain(texts):
    groups, links = [], []
    for text in texts:
        groups.append([([], [])])
        links.append([])
        left, right = tokens_of(text) if text and tokens_of(text) else ([], [])
        i = j = end_a = end_b = 0
        while i < len(left):
            links[-1].append((left[i][0], right[j][0]))
            next_a, next_b = end_a + left[i][1], end_b + right[j][1]
            if next_a <= next_b:
                groups[-1][-1][0].append(str(left[i][0]))
                i, end_a = i + 1, next_a
            if next_b <= next_a:
                groups[-1][-1][1].append(str(right[j][0]))
                j, end_b = j + 1, next_b
            if next_a == next_b:
                groups[-1].append(([], []))
        groups[-1].pop()
    counts = Counter(pair for own in links for pair in set(own))
    top = {a: max(c for (x, _), c in counts.items() if x == a) for a in {a for a, _ in counts}}
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own), sum(counts[p] == top[p[0]] for p in own), sum(counts[p] for p in own),
             sha256(";".join(f"{','.join(a)}|{','.join(b)}" for a, b in g).encode()).hexdigest() if g else "") for g, own in zip(groups, links, strict=True)]


def made_up():
    """Texts with many kinds of blanks, letters and written-out special tokens."""
    rng = random.Random(8)
    parts = ["word", "Straße", "naïve", "unbelievable", "<|endoftext|>", "<s>", "x\xa0y", "東京都", "🙂", "\n", "  ", "\t", "...", "1234567", "é" * 40, "don't", " end ", "\r\n"]
    return [None, "", " ", "  two", "a▁b", "x", *[rng.choice(["", " "]).join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(n)) for n in [3, 9, 30] * 8 + [400]]]


@pytest.mark.parametrize("fragment", [1 << 16, 37])
def test_alignment_matches_whole_texts(spark, monkeypatch, fragment):
    monkeypatch.setattr(alignment, "FRAGMENT_BYTES", fragment)
    monkeypatch.setattr(alignment, "FANOUT", 3)
    texts = made_up()
    rows = aligned_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in rows}
    assert got == dict(enumerate(plain(texts)))
    assert got[0] == got[1] == got[4] == ZERO != got[2]


def test_joining_is_associative():
    tools, rng = Aligner(*default_tokenizers()), random.Random(2)
    data = (" " + made_up()[-1]).encode()
    for _ in range(20):
        x, y = sorted(rng.randrange(len(data)) for _ in range(2))
        a, b, c = ({"head": part, "tail": None} for part in (data[:x], data[x:y], data[y:]))
        a, b, c = (joined([part], tools) for part in (a, b, c))
        left, right = joined([joined([a, b], tools), c], tools), joined([a, joined([b, c], tools)], tools)
        assert {k: list(v) if k in ("pairs", "times", "counts") else v for k, v in left.items()} == {
            k: list(v) if k in ("pairs", "times", "counts") else v for k, v in right.items()}


def test_packs_take_less_room_than_their_texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    texts = pa.array([" " + " ".join(rng.choices(words, k=600)) for _ in range(300)])
    rows = alignment.pack_rows(0, pa.array(range(300)), *buffer_of(texts), Aligner(*default_tokenizers()))
    assert sum(batch.nbytes for batch in rows) < buffer_of(texts)[1][-1] / 2


def test_words_of_texts_without_tokens_count_for_nothing(spark):
    texts = ["one two", "zebra \u2581 zebra", "one zoo"]  # a tokenizer gives the second one back with other bytes
    rows = aligned_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in rows}
    assert got == dict(enumerate(plain(texts))) and got[1] == ZERO


def test_odd_rows(odd_documents):
    rows = aligned_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count() and [r["n_a"] for r in rows if r["doc_id"] in (2, 3)] == [0, 0]
    assert aligned_documents(odd_documents.limit(0)).count() == 0
