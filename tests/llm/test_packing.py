import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faregauge.llm.packing import packed, plan
from faregauge.llm.tokens import default_ranks, encoder


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_ids_match_the_tokenizer():
    rng = random.Random(6)
    parts = ["a", "Bc", " ", "  ", "\n", "é", " ", "1", "!", "'s", "\t", "\x85", "<|endoftext|>", "日", "\x1c"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(3000)]
    got = [ids[o[k] : o[k + 1]].tolist() for low, high, ids, o in encoder(default_ranks()).encode(pa.array(texts)) for k in range(high - low)]
    assert got == reference_ids(texts)


def test_plan_is_nearly_full():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.clip(rng.lognormal(6.2, 1.1, 30_000), 1, 2048).astype(np.int64), return_counts=True)
    bins, used = plan(lengths, counts), defaultdict(int)
    for count, inside in bins:
        assert 0 < sum(inside) <= 2048
        for length in inside:
            used[length] += count
    assert used == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert sum(n for n, _ in bins) <= 1.003 * (lengths * counts).sum() / 2048 + 1


def test_sequences_take_as_many_middling_pieces_as_fit():
    assert sum(n for n, _ in plan(np.array([300]), np.array([6000]))) == 1000
    lengths, counts = np.unique(np.random.default_rng(2).integers(260, 401, 30_000), return_counts=True)
    bins, used = plan(lengths, counts), defaultdict(int)
    for count, inside in bins:
        assert 0 < sum(inside) <= 2048
        for length in inside:
            used[length] += count
    assert used == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert sum(n for n, _ in bins) <= 1.02 * (lengths * counts).sum() / 2048 + 1


def test_pieces_lie_gapless_in_their_sequences(spark):
    rng = random.Random(8)
    texts = [None, ""] + [" ".join(rng.choice(["alpha", "beta", "x"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), capacity=32).collect()
    ids, inside, pieces = reference_ids(texts), defaultdict(list), defaultdict(list)
    for r in rows:
        own = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert len(own) == r["length"] and zlib.crc32(own) == r["ids_crc32"]
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for places in inside.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 32
    for k, own in pieces.items():
        own.sort()
        assert sum(n for *_, n in own) == len(ids[k]) and all(n == 32 for *_, n in own[1:])


def test_odd_rows(odd_documents):
    assert {r["doc_id"] for r in packed(odd_documents).collect()} == {None, 1, 2, 3, 4, 5, 6, 7, 8}
    assert packed(odd_documents.limit(0)).count() == 0


def test_words_that_fool_a_polynomial_hash_get_their_own_ids():
    word = "a"
    while len(word) < 1024:  # each half is the other one with its letters swapped
        word += word.translate(str.maketrans("ab", "ba"))
    words = [word, word.translate(str.maketrans("ab", "ba"))]
    own = encoder(default_ranks())
    found = [ids[:-1].tolist() for w in words for _, _, ids, _ in own.encode(pa.array([w]))]
    assert found == [own.encoding.encode_ordinary(w) for w in words]
