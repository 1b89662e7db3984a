"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both tokenizers cut each text at their own places.  Where tokens of both end together, a group closes; tokens whose
bytes overlap are linked.  How many documents hold a linked pair of ids tells which tokens translate into each other.

A space between two visible characters is a border for both tokenizers, so the words between borders are aligned
once each, however often they occur.  A long document is cut into byte ranges at any place.  Such a range is a
fragment: an open beginning, closed groups, and an open end.  Joining two fragments closes what meets at the seam.
Joining is associative, so the fragments of one document are folded as a tree over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faregauge.llm.stages import stored
from faregauge.llm.textops import buffer_of, byte_class, slices

FRAGMENT_BYTES = 1 << 16  # longer texts are cut into ranges of this size
FANOUT = 8  # fragments joined in one step of the tree
PACK_BYTES = 2 << 20  # documents whose pair counts are summed up and looked up together
TOGETHER = 256  # words encoded at once
VISIBLE = byte_class((0x21, 0x7E))
NOT_BLANK = byte_class((0x21, 0x7E), (0x80, 0xFF))
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]

B_BITS = 20  # a pair of ids is one number: A's id, then so many bits for B's

_LONGS = pa.list_(pa.int64())
#: A pack has a row that tells how many of its documents hold each pair, and a row for each document: the places of its
#: pairs among those of the pack (each as the distance from the one before), and how often it has each.
PACK = pa.schema([("pack", pa.int64()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()),
                  ("steps", pa.binary()), ("times", pa.binary()), ("pairs", _LONGS), ("docs", _LONGS)])
#: A document's byte range: open ``head``, closed groups, and open ``tail``, which is null while no border was met.
FRAGMENT = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("head", pa.binary()), ("tail", pa.binary()),
                      ("whole", pa.bool_()), ("counts", _LONGS), ("groups", pa.string()), ("pairs", _LONGS), ("times", _LONGS)])
RESULT = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in (*COUNTS, "n_best", "count_sum")], ("groups_sha256", pa.string())])


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the sentence-piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _runs_joined(items: pa.Array, borders: np.ndarray, separator: str | bytes) -> pa.Array:
    """The items between each two borders as one string."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(borders), items), pa.scalar(separator, items.type))


class Words(NamedTuple):
    """Alignment of single words; a word that a tokenizer doesn't give back byte by byte isn't ``whole``."""

    whole: np.ndarray
    counts: np.ndarray  # a row for each of COUNTS
    groups: pa.Array  # ids as text
    first_link: np.ndarray  # one more than words
    pairs: np.ndarray


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as they are and the others as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        tokens = {number: token for token, number in self.a.get_vocab().items()}
        a = [bytes(letters.get(c, 0x3F) for c in tokens.get(k, "")) for k in range(max(tokens) + 1)]
        b = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(b)]
        self.bytes_a, self.bytes_b = pa.array(a, pa.large_binary()), pa.array(b, pa.large_binary())
        self.size_a, self.size_b = (np.array([len(x) for x in own]) for own in (a, b))

    def _encoded(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both tokenizers for each text (binary, from the space before its first word), and whether both give it back."""
        plain = [t.decode() for t in texts.to_pylist()]
        lists: tuple[list[np.ndarray], list[np.ndarray]] = [], []
        for k in range(0, len(plain), 32):  # a tokenizer's own results take much more memory than the ids
            part = plain[k : k + 32]
            lists[0].extend(np.array(e.ids, dtype=np.int64) for e in self.a.encode_batch_fast(part, add_special_tokens=False))
            lists[1].extend(np.array(x, dtype=np.int64) for x in self.b.encode([t[1:] for t in part], num_threads=1))  # it puts the space back
        same = np.ones(len(plain), dtype=bool)
        for own, table in zip(lists, (self.bytes_a, self.bytes_b), strict=True):
            back = _runs_joined(table.take(pa.array(np.concatenate(own))), np.concatenate(([0], np.cumsum([len(x) for x in own]))), b"")
            same &= pc.equal(back, texts).to_numpy(zero_copy_only=False)
        return *lists, same

    def words(self, words: pa.Array) -> Words:
        """Aligns each word (binary, with the space before it).

        Neighbours whose seam is a border anyway are encoded together, which is faster.  If a tokenizer doesn't give such a
        run back, its words are tried one by one.
        """
        data, offsets = buffer_of(words)
        first, last = data[offsets[:-1]], data[offsets[1:] - 1]
        second = data[np.minimum(offsets[:-1] + 1, max(len(data) - 1, 0))]
        joins = VISIBLE[last[:-1]] & (first == 0x20)[1:] & NOT_BLANK[second[1:]] & (np.diff(offsets)[1:] > 1)
        joins &= np.arange(1, len(words)) % TOGETHER > 0
        runs = np.flatnonzero(np.concatenate(([True], ~joins)))[: len(words)]
        ids_a, ids_b, whole = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], np.ones(len(words), dtype=bool)
        if len(words):
            some_a, some_b, same = self._encoded(_binary(data, offsets[runs]))
            for k, (low, high) in enumerate(zip(runs.tolist(), [*runs[1:].tolist(), len(words)], strict=True)):
                if same[k]:
                    ids_a.append(some_a[k])
                    ids_b.append(some_b[k])
                elif high - low == 1:
                    whole[low] = False  # such words have no tokens
                else:
                    own_a, own_b, whole[low:high] = self._encoded(words.slice(low, high - low).cast(pa.large_binary()))
                    ids_a += [x for x, w in zip(own_a, whole[low:high], strict=True) if w]
                    ids_b += [x for x, w in zip(own_b, whole[low:high], strict=True) if w]
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        borders = np.concatenate(([0], np.cumsum(np.diff(offsets) * whole)))
        first_a, first_b = (np.searchsorted(end, borders, side="right") for end in (end_a, end_b))
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        # B tokens that overlap each A token: from the one that covers its first byte to that of its last.
        low = np.searchsorted(end_b, np.concatenate(([0], end_a[:-1]))[: len(a)], side="right")
        each = np.searchsorted(end_b, end_a) - low + 1
        links = np.concatenate(([0], np.cumsum(each)))
        inner = np.arange(links[-1]) - np.repeat(links[:-1], each)
        pairs = (np.repeat(a, each) << B_BITS) + b[np.repeat(low, each) + inner]
        sides = []
        for own, end in ((a, end_a), (b, end_b)):
            closes = np.concatenate(([0], np.searchsorted(end, common, side="right")))
            sides.append(_runs_joined(pa.array(own).cast(pa.large_string()), closes, ","))
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        closed = np.searchsorted(common, borders, side="right")
        text = _runs_joined(groups, closed, ";")
        counts = np.stack([np.diff(first_a), np.diff(first_b), np.diff(closed), np.diff(links[first_a])])
        return Words(whole, counts, text, links[first_a], pairs)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One for each worker process."""
    return Aligner(byte_level, pieces)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at every row's start, and at single spaces between two characters."""
    border = np.zeros(len(data), dtype=bool)
    border[1:-1] = VISIBLE[data[:-2]] & (data[1:-1] == 0x20) & NOT_BLANK[data[2:]]
    inside = offsets[(offsets > 0) & (offsets < len(data))]
    border[inside - 1] = False  # a row's last byte has no neighbour yet
    border[offsets[offsets < len(data)]] = True
    return np.flatnonzero(border)


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    places = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order and the exact sum of ``times`` for each."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(times, first) if len(keys) else times


def _row_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[borders[1:]] - total[borders[:-1]]


def _expanded(found: Words, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``words``, pair) for each link of the given words."""
    each = np.diff(found.first_link)[words]
    first = np.cumsum(each) - each
    at = np.arange(int(each.sum())) + np.repeat(found.first_link[words] - first, each)
    return np.repeat(np.arange(len(words)), each), found.pairs[at]


def _written(numbers: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The numbers between each two borders as bytes: a 255 for each 255 in a number, then one byte for the rest."""
    ends = np.concatenate(([0], np.cumsum(numbers // 255 + 1)))
    data = np.full(ends[-1], 255, dtype=np.uint8)
    data[ends[1:] - 1] = numbers % 255
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(ends[borders].astype(np.int32)), pa.py_buffer(data)])


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What ``_written`` was given."""
    data, offsets = buffer_of(column)
    last = data != 255
    return np.diff(np.cumsum(data, dtype=np.int64)[last], prepend=0), np.concatenate(([0], np.cumsum(last)))[offsets]


def _rows(schema: pa.Schema, n: int, **columns: object) -> pa.RecordBatch:
    """A batch of ``n`` rows; columns that aren't given are null."""
    values = [columns.get(f.name, pa.nulls(n, f.type)) for f in schema]
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _digest(groups: str) -> str:
    return sha256(groups.encode()).hexdigest() if groups else ""


def pack_rows(number: int, doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray, tools: Aligner) -> Iterator[pa.RecordBatch]:
    """The rows of one pack of whole documents, given as bytes with the added space."""
    starts = word_starts(data, offsets)
    coded = _binary(data, starts).dictionary_encode()
    word, found = coded.indices.to_numpy().astype(np.int64), tools.words(coded.dictionary)
    borders, n_words = np.searchsorted(starts, offsets), len(found.whole)
    whole = (_row_sums(~found.whole[word], borders) == 0) & (np.diff(offsets) > 1)  # empty texts have no tokens
    groups = _runs_joined(found.groups.take(pa.array(word)), borders, ";")
    digests = [_digest(g) if w else "" for g, w in zip(groups.to_pylist(), whole.tolist(), strict=True)]
    counts = {c: _row_sums(v[word], borders) * whole for c, v in zip(COUNTS, found.counts, strict=True)}
    row = np.repeat(np.arange(len(whole)), np.diff(borders))
    used = whole[row]
    own, often = np.unique(row[used] * n_words + word[used], return_counts=True)
    pairs, code = np.unique(found.pairs, return_inverse=True)
    at, code = _expanded(found._replace(pairs=code), own % n_words)
    held, times = _summed((own // n_words)[at] * len(pairs) + code, often[at])
    row, code = np.divmod(held, max(len(pairs), 1))
    docs = np.bincount(code, minlength=len(pairs))  # a document counts a pair once, however many of its words hold it
    code = (np.cumsum(docs > 0) - 1)[code]
    borders = np.searchsorted(row, np.arange(len(whole) + 1))
    steps = np.diff(code, prepend=0)
    first = borders[:-1][np.diff(borders) > 0]
    steps[first] = code[first]
    yield _rows(PACK, len(whole), pack=np.full(len(whole), number), doc_id=doc_ids, groups_sha256=digests,
                steps=_written(steps, borders), times=_written(times, borders), **counts)
    yield _rows(PACK, 1, pack=[number], pairs=[pairs[docs > 0]], docs=[docs[docs > 0]])


def _closed(data: bytes, starts: np.ndarray, tools: Aligner) -> dict:
    """The totals of words between two borders."""
    coded = _binary(np.frombuffer(data, dtype=np.uint8), starts).dictionary_encode()
    word, found = coded.indices.to_numpy().astype(np.int64), tools.words(coded.dictionary)
    times = np.bincount(word, minlength=len(found.whole))
    link_word, link_pair = _expanded(found, np.arange(len(found.whole)))
    pairs, counts = _summed(link_pair, times[link_word])
    return {"whole": bool(found.whole.all()), "counts": found.counts @ times, "groups": ";".join(found.groups.take(pa.array(word)).to_pylist()),
            "pairs": pairs, "times": counts}


def _fragment(data: bytes, tools: Aligner, left: bool = False, right: bool = False) -> dict:
    """A fragment of plain bytes; ``left`` and ``right`` tell that there is a border at that end."""
    starts = word_starts(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
    inner = starts[1:].tolist()
    first = 0 if left else inner[0] if inner else len(data)
    last = len(data) if right else inner[-1] if inner else 0
    some = left or right or inner
    closed = _closed(data[first:last], starts[(starts >= first) & (starts < last)] - first, tools)
    return {"head": data[:first], "tail": data[last:] if some else None, **closed}


def joined(fragments: list[dict], tools: Aligner, left: bool = False, right: bool = False) -> dict:
    """One fragment from neighbours in order; what meets at a seam is closed there.  Joining is associative."""
    head, closed, rest = b"" if left else None, [], b""
    for f in fragments:
        rest += f["head"]
        if f["tail"] is not None:
            seam = _fragment(rest, tools, left=head is not None, right=True)
            head = seam["head"] if head is None else head
            closed, rest = [*closed, seam, f], f["tail"]
    end = _fragment(rest, tools, left=head is not None, right=right)
    closed.append(end)
    pairs, times = _summed(*(np.concatenate([np.asarray(c[k], dtype=np.int64) for c in closed]) for k in ("pairs", "times")))
    return {"head": end["head"] if head is None else head, "tail": end["tail"], "whole": all(c["whole"] for c in closed),
            "counts": np.sum([c["counts"] for c in closed], axis=0), "groups": ";".join(c["groups"] for c in closed if c["groups"]),
            "pairs": pairs, "times": times}


def _packs(documents: DataFrame, tokenizers: tuple[str, str]) -> DataFrame:
    """Packs of the documents of up to ``FRAGMENT_BYTES``."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, number = aligner(*tokenizers), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
            for low, high, *_ in slices(texts, PACK_BYTES):
                own = pc.binary_join_element_wise("", texts.slice(low, high - low), " ")  # a separator between nothing and the text
                yield from pack_rows(number, batch.column("doc_id").slice(low, high - low), *buffer_of(own), tools)
                number += 1
                pa.default_memory_pool().release_unused()

    return documents.mapInArrow(make, from_arrow_schema(PACK))


def _long_packs(documents: DataFrame, longest: int, tokenizers: tuple[str, str]) -> DataFrame:
    """Packs of one document each, folded from the fragments of long documents."""
    fanout = FANOUT

    def rows(keys: list[dict], found: list[dict]) -> pa.Table:
        return pa.Table.from_pylist([k | f for k, f in zip(keys, found, strict=True)], schema=FRAGMENT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(*tokenizers)
        for batch in batches:
            for r in batch.to_pylist():
                yield from rows([r], [_fragment(r.pop("data"), tools)]).to_batches()

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda r: r["part"])
        key = {"row": parts[0]["row"], "doc_id": parts[0]["doc_id"], "part": parts[0]["part"] // fanout}
        return rows([key], [joined(parts, aligner(*tokenizers))])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(*tokenizers)
        for batch in batches:
            for r in batch.to_pylist():
                f = joined([r], tools, left=True, right=True)
                pairs, times = (f["pairs"], f["times"]) if f["whole"] else (f["pairs"][:0], f["times"][:0])
                every = np.array([0, len(pairs)])
                yield _rows(PACK, 1, pack=[-1 - r["row"]], doc_id=[r["doc_id"]], groups_sha256=[_digest(f["groups"]) if f["whole"] else ""],
                            steps=_written(np.diff(np.arange(len(pairs)), prepend=0), every), times=_written(times, every),
                            **{c: [int(v) * f["whole"]] for c, v in zip(COUNTS, f["counts"], strict=True)})
                yield _rows(PACK, 1, pack=[-1 - r["row"]], pairs=[pairs], docs=[np.ones_like(pairs)])

    data = F.concat(F.lit(" "), F.col("text")).cast("binary")
    last = F.floor(F.octet_length("text") / FRAGMENT_BYTES)  # the added space is one byte more
    ranges = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", data.alias("data"), last.alias("last"))
    ranges = ranges.withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    own = F.substring("data", (F.col("part") * FRAGMENT_BYTES + 1).cast("int"), F.lit(FRAGMENT_BYTES))
    ranges = ranges.select("row", "doc_id", F.col("part").cast("long"), own.alias("data"))
    schema = from_arrow_schema(FRAGMENT)
    fragments, parts = ranges.repartition("row", "part").mapInArrow(cut, schema), longest // FRAGMENT_BYTES + 1
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / fanout)).applyInArrow(join, schema)
        parts = -(-parts // fanout)
    return fragments.mapInArrow(close, from_arrow_schema(PACK))


def _scored(table: pa.Table) -> pa.Table:
    """Results of one pack's documents from its rows and the corpus-wide counts of its pairs."""
    table = table.combine_chunks()
    documents = table.filter(pc.is_valid(table.column("steps"))).combine_chunks()

    def numbers(name: str) -> np.ndarray:
        return table.column(name).drop_null().combine_chunks().flatten().to_numpy().astype(np.int64)

    steps, times = (documents.column(c).combine_chunks() for c in ("steps", "times"))
    (steps, borders), (times, _) = _read(steps), _read(times)
    total = np.cumsum(steps)
    code = total - np.repeat(np.concatenate(([0], total))[borders[:-1]], np.diff(borders))
    order = np.argsort(numbers("known"))  # the places are those in ascending order
    extra = {name: _row_sums(numbers(c)[order][code] * times, borders) for name, c in (("n_best", "best"), ("count_sum", "count"))}
    return pa.table({f.name: pa.array(extra[f.name]) if f.name in extra else documents.column(f.name) for f in RESULT})


def aligned_documents(documents: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common its links are in the corpus.

    n_a and n_b count tokens, n_groups the stretches between common ends, n_links the overlapping token pairs.  A pair of
    ids counts the documents that hold it linked: count_sum adds this up over the links, and n_best tells how
    many links are the most common ones of their A id, ties included.  groups_sha256 is the digest of all groups, written
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have zeros and an empty digest.  Repeated rows count as documents of their own; ids may be null.
    """
    tokenizers = tokenizers or default_tokenizers()
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = documents.agg(F.max(size)).first()[0] or 0
    packs = _packs(documents.where(size <= FRAGMENT_BYTES), tokenizers)
    if longest > FRAGMENT_BYTES:
        packs = packs.union(_long_packs(documents.where(size > FRAGMENT_BYTES), longest, tokenizers))
    packs = stored(packs, "token-packs")

    held = packs.where("pairs is not null").select("pack", F.explode(F.arrays_zip("pairs", "docs")).alias("held")).select("pack", "held.*")
    counts = stored(held.groupBy("pairs").agg(F.sum("docs").alias("count")), "pair-counts")
    first = F.shiftright("pairs", B_BITS).alias("a")
    top = counts.groupBy(first).agg(F.max("count").alias("top"))
    known = counts.join(top, F.shiftright("pairs", B_BITS) == F.col("a")).select("pairs", "count", (F.col("count") == F.col("top")).cast("long").alias("best"))
    replies = held.select("pack", "pairs").join(known, "pairs").groupBy("pack").agg(F.collect_list(F.struct("pairs", "count", "best")).alias("r"))
    replies = replies.select("pack", F.col("r.pairs").alias("known"), F.col("r.count").alias("count"), F.col("r.best").alias("best"))
    both = packs.drop("pairs", "docs").unionByName(replies, allowMissingColumns=True)
    return both.groupBy("pack").applyInArrow(_scored, from_arrow_schema(RESULT))
