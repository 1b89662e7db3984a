"""Byte-level BPE token ids of whole texts, a batch of documents at a time.

A corpus repeats its words.  Texts are cut wherever a visible ASCII character is followed by
a blank or line break, which is always a border for the vocabulary's split pattern, and
each different piece is encoded once and then looked up by its hash.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from faregauge.llm.textops import byte_class, slices, span_hashes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VISIBLE = byte_class((0x21, 0x7E))
BLANK = byte_class((0x20, 0x20), (0x0A, 0x0A))
CACHED_PIECES = 2_000_000  # the cache is emptied when it is full; about 80 MB
END = 0  # id after each document
SPECIAL = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all given ranges, one range after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class Encoder:
    """Encodes texts to 16-bit ids; a special token written out in a text is its one id."""

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)
        table |= {token.encode(): rank for token, rank in SPECIAL.items()}
        self.bytes_of = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.bytes_of[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Known pieces by hash, in order, and where their ids lie in ``ids``; ``END`` is at place 0."""
        self.keys = np.zeros(0, dtype=np.uint64)
        self.begin, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.array([END], dtype="<u2")

    def _encode(self, data: np.ndarray) -> np.ndarray:
        return self.encoding.encode_to_numpy(data.tobytes().decode(), allowed_special="all").astype("<u2")

    def _learn(self, keys: np.ndarray, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Encodes new pieces.  Those from a blank to a visible character keep their borders when joined."""
        joins = BLANK[data[first]] & VISIBLE[data[last - 1]]
        begin, count = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        lengths = last[joins] - first[joins]
        new = [self.ids, self._encode(data[_ranges(first[joins], lengths)])]
        ends = np.searchsorted(np.cumsum(self.bytes_of[new[1]]), np.cumsum(lengths)) + 1
        count[joins] = np.diff(ends, prepend=0)
        begin[joins] = len(self.ids) + ends - count[joins]
        total = len(self.ids) + len(new[1])
        for k in np.flatnonzero(~joins):
            new.append(self._encode(data[first[k] : last[k]]))
            begin[k], count[k] = total, len(new[-1])
            total += len(new[-1])
        self.ids = np.concatenate(new)
        both = np.concatenate([self.keys, keys])
        order = np.argsort(both, kind="stable")
        self.keys = both[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.count = np.concatenate([self.count, count])[order]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, offsets) of runs of rows; ``END`` follows each text, null is empty."""
        for low, high, data, offsets in slices(texts):
            border = np.zeros(len(data) + 1, dtype=bool)
            border[1:-1] = VISIBLE[data[:-1]] & BLANK[data[1:]]
            border[offsets[:-1]] = True
            border[-1] = False
            starts = np.flatnonzero(border)
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            keys, sample, piece = np.unique(span_hashes(data, starts, ends, hardened=True), return_index=True, return_inverse=True)
            if len(self.keys) > CACHED_PIECES:
                self._forget()
            new = ~self._known(keys)
            if new.any():
                self._learn(keys[new], data, starts[sample[new]], ends[sample[new]])
            place = np.searchsorted(self.keys, keys)
            # One more piece, END, closes each row.
            begin, count = np.append(self.begin[place], 0), np.append(self.count[place], 1)
            pieces = np.searchsorted(starts, offsets)
            piece = np.insert(piece, pieces[1:], len(keys))
            sizes = count[piece]
            out = self.ids[_ranges(begin[piece], sizes)]
            yield low, high, out, np.concatenate(([0], np.cumsum(sizes)))[pieces + np.arange(len(pieces))]


@lru_cache(maxsize=1)
def encoder(ranks: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(ranks)
