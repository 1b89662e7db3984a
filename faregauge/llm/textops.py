"""Vectorised splitting and hashing of text inside Arrow batches.

Texts are handled as one UTF-8 byte buffer with row offsets, so a batch costs
a fixed number of numpy passes however many rows or words it has.  All word
classes used here are defined on ASCII bytes; bytes of longer code points
always count as letters, which is what the patterns in the docstrings say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # text of one numpy pass, which takes up to a hundred times as much memory; a longer text is a slice of its own


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is True for the byte values in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: [^\x20\x09-\x0D]
NON_SPACE = ~SPACE
#: [^\x00-\x2F\x3A-\x60\x7B-\x7F], after A-Z became a-z
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
NOT_NEWLINE = ~byte_class((0x0A, 0x0A))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0x5851F42D4C957F2D)


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one offset more than rows); null is empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    if places is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(places, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows with at most ``limit`` bytes, or one row."""
    data, offsets = buffer_of(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True bytes; no run crosses a row's border."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    before[borders] = False
    after[borders - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hardened: bool = False) -> np.ndarray:
    """A 64-bit hash of each non-empty span's bytes; ``hardened`` where texts made to collide would do harm."""
    lengths = ends - starts
    out = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    powers, total = _powers(int(lengths.max())), np.cumsum(lengths)
    low = 0
    while low < len(starts):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + SLICE_BYTES, side="right")))
        size = lengths[low:high]
        first = np.cumsum(size) - size
        inner = np.arange(int(size.sum())) - np.repeat(first, size)
        codes = BYTE_CODES[data[inner + np.repeat(starts[low:high], size)]]
        if hardened:
            codes += powers[inner]
            codes ^= codes >> np.uint64(32)
            codes *= BASE
        else:
            codes *= powers[inner]
        out[low:high] = np.add.reduceat(codes, first)
        low = high
    return mix(out + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes; one entry for each first word."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * BASE + words[k : k + n]
    return mix(out)


def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each row has."""
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to another key, equal to an earlier key) for each key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    earlier[order[1:][same]] = True
    return any_other, earlier


def sequence_hashes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each run of consecutive word hashes; run k has ``counts[k]`` words, one at least."""
    if not len(counts):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(counts) - counts
    inner = np.arange(int(counts.sum())) - np.repeat(first, counts)
    return mix(np.add.reduceat(words * _powers(int(counts.max()))[inner], first) + counts.astype(np.uint64))
