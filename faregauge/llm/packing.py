"""Packs documents into as few fixed-length training sequences as it can.

Only the number of pieces of each token length matters for the plan, so the plan is made
on a table of at most one row per length, whatever the corpus size.  Large lengths are sorted, cut into
groups of equal cardinality and rounded up to their group's largest; sequences are then filled by
configurations of such sizes: the largest ones while more than three others fit, then the best three.
Actual lengths replace the rounded ones, and
small pieces go to the tightest sequence that still takes them.  Pieces
are matched to the plan by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from faregauge.llm.stages import ranked, stored
from faregauge.llm.tokens import default_ranks, encoder

SEQUENCE = 2048
GROUPS = 1500
SMALL_SHARE = 8  # pieces up to an eighth of a sequence are small

Bins = list[tuple[int, tuple[int, ...]]]  # (how many sequences, lengths of the pieces in each)


def token_pieces(ranks: str, most: int = SEQUENCE):
    """A function from text to its pieces: (piece, start, length, ids_crc32).

    A document is its ids and a closing 0.  Longer ones are cut so that all pieces but the first are full.
    """
    names = ["piece", "start", "length", "ids_crc32"]

    def cut(texts: pa.Array) -> pa.Array:
        rows, sizes = [], []
        for low, high, ids, offsets in encoder(ranks).encode(texts):
            for k in range(high - low):
                own = ids[offsets[k] : offsets[k + 1]].astype("<u4")
                borders = [0, *range(len(own) % most or most, len(own) + 1, most)]
                if len(own) <= most:
                    borders = [0, len(own)]
                sizes.append(len(borders) - 1)
                rows += [(n, a, b - a, zlib.crc32(own[a:b])) for n, (a, b) in enumerate(zip(borders, borders[1:]))]
        values = np.array(rows, dtype=np.int64).reshape(-1, 4)
        ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        flat = pa.StructArray.from_arrays([pa.array(values[:, k].copy()) for k in range(4)], names=names)
        return pa.ListArray.from_arrays(pa.array(ends), flat)

    return arrow_udf(cut, ArrayType(StructType([StructField(c, LongType()) for c in names])))


def linear_groups(lengths: np.ndarray, counts: np.ndarray, groups: int) -> list[list[tuple[int, int]]]:
    """Cuts the pieces, longest first, into groups of equal cardinality: runs of (length, count)."""
    order = np.argsort(-lengths)
    size = max(1, -(-int(counts.sum()) // groups))
    out, room = [], 0
    for length, count in zip(lengths[order].tolist(), counts[order].tolist(), strict=True):
        while count:
            if not room:
                out.append([])
                room = size
            taken = min(room, count)
            out[-1].append((length, taken))
            room, count = room - taken, count - taken
    return out


def _configuration(sizes: np.ndarray, left: np.ndarray, first: int, rest: int) -> tuple[int, ...]:
    """The groups, ``first`` included, whose rounded sizes fill a sequence; no further one fits."""
    out, left = [first], left.copy()
    left[first] -= 1
    while len(usable := np.flatnonzero((left > 0) & (sizes <= rest))):
        more = [int(usable[0])] if 3 * sizes[usable[0]] < rest else _best_three(sizes, usable, rest)
        for g in more:
            if left[g]:
                out.append(g)
                left[g] -= 1
                rest -= int(sizes[g])
    return tuple(out)


def _best_three(sizes: np.ndarray, usable: np.ndarray, rest: int) -> tuple[int, ...]:
    """Up to three of the ``usable`` groups whose rounded sizes fill ``rest`` best."""
    own = sizes[usable]  # descending
    # fitting[room]: the place in own of the largest size that fits the room.
    fitting = np.searchsorted(-own, -np.arange(rest + 1), side="left")
    value = np.append(own, 0)
    best, chosen = int(own[0]), (int(usable[0]),)
    two = own + value[fitting[rest - own]]
    k = int(two.argmax())
    if two[k] > best:
        best, chosen = int(two[k]), (int(usable[k]), int(usable[fitting[rest - own[k]]]))
    if best < rest and 3 * own[-1] <= rest:
        room = rest - own[:, None] - own[None, :]
        three = np.where(room >= 0, rest - room + value[fitting[np.maximum(room, 0)]], 0)
        a, b = divmod(int(three.argmax()), len(own))
        if three[a, b] > best and fitting[room[a, b]] < len(own):
            chosen = (int(usable[a]), int(usable[b]), int(usable[fitting[room[a, b]]]))
    return chosen


def plan_large(groups: list[list[tuple[int, int]]], capacity: int) -> Bins:
    """Fills sequences by configurations of rounded sizes, then puts the actual lengths in."""
    sizes = np.array([g[0][0] for g in groups], dtype=np.int64)
    left = np.array([sum(n for _, n in g) for g in groups], dtype=np.int64)
    bins: Bins = []
    first = 0
    while first < len(groups):
        if not left[first]:
            first += 1
            continue
        chosen = _configuration(sizes, left, first, capacity - int(sizes[first]))
        times = min(int(left[g]) // chosen.count(g) for g in chosen)
        streams = []
        for g in chosen:
            left[g] -= times
            stream, wanted = [], times
            while wanted:
                length, count = groups[g][-1]
                taken = min(count, wanted)
                stream.append((length, taken))
                wanted -= taken
                groups[g].pop()
                if count > taken:
                    groups[g].append((length, count - taken))
            streams.append(stream)
        while streams[0]:
            same = min(s[0][1] for s in streams)
            bins.append((same, tuple(s[0][0] for s in streams)))
            for s in streams:
                length, count = s.pop(0)
                if count > same:
                    s.insert(0, (length, count - same))
    return bins


def add_small(bins: Bins, lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Bins:
    """Best fit, longest first: each small piece goes to the fullest sequence that takes it."""
    by_room: dict[int, Bins] = defaultdict(list)
    for count, inside in bins:
        by_room[capacity - sum(inside)].append((count, inside))
    for k in np.argsort(-lengths):
        length, left = int(lengths[k]), int(counts[k])
        for room in range(length, capacity + 1):
            if not left:
                break
            if room == capacity:
                by_room[capacity].append((left, ()))
            while left and by_room.get(room):
                count, inside = by_room[room].pop()
                each = min(room // length, left)
                used = min(count, left // each)
                by_room[room - each * length].append((used, inside + (length,) * each))
                left -= used * each
                if count > used and room < capacity:
                    by_room[room].append((count - used, inside))
                elif count > used and left:
                    by_room[room].append((left, ()))
        by_room.pop(capacity, None)
    return [b for same_room in by_room.values() for b in same_room]


def plan(lengths: np.ndarray, counts: np.ndarray, capacity: int = SEQUENCE) -> Bins:
    """All sequences of the packing, as kinds with their number."""
    small = lengths <= capacity // SMALL_SHARE
    large = plan_large(linear_groups(lengths[~small], counts[~small], GROUPS), capacity)
    return add_small(large, lengths[small], counts[small], capacity)


def _places(bins: Bins):
    """A function from (length, rank) to (sequence_id, offset)."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, inside in bins:
        offset = 0
        for length in inside:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = (lengths.to_numpy(zero_copy_only=False) << 48) + ranks.to_numpy(zero_copy_only=False)
        found = np.searchsorted(keys, wanted, side="right") - 1
        sequences = table[found, 2] + wanted - keys[found]
        return pa.StructArray.from_arrays([pa.array(sequences), pa.array(table[found, 3])], names=["sequence_id", "offset"])

    return arrow_udf(place, StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def packed(documents: DataFrame, ranks: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """A row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Null and empty texts are one closing id.  Repeated rows are packed each.  ``ranks`` is the
    vocabulary's rank file; TOKENIZER_DIR names its folder by default.
    """
    cut = token_pieces(ranks or default_ranks(), capacity)
    pieces = stored(documents.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*"), "token-pieces")
    counts = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    bins = plan(*(np.array([r[k] for r in counts], dtype=np.int64) for k in range(2)), capacity)
    order = [F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("doc_id")]
    placed = ranked(pieces, ["length"], order, "rank")
    return placed.select(*pieces.columns, _places(bins)("length", "rank").alias("at")).select(
        "doc_id", F.col("piece").cast("int"), *pieces.columns[2:], "at.*")
