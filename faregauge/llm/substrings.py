"""Removes strings of 50 bytes or more that an earlier document already holds.

This is prefix doubling as in suffix-array construction, spread over Spark: positions get a rank that
is equal exactly when the strings of the current length there are equal; positions whose rank occurs nowhere
else are dropped, and the rest are ranked again at twice the length, up to the threshold.  Three
things keep it small:

* A rank is a 64-bit hash of the string, so it needs no global sort to be assigned.  A string is
  removed by mistake with a chance of about one in 2^64 for each other string compared.
* The first round ranks only positions that are smallest by hash in some window of neighbours:
  two equal strings of the threshold's length always select the same position.
* The strings around one selected position form a run.  Runs that are equal as a whole are settled by
  one digest; only the first of each kind of run goes on to the second round, if there are several kinds.

Documents are packed in order of doc_id.  A pack offers each rank once, however many of its documents
hold it, and the order of packs tells which comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.stages import stored
from faregauge.llm.textops import BASE, BYTE_CODES, buffer_of, mix, per_row, slices, spans

HALF = 25
LENGTH = 2 * HALF
PACK_BYTES = 2 << 20  # text in a pack; a longer text is a pack of its own
BUCKET_BYTES = 4 << 20  # text whose ranks are compared in one group


def half_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the string of ``HALF`` bytes at every position."""
    done, ranks = 1, BYTE_CODES[data]
    while done < HALF and len(ranks):
        step = min(done, HALF - done)  # the two parts may overlap
        power = np.multiply.accumulate(np.full(step, BASE, dtype=np.uint64))[-1]
        ranks = ranks[:-step] * power + ranks[step:]
        done += step
    return mix(ranks)


def smallest(ranks: np.ndarray, window: int) -> np.ndarray:
    """The smallest rank of each run of ``window`` positions."""
    done = 1
    while done < window and len(ranks):
        step = min(done, window - done)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        done += step
    return ranks


class Pack:
    """The strings of ``LENGTH`` bytes of a pack's texts, in runs that select the same position."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = buffer_of(texts)
        halves = half_ranks(self.data)
        chosen = smallest(halves, LENGTH - HALF + 1)
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.offsets))[: len(chosen)]
        whole = np.arange(len(chosen)) + LENGTH <= self.offsets[1:][rows]  # the string doesn't cross into the next text
        new = np.ones(len(chosen), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1]) | (whole[1:] != whole[:-1])
        starts = np.flatnonzero(new)
        self.ranks = mix(halves[: len(chosen)] * BASE + halves[HALF : HALF + len(chosen)])
        digests = mix(np.add.reduceat(self.ranks, starts)) if len(starts) else self.ranks
        lengths, inside = np.diff(starts, append=len(chosen)), whole[starts]
        self.starts, self.lengths, self.digests = starts[inside], lengths[inside], digests[inside]
        self.chosen, self.rows = chosen[self.starts], rows[self.starts]

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, text and rank at full length of every string in the marked runs."""
        lengths = self.lengths[runs]
        first = np.cumsum(lengths) - lengths
        places = np.arange(int(lengths.sum())) + np.repeat(self.starts[runs] - first, lengths)
        return places, np.repeat(self.rows[runs], lengths), self.ranks[places]


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def later(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(another owner has the key, a smaller owner has it) for each key."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    first, last = owners[starts], owners[np.append(starts[1:], len(keys)) - 1] if len(keys) else owners
    shared, after = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    shared[order], after[order] = (first != last)[group], owners > first[group]
    return shared, after


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs from (doc_id, text) in order of doc_id; rows with one id share a pack, named by its smallest id."""
    held: list[pa.RecordBatch] = []

    def pack() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ends = pa.array([0, len(table)], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays(table.column(c).chunks)) for c in ("doc_id", "text")]
        size = int(buffer_of(lists[1].values)[1][-1])
        return pa.RecordBatch.from_arrays([table.column("doc_id").chunk(0).slice(0, 1), pa.array([size], pa.int64()), *lists],
                                          names=["pack", "size", "ids", "texts"])

    for batch in batches:
        for low, high, _, _ in slices(batch.column("text"), PACK_BYTES):
            rows = batch.slice(low, high - low)
            if held and sum(b.nbytes for b in held) + rows.nbytes > PACK_BYTES and rows.column("doc_id")[0] != held[-1].column("doc_id")[-1]:
                yield pack()
                held = []
            held.append(rows)
    if held:
        yield pack()


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array, list[np.ndarray]]]:
    """(pack, ids, texts, sorted known ranks of each round) of every row."""
    for batch in batches:
        known = [batch.column(c) for c in batch.schema.names if c.startswith("known")]
        for k in range(len(batch)):
            ranks = [np.sort(c[k].values.to_numpy().view(np.uint64)) if c[k].is_valid else np.zeros(0, dtype=np.uint64) for c in known]
            yield batch.column("pack")[k].as_py(), batch.column("ids")[k].values, batch.column("texts")[k].values, ranks


def distinct(keys: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of the columns, sorted by the first one."""
    order = np.lexsort((*others[::-1], keys)) if others else slice(None)
    columns = [c[order] for c in (keys, *others)] if others else [np.sort(keys)]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns]


def _lists(groups: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Each group's number and its lists, from rows that lie together by group."""
    new = np.ones(len(groups), dtype=bool)
    new[1:] = groups[1:] != groups[:-1]
    starts = np.flatnonzero(new)
    ends = pa.array(np.append(starts, len(groups)).astype(np.int32))
    return [pa.array(groups[starts]), *(pa.ListArray.from_arrays(ends, pa.array(c.view(np.int64))) for c in columns)]


def _answers(packs: DataFrame, buckets: int, offered: Callable, compared: Callable, columns: list[str], names: list[str]) -> DataFrame:
    """``packs`` with lists of ranks, called ``names``, that comparing what all packs offer gives for each.

    ``offered`` takes a pack and its known ranks and returns columns; ``compared`` takes these columns for one
    range of ranks, and the packs they are from, and returns for each name a column and which of its rows to keep.
    """
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, texts, known in _each(batches):
            ranks = distinct(*offered(Pack(texts), known))
            bucket, *lists = _lists(((ranks[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), *ranks)
            yield pa.RecordBatch.from_arrays([bucket, pa.array(np.full(len(bucket), number)), *lists], names=["bucket", "number", *columns])

    def compare(table: pa.Table) -> pa.Table:
        lists = [pa.concat_arrays(table.column(c).chunks) for c in columns]
        owners = np.repeat(table.column("number").to_numpy(), np.diff(lists[0].offsets.to_numpy()))
        out = []
        for kind, (ranks, kept) in enumerate(compared(*(c.flatten().to_numpy().view(np.uint64) for c in lists), owners)):
            owner, found = _lists(owners[kept], ranks[kept])
            out.append(pa.table({"owner": owner, "kind": pa.array(np.full(len(owner), kind)), "found": found}))
        return pa.concat_tables(out)

    schema = ", ".join(["bucket long", "number long", *(f"{c} array<long>" for c in columns)])
    parts = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = packs.mapInArrow(offer, schema).repartition(parts, "bucket").groupBy("bucket").applyInArrow(compare, "owner long, kind long, found array<long>")
    lists = [F.flatten(F.collect_list(F.when(F.col("kind") == k, F.col("found")))).alias(n) for k, n in enumerate(names)]
    answers = stored(found.groupBy("owner").agg(*lists), "shared-ranks")
    return packs.join(answers, F.col("pack") == F.col("owner"), "left").drop("owner")


def _compare_runs(chosen: np.ndarray, digests: np.ndarray, owners: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs that an earlier pack has as a whole, and first ones whose selected position other kinds of runs share."""
    copied = later(digests, owners)[1]
    return [(digests, copied), (digests, later(chosen, digests)[0] & ~copied)]


def _compare_strings(ranks: np.ndarray, owners: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(ranks, later(ranks, owners)[1])]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes every byte that a string covers which an earlier pack, or an earlier text of the pack, holds."""
    for _, ids, texts, (copied, open_, strings) in _each(batches):
        pack, numbers = Pack(texts), ids.to_numpy()
        whole = member(pack.digests, copied)
        places, rows, ranks = pack.strings(~whole & later(pack.chosen, numbers[pack.rows])[0])
        inner = places[later(ranks, numbers[rows])[1]]
        places, _, ranks = pack.strings(member(pack.digests, open_))
        gone = np.unique(np.concatenate([pack.strings(whole)[0], inner, places[member(ranks, strings)]]))
        change = np.zeros(len(pack.data) + 1, dtype=np.int32)
        change[gone] += 1
        change[gone + LENGTH] -= 1
        covered = np.cumsum(change[:-1]) > 0
        runs = np.searchsorted(spans(covered, pack.offsets)[0], pack.offsets)
        removed = per_row(covered, pack.offsets)
        sizes = np.diff(pack.offsets)
        ends = np.concatenate(([0], np.cumsum(sizes - removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(pack.data[~covered])])
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(removed), pa.array(np.diff(runs)), kept],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (binary): each text without what earlier documents hold.

    Earlier means a smaller doc_id.  Null texts are empty.  Rows without an id keep their text and
    remove nothing elsewhere; rows that share an id don't remove from each other.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, so that few bytes with much work aren't merged
    ordered = rows.where("doc_id is not null").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    packs = stored(ordered.mapInArrow(_packed, "pack long, size long, ids array<long>, texts array<string>"), "text-packs")
    buckets = 1 + (packs.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    packs = _answers(packs, buckets, lambda pack, known: (pack.chosen, pack.digests), _compare_runs, ["chosen", "digests"], ["known_copied", "known_open"])
    packs = _answers(packs, buckets, lambda pack, known: (pack.strings(member(pack.digests, known[1]))[2],), _compare_strings, ["ranks"], ["known_strings"])
    cut = packs.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    return cut.unionByName(rows.where("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept")))
