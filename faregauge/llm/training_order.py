"""Writes token sequences as binary shards in their final training order.

Documents are joined to sequences of equal length within their input partition.  A keyed
Feistel permutation, walked until it falls inside the number of sequences, gives every sequence
its global slot without a sort or a table of random numbers.  Each range of slots becomes one shard of
fixed stride, so a reader finds slot n by arithmetic and resumes anywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.stages import stored
from faregauge.llm.textops import mix
from faregauge.llm.tokens import END, default_ranks, encoder
from faregauge.session import new_job_folder

SEQUENCE = 2048
SHARD_SEQUENCES = 4096
ROUNDS = 6


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slots of the sequences ``index`` under a keyed permutation of 0..n-1."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = index.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << shift) | right
        walking = out >= n
    return out.astype(np.int64)


def _location(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder given as a path or URI, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _shard_name(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:08d}.bin"


def _count(ranks: str, length: int):
    """(part, sequences) of each input partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(len(ids) for _, _, ids, _ in encoder(ranks).encode(batch.column("text")))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "sequences": [-(-total // length)]},
                                         pa.schema([("part", pa.int32()), ("sequences", pa.int64())]))
    return run


def _cut(ranks: str, length: int, planned: dict[int, tuple[int, int]], total: int, key: int):
    """A row per sequence: its slot, ids, and the documents' pieces that it holds."""
    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())])
    schema = pa.schema([("slot", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(piece))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last = planned[TaskContext.get().partitionId()]
        kept, held = np.zeros(0, dtype="<u2"), []

        def emit(tokens: np.ndarray, pieces: list, count: int) -> pa.RecordBatch:
            slots = permute(np.arange(done, done + count), total, key)
            ids = [tokens[k * length : (k + 1) * length].tobytes() for k in range(count)]
            return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(ids, pa.binary()), pa.array(pieces, schema.field(2).type)], schema=schema)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for low, high, ids, offsets in encoder(ranks).encode(batch.column("text")):
                at = len(kept)
                kept = np.concatenate([kept, ids])
                count = len(kept) // length
                pieces = [held] + [[] for _ in range(len(kept) // length)]
                for row in range(high - low):
                    begin, end = at + int(offsets[row]), at + int(offsets[row + 1])
                    for k in range(begin // length, -(-end // length)):
                        a, b = max(begin, k * length), min(end, (k + 1) * length)
                        pieces[k].append({"doc_id": doc_ids[low + row], "start": a - begin, "length": b - a, "offset": a - k * length})
                if count:
                    yield emit(kept, pieces[:count], count)
                done, held, kept = done + count, pieces[count], kept[count * length :]
        if len(kept):
            yield emit(np.concatenate([kept, np.full(length - len(kept), END, dtype="<u2")]), [held], 1)
            done += 1
        if done != last:
            raise RuntimeError("the documents were dealt to partitions differently in the second pass")
    return run


def _write(folder: str, per_shard: int):
    """Writes each shard of the sorted sequences to its own file and passes on the pieces' places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _location(folder)
        shard, out, name = -1, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                store.move(name, _shard_name(path, shard))  # a repeated task replaces the file with the same bytes

        for batch in batches:
            for slot, ids in zip(batch.column("slot").to_pylist(), batch.column("ids"), strict=True):
                if slot // per_shard != shard:
                    close()
                    shard, name = slot // per_shard, f"{path}/part-{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                out.write(ids.as_buffer())
            yield batch.select(["slot", "pieces"])
        close()
    return run


def write_training_order(documents: DataFrame, folder: str, ranks: str | None = None, length: int = SEQUENCE,
                         per_shard: int = SHARD_SEQUENCES, key: int = 29) -> DataFrame:
    """Writes the shards to ``folder`` and returns where each document's tokens lie.

    Columns: doc_id, start (its tokens before the piece), length, slot, offset (tokens before it in the sequence),
    shard.  A document is its 16-bit ids and a closing 0; null and empty texts are the closing 0 alone;
    repeated rows are written each.  The last sequence of an input partition is filled up with 0.
    ``documents`` must be dealt to partitions alike whenever it is read, as a stored table is.
    """
    ranks = ranks or default_ranks()
    store, path = _location(folder)
    store.create_dir(path)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = sorted((r["part"], r["sequences"]) for r in
                    texts.mapInArrow(_count(ranks, length), "part int, sequences long").collect())
    planned, total = {}, 0
    for part, sequences in counts:
        planned[part] = (total, total + sequences)
        total += sequences
    pieces = "array<struct<doc_id:long,start:long,length:long,offset:long>>"
    cut = texts.mapInArrow(_cut(ranks, length, planned, total, key), f"slot long, ids binary, pieces {pieces}")
    shards = max(1, -(-total // per_shard))
    ranges = cut.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    written = stored(ranges.mapInArrow(_write(folder, per_shard), f"slot long, pieces {pieces}"), "training-order")
    return written.select("slot", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length", "slot", "p.offset", F.floor(F.col("slot") / per_shard).alias("shard"))


def read_slots(folder: str, first: int, count: int, length: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES) -> np.ndarray:
    """The sequences of ``count`` slots from ``first`` on, as rows of ids; fewer at the end of the data."""
    store, path = _location(folder)
    parts, slot = [], first
    while slot < first + count:
        name = _shard_name(path, slot // per_shard)
        if store.get_file_info(name).type == fs.FileType.NotFound:
            break
        wanted = min(first + count - slot, per_shard - slot % per_shard)
        with store.open_input_file(name) as file:
            file.seek(slot % per_shard * length * 2)
            parts.append(np.frombuffer(file.read(wanted * length * 2), dtype="<u2").reshape(-1, length))
        slot += wanted
    return np.concatenate(parts) if parts else np.zeros((0, length), dtype="<u2")


def training_order(documents: DataFrame) -> DataFrame:
    """Writes the shards to a new folder below the shared checkpoint folder."""
    return write_training_order(documents, new_job_folder(documents.sparkSession, "training-shards"))
