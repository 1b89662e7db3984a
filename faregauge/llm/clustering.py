"""Exact k-means over embeddings, with zone maps that spare most comparisons.

Vectors are laid along a Hilbert curve through their widest directions and cut into blocks of neighbours
that know the smallest and largest value along every principal direction.  Over such a box, the difference
between the distances to two centroids has a largest value; a centroid that stays farther away than another
one in the whole box can't be nearest to any vector of the block and is left out.  The others are compared
exactly.  Boxes follow the principal directions, as groups of vectors overlap in most single components.

Components become whole numbers first, so every sum, mean and distance is exact and doesn't depend on
how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.stages import stored

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
LARGEST = 1 << 26  # of a scaled component, so that squared distances fit into 64 bits
BLOCK = 256  # vectors
AXES, BITS = 8, 8  # the curve's directions and its steps in each, as powers of two
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def scaled_vectors(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, whole-number vectors) of the lists with ``COMPONENTS`` finite numbers that aren't too large."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False) == COMPONENTS)
    numbers = pc.cast(lists.take(pa.array(rows)).flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    numbers = np.floor(numbers.reshape(-1, COMPONENTS) * SCALE)
    right = (np.abs(numbers) <= LARGEST).all(axis=1)  # false for NaN, which stands for null too
    return rows[right], numbers[right].astype(np.int64)


def packed_numbers(vectors: np.ndarray) -> bytes:
    """The numbers as 16-bit integers if they fit, else 32-bit ones; the length tells which."""
    small = not vectors.size or max(vectors.max(), -vectors.min()) < 1 << 15
    return vectors.astype("<i2" if small else "<i4").tobytes()


def unpacked(data: bytes, rows: int = 1) -> np.ndarray:
    kind = "<i2" if len(data) == 2 * COMPONENTS * rows else "<i4"
    return np.frombuffer(data, dtype=kind).reshape(rows, COMPONENTS).astype(np.int64)


def hilbert_places(cells: np.ndarray) -> np.ndarray:
    """Each row's place on the Hilbert curve through a grid of ``AXES`` directions with 2^``BITS`` steps each.

    From the coarsest bit down, a cell's place among its siblings is a reflected (Gray) code, and the
    finer bits are mirrored or swapped with the first axis to follow the curve's turn inside that cell.
    """
    x = cells.T.astype(np.uint64).copy()
    for bit in range(BITS - 1, 0, -1):
        finer = np.uint64((1 << bit) - 1)
        for axis in range(AXES):
            upper = (x[axis] >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(upper, finer, swapped)
            x[axis] ^= swapped
    code = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(BITS - 1, 0, -1):
        turn ^= np.where((code[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    code ^= turn
    place = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(BITS - 1, -1, -1):
        for axis in range(AXES):
            place = (place << np.uint64(1)) | ((code[axis] >> np.uint64(bit)) & np.uint64(1))
    return place


def _summed(tables: DataFrame, group: str) -> dict[tuple[int, int], int]:
    """Exact sums of (group, component, total) rows; a fixed number of them reaches the driver."""
    sums = tables.groupBy(group, "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {(r[group], r["component"]): int(r["total"]) for r in sums.collect()}


def principal_directions(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, principal directions (widest first) and spread of all vectors; they shape blocks and change no result."""
    size = COMPONENTS + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            v = np.vstack([unpacked(x) for x in batch.column("vector").to_pylist()] or [np.zeros((0, COMPONENTS))])
            v = np.hstack([v, np.ones((len(v), 1))]).astype(np.float64)
            total += v.T @ v
        row, component = np.divmod(np.arange(size * size), size)
        yield pa.RecordBatch.from_pydict({"row": row, "component": component, "total": total.ravel()})

    sums = vectors.mapInArrow(moments, "row long, component long, total double").groupBy("row", "component").agg(F.sum("total").alias("t"))
    total = np.zeros((size, size))
    for r in sums.collect():
        total[r["row"], r["component"]] = r["t"]
    n = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / n
    spread, directions = np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))
    return mean, directions[:, ::-1], np.sqrt(np.maximum(spread[::-1], 1e-9))


def zone_maps(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Blocks (ids, vectors, low, high) of neighbours along the curve from (vec_id, vector), and the boxes' directions."""
    mean, directions, spread = principal_directions(vectors)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.vstack([unpacked(x) for x in batch.column("vector").to_pylist()] or [np.zeros((0, COMPONENTS))])
            steps = ((v - mean) @ directions[:, :AXES] / spread[:AXES] + 3) / 6 * (1 << BITS)  # three deviations to each side
            place = hilbert_places(np.clip(steps, 0, (1 << BITS) - 1).astype(np.uint64))
            signed = (place ^ np.uint64(1 << 63)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed), *batch.columns], names=["place", *batch.schema.names])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                v = np.vstack([unpacked(x) for x in part.column("vector").to_pylist()])
                turned = v @ directions
                rows.append({"ids": part.column("vec_id").to_pylist(), "vectors": packed_numbers(v),
                             "low": turned.min(axis=0).tolist(), "high": turned.max(axis=0).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), *[(c, pa.list_(pa.float64())) for c in ("low", "high")]]))

    placed = vectors.mapInArrow(places, "place long, vec_id long, vector binary")
    tie = F.xxhash64("vec_id", "vector")  # spreads many equal vectors over the tasks
    ordered = placed.repartitionByRange("place", tie).sortWithinPartitions("place", tie)
    boxed = ordered.select("vec_id", "vector").mapInArrow(blocks, "ids array<long>, vectors binary, low array<double>, high array<double>")
    return stored(boxed, "vector-blocks"), directions


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector of the box, ties and rounding errors included."""
    gaps = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    best = centroids[np.argmin((gaps * gaps).sum(axis=1))]
    # |v - best|² - |v - c|² is linear in v, so its largest value in the box lies at a corner.
    slope = 2 * (centroids - best)
    lead = np.maximum(slope * low, slope * high).sum(axis=1) + (best * best).sum() - (centroids * centroids).sum(axis=1)
    largest = max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max())
    return np.flatnonzero(lead >= -1e-9 * (1 + largest * largest))


def nearest(vectors: np.ndarray, centroids: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of each vector among the numbered centroids; ties go to the smaller number."""
    own = centroids[numbers]
    large = max(np.abs(vectors).max(initial=0), np.abs(own).max(initial=0)) >= 1 << 22
    kind = np.int64 if large else np.float64  # doubles are exact here and much faster
    v, c = vectors.astype(kind), own.astype(kind)
    distances = (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)
    first = np.argmin(distances, axis=1)
    return numbers[first], distances[np.arange(len(v)), first].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], directions: np.ndarray,
              centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    turned = centroids @ directions
    for batch in batches:
        for ids, data, low, high in zip(*(batch.column(c) for c in ("ids", "vectors", "low", "high")), strict=True):
            vectors = unpacked(data.as_py(), len(ids))
            numbers = possible_centroids(low.values.to_numpy(), high.values.to_numpy(), turned)
            yield ids.values, vectors, *nearest(vectors, centroids, numbers)


def next_centroids(blocks: DataFrame, directions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact means, rounded down, of the vectors nearest to each centroid; empty clusters keep theirs."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), COMPONENTS + 1), dtype=np.int64)
        for _, vectors, clusters, _ in _assigned(batches, directions, centroids):
            for k in np.unique(clusters):
                own = vectors[clusters == k]
                total[k, :-1] += own.sum(axis=0)
                total[k, -1] += len(own)
        cluster, component = np.nonzero(np.broadcast_to(total[:, -1:] > 0, total.shape))
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "component": component, "total": total[cluster, component]})

    total = _summed(blocks.mapInArrow(sums, "cluster long, component long, total long"), "cluster")
    out = centroids.copy()
    for (k, component), value in total.items():
        if component < COMPONENTS:
            out[k, component] = value // total[k, COMPONENTS]
    return out


def clustered(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Each vector's cluster, squared distance and centroid after ``rounds`` of exact k-means.

    ``embeddings`` has vec_id and embedding.  Vectors with another number of components than ``COMPONENTS``, or with
    null, non-finite or (scaled) very large ones, are left out.  The first centroids are the vectors with the
    smallest digests of seed and vec_id; vectors without an id belong to clusters but never start one.
    Repeated rows count each time; fewer vectors than clusters make fewer clusters; no vectors, no rows.
    """
    spark = embeddings.sparkSession

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = scaled_vectors(batch.column("embedding"))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), pa.array(
                [packed_numbers(v) for v in vectors], pa.binary())], names=["vec_id", "vector"])

    numbers = F.col("embedding").cast("array<double>").alias("embedding")
    vectors = stored(embeddings.select(F.col("vec_id").cast("long"), numbers).mapInArrow(scaled, "vec_id long, vector binary"), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(draw, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    blocks, directions = zone_maps(vectors)
    centroids = np.vstack([unpacked(bytes(r["vector"])) for r in first])
    for _ in range(rounds):
        centroids = next_centroids(blocks, directions, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, directions, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    found = stored(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(k, d, sum(sums.values()), digests[k]) for k, d in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
