"""Exact similarity join on word shingles with signature trees.

Documents link when the Jaccard similarity of their shingle sets reaches a threshold.

1. Equal sets are one class; one text of each class goes on.
2. The shingle universe is cut into more parts than a linked pair can differ in, so a linked
   pair has several equal parts.  Classes that share so many parts form clusters; nothing else is compared.
   Chance equalities chain unrelated classes into large clusters, though few classes have several of them.  A linked
   pair has equal parts however the universe is cut, so large clusters are cut again in other ways.
3. A cluster's texts are hung into a signature tree: nodes hold the OR of their bitmaps and
   their range of set sizes.  Walking the tree against itself drops every pair of
   nodes whose largest possible overlap is too small; the pairs left are compared exactly.
4. Clusters too large for one task are cut into blocks, and pairs of blocks are walked.
   Blocks that already lie in one component aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from faregauge.llm.components import components
from faregauge.llm.stages import free_name, ranked, stored
from faregauge.llm.textops import (
    LOWER, NON_SPACE, buffer_of, mix, repeats, sequence_hashes, slices, span_hashes, spans, window_hashes,
)
from faregauge.operators.joins import bounded_broadcast

WORDS = 5
SIMILARITY = (80, 100)  # numerator and denominator
BLOCK = 256  # classes in a block
FANOUT = 4
SHARED = 3  # parts that every linked pair has in common
KEY_BYTES = 6  # of a part's hash
BUCKET = 2000  # classes for each bucket of keys; some hundred keys come from a class
REFINEMENTS = 3  # further ways to cut the shingle universe, tried on clusters that are still large
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BAND = np.uint64(7)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    Words are ``[^\\x20\\x09-\\x0D]+`` after A-Z became a-z.  A shorter text has its whole sequence as one
    shingle; a text without words has none.
    """
    for low, high, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends = spans(NON_SPACE[data], offsets)
        words, borders = span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
        windows = window_hashes(words, width)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            else:
                yield sequence_hashes(words[a:b], np.array([b - a])) if b > a else words[:0]


class Parts:
    """Cuts shingle sets into parts so that two linked sets offer at least ``SHARED`` equal parts of one band.

    Linked sets of sizes x and y differ in at most (x + y)(1 - s) / (1 + s) shingles, each of which spoils one
    part.  Sizes fall into bands with a fixed number of parts; a set also cuts itself for the next
    bands that a larger partner may lie in.  Narrow bands keep parts long, and long parts are seldom equal by chance.
    There are spare parts, so each set leaves out its smallest ones, ties in order of their hash: of the equal parts of
    a linked pair, the last ones in this order are offered by both.  ``seed`` chooses how the shingle universe is ordered before it is cut.
    """

    def __init__(self, similarity: tuple[int, int], seed: int = 0) -> None:
        self.num, self.den = similarity
        self.seed = np.uint64(seed)
        self.tops: list[int] = []
        self.borders: list[np.ndarray] = []
        self.spare: list[int] = []

    def _differing(self, top: int) -> int:
        return 2 * top * (self.den - self.num) // (self.den + self.num)

    def _band(self, size: int) -> int:
        while not self.tops or self.tops[-1] < size:
            if self.tops:
                top = max(self.tops[-1] + 1, self.tops[-1] * 6 // 5)
            else:  # below this size only equal sets link
                top = max([n for n in range(1, 200) if not self._differing(n)], default=1)
            spare = 2 + self._differing(top) // 4
            parts = self._differing(top) + SHARED + spare
            self.tops.append(top)
            self.spare.append(spare)
            self.borders.append(np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts))
        return int(np.searchsorted(self.tops, size))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """A hash of each offered part, band and part number included; the last three bits tell the set's bands apart."""
        out = []
        if self.seed:
            shingles = np.sort(mix(shingles ^ (self.seed * _STEP)))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles))))
        for band in range(self._band(len(shingles)), self._band(len(shingles) * self.den // self.num) + 1):
            if not self._differing(self.tops[band]):
                continue
            cuts = np.concatenate(([0], np.searchsorted(shingles, self.borders[band]), [len(shingles)]))
            number = np.arange(len(cuts) - 1, dtype=np.uint64) + np.uint64(band << 32)
            keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(number * _STEP))
            offered = np.lexsort((keys, np.diff(cuts)))[self.spare[band] :]
            out.append(keys[offered] & ~_BAND | np.uint64(band) & _BAND)
        return np.concatenate(out) if out else shingles[:0]


def _written(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


_SET = [StructField(c, LongType()) for c in ("n_shingles", "digest", "check")]


def _set_columns(width: int, similarity: tuple[int, int]):
    """A function from text to set size, 128-bit set digest and the keys of its parts."""
    def describe(texts: pa.Array) -> pa.Array:
        parts = Parts(similarity)
        facts, keys = np.zeros((3, len(texts)), dtype=np.uint64), []
        for k, shingles in enumerate(shingle_sets(texts, width)):
            facts[:, k] = len(shingles), np.sum(mix(shingles)), np.sum(mix(shingles ^ _STEP))
            keys.append(_written(parts.keys(shingles)))
        out = {f.name: pa.array(v.view(np.int64)) for f, v in zip(_SET, facts, strict=True)}
        out["keys"] = pa.array(keys, pa.binary())
        return pa.StructArray.from_arrays(list(out.values()), names=list(out))

    return arrow_udf(describe, StructType([*_SET, StructField("keys", BinaryType())]))


def _dealt(buckets: int):
    """Deals the keys of (id, keys) to buckets: (bucket, base, keys, owners).

    An owner is what its id exceeds ``base`` by, in two bytes, and a key's other two bytes choose the bucket.  So a key
    takes six bytes on its way, where very many keys that only one class has must be shuffled.  Ids that lie
    together must be close, since each base that a task meets takes a row for every bucket.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 4096):
                part = batch.slice(low, 4096)
                data, offsets = buffer_of(part.column("keys"))
                data = data.reshape(-1, KEY_BYTES)
                ids = np.repeat(part.column("id").to_numpy(), np.diff(offsets) // KEY_BYTES)
                bucket = np.ascontiguousarray(data[:, 4:]).view("<u2").ravel() % buckets
                order = np.argsort(bucket, kind="stable")
                bucket, ids = bucket[order], ids[order]
                base = ids >> 16
                first = np.flatnonzero(np.concatenate(([True], (np.diff(bucket) != 0) | (np.diff(base) != 0)))[: len(ids)])
                ends = np.append(first, len(ids)).astype(np.int32)
                keys, owners = (pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends * width), pa.py_buffer(values.tobytes())])
                                for width, values in ((4, data[order, :4]), (2, (ids & 0xFFFF).astype("<u2"))))
                yield pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int64)), pa.array(base[first] << 16), keys, owners],
                                                 names=["bucket", "base", "keys", "owners"])

    return deal


def _shared_keys(table: pa.Table) -> pa.Table:
    """(key, id) of one bucket's keys that several classes have."""
    table = table.combine_chunks()
    keys, owners, base = (table.column(c).chunk(0) for c in ("keys", "owners", "base"))
    data, offsets = buffer_of(keys)
    keys = np.ascontiguousarray(data).view("<u4")
    ids = np.repeat(base.to_numpy(), np.diff(offsets) // 4) + np.ascontiguousarray(buffer_of(owners)[0]).view("<u2")
    shared, _ = repeats(keys)
    bucket = table.column("bucket")[0].as_py() << 32
    return pa.table({"key": keys[shared].astype(np.int64) + bucket, "id": ids[shared]})


class SignatureTree:
    """Sets in order of size under nodes that hold OR-combined bitmaps and ranges of sizes."""

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for row, s in zip(maps, sets, strict=True):
            plain = np.zeros(bits, dtype=bool)
            plain[(s >> np.uint64(20)) % np.uint64(bits)] = True
            row[:] = np.packbits(plain).view(np.uint64)
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)  # shingles that share a bit with another one of their set
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            maps_, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps_, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def level(self, k: int):
        return self.levels[min(k, len(self.levels) - 1)]


def candidate_pairs(left: SignatureTree, right: SignatureTree, similarity: tuple[int, int]) -> np.ndarray:
    """Pairs of leaves whose largest possible overlap allows the similarity, from the roots down."""
    num, den = similarity
    depth = max(len(left.levels), len(right.levels)) - 1
    pairs = np.zeros((1, 2), dtype=np.int64)
    for k in range(depth, -1, -1):
        if k < depth:
            grown = []
            for side, tree in enumerate((left, right)):
                own = k < len(tree.levels) - 1
                grown.append(pairs[:, side, None] * FANOUT + np.arange(FANOUT) if own else pairs[:, side, None])
            a = np.broadcast_to(grown[0][:, :, None], (len(pairs), grown[0].shape[1], grown[1].shape[1])).ravel()
            b = np.broadcast_to(grown[1][:, None, :], (len(pairs), grown[0].shape[1], grown[1].shape[1])).ravel()
            pairs = np.stack([a, b], axis=1)[(a < len(left.level(k)[1])) & (b < len(right.level(k)[1]))]
        (maps_a, low_a, high_a, hidden_a), (maps_b, low_b, high_b, hidden_b) = left.level(k), right.level(k)
        if left is right:
            pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
        kept = []
        for part in np.array_split(pairs, max(1, len(pairs) * maps_a.shape[1] // 2_000_000)):
            a, b = part[:, 0], part[:, 1]
            common = np.bitwise_count(maps_a[a] & maps_b[b]).sum(axis=1, dtype=np.int64)
            most = np.minimum(common + np.minimum(hidden_a[a], hidden_b[b]), np.minimum(high_a[a], high_b[b]))
            kept.append(part[(num + den) * most >= num * (low_a[a] + low_b[b])])
        pairs = np.concatenate(kept)
    return pairs


def linked_roots(texts: pa.Array, groups: np.ndarray, sides: np.ndarray, width: int, similarity: tuple[int, int]) -> np.ndarray:
    """For each text the place of the first text that it is linked with, directly or not.

    Texts of equal ``groups`` are known to be linked.  With two ``sides``, only pairs across them are compared.
    """
    num, den = similarity
    sets = list(shingle_sets(texts, width))
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    first_of: dict[int, int] = {}
    for k, group in enumerate(groups.tolist()):
        parent[k] = first_of.setdefault(group, k)
    bits = 64 << max(3, int(max(len(s) for s in sets) // 8).bit_length())
    trees = []
    for side in np.unique(sides):
        own = np.flatnonzero(sides == side)
        own = own[np.argsort([len(sets[k]) for k in own], kind="stable")]
        trees.append((own, SignatureTree([sets[k] for k in own], bits)))
    (a, left), (b, right) = trees[0], trees[-1]
    for x, y in candidate_pairs(left, right, similarity).tolist():
        x, y = int(a[x]), int(b[y])
        p, q = root(x), root(y)
        if p == q:
            continue
        both = np.intersect1d(sets[x], sets[y], assume_unique=True).size
        if den * both >= num * (len(sets[x]) + len(sets[y]) - both):
            parent[max(p, q)] = min(p, q)
    return np.array([root(k) for k in range(len(sets))])


def _link(units: DataFrame, texts: DataFrame, width: int, similarity: tuple[int, int]) -> DataFrame:
    """(a, b) of linked classes from units (unit, id, known, side), each compared in one task."""
    def walk(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids = table.column("id").to_numpy()
        text = table.column("text").combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        roots = linked_roots(text, table.column("known").to_numpy(), table.column("side").to_numpy(), width, similarity)
        return pa.table({"a": ids, "b": ids[roots]})

    return units.join(texts, "id").groupBy("unit").applyInArrow(walk, "a long, b long").where("a != b")


def _blocks(members: DataFrame) -> DataFrame:
    """Adds block to (cluster, id, known, pure, n_shingles): neighbours in size lie together.

    Blocks of a large component (``pure``) hold nothing else; all other members of a cluster (-1) are mixed.
    """
    size_class = F.least(F.floor(40 * F.log("n_shingles")), F.lit(511)).cast("long")
    order = F.shiftleft(size_class, 54) + F.shiftrightunsigned(F.xxhash64("id"), 10)
    placed = ranked(members, ["cluster", "pure"], [order], "place")
    return placed.select("cluster", "id", "known", "n_shingles", F.struct("pure", F.floor(F.col("place") / BLOCK).alias("part")).alias("block"))


def _paired(members: DataFrame, wanted: str, similarity: tuple[int, int]) -> DataFrame:
    """Units for pairs of a cluster's blocks x <= y that ``wanted`` keeps and whose sizes allow links."""
    num, den = similarity
    blocks = stored(_blocks(members), "blocks")
    nodes = blocks.groupBy("cluster", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    x, y = (nodes.withColumnsRenamed({"block": n, "low": f"{n}_low", "high": f"{n}_high"}) for n in "xy")
    pairs = x.join(y, "cluster").where("x <= y").where(wanted).where(
        (den * F.col("x_high") >= num * F.col("y_low")) & (den * F.col("y_high") >= num * F.col("x_low")))
    units = pairs.select("cluster", F.xxhash64("cluster", "x", "y").alias("unit"), F.explode(F.array_distinct(F.array(
        F.struct(F.lit(0).alias("side"), F.col("x").alias("block")),
        F.struct(F.when(F.col("x") == F.col("y"), 0).otherwise(1).alias("side"), F.col("y").alias("block"))))).alias("s"))
    return units.select("cluster", "unit", "s.*").join(blocks, ["cluster", "block"]).select("unit", "id", "known", "side")


def _clusters(offers: DataFrame, classes: int) -> DataFrame:
    """(id, cluster) of the classes that have enough keys of one band in common with others, directly or through others."""
    dealt = offers.mapInArrow(_dealt(min(1 << 16, max(8, classes // BUCKET))), "bucket long, base long, keys binary, owners binary")
    shared = dealt.groupBy("bucket").applyInArrow(_shared_keys, "key long, id long")
    own = F.count("*").over(Window.partitionBy("id", F.col("key").bitwiseAND(int(_BAND))))
    first = F.min("id").over(Window.partitionBy("key"))
    meetings = shared.withColumn("own", own).where(F.col("own") >= SHARED).select("id", first.alias("other")).where("id != other")
    return stored(components(meetings.select(F.col("id").alias("a"), F.col("other").alias("b")))
                  .select(F.col("node").alias("id"), F.col("root").alias("cluster")), "clusters")


def _other_keys(width: int, similarity: tuple[int, int], seed: int):
    """A function from text and cluster to the keys of another cut; classes of different clusters share none."""
    def describe(texts: pa.Array, clusters: pa.Array) -> pa.Array:
        parts, own = Parts(similarity, seed), mix(clusters.to_numpy().astype(np.uint64))
        keys = [parts.keys(shingles) ^ cluster for shingles, cluster in zip(shingle_sets(texts, width), own & ~_BAND, strict=True)]
        return pa.array([_written(k) for k in keys], pa.binary())

    return arrow_udf(describe, BinaryType())


def class_components(documents: DataFrame, classes: DataFrame, offers: DataFrame, width: int,
                     similarity: tuple[int, int]) -> DataFrame:
    """(id, root) for the classes that are linked with another one; ``offers`` has each class's part keys."""
    clusters = _clusters(offers, classes.count())
    sizes = clusters.groupBy("cluster").count()
    members = stored(clusters.join(sizes, "cluster").join(classes.select("id", "n_shingles"), "id"), "cluster-members")
    wanted = bounded_broadcast(members.select("id").join(classes.select("id", "first_id", "first_text"), "id"))
    same = (F.col("doc_id") == F.col("first_id")) & (F.xxhash64("text") == F.col("first_text"))
    found = documents.select("doc_id", "text").join(wanted, same)
    texts = stored(found.select("id", "text").dropDuplicates(["id"]), "cluster-texts")
    before = None
    for seed in range(1, REFINEMENTS + 1):
        large = members.where(F.col("count") > BLOCK)
        left = large.count()
        if not left or before and 4 * left > 3 * before:  # texts that are really alike stay together in any cut
            break
        before = left
        keyed = texts.join(bounded_broadcast(large.select("id", "cluster")), "id")
        # Stored, so that no task needs two Python workers at once.  Texts come shuffled, so they are numbered anew.
        keyed = stored(keyed.select(F.monotonically_increasing_id().alias("id"), F.col("id").alias("class"),
                                    _other_keys(width, similarity, seed)("text", "cluster").alias("keys")), "finer-keys")
        finer = _clusters(keyed, left).join(keyed.select("id", "class"), "id").select(F.col("class").alias("id"), "cluster")
        finer = finer.join(finer.groupBy("cluster").count(), "cluster").join(large.select("id", "n_shingles"), "id")
        members = stored(members.where(F.col("count") <= BLOCK).unionByName(finer), "cluster-members")

    units = max(1, members.where(F.col("count") <= BLOCK).count() // BLOCK)
    small = members.where(F.col("count") <= BLOCK).select(
        F.pmod(F.xxhash64("cluster"), F.lit(units)).alias("unit"), "id", F.col("id").alias("known"), F.lit(0).alias("side"))
    links = stored(_link(small, texts, width, similarity), "links")
    large = members.where(F.col("count") > BLOCK).select(
        "cluster", "id", "n_shingles", F.col("id").alias("known"), F.lit(-1).cast("long").alias("pure"))
    if not large.isEmpty():
        near = _link(_paired(large, "y.part - x.part <= 1", similarity), texts, width, similarity)
        links = stored(links.union(near), "links")
        known = components(links).select(F.col("node").alias("id"), "root")
        large = stored(large.join(known, "id", "left").select("cluster", "id", "n_shingles", F.coalesce("root", "id").alias("known")), "large-clusters")
        wide = large.groupBy("known").count().where(F.col("count") >= BLOCK).select("known", F.col("known").alias("pure"))
        large = large.join(bounded_broadcast(wide), "known", "left").withColumn("pure", F.coalesce("pure", F.lit(-1)))
        rest = _link(_paired(large, "x.pure != y.pure or x.pure = -1", similarity), texts, width, similarity)
        roots = large.select(F.col("id").alias("a"), F.col("known").alias("b"))
        links = stored(links.union(rest).union(roots), "links")
    return components(links).select(F.col("node").alias("id"), "root")


def similar_documents(documents: DataFrame, width: int = WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable by links, itself included).

    Null texts and texts without words have no shingles and are linked with nothing.  Rows
    without an id are reported but not compared.  Repeated rows share a component.
    """
    described = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _set_columns(width, similarity)("text").alias("s"))
                       .select(F.monotonically_increasing_id().alias("id"), "doc_id", "text_hash", "s.*"), "shingle-sets")
    compared = described.where("n_shingles > 0 and doc_id is not null")
    same_set = ["digest", "check", "n_shingles"]
    classes = compared.groupBy(*same_set).agg(F.min(F.struct("doc_id", "text_hash", "id")).alias("first"))
    classes = stored(classes.select(*same_set, "first.id", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_text")), "shingle-classes")
    copies = stored(compared.select("id", *same_set).join(classes.select(*same_set, F.col("id").alias("class")), same_set)
                    .where("id != class").select("id"), "set-copies")
    offers = compared.select("id", "keys").join(bounded_broadcast(copies), "id", "left_anti")
    roots = stored(class_components(documents, classes, offers, width, similarity), "class-components")
    labels = classes.join(roots, "id", "left").select("digest", "check", "first_id", F.coalesce("root", "id").alias("root"))
    smallest = labels.groupBy("root").agg(F.min("first_id").alias("component"))
    labels = labels.join(smallest, "root").select(F.col("digest").alias("d"), F.col("check").alias("c"), "component")
    same = (F.col("digest") == F.col("d")) & (F.col("check") == F.col("c")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return described.join(labels, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame, width: int = WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``documents`` without those that belong to a group with a smaller doc_id; rows without an id stay."""
    groups = similar_documents(documents, width, similarity)
    name = free_name(documents, "_dropped")
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(bounded_broadcast(stored(dropped, "near-copies")), F.col("doc_id") == F.col(name), "left_anti")
