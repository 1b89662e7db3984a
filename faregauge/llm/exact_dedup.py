"""Exact deduplication with composable polynomial fingerprints.

A text's fingerprint is its bytes read as a polynomial at a fixed point, modulo two
primes.  The fingerprint of a concatenation is the left one shifted by the right length plus the
right one, so chunks of a huge text are hashed in parallel and summed.  Texts
with equal fingerprints are then compared byte by byte, chunk by chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from faregauge.llm.stages import free_name, stored
from faregauge.llm.textops import slices

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525329)
CHUNK = 1 << 20  # bytes hashed at a time; longer texts are spread over tasks


def _powers(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """base ** exponents modulo prime, by repeated squaring; products stay below 2**62."""
    out, square, left = np.ones(len(exponents), dtype=np.int64), base % prime, exponents.astype(np.int64)
    while left.any():
        out = np.where(left & 1, out * square % prime, out)
        square, left = square * square % prime, left >> 1
    return out


def chunk_terms(chunks: pa.Array, after: np.ndarray, primes=PRIMES) -> list[np.ndarray]:
    """What each chunk adds to its text's two fingerprints; ``after`` is the number of bytes behind it."""
    out = [np.zeros(len(chunks), dtype=np.int64) for _ in primes]
    for low, high, data, offsets in slices(chunks):
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            continue
        longest = int(np.diff(offsets).max())
        behind = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) - 1
        for terms, base, prime in zip(out, BASES, primes, strict=True):
            table = _powers(base, np.arange(longest), prime)
            # A byte plus one times a power is below 2**40, so a sum over 2**23 bytes fits 63 bits.
            products = (data.astype(np.int64) + 1) * table[behind] % prime
            sums = np.add.reduceat(products, offsets[:-1][filled]) % prime
            terms[low + filled] = sums * _powers(base, after[low + filled], prime) % prime
    return out


@arrow_udf(StructType([StructField("first", LongType()), StructField("second", LongType())]))
def fingerprint_terms(chunks: pa.Array, after: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x) for x in chunk_terms(chunks, after.to_numpy(zero_copy_only=False))],
                                      names=["first", "second"])


def _chunks(size: str, data: str, chunk: int):
    """Array of (number, bytes) over a binary column."""
    last = F.greatest(F.lit(0), F.floor((F.col(size) - 1) / chunk)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        k.alias("number"), F.substring(F.col(data), k * chunk + 1, F.lit(chunk)).alias("bytes")))


def fingerprints(documents: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """doc_id, text_sha256, n_bytes, first, second: a row for each row of ``documents``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.cast("binary").alias("data"), F.sha2(text, 256).alias("text_sha256"),
                            F.octet_length(text).cast("long").alias("n_bytes"))
    terms = fingerprint_terms("data", F.lit(0).cast("long"))
    short = rows.where(F.col("n_bytes") <= chunk).select("doc_id", "text_sha256", "n_bytes", terms.alias("t"))
    pieces = (rows.where(F.col("n_bytes") > chunk).withColumn("row", F.monotonically_increasing_id())
              .select("doc_id", "text_sha256", "n_bytes", "row", F.explode(_chunks("n_bytes", "data", chunk)).alias("c"))
              .select("doc_id", "text_sha256", "n_bytes", "row", "c.*").repartition("row", "number"))
    after = F.greatest(F.lit(0).cast("long"), F.col("n_bytes") - (F.col("number") + 1) * F.lit(chunk))
    long = (pieces.select("doc_id", "text_sha256", "n_bytes", "row", fingerprint_terms("bytes", after).alias("t"))
            .groupBy("row", "doc_id", "text_sha256", "n_bytes")
            .agg(F.struct((F.sum("t.first") % PRIMES[0]).alias("first"), (F.sum("t.second") % PRIMES[1]).alias("second")).alias("t"))
            .drop("row"))
    return short.unionByName(long).select("doc_id", "text_sha256", "n_bytes", "t.first", "t.second")


def _compare(documents: DataFrame, groups: DataFrame, chunk: int) -> DataFrame:
    """(doc_id, text_sha256, equal) for the texts of ``groups`` against the text that stays in their group."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(F.col("doc_id").alias("id"), text.cast("binary").alias("data"), F.sha2(text, 256).alias("sha")).join(
        groups, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256")))
    keys = ["first", "second", "n_bytes"]
    chunks = texts.select(*keys, "doc_id", "text_sha256", "keeper", F.explode(_chunks("n_bytes", "data", chunk)).alias("c"))
    kept = chunks.where((F.col("text_sha256") == F.col("keeper.sha")) & F.col("doc_id").eqNullSafe(F.col("keeper.id"))).select(
        *keys, "c.number", F.col("c.bytes").alias("stays")).dropDuplicates([*keys, "number"])
    return (chunks.select(*keys, "doc_id", "text_sha256", "c.*").join(kept, [*keys, "number"])
            .groupBy("doc_id", "text_sha256").agg(F.min((F.col("bytes") == F.col("stays")).cast("int")).alias("equal")))


def exact_copies(documents: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays (a null id only if all are null); of rows
    repeated with one id and text, one stays.  Null counts as the empty text.
    """
    keys = ["first", "second", "n_bytes"]
    rows = stored(fingerprints(documents, chunk), "fingerprints")
    left = rows.groupBy(*keys, "doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    done = None
    while True:
        # Null ids sort first in a struct, so the largest id wins over them.
        best = F.struct(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"))
        groups = left.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(F.max(best).alias("keeper"), F.count("*").alias("members"))
        same = F.lit(True)
        for k in keys:
            same &= F.col(k) == F.col(f"{k}_")
        grouped = stored(left.join(groups, same).drop(*[f"{k}_" for k in keys]), "fingerprint-groups")
        alone = grouped.where("members = 1").drop("members")
        shared = grouped.where("members > 1").drop("members")
        compared = _compare(documents, shared, chunk).withColumnsRenamed({"doc_id": "id", "text_sha256": "sha"})
        checked = stored(shared.join(compared, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("sha")))
                         .drop("id", "sha"), "compared")
        equal = alone.unionByName(checked.where("equal = 1").drop("equal"))
        done = equal if done is None else done.unionByName(equal)
        left = checked.where("equal = 0").select(*keys, "doc_id", "text_sha256", "copies")
        if left.isEmpty():
            break
    sizes = done.groupBy(F.col("keeper").alias("of")).agg(F.sum("copies").alias("group_size"))
    out = done.join(sizes, F.col("keeper").eqNullSafe(F.col("of"))).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    stays = F.col("doc_id").eqNullSafe(F.col("keeper.id")) & (F.col("text_sha256") == F.col("keeper.sha")) & (F.col("copy") == 1)
    return out.select("doc_id", F.col("keeper.id").alias("keep_id"), "group_size", stays.alias("kept"), "text_sha256")


def without_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text, and all columns of that row."""
    sha, number, stays = (free_name(documents, c) for c in ("_sha", "_number", "_stays"))
    kept = exact_copies(documents).where("kept").select(F.struct("doc_id", "text_sha256").alias(stays))
    rows = documents.withColumn(sha, F.sha2(F.coalesce("text", F.lit("")), 256))
    found = rows.join(kept, F.col("doc_id").eqNullSafe(F.col(f"{stays}.doc_id")) & (F.col(sha) == F.col(f"{stays}.text_sha256")))
    order = Window.partitionBy("doc_id", sha).orderBy(F.lit(0))
    return found.withColumn(number, F.row_number().over(order)).where(F.col(number) == 1).select(*documents.columns)
