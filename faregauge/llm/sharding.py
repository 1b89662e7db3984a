"""A uniform shuffle into shards of exact size, in DataFrame operations only.

How many rows each input partition sends to each shard is drawn first, from
the distribution that a shuffle of all rows would give (multivariate
hypergeometric).  Rows are then permuted within their partition, sent to the
shard that their place falls to, and permuted again within the shard.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.stages import ranked, stored

SHARDS = 24


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, without replacement; works for counts of any size.

    Inverts the distribution over the values within 12 standard deviations of the mean.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    spread = math.sqrt(max(mean * (bad / total) * ((total - drawn) / max(1, total - 1)), 0.0))
    first, last = max(low, int(mean - 12 * spread) - 12), min(high, int(mean + 12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    # log p(k + 1) - log p(k)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partition_rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for rows in partition_rows:
        line, left, rest = [], rows, sum(room)
        for k in range(shards):
            rest -= room[k]
            line.append(draw_hypergeometric(rng, room[k], rest, left))
            left -= line[-1]
        room = [a - b for a, b in zip(room, line, strict=True)]
        matrix.append(line)
    return matrix


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = 23) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot (from 0 without gaps), grown_shard (null).

    Size is the text's UTF-8 bytes plus 8; null and empty texts have size 8 and checksum 0.
    Repeated rows and null ids are rows like any other.  Only the row count of each input
    partition and the matrix drawn from it pass through Spark's driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.spark_partition_id().alias("part")), "shard-rows")
    counts = rows.groupBy("part").count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    # Per partition: the first place within it that belongs to a later shard, for every shard.
    ends = [{"of": r["part"], "ends": np.cumsum(line).tolist()} for r, line in zip(counts, matrix, strict=True)]
    borders = documents.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<of:int, ends:array<long>>>")))
    order = [F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"), F.col("doc_id")]
    local = ranked(rows, ["part"], order, "place").join(F.broadcast(borders), F.col("part") == F.col("of"))
    sent = local.withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("place"))))
    again = [F.xxhash64(F.lit(seed + 1), "doc_id", "text_crc32", "size"), F.col("doc_id")]
    return ranked(sent, ["shard"], again, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
