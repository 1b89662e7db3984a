"""Join helpers that stay safe when a side grows or a key runs hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it provably has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows; reads at most rows + 1."""
    return df.limit(rows + 1).count() <= rows


def bounded_broadcast(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after checking its row count.

    Beyond the bound the plain DataFrame is returned, and the optimizer
    falls back to a shuffled join.
    """
    return F.broadcast(df) if has_at_most(df, rows) else df


def salted_many_to_one(many: DataFrame, few: DataFrame, keys: list[str], salt_source: str,
                       how: str = "left", buckets: int = 16) -> DataFrame:
    """Joins ``many`` (keys may be hot) to ``few`` (a few rows per key).

    Rows of ``many`` are spread over ``buckets`` salt values, taken from a
    hash of ``salt_source`` (a row id, so a retried task salts the same way),
    and ``few`` is copied once per salt,
    so one hot key is split over ``buckets`` tasks instead of one.  Every
    row of ``many`` still meets every matching row of ``few`` exactly once.
    """
    salt = "_salt"
    spread = many.withColumn(salt, F.pmod(F.xxhash64(F.col(salt_source)), F.lit(buckets)))
    copies = few.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    return spread.join(copies, keys + [salt], how).drop(salt)
