"""Fixed units, serving keys and ratios of summed counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_units(total: Column, scale: int) -> Column:
    """Floors an exact decimal sum times ``scale`` to a long (cents, tenths)."""
    return F.floor(total * F.lit(scale)).cast("long")


def joined_key(parts: list[str]) -> Column:
    """Joins key parts with ':'; any NULL part makes the key NULL."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(F.col(p))
    return F.concat(*pieces)


def with_key(df: DataFrame, parts: list[str], name: str = "key") -> DataFrame:
    return df.withColumn(name, joined_key(parts))


def split_key(df: DataFrame, parts: list[str], column: str = "key") -> DataFrame:
    """Undoes ``with_key``: part i of the ':'-split key becomes column parts[i]."""
    pieces = F.split(F.col(column), ":")
    return df.withColumns({p: F.get(pieces, i) for i, p in enumerate(parts)})


def rounded_cents(numerator: str, denominator: str, factor: int = 1) -> Column:
    """factor * numerator / denominator rounded half away from zero, as a long.

    ``numerator`` and ``denominator`` name long columns.  Exact integer
    arithmetic (``div``) is used, so 201 / 200 gives 101 cents rather than a
    binary-rounding artefact.  NULL when either side is NULL or the
    denominator is zero.
    """
    n = f"(CAST(`{numerator}` AS BIGINT) * {factor})"
    d = f"CAST(`{denominator}` AS BIGINT)"
    magnitude = f"((2 * abs({n}) + abs({d})) div (2 * abs({d})))"
    return F.expr(
        f"CASE WHEN {d} <> 0 THEN "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{magnitude} ELSE {magnitude} END) END")


def cents_ratio(numerator: str, denominator: str, factor: int = 1) -> Column:
    """The rounded ratio of ``rounded_cents`` in dollars (a double)."""
    return rounded_cents(numerator, denominator, factor) / F.lit(100)


def ratio_columns(suffix: str = "") -> dict[str, Column]:
    """The four report ratios over counters named ``<counter><suffix>``."""
    s = suffix
    return {
        f"price_per_mile{s}": cents_ratio(f"trip_total_cents{s}", f"miles_tenths{s}", 10),
        f"price_per_minute{s}": cents_ratio(f"trip_total_cents{s}", f"duration_seconds{s}", 60),
        f"price_per_ride{s}": cents_ratio(f"trip_total_cents{s}", f"num_rides{s}"),
        f"tips_per_ride{s}": cents_ratio(f"tip_cents{s}", f"num_rides{s}"),
    }


def two_decimals(c: Column) -> Column:
    """A dollar amount as text with exactly two decimals, '-' when NULL."""
    return F.coalesce(c.cast("decimal(20,2)").cast("string"), F.lit("-"))


def integer_text(c: Column) -> Column:
    """A count as plain integer text, '-' when NULL."""
    return F.coalesce(c.cast("string"), F.lit("-"))
