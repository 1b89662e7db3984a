"""Typing raw inputs and dropping incomplete rows.

Nothing is deduplicated here: repeated rows and re-sent trip ids stay, and
dropping depends only on the required fields, never on areas or money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregauge import schemas as S
from faregauge.functions.parsing import decimal_from_text, integer_from_text, money

TRIP_REQUIRED = ["start_time", "duration_seconds", "distance_miles"]


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def _long(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return integer_from_text(c) if _is_text(df, column) else c.cast("long")


def _type_trips(raw: DataFrame, columns: list[str], money_columns: list[str]) -> DataFrame:
    typed = {
        "duration_seconds": integer_from_text(F.col("duration_seconds")),
        "distance_miles": decimal_from_text(F.col("distance_miles")),
    }
    for m in money_columns:
        typed[m] = money(F.col(m), _is_text(raw, m))
    if "number_pools" in columns:
        typed["number_pools"] = _long(raw, "number_pools")
    return raw.select(*[typed.get(c, F.col(c).cast("string")).alias(c) for c in columns])


def type_rideshare(raw: DataFrame) -> DataFrame:
    """21 rideshare columns with their typed forms; bad text becomes NULL."""
    return _type_trips(raw, S.RIDESHARE_COLUMNS, S.RIDESHARE_MONEY)


def type_taxi(raw: DataFrame) -> DataFrame:
    """23 taxi columns with their typed forms; bad text becomes NULL."""
    return _type_trips(raw, S.TAXI_COLUMNS, S.TAXI_MONEY)


def drop_incomplete(df: DataFrame, required: list[str], text_required: tuple[str, ...] = ()) -> DataFrame:
    """Drops rows with a NULL required field, or an empty one among ``text_required``."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for c in text_required:
        cond = cond & (F.col(c) != "")
    return df.filter(cond)


def complete_trips(typed: DataFrame) -> DataFrame:
    """Trips with a non-blank start time, a duration and a distance."""
    return drop_incomplete(typed, TRIP_REQUIRED, ("start_time",))


def rideshare_master(raw: DataFrame) -> DataFrame:
    return complete_trips(type_rideshare(raw))


def taxi_master(raw: DataFrame) -> DataFrame:
    return complete_trips(type_taxi(raw))


def transit_master(raw: DataFrame) -> DataFrame:
    """Days with a date, a bus count and a rail count; values kept as given."""
    typed = raw.select(
        F.col("service_date").cast("string"), F.col("day_type").cast("string"),
        *[_long(raw, c).alias(c) for c in ("bus_count", "rail_count", "total_count")])
    return drop_incomplete(typed, ["service_date", "bus_count", "rail_count"], ("service_date",))


def covid_master(raw: DataFrame) -> DataFrame:
    """Days with a date and a total case count; all 58 columns kept."""
    typed = raw.select(F.col("service_date").cast("string"),
                       *[_long(raw, c).alias(c) for c in S.COVID_COLUMNS[1:]])
    return drop_incomplete(typed, ["service_date", "cases_total"], ("service_date",))


def area_lookup(raw: DataFrame) -> DataFrame:
    """Area names and numbers as exact text."""
    return raw.select(F.col("area_name").cast("string"), F.col("area_num").cast("string"))
