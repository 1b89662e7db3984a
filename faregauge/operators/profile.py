"""Profiles of raw tables, to notice missing, unreadable or changed data before a rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregauge.functions.parsing import decimal_from_text, integer_from_text
from faregauge.functions.timeparts import valid_start

#: Whether a trip column's text can be used; other columns take any value.
READABLE = {"start_time": valid_start, "duration_seconds": lambda c: integer_from_text(c).isNotNull(),
            "distance_miles": lambda c: decimal_from_text(c).isNotNull()}
BLANK = r"^\s*$"
COUNTS = ["null_count", "blank_count", "unreadable_count", "distinct_count"]


def _counts(name: str, is_text: bool, readable: bool) -> Column:
    c = F.col(name)
    blank = c.rlike(BLANK) if is_text else F.lit(False)
    bad = c.isNotNull() & ~blank & ~READABLE[name](c) if readable else F.lit(False)
    # A sketch passes over empty text, so every text gets a mark in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")))
    return F.struct(F.lit(name).alias("column_name"), F.count_if(c.isNull()).alias(COUNTS[0]), F.count_if(blank).alias(COUNTS[1]),
                    F.count_if(bad).alias(COUNTS[2]), F.hll_sketch_estimate(sketch).alias(COUNTS[3]))


def column_profile(raw: DataFrame, table: str, is_trips: bool = False) -> DataFrame:
    """One row per column of ``raw``, from a single pass with a mergeable sketch for each column.

    Text counts as blank when it is empty or white space.  In trip tables, start times, durations and distances that
    typing would turn to NULL are unreadable.  An empty table has a row per column too.
    """
    text = {f.name for f in raw.schema if isinstance(f.dataType, T.StringType)}
    columns = [_counts(c, c in text, is_trips and c in READABLE) for c in raw.columns]
    whole = raw.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("columns"))
    return whole.select("row_count", F.explode("columns").alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "row_count", *[F.col(f"c.{c}").alias(c) for c in COUNTS])
