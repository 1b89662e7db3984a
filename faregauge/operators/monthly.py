"""Monthly totals per day type, named route and hour: long and wide shapes.

The long shape (one row per ride type) is what the serving table stores and
what streamed increments add to.  The wide shape puts both ride types side
by side.  Because sums are additive, the wide table is a regrouping of the
long one, so both come out of one aggregation of the hourly totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.functions.calendar import day_type, month_name, month_number
from faregauge.functions.measures import joined_key
from faregauge.operators.joins import bounded_broadcast

WIDE_PARTS = S.PERIOD_ROUTE + ["hour"]


def with_area_names(df: DataFrame, areas: DataFrame, pickup: str = "pickup_community_area",
                    dropoff: str = "dropoff_community_area", how: str = "inner") -> DataFrame:
    """Adds pickup_area and dropoff_area names; numbers compare as exact text.

    With ``how="inner"`` rows whose area is missing from the lookup are
    dropped.  The lookup is broadcast once its size is checked.
    """
    lookup = bounded_broadcast(areas.select("area_num", "area_name"))
    p = lookup.select(F.col("area_num").alias("_p_num"), F.col("area_name").alias("pickup_area"))
    d = lookup.select(F.col("area_num").alias("_d_num"), F.col("area_name").alias("dropoff_area"))
    return (df.join(p, F.col(pickup) == F.col("_p_num"), how)
              .join(d, F.col(dropoff) == F.col("_d_num"), how)
              .drop("_p_num", "_d_num"))


def known_routes(df: DataFrame, areas: DataFrame, pickup: str = "pickup_community_area",
                 dropoff: str = "dropoff_community_area") -> DataFrame:
    """Keeps rows whose two area texts are both in the lookup (semi joins)."""
    nums = bounded_broadcast(areas.select(F.col("area_num").alias("_num")).distinct())
    return (df.join(nums, F.col(pickup) == F.col("_num"), "left_semi")
              .join(nums, F.col(dropoff) == F.col("_num"), "left_semi"))


def with_daytype(df: DataFrame, day_of_week: str = "day_of_week") -> DataFrame:
    """Adds ``daytype``: 'Weekend' for days 1 and 7, 'Weekday' for 2 to 6, NULL for NULL.

    An inline lookup: equivalent to a left join with the 7-row day-type
    table, without the join.
    """
    return df.withColumn("daytype", day_type(F.col(day_of_week)))


def with_month_name(df: DataFrame, month_num: str = "month_num") -> DataFrame:
    """Adds ``month``: the English name of ``month_num`` ('01' -> 'January'), NULL otherwise."""
    return df.withColumn("month", month_name(F.col(month_num)))


def with_calendar_names(df: DataFrame) -> DataFrame:
    """month_num -> month name, day_of_week -> day type (inline lookups)."""
    return with_daytype(with_month_name(df))


def monthly_long(stacked_hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Serving counters per year, month, day type, named route, hour and ride type.

    Rows whose key parts are NULL (unreadable start times) are kept here,
    grouped together; the serving table leaves them out and the NULL-key
    audit returns them.  Sums of only NULLs stay NULL.
    """
    named = with_calendar_names(with_area_names(stacked_hourly, areas))
    long = named.groupBy(*S.SERVING_PARTS).agg(*[F.sum(c).alias(c) for c in S.SERVING_COUNTERS])
    return long.select(joined_key(S.SERVING_PARTS).alias("key"), *S.SERVING_PARTS, *S.SERVING_COUNTERS)


def serving_rows(long: DataFrame) -> DataFrame:
    """The rows of the serving table: every key part present."""
    return long.dropna(subset=S.SERVING_PARTS)


def null_key_rows(long: DataFrame) -> DataFrame:
    """Totals whose key is NULL because the start time could not be read."""
    return (long.filter(F.col("year").isNull())
            .groupBy("pickup_area", "dropoff_area", "ridetype")
            .agg(*[F.sum(c).alias(c) for c in S.SERVING_COUNTERS]))


def _wide_select(df: DataFrame) -> DataFrame:
    measures = [f"{m}_{sfx}" for m in S.WIDE_MEASURES for sfx in ("rs", "taxi")]
    return df.select(joined_key(WIDE_PARTS).alias("key"), *WIDE_PARTS, *measures)


def monthly_wide_from_long(long: DataFrame) -> DataFrame:
    """Wide comparison regrouped from the long totals (no join needed)."""
    aggs = []
    for m in S.WIDE_MEASURES:
        for rt, sfx in S.RIDE_TYPES.items():
            aggs.append(F.sum(F.when(F.col("ridetype") == rt, F.col(m))).alias(f"{m}_{sfx}"))
    return _wide_select(long.groupBy(*WIDE_PARTS).agg(*aggs))


def monthly_wide(compared: DataFrame, areas: DataFrame) -> DataFrame:
    """Wide comparison from side-by-side hourly rows of named routes."""
    named = with_calendar_names(with_area_names(compared, areas))
    measures = [f"{m}_{sfx}" for m in S.WIDE_MEASURES for sfx in ("rs", "taxi")]
    return _wide_select(named.groupBy(*WIDE_PARTS).agg(*[F.sum(c).alias(c) for c in measures]))


def _ordered(df: DataFrame, order: list, one_partition: bool) -> DataFrame:
    # A small list stored as one file is sorted inside its single partition,
    # which avoids the sampling job and shuffle of a global sort.
    return df.coalesce(1).sortWithinPartitions(*order) if one_partition else df.orderBy(*order)


def distinct_months(serving: DataFrame, one_partition: bool = False) -> DataFrame:
    """Periods present, labelled 'January 2020', in calendar order."""
    periods = serving.select("year", "month").distinct()
    labelled = periods.select(F.concat_ws(" ", "month", "year").alias("label"), "year", "month")
    return _ordered(labelled, [F.col("year"), month_number(F.col("month"))], one_partition)


def distinct_pickup_areas(serving: DataFrame, one_partition: bool = False) -> DataFrame:
    """Pickup area names, ascending in code-point order."""
    return _ordered(serving.select(F.col("pickup_area").alias("area")).distinct(), [F.col("area")], one_partition)


def all_areas(serving: DataFrame, one_partition: bool = False) -> DataFrame:
    """Every area name seen as pickup or dropoff, ascending."""
    pickups = serving.select(F.col("pickup_area").alias("area"))
    dropoffs = serving.select(F.col("dropoff_area").alias("area"))
    return _ordered(pickups.union(dropoffs).distinct(), [F.col("area")], one_partition)
