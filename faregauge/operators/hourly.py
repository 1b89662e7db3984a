"""Hourly totals per date, start hour and area-number route.

These are the first aggregation of the batch layer.  Spark aggregates
partially inside each scan task before the shuffle, so a pickup area that
holds a large share of all trips still sends only one row per group and
task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.functions.measures import floor_units
from faregauge.functions.timeparts import date_parts, time_parts


def routable_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff area texts are neither NULL nor empty."""
    cond = F.lit(True)
    for c in ("pickup_community_area", "dropoff_community_area"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return trips.filter(cond)


def hourly_totals(trips: DataFrame, ridetype: str, pooled: bool = False) -> DataFrame:
    """Sums a typed trip table per date, start hour and area-number route.

    Unreadable start times give NULL time parts, and those trips still count
    in one NULL-dated group per route.  Money is summed exactly as whole cents, distance
    as a decimal that is floored once per group to tenths.

    The date tells year, month and weekday, so groups carry only the date until they are summed up;
    with one trip in most groups, their width decides how much is held and shuffled.
    """
    parts = time_parts(F.col("start_time"))
    routed = routable_trips(trips).withColumns({c: parts[c] for c in ("service_date", "hour")})
    aggs = [
        F.sum("duration_seconds").alias("duration_seconds"),
        floor_units(F.sum("distance_miles"), 10).alias("miles_tenths"),
        F.sum(floor_units(F.col("fare"), 100)).alias("fare_cents"),
        F.sum(floor_units(F.col("tip"), 100)).alias("tip_cents"),
        F.sum(floor_units(F.col("additional_charges"), 100)).alias("additional_charges_cents"),
        F.sum(floor_units(F.col("trip_total"), 100)).alias("trip_total_cents"),
    ]
    if pooled:
        aggs.append(F.count_if(F.col("shared_trip_authorized") == "true").alias("rideshare_pool_authorized"))
    aggs.append(F.count(F.lit(1)).alias("num_rides"))
    totals = routed.groupBy("service_date", "hour", "pickup_community_area", "dropoff_community_area").agg(*aggs)
    totals = totals.withColumns(date_parts(F.col("service_date")))
    return totals.select(*S.HOURLY_KEYS, *[c for c in totals.columns if c not in S.HOURLY_KEYS], F.lit(ridetype).alias("ridetype"))


def rideshare_hourly(trips: DataFrame) -> DataFrame:
    """Hourly rideshare totals with the count of pooling-authorized trips."""
    return hourly_totals(trips, "rideshare", pooled=True)


def taxi_hourly(trips: DataFrame) -> DataFrame:
    """Hourly taxi totals; tolls are not totalled."""
    return hourly_totals(trips, "taxi")


HOURLY_COMMON = S.HOURLY_KEYS + S.HOURLY_MEASURES + ["num_rides", "ridetype"]


def stack_ridetypes(rideshare: DataFrame, taxi: DataFrame) -> DataFrame:
    """Both hourly relations in one, told apart by ``ridetype``."""
    return rideshare.select(*HOURLY_COMMON).unionByName(taxi.select(*HOURLY_COMMON))


def compare_hourly(rideshare: DataFrame, taxi: DataFrame) -> DataFrame:
    """Rideshare and taxi hourly totals side by side (full outer join).

    Rows match on date, hour and both areas, all non-NULL; NULL-dated rows
    never match and appear once per side.  Keys come from whichever side
    exists, and a missing side's measures stay NULL.
    """
    keys = ["service_date", "hour", "pickup_community_area", "dropoff_community_area"]
    rs = rideshare.alias("rs")
    tx = taxi.alias("tx")
    cond = [F.col(f"rs.{k}") == F.col(f"tx.{k}") for k in keys]
    joined = rs.join(tx, cond, "full_outer")
    shared = ["service_date", "year", "month_num", "day_of_week", "hour",
              "pickup_community_area", "dropoff_community_area"]
    cols = [F.coalesce(F.col(f"rs.{c}"), F.col(f"tx.{c}")).alias(c) for c in shared]
    for m in S.WIDE_MEASURES:
        cols.append(F.col(f"rs.{m}").alias(f"{m}_rs"))
        cols.append(F.col(f"tx.{m}").alias(f"{m}_taxi"))
    return joined.select(*cols)


def hourly_drilldown(hourly: DataFrame, service_date: str, hour: str, pickup: str, dropoff: str) -> DataFrame:
    """The stacked hourly rows behind one date, hour and route (exact text)."""
    return hourly.filter(
        (F.col("service_date") == F.lit(service_date).cast("date"))
        & (F.col("hour") == hour)
        & (F.col("pickup_community_area") == pickup)
        & (F.col("dropoff_community_area") == dropoff))
