"""What to expect from past trips: rides per hour, and the price of a ride on any route."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.timeparts import start_date, start_hour
from faregauge.operators.joins import has_at_most

WEEKS = 13  # of the past that a forecast looks at
FADING = 0.9  # weight of a week against the one after it
STEADY = 50  # rides at which a route's own average weighs as much as the wider one
MAX_AREAS = 5000


def hourly_rides(trips: DataFrame, ridetype: str) -> DataFrame:
    """Trips per date and hour of their start; unreadable start times are left out."""
    timed = trips.select(start_date(F.col("start_time")).alias("service_date"), start_hour(F.col("start_time")).alias("hour_of_day"))
    return timed.where("service_date is not null").groupBy("service_date", "hour_of_day").agg(
        F.count(F.lit(1)).alias("num_rides")).withColumn("ridetype", F.lit(ridetype))


def ride_forecast(rides: DataFrame, first: date, last: date, ridetypes: tuple[str, ...] = ("rideshare", "taxi")) -> DataFrame:
    """Expected and actual rides for every ride type, day and hour from ``first`` to ``last``.

    The forecast is the average of the same weekday and hour in the ``WEEKS`` weeks before ``first``, in which later weeks
    weigh more and hours without rides count as zero.  Rides from ``first`` on never enter it.
    """
    spark = rides.sparkSession
    weights = [FADING**week for week in range(WEEKS)]
    week = F.floor((F.datediff(F.lit(first), "service_date") - 1) / 7)
    past = rides.where((F.col("service_date") < F.lit(first)) & (F.col("service_date") >= F.lit(first - timedelta(weeks=WEEKS))))
    usual = past.groupBy("ridetype", F.dayofweek("service_date").alias("weekday"), "hour_of_day").agg(
        (F.sum(F.col("num_rides") * F.pow(F.lit(FADING), week)) / sum(weights)).alias("expected"))
    hours = spark.range(((last - first).days + 1) * 24 * len(ridetypes)).select(
        F.element_at(F.array(*map(F.lit, ridetypes)), (F.col("id") % len(ridetypes) + 1).cast("int")).alias("ridetype"),
        F.date_add(F.lit(first), F.floor(F.col("id") / (24 * len(ridetypes))).cast("int")).alias("service_date"),
        (F.floor(F.col("id") / len(ridetypes)) % 24).cast("int").alias("hour_of_day"))
    frame = hours.withColumn("weekday", F.dayofweek("service_date"))
    return (frame.join(usual, ["ridetype", "weekday", "hour_of_day"], "left").join(rides, ["ridetype", "service_date", "hour_of_day"], "left")
            .select("ridetype", "service_date", "hour_of_day", F.coalesce("num_rides", F.lit(0)).alias("num_rides"), F.coalesce("expected", F.lit(0.0)).alias("forecast")))


def _pulled(total: Column, rides: Column, wider: Column) -> Column:
    """An average that leans on a wider one while few rides stand behind it."""
    return (F.coalesce(total, F.lit(0.0)) + wider * STEADY) / (F.coalesce(rides, F.lit(0)) + STEADY)


def price_estimates(named: DataFrame, areas: DataFrame, before: date, ridetypes: tuple[str, ...] = ("rideshare", "taxi")) -> DataFrame:
    """Expected price of a ride on every route of the lookup, at every hour, from trips before ``before``.

    ``named`` has ridetype, pickup_area, dropoff_area, start_time and trip_total.  A ride type's average is refined
    by the route's and then by the route's hour, each as far as its own rides support it.  NULL if a ride type has no rides.
    """
    if not has_at_most(areas, MAX_AREAS):
        raise ValueError(f"estimates cover every pair of areas; the lookup has more than {MAX_AREAS}")
    keys = ["ridetype", "pickup_area", "dropoff_area", "hour_of_day"]
    past = named.where(start_date(F.col("start_time")) < F.lit(before)).where("trip_total is not null")
    cells = past.groupBy(*keys[:3], start_hour(F.col("start_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("past_rides"), F.sum("trip_total").cast("double").alias("total"))
    route = cells.groupBy(*keys[:3]).agg(F.sum("past_rides").alias("route_rides"), F.sum("total").alias("route_total"))
    overall = route.groupBy("ridetype").agg((F.sum("route_total") / F.sum("route_rides")).alias("mean"))
    names = areas.agg(F.collect_set("area_name").alias("names"))
    frame = names.select(F.explode(F.array(*map(F.lit, ridetypes))).alias("ridetype"), "names").select(
        "ridetype", F.explode("names").alias("pickup_area"), "names").select(
        "ridetype", "pickup_area", F.explode("names").alias("dropoff_area"))
    routes = frame.join(route, keys[:3], "left").join(F.broadcast(overall), "ridetype", "left")  # a row per ride type
    hours = routes.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    by_route = _pulled(F.col("route_total"), F.col("route_rides"), F.col("mean"))
    return hours.join(cells, keys, "left").select(*keys, F.coalesce("past_rides", F.lit(0)).alias("past_rides"),
                                                  _pulled(F.col("total"), F.col("past_rides"), by_route).alias("price_estimate"))
