"""Jobs over single trips: corrections, taxi work, forecasts and profiles; each takes (spark, folder)."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.operators import analytics, forecast, profile, shifts, trips
from faregauge.operators.monthly import with_area_names
from faregauge.plans.batch_layer import BatchLayer, batch_layer

RIDE_TYPES = ("rideshare", "taxi")
COMMON_COLUMNS = ["start_time", "end_time", "duration_seconds", "distance_miles", "pickup_community_area", "dropoff_community_area",
                  "fare", "tip", "additional_charges", "trip_total"]
# The month that the forecasts look at, from the trips before it.
FORECAST = (date(2020, 12, 1), date(2020, 12, 31))


def _both(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def trips_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip once, with how often and in how many versions the exports hold it."""
    layer = batch_layer(spark, folder)
    return _both([layer.trips_once(kind).select(F.lit(kind).alias("ridetype"), "trip_id", "copies", "versions", *COMMON_COLUMNS) for kind in RIDE_TYPES])


def missing_area_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that each named route keeps, and those it regains from padded numbers and census tracts."""
    layer = batch_layer(spark, folder)
    return _both([trips.recovered_routes(layer.repaired_trips(kind), layer.areas(), kind) for kind in RIDE_TYPES])


def corrected_serving_build(spark: SparkSession, folder: str) -> DataFrame:
    """Serving counters that count re-sent trips once and keep trips with repairable areas."""
    return batch_layer(spark, folder).corrected_serving()


def taxi_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxi's working shifts, with its time on trips and what they brought in."""
    return shifts.taxi_shifts(batch_layer(spark, folder).taxi_master())


def taxi_wait_after_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """How long taxis wait for their next ride, per area and hour of the dropoff."""
    layer = batch_layer(spark, folder)
    return shifts.waits_after_dropoff(layer.taxi_master(), layer.areas())


def hourly_ride_forecast(spark: SparkSession, folder: str, first: date = FORECAST[0], last: date = FORECAST[1]) -> DataFrame:
    """Expected rides for every hour of a month, from earlier trips, beside what happened."""
    layer = batch_layer(spark, folder)
    return forecast.ride_forecast(_both([forecast.hourly_rides(layer.master(kind), kind) for kind in RIDE_TYPES]), first, last)


def _named_trips(layer: BatchLayer, ridetype: str) -> DataFrame:
    return with_area_names(layer.master(ridetype), layer.areas()).select(
        F.lit(ridetype).alias("ridetype"), "pickup_area", "dropoff_area", "start_time", "trip_total")


def route_price_estimates(spark: SparkSession, folder: str, before: date = FORECAST[0]) -> DataFrame:
    """What a ride costs on every route at every hour, also where nobody rode yet."""
    layer = batch_layer(spark, folder)
    return forecast.price_estimates(_both([_named_trips(layer, kind) for kind in RIDE_TYPES]), layer.areas(), before)


def raw_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, unreadable and distinct values of every raw column."""
    inputs = batch_layer(spark, folder).inputs
    return _both([profile.column_profile(inputs.rideshare(), "rideshare_trips", True), profile.column_profile(inputs.taxi(), "taxi_trips", True),
                  profile.column_profile(inputs.transit(), "transit_ridership"), profile.column_profile(inputs.covid(), "covid_daily"),
                  profile.column_profile(inputs.areas(), "community_areas")])


def like_for_like_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's prices against a year earlier, on routes and hours that both have."""
    return analytics.like_for_like_prices(batch_layer(spark, folder).serving())
