"""Batch jobs over a folder of raw inputs; each takes (spark, folder).

``folder`` holds one file or directory per input table, named after it
(``rideshare_trips.parquet``, ``taxi_trips.parquet``, ``community_areas.parquet``
and so on).  Every job returns a DataFrame over stored outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregauge.operators import analytics, hourly
from faregauge.plans.batch_layer import batch_layer

# The date, hour and area-number route that the drill-down job inspects.
DRILLDOWN = {"service_date": "2019-12-02", "hour": "08AM", "pickup": "8", "dropoff": "31"}


def rideshare_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rideshare master table: complete trips, no deduplication."""
    return batch_layer(spark, folder).rideshare_master()


def taxi_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed taxi master table: complete trips, no deduplication."""
    return batch_layer(spark, folder).taxi_master()


def transit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transit master table: days with date, bus and rail counts."""
    return batch_layer(spark, folder).transit_master()


def covid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily count master table: days with date and total cases."""
    return batch_layer(spark, folder).covid_master()


def area_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """The area lookup, published as the table ``community_areas``."""
    return batch_layer(spark, folder).areas()


def rideshare_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rideshare totals per date, start hour and area-number route."""
    return batch_layer(spark, folder).rideshare_hourly()


def taxi_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi totals per date, start hour and area-number route."""
    return batch_layer(spark, folder).taxi_hourly()


def hourly_route_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rideshare and taxi hourly totals side by side, saved for inspection."""
    return batch_layer(spark, folder).comparison()


def hourly_drilldown(spark: SparkSession, folder: str, service_date: str = DRILLDOWN["service_date"],
                     hour: str = DRILLDOWN["hour"], pickup: str = DRILLDOWN["pickup"],
                     dropoff: str = DRILLDOWN["dropoff"]) -> DataFrame:
    """The hourly totals of both ride types behind one date, hour and route."""
    stacked = batch_layer(spark, folder).stacked_hourly()
    return hourly.hourly_drilldown(stacked, service_date, hour, pickup, dropoff)


def transit_hourly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly comparison rows with the day's bus and rail ridership."""
    layer = batch_layer(spark, folder)
    return analytics.with_transit(layer.comparison(), layer.transit_master())


def serving_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Serving counters, stored by year and month."""
    return batch_layer(spark, folder).serving()


def batch_layer_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds every batch output from the raw exports; returns the serving rows."""
    return batch_layer(spark, folder).rebuild()


def null_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals whose key is NULL because the start time was unreadable."""
    return batch_layer(spark, folder).null_keys()


def month_value_list(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in the serving table, labelled like 'January 2020'."""
    return batch_layer(spark, folder).month_list()


def pickup_area_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup area names in the serving table, sorted."""
    return batch_layer(spark, folder).pickup_area_list()


def all_area_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup or dropoff area names in the serving table, sorted."""
    return batch_layer(spark, folder).all_area_list()

