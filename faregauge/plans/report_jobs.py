"""Report jobs over the stored serving table; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregauge.operators import analytics, report
from faregauge.plans.batch_layer import batch_layer

# The route and period the single-route jobs report on by default.
SAMPLE_ROUTE = {"year": "2019", "month": "December", "daytype": "Weekday",
                "pickup": "Fairhaven Park", "dropoff": "Verdant Reach"}


def route_slice(spark: SparkSession, folder: str, **route) -> DataFrame:
    """Every hour and ride type of one exact route and period."""
    r = {**SAMPLE_ROUTE, **route}
    return report.route_slice(batch_layer(spark, folder).serving(), **r)


def route_report(spark: SparkSession, folder: str, **route) -> DataFrame:
    """The 24-hour rideshare and taxi price comparison for one route and period."""
    r = {**SAMPLE_ROUTE, **route}
    return report.route_report(batch_layer(spark, folder).serving(), **r)


def route_report_formatted(spark: SparkSession, folder: str, **route) -> DataFrame:
    """The 24-hour comparison as display text."""
    return report.format_report(route_report(spark, folder, **route))


def all_route_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-hour comparison for every route and period at once."""
    return report.all_route_reports(batch_layer(spark, folder).serving())


def requested_route_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged report request answered with its 24 rows."""
    layer = batch_layer(spark, folder)
    return report.requested_route_reports(layer.serving(), layer.inputs.requests())


def report_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request classified as ok, no_data or bad_parameter."""
    layer = batch_layer(spark, folder)
    return report.validate_requests(layer.inputs.requests(), layer.serving(), layer.areas())


def cheaper_ride_type(spark: SparkSession, folder: str) -> DataFrame:
    """Which ride type is cheaper per mile, per route, period and hour."""
    return analytics.cheaper_ride_type(batch_layer(spark, folder).serving())


def weekday_weekend_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend minus weekday price per ride."""
    return analytics.weekday_weekend_gap(batch_layer(spark, folder).serving())


def citywide_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide prices per period, day type, hour and ride type."""
    return analytics.citywide_hourly_prices(batch_layer(spark, folder).serving())


def monthly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prices and ride counts per ride type."""
    return analytics.monthly_price_trend(batch_layer(spark, folder).serving())


def busiest_routes_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest named routes of each month."""
    return analytics.busiest_routes_topk(batch_layer(spark, folder).serving(), 10)


def od_matrix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly origin-destination rides and spend per ride type."""
    return analytics.od_matrix_monthly(batch_layer(spark, folder).serving())


def pool_share_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Share of pooling-authorized rideshare trips per named route and month."""
    layer = batch_layer(spark, folder)
    return analytics.pool_share_by_route(layer.rideshare_hourly(), layer.areas())


def daily_rides_vs_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip counts next to the day's bus and rail ridership."""
    layer = batch_layer(spark, folder)
    return analytics.daily_rides_vs_transit(layer.rideshare_master(), layer.taxi_master(),
                                            layer.transit_master())


def daily_rides_vs_covid(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip counts next to the day's reported case count."""
    layer = batch_layer(spark, folder)
    return analytics.daily_rides_vs_covid(layer.rideshare_master(), layer.taxi_master(),
                                          layer.covid_master())


def company_price_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly taxi price per mile and tips per ride per company."""
    return analytics.company_price_per_mile(batch_layer(spark, folder).taxi_master())


def payment_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tip share of the trip total per payment type."""
    return analytics.payment_tip_rates(batch_layer(spark, folder).taxi_master())


def area_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Rides starting and ending in each named area per month and ride type."""
    return analytics.area_activity_monthly(batch_layer(spark, folder).serving())


def route_price_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rideshare-minus-taxi price per mile per named route and hour."""
    return analytics.route_price_gap_trend(batch_layer(spark, folder).serving())
