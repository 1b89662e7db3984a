"""Publishing the batch outputs as lasting tables, and reports that read only those."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.operators import report
from faregauge.plans.batch_layer import BatchLayer, batch_layer
from faregauge.session import lasting_folder
from faregauge.sources.published import PublishedTables

#: Published name, the layer's method that gives the table, and the stage that stores it.
OUTPUTS = {
    "rideshare_ingest": (BatchLayer.rideshare_master, "master/rideshare"),
    "taxi_ingest": (BatchLayer.taxi_master, "master/taxi"),
    "transit_ingest": (BatchLayer.transit_master, "master/transit"),
    "covid_ingest": (BatchLayer.covid_master, "master/covid"),
    "area_lookup_load": (BatchLayer.areas, "master/areas"),
    "rideshare_hourly_totals": (BatchLayer.rideshare_hourly, "hourly/rideshare"),
    "taxi_hourly_totals": (BatchLayer.taxi_hourly, "hourly/taxi"),
    "monthly_route_comparison": (BatchLayer.wide, "monthly/wide"),
    "serving_table_build": (BatchLayer.serving, "serving"),
    "month_value_list": (BatchLayer.month_list, "lists/months"),
    "pickup_area_list": (BatchLayer.pickup_area_list, "lists/pickup_areas"),
    "all_area_list": (BatchLayer.all_area_list, "lists/all_areas"),
}


def published(spark: SparkSession, folder: str) -> PublishedTables:
    """The tables published for the inputs in ``folder``, below the shared folder; the inputs themselves aren't read."""
    return PublishedTables(spark, f"{lasting_folder(spark)}/published-{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}")


def publish(spark: SparkSession, folder: str, names: list[str]) -> PublishedTables:
    """Builds the named outputs, unless the inputs are unchanged since the last build, and publishes them together."""
    layer, tables = batch_layer(spark, folder), published(spark, folder)
    tables.publish({name: (layer.path(stage), make(layer).schema) for name, (make, stage) in ((n, OUTPUTS[n]) for n in names)})
    return tables


def published_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every batch output under its name; returns the rows that each published table holds."""
    layer = batch_layer(spark, folder)
    if not layer.complete:
        layer.rebuild()
    tables = publish(spark, folder, list(OUTPUTS))
    counts = [tables.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count") for name in OUTPUTS]
    return reduce(DataFrame.unionByName, counts)


def monthly_route_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The wide monthly comparison, published as a lasting table."""
    return publish(spark, folder, ["monthly_route_comparison"]).table("monthly_route_comparison")


def published_route_report(spark: SparkSession, folder: str, **route: str) -> DataFrame:
    """The 24-hour comparison for one route from the published counters; raw trips aren't read."""
    return report.route_report(published(spark, folder).table("serving_table_build"), **route)
