"""Audit and statistics jobs; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.operators import audits, ingest, stats
from faregauge.operators.monthly import known_routes
from faregauge.plans.batch_layer import batch_layer


def trip_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids repeated in the raw exports, with their number of versions."""
    inputs = batch_layer(spark, folder).inputs
    return audits.trip_id_duplicates(inputs.rideshare(), "rideshare").unionByName(
        audits.trip_id_duplicates(inputs.taxi(), "taxi"))


def dropped_trip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips per first reason they miss the serving table."""
    layer = batch_layer(spark, folder)
    areas = layer.areas()
    return audits.dropped_trip_audit(ingest.type_rideshare(layer.inputs.rideshare()), areas, "rideshare") \
        .unionByName(audits.dropped_trip_audit(ingest.type_taxi(layer.inputs.taxi()), areas, "taxi"))


def unknown_area_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Area numbers used by complete trips that the lookup lacks."""
    layer = batch_layer(spark, folder)
    areas = layer.areas()
    return audits.unknown_area_audit(layer.rideshare_master(), areas, "rideshare") \
        .unionByName(audits.unknown_area_audit(layer.taxi_master(), areas, "taxi"))


def serving_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ride counts of kept trips, serving counters and wide table, per ride type."""
    layer = batch_layer(spark, folder)
    areas = layer.areas()
    kept = []
    for ridetype, master in (("rideshare", layer.rideshare_master()), ("taxi", layer.taxi_master())):
        routed = master.filter((F.col("pickup_community_area") != "") & (F.col("dropoff_community_area") != ""))
        kept.append(known_routes(routed, areas).select(F.lit(ridetype).alias("ridetype")))
    trips_kept = kept[0].unionByName(kept[1]).groupBy("ridetype").agg(F.count(F.lit(1)).alias("trips_kept"))
    served = layer.serving().select("ridetype", "num_rides").unionByName(
        layer.null_keys().select("ridetype", "num_rides"))
    serving_rides = served.groupBy("ridetype").agg(F.sum("num_rides").alias("serving_rides"))
    wide = layer.wide().agg(F.sum("num_rides_rs").alias("rideshare"), F.sum("num_rides_taxi").alias("taxi"))
    wide_rides = wide.select(F.explode(F.array(
        F.struct(F.lit("rideshare").alias("ridetype"), F.col("rideshare").alias("wide_rides")),
        F.struct(F.lit("taxi").alias("ridetype"), F.col("taxi").alias("wide_rides")))).alias("w")
    ).select("w.*")
    types = spark.createDataFrame([("rideshare",), ("taxi",)], "ridetype string")
    out = types.join(trips_kept, "ridetype", "left").join(serving_rides, "ridetype", "left") \
        .join(wide_rides, "ridetype", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("trips_kept", "serving_rides", "wide_rides")}
    out = out.select("ridetype", *[v.alias(k) for k, v in counts.items()])
    return out.withColumn("matches", (F.col("trips_kept") == F.col("serving_rides"))
                          & (F.col("serving_rides") == F.col("wide_rides")))


def trip_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p90 of per-trip price per mile per ride type and hour."""
    layer = batch_layer(spark, folder)
    return stats.trip_price_quantiles(layer.rideshare_master(), layer.taxi_master(), layer.areas())


def approx_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct taxis active per month."""
    return stats.approx_fleet_size(batch_layer(spark, folder).taxi_master())


def trip_total_model(spark: SparkSession, folder: str) -> DataFrame:
    """Linear model of trip price on distance and duration, per ride type."""
    layer = batch_layer(spark, folder)
    return stats.trip_total_model(layer.rideshare_master(), layer.taxi_master())
