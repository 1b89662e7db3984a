"""Data-quality audits: repeated trip ids, dropped trips, unknown areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.timeparts import valid_start
from faregauge.operators.ingest import TRIP_REQUIRED
from faregauge.operators.joins import bounded_broadcast


def trip_id_duplicates(raw: DataFrame, ridetype: str) -> DataFrame:
    """Trip ids seen in two or more raw rows, with the number of distinct versions.

    Repeated ids are found from the id column alone; only their rows are
    then compared in full (NULLs group together, so two NULLs count as equal).
    """
    ids = raw.select("trip_id").groupBy("trip_id").count().filter("count > 1").select("trip_id")
    named = raw.join(bounded_broadcast(ids), "trip_id", "left_semi")
    unnamed = raw.filter(F.col("trip_id").isNull())
    versions = named.unionByName(unnamed).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("trip_id").agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return (per_id.filter(F.col("copies") >= 2)
            .select(F.lit(ridetype).alias("ridetype"), "trip_id", "copies", "versions"))


def _area_known(df: DataFrame, areas: DataFrame, column: str, flag: str) -> DataFrame:
    nums = bounded_broadcast(areas.select(F.col("area_num").alias(f"_{flag}")).distinct())
    return df.join(nums, F.col(column) == F.col(f"_{flag}"), "left").withColumn(
        flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")


def drop_reasons(typed: DataFrame, areas: DataFrame) -> DataFrame:
    """Adds ``reason``: the first step that keeps a typed trip out of the serving table."""
    flagged = _area_known(_area_known(typed, areas, "pickup_community_area", "_pk"),
                          areas, "dropoff_community_area", "_dk")
    complete = F.col("start_time") != ""
    for c in TRIP_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    routed = F.lit(True)
    for c in ("pickup_community_area", "dropoff_community_area"):
        routed = routed & F.col(c).isNotNull() & (F.col(c) != "")
    reason = (F.when(~F.coalesce(complete, F.lit(False)), "incomplete")
              .when(~routed, "no_route")
              .when(~(F.col("_pk") & F.col("_dk")), "unknown_area")
              .when(~valid_start(F.col("start_time")), "bad_time")
              .otherwise("kept"))
    return flagged.withColumn("reason", reason).drop("_pk", "_dk")


def dropped_trip_audit(typed: DataFrame, areas: DataFrame, ridetype: str) -> DataFrame:
    """Raw trips per first reason they fail to reach the serving table."""
    return (drop_reasons(typed.select("start_time", *TRIP_REQUIRED[1:],
                                      "pickup_community_area", "dropoff_community_area"), areas)
            .groupBy("reason").agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(ridetype).alias("ridetype"), "reason", "trips"))


def unknown_area_audit(trips: DataFrame, areas: DataFrame, ridetype: str) -> DataFrame:
    """Area texts used by complete trips that the lookup lacks, per side."""
    sides = trips.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pickup_community_area").alias("area_num")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_community_area").alias("area_num")),
    )).alias("s")).select("s.side", "s.area_num")
    used = sides.filter(F.col("area_num").isNotNull() & (F.col("area_num") != ""))
    nums = bounded_broadcast(areas.select("area_num").distinct())
    unknown = used.join(nums, "area_num", "left_anti")
    return (unknown.groupBy("side", "area_num").agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(ridetype).alias("ridetype"), "side", "area_num", "trips"))
