"""Prices of streamed rides hour by hour, to notice surges while they happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregauge.functions.calendar import day_type, hour_label
from faregauge.functions.measures import cents_ratio
from faregauge.operators.messages import decode_reports, valid_reports
from faregauge.streaming.speed_layer import RunningTotals

HOUR = ["service_date", "hour", "ridetype"]
TOTALS = T.StructType([T.StructField("service_date", T.DateType()), *[T.StructField(c, T.StringType()) for c in HOUR[1:]],
                       *[T.StructField(c, T.LongType()) for c in ("num_rides", "trip_total_cents", "miles_tenths")]])


def hourly_reports(messages: DataFrame) -> DataFrame:
    """Valid reports summed by the hour of their arrival, whatever period they name (stream or batch)."""
    valid = valid_reports(decode_reports(messages))
    at = F.col("arrival_ts")
    return valid.groupBy(F.to_date(at).alias("service_date"), hour_label(F.hour(at)).alias("hour"), "ridetype").agg(
        F.count(F.lit(1)).alias("num_rides"), *[F.sum(c).alias(c) for c in ("trip_total_cents", "miles_tenths")])


class PriceWatch(RunningTotals):
    """Running totals per hour and ride type.

    Every micro-batch updates the hours it has messages for, so an hour can be watched while it runs.
    Late messages still count, and a restarted stream goes on where it stopped.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, hourly_reports, HOUR, TOTALS)


def against_usual_prices(hours: DataFrame, serving: DataFrame) -> DataFrame:
    """Price per mile of each watched hour beside that of all serving rows with its hour, ride type and day type."""
    usual = serving.groupBy("daytype", "hour", "ridetype").agg(F.sum("trip_total_cents").alias("usual_cents"), F.sum("miles_tenths").alias("usual_miles"))
    watched = hours.withColumn("daytype", day_type(F.dayofweek("service_date")))
    priced = watched.join(usual, ["daytype", "hour", "ridetype"], "left").withColumns({
        "price_per_mile": cents_ratio("trip_total_cents", "miles_tenths", 10), "usual_price_per_mile": cents_ratio("usual_cents", "usual_miles", 10)})
    ratio = F.when(F.col("usual_price_per_mile") != 0, F.col("price_per_mile") / F.col("usual_price_per_mile"))
    return priced.select(*HOUR, "num_rides", "price_per_mile", "usual_price_per_mile", ratio.alias("price_ratio"))
