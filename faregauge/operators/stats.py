"""Distribution, cardinality and regression summaries of trips.

All three are mergeable aggregates: each task folds its rows into a small
sketch or moment vector and only those move through the shuffle, so a group
holding a third of all trips costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.timeparts import time_parts, valid_start
from faregauge.operators.monthly import known_routes

# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# A 2x2 moment matrix whose determinant is below this share of the product
# of its diagonal is treated as singular (collinear or constant inputs).
SINGULAR_TOLERANCE = 1e-9


def _tagged(rideshare: DataFrame, taxi: DataFrame, columns: list[str]) -> DataFrame:
    rs = rideshare.select(*columns).withColumn("ridetype", F.lit("rideshare"))
    tx = taxi.select(*columns).withColumn("ridetype", F.lit("taxi"))
    return rs.unionByName(tx)


def trip_price_quantiles(rideshare: DataFrame, taxi: DataFrame, areas: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of per-trip price per mile,
    per ride type and start hour, over trips on known routes."""
    cols = ["start_time", "distance_miles", "trip_total", "pickup_community_area", "dropoff_community_area"]
    trips = known_routes(_tagged(rideshare, taxi, cols), areas)
    priced = trips.filter(valid_start(F.col("start_time")) & (F.col("distance_miles") > 0)
                          & F.col("trip_total").isNotNull())
    priced = priced.select(
        "ridetype", time_parts(F.col("start_time"))["hour"].alias("hour"),
        (F.col("trip_total").cast("double") / F.col("distance_miles").cast("double")).alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9], QUANTILE_ACCURACY)
    out = priced.groupBy("ridetype", "hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("ridetype", "hour", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_fleet_size(taxi: DataFrame) -> DataFrame:
    """Approximate distinct taxis per month of start time, with exact trip counts."""
    parts = time_parts(F.col("start_time"))
    active = taxi.filter(valid_start(F.col("start_time")) & F.col("taxi_id").isNotNull())
    active = active.select(parts["year"].alias("year"), parts["month_num"].alias("month_num"), "taxi_id")
    return (active.groupBy("year", "month_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("taxi_id", DISTINCT_RSD).alias("taxis")))


def trip_total_model(rideshare: DataFrame, taxi: DataFrame) -> DataFrame:
    """Least-squares fit per ride type: trip_total ~ intercept + per_mile * miles
    + per_minute * minutes.

    Uses population means, variances and covariances, which Spark
    accumulates with numerically stable merges; the 2x2 normal equations of
    the centred problem are then solved in closed form.  When the inputs are
    constant or collinear the minimizer is not unique and every coefficient
    and r2 are NULL.
    """
    cols = ["distance_miles", "duration_seconds", "trip_total"]
    data = _tagged(rideshare, taxi, cols).filter(F.col("trip_total").isNotNull())
    data = data.select("ridetype",
                       F.col("distance_miles").cast("double").alias("m"),
                       (F.col("duration_seconds").cast("double") / 60).alias("t"),
                       F.col("trip_total").cast("double").alias("y"))
    mom = data.groupBy("ridetype").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("m").alias("mm"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.var_pop("m").alias("vmm"), F.var_pop("t").alias("vtt"), F.var_pop("y").alias("vyy"),
        F.covar_pop("m", "t").alias("cmt"), F.covar_pop("m", "y").alias("cmy"),
        F.covar_pop("t", "y").alias("cty"))
    det = F.col("vmm") * F.col("vtt") - F.col("cmt") * F.col("cmt")
    unique = (F.col("vmm") > 0) & (F.col("vtt") > 0) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("vmm") * F.col("vtt"))
    b_m = (F.col("cmy") * F.col("vtt") - F.col("cty") * F.col("cmt")) / det
    b_t = (F.col("cty") * F.col("vmm") - F.col("cmy") * F.col("cmt")) / det
    intercept = F.col("my") - b_m * F.col("mm") - b_t * F.col("mt")
    explained = b_m * F.col("cmy") + b_t * F.col("cty")
    r2 = F.when(F.col("vyy") > 0, explained / F.col("vyy"))
    return mom.select(
        "ridetype", "trips",
        F.when(unique, intercept).alias("intercept"),
        F.when(unique, b_m).alias("per_mile"),
        F.when(unique, b_t).alias("per_minute"),
        F.when(unique, r2).alias("r2"))
