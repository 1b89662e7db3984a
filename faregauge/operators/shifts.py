"""Working shifts of taxis, and how long they wait after a dropoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.calendar import hour_label
from faregauge.functions.timeparts import start_second, wall_clock

PAUSE = 4 * 3600  # a longer break ends a shift
SUMS = ["trips", "ride_seconds", "cents"]


def taxi_rides(trips: DataFrame) -> DataFrame:
    """When each taxi was on a trip, in wall-clock seconds; a negative duration counts as zero.

    Trips without a taxi or a valid start time are left out; repeated rows count each time.
    """
    length = F.greatest("duration_seconds", F.lit(0))
    timed = trips.withColumn("begin", start_second(F.col("start_time"))).where("taxi_id is not null and begin is not null")
    return timed.select("taxi_id", "begin", (F.col("begin") + F.least(length, F.lit(1 << 40))).alias("end"), length.alias("ride_seconds"),
                        (F.col("trip_total") * 100).cast("decimal(20,0)").alias("cents"), "dropoff_community_area", F.lit(1).cast("long").alias("trips"))


def _joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Joins spans of the same keys while no pause between them is too long.

    A new span begins where all earlier ones ended long ago, so a long trip holds together later short ones.
    """
    earlier = Window.partitionBy(*keys).orderBy("begin", "end")
    latest = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("begin") > latest + PAUSE, F.lit(True)).cast("int")
    numbered = spans.withColumn("_new", starts).withColumn("_number", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in SUMS]).drop("_number")


def taxi_shifts(trips: DataFrame) -> DataFrame:
    """One row per taxi and shift.

    Trips of one day are joined first, then the few spans of each taxi, so a taxi id that stands
    in very many rows is spread over its days.
    """
    rides = taxi_rides(trips).withColumn("_day", F.floor(F.col("begin") / 86400))
    spans = _joined_spans(_joined_spans(rides, ["taxi_id", "_day"]), ["taxi_id"])
    return spans.select("taxi_id", wall_clock(F.col("begin")).alias("shift_start"), wall_clock(F.col("end")).alias("shift_end"), "trips",
                        F.col("ride_seconds").cast("long"), F.col("cents").cast("long").alias("trip_total_cents"))


def _moments(rides: DataFrame) -> DataFrame:
    """The start and the end of every ride: taxi, day, at, starts, lasts (longer than 0 seconds), opens, area of an end.

    Rows are sorted in memory, so the long taxi ids are replaced by 16 bytes of their SHA-256.
    """
    lasts = (F.col("end") > F.col("begin")).alias("lasts")
    start = F.struct(F.col("begin").alias("at"), F.lit(True).alias("starts"), lasts, F.lit(1).cast("long").alias("opens"), F.lit(None).cast("string").alias("dropoff_community_area"))
    end = F.struct(F.col("end").alias("at"), F.lit(False).alias("starts"), lasts, F.lit(-1).cast("long").alias("opens"), "dropoff_community_area")
    moments = rides.select(F.substring(F.unhex(F.sha2("taxi_id", 256)), 1, 16).alias("taxi"), F.explode(F.array(start, end)).alias("m"))
    return moments.select("taxi", F.floor(F.col("m.at") / 86400).alias("day"), "m.*")


def _other_days(moments: DataFrame) -> DataFrame:
    """At most two further moments for each day of a taxi, whose ``lasts`` is NULL.

    One before the day opens the trips that earlier days left open; one after it is the next start on a later day.
    """
    days = moments.groupBy("taxi", "day").agg(F.sum("opens").alias("opens"), F.min(F.when(F.col("starts"), F.col("at"))).alias("first"))
    taxi = Window.partitionBy("taxi")
    past, coming = (taxi.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("day"), F.desc("day")))
    days = days.select("taxi", "day", F.sum("opens").over(past).alias("open"), F.min("first").over(coming).alias("next"))
    sides = F.array(F.struct((F.col("day") * 86400 - 1).alias("at"), F.lit(False).alias("starts"), F.col("open").alias("opens")),
                    F.struct(F.col("next").alias("at"), F.lit(True).alias("starts"), F.lit(1).cast("long").alias("opens")))
    return (days.select("taxi", "day", F.explode(sides).alias("m")).select("taxi", "day", "m.*").where("at is not null and opens != 0")
            .withColumns({"lasts": F.lit(None).cast("boolean"), "dropoff_community_area": F.lit(None).cast("string")}))


def waits_after_dropoff(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Dropoffs, waits of at most ``PAUSE`` and their mean, per named area and hour of the dropoff.

    Every trip is looked at when it starts and when it ends.  While another trip of the taxi covers
    a trip's end, nobody waits.  Moments are compared within one day of a taxi, which also gets what its other
    days add: how many trips are still open before it and the next start after it.  So a taxi id that stands in
    very many rows is spread over its days.
    """
    moments = _moments(taxi_rides(trips))
    moments = moments.unionByName(_other_days(moments))
    day = Window.partitionBy("taxi", "day")
    before, now = day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1), day.orderBy("at").rangeBetween(0, 0)
    later = day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = moments.select(
        "*", F.coalesce(F.sum("opens").over(before), F.lit(0)).alias("open"), F.count_if(~F.col("starts") & F.col("lasts")).over(now).alias("closing"),
        F.max(F.col("starts") & F.col("lasts")).over(now).alias("goes_on"), F.min(F.when(F.col("starts"), F.col("at"))).over(later).alias("next"))
    free = ~F.col("starts") & F.col("lasts").isNotNull() & (F.col("open") == F.col("closing"))
    wait = F.when(F.col("goes_on"), F.lit(0)).otherwise(F.col("next") - F.col("at"))
    waits = seen.where(free).select("dropoff_community_area", hour_label(F.floor(F.pmod("at", F.lit(86400)) / 3600)).alias("hour"), wait.alias("wait"))
    names = areas.select(F.col("area_num").alias("dropoff_community_area"), F.col("area_name").alias("dropoff_area"))
    short = F.col("wait") <= PAUSE
    per_area = waits.groupBy("dropoff_community_area", "hour").agg(
        F.count(F.lit(1)).alias("dropoffs"), F.count_if(short).alias("waits"), F.sum(F.when(short, F.col("wait"))).alias("total"))
    return (per_area.join(names, "dropoff_community_area").groupBy("dropoff_area", "hour")
            .agg(*[F.sum(c).alias(c) for c in ("dropoffs", "waits", "total")])
            .select("dropoff_area", "hour", "dropoffs", "waits", F.when(F.col("waits") > 0, F.col("total") / F.col("waits")).alias("avg_wait_seconds")))
