"""Price and volume analyses over the serving counters and hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.functions.calendar import month_name
from faregauge.functions.measures import cents_ratio, floor_units, ratio_columns, rounded_cents
from faregauge.functions.timeparts import start_date, time_parts
from faregauge.operators.joins import bounded_broadcast
from faregauge.operators.monthly import with_area_names

# Days of ridership data are few (one row per calendar day); this bound lets
# the daily table be broadcast to every hourly row.
DAILY_ROW_LIMIT = 100_000


def _summed_prices(serving: DataFrame, by: list[str]) -> DataFrame:
    counters = ["duration_seconds", "miles_tenths", "tip_cents", "trip_total_cents", "num_rides"]
    summed = serving.groupBy(*by).agg(*[F.sum(c).alias(c) for c in counters])
    ratios = [expr.alias(name) for name, expr in ratio_columns("").items()]
    return summed.select(*by, *ratios, "num_rides")


def citywide_hourly_prices(serving: DataFrame) -> DataFrame:
    """Prices over all routes per period, day type, hour and ride type."""
    return _summed_prices(serving, ["year", "month", "daytype", "hour", "ridetype"])


def monthly_price_trend(serving: DataFrame) -> DataFrame:
    """Prices per period and ride type over all day types, routes and hours."""
    return _summed_prices(serving, ["year", "month", "ridetype"])


def od_matrix_monthly(serving: DataFrame) -> DataFrame:
    """Rides and spend between named areas per period and ride type."""
    return (serving.groupBy("year", "month", "ridetype", "pickup_area", "dropoff_area")
            .agg(F.sum("num_rides").alias("num_rides"), F.sum("trip_total_cents").alias("trip_total_cents")))


def busiest_routes_topk(serving: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named routes with the most rides per period, both ride types.

    Ties go to the smaller pickup, then dropoff name.  Spark applies the
    rank limit inside each task before the shuffle, so only ``k`` rows per
    period and task move.
    """
    per_route = (serving.groupBy("year", "month", "pickup_area", "dropoff_area")
                 .agg(F.sum("num_rides").alias("num_rides")))
    w = Window.partitionBy("year", "month").orderBy(
        F.col("num_rides").desc(), F.col("pickup_area").asc(), F.col("dropoff_area").asc())
    ranked = per_route.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        "year", "month", "rank", "pickup_area", "dropoff_area", "num_rides")


def cheaper_ride_type(serving: DataFrame) -> DataFrame:
    """Which ride type is cheaper per mile, per route, period and hour with both."""
    by = S.PERIOD_ROUTE + ["hour"]
    priced = serving.filter(F.col("trip_total_cents").isNotNull() & (F.col("miles_tenths") > 0))
    aggs = []
    for rt, sfx in S.RIDE_TYPES.items():
        for c in ("trip_total_cents", "miles_tenths"):
            aggs.append(F.sum(F.when(F.col("ridetype") == rt, F.col(c))).alias(f"{c}_{sfx}"))
    both = priced.groupBy(*by).agg(*aggs).filter(
        F.col("miles_tenths_rs").isNotNull() & F.col("miles_tenths_taxi").isNotNull())
    # Compare trip_total / miles exactly by cross-multiplying positive denominators.
    lhs = F.col("trip_total_cents_rs").cast("decimal(38,0)") * F.col("miles_tenths_taxi").cast("decimal(38,0)")
    rhs = F.col("trip_total_cents_taxi").cast("decimal(38,0)") * F.col("miles_tenths_rs").cast("decimal(38,0)")
    cheaper = F.when(lhs < rhs, "rideshare").when(lhs > rhs, "taxi").otherwise("tie")
    return both.select(
        *by,
        cents_ratio("trip_total_cents_rs", "miles_tenths_rs", 10).alias("price_per_mile_rs"),
        cents_ratio("trip_total_cents_taxi", "miles_tenths_taxi", 10).alias("price_per_mile_taxi"),
        cheaper.alias("cheaper"))


def weekday_weekend_gap(serving: DataFrame) -> DataFrame:
    """Weekend minus weekday price per ride, per route, month, hour and ride type."""
    by = ["year", "month", "pickup_area", "dropoff_area", "hour", "ridetype"]
    priced = serving.filter(F.col("trip_total_cents").isNotNull() & (F.col("num_rides") > 0))
    aggs = []
    for dt, sfx in (("Weekday", "wd"), ("Weekend", "we")):
        for c in ("trip_total_cents", "num_rides"):
            aggs.append(F.sum(F.when(F.col("daytype") == dt, F.col(c))).alias(f"{c}_{sfx}"))
    both = priced.groupBy(*by).agg(*aggs).filter(
        F.col("num_rides_wd").isNotNull() & F.col("num_rides_we").isNotNull())
    wd = rounded_cents("trip_total_cents_wd", "num_rides_wd")
    we = rounded_cents("trip_total_cents_we", "num_rides_we")
    return both.select(*by, (wd / 100).alias("price_per_ride_weekday"),
                       (we / 100).alias("price_per_ride_weekend"),
                       ((we - wd) / 100).alias("gap"))


def pool_share_by_route(rideshare_hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Share of rideshare trips that authorized pooling, per named route and month."""
    dated = rideshare_hourly.filter(F.col("year").isNotNull())
    named = with_area_names(dated, areas).withColumn("month", month_name(F.col("month_num")))
    out = (named.groupBy("year", "month", "pickup_area", "dropoff_area")
           .agg(F.sum("num_rides").alias("rides"), F.sum("rideshare_pool_authorized").alias("pooled")))
    return out.withColumn("pool_share", F.col("pooled") / F.col("rides"))


def daily_trip_counts(rideshare: DataFrame, taxi: DataFrame) -> DataFrame:
    """Trips per calendar date of a valid start time, per ride type."""
    rs = rideshare.select(start_date(F.col("start_time")).alias("service_date"), F.lit(1).alias("_rs"))
    tx = taxi.select(start_date(F.col("start_time")).alias("service_date"), F.lit(0).alias("_rs"))
    return (rs.unionByName(tx).filter(F.col("service_date").isNotNull())
            .groupBy("service_date")
            .agg(F.count_if(F.col("_rs") == 1).alias("rideshare_rides"),
                 F.count_if(F.col("_rs") == 0).alias("taxi_rides")))


def transit_by_date(transit: DataFrame) -> DataFrame:
    """One ridership row per date; identical repeats count once, differing ones give NULLs."""
    dated = transit.withColumn("service_date", F.try_to_date(F.col("service_date"), "MM/dd/yyyy"))
    dated = dated.filter(F.col("service_date").isNotNull()).distinct()
    values = ["day_type", "bus_count", "rail_count", "total_count"]
    grouped = dated.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("_versions"), *[F.first(c).alias(c) for c in values])
    return grouped.select("service_date", *[F.when(F.col("_versions") == 1, F.col(c)).alias(c) for c in values])


def daily_rides_vs_transit(rideshare: DataFrame, taxi: DataFrame, transit: DataFrame) -> DataFrame:
    """Daily trip counts per ride type next to the day's bus and rail ridership."""
    counts = daily_trip_counts(rideshare, taxi)
    days = transit_by_date(transit).select("service_date", "bus_count", "rail_count")
    out = counts.join(days, "service_date", "full_outer")
    return out.select(
        "service_date",
        F.coalesce("rideshare_rides", F.lit(0)).cast("long").alias("rideshare_rides"),
        F.coalesce("taxi_rides", F.lit(0)).cast("long").alias("taxi_rides"),
        "bus_count", "rail_count")


def daily_rides_vs_covid(rideshare: DataFrame, taxi: DataFrame, covid: DataFrame) -> DataFrame:
    """Each reported day's case count next to that day's trip counts."""
    counts = daily_trip_counts(rideshare, taxi)
    days = covid.select(F.try_to_date(F.col("service_date"), "MM/dd/yyyy").alias("service_date"),
                        "cases_total")
    out = days.join(counts, "service_date", "left")
    return out.select(
        "service_date", "cases_total",
        F.coalesce("rideshare_rides", F.lit(0)).cast("long").alias("rideshare_rides"),
        F.coalesce("taxi_rides", F.lit(0)).cast("long").alias("taxi_rides"))


def with_transit(compared: DataFrame, transit: DataFrame) -> DataFrame:
    """Adds the day's ridership to each hourly comparison row.

    The counts repeat on every hourly row of a day; never sum them.
    """
    days = bounded_broadcast(transit_by_date(transit), DAILY_ROW_LIMIT)
    return compared.join(days, "service_date", "left")


def _monthly_taxi_sums(taxi: DataFrame, by: str) -> DataFrame:
    parts = time_parts(F.col("start_time"))
    dated = taxi.filter(parts["year"].isNotNull() & F.col(by).isNotNull() & F.col("trip_total").isNotNull())
    return (dated.groupBy(parts["year"].alias("year"), parts["month_num"].alias("month_num"), F.col(by))
            .agg(F.count(F.lit(1)).alias("trips"),
                 floor_units(F.sum("distance_miles"), 10).alias("miles_tenths"),
                 floor_units(F.sum("tip"), 100).alias("tip_cents"),
                 floor_units(F.sum("trip_total"), 100).alias("trip_total_cents")))


def company_price_per_mile(taxi: DataFrame) -> DataFrame:
    """Monthly price per mile and tips per ride of each taxi company.

    Over typed taxi trips with a valid start time, a company and a trip
    total; sums are exact and floored once per company and month.
    """
    sums = _monthly_taxi_sums(taxi, "company")
    return sums.select("year", "month_num", "company", "trips", "miles_tenths", "trip_total_cents",
                       cents_ratio("trip_total_cents", "miles_tenths", 10).alias("price_per_mile"),
                       cents_ratio("tip_cents", "trips").alias("tips_per_ride"))


def payment_tip_rates(taxi: DataFrame) -> DataFrame:
    """Share of the trip total paid as tip, per payment type and month."""
    sums = _monthly_taxi_sums(taxi, "payment_type")
    share = F.when(F.col("trip_total_cents") != 0, F.col("tip_cents") / F.col("trip_total_cents"))
    return sums.select("year", "month_num", "payment_type", "trips", "tip_cents", "trip_total_cents",
                       share.alias("tip_share"))


def area_activity_monthly(serving: DataFrame) -> DataFrame:
    """Rides starting and ending in each named area, per period and ride type.

    Each serving row is emitted once for its pickup side and once for its
    dropoff side by a generator, then summed per area: one pass, no join.
    Areas seen on one side only count 0 on the other.
    """
    sides = serving.select("year", "month", "ridetype", "num_rides", F.explode(F.array(
        F.struct(F.lit("start").alias("side"), F.col("pickup_area").alias("area")),
        F.struct(F.lit("end").alias("side"), F.col("dropoff_area").alias("area")),
    )).alias("s")).select("year", "month", "ridetype", "num_rides", "s.side", "s.area")
    return (sides.groupBy("year", "month", "ridetype", "area")
            .agg(F.sum(F.when(F.col("side") == "start", F.col("num_rides")).otherwise(0)).alias("rides_started"),
                 F.sum(F.when(F.col("side") == "end", F.col("num_rides")).otherwise(0)).alias("rides_ended")))


def route_price_gap_trend(serving: DataFrame) -> DataFrame:
    """Monthly gap of rideshare minus taxi price per mile, per named route and hour.

    Both day types are summed; a month appears when both ride types have a
    trip total and positive miles there.  Prices are rounded to the cent as
    in the route report, and the gap is the difference of the rounded prices.
    """
    by = ["pickup_area", "dropoff_area", "hour", "year", "month"]
    priced = serving.filter(F.col("trip_total_cents").isNotNull() & (F.col("miles_tenths") > 0))
    aggs = []
    for rt, sfx in S.RIDE_TYPES.items():
        for c in ("trip_total_cents", "miles_tenths"):
            aggs.append(F.sum(F.when(F.col("ridetype") == rt, F.col(c))).alias(f"{c}_{sfx}"))
    both = priced.groupBy(*by).agg(*aggs).filter(
        F.col("miles_tenths_rs").isNotNull() & F.col("miles_tenths_taxi").isNotNull())
    rs = rounded_cents("trip_total_cents_rs", "miles_tenths_rs", 10)
    taxi = rounded_cents("trip_total_cents_taxi", "miles_tenths_taxi", 10)
    return both.select(*by, (rs / 100).alias("price_per_mile_rs"), (taxi / 100).alias("price_per_mile_taxi"),
                       ((rs - taxi) / 100).alias("gap"))


def like_for_like_prices(serving: DataFrame) -> DataFrame:
    """Each month's prices against a year earlier, on the routes and hours that both years have.

    ``price_ratio`` is what the matched rides cost over what as many rides would have cost at last year's price per
    ride, so a changed mix of trips doesn't pass for a price change.
    """
    slot = ["month", "daytype", "pickup_area", "dropoff_area", "hour", "ridetype"]
    priced = serving.filter(F.col("trip_total_cents").isNotNull()).select("year", *slot, "trip_total_cents", "num_rides")
    next_year = F.lpad((F.col("year").try_cast("int") + 1).cast("string"), 4, "0")
    earlier = priced.select(next_year.alias("year"), *slot, (F.col("trip_total_cents") / F.col("num_rides")).alias("price_before"))
    both = priced.join(earlier, ["year", *slot], "left")
    matched = F.col("price_before").isNotNull()
    sums = both.groupBy("year", "month", "ridetype").agg(
        F.sum("num_rides").alias("num_rides"), F.coalesce(F.sum(F.when(matched, F.col("num_rides"))), F.lit(0)).alias("matched_rides"),
        F.sum(F.when(matched, F.col("trip_total_cents"))).alias("now"), F.sum(F.col("num_rides") * F.col("price_before")).alias("before"))
    return sums.select("year", "month", "ridetype", "num_rides", "matched_rides", F.when(F.col("before") != 0, F.col("now") / F.col("before")).alias("price_ratio"))
