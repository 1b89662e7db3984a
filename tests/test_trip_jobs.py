"""Corrected trips feed a batch build; forecasts keep to the past; profiles match exact counts."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from faregauge.functions.timeparts import start_second
from faregauge.operators.forecast import hourly_rides, ride_forecast
from faregauge.operators.profile import column_profile
from faregauge.operators.shifts import taxi_shifts, waits_after_dropoff
from faregauge.operators.trips import (counted_once, differing_versions, repair_areas, repeated_ids, split_repeated, tract_areas,
                                       trip_versions, with_single_trips)
from faregauge.plans import trip_jobs
from faregauge.plans.batch_layer import batch_layer
from helpers import bag

TRIP = "taxi_id string, start_time string, duration_seconds long, trip_total decimal(12,2), dropoff_community_area string"


def trips_of(spark, rows):
    return spark.createDataFrame([(t, f"{at:%m/%d/%Y %I:%M:%S %p}", s, None, area) for t, at, s, area in rows], TRIP)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_differing_versions_are_listed(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", 2, "x"), ("a", 2, "y"), ("b", 5, "x"), ("c", None, None), ("c", None, "z")]
    versions = trip_versions(spark.createDataFrame(rows, "trip_id string, trip_total int, end_time string"))
    once = {r["trip_id"]: (r["trip_total"], r["end_time"], r["copies"], r["versions"]) for r in counted_once(versions).collect()}
    assert once == {"a": (2, "y", 4, 3), "b": (5, "x", 1, 1), "c": (None, "z", 2, 2)}
    assert Counter(r["trip_id"] for r in differing_versions(versions).collect()) == {"a": 3, "c": 2}


def test_only_trips_sent_again_are_compared(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", 2, "x"), ("b", 5, "x"), ("c", None, "z"), ("c", None, "z"), ("d", None, None)]
    trips = spark.createDataFrame(rows, "trip_id string, trip_total int, end_time string")
    single, several = split_repeated(trips, repeated_ids(trips))
    assert {r["trip_id"] for r in single.collect()} == {"b", "d"} and several.count() == 5
    once = with_single_trips(counted_once(trip_versions(several)), single)
    assert bag(once.collect()) == bag(counted_once(trip_versions(trips)).select(*once.columns).collect())


def test_areas_come_from_unanimous_tracts(spark):
    columns = "pickup_census_tract string, dropoff_census_tract string, pickup_community_area string, dropoff_community_area string"
    rows = [("t1", "t2", " 08", "9"), ("t1", "t2", None, " "), ("t2", "t3", "10", "7"), ("t3", None, "", "7"), (" ", " ", "5", None)]
    trips = spark.createDataFrame(rows, columns)
    tracts = tract_areas(trips)
    assert bag(tracts.collect()) == Counter([("t1", "8"), ("t3", "7")])  # t2 stands beside 9 and 10
    found = [tuple(r)[2:] for r in repair_areas(trips, tracts).collect()]
    assert Counter(found) == Counter([("8", "9", False), ("8", " ", False), ("10", "7", True), ("7", "7", False), ("5", None, True)])


def test_a_long_trip_holds_a_shift_together(spark):
    start = datetime(2020, 1, 6, 8)
    rows = [("long", start, 10 * 3600, "1"), ("long", start + timedelta(hours=1), 60, "1"), ("long", start + timedelta(hours=13), 60, "1"),
            ("exact", start, 3600, "1"), ("exact", start + timedelta(hours=5), 60, "1"), ("exact", start + timedelta(hours=9, seconds=61), 60, "1"),
            ("night", datetime(2020, 1, 6, 23, 50), 1800, "1"), ("night", datetime(2020, 1, 7, 0, 5), -60, "1"), (None, start, 60, "1")]
    shifts = taxi_shifts(trips_of(spark, rows)).collect()
    found = Counter((r["taxi_id"], r["shift_start"], r["shift_end"], r["trips"], r["ride_seconds"]) for r in shifts)
    assert found == Counter([("long", start, start + timedelta(hours=13, seconds=60), 3, 36120), ("exact", start, start + timedelta(hours=5, seconds=60), 2, 3660),
                             ("exact", start + timedelta(hours=9, seconds=61), start + timedelta(hours=9, seconds=121), 1, 60),
                             ("night", datetime(2020, 1, 6, 23, 50), datetime(2020, 1, 7, 0, 20), 2, 1800)])


def test_waits_match_plain_python(spark):
    rng, start = random.Random(6), datetime(2020, 1, 6)
    rows = [(rng.choice("ab"), start + timedelta(minutes=15 * rng.randrange(600)), 900 * rng.choice([0, 0, 1, 1, 2, 5, 30]), rng.choice(["1", "2", "3"])) for _ in range(300)]
    spans = [(t, at, at + timedelta(seconds=s), area) for t, at, s, area in rows]
    waits = {}
    for t, _, end, area in spans:
        own = [(b, e) for o, b, e, _ in spans if o == t]
        if area == "3" or any(b < end < e for b, e in own):
            continue
        later = [0] if any(b == end < e for b, e in own) else [(b - end).total_seconds() for b, _ in own if b > end]
        waits.setdefault((f"area {area}", f"{end:%I%p}"), []).append(min(later, default=math.inf))
    areas = spark.createDataFrame([("area 1", "1"), ("area 2", "2")], "area_name string, area_num string")
    found = {(r["dropoff_area"], r["hour"]): (r["dropoffs"], r["waits"], r["avg_wait_seconds"]) for r in waits_after_dropoff(trips_of(spark, rows), areas).collect()}
    short = {k: [w for w in v if w <= 4 * 3600] for k, v in waits.items()}
    assert found == {k: (len(v), len(short[k]), sum(short[k]) / len(short[k]) if short[k] else None) for k, v in waits.items()}


def test_waits_reach_over_days_but_compare_trips_within_one(spark):
    start = datetime(2020, 1, 6, 22)
    rows = [("a", start, 3 * 86400, "1"), ("a", start + timedelta(days=1), 600, "1"), ("a", start + timedelta(days=3, hours=3), 0, "1")]
    areas = spark.createDataFrame([("area 1", "1")], "area_name string, area_num string")
    waits = waits_after_dropoff(trips_of(spark, rows), areas)
    assert bag(waits.collect()) == Counter([("area 1", "10PM", 1, 1, 10800.0), ("area 1", "01AM", 1, 0, None)])
    plan = waits._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"\[taxi#\d+, day#\d+L?\], \[at#", plan) and not re.search(r"\[taxi\w*#\d+\], \[at#", plan)


def _root_mean_square(values):
    values = list(values)
    return math.sqrt(sum(v * v for v in values) / len(values))


def test_forecasts_beat_last_month_and_ignore_later_trips(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = trip_jobs.hourly_ride_forecast(spark, folder).collect()
    assert len(rows) == 1488 and all(r["forecast"] >= 0 for r in rows)
    layer = batch_layer(spark, folder)
    for kind in ("rideshare", "taxi"):
        counts = {(r["service_date"], r["hour_of_day"]): r["num_rides"] for r in hourly_rides(layer.master(kind), kind).collect()}
        own = [r for r in rows if r["ridetype"] == kind]
        assert all(r["num_rides"] == counts.get((r["service_date"], r["hour_of_day"]), 0) for r in own)
        before = _root_mean_square(counts.get((r["service_date"] - timedelta(days=35), r["hour_of_day"]), 0) - r["num_rides"] for r in own)
        assert _root_mean_square(r["forecast"] - r["num_rides"] for r in own) <= max(1, before)
    rides = hourly_rides(layer.taxi_master(), "taxi")
    first, last = date(2020, 6, 1), date(2020, 6, 7)
    assert bag(ride_forecast(rides, first, last).select("ridetype", "service_date", "hour_of_day", "forecast").collect()) == bag(
        ride_forecast(rides.where("service_date < date'2020-06-01'"), first, last).select("ridetype", "service_date", "hour_of_day", "forecast").collect())


def test_price_estimates_cover_every_route_within_the_allowed_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    layer = batch_layer(spark, folder)
    rows = {tuple(r)[:4]: r for r in trip_jobs.route_price_estimates(spark, folder).collect()}
    assert len(rows) == 2 * 24 * layer.areas().count() ** 2
    for kind in ("rideshare", "taxi"):
        trips = trip_jobs._named_trips(layer, kind).withColumn("at", start_second(F.col("start_time"))).where("trip_total is not null and at is not null").toPandas()
        trips = trips.assign(price=trips["trip_total"].astype(float))
        first = (date(2020, 12, 1) - date(1970, 1, 1)).days * 86400
        past, later = trips[trips["at"] < first], trips[(trips["at"] >= first) & (trips["at"] < first + 31 * 86400)]
        routes = past.groupby(["pickup_area", "dropoff_area"])["price"].agg(["count", "mean"])
        routes = routes[routes["count"] >= 100]["mean"].to_dict()
        estimates = [rows[kind, r.pickup_area, r.dropoff_area, r.at // 3600 % 24]["price_estimate"] for r in later.itertuples()]
        simple = [routes.get((r.pickup_area, r.dropoff_area), past["price"].mean()) for r in later.itertuples()]
        assert sum(r["past_rides"] for k, r in rows.items() if k[0] == kind) == len(past)
        assert _root_mean_square(later["price"] - estimates) <= 1.05 * _root_mean_square(later["price"] - simple)


def test_profile_matches_exact_counts(spark, folder):
    rows = trip_jobs.raw_export_profile(spark, folder).collect()
    assert len(rows) == 109
    con, close = duckdb.connect(), 0
    for r in rows:
        source = f"read_parquet('{folder}/{r['table_name']}.parquet')"
        text = f"CAST({r['column_name']} AS VARCHAR)"
        blank = f"typeof({r['column_name']}) = 'VARCHAR' AND regexp_full_match({text}, '\\s*')"
        want = con.execute(f"SELECT count(*), count(*) FILTER ({text} IS NULL), count(*) FILTER ({blank}), count(DISTINCT {text}) FROM {source}").fetchone()
        assert (r["row_count"], r["null_count"], r["blank_count"]) == want[:3]
        close += abs(r["distinct_count"] - want[3]) <= 0.05 * want[3]
    assert close >= 0.95 * len(rows)
    assert {r["column_name"] for r in rows if r["unreadable_count"]} <= {"start_time", "duration_seconds", "distance_miles"}


def test_profile_counts_what_typing_would_lose(spark):
    rows = [("01/06/2020 08:15:00 AM", "60", ""), ("13/45/2020 08:15:00 AM", "1,260", " \t"), ("", "NaN", "-"), (None, " 5 ", None)]
    found = column_profile(spark.createDataFrame(rows, "start_time string, duration_seconds string, company string"), "t", is_trips=True)
    assert [tuple(r)[3:] for r in found.collect()] == [(1, 1, 1, 3), (0, 0, 2, 4), (1, 2, 0, 3)]


def test_profile_of_an_empty_table(spark):
    rows = column_profile(spark.createDataFrame([], "a string, b long"), "t").collect()
    assert [tuple(r) for r in rows] == [("t", "a", 0, 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0, 0)]
