"""A small worked example from CSV exports to the formatted route report.

Areas: Hyde Park is 41, Loop is 32.  4 January 2020 is a Saturday; the 6th
and 7th are weekdays.  The trips are made up for the test.
"""

import csv
from collections import Counter

import pytest

from faregauge import schemas as S
from faregauge.plans.batch_layer import BatchLayer
from faregauge.sources.tables import InputFolder

# id, type, start_time, seconds, miles, pickup, dropoff, fare, tip, additional, total, shared
TRIPS = [
    (1, "rideshare", "01/06/2020 08:15:00 AM", "600", "2.55", "41", "32", "10.00", "1.00", "2.50", "13.50", "true"),
    (2, "rideshare", "01/06/2020 08:45:00 AM", "900", "3.54", "41", "32", "12.50", "0.00", "2.50", "15.00", "false"),
    (3, "rideshare", "01/07/2020 08:00:00 AM", "300", "1.09", "41", "32", "5.00", "2.00", "2.50", "9.50", "TRUE"),
    (4, "taxi", "01/06/2020 08:30:00 AM", "720", "3.00", "41", "32", "9.95", "0.00", "0.00", "9.95", ""),
    (5, "taxi", "01/06/2020 12:00:00 AM", "60", "0.00", "41", "32", "3.25", "0.00", "0.00", "3.25", ""),
    (6, "rideshare", "01/06/2020 12:00:00 PM", "120", "2.00", "41", "32", "2.01", "0.00", "0.00", "2.01", "false"),
    (7, "taxi", "01/04/2020 08:00:00 AM", "600", "2.00", "41", "32", "8.00", "1.00", "0.00", "9.00", ""),
    (8, "taxi", "01/06/2020 08:00:00 AM", "600", "2.00", "", "32", "8.00", "1.00", "0.00", "9.00", ""),
    (9, "taxi", "01/06/2020 08:00:00 AM", "600", "2.00", "99", "32", "8.00", "1.00", "0.00", "9.00", ""),
    (10, "taxi", "01/06/2020 08:00:00 AM", "", "2.00", "41", "32", "8.00", "1.00", "0.00", "9.00", ""),
    (11, "taxi", "13/45/2020 08:00:00 AM", "600", "2.00", "41", "32", "8.00", "1.00", "0.00", "9.00", ""),
]


def _write_csv(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(columns)
        for r in rows:
            w.writerow([r.get(c, "") for c in columns])


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    rideshare, taxi = [], []
    for (i, kind, start, secs, miles, pu, do, fare, tip, extra, total, shared) in TRIPS:
        row = {"trip_id": str(i), "start_time": start, "duration_seconds": secs, "distance_miles": miles,
               "pickup_community_area": pu, "dropoff_community_area": do, "fare": fare, "tip": tip,
               "additional_charges": extra, "trip_total": total}
        if kind == "rideshare":
            rideshare.append({**row, "shared_trip_authorized": shared})
        else:
            taxi.append(row)
    _write_csv(folder / "rideshare_trips.csv", S.RIDESHARE_COLUMNS, rideshare)
    _write_csv(folder / "taxi_trips.csv", S.TAXI_COLUMNS, taxi)
    # The lookup has no header line, as the exported file does.
    (folder / "community_areas.csv").write_text("Hyde Park,41\r\nLoop,32\r\n", encoding="utf-8")
    inputs = InputFolder(spark, str(folder), suffix=".csv", fmt="csv")
    built = BatchLayer(spark, inputs, str(tmp_path_factory.mktemp("batch")))
    built.rebuild()
    return built


def test_serving_table(layer):
    rows = {r["key"]: tuple(r[c] for c in S.SERVING_COUNTERS) for r in layer.serving().collect()}
    assert rows == {
        "2020:January:Weekday:Hyde Park:Loop:08AM:rideshare": (1800, 70, 300, 750, 3800, 3),
        "2020:January:Weekday:Hyde Park:Loop:08AM:taxi": (720, 30, 0, 0, 995, 1),
        "2020:January:Weekday:Hyde Park:Loop:12AM:taxi": (60, 0, 0, 0, 325, 1),
        "2020:January:Weekday:Hyde Park:Loop:12PM:rideshare": (120, 20, 0, 0, 201, 1),
        "2020:January:Weekend:Hyde Park:Loop:08AM:taxi": (600, 20, 100, 0, 900, 1),
    }


def test_incomplete_and_unreadable_trips(layer):
    taxi_ids = {r["trip_id"] for r in layer.taxi_master().collect()}
    assert "10" not in taxi_ids and "11" in taxi_ids
    audit = layer.null_keys().collect()
    assert [(r["pickup_area"], r["ridetype"], r["num_rides"]) for r in audit] == [("Hyde Park", "taxi", 1)]
    lists = [r["label"] for r in layer.month_list().collect()]
    assert lists == ["January 2020"]


def test_rebuild_twice_leaves_outputs_unchanged(layer):
    before = {name: Counter(map(tuple, df.collect())) for name, df in
              [("serving", layer.serving()), ("wide", layer.wide()), ("months", layer.month_list()),
               ("areas", layer.all_area_list()), ("rideshare", layer.rideshare_master())]}
    layer.rebuild()
    after = {name: Counter(map(tuple, df.collect())) for name, df in
             [("serving", layer.serving()), ("wide", layer.wide()), ("months", layer.month_list()),
              ("areas", layer.all_area_list()), ("rideshare", layer.rideshare_master())]}
    assert before == after
