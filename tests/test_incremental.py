"""Incremental refresh: untouched months keep their files; the result equals a full build."""

import glob
import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from faregauge.functions.calendar import MONTH_NAMES
from faregauge.operators import hourly, ingest, monthly
from faregauge.plans.incremental import IncrementalServing
from faregauge.sources.tables import InputFolder, read_rideshare, read_taxi
from faregauge.streaming.upsert import month_folder


def _other_months(store):
    """Files of the months outside 2020, with their times of change."""
    months = store.store.manifest.read()[1]["months"]
    late = {month_folder("2020", m) for m in MONTH_NAMES}
    return {f: os.stat(f).st_mtime_ns for k, path in months.items() if k not in late for f in glob.glob(f"{path}/*.parquet")}


def test_refresh_touches_only_new_months(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.001"
    sets = {}
    for kind in ("rideshare", "taxi"):
        table = pq.read_table(str(folder / f"{kind}_trips.parquet"))
        is_2020 = pc.fill_null(pc.match_substring(table.column("start_time"), "/2020 "), False)
        for label, mask in (("early", pc.invert(is_2020)), ("late", is_2020)):
            path = tmp_path / f"{kind}-{label}.parquet"
            pq.write_table(table.filter(mask), str(path))
            sets[(kind, label)] = str(path)
    store = IncrementalServing(spark, str(tmp_path / "store"), InputFolder(spark, str(folder)).areas())
    store.load([sets[("rideshare", "early")]], [sets[("taxi", "early")]])
    before = _other_months(store)
    got = store.load([sets[("rideshare", "late")]], [sets[("taxi", "late")]]).collect()
    assert before and before == _other_months(store)

    inputs = InputFolder(spark, str(folder))
    rideshare = ingest.rideshare_master(read_rideshare(spark, str(folder / "rideshare_trips.parquet")))
    taxi = ingest.taxi_master(read_taxi(spark, str(folder / "taxi_trips.parquet")))
    stacked = hourly.stack_ridetypes(hourly.rideshare_hourly(rideshare), hourly.taxi_hourly(taxi))
    full = monthly.serving_rows(monthly.monthly_long(stacked, inputs.areas())).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, full))
    again = store.load([sets[("rideshare", "late")]], [sets[("taxi", "late")]]).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, full))


def test_an_interrupted_refresh_leaves_no_trace(spark, data_dir, tmp_path, monkeypatch):
    """The process ends after everything is written but before it is published; then other files are loaded."""
    folder = data_dir / "sf0.001"
    table = pq.read_table(str(folder / "taxi_trips.parquet"))
    paths = [str(tmp_path / f"{k}.parquet") for k in range(3)]
    for k, path in enumerate(paths):
        pq.write_table(table.slice(k * (len(table) // 3), len(table) if k == 2 else len(table) // 3), path)
    areas = InputFolder(spark, str(folder)).areas()
    store = IncrementalServing(spark, str(tmp_path / "store"), areas)
    opened = store.load(taxi_files=paths[:1])
    rides = Counter(map(tuple, opened.collect()))
    with monkeypatch.context() as broken:
        broken.setattr(store.store.manifest, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(taxi_files=paths[1:2])
    assert Counter(map(tuple, store.store.read().collect())) == rides
    got = store.load(taxi_files=paths[2:])
    plain = IncrementalServing(spark, str(tmp_path / "plain"), areas).load(taxi_files=[paths[0], paths[2]])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect())) != rides
    assert Counter(map(tuple, opened.collect())) == rides  # a reader finishes on what it opened
