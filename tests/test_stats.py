"""Approximate and fitted summaries against exact brute-force answers."""

import math

import numpy as np
import pytest

from faregauge.functions.timeparts import valid_start
from faregauge.operators import ingest
from faregauge.operators.monthly import known_routes
from faregauge.operators.stats import approx_fleet_size, trip_price_quantiles, trip_total_model
from faregauge.sources.tables import InputFolder


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    inputs = InputFolder(spark, str(data_dir / "sf0.01"))
    rs = ingest.rideshare_master(inputs.rideshare()).cache()
    tx = ingest.taxi_master(inputs.taxi()).cache()
    return rs, tx, inputs.areas()


def test_quantiles_fall_within_rank_bounds(trips):
    rs, tx, areas = trips
    got = {(r["ridetype"], r["hour"]): r for r in trip_price_quantiles(rs, tx, areas).collect()}
    for ridetype, df in (("rideshare", rs), ("taxi", tx)):
        rows = known_routes(df, areas).filter(valid_start(df["start_time"])).filter("distance_miles > 0") \
            .filter("trip_total IS NOT NULL").select("start_time", "trip_total", "distance_miles").collect()
        groups = {}
        for r in rows:
            hour = r["start_time"][11:13] + r["start_time"][20:22]
            groups.setdefault(hour, []).append(float(r["trip_total"]) / float(r["distance_miles"]))
        for hour, xs in groups.items():
            xs.sort()
            n = len(xs)
            row = got[(ridetype, hour)]
            assert row["trips"] == n
            for q, lo, hi in (("p50", 0.49, 0.51), ("p90", 0.89, 0.91)):
                a = xs[min(max(math.ceil(lo * n), 1), n) - 1]
                b = xs[min(max(math.ceil(hi * n), 1), n) - 1]
                assert a - 1e-9 <= row[q] <= b + 1e-9, (ridetype, hour, q)


def test_fleet_size_within_five_percent(trips):
    _, tx, _ = trips
    got = approx_fleet_size(tx).collect()
    exact = {}
    for r in tx.filter(valid_start(tx["start_time"])).filter("taxi_id IS NOT NULL") \
            .select("start_time", "taxi_id").collect():
        exact.setdefault((r["start_time"][6:10], r["start_time"][0:2]), set()).add(r["taxi_id"])
    close = sum(abs(r["taxis"] - len(exact[(r["year"], r["month_num"])])) <= 0.05 * len(exact[(r["year"], r["month_num"])])
                for r in got)
    assert len(got) == len(exact) and close >= 0.95 * len(got)


def test_linear_model_matches_least_squares(trips):
    rs, tx, _ = trips
    got = {r["ridetype"]: r for r in trip_total_model(rs, tx).collect()}
    for ridetype, df in (("rideshare", rs), ("taxi", tx)):
        rows = df.filter("trip_total IS NOT NULL").select("distance_miles", "duration_seconds", "trip_total").collect()
        x = np.array([[1.0, float(r[0]), r[1] / 60.0] for r in rows])
        y = np.array([float(r[2]) for r in rows])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        r2 = 1 - np.sum((y - x @ coef) ** 2) / np.sum((y - y.mean()) ** 2)
        row = got[ridetype]
        assert row["trips"] == len(rows)
        assert row["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        assert row["per_mile"] == pytest.approx(coef[1], rel=1e-6, abs=1e-6)
        assert row["per_minute"] == pytest.approx(coef[2], rel=1e-6, abs=1e-6)
        assert row["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_collinear_inputs_give_nulls(spark):
    # Trips made up for the test: duration is exactly 60 x distance, so the fit is not unique.
    rows = [(f"{m}.0", str(m * 60), f"{5 + m}.00") for m in range(1, 6)]
    df = spark.createDataFrame(rows, "distance_miles string, duration_seconds string, trip_total string") \
        .selectExpr("CAST(distance_miles AS DECIMAL(18,6)) AS distance_miles",
                    "CAST(duration_seconds AS BIGINT) AS duration_seconds",
                    "CAST(trip_total AS DECIMAL(12,2)) AS trip_total")
    out = trip_total_model(df, df.limit(0)).collect()
    assert len(out) == 1 and out[0]["trips"] == 5
    assert out[0]["intercept"] is None and out[0]["r2"] is None
