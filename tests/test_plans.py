"""Physical plans: pruning and pushdown where they matter, no slow operators anywhere."""

import contextlib
import io
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from faregauge.operators.hourly import taxi_hourly
from faregauge.plans import audit_jobs, batch_jobs, published_jobs, report_jobs
from faregauge.schemas import SERVING_SCHEMA
from faregauge.sources.storage import clustered_serving
from helpers import bag

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_route_lookup_prunes_partitions_and_pushes_filters(spark, folder):
    text = plan_text(report_jobs.route_slice(spark, folder))
    assert "PartitionFilters: [isnotnull(year" in text and "(month" in text
    assert "PushedFilters" in text and "EqualTo(pickup_area,Fairhaven Park)" in text


def test_hourly_scan_reads_only_needed_columns(spark, folder):
    from faregauge.operators.hourly import rideshare_hourly
    text = plan_text(rideshare_hourly(batch_jobs.rideshare_ingest(spark, folder)))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "pickup_centroid_location" not in read_schema and "end_time" not in read_schema


@pytest.mark.parametrize("job", [
    batch_jobs.hourly_route_comparison, published_jobs.monthly_route_comparison, batch_jobs.serving_table_build,
    batch_jobs.transit_hourly_comparison, report_jobs.route_report, report_jobs.all_route_reports,
    report_jobs.requested_route_reports, report_jobs.report_request_validation, report_jobs.cheaper_ride_type,
    report_jobs.weekday_weekend_gap, report_jobs.busiest_routes_topk, report_jobs.daily_rides_vs_transit,
    report_jobs.pool_share_by_route, audit_jobs.trip_id_duplicates, audit_jobs.dropped_trip_audit,
    audit_jobs.unknown_area_audit, audit_jobs.serving_reconciliation, audit_jobs.trip_price_quantiles,
    audit_jobs.trip_total_model,
], ids=lambda j: j.__name__)
def test_no_slow_operators(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert not [op for op in FORBIDDEN if op in text]


def test_top_routes_limit_before_shuffle(spark, folder):
    text = plan_text(report_jobs.busiest_routes_topk(spark, folder))
    assert "WindowGroupLimit" in text


def test_hourly_groups_carry_only_the_date(spark):
    trips = spark.createDataFrame(
        [("01/06/2020 08:15:00 AM", "8", "3", 60, Decimal("1.25"), *[Decimal("2.50")] * 4), ("13/45/2020", "8", "3", 60, None, *[None] * 4)],
        "start_time string, pickup_community_area string, dropoff_community_area string, duration_seconds long, distance_miles decimal(18,6), "
        "fare decimal(12,2), tip decimal(12,2), additional_charges decimal(12,2), trip_total decimal(12,2)")
    totals = taxi_hourly(trips)
    assert bag(totals.collect()) == Counter([("2020", "01", date(2020, 1, 6), 2, "08AM", "8", "3", 60, 12, 250, 250, 250, 250, 1, "taxi"),
                                             (None, None, None, None, None, "8", "3", 60, *[None] * 5, 1, "taxi")])
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.search(r"Aggregate \[([^\]]*)\]", plan).group(1).split(", ")) == 4  # date, hour and both areas


def test_serving_rows_move_without_their_key(spark):
    row = ("2020:January:Weekday:A:B:08AM:taxi", "2020", "January", "Weekday", "A", "B", "08AM", "taxi", 1, 2, 3, 4, 5, 6)
    rows = clustered_serving(spark.createDataFrame([row, (None, None, *row[2:])], SERVING_SCHEMA))
    assert [tuple(r) for r in rows.collect()] == [row]
    moved = rows._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1].splitlines()[1]
    assert "ridetype#" in moved and "key#" not in moved
