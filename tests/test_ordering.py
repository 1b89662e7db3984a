"""Row order where it is part of the result: value lists and the 24-hour report."""

from faregauge.functions.calendar import MONTH_NAMES
from faregauge.plans import batch_jobs, report_jobs


def test_lists_are_ordered(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    months = [(r["year"], r["month"]) for r in batch_jobs.month_value_list(spark, folder).collect()]
    assert months == sorted(months, key=lambda ym: (ym[0], MONTH_NAMES.index(ym[1])))
    for job in (batch_jobs.pickup_area_list, batch_jobs.all_area_list):
        areas = [r["area"] for r in job(spark, folder).collect()]
        assert areas == sorted(areas) and len(set(areas)) == len(areas)
    assert any(not a.isascii() for a in areas)
    pickups = {r["area"] for r in batch_jobs.pickup_area_list(spark, folder).collect()}
    assert pickups <= set(areas)


def test_report_hours_in_clock_order(spark, data_dir):
    rows = report_jobs.route_report(spark, str(data_dir / "sf0.01")).collect()
    assert [r["hour"] for r in rows][:3] == ["12AM", "01AM", "02AM"]
    assert [r["hour"] for r in rows][11:14] == ["11AM", "12PM", "01PM"]
    assert [r["hour_of_day"] for r in rows] == list(range(24))
