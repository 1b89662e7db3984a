"""Rejected reports that are mended and counted, and exported months that replace streamed rides."""

import json
import re
from datetime import datetime
from decimal import ROUND_FLOOR, Decimal

import pytest

from faregauge import schemas as S
from faregauge.operators.messages import decode_reports, rejected_reports
from faregauge.plans import stream_jobs
from faregauge.sources.tables import read_messages
from helpers import bag

AT = datetime(2020, 11, 3, 0, 30)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DEFAULTS = {"duration_seconds": 60, "miles_tenths": 10, "tip_cents": 100, "trip_total_cents": 100}
# A made-up report of the hour in which it arrives.
REPORT = {"ridetype": "taxi", "pickup_community_area": "Loop", "dropoff_community_area": "Uptown", "year": "2020", "month": "November",
          "hour": "12AM", "daytype": "Weekday", "duration_seconds": 600, "miles_tenths": 31, "tip_cents": 0, "trip_total_cents": 1250}


def plain_mending(value, at, reason):
    """Outcome and report of a rejected message, in plain Python."""
    if reason == "malformed":
        return "lost", None
    sent = json.loads(value, parse_float=Decimal, parse_int=Decimal)
    if any(not isinstance(sent.get(f), str) for f in S.REPORT_TEXT_FIELDS if f not in ("year", "month", "hour")):
        return "lost", None
    arrival = {"year": str(at.year), "month": at.strftime("%B"), "hour": at.strftime("%I%p")}
    given = {f: isinstance(sent.get(f), str) for f in arrival}
    if not all(given.values()) and any(given[f] and sent[f] != arrival[f] for f in arrival):
        return "lost", None
    out = [sent[f] if given.get(f, True) else arrival[f] for f in S.REPORT_TEXT_FIELDS]
    for f in S.REPORT_NUMBER_FIELDS:
        v = sent.get(f)
        if isinstance(v, str):
            v = Decimal(v.strip()) if NUMBER.fullmatch(v.strip()) else None
        v = int((v + Decimal("0.5")).to_integral_value(ROUND_FLOOR)) if isinstance(v, Decimal) else None
        out.append(v if v is not None and -2**63 <= v < 2**63 else DEFAULTS[f])
    return "mended", tuple(out)


def changed(**fields):
    return json.dumps({k: v for k, v in (REPORT | fields).items() if v != "left out"})


# Made-up faults of senders.
FAULTY = [None, "", "{oops", "[]", changed(hour="left out"), changed(hour=None), changed(hour=0), changed(year=2020, hour="01AM"),
          changed(month=["November"], year=None, hour=None), changed(hour=None, month="October"), changed(ridetype=None), changed(daytype=3),
          changed(pickup_community_area="left out"), changed(extra=1, hour="08PM"), changed(extra=None, ridetype=" Taxi "),
          changed(tip_cents=2.5), changed(tip_cents=-2.5), changed(tip_cents=" 2.49 "), changed(tip_cents="1e2x"), changed(tip_cents="NaN"),
          changed(tip_cents=True), changed(tip_cents={"a": 1}), changed(tip_cents=None), changed(duration_seconds="left out"),
          changed(miles_tenths=2**63), changed(miles_tenths="-9223372036854775808.5"), changed(trip_total_cents=1e300), changed(duration_seconds=[5]),
          changed(tip_cents="@").replace('"@"', "1.5e1"), changed(tip_cents="@").replace('"@"', "9007199254740993.0"), changed(tip_cents="12,5")]


def assert_mended(rows, expected_rows):
    assert len(rows) == expected_rows > 0
    for r in rows:
        outcome, report = plain_mending(r["value"], r["arrival_ts"], r["reject_reason"])
        assert (r["outcome"], tuple(r[f] for f in S.REPORT_FIELDS)) == (outcome, report or (None,) * 11), r["value"]


def test_replay_job_covers_exactly_the_rejected(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rejected = rejected_reports(decode_reports(read_messages(spark, f"{folder}/ride_reports.parquet")))
    replayed = stream_jobs.rejected_report_replay(spark, folder)
    assert replayed.columns == ["msg_offset", "reject_reason", "outcome", *S.REPORT_FIELDS]
    assert bag(replayed.select("msg_offset", "reject_reason").collect()) == bag(rejected.select("msg_offset", "reject_reason").collect())


def exported(spark, month, ridetype, rides, hour="12AM"):
    parts = ("2020", month, "Weekday", "Loop", "Uptown", hour, ridetype)
    return spark.createDataFrame([(":".join(parts), *parts, 1, 2, 3, 4, 5, rides)], S.SERVING_SCHEMA)
