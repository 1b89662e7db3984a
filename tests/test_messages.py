"""Message decoding against a plain-Python decoder, row by row."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.operators.messages import decode_reports, encode_reports
from faregauge.sources.tables import read_messages

INTEGER = re.compile(r"[+-]?[0-9]+")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject(token):
    raise ValueError(token)


def _is_long(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -2**63 <= v < 2**63
    if isinstance(v, str) and INTEGER.fullmatch(v):
        return -2**63 <= int(v) < 2**63
    return False


def brute_force(value):
    if value is None or value == "":
        return "malformed", None
    try:
        obj = json.loads(value, object_pairs_hook=_no_duplicates, parse_constant=_reject)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(f) is None for f in S.REPORT_FIELDS):
        return "missing_field", None
    if any(not isinstance(obj[f], str) for f in S.REPORT_TEXT_FIELDS):
        return "bad_type", None
    if any(not _is_long(obj[f]) for f in S.REPORT_NUMBER_FIELDS):
        return "bad_type", None
    if set(obj) - set(S.REPORT_FIELDS):
        return "unknown_field", None
    return None, tuple([obj[f] for f in S.REPORT_TEXT_FIELDS] + [int(obj[f]) for f in S.REPORT_NUMBER_FIELDS])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_decoder(spark, data_dir, scale):
    path = str(data_dir / scale / "ride_reports.parquet")
    table = pq.read_table(path).to_pylist()
    want = {r["msg_offset"]: brute_force(r["value"]) for r in table}
    got = decode_reports(read_messages(spark, path)).collect()
    assert len(got) == len(table)
    for row in got:
        reason, fields = want[row["msg_offset"]]
        assert row["reject_reason"] == reason, (row["msg_offset"], reason, row)
        if fields is not None:
            assert tuple(row[f] for f in S.REPORT_FIELDS) == fields


def test_decode_edge_cases(spark):
    # Messages made up for the test, one per rule.
    good = dict(ridetype="taxi", pickup_community_area="A", dropoff_community_area="B", year="2020",
                month="May", hour="08AM", daytype="Weekday", duration_seconds=600, miles_tenths=20,
                tip_cents=100, trip_total_cents=1005)
    cases = {
        1: (json.dumps(good), None),
        2: ("{oops", "malformed"),
        3: ("", "malformed"),
        4: (None, "malformed"),
        5: ("[1, 2]", "malformed"),
        6: (json.dumps({k: v for k, v in good.items() if k != "hour"}), "missing_field"),
        7: (json.dumps({**good, "tip_cents": None}), "missing_field"),
        8: (json.dumps({**good, "tip_cents": "12"}), None),
        9: (json.dumps({**good, "tip_cents": 1.5}), "bad_type"),
        10: (json.dumps({**good, "year": 2020}), "bad_type"),
        11: (json.dumps({**good, "extra": 1}), "unknown_field"),
        12: (json.dumps({**good, "tip_cents": 2**64}), "bad_type"),
        13: (json.dumps({**good, "tip_cents": "-7"}), None),
    }
    df = spark.createDataFrame([(k, v) for k, (v, _) in cases.items()], "msg_offset long, value string")
    got = {r["msg_offset"]: r for r in decode_reports(df).collect()}
    for k, (_, reason) in cases.items():
        assert got[k]["reject_reason"] == reason, k
    assert got[8]["tip_cents"] == 12 and got[13]["tip_cents"] == -7
    assert got[1]["ridetype"] == "taxi" and got[1]["trip_total_cents"] == 1005


def test_encode_then_decode_round_trip(spark):
    rows = [("taxi", "Hyde", "Loop", "2020", "May", "12AM", "Weekend", 60, 0, 0, 325),
            ("rideshare", " padded ", "Café", "2019", "June", "11PM", "Weekday", -5, 7, 1, 2)]
    schema = ", ".join(f"{f} string" for f in S.REPORT_TEXT_FIELDS) + ", " + \
        ", ".join(f"{f} long" for f in S.REPORT_NUMBER_FIELDS)
    df = spark.createDataFrame(rows, schema)
    messages = df.select(F.monotonically_increasing_id().alias("msg_offset"), encode_reports().alias("value"))
    back = decode_reports(messages).select(*S.REPORT_FIELDS).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
