"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

TABLES = ["rideshare_trips", "taxi_trips", "community_areas", "transit_ridership", "covid_daily",
          "report_requests", "ride_submissions", "ride_reports"]


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in rows)


def duckdb_over(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(con, sql):
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same_rows(df, columns, rows):
    assert df.columns == columns
    got = bag(df.collect())
    want = bag(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


__all__ = ["assert_same_rows", "bag", "duckdb_over", "run_sql"]
