"""CSV loaders for ridership and case counts, and master tables in ORC."""

from faregauge import schemas as S
from faregauge.operators.ingest import covid_master, transit_master
from faregauge.sources.storage import read_master, write_master
from faregauge.sources.tables import read_covid, read_transit


def test_transit_csv_typing_and_drops(spark, tmp_path):
    # Ridership rows made up for the test: a repeat, a blank count, a missing date.
    path = tmp_path / "transit.csv"
    path.write_text("service_date,day_type,bus_count,rail_count,total_count\n"
                    "01/02/2018,W,767638,680387,1448025\n"
                    "01/02/2018,W,767638,680387,1448025\n"
                    "01/03/2018,W,816513,,\n"
                    ",U,1,2,3\n"
                    "01/04/2018,W, 10 ,20,\n", encoding="utf-8")
    rows = transit_master(read_transit(spark, str(path), "csv")).collect()
    assert [tuple(r) for r in rows] == [("01/02/2018", "W", 767638, 680387, 1448025),
                                        ("01/02/2018", "W", 767638, 680387, 1448025),
                                        ("01/04/2018", "W", 10, 20, None)]


def test_covid_csv_keeps_58_columns(spark, tmp_path):
    # Count rows made up for the test: one complete day, one without total cases.
    header = ",".join(S.COVID_COLUMNS)
    full = ",".join(["12/31/2020"] + [str(i) for i in range(57)])
    no_total = ",".join(["12/30/2020", ""] + ["1"] * 56)
    path = tmp_path / "covid.csv"
    path.write_text(f"{header}\n{full}\n{no_total}\n", encoding="utf-8")
    df = covid_master(read_covid(spark, str(path), "csv"))
    assert df.columns == S.COVID_COLUMNS
    rows = df.collect()
    assert len(rows) == 1 and rows[0]["service_date"] == "12/31/2020" and rows[0]["hosp_unknown_race"] == 56


def test_master_round_trip_in_orc(spark, tmp_path):
    df = spark.createDataFrame([("01/02/2018", "W", 1, 2, 3)], S.TRANSIT_SCHEMA)
    write_master(df, str(tmp_path / "transit_orc"), "orc")
    write_master(df, str(tmp_path / "transit_orc"), "orc")
    back = read_master(spark, str(tmp_path / "transit_orc"), "orc")
    assert [tuple(r) for r in back.collect()] == [("01/02/2018", "W", 1, 2, 3)]


def test_areas_csv_with_quotes_and_bom(spark, tmp_path):
    from faregauge.sources.tables import read_areas

    # A lookup made up for the test: byte-order mark, CRLF line ends, a quoted name with a comma and a quote.
    path = tmp_path / "areas.csv"
    path.write_bytes('﻿Hyde Park,41\r\n"Loop, the ""Center""",32\r\nCafé Quarter,77\r\n'.encode("utf-8"))
    rows = [tuple(r) for r in read_areas(spark, str(path), "csv").collect()]
    assert rows == [("Hyde Park", "41"), ('Loop, the "Center"', "32"), ("Café Quarter", "77")]
