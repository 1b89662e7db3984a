"""The command line runs the route report over a folder of inputs."""

from faregauge.__main__ import main


def test_report_command_prints_24_hours(spark, data_dir, capsys):
    main(["report", str(data_dir / "sf0.001"), "--year", "2019", "--month", "December", "--daytype", "Weekday",
          "--pickup", "Fairhaven Park", "--dropoff", "Verdant Reach"])
    out = capsys.readouterr().out
    assert "price_per_mile_rs" in out and "|12AM|" in out.replace(" ", "") and "|11PM|" in out.replace(" ", "")


def test_refresh_command_loads_files(spark, data_dir, tmp_path, capsys):
    folder = data_dir / "sf0.001"
    main(["refresh", str(tmp_path / "store"), str(folder / "community_areas.parquet"),
          "--rideshare", str(folder / "rideshare_trips.parquet"), "--taxi", str(folder / "taxi_trips.parquet")])
    first = capsys.readouterr().out
    main(["refresh", str(tmp_path / "store"), str(folder / "community_areas.parquet"),
          "--rideshare", str(folder / "rideshare_trips.parquet")])
    assert first.startswith("serving rows: ") and capsys.readouterr().out == first
