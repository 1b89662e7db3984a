"""Readers for the raw inputs, always with fixed schemas.

Exports come either as CSV files (every column text, bound by position,
one header line) or as columnar files (bound by name).  Schemas are never
inferred, so a stray value cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregauge import schemas as S


def _read(spark: SparkSession, path: str | list[str], fmt: str, columnar_schema, text_columns, header: bool = True):
    if fmt == "csv":
        # Exports quote with double quotes and escape a quote by doubling it.
        return (spark.read.schema(S.raw_text_schema(text_columns))
                .option("header", header).option("mode", "PERMISSIVE")
                .option("quote", '"').option("escape", '"')
                .csv(path))
    return spark.read.schema(columnar_schema).format(fmt).load(path)


def read_rideshare(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Raw rideshare trips, 21 columns."""
    return _read(spark, path, fmt, S.RIDESHARE_RAW, S.RIDESHARE_COLUMNS)


def read_taxi(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Raw taxi trips, 23 columns."""
    return _read(spark, path, fmt, S.TAXI_RAW, S.TAXI_COLUMNS)


def read_transit(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily bus and rail ridership, 5 columns."""
    return _read(spark, path, fmt, S.TRANSIT_SCHEMA, S.TRANSIT_COLUMNS)


def read_covid(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily case, death and hospitalization counts, 58 columns."""
    return _read(spark, path, fmt, S.COVID_SCHEMA, S.COVID_COLUMNS)


def read_areas(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = False) -> DataFrame:
    """The area name and number lookup.  CSV lookups have no header by default."""
    return _read(spark, path, fmt, S.AREA_SCHEMA, ["area_name", "area_num"], header=header)


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ride submissions from the web form."""
    return spark.read.schema(S.SUBMISSION_SCHEMA).format(fmt).load(path)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ride-report messages as stored: offset, arrival time, JSON value."""
    return spark.read.schema(S.MESSAGE_SCHEMA).format(fmt).load(path)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Logged requests for the 24-hour route report."""
    return spark.read.schema(S.REQUEST_SCHEMA).format(fmt).load(path)


class InputFolder:
    """A folder holding one file or directory per input, named after the table."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet", fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def rideshare(self) -> DataFrame:
        return read_rideshare(self.spark, self.path("rideshare_trips"), self.fmt)

    def taxi(self) -> DataFrame:
        return read_taxi(self.spark, self.path("taxi_trips"), self.fmt)

    def transit(self) -> DataFrame:
        return read_transit(self.spark, self.path("transit_ridership"), self.fmt)

    def covid(self) -> DataFrame:
        return read_covid(self.spark, self.path("covid_daily"), self.fmt)

    def areas(self) -> DataFrame:
        return read_areas(self.spark, self.path("community_areas"), self.fmt)

    def submissions(self) -> DataFrame:
        return read_submissions(self.spark, self.path("ride_submissions"), self.fmt)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("ride_reports"), self.fmt)

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("report_requests"), self.fmt)
