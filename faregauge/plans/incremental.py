"""Keeping the serving table current as new trip files arrive.

New trip files are typed in one pass and stored by the year and month of their start time.  A refresh then
recomputes hourly and monthly totals for the touched months only, from all trips stored so far (so each day's
floor covers all of that day's trips).  The new months and the record of the loaded files become visible
together, in one step: an interrupted refresh leaves no trace, and files that are recorded are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregauge import schemas as S
from faregauge.functions.timeparts import time_parts
from faregauge.operators import hourly, ingest, monthly
from faregauge.sources import tables
from faregauge.streaming import files
from faregauge.streaming.upsert import ServingStore

KINDS = {"rideshare": (tables.read_rideshare, ingest.rideshare_master, hourly.rideshare_hourly, S.RIDESHARE_RAW),
         "taxi": (tables.read_taxi, ingest.taxi_master, hourly.taxi_hourly, S.TAXI_RAW)}
FILES = "ridetype string, path string"
PARTITIONS = ["refresh", "start_year", "start_month"]


class IncrementalServing:
    """A serving table under ``root`` that grows by trip files."""

    def __init__(self, spark: SparkSession, root: str, areas: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.areas = areas
        self.store = ServingStore(spark, f"{self.root}/serving")

    def _refreshes(self) -> list[str]:
        """The finished refreshes; whatever another one has written doesn't count."""
        return self.store.manifest.read()[1].get("refreshes", [])

    def loaded(self) -> DataFrame:
        """The trip files recorded so far."""
        paths = [f"{self.root}/files/refresh={r}" for r in self._refreshes()]
        return self.spark.read.schema(FILES).parquet(*paths) if paths else self.spark.createDataFrame([], FILES)

    def _trips(self, ridetype: str, refreshes: list[str]) -> DataFrame:
        _, master, _, raw = KINDS[ridetype]
        fields = master(self.spark.createDataFrame([], raw)).schema.fields
        schema = T.StructType(fields + [T.StructField(c, T.StringType()) for c in PARTITIONS])
        folder = f"{self.root}/trips/ridetype={ridetype}"
        if not files.exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(folder).where(F.col("refresh").isin(refreshes))

    def _store_trips(self, ridetype: str, paths: list[str], fmt: str, refresh: str) -> set[tuple[str, str]]:
        """Types new trips into folders by month, in one job; returns the months."""
        read, master, _, _ = KINDS[ridetype]
        parts = time_parts(F.col("start_time"))
        typed = master(read(self.spark, paths, fmt)).withColumns({"start_year": parts["year"], "start_month": parts["month_num"]})
        folder = f"{self.root}/trips/ridetype={ridetype}/refresh={refresh}"
        # Few files for each month, but a month with very many trips is split over several tasks.
        typed.hint("rebalance", "start_year", "start_month").write.partitionBy("start_year", "start_month").parquet(folder)
        years = [y for y in files.child_names(self.spark, folder) if y.startswith("start_year=") and "__HIVE" not in y]
        return {(y.split("=", 1)[1], m.split("=", 1)[1]) for y in years
                for m in files.child_names(self.spark, f"{folder}/{y}") if m.startswith("start_month=")}

    def load(self, rideshare_files: list[str] = (), taxi_files: list[str] = (), fmt: str = "parquet") -> DataFrame:
        """Adds new trip files and replaces the serving months they touch."""
        given = self.spark.createDataFrame([("rideshare", p) for p in rideshare_files] + [("taxi", p) for p in taxi_files], FILES)
        new = given.distinct().join(self.loaded(), ["ridetype", "path"], "left_anti").collect()
        if not new:
            return self.store.read()
        refresh, months = uuid.uuid4().hex, set()
        for kind in KINDS:
            if paths := [r["path"] for r in new if r["ridetype"] == kind]:
                months |= self._store_trips(kind, paths, fmt, refresh)
        self.spark.createDataFrame(new, FILES).write.parquet(f"{self.root}/files/refresh={refresh}")
        refreshes = [*self._refreshes(), refresh]
        return self.store.replace(self._totals(refreshes, months), refreshes=refreshes)

    def _totals(self, refreshes: list[str], months: set[tuple[str, str]]) -> DataFrame:
        """Serving rows of the given months from the trips of all given refreshes."""
        wanted = F.lit(False)
        for y, m in sorted(months):
            wanted = wanted | ((F.col("start_year") == y) & (F.col("start_month") == m))
        parts = [totals(self._trips(kind, refreshes).where(wanted).drop(*PARTITIONS)) for kind, (_, _, totals, _) in KINDS.items()]
        return monthly.serving_rows(monthly.monthly_long(hourly.stack_ridetypes(*parts), self.areas))
