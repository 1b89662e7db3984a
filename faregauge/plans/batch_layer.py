"""The batch layer: raw exports to stored serving counters.

Each stage is written once and read back by the stages after it, which cuts
the lineage (a lost executor recomputes from the last written table, not
from the raw exports) and lets many reports share one build:

    raw trips -> typed masters -> hourly totals -> monthly long totals
              -> serving table (by year/month), wide comparison, value lists

Stages build on first use; ``rebuild`` overwrites every output, so running
it twice over the same input leaves the same files.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from faregauge.operators import hourly, ingest, monthly, trips
from faregauge.session import lasting_folder, new_job_folder
from faregauge.sources import storage
from faregauge.sources.tables import InputFolder
from faregauge.streaming import files

INPUT_TABLES = ["rideshare_trips", "taxi_trips", "community_areas", "transit_ridership", "covid_daily"]


class BatchLayer:
    """Stored batch outputs for one set of inputs, under ``root``."""

    def __init__(self, spark: SparkSession, inputs: InputFolder, root: str, store: str | None = None):
        self.spark = spark
        self.inputs = inputs
        self.root = root.rstrip("/")
        self.store = store  # where finished rebuilds are published for other processes
        self.complete = False  # True for a finished rebuild, whose stages are read as they are
        if store and (done := files.numbered(files.child_names(spark, f"{store}/_published"), "v=")):
            self.root, self.complete = f"{store}/v={done[-1]}", True
        self._built: set[str] = set()
        self._schemas: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stage(self, name: str, make, write=storage.write_master) -> str:
        """Writes stage ``name`` once from ``make()``; concurrent callers wait for it.

        The written schema is kept, so reading the stage back needs no
        schema inference over the files.
        """
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                if self.complete and files.exists(self.spark, f"{self.path(name)}/_SUCCESS"):
                    self._schemas[name] = self.spark.read.parquet(self.path(name)).schema
                else:
                    df = make()
                    write(df, self.path(name))
                    self._schemas[name] = df.schema
                self._built.add(name)
        return self.path(name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    # Typed masters ---------------------------------------------------------
    def rideshare_master(self) -> DataFrame:
        self._stage("master/rideshare", lambda: ingest.rideshare_master(self.inputs.rideshare()))
        return self._read("master/rideshare")

    def taxi_master(self) -> DataFrame:
        self._stage("master/taxi", lambda: ingest.taxi_master(self.inputs.taxi()))
        return self._read("master/taxi")

    def transit_master(self) -> DataFrame:
        self._stage("master/transit", lambda: ingest.transit_master(self.inputs.transit()))
        return self._read("master/transit")

    def covid_master(self) -> DataFrame:
        self._stage("master/covid", lambda: ingest.covid_master(self.inputs.covid()))
        return self._read("master/covid")

    def areas(self) -> DataFrame:
        """The area lookup, stored and published as the table ``community_areas``."""
        self._stage("master/areas", lambda: ingest.area_lookup(self.inputs.areas()))
        return storage.publish_table(self._read("master/areas"), "community_areas")

    # Corrected trips -------------------------------------------------------
    def master(self, ridetype: str) -> DataFrame:
        return {"rideshare": self.rideshare_master, "taxi": self.taxi_master}[ridetype]()

    def trips_once(self, ridetype: str) -> DataFrame:
        """A master table in which every trip stands once; trips with differing versions are listed beside it.

        Few ids are sent again, so only their trips are shuffled and compared.
        """
        def once() -> DataFrame:
            master = self.master(ridetype)
            self._stage(f"repeated/{ridetype}", lambda: trips.repeated_ids(master))
            single, several = trips.split_repeated(master, self._read(f"repeated/{ridetype}"))
            self._stage(f"versions/{ridetype}", lambda: trips.trip_versions(several))
            versions = self._read(f"versions/{ridetype}")
            self._stage(f"differing/{ridetype}", lambda: trips.differing_versions(versions))
            return trips.with_single_trips(trips.counted_once(versions), single)

        self._stage(f"once/{ridetype}", once)
        return self._read(f"once/{ridetype}")

    def differing_versions(self, ridetype: str) -> DataFrame:
        self.trips_once(ridetype)
        return self._read(f"differing/{ridetype}")

    def tract_areas(self) -> DataFrame:
        """The area of every census tract, learned from all trips of both types."""
        self._stage("tracts", lambda: trips.tract_areas(self.rideshare_master(), self.taxi_master()))
        return self._read("tracts")

    def repaired_trips(self, ridetype: str) -> DataFrame:
        """A master table with repaired area numbers; ``as_sent`` tells which trips needed no repair."""
        self._stage(f"repaired/{ridetype}", lambda: trips.repair_areas(self.master(ridetype), self.tract_areas()))
        return self._read(f"repaired/{ridetype}")

    def corrected_serving(self) -> DataFrame:
        """Serving counters of trips counted once and with repaired areas, stored like those of all rows."""
        def rows() -> DataFrame:
            once = {kind: trips.repair_areas(self.trips_once(kind), self.tract_areas()) for kind in ("rideshare", "taxi")}
            stacked = hourly.stack_ridetypes(hourly.rideshare_hourly(once["rideshare"]), hourly.taxi_hourly(once["taxi"]))
            return monthly.serving_rows(monthly.monthly_long(stacked, self.areas()))

        return storage.read_serving(self.spark, self._stage("corrected/serving", rows, storage.write_serving))

    # Hourly totals ---------------------------------------------------------
    def rideshare_hourly(self) -> DataFrame:
        self._stage("hourly/rideshare", lambda: hourly.rideshare_hourly(self.rideshare_master()))
        return self._read("hourly/rideshare")

    def taxi_hourly(self) -> DataFrame:
        self._stage("hourly/taxi", lambda: hourly.taxi_hourly(self.taxi_master()))
        return self._read("hourly/taxi")

    def stacked_hourly(self) -> DataFrame:
        return hourly.stack_ridetypes(self.rideshare_hourly(), self.taxi_hourly())

    def comparison(self) -> DataFrame:
        """Hourly totals side by side, saved and published as ``hourly_route_comparison``."""
        self._stage("hourly/comparison",
                    lambda: hourly.compare_hourly(self.rideshare_hourly(), self.taxi_hourly()))
        return storage.publish_table(self._read("hourly/comparison"), "hourly_route_comparison")

    # Monthly totals --------------------------------------------------------
    def monthly_long(self) -> DataFrame:
        """Long totals including groups with NULL key parts."""
        self._stage("monthly/long", lambda: monthly.monthly_long(self.stacked_hourly(), self.areas()))
        return self._read("monthly/long")

    def wide(self) -> DataFrame:
        """The wide comparison, overwritten and published as ``monthly_route_comparison``."""
        self._stage("monthly/wide", lambda: monthly.monthly_wide_from_long(self.monthly_long()))
        return storage.publish_table(self._read("monthly/wide"), "monthly_route_comparison")

    def serving(self) -> DataFrame:
        """Stored serving counters (no NULL key parts), partitioned by year and month."""
        p = self._stage("serving", lambda: monthly.serving_rows(self.monthly_long()), storage.write_serving)
        return storage.read_serving(self.spark, p)

    def null_keys(self) -> DataFrame:
        return monthly.null_key_rows(self.monthly_long())

    # Value lists -----------------------------------------------------------
    def month_list(self) -> DataFrame:
        self._stage("lists/months", lambda: monthly.distinct_months(self.serving(), one_partition=True),
                    storage.write_list)
        return self._read("lists/months")

    def pickup_area_list(self) -> DataFrame:
        self._stage("lists/pickup_areas", lambda: monthly.distinct_pickup_areas(self.serving(), one_partition=True),
                    storage.write_list)
        return self._read("lists/pickup_areas")

    def all_area_list(self) -> DataFrame:
        self._stage("lists/all_areas", lambda: monthly.all_areas(self.serving(), one_partition=True), storage.write_list)
        return self._read("lists/all_areas")

    # Whole build -----------------------------------------------------------
    def rebuild(self) -> DataFrame:
        """Rewrites every batch output from the raw inputs; returns the serving rows.

        Stages that do not depend on each other run as concurrent Spark jobs,
        wave by wave, so small stages share the cluster instead of queueing.
        """
        waves = [
            [self.areas, self.rideshare_master, self.taxi_master],
            [self.rideshare_hourly, self.taxi_hourly],
            [self.monthly_long],
            [self.wide, self.serving],
            [self.month_list, self.pickup_area_list, self.all_area_list],
        ]
        with self._guard:
            self._built.clear()
            self.complete = False
            if self.store:  # a new version, so readers of the last one aren't disturbed
                version = max(files.numbered(files.child_names(self.spark, self.store), "v="), default=-1) + 1
                self.root = f"{self.store}/v={version}"
        with ThreadPoolExecutor(max_workers=max(len(w) for w in waves)) as pool:
            for wave in waves:
                for future in [pool.submit(stage) for stage in wave]:
                    future.result()
        if self.store:
            files.touch(self.spark, f"{self.store}/_published/{self.root.rsplit('/', 1)[1]}")
            self.complete = True
        return self.serving()


_LAYERS: dict[tuple[str, str], BatchLayer] = {}
_LAYERS_LOCK = threading.Lock()


def batch_layer(spark: SparkSession, folder: str) -> BatchLayer:
    """The batch layer for the inputs in ``folder``, shared within this application.

    A finished ``rebuild`` of unchanged inputs is read where it was published,
    by any process whose ``spark.checkpoint.dir`` is the same.  Otherwise stages go
    to a fresh folder that later jobs of the application reuse.  Inputs that
    changed since then start a new layer.
    """
    folder = folder.rstrip("/")
    state = "|".join([folder, *(files.state_of(spark, f"{folder}/{name}.parquet") for name in INPUT_TABLES)])
    key = (spark.sparkContext.applicationId, state)
    store = f"{lasting_folder(spark)}/batch-{hashlib.sha1(state.encode()).hexdigest()[:16]}"
    with _LAYERS_LOCK:
        if key not in _LAYERS:
            _LAYERS[key] = BatchLayer(spark, InputFolder(spark, folder), new_job_folder(spark, "batch"), store)
        return _LAYERS[key]
