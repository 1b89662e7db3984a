"""Stored serving counters that grow by loads.

Counters are kept in one set of files per month, and a manifest names the current files of every month.  A load
writes its own counters, adds them to those of the months that it touches, and then publishes both with a new
manifest in one step.  So an interrupted load leaves no trace, a repeated one changes nothing, readers finish on the files
they opened, and any load can be undone.
"""

from __future__ import annotations

import copy
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.operators.joins import bounded_broadcast
from faregauge.operators.messages import decode_reports, valid_reports
from faregauge.streaming import files
from faregauge.streaming.speed_layer import per_key_sums, sum_per_key

COLUMNS = ["key", *S.SERVING_PARTS, *S.SERVING_COUNTERS]


def month_folder(*period: str) -> str:
    """The folder name of a month.  Year and month can be any text of a message, so the name is a digest."""
    return hashlib.md5("\n".join(period).encode()).hexdigest()


class ServingStore:
    """Serving counters under ``root``.

    The manifest's document holds ``months`` (folder name to path), ``loads`` (name to its own months) and
    ``applied`` (the highest message offset of each topic partition).  Where the months of each ride type
    change on their own, ``period`` names the ride type too, and "month" below means one month of one ride type.
    """

    def __init__(self, spark: SparkSession, root: str, period: tuple[str, ...] = ("year", "month")) -> None:
        self.spark, self.root, self.period = spark, root.rstrip("/"), period
        self.manifest = files.Manifest(spark, f"{self.root}/manifest")

    def current_version(self) -> int:
        return self.manifest.version()

    def _open(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], S.SERVING_SCHEMA)
        return self.spark.read.schema(S.SERVING_SCHEMA).parquet(*paths).select(*COLUMNS)

    def month_of_row(self) -> Column:
        """The month folder that a row of counters belongs to."""
        return F.md5(F.concat_ws("\n", *self.period))

    def _write(self, rows: DataFrame, kind: str) -> dict[str, str]:
        """Stores counters by month, sorted by route; returns the path of each month."""
        folder = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        (rows.dropna(subset=S.SERVING_PARTS).select(*COLUMNS, self.month_of_row().alias("in_month"))
         .repartition("in_month", "daytype").sortWithinPartitions("in_month", "daytype", "pickup_area", "dropoff_area", "hour", "ridetype")
         .write.partitionBy("in_month").parquet(folder))
        names = [n for n in files.child_names(self.spark, folder) if n.startswith("in_month=")]
        return {n.split("=", 1)[1]: f"{folder}/{n}" for n in names}

    def read(self, *period: str) -> DataFrame:
        """The current counters, of one month only if its year and month are given."""
        return self.read_months(month_folder(*period) if period else None)[0]

    def read_months(self, only: str | None = None) -> tuple[DataFrame, list[str]]:
        """The current counters and the folder names of their months, both of the same version."""
        months = self.manifest.read()[1].get("months", {})
        if only is not None:
            months = {k: v for k, v in months.items() if k == only}
        return self._open(sorted(months.values())), sorted(months)

    def load(self, name: str, rows: DataFrame, **record: object) -> DataFrame:
        """Adds counters under a name; does nothing if that name is loaded already.

        Counters of a key add up, NULL counting as zero unless all are NULL.  ``record`` is published with the load.
        """
        version, old = self.manifest.read()
        new = {"months": {}, "loads": {}, **copy.deepcopy(old)} | record
        if name in new["loads"]:
            return self.read()
        own = self._write(rows, "loads")
        shared = sorted(own.keys() & new["months"].keys())
        new["months"] |= own
        if shared:
            both = self._open([old["months"][m] for m in shared] + [own[m] for m in shared])
            new["months"] |= self._write(sum_per_key(both, S.SERVING_COUNTERS), "sums")
        new["loads"][name] = own
        self.manifest.publish(version, new)
        return self.read()

    def undo(self, name: str) -> DataFrame:
        """Takes a load out again: its months are summed anew from the other loads."""
        version, new = self.manifest.read()
        own = new["loads"].pop(name)
        several = []
        for month in own:
            rest = [months[month] for months in new["loads"].values() if month in months]
            del new["months"][month]
            if len(rest) == 1:
                new["months"][month] = rest[0]
            several += rest if len(rest) > 1 else []
        if several:
            new["months"] |= self._write(sum_per_key(self._open(several), S.SERVING_COUNTERS), "sums")
        self.manifest.publish(version, new)
        return self.read()

    def replace(self, rows: DataFrame, **record: object) -> DataFrame:
        """Replaces the months that ``rows`` touch, together with ``record``, in one step.

        For tables that are recomputed from their source month by month, and so can't be undone by load.
        """
        version, new = self.manifest.read()
        new = {**new, "months": new.get("months", {}) | self._write(rows, "months"), **record}
        self.manifest.publish(version, new)
        return self.read()

    def ledger(self) -> DataFrame:
        """What each load brought per year and month: new keys, changed keys, rides and money.

        It is summed up from the loads' own counters, so it explains the current counters also after an undo.
        """
        loads = self.manifest.read()[1].get("loads", {})
        paths = [p for months in loads.values() for p in months.values()]
        folders = [(p.split("/")[-2], name, k) for k, (name, months) in enumerate(loads.items()) for p in list(months.values())[:1]]
        names = self.spark.createDataFrame(folders, "folder string, load string, place int")
        if not paths:
            rows = self._open([]).withColumn("folder", F.lit(""))
        else:
            folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
            rows = self.spark.read.schema(S.SERVING_SCHEMA).parquet(*paths).select("*", folder.alias("folder"))
        first = F.min("place").over(Window.partitionBy(*S.SERVING_PARTS))
        seen = rows.join(bounded_broadcast(names), "folder").withColumn("new", F.col("place") == first)
        return seen.groupBy("load", "year", "month").agg(
            F.count_if("new").alias("keys_added"), F.count_if(~F.col("new")).alias("keys_changed"),
            F.sum("num_rides").alias("rides_added"), F.sum("trip_total_cents").alias("trip_total_cents_added"))

    # Ride reports ----------------------------------------------------------
    def initialize(self, batch_serving: DataFrame) -> DataFrame:
        """Loads the batch counters into an empty store."""
        return self.load("batch", batch_serving)

    def upsert(self, messages: DataFrame) -> DataFrame:
        """Adds every valid report above the highest offset applied in its topic partition (``msg_partition``, or 0).

        The decoded messages are stored too: they are the record of what was applied.
        """
        if "msg_partition" not in messages.columns:
            messages = messages.withColumn("msg_partition", F.lit(0))
        version, document = self.manifest.read()
        applied = document.get("applied", {})
        done = self.spark.createDataFrame([(int(k), v) for k, v in applied.items()], "msg_partition int, applied_through long")
        fresh = (messages.join(F.broadcast(done), "msg_partition", "left")  # a row per topic partition
                 .filter(F.col("msg_offset") > F.coalesce("applied_through", F.lit(-1))).drop("applied_through"))
        path, decoded = f"{self.root}/messages/{uuid.uuid4().hex}", decode_reports(fresh)
        decoded.write.parquet(path)
        stored = self.spark.read.schema(decoded.schema).parquet(path)
        tops = {str(r["msg_partition"]): r["top"] for r in stored.groupBy("msg_partition").agg(F.max("msg_offset").alias("top")).collect()}
        if not tops:
            return self.read()
        counters = per_key_sums(valid_reports(stored)).withColumn("additional_charges_cents", F.lit(None).cast("long"))
        return self.load(f"messages-{version + 1}", counters, applied=applied | tops)
