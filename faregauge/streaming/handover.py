"""Exported trips take the place of streamed rides, one month of one ride type at a time.

Exports and messages describe the same rides, so adding both counts rides twice.  Here a month shows its
streamed rides until its export arrives, and only the exported ones from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.streaming.speed_layer import SpeedLayer
from faregauge.streaming.upsert import COLUMNS, ServingStore


class MonthHandover:
    """Counters of exported months under ``root``, in front of a speed layer that may be running.

    Which months are exported stands in the same manifest as their counters.  So publishing it is
    the whole switch, and rides that are streamed later for such a month don't count either.
    """

    def __init__(self, spark: SparkSession, root: str, speed: SpeedLayer) -> None:
        self.speed = speed
        self.store = ServingStore(spark, root, period=("year", "month", "ridetype"))

    def take_over(self, exported: DataFrame) -> None:
        """Publishes the serving counters of exported months, replacing earlier exports of the same months."""
        self.store.replace(exported)
        self.drop_replaced()

    def drop_replaced(self) -> None:
        """Removes the streamed counters of exported months from the speed layer; readers see no difference.

        They go when finished batches are folded, so those folded before an export stay until the next batch.
        """
        self.speed.compact(replaced=self.store.month_of_row().isin(self.store.read_months()[1]))

    def read(self) -> DataFrame:
        """Exported months, and streamed counters of all others.

        The speed layer is opened first: what it has dropped by then, the manifest read after it holds.
        """
        streamed = self.speed.totals().withColumn("additional_charges_cents", F.lit(None).cast("long"))
        exported, months = self.store.read_months()
        return exported.unionByName(streamed.filter(~self.store.month_of_row().isin(months)).select(*COLUMNS))
