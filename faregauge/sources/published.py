"""Lasting named tables that any process can open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faregauge.streaming.files import Manifest


class PublishedTables:
    """Tables under stable names; ``root`` holds a manifest that tells where each table's current files lie.

    Publishing never touches earlier files, so readers of the old tables finish undisturbed, and a new
    manifest switches all given tables in one step.  No catalog service is needed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.manifest = Manifest(spark, root)

    def names(self) -> list[str]:
        return sorted(self.manifest.read()[1])

    def publish(self, tables: dict[str, tuple[str, T.StructType]]) -> int:
        """Publishes stored tables (name to path and schema); returns the version, which stays when nothing is new."""
        version, document = self.manifest.read()
        new = document | {name: {"path": path, "schema": schema.jsonValue()} for name, (path, schema) in tables.items()}
        if new == document:
            return version
        self.manifest.publish(version, new)
        return version + 1

    def table(self, name: str) -> DataFrame:
        """The table as it is now; later publications don't change the returned one."""
        document = self.manifest.read()[1]
        if name not in document:
            raise KeyError(f"no table {name!r} is published here; there are {sorted(document)}")
        schema = T.StructType.fromJson(document[name]["schema"])
        return self.spark.read.schema(schema).parquet(document[name]["path"]).select(*schema.names)

    def register(self) -> None:
        """Makes every table a view of this session, for SQL."""
        for name in self.names():
            self.table(name).createOrReplaceTempView(name)
