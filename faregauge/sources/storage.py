"""Writing and reading the stored tables: masters, serving table, lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregauge import schemas as S
from faregauge.functions.measures import joined_key


def write_master(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces a typed master table that later stages scan."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def publish_table(df: DataFrame, name: str, temporary: bool = True) -> DataFrame:
    """Exposes a result to SQL: a temp view, or an overwritten catalog table."""
    if temporary:
        df.createOrReplaceTempView(name)
    else:
        df.write.mode("overwrite").saveAsTable(name)
    return df


def clustered_serving(serving: DataFrame) -> DataFrame:
    """Complete serving rows, clustered by period and day type and sorted by route.

    The key repeats the text of all parts, so it is joined after the rows have moved.
    """
    return (serving.dropna(subset=S.SERVING_PARTS).select(*S.SERVING_PARTS, *S.SERVING_COUNTERS)
            .repartition("year", "month", "daytype")
            .select(joined_key(S.SERVING_PARTS).alias("key"), *S.SERVING_PARTS, *S.SERVING_COUNTERS)
            .sortWithinPartitions("daytype", "pickup_area", "dropoff_area", "hour", "ridetype"))


def write_serving(serving: DataFrame, path: str, replace_partitions_only: bool = False) -> None:
    """Stores serving counters partitioned by year and month.

    Rows with a NULL key part are left out.  Within a month the rows are
    clustered by day type and sorted by route, so a route lookup prunes to
    one partition folder and skips row groups by their min/max statistics.
    With ``replace_partitions_only`` only the months present in ``serving``
    are rewritten; other months stay as they are.
    """
    writer = clustered_serving(serving).write.mode("overwrite").partitionBy("year", "month")
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """Serving counters with their parts as text (never an inferred integer year)."""
    return spark.read.schema(S.SERVING_SCHEMA).parquet(path).select("key", *S.SERVING_PARTS, *S.SERVING_COUNTERS)


def write_list(df: DataFrame, path: str) -> None:
    """Stores a small, already ordered value list as one file."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
