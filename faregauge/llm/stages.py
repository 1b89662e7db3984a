"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregauge.session import new_job_folder


# Spark keeps shuffle files until the driver collects its garbage; with this, until the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_ROWS = 2000  # whole texts in one batch; the executor and its Python worker both hold it


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and reads it back, which cuts its lineage.

    The shuffle files behind the written table are freed, as later steps only read the table.  Python
    workers get their rows in small batches meanwhile.
    """
    spark, folder = df.sparkSession, new_job_folder(df.sparkSession, name)
    rows = int(spark.conf.get(BATCH_ROWS))
    wanted = {FREE_SHUFFLES: "true", BATCH_ROWS: str(min(rows, MOST_ROWS) if rows > 0 else MOST_ROWS)}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        df.write.parquet(folder)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, for operators with Python workers.

    Workers that see the driver's folders then find this package wherever the session was started.
    """
    home, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p and p != home]
    environment["PYTHONPATH"] = os.pathsep.join([home, *paths])
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds each row's place (from 0) in a seeded random order within its group.

    ``order`` starts with a 64-bit hash; further columns break ties.  A group is
    cut into 1024 ranges of the hash that are counted first and ranked apart,
    so a group that holds most of the rows is still spread over many tasks.
    """
    part, before, key = free_name(df, "_part"), free_name(df, "_before"), free_name(df, "_key")
    cut = df.withColumn(key, order[0]).withColumn(part, F.shiftright(key, 54))
    counts = cut.groupBy(*groups, part).agg(F.count("*").alias(before))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*[F.col(g).alias(f"{g}__") for g in groups], F.col(part).alias(f"{part}__"),
                          F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    local = F.row_number().over(Window.partitionBy(*groups, part).orderBy(key, *order[1:]))
    same = F.lit(True)
    for g in [*groups, part]:
        same &= F.col(g).eqNullSafe(F.col(f"{g}__"))
    return (cut.withColumn(name, local - 1).join(bases, same)
            .withColumn(name, F.col(name) + F.col(before)).select(*df.columns, name))
