"""Lines that many documents share, found with levelled sorted runs of line digests.

A corpus grows by batches.  Every batch sums up its own lines, merge-anti-joins them with the runs of earlier
batches and adds those that no run holds as a run of its own; lines that are known already only add to their
counts.  A few runs of one level are merged into one of the next, so a new batch meets few runs however many
batches came before.  Runs are bucketed and sorted by digest: old runs are merged where they lie and never
shuffled again.

Everything is built from DataFrame functions; no Python code sees a row.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.llm.stages import free_name, stored
from faregauge.session import new_job_folder
from faregauge.streaming import files

MIN_CHARS = 20  # shorter lines always stay
MIN_DOCUMENTS = 3  # a line in fewer documents stays in all of them
BATCHES = 4
FANOUT = 3  # runs of one level that are merged into one of the next
HOT_SHARE = 1000  # lines above this fraction of all are joined by broadcast; there are at most so many
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "line BINARY, docs BIGINT, keeper BIGINT"


class LineRuns:
    """Runs of (line, docs, keeper) under ``root``: a line's digest, its documents and the largest doc_id among them.

    A run's folder is named for the batches that it covers.  A merged run covers those it was made
    of, so readers and later processes find the current runs from the folder names alone.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        known = files.numbered(files.child_names(spark, self.root), "buckets=")
        self.buckets = known[0] if known else int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = f"{self.root}/buckets={self.buckets}"
        self.names = f"line_runs_{uuid.uuid4().hex[:12]}"
        self.tables: dict[tuple[int, int], str] = {}
        for name in files.child_names(spark, self.folder):
            if files.exists(spark, f"{self.folder}/{name}/_SUCCESS"):
                first, last = name.split("-")
                self.tables[int(first), int(last)] = self._named(int(first), int(last))

    def _named(self, first: int, last: int) -> str:
        """Gives a run a name in the catalog; Spark knows bucketed files by their table only."""
        name, place = f"{self.names}_{first}_{last}", f"{self.folder}/{first}-{last}"
        place = place.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # left by a failed write
        self.spark.sql(f"CREATE TABLE {name} ({RUN}) USING parquet CLUSTERED BY (line) SORTED BY (line) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{place}'")
        return name

    def _write(self, first: int, last: int, rows: DataFrame) -> None:
        name = self._named(first, last)
        rows.select("line", "docs", "keeper").repartition(self.buckets, "line").write.insertInto(name, overwrite=True)
        self.tables[first, last] = name

    def current(self) -> list[tuple[int, int]]:
        """The batches of each run that no merged run covers, in order."""
        runs = sorted(self.tables)
        return [r for r in runs if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in runs)]

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(self.tables[r]) for r in self.current()]

    def add(self, sightings: DataFrame) -> None:
        """Adds one batch of (line, document, doc_id); repeated rows count once.  A document must lie in one batch."""
        number = max((last for _, last in self.tables), default=-1) + 1
        own = (sightings.select("line", "document", "doc_id").distinct()
               .groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")))
        own = stored(own, "batch-lines")
        fresh = reduce(lambda left, run: left.join(run, "line", "left_anti"), self.runs(), own)
        if self.tables:
            own.join(fresh.select("line"), "line", "left_anti").write.mode("overwrite").parquet(f"{self.root}/repeats/batch={number}")
        self._write(number, number, fresh)
        self._compact()

    def _compact(self) -> None:
        """Merges the newest runs while there are ``FANOUT`` of the same level."""
        while len(runs := self.current()[-FANOUT:]) == FANOUT and len({last - first for first, last in runs}) == 1:
            merged = reduce(DataFrame.union, [self.spark.table(self.tables[r]) for r in runs])
            self._write(runs[0][0], runs[-1][1], merged)

    def totals(self) -> DataFrame:
        """(line, docs, keeper) of every line over all batches."""
        again = self.spark.createDataFrame([], RUN)
        if files.exists(self.spark, f"{self.root}/repeats"):
            again = self.spark.read.schema(RUN).parquet(f"{self.root}/repeats")
        again = again.groupBy("line").agg(F.sum("docs").alias("more"), F.max("keeper").alias("other"))
        return reduce(DataFrame.union, [
            run.join(again, "line", "left").select("line", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"),
                                                   F.greatest("keeper", "other").alias("keeper")) for run in self.runs()])

    def close(self) -> None:
        """Forgets the catalog's names; the files stay."""
        for name in self.tables.values():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables.clear()


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document() -> Column:
    """Tells documents apart, whether or not their ids are null or repeat."""
    return F.xxhash64("doc_id", "text")


def _joined_evenly(lines: DataFrame, common: DataFrame) -> DataFrame:
    """``lines`` with the counts of common ones; a line that very many documents hold doesn't gather in one task."""
    total = common.agg(F.sum("docs")).first()[0] or 0
    hot = F.col("docs") * HOT_SHARE > total  # fewer than HOT_SHARE lines, as their counts add up to the total
    few = F.broadcast(common.where(hot))
    return lines.join(few, "line").unionByName(
        lines.join(few.select("line"), "line", "left_anti").join(common.where(~hot), "line"))


def without_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without lines that many others hold; adds n_lines (before) and n_dropped.

    A line found in ``min_documents`` or more documents stays only in the one with the largest doc_id,
    there as often as it occurs.  Lines compare without blanks at both ends and with A-Z in lower case, and
    need ``min_chars`` code points so.  Null and empty texts are one empty line and become empty.
    Rows without an id count as documents and lose a common line if any row with an id holds
    it.  Rows that repeat both id and text count once and are treated alike.
    """
    spark = documents.sparkSession
    found = (documents.select("doc_id", _document().alias("document"), F.posexplode(_lines(F.col("text"))).alias("place", "text"))
             .withColumn("text", line_key(F.col("text"))).where(F.char_length("text") >= min_chars)
             .select(F.unhex(F.md5("text")).alias("line"), "doc_id", "document", "place",
                     F.pmod("document", F.lit(BATCHES)).alias("batch")))
    folder = new_job_folder(spark, "lines")
    found.write.partitionBy("batch").parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)

    runs = LineRuns(spark, new_job_folder(spark, "line-runs"))
    for batch in range(BATCHES):
        runs.add(found.where(F.col("batch") == batch))
    common = stored(runs.totals().where(F.col("docs") >= min_documents), "common-lines")
    runs.close()

    leave = _joined_evenly(found, common).where("keeper is not null and (doc_id is null or doc_id < keeper)")
    gone, key, owner, n_lines, n_dropped = (free_name(documents, c) for c in ("_gone", "_document", "_owner", "n_lines", "n_dropped"))
    marks = leave.groupBy(F.col("document").alias(key), F.col("doc_id").alias(owner)).agg(F.sort_array(F.collect_set("place")).alias(gone))
    marked = documents.join(marks, (_document() == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(owner)), "left")
    # True at the places of dropped lines, so that each line is looked up in one step.
    flags = F.flatten(F.transform(gone, lambda place, k: F.concat(
        F.array_repeat(F.lit(False), place - F.coalesce(F.get(F.col(gone), k - 1), F.lit(-1)) - 1), F.array(F.lit(True)))))
    marked = marked.withColumns({n_lines: F.size(_lines(F.col("text"))).cast("long"),
                                 n_dropped: F.coalesce(F.size(gone), F.lit(0)).cast("long"), gone: flags})
    rest = F.filter(_lines(F.col("text")), lambda line, k: ~F.coalesce(F.get(F.col(gone), k), F.lit(False)))
    text = F.when(F.col(gone).isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(rest, "\n"))
    return marked.withColumn("text", text).select(*documents.columns, n_lines, n_dropped)
