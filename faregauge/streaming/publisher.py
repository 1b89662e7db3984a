"""Streaming intake: form submissions in, JSON ride-report messages out.

Each accepted submission is validated, normalized and encoded as it
arrives and written to a file sink, whose commit log together with the
query's checkpoint makes every submission appear exactly once, across stops
and restarts.  Rejected submissions publish nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.operators.messages import encode_reports
from faregauge.operators.submissions import intake
from faregauge.streaming.speed_layer import MAX_FILES_PER_TRIGGER

PUBLISHED_SCHEMA = "submission_id long, value string"


def read_submission_stream(spark: SparkSession, source: str, name: str | None = None) -> DataFrame:
    """Submissions arriving as files in ``source`` (optionally only files called ``name``)."""
    reader = spark.readStream.schema(S.SUBMISSION_SCHEMA).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def accepted_messages(submissions: DataFrame) -> DataFrame:
    """(submission_id, value) for every accepted submission; works on streams and tables."""
    rows = intake(submissions)
    return rows.filter(F.col("reject_reason").isNull()).select("submission_id", encode_reports().alias("value"))


class SubmissionPublisher:
    """Publishes accepted submissions into ``root/messages``, checkpointed in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_available(self, submissions: DataFrame, trigger: str = "2 seconds") -> None:
        """Publishes everything available now, then stops; a later run resumes."""
        query = (accepted_messages(submissions).writeStream.format("parquet")
                 .option("path", f"{self.root}/messages")
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(processingTime=trigger).start())
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def published(self) -> DataFrame:
        """Messages committed so far (the sink's log hides uncommitted files)."""
        return self.spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{self.root}/messages")
