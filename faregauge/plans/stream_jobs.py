"""Submission, message and speed-layer jobs; each takes (spark, folder).

The ride-report topic is read from ``ride_reports.parquet`` in ``folder``
(offset, arrival time, JSON value), as a stream where the job is a stream.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge import schemas as S
from faregauge.operators import report, submissions
from faregauge.operators.messages import decode_reports, rejected_reports
from faregauge.plans.batch_layer import batch_layer
from faregauge.plans.report_jobs import SAMPLE_ROUTE
from faregauge.session import new_job_folder
from faregauge.streaming import files
from faregauge.streaming.handover import MonthHandover
from faregauge.streaming.speed_layer import (RunningCounters, SpeedLayer, merged_serving,
                                             publish_reports, read_report_stream)
from faregauge.streaming.price_watch import PriceWatch, against_usual_prices
from faregauge.streaming.publisher import SubmissionPublisher, read_submission_stream
from faregauge.streaming.upsert import ServingStore

LOG = logging.getLogger(__name__)
TRIGGER = "2 seconds"
_SPEED: dict[tuple[str, str], tuple[SpeedLayer, dict[str, str]]] = {}
_SPEED_LOCK = threading.Lock()


def _report_stream(spark: SparkSession, folder: str) -> DataFrame:
    source, name = files.table_source(spark, f"{folder.rstrip('/')}/ride_reports.parquet")
    return read_report_stream(spark, source, name=name)


def ride_submission_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, normalized submissions; accepted ones are published as messages."""
    layer = batch_layer(spark, folder)
    raw = layer.inputs.submissions()
    rows = submissions.intake(raw, keep=("submitted_at",))
    accepted = rows.filter(F.col("reject_reason").isNull())
    publish_reports(accepted, new_job_folder(spark, "submitted-reports"), "submission_id", "submitted_at")
    return rows.drop("submitted_at")


def submission_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions per day and outcome."""
    return submissions.reject_summary(batch_layer(spark, folder).inputs.submissions())


def ride_report_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports with reasons; rejected messages are written to a quarantine."""
    layer = batch_layer(spark, folder)
    decoded = decode_reports(layer.inputs.messages())
    rejected_reports(decoded).select("msg_offset", "value", "reject_reason") \
        .write.mode("overwrite").parquet(layer.path("quarantine/ride_reports"))
    return decoded.select("msg_offset", "reject_reason", *S.REPORT_FIELDS)


def submission_stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Streams submissions as they arrive and publishes accepted ones as JSON messages."""
    publisher = SubmissionPublisher(spark, new_job_folder(spark, "submission-stream"))
    source, name = files.table_source(spark, f"{folder.rstrip('/')}/ride_submissions.parquet")
    publisher.run_available(read_submission_stream(spark, source, name), TRIGGER)
    return publisher.published()


def speed_layer(spark: SparkSession, folder: str) -> SpeedLayer:
    """The speed layer fed by the report topic in ``folder``, consumed up to now on every call.

    New files of the topic are added.  A stream never reads a file twice, so when one was replaced or
    removed, a new layer starts from the first message.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    with _SPEED_LOCK:
        now = files.entries(spark, f"{key[1]}/ride_reports.parquet")
        layer, seen = _SPEED.get(key, (None, {}))
        if layer is None or not seen.items() <= now.items():
            layer = SpeedLayer(spark, new_job_folder(spark, "speed"))
        layer.run_available(_report_stream(spark, folder), TRIGGER)
        _SPEED[key] = layer, now
        return layer


def stream_running_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Stateful streaming totals per serving key of every valid report."""
    counters = RunningCounters(spark, new_job_folder(spark, "running-counters"))
    counters.run_available(_report_stream(spark, folder), TRIGGER)
    return counters.current()


def speed_layer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stored speed-layer increments, summed per key."""
    return speed_layer(spark, folder).totals()


def speed_layer_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The speed layer after folding its finished batches into one total."""
    return speed_layer(spark, folder).compact()


def merged_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch serving counters plus streamed increments, per key."""
    return merged_serving(batch_layer(spark, folder).serving(), speed_layer(spark, folder).totals())


def live_route_report(spark: SparkSession, folder: str, **route) -> DataFrame:
    """The 24-hour comparison over batch plus streamed counters."""
    r = {**SAMPLE_ROUTE, **route}
    return report.route_report(merged_serving_job(spark, folder), **r)


def serving_counter_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table after folding in every valid ride report."""
    layer = batch_layer(spark, folder)
    store = ServingStore(spark, new_job_folder(spark, "serving-upsert"))
    store.initialize(layer.serving())
    return store.upsert(layer.inputs.messages())


def submitted_rides_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Form submissions published, streamed through a speed layer and merged with batch."""
    layer = batch_layer(spark, folder)
    raw = layer.inputs.submissions()
    rows = submissions.intake(raw, keep=("submitted_at",))
    accepted = rows.filter(F.col("reject_reason").isNull())
    topic = new_job_folder(spark, "submitted-topic")
    publish_reports(accepted, topic, "submission_id", "submitted_at")
    speed = SpeedLayer(spark, new_job_folder(spark, "submitted-speed"))
    speed.run_available(read_report_stream(spark, topic), TRIGGER)
    for r in speed.rejected().collect():  # a row per reason
        LOG.warning("%d submitted rides are in quarantine: %s", r["messages"], r["reject_reason"])
    return merged_serving(layer.serving(), speed.totals())


def live_price_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Price per mile of streamed rides for each hour in which they arrived, against the usual price."""
    watch = PriceWatch(spark, new_job_folder(spark, "price-watch"))
    watch.run_available(_report_stream(spark, folder), TRIGGER)
    return against_usual_prices(watch.current(), batch_layer(spark, folder).serving())


def serving_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What each load brought into a store of serving counters: both ride types' exports, then streamed reports."""
    serving, store = batch_layer(spark, folder).serving(), ServingStore(spark, new_job_folder(spark, "serving-ledger"))
    for ridetype in ("rideshare", "taxi"):
        store.load(f"{ridetype}_trips", serving.filter(F.col("ridetype") == ridetype))
    store.load("ride_reports", speed_layer(spark, folder).totals().withColumn("additional_charges_cents", F.lit(None).cast("long")))
    return store.ledger()


def exported_month_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed rides until a month's export has arrived, and its exported trips from then on."""
    speed = SpeedLayer(spark, new_job_folder(spark, "handover-speed"))
    handover = MonthHandover(spark, new_job_folder(spark, "handover"), speed)
    query = speed.start(_report_stream(spark, folder), TRIGGER)
    try:
        handover.take_over(batch_layer(spark, folder).serving())  # while messages come in
        query.processAllAvailable()
    finally:
        query.stop()
    handover.drop_replaced()
    return handover.read()


def rejected_report_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each rejected ride report: mended and counted after all, or lost."""
    speed = SpeedLayer(spark, new_job_folder(spark, "replay-speed"))
    speed.run_available(_report_stream(spark, folder), TRIGGER)
    return speed.replay_rejected().select("msg_offset", "reject_reason", "outcome", *S.REPORT_FIELDS)
