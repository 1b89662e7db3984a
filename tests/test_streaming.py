"""Speed layer, running counters, compaction and upsert: restarts, replays, totals."""

from collections import Counter

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="module")
def messages_path(data_dir):
    return str(data_dir / "sf0.01" / "ride_reports.parquet")


def _write_part(table, landing, i, lo, hi):
    offsets = table.column("msg_offset").to_pylist()
    mask = [lo <= o < hi for o in offsets]
    pq.write_table(table.filter(mask), str(landing / f"part-{i}.parquet"))


def test_publisher_restart_publishes_each_once(spark, data_dir, tmp_path):
    from faregauge.sources.tables import read_submissions
    from faregauge.streaming.publisher import SubmissionPublisher, accepted_messages, read_submission_stream

    path = str(data_dir / "sf0.01" / "ride_submissions.parquet")
    table = pq.read_table(path)
    ids = table.column("submission_id").to_pylist()
    cut = sorted(ids)[len(ids) // 2]
    landing = tmp_path / "forms"
    landing.mkdir()
    pq.write_table(table.filter([i < cut for i in ids]), str(landing / "part-0.parquet"))
    publisher = SubmissionPublisher(spark, str(tmp_path / "publish"))
    publisher.run_available(read_submission_stream(spark, str(landing)), "1 second")
    pq.write_table(table.filter([i >= cut for i in ids]), str(landing / "part-1.parquet"))
    publisher.run_available(read_submission_stream(spark, str(landing)), "1 second")
    publisher.run_available(read_submission_stream(spark, str(landing)), "1 second")
    got = Counter(tuple(r) for r in publisher.published().collect())
    want = Counter(tuple(r) for r in accepted_messages(read_submissions(spark, path)).collect())
    assert got == want and max(got.values()) == 1
