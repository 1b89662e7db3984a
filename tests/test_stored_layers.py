"""Tables as folders, stored builds, odd live reports, offsets per partition, whole messages."""

import shutil

import pyarrow.parquet as pq
import pytest

from faregauge import schemas as S
from faregauge.operators.messages import decode_reports
from faregauge.plans import batch_layer as batch
from faregauge.plans import stream_jobs
from faregauge.streaming.upsert import ServingStore
from helpers import bag

GOOD = ('{"ridetype":"%s","pickup_community_area":"A","dropoff_community_area":"B","year":"%s","month":"May","hour":"%s",'
        '"daytype":"Weekday","duration_seconds":60,"miles_tenths":10,"tip_cents":0,"trip_total_cents":500}')


@pytest.fixture
def folder(data_dir, tmp_path):
    """The smallest tables, with the report topic and the submissions cut into part files."""
    for file in (data_dir / "sf0.001").glob("*.parquet"):
        if file.stem not in ("ride_reports", "ride_submissions"):
            shutil.copyfile(file, tmp_path / file.name)
            continue
        table = pq.read_table(file)
        (tmp_path / file.name).mkdir()
        for k in range(3):
            pq.write_table(table.slice(k * (table.num_rows // 3), table.num_rows if k == 2 else table.num_rows // 3),
                           tmp_path / file.name / f"part-{k}.parquet")
    return str(tmp_path)


def test_streams_read_tables_stored_as_folders(spark, data_dir, folder):
    single = str(data_dir / "sf0.001")
    for job in (stream_jobs.speed_layer_stream, stream_jobs.stream_running_counters, stream_jobs.submission_stream_publish,
                stream_jobs.merged_serving_job):
        rows = bag(job(spark, folder).collect())
        assert rows and rows == bag(job(spark, single).collect())


def test_finished_rebuild_is_found_again_until_inputs_change(spark, folder):
    layer = batch.batch_layer(spark, folder)
    before = layer.rebuild()
    rows = bag(before.collect())
    later = batch.BatchLayer(spark, layer.inputs, "unused", layer.store)  # as another process would open it
    later.inputs = None  # raw trips aren't needed
    assert bag(later.serving().collect()) == rows and later.wide().count()
    layer.rebuild()
    assert bag(before.collect()) == rows
    table = pq.read_table(f"{folder}/transit_ridership.parquet")
    pq.write_table(table.slice(0, 100), f"{folder}/transit_ridership.parquet")
    assert batch.batch_layer(spark, folder).transit_master().count() <= 100


def test_text_after_a_message_is_malformed(spark):
    good = GOOD % ("taxi", "2020", "08AM")
    values = [good, f" {good}\n", good + " oops", good + good, f"{good}, {good}", good[:-1], "[]", None, ""]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "msg_offset long, value string")
    reasons = {r["msg_offset"]: r["reject_reason"] for r in decode_reports(df).collect()}
    assert [reasons[k] for k in range(9)] == [None, None] + ["malformed"] * 7


def test_upsert_counts_offsets_per_partition(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path / "serving"))
    store.initialize(spark.createDataFrame([], S.SERVING_SCHEMA))
    columns = "msg_partition int, msg_offset long, value string"
    first = [(0, 5, GOOD % ("taxi", "2020", "08AM")), (1, 2, GOOD % ("taxi", "", "08AM"))]
    second = [*first, (1, 3, GOOD % ("taxi", "2020", "08AM"))]
    store.upsert(spark.createDataFrame(first, columns))
    for _ in range(2):
        rows = store.upsert(spark.createDataFrame(second, columns)).collect()
        assert {r["year"]: r["num_rides"] for r in rows} == {"2020": 2, "": 1}


def test_a_closing_mark_cannot_be_forged(spark):
    good = GOOD % ("taxi", "2020", "08AM")
    rows = [(0, f'{good}, "end of message"'), (1, f'{good}, "end of message"] junk'), (2, f"{good}, 1"), (3, good)]
    decoded = decode_reports(spark.createDataFrame(rows, "msg_offset long, value string")).collect()
    assert {r["msg_offset"]: r["reject_reason"] for r in decoded} == {0: "malformed", 1: "malformed", 2: "malformed", 3: None}


def test_a_replaced_topic_file_is_noticed(spark, data_dir, tmp_path):
    table = pq.read_table(data_dir / "sf0.001" / "ride_reports.parquet")
    topic = str(tmp_path / "ride_reports.parquet")
    for rows in (table.slice(0, len(table) // 2), table):
        pq.write_table(rows, topic)
        valid = decode_reports(spark.read.parquet(topic)).where("reject_reason is null").count()
        assert sum(r["num_rides"] for r in stream_jobs.speed_layer_stream(spark, str(tmp_path)).collect()) == valid
        rejected = stream_jobs.speed_layer(spark, str(tmp_path)).rejected().collect()
        assert sum(r["messages"] for r in rejected) == len(rows) - valid > 0


def _batch_rows(spark, year, *keys):
    rows = [dict(key="", year=year, month="May", daytype="Weekday", pickup_area="A", dropoff_area=k, hour="08AM", ridetype="taxi",
                 **dict.fromkeys(S.SERVING_COUNTERS, 3)) for k in keys]
    return spark.createDataFrame(rows, S.SERVING_SCHEMA)


def test_loads_are_undone_and_repeated_without_a_trace(spark, tmp_path):
    def loaded(name, *loads):
        store = ServingStore(spark, str(tmp_path / name))
        for load in loads:
            store.load(load, rows[load])
        return store

    rows = {"one": _batch_rows(spark, "2019", "x", "y"), "two": _batch_rows(spark, "2019", "y", "z").union(_batch_rows(spark, "2020", "x")),
            "three": _batch_rows(spark, "2020", "x")}
    store = loaded("all", "one", "two", "three", "two")
    months = store.manifest.read()[1]["months"]
    assert {(r["load"], r["year"]): tuple(r)[3:] for r in store.ledger().collect()} == {
        ("one", "2019"): (2, 0, 6, 6), ("two", "2019"): (1, 1, 6, 6), ("two", "2020"): (1, 0, 3, 3), ("three", "2020"): (0, 1, 3, 3)}
    opened = store.read()
    before = bag(opened.collect())
    for undone in rows:
        rest = [name for name in rows if name != undone]
        store = loaded(f"undo-{undone}", *rows)
        assert bag(store.undo(undone).drop("key").collect()) == bag(loaded(f"without-{undone}", *rest).read().drop("key").collect())
    store = loaded("all")
    store.undo("three")
    changed = store.manifest.read()[1]["months"]
    assert sum(changed[m] != months[m] for m in months) == 1  # the other month keeps its files
    assert bag(opened.collect()) == before
