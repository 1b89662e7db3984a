"""Published outputs are found by another process, follow changed inputs, and keep old readers going."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from faregauge.plans import published_jobs
from faregauge.plans.batch_layer import batch_layer
from faregauge.plans.report_jobs import SAMPLE_ROUTE, route_report
from faregauge.session import lasting_folder
from helpers import bag

REPORT = """
import sys
from faregauge.plans.published_jobs import published_route_report
from faregauge.session import build_session
spark = build_session("local[2]", extra={"spark.checkpoint.dir": sys.argv[1]})
rows = published_route_report(spark, sys.argv[2], **dict(a.split("=") for a in sys.argv[3:])).collect()
print("ROWS", sorted(str(tuple(r)) for r in rows))
"""


def test_published_tables_last(spark, data_dir, tmp_path):
    folder = str(tmp_path / "exports")
    shutil.copytree(data_dir / "sf0.001", folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)  # the copy takes over the mode of a folder that may be read-only
    counts = {r["output"]: r["row_count"] for r in published_jobs.published_outputs(spark, folder).collect()}
    layer, tables = batch_layer(spark, folder), published_jobs.published(spark, folder)
    assert len(counts) == 12 and counts["serving_table_build"] == layer.serving().count() > 0
    version = tables.manifest.version()
    assert bag(published_jobs.published_outputs(spark, folder).collect()) == bag(counts.items())
    assert tables.manifest.version() == version

    opened = tables.table("transit_ingest")
    os.chmod(f"{folder}/transit_ridership.parquet", 0o644)
    table = pq.read_table(f"{folder}/transit_ridership.parquet")
    pq.write_table(table.slice(0, 100), f"{folder}/transit_ridership.parquet")
    again = {r["output"]: r["row_count"] for r in published_jobs.published_outputs(spark, folder).collect()}
    assert again["transit_ingest"] <= 100 < counts["transit_ingest"] == opened.count()
    assert again | {"transit_ingest": 0} == counts | {"transit_ingest": 0}

    want = sorted(str(tuple(r)) for r in route_report(spark, folder).collect())
    for kind in ("rideshare", "taxi"):
        Path(f"{folder}/{kind}_trips.parquet").unlink()  # a report needs no raw trips
    run = subprocess.run([sys.executable, "-c", REPORT, lasting_folder(spark), folder, *[f"{k}={v}" for k, v in SAMPLE_ROUTE.items()]],
                         capture_output=True, text=True, cwd=Path(__file__).resolve().parents[1], check=False)
    assert f"ROWS {want}" in run.stdout, run.stderr[-2000:]
    tables.register()
    assert spark.sql("SELECT count(*) FROM serving_table_build").first()[0] == counts["serving_table_build"]
