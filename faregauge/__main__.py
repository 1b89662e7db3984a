"""Command line for scheduled runs: ``python -m faregauge <command> ...``.

    rebuild INPUTS                 raw exports -> every batch output, ending in the serving table
    report INPUTS --year ... --month ... --daytype ... --pickup ... --dropoff ...
                                   print the 24-hour comparison of one route and period;
                                   --published reads the published tables only
    publish INPUTS                 build every batch output and publish it as a lasting table
    refresh STORE AREAS --rideshare FILE... --taxi FILE...
                                   add new trip files to an incrementally kept serving table
    speed TOPIC SPEED              run the speed layer over a message folder until it is caught up
    compact SPEED                  fold finished speed-layer batches into one total

INPUTS is a folder with one ``<table>.parquet`` per input.  Shared outputs go
below ``spark.checkpoint.dir`` of the session (set it on a cluster).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faregauge")
    sub = parser.add_subparsers(dest="command", required=True)
    rebuild = sub.add_parser("rebuild")
    rebuild.add_argument("inputs")
    report = sub.add_parser("report")
    report.add_argument("inputs")
    for part in ("year", "month", "daytype", "pickup", "dropoff"):
        report.add_argument(f"--{part}", required=True)
    report.add_argument("--published", action="store_true", help="read the published tables only")
    sub.add_parser("publish").add_argument("inputs")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("store")
    refresh.add_argument("areas")
    refresh.add_argument("--rideshare", nargs="*", default=[])
    refresh.add_argument("--taxi", nargs="*", default=[])
    speed = sub.add_parser("speed")
    speed.add_argument("topic")
    speed.add_argument("speed")
    compact = sub.add_parser("compact")
    compact.add_argument("speed")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"faregauge-{args.command}").getOrCreate()
    from faregauge.plans import batch_jobs, published_jobs, report_jobs
    from faregauge.plans.incremental import IncrementalServing
    from faregauge.sources.tables import read_areas
    from faregauge.streaming.speed_layer import SpeedLayer, read_report_stream

    if args.command == "rebuild":
        serving = batch_jobs.batch_layer_rebuild(spark, args.inputs)
        print(f"serving rows: {serving.count()}")
    elif args.command == "report":
        job = published_jobs.published_route_report if args.published else report_jobs.route_report
        job(spark, args.inputs, year=args.year, month=args.month, daytype=args.daytype,
            pickup=args.pickup, dropoff=args.dropoff).show(24, truncate=False)
    elif args.command == "publish":
        published_jobs.published_outputs(spark, args.inputs).show(truncate=False)
    elif args.command == "refresh":
        store = IncrementalServing(spark, args.store, read_areas(spark, args.areas))
        print(f"serving rows: {store.load(args.rideshare, args.taxi).count()}")
    elif args.command == "speed":
        SpeedLayer(spark, args.speed).run_available(read_report_stream(spark, args.topic))
    elif args.command == "compact":
        SpeedLayer(spark, args.speed).compact()


if __name__ == "__main__":
    main()
