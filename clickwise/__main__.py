"""Command-line runner for the jobs, for ``spark-submit`` or ``python -m clickwise``.

Examples (with spark-submit, ship the package with ``--py-files clickwise.zip`` and
pass this file as the application)::

    spark-submit --py-files clickwise.zip clickwise/__main__.py build-training-sets /data/ad_events.parquet /data/ctr_sets
    python -m clickwise train-ctr-model /data/ctr_sets/train /data/ctr_sets/test /models/ctr
    python -m clickwise score-ctr-model /models/ctr /data/new_features /out/predictions
    python -m clickwise clean-ad-events /data/ad_events.parquet /data/clean /data/quarantine
    python -m clickwise load-ad-log /landing/delivery /data/ad_events.parquet --utc-offset=+03:00
    python -m clickwise clean-taxi-trips /data/taxi_trips.parquet /data/taxi_cars.parquet /data/clean_trips /data/bad_trips
    python -m clickwise export-trips-csv /data/taxi_trips.parquet /out/trips_csv
    python -m clickwise report daily_event_stats /data/tables /out/daily_event_stats
    python -m clickwise stream daily_event_stats /landing/ad_events /out/daily_stats /chk/daily_stats --continuous
    python -m clickwise merge-ad-day-increment /landing/late.parquet /tables/ad_day_counts 2026-04-08
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickwise.plans import jobs, models, reports
from clickwise.sources.conversion import read_converted
from clickwise.sources.schemas import AD_EVENTS
from clickwise.sources.tables import read_declared
from clickwise.streaming import increments
from clickwise.streaming import reports as streams

STREAMS = {
    "daily_event_stats": streams.start_daily_event_stats,
    "daily_revenue": streams.start_daily_revenue,
    "ad_day_counts": streams.start_ad_day_counts,
    "first_event_is_click": streams.start_first_event_is_click,
    "dedup_ad_events": streams.start_dedup_ad_events,
    "trip_hourly_counts": streams.start_trip_hourly_counts,
}


def _report_names() -> list[str]:
    return sorted(n for n, f in vars(reports).items() if callable(f) and not n.startswith("_")
                  and getattr(f, "__module__", "") == reports.__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickwise", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("build-training-sets", help="ad log -> train/test/validate feature folders")
    p.add_argument("events"), p.add_argument("target")

    p = sub.add_parser("train-ctr-model", help="tune and save the linear CTR model")
    p.add_argument("train"), p.add_argument("holdout"), p.add_argument("model")

    p = sub.add_parser("score-ctr-model", help="score a feature table into headerless CSV")
    p.add_argument("model"), p.add_argument("input"), p.add_argument("output")

    p = sub.add_parser("clean-ad-events", help="validated, de-duplicated ad log by day, with a quarantine")
    p.add_argument("events"), p.add_argument("clean"), p.add_argument("quarantine")

    p = sub.add_parser("load-ad-log", help="ad log with other names, types or zone-less times -> declared form")
    p.add_argument("delivery"), p.add_argument("output")
    p.add_argument("--utc-offset", default="+03:00", help="of times that come without a zone")

    p = sub.add_parser("clean-taxi-trips", help="validated, de-duplicated trips by day with their cars, with a quarantine")
    p.add_argument("trips"), p.add_argument("cars"), p.add_argument("clean"), p.add_argument("quarantine")

    p = sub.add_parser("export-trips-csv", help="trip table to headerless CSV")
    p.add_argument("trips"), p.add_argument("output")
    p.add_argument("--parts", action="store_true", help="one file per partition instead of a single file")

    p = sub.add_parser("report", help="run a report over a folder of tables and write it as Parquet")
    p.add_argument("name", choices=_report_names()), p.add_argument("tables"), p.add_argument("output")

    p = sub.add_parser("stream", help="maintain a report over Parquet files arriving in a folder")
    p.add_argument("name", choices=sorted(STREAMS)), p.add_argument("source")
    p.add_argument("target"), p.add_argument("checkpoint")
    p.add_argument("--glob", default=None, help="only files whose names match this pattern")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when idle")

    p = sub.add_parser("build-ad-day-table", help="write the per-(ad, day) count table from a first load")
    p.add_argument("events"), p.add_argument("table")

    p = sub.add_parser("merge-ad-day-increment", help="merge a batch of events into the per-(ad, day) table once")
    p.add_argument("events"), p.add_argument("table"), p.add_argument("increment_id")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clickwise {args.command}").getOrCreate()
    if args.command == "build-training-sets":
        for name, path in jobs.build_training_sets(spark, args.events, args.target).items():
            print(f"{name}\t{path}")
    elif args.command == "train-ctr-model":
        models.train_ctr_model(spark, args.train, args.holdout, args.model).show(truncate=False)
    elif args.command == "score-ctr-model":
        print(models.score_ctr_model(spark, args.model, args.input, args.output).count(), "rows scored")
    elif args.command == "clean-ad-events":
        jobs.clean_ad_events(spark, args.events, args.clean, args.quarantine)
    elif args.command == "load-ad-log":
        read_converted(spark, args.delivery, "ad_events", args.utc_offset).write.parquet(args.output)
    elif args.command == "clean-taxi-trips":
        jobs.clean_taxi_trips(spark, args.trips, args.cars, args.clean, args.quarantine)
    elif args.command == "export-trips-csv":
        jobs.trip_csv_export(spark, args.trips, args.output, single_file=not args.parts)
    elif args.command == "report":
        getattr(reports, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    elif args.command == "stream":
        query = STREAMS[args.name](
            spark, args.source, args.target, args.checkpoint, file_glob=args.glob,
            max_files_per_trigger=args.max_files_per_trigger, available_now=not args.continuous,
        )
        query.awaitTermination()
    elif args.command == "build-ad-day-table":
        increments.build_ad_day_count_table(read_declared(spark, args.events, AD_EVENTS, "ad_events"), args.table)
    elif args.command == "merge-ad-day-increment":
        events = read_declared(spark, args.events, AD_EVENTS, "ad_events")
        print(increments.merge_ad_day_increment(events, args.table, args.increment_id))
    return 0


if __name__ == "__main__":
    sys.exit(main())
