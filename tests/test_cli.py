"""The command-line runner drives the same jobs."""

import os
import tempfile

from clickwise.__main__ import build_parser, main
from tests.compare import data_dir


def test_parser_lists_reports():
    args = build_parser().parse_args(["report", "daily_event_stats", "/in", "/out"])
    assert args.name == "daily_event_stats"


def test_report_and_training_sets(spark):
    out = tempfile.mkdtemp(prefix="clickwise-cli-")
    assert main(["report", "trip_count", data_dir("sf0.001"), f"{out}/trip_count"]) == 0
    assert spark.read.parquet(f"{out}/trip_count").first().trip_count > 0
    events = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    assert main(["build-training-sets", events, f"{out}/sets"]) == 0
    assert {p for p in os.listdir(f"{out}/sets") if not p.startswith("_")} == {"train", "test", "validate"}


def test_stream_and_merge_commands(spark):
    from clickwise.streaming.reports import DAILY_REVENUE, read_target

    out = tempfile.mkdtemp(prefix="clickwise-cli-")
    tables = data_dir("sf0.001")
    assert main(["stream", "daily_revenue", tables, f"{out}/rev", f"{out}/chk", "--glob", "ad_events.parquet"]) == 0
    assert read_target(spark, f"{out}/rev", DAILY_REVENUE).count() > 0
    events = os.path.join(tables, "ad_events.parquet")
    assert main(["build-ad-day-table", events, f"{out}/table"]) == 0
    assert main(["merge-ad-day-increment", events, f"{out}/table", "again"]) == 0
    counts = spark.read.parquet(f"{out}/table").agg({"event_count": "sum"}).first()[0]
    assert counts == 2 * spark.read.parquet(events).count()
