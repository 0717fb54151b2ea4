"""Streaming jobs over a folder of tables.

A table ``<table>.parquet`` that is a folder is watched as a landing folder; of one that
is a single file, the folder around it is watched for that name.  The job processes
everything available, stops, and returns the target table.  A missing table is an error.  Checkpoint and target live in a fresh folder under
``spark.checkpoint.dir``; rerunning ``start_*`` with the same folders resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.session import fresh_dir
from clickwise.sources.files import is_folder
from clickwise.sources.schemas import AD_EVENTS
from clickwise.sources.tables import table_path
from clickwise.streaming import reports as S
from clickwise.streaming.sinks import run_available


def _run(spark: SparkSession, tables_dir: str, table: str, start, name: str):
    base = fresh_dir(spark, name)
    target, checkpoint = f"{base}/target", f"{base}/checkpoint"
    source, name = table_path(tables_dir, table), f"{table}.parquet"
    if is_folder(spark, source):
        run_available(start(spark, source, target, checkpoint))
    else:
        run_available(start(spark, tables_dir, target, checkpoint, file_glob=name))
    return target


def stream_daily_event_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events, views, clicks and distinct ads and campaigns, maintained from the ad-log stream."""
    target = _run(spark, tables_dir, "ad_events", S.start_daily_event_stats, "stream_daily_event_stats")
    return S.read_daily_event_stats(spark, target)


def stream_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue maintained from the ad-log stream."""
    target = _run(spark, tables_dir, "ad_events", S.start_daily_revenue, "stream_daily_revenue")
    return S.read_target(spark, target, S.DAILY_REVENUE)


def stream_ad_day_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-(ad, day) counts and CTR upserted from the ad-log stream."""
    target = _run(spark, tables_dir, "ad_events", S.start_ad_day_counts, "stream_ad_day_counts")
    return S.read_ad_day_counts(spark, target)


def stream_first_event_is_click_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads whose earliest view-or-click is a click, maintained from the ad-log stream."""
    target = _run(spark, tables_dir, "ad_events", S.start_first_event_is_click, "stream_first_event_is_click")
    return S.read_first_event_is_click(spark, target)


def stream_dedup_ad_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad log delivered with exact repeats removed, from the ad-log stream."""
    target = _run(spark, tables_dir, "ad_events", S.start_dedup_ad_events, "stream_dedup_ad_events")
    return spark.read.parquet(target).select(*AD_EVENTS.fieldNames())


def stream_trip_hourly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and summed totals per start hour, maintained from the trip stream."""
    target = _run(spark, tables_dir, "taxi_trips", S.start_trip_hourly_counts, "stream_trip_hourly_counts")
    return S.read_target(spark, target, S.TRIP_HOURLY, drop=("window_day",))
