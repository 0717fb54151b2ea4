"""Streaming versions of the daily ad and trip reports.

Each ``start_*`` function starts a query over Parquet files arriving in a
folder and returns it; ``available_now=True`` processes what is there and
stops, which also serves as a restartable batch run.  Results are read with
the matching ``read_*`` function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.events import click_count, ctr, is_click, is_view, revenue, view_count
from clickwise.sources.files import read_or_empty
from clickwise.sources.schemas import AD_EVENTS, TAXI_TRIPS
from clickwise.streaming.sinks import ChangeLog, PartitionUpsert, file_stream, newest

DAILY_EVENT_STATS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("all_event_count", T.LongType()),
    T.StructField("view_event_count", T.LongType()),
    T.StructField("click_event_count", T.LongType()),
    T.StructField("unique_ad_count", T.LongType()),
    T.StructField("unique_campaign_count", T.LongType()),
])

DAILY_REVENUE = T.StructType([T.StructField("date", T.DateType()), T.StructField("proceed", T.DoubleType())])

AD_DAY_COUNTS = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
])

FIRST_CLICK_ADS = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("first_click", T.TimestampType()),
    T.StructField("first_view", T.TimestampType()),
])

TRIP_HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("window_day", T.DateType()),
])

def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ad_event_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The ad log as a stream of Parquet files arriving in ``source``, with its declared schema."""
    return file_stream(spark, source, AD_EVENTS, file_glob, max_files_per_trigger)


def _daily_totals(rows: DataFrame) -> DataFrame:
    """Per day the latest event counts, and the sum of the new ads and campaigns of all batches."""
    counts = ["all_event_count", "view_event_count", "click_event_count"]
    return rows.groupBy("date").agg(
        *[F.max(c).alias(c) for c in counts],  # they only grow
        *[F.sum(c).alias(c) for c in ("unique_ad_count", "unique_campaign_count")],
    )


def _daily_stats_log(target: str) -> ChangeLog:
    return ChangeLog(target, DAILY_EVENT_STATS, _daily_totals)


def sightings(events: DataFrame) -> DataFrame:
    """Running counts per day (``kind`` is ``day``), and every ad and campaign seen on it.

    Each is one group, and so one entry of the stream's state, and a batch's rows are
    combined before they are shuffled.  All rows of a batch carry its start time, which a
    replay repeats.  So a group is new in the batch where ``first_batch`` is ``last_batch``.
    """
    kinds = F.array(
        F.struct(F.lit("day").alias("kind"), F.lit(None).cast("long").alias("key")),
        F.struct(F.lit("ad").alias("kind"), F.col("ad_id").alias("key")),
        F.struct(F.lit("campaign").alias("kind"), F.col("campaign_union_id").alias("key")),
    )
    return events.select("date", "event", F.current_timestamp().alias("batch"), F.inline(kinds)).groupBy("date", "kind", "key").agg(
        F.count(F.lit(1)).alias("events"), view_count("views"), click_count("clicks"),
        F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"),
    )


def start_daily_event_stats(spark: SparkSession, source: str, target: str, checkpoint: str,
                            file_glob: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Per-day events, views, clicks and exact distinct ads and campaigns.

    A batch writes one row for each day it holds: the day's counts so far, and how many ads
    and campaigns were seen on it for the first time.  ``read_daily_event_stats`` adds them up.
    """
    log = _daily_stats_log(target)

    def daily(batch: DataFrame, batch_id: int) -> None:
        kind, new = F.col("kind"), F.col("first_batch") == F.col("last_batch")
        log(batch.groupBy("date").agg(
            *[F.max(F.when(kind == "day", F.col(c))).alias(name) for c, name in
              (("events", "all_event_count"), ("views", "view_event_count"), ("clicks", "click_event_count"))],
            # A missing id is no ad.
            F.count_if(new & (kind == "ad") & F.col("key").isNotNull()).alias("unique_ad_count"),
            F.count_if(new & (kind == "campaign") & F.col("key").isNotNull()).alias("unique_campaign_count"),
        ), batch_id)

    events = ad_event_stream(spark, source, file_glob, max_files_per_trigger)
    return _start(sightings(events), daily, checkpoint, available_now)


def read_daily_event_stats(spark: SparkSession, target: str) -> DataFrame:
    """The current content of a ``start_daily_event_stats`` target."""
    return _daily_stats_log(target).read(spark)


def start_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per-day revenue (CPC clicks plus CPM views per thousand), unrounded."""
    events = ad_event_stream(spark, source, file_glob, max_files_per_trigger)
    daily = events.groupBy("date").agg(revenue().alias("proceed"))
    sink = PartitionUpsert(target, DAILY_REVENUE, ["date"], "date", f"{checkpoint}/_staging")
    return _start(daily, sink, checkpoint, available_now)


def start_ad_day_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per (ad, day): events, views, clicks and CTR; a batch writes only the pairs it changed."""
    events = ad_event_stream(spark, source, file_glob, max_files_per_trigger)
    counts = events.groupBy("ad_id", "date").agg(
        F.count(F.lit(1)).alias("event_count"), view_count("view_count"), click_count("click_count")
    ).withColumn("ctr", ctr("click_count", "view_count"))
    return _start(counts, _ad_day_log(target), checkpoint, available_now)


def _ad_day_log(target: str) -> ChangeLog:
    return ChangeLog(target, AD_DAY_COUNTS, lambda rows: newest(rows, ["ad_id", "date"]))


def read_ad_day_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current content of a ``start_ad_day_counts`` target."""
    return _ad_day_log(target).read(spark)


def start_first_event_is_click(spark: SparkSession, source: str, target: str, checkpoint: str,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Ads whose earliest view-or-click is a click; a late earlier view removes an ad.

    The target keeps every ad's earliest click and view, and a batch writes only the ads it
    holds; ``read_first_event_is_click`` derives the members.
    """
    events = ad_event_stream(spark, source, file_glob, max_files_per_trigger)
    firsts = events.groupBy("ad_id").agg(
        F.min(F.when(is_click(), F.col("time"))).alias("first_click"),
        F.min(F.when(is_view(), F.col("time"))).alias("first_view"),
    )
    return _start(firsts, _first_click_log(target), checkpoint, available_now)


def _first_click_log(target: str) -> ChangeLog:
    return ChangeLog(target, FIRST_CLICK_ADS, lambda rows: newest(rows, ["ad_id"]))


def start_dedup_ad_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append each distinct ad-log row once to a Parquet sink, however late its repeat comes.

    De-duplication keys on all eleven columns (NULLs equal) without a
    watermark, so the state keeps every distinct row; the file sink's commit
    log makes the appends exactly-once across restarts.
    """
    events = ad_event_stream(spark, source, file_glob, max_files_per_trigger)
    distinct = events.dropDuplicates(AD_EVENTS.fieldNames())
    writer = (
        distinct.writeStream.outputMode("append").format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_trip_hourly_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Trips and summed totals per start hour; late trips update their hour."""
    trips = file_stream(spark, source, TAXI_TRIPS, file_glob, max_files_per_trigger)
    hourly = trips.groupBy(F.window("trip_start_timestamp", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.coalesce(F.sum("trip_total"), F.lit(0.0)).alias("total"),
    ).withColumn(
        "window_day", F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int"))
    )
    sink = PartitionUpsert(target, TRIP_HOURLY, ["window_start"], "window_day", f"{checkpoint}/_staging")
    return _start(hourly, sink, checkpoint, available_now)


def read_target(spark: SparkSession, target: str, schema: T.StructType, drop: tuple[str, ...] = ()) -> DataFrame:
    """The current content of an upserted target table."""
    keep = [c for c in schema.fieldNames() if c not in drop]
    return read_or_empty(spark, target, schema).select(*keep)


def read_first_event_is_click(spark: SparkSession, target: str) -> DataFrame:
    """Member ads of a ``start_first_event_is_click`` target."""
    firsts = _first_click_log(target).read(spark)
    member = F.col("first_click").isNotNull() & (
        F.col("first_view").isNull() | (F.col("first_click") < F.col("first_view"))
    )
    return firsts.where(member).select("ad_id")
