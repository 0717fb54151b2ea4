"""Batch increments merged into a per-(ad, day) count table.

``build_ad_day_count_table`` writes the table from a first batch of events;
``merge_ad_day_increment`` adds a later batch.  Only the days an increment
touches are rewritten: their current rows are combined with the increment's
counts by key (counts add up, CTR is recomputed) and swapped in with a dynamic
partition overwrite.

Applied increments are recorded under ``<table>/_increments``.  A merge first
stages the merged rows and records the increment as prepared, then swaps them
in and records it as committed.  Merging a committed increment again is
refused.  A merge interrupted after staging is finished from its staged rows
before any other increment is prepared, so each increment is counted exactly
once and no later increment is computed from a half-swapped table.  Merges
into one table are expected to run one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.events import ctr
from clickwise.operators.ads import ad_day_counts
from clickwise.sources.files import path_exists, read_or_empty, replace_partitions
from clickwise.streaming.reports import AD_DAY_COUNTS


class IncrementAlreadyApplied(RuntimeError):
    """The increment id was merged before; merging it again would double count."""


def _log(table: str, state: str, increment_id: str) -> str:
    return f"{table.rstrip('/')}/_increments/{state}/id={increment_id}"


def _mark(spark: SparkSession, table: str, state: str, increment_id: str) -> None:
    spark.createDataFrame([(increment_id,)], "increment_id string").write.mode("overwrite").parquet(
        _log(table, state, increment_id)
    )


def _swap_in(spark: SparkSession, staged_path: str, table: str) -> None:
    replace_partitions(spark.read.schema(AD_DAY_COUNTS).parquet(staged_path), table, "date", ["ad_id"])


def build_ad_day_count_table(events: DataFrame, table: str) -> None:
    """Write the count table, partitioned by stored date, from a first batch of events."""
    ad_day_counts(events).select(*AD_DAY_COUNTS.fieldNames()).write.mode("overwrite").partitionBy("date").parquet(
        table
    )


def _recorded(spark: SparkSession, table: str, state: str) -> set[str]:
    folder = f"{table.rstrip('/')}/_increments/{state}"
    if not path_exists(spark, folder):
        return set()
    return {r[0] for r in spark.read.parquet(folder).select("increment_id").distinct().collect()}


def _staged_path(table: str, increment_id: str) -> str:
    return f"{table.rstrip('/')}/_increments/staged/id={increment_id}"


def pending_increments(spark: SparkSession, table: str) -> list[str]:
    """Increments staged and recorded as prepared whose swap-in was not committed."""
    return sorted(_recorded(spark, table, "prepared") - _recorded(spark, table, "committed"))


def merge_ad_day_increment(events: DataFrame, table: str, increment_id: str) -> str:
    """Merge a batch of events into the count table; returns ``'merged'`` or ``'resumed'``.

    Raises IncrementAlreadyApplied if ``increment_id`` was committed before.
    Pending increments of earlier interrupted merges are finished first.
    """
    spark = events.sparkSession
    if path_exists(spark, _log(table, "committed", increment_id)):
        raise IncrementAlreadyApplied(f"increment {increment_id} is already merged into {table}")
    for pending in pending_increments(spark, table):
        _swap_in(spark, _staged_path(table, pending), table)
        _mark(spark, table, "committed", pending)
        if pending == increment_id:
            return "resumed"
    staged_path = _staged_path(table, increment_id)

    delta = ad_day_counts(events).select("ad_id", "date", "event_count", "view_count", "click_count")
    delta = delta.persist()
    try:
        days = [r[0] for r in delta.select("date").distinct().collect()]
        current = read_or_empty(spark, table, AD_DAY_COUNTS).where(F.col("date").isin(days)).drop("ctr")
        combined = current.unionByName(delta).groupBy("ad_id", "date").agg(
            F.sum("event_count").alias("event_count"),
            F.sum("view_count").alias("view_count"),
            F.sum("click_count").alias("click_count"),
        ).withColumn("ctr", ctr("click_count", "view_count"))
        combined.select(*AD_DAY_COUNTS.fieldNames()).write.mode("overwrite").parquet(staged_path)
    finally:
        delta.unpersist()
    _mark(spark, table, "prepared", increment_id)
    _swap_in(spark, staged_path, table)
    _mark(spark, table, "committed", increment_id)
    return "merged"


def read_ad_day_count_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(AD_DAY_COUNTS).parquet(table).select(*AD_DAY_COUNTS.fieldNames())
