"""A log where one ad holds 40% of all rows: every ad report against its reference SQL."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise.plans import reports
from clickwise.plans.reference_sql import REFERENCE_SQL
from clickwise.sources.schemas import AD_EVENTS
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

AD_REPORTS = [name for name, sql in REFERENCE_SQL.items() if "taxi_" not in sql and "ctr_train" not in sql]


@pytest.fixture(scope="module")
def skewed_dir(spark):
    """A log made up for the test: ad 42 gets 2 of every 5 rows, the rest spread over 997 ads."""
    n = 60000
    start = int(dt.datetime(2026, 3, 31, 21, 0, tzinfo=dt.timezone.utc).timestamp())
    i = F.col("id")
    day = (i % 14).cast("int")
    events = spark.range(n).select(
        F.date_add(F.lit(dt.date(2026, 4, 1)), day).alias("date"),
        F.timestamp_seconds(F.lit(start) + day * 86400 + (i * 7919) % 86400).alias("time"),
        F.when(i % 7 == 0, "click").when(i % 101 == 0, "View").otherwise("view").alias("event"),
        F.when(i % 10 < 5, "android").when(i % 10 < 8, "ios").when(i % 10 < 9, "web").alias("platform"),
        F.when(i % 5 < 2, F.lit(42)).otherwise(i % 997).cast("bigint").alias("ad_id"),
        (i % 13).cast("bigint").alias("client_union_id"),
        (i % 31).cast("bigint").alias("campaign_union_id"),
        F.when(i % 3 == 0, "CPC").otherwise("CPM").alias("ad_cost_type"),
        (F.lit(100.5) + (i % 9)).alias("ad_cost"),
        (i % 2).cast("int").alias("has_video"),
        F.when(i % 11 == 0, F.lit(None)).otherwise(i % 5000).cast("decimal(10,0)").alias("target_audience_count"),
    )
    folder = tempfile.mkdtemp(prefix="clickwise-skew-")
    events.select(*AD_EVENTS.fieldNames()).coalesce(4).write.parquet(os.path.join(folder, "ad_events.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(AD_REPORTS))
def test_hot_ad_reports_match_reference(spark, skewed_dir, name):
    df = getattr(reports, name)(spark, skewed_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(skewed_dir), REFERENCE_SQL[name]), context=name)


@pytest.mark.parametrize("name", ["daily_event_stats", "ad_features", "ctr_percentile_by_day", "anomaly_report"])
def test_hot_keys_are_combined_before_the_shuffle(spark, skewed_dir, name):
    plan = getattr(reports, name)(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    scan_side = plan.split("Exchange hashpartitioning")[-1]
    assert "HashAggregate" in scan_side, f"{name}: no map-side aggregate below the first shuffle"
