"""Plan shape: pruning and pushdown reach the scan, and no Python runs in the reports."""

import pytest

from clickwise.plans import reports
from tests.compare import data_dir

REPORTS = [
    "daily_event_stats", "top_ad_days", "top_ads_by_ctr", "ctr_summary_all_ads", "anomalous_ad_count",
    "anomalies_by_day_platform", "click_before_view", "first_event_is_click", "ctr_by_video",
    "ctr_percentile_on_day", "daily_revenue", "platform_view_share", "ad_features", "anomaly_report",
    "trips_by_car_model", "make_trip_stats", "longest_trip", "top_tip_dates", "describe_trip_columns",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_group_collection(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "collect_list"):
        assert marker not in text, f"{name} plans {marker}"


def test_day_filter_is_pushed_to_the_scan(spark):
    text = plan_text(reports.ctr_percentile_on_day(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2026-04-04)]" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(reports.top_ads_by_ctr(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event:string,ad_id:bigint>" in text


def test_top_k_is_planned_as_take_ordered(spark):
    text = plan_text(reports.top_ad_days(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_day_filter_prunes_date_partitions(spark, tmp_path):
    import os

    from clickwise.operators.ads import ctr_percentile_on_day
    from clickwise.plans import jobs
    from clickwise.sources.schemas import AD_EVENTS
    from clickwise.sources.tables import read_declared

    src = os.path.join(data_dir("sf0.001"), "ad_events.parquet")
    jobs.clean_ad_events(spark, src, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean = read_declared(spark, str(tmp_path / "clean"), AD_EVENTS)
    text = plan_text(ctr_percentile_on_day(clean, "2026-04-04"))
    assert "PartitionFilters: [isnotnull(date" in text and "(date#" in text
    assert "PushedFilters: [IsNotNull(date)" not in text
