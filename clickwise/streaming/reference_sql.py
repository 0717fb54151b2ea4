"""Reference SQL (DuckDB) for the streaming jobs: each equals its batch report."""

from clickwise.operators import ads as A
from clickwise.operators import anomalies as N
from clickwise.operators.revenue import _REVENUE_SQL_EXPR
from clickwise.sources.schemas import AD_EVENTS_COLUMNS_SQL

STREAM_DAILY_REVENUE_SQL = f"""
SELECT date, CAST({_REVENUE_SQL_EXPR} AS DOUBLE) AS proceed
FROM ad_events
GROUP BY date
"""

STREAM_DEDUP_AD_EVENTS_SQL = f"SELECT DISTINCT {AD_EVENTS_COLUMNS_SQL} FROM ad_events"

STREAM_TRIP_HOURLY_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(trip_start_timestamp) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
       count(*) AS trip_count, coalesce(sum(trip_total), 0.0) AS total
FROM taxi_trips
GROUP BY ALL
"""

STREAM_REFERENCE_SQL = {
    "stream_daily_event_stats": A.DAILY_EVENT_STATS_SQL,
    "stream_daily_revenue": STREAM_DAILY_REVENUE_SQL,
    "stream_ad_day_counts": A.AD_DAY_COUNTS_SQL,
    "stream_first_event_is_click": N.FIRST_EVENT_IS_CLICK_SQL,
    "stream_dedup_ad_events": STREAM_DEDUP_AD_EVENTS_SQL,
    "stream_trip_hourly_counts": STREAM_TRIP_HOURLY_COUNTS_SQL,
}
