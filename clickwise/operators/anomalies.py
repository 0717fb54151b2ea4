"""Log anomalies: clicks without (enough) views and clicks logged before views.

A logging bug shows up as groups with more clicks than views.  Checking it per
attribute (day and platform, cost type, video flag, campaign) shows what the bug
follows; a group can be anomalous even when its ad is not overall.

The "first event" questions use conditional minima (``min(time) filter click``
against ``min(time) filter view``), which hash-aggregate with partial
aggregation instead of sorting each ad's events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import click_count, is_click, is_view, view_count
from clickwise.functions.timecols import local_date
from clickwise.operators.ads import LOCAL_DAY_SQL, event_counts


def anomalous_ad_count(ads: DataFrame) -> DataFrame:
    """One row: ads with fewer views than clicks, and ads with clicks but no views."""
    per_ad = event_counts(ads, ["ad_id"])
    return per_ad.agg(
        F.count_if(F.col("views") < F.col("clicks")).alias("ad_count"),
        F.count_if((F.col("clicks") > 0) & (F.col("views") == 0)).alias("no_view_ad_count"),
    )


ANOMALOUS_AD_COUNT_SQL = """
WITH a AS (SELECT ad_id, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id)
SELECT CAST(count_if(v < c) AS BIGINT) AS ad_count,
       CAST(count_if(c > 0 AND v = 0) AS BIGINT) AS no_view_ad_count
FROM a
"""


def anomalies_by(ads: DataFrame, attrs: Sequence[str | Column], with_counts: bool = False) -> DataFrame:
    """(ad, attributes) groups with fewer views than clicks.

    ``attrs`` are columns or named expressions; NULL values form their own group.
    """
    groups = event_counts(ads, ["ad_id", *attrs]).where(F.col("views") < F.col("clicks"))
    keep = [c for c in groups.columns if c not in ("views", "clicks")]
    if with_counts:
        return groups.select(*keep, F.col("views").alias("view_count"), F.col("clicks").alias("click_count"))
    return groups.select(*keep)


def anomalies_by_day_platform(ads: DataFrame) -> DataFrame:
    """(ad, local day of ``time``, platform) groups with fewer views than clicks, and the gap."""
    groups = event_counts(ads, ["ad_id", local_date("time").alias("day"), "platform"])
    return groups.where(F.col("views") < F.col("clicks")).select(
        "ad_id", "day", "platform", (F.col("views") - F.col("clicks")).alias("view_minus_click")
    )


ANOMALIES_BY_DAY_PLATFORM_SQL = f"""
SELECT ad_id, {LOCAL_DAY_SQL} AS day, platform,
       CAST(count_if(event = 'view') - count_if(event = 'click') AS BIGINT) AS view_minus_click
FROM ad_events
GROUP BY ALL
HAVING count_if(event = 'view') < count_if(event = 'click')
"""


def anomalies_by_cost_type(ads: DataFrame) -> DataFrame:
    """(ad, cost type) groups with fewer views than clicks."""
    return anomalies_by(ads, ["ad_cost_type"])


ANOMALIES_BY_COST_TYPE_SQL = """
SELECT ad_id, ad_cost_type FROM ad_events GROUP BY ad_id, ad_cost_type
HAVING count_if(event = 'view') < count_if(event = 'click')
"""


def anomalies_by_video(ads: DataFrame) -> DataFrame:
    """(ad, video flag) groups with fewer views than clicks."""
    return anomalies_by(ads, ["has_video"])


ANOMALIES_BY_VIDEO_SQL = """
SELECT ad_id, has_video FROM ad_events GROUP BY ad_id, has_video
HAVING count_if(event = 'view') < count_if(event = 'click')
"""


def anomalies_by_campaign(ads: DataFrame) -> DataFrame:
    """(ad, campaign) groups with fewer views than clicks, with their counts."""
    return anomalies_by(ads, ["campaign_union_id"], with_counts=True)


ANOMALIES_BY_CAMPAIGN_SQL = """
SELECT ad_id, campaign_union_id,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count
FROM ad_events GROUP BY ad_id, campaign_union_id
HAVING count_if(event = 'view') < count_if(event = 'click')
"""


def anomalies_by_audience(ads: DataFrame) -> DataFrame:
    """(ad, target audience size) groups with fewer views than clicks (NULL size its own group)."""
    return anomalies_by(ads, ["target_audience_count"], with_counts=True)


ANOMALIES_BY_AUDIENCE_SQL = """
SELECT ad_id, target_audience_count,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count
FROM ad_events GROUP BY ad_id, target_audience_count
HAVING count_if(event = 'view') < count_if(event = 'click')
"""


def first_times(ads: DataFrame) -> DataFrame:
    """Per ad: earliest click and earliest view ``time`` (NULL when there is none)."""
    return ads.groupBy("ad_id").agg(
        F.min(F.when(is_click(), F.col("time"))).alias("first_click"),
        F.min(F.when(is_view(), F.col("time"))).alias("first_view"),
    )


def click_before_view(ads: DataFrame) -> DataFrame:
    """Ads with a click and a view whose first click is strictly before the first view."""
    return first_times(ads).where(F.col("first_click") < F.col("first_view")).select("ad_id")


CLICK_BEFORE_VIEW_SQL = """
SELECT ad_id FROM ad_events GROUP BY ad_id
HAVING min(CASE WHEN event = 'click' THEN "time" END) < min(CASE WHEN event = 'view' THEN "time" END)
"""


def first_event_is_click(ads: DataFrame) -> DataFrame:
    """Ads whose earliest view-or-click is a click (ads never viewed included; ties excluded)."""
    ft = first_times(ads)
    member = F.col("first_click").isNotNull() & (
        F.col("first_view").isNull() | (F.col("first_click") < F.col("first_view"))
    )
    return ft.where(member).select("ad_id")


FIRST_EVENT_IS_CLICK_SQL = """
SELECT ad_id FROM ad_events GROUP BY ad_id
HAVING min(CASE WHEN event = 'click' THEN "time" END) IS NOT NULL
   AND (min(CASE WHEN event = 'view' THEN "time" END) IS NULL
        OR min(CASE WHEN event = 'click' THEN "time" END) < min(CASE WHEN event = 'view' THEN "time" END))
"""


def anomaly_report(ads: DataFrame) -> DataFrame:
    """Triage rows for ads with fewer views than clicks.

    Counts, local day of the first click, the sorted distinct platforms, cost
    types and video flags seen on the ad's clicks, and its number of campaigns.
    A first aggregation per (ad, campaign, platform, cost type, video flag)
    folds the log to a few rows per ad, so the sets are built from those.
    """
    combos = ads.groupBy("ad_id", "campaign_union_id", "platform", "ad_cost_type", "has_video").agg(
        view_count("views"),
        click_count("clicks"),
        F.min(F.when(is_click(), F.col("time"))).alias("first_click"),
    )
    clicked = F.col("clicks") > 0
    per_ad = combos.groupBy("ad_id").agg(
        F.sum("views").alias("view_count"),
        F.sum("clicks").alias("click_count"),
        F.min("first_click").alias("first_click"),
        F.collect_set(F.when(clicked, F.col("platform"))).alias("platforms"),
        F.collect_set(F.when(clicked, F.col("ad_cost_type"))).alias("cost_types"),
        F.collect_set(F.when(clicked, F.col("has_video"))).alias("video_flags"),
        F.count_distinct("campaign_union_id").alias("campaign_count"),
    )
    return per_ad.where(F.col("view_count") < F.col("click_count")).select(
        "ad_id",
        "view_count",
        "click_count",
        local_date("first_click").alias("first_click_day"),
        F.array_sort("platforms").alias("platforms"),
        F.array_sort("cost_types").alias("cost_types"),
        F.array_sort("video_flags").alias("video_flags"),
        "campaign_count",
    )


ANOMALY_REPORT_SQL = f"""
WITH a AS (
  SELECT ad_id,
         CAST(count_if(event = 'view') AS BIGINT) AS view_count,
         CAST(count_if(event = 'click') AS BIGINT) AS click_count,
         min(CASE WHEN event = 'click' THEN "time" END) AS "time",
         coalesce(list_sort(list_distinct(list(platform) FILTER (WHERE event = 'click'))), []::VARCHAR[]) AS platforms,
         coalesce(list_sort(list_distinct(list(ad_cost_type) FILTER (WHERE event = 'click'))), []::VARCHAR[]) AS cost_types,
         coalesce(list_sort(list_distinct(list(has_video) FILTER (WHERE event = 'click'))), []::INTEGER[]) AS video_flags,
         count(DISTINCT campaign_union_id) AS campaign_count
  FROM ad_events GROUP BY ad_id)
SELECT ad_id, view_count, click_count, {LOCAL_DAY_SQL} AS first_click_day,
       platforms, cost_types, video_flags, campaign_count
FROM a WHERE view_count < click_count
"""


def campaign_anomalies(ads: DataFrame) -> DataFrame:
    """Campaigns with anomalous ads, and how much of their traffic those ads carry.

    Per campaign: ``ad_count`` (distinct ads), ``anomalous_ad_count`` (ads with
    fewer views than clicks within the campaign), ``event_count`` and
    ``anomalous_event_share`` (share of the campaign's rows logged by those
    ads).  Only campaigns with at least one anomalous ad are returned.
    """
    per_ad = ads.groupBy("campaign_union_id", "ad_id").agg(
        F.count(F.lit(1)).alias("events"), view_count("views"), click_count("clicks")
    )
    bad = F.col("views") < F.col("clicks")
    per_campaign = per_ad.groupBy("campaign_union_id").agg(
        F.count(F.lit(1)).alias("ad_count"),
        F.count_if(bad).alias("anomalous_ad_count"),
        F.sum("events").alias("event_count"),
        F.coalesce(F.sum(F.when(bad, F.col("events"))), F.lit(0)).alias("anomalous_events"),
    )
    return per_campaign.where(F.col("anomalous_ad_count") > 0).select(
        "campaign_union_id",
        "ad_count",
        "anomalous_ad_count",
        "event_count",
        (F.col("anomalous_events").cast("double") / F.col("event_count").cast("double")).alias("anomalous_event_share"),
    )


CAMPAIGN_ANOMALIES_SQL = """
WITH a AS (SELECT campaign_union_id, ad_id, count(*) AS n,
                  count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY campaign_union_id, ad_id)
SELECT campaign_union_id, count(*) AS ad_count, CAST(count_if(v < c) AS BIGINT) AS anomalous_ad_count,
       CAST(sum(n) AS BIGINT) AS event_count,
       CAST(coalesce(sum(n) FILTER (WHERE v < c), 0) AS DOUBLE) / sum(n) AS anomalous_event_share
FROM a GROUP BY campaign_union_id
HAVING count_if(v < c) > 0
"""
