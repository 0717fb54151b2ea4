"""Rows for predicting an ad's CTR on a day from what the log held before that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.events import CPC, CPM, click_count, ctr, indicator, view_count

_ATTRIBUTES = ["ad_cost_type", "ad_cost", "has_video", "target_audience_count", "campaign_union_id"]


def _with_past(days: DataFrame, key: str, views: str, clicks: str) -> DataFrame:
    """Add the views and clicks of the key's earlier dates; ``days`` has one row per key and date."""
    earlier = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in (("view_count", views), ("click_count", clicks))])


def next_day_ctr_rows(ads: DataFrame, test_days: int = 3) -> DataFrame:
    """One row per ad and stored date with a view: features known before it, the day's CTR and the ``part``.

    Attributes are those of the ad's earliest row of the date.  Past counts of the ad and of its
    campaign stop at the day before.  So later rows of the log change no feature; they only
    decide which dates are the last ``test_days`` and so in part ``test``.

    The log is first counted by ad, date and attributes; what follows works on at most a row
    for each ad or campaign and date.
    """
    counts = ads.groupBy("ad_id", "date", *_ATTRIBUTES).agg(F.min("time").alias("time"), view_count("view_count"), click_count("click_count"))
    rank = F.struct("time", "ad_cost_type", "ad_cost", "has_video", F.col("target_audience_count").isNull().alias("unknown"), "target_audience_count", "campaign_union_id")
    ad_days = counts.groupBy("ad_id", "date").agg(F.min(rank).alias("first"), F.sum("view_count").alias("view_count"), F.sum("click_count").alias("click_count"))
    age = F.datediff("date", F.min("date").over(Window.partitionBy("ad_id")))
    ad_days = _with_past(ad_days, "ad_id", "past_views", "past_clicks").withColumn("age_days", age)
    campaign_days = counts.groupBy("campaign_union_id", "date").agg(F.sum("view_count").alias("view_count"), F.sum("click_count").alias("click_count"))
    campaigns = _with_past(campaign_days, "campaign_union_id", "campaign_views", "campaign_clicks").drop("view_count", "click_count")
    last_date = ads.agg(F.max("date")).scalar()
    rows = ad_days.where("view_count > 0").select("*", F.col("first.campaign_union_id"), F.col("first.ad_cost_type"))
    return rows.join(campaigns, ["campaign_union_id", "date"]).select(
        "ad_id", "date", "campaign_union_id", indicator("ad_cost_type", CPM).alias("is_cpm"), indicator("ad_cost_type", CPC).alias("is_cpc"),
        "first.ad_cost", "first.has_video", "first.target_audience_count", "age_days", "past_views", "past_clicks", "campaign_views", "campaign_clicks",
        "view_count", "click_count", ctr("click_count", "view_count").alias("ctr"),
        F.when(F.datediff(last_date, "date") < test_days, "test").otherwise("train").alias("part"),
    )


NEXT_DAY_CTR_SQL = """
WITH ad_days AS (
  SELECT ad_id, date, count_if(event = 'view') AS v, count_if(event = 'click') AS c,
         arg_min(struct_pack(campaign := campaign_union_id, kind := ad_cost_type, cost := ad_cost, video := has_video, tac := target_audience_count),
                 struct_pack(t := "time", k := ad_cost_type, p := ad_cost, v := has_video, n := target_audience_count IS NULL,
                             a := target_audience_count, u := campaign_union_id)) AS f
  FROM ad_events GROUP BY ad_id, date),
campaign_days AS (
  SELECT campaign_union_id, date, count_if(event = 'view') AS v, count_if(event = 'click') AS c FROM ad_events GROUP BY campaign_union_id, date)
SELECT d.ad_id, d.date, d.f.campaign AS campaign_union_id, CAST(d.f.kind = 'CPM' AS INTEGER) AS is_cpm, CAST(d.f.kind = 'CPC' AS INTEGER) AS is_cpc,
       d.f.cost AS ad_cost, d.f.video AS has_video, d.f.tac AS target_audience_count,
       CAST(d.date - (SELECT min(date) FROM ad_days p WHERE p.ad_id = d.ad_id) AS INTEGER) AS age_days,
       CAST(coalesce((SELECT sum(v) FROM ad_days p WHERE p.ad_id = d.ad_id AND p.date < d.date), 0) AS BIGINT) AS past_views,
       CAST(coalesce((SELECT sum(c) FROM ad_days p WHERE p.ad_id = d.ad_id AND p.date < d.date), 0) AS BIGINT) AS past_clicks,
       CAST(coalesce((SELECT sum(v) FROM campaign_days p WHERE p.campaign_union_id = d.f.campaign AND p.date < d.date), 0) AS BIGINT) AS campaign_views,
       CAST(coalesce((SELECT sum(c) FROM campaign_days p WHERE p.campaign_union_id = d.f.campaign AND p.date < d.date), 0) AS BIGINT) AS campaign_clicks,
       CAST(v AS BIGINT) AS view_count, CAST(c AS BIGINT) AS click_count, CAST(c AS DOUBLE) / v AS ctr,
       CASE WHEN d.date > (SELECT max(date) FROM ad_events) - 3 THEN 'test' ELSE 'train' END AS part
FROM ad_days d WHERE v > 0
"""
