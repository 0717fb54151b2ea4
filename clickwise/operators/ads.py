"""Traffic and click-through-rate reports over the ad event log.

Every function takes the ad event DataFrame (schema ``sources.schemas.AD_EVENTS``)
and returns a lazy DataFrame.  Rows with any other ``event`` spelling count as
events but neither as views nor clicks; repeated rows count each time.

Scale notes: all counters are hash aggregates with partial aggregation, so a hot
ad (a third of all rows) is folded map-side into one row per task before the
shuffle.  Distinct counts are computed from a first aggregation keyed on the
distinct column, so the shuffle carries pre-aggregated rows.  Medians and
percentiles use ``functions.quantiles.exact_percentiles``, which never sorts a
whole group in one task.  Top-k reports sort with ``orderBy(...).limit(k)``,
planned as a per-partition top-k and a merge of k rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.events import click_count, ctr, is_view, valid_ctr_filter, view_count
from clickwise.functions.numeric import round_half_away
from clickwise.functions.quantiles import exact_percentiles, one_row
from clickwise.functions.timecols import hour_floor, local_date, local_hour

# DuckDB spelling of the business day of ``time`` (UTC+03:00), for reference SQL.
LOCAL_DAY_SQL = "(DATE '1970-01-01' + CAST(floor((epoch_us(\"time\") + 10800000000) / 86400000000) AS INTEGER))"


def event_counts(ads: DataFrame, keys: Sequence[str | Column], events: bool = False) -> DataFrame:
    """Views and clicks (and optionally all events) per group of ``keys``."""
    aggs = [view_count("views"), click_count("clicks")]
    if events:
        aggs.append(F.count(F.lit(1)).alias("events"))
    return ads.groupBy(*keys).agg(*aggs)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``order`` must end in a unique key so ranks are deterministic.  The limit is
    applied before the window, so the window only sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------- daily traffic

def daily_event_stats(ads: DataFrame) -> DataFrame:
    """Per stored ``date``: all events, views, clicks, exact distinct ads and campaigns."""
    per_pair = ads.groupBy("date", "ad_id", "campaign_union_id").agg(
        F.count(F.lit(1)).alias("events"), view_count("views"), click_count("clicks")
    )
    return per_pair.groupBy("date").agg(
        F.sum("events").alias("all_event_count"),
        F.sum("views").alias("view_event_count"),
        F.sum("clicks").alias("click_event_count"),
        F.count_distinct("ad_id").alias("unique_ad_count"),
        F.count_distinct("campaign_union_id").alias("unique_campaign_count"),
    )


DAILY_EVENT_STATS_SQL = """
SELECT date,
       count(*) AS all_event_count,
       CAST(count_if(event = 'view') AS BIGINT) AS view_event_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_event_count,
       count(DISTINCT ad_id) AS unique_ad_count,
       count(DISTINCT campaign_union_id) AS unique_campaign_count
FROM ad_events
GROUP BY date
"""


def daily_stats_by_platform(ads: DataFrame) -> DataFrame:
    """Per stored ``date`` and platform (NULL its own group): events, views, clicks, distinct ads."""
    per_ad = ads.groupBy("date", "platform", "ad_id").agg(
        F.count(F.lit(1)).alias("events"), view_count("views"), click_count("clicks")
    )
    return per_ad.groupBy("date", "platform").agg(
        F.sum("events").alias("event_count"),
        F.sum("views").alias("view_count"),
        F.sum("clicks").alias("click_count"),
        F.count(F.lit(1)).alias("ad_count"),
    )


DAILY_STATS_BY_PLATFORM_SQL = """
SELECT date, platform,
       count(*) AS event_count,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count,
       count(DISTINCT ad_id) AS ad_count
FROM ad_events
GROUP BY date, platform
"""


def hourly_event_counts(ads: DataFrame) -> DataFrame:
    """Views, clicks and all events per clock hour of ``time``."""
    return ads.groupBy(hour_floor("time").alias("hour_start")).agg(
        view_count("view_count"), click_count("click_count"), F.count(F.lit(1)).alias("event_count")
    )


HOURLY_EVENT_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us("time") / 3600000000) * 3600000000 AS BIGINT)) AS hour_start,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count,
       count(*) AS event_count
FROM ad_events
GROUP BY hour_start
"""


def hourly_ctr_profile(ads: DataFrame) -> DataFrame:
    """Views, clicks and CTR per local (UTC+03:00) hour of day, over all days."""
    return (
        event_counts(ads, [local_hour("time").alias("hour")])
        .select("hour", F.col("views").alias("view_count"), F.col("clicks").alias("click_count"))
        .withColumn("ctr", ctr("click_count", "view_count"))
    )


HOURLY_CTR_PROFILE_SQL = """
SELECT CAST(floor((epoch_us("time") + 10800000000) / 3600000000) % 24 AS INTEGER) AS hour,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count,
       CAST(count_if(event = 'click') AS DOUBLE) / nullif(count_if(event = 'view'), 0) AS ctr
FROM ad_events
GROUP BY ALL
"""


def ad_lifetime(ads: DataFrame) -> DataFrame:
    """Per ad: first and last local day of activity, distinct active days, views, clicks and CTR.

    Active days are counted from a first aggregation per (ad, day), so the
    distinct count runs on one row per ad and day.
    """
    per_day = event_counts(ads, ["ad_id", local_date("time").alias("day")])
    return per_day.groupBy("ad_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("views").alias("view_count"),
        F.sum("clicks").alias("click_count"),
    ).withColumn("ctr", ctr("click_count", "view_count"))


AD_LIFETIME_SQL = f"""
SELECT ad_id, min({LOCAL_DAY_SQL}) AS first_day, max({LOCAL_DAY_SQL}) AS last_day,
       count(DISTINCT {LOCAL_DAY_SQL}) AS active_days,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count,
       CAST(count_if(event = 'click') AS DOUBLE) / nullif(count_if(event = 'view'), 0) AS ctr
FROM ad_events
GROUP BY ad_id
"""


def ctr_by_ad_age(ads: DataFrame) -> DataFrame:
    """Views, clicks and CTR by an ad's age in local days since its first viewed day, pooled over ads.

    Days are counted per (ad, local day) first; each ad's first day with a view
    comes from a window over its own day rows (at most one row per day, so a
    hot ad costs no more than any other).  Ads never viewed have no age and are
    left out; days before the first view (clicks only) get negative ages.
    """
    per_day = event_counts(ads, ["ad_id", local_date("time").alias("day")])
    first_view = F.min(F.when(F.col("views") > 0, F.col("day"))).over(Window.partitionBy("ad_id"))
    aged = per_day.withColumn("age_days", F.datediff("day", first_view)).where(F.col("age_days").isNotNull())
    return aged.groupBy("age_days").agg(
        F.count(F.lit(1)).alias("ad_count"),
        F.sum("views").alias("view_count"),
        F.sum("clicks").alias("click_count"),
    ).withColumn("ctr", ctr("click_count", "view_count"))


CTR_BY_AD_AGE_SQL = f"""
WITH d AS (
  SELECT ad_id, {LOCAL_DAY_SQL} AS day,
         count_if(event = 'view') AS v, count_if(event = 'click') AS c
  FROM ad_events GROUP BY ALL),
a AS (SELECT *, CAST(day - min(CASE WHEN v > 0 THEN day END) OVER (PARTITION BY ad_id) AS INTEGER) AS age_days FROM d)
SELECT age_days, count(*) AS ad_count, CAST(sum(v) AS BIGINT) AS view_count, CAST(sum(c) AS BIGINT) AS click_count,
       CAST(sum(c) AS DOUBLE) / nullif(sum(v), 0) AS ctr
FROM a WHERE age_days IS NOT NULL
GROUP BY age_days
"""


def daily_top_ad_share(ads: DataFrame) -> DataFrame:
    """Per stored ``date``: the ad with most rows (ties to the smallest id) and its share."""
    per_ad = ads.groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("ad_id")).alias("neg_id")))
    daily = per_ad.groupBy("date").agg(F.sum("n").alias("all_events"), best.alias("best"))
    return daily.select(
        "date",
        "all_events",
        (-F.col("best.neg_id")).alias("top_ad_id"),
        F.col("best.n").alias("top_ad_events"),
        (F.col("best.n").cast("double") / F.col("all_events").cast("double")).alias("top_share"),
    )


DAILY_TOP_AD_SHARE_SQL = """
WITH d AS (SELECT date, ad_id, count(*) AS n FROM ad_events GROUP BY date, ad_id),
t AS (
  SELECT date, ad_id, n,
         sum(n) OVER (PARTITION BY date) AS all_events,
         row_number() OVER (PARTITION BY date ORDER BY n DESC, ad_id) AS rn
  FROM d)
SELECT date, CAST(all_events AS BIGINT) AS all_events, ad_id AS top_ad_id, n AS top_ad_events,
       CAST(n AS DOUBLE) / all_events AS top_share
FROM t WHERE rn = 1
"""


def ad_day_counts(ads: DataFrame) -> DataFrame:
    """Per (ad, stored ``date``): events, views, clicks and CTR (NULL without views)."""
    counts = ads.groupBy("ad_id", "date").agg(
        F.count(F.lit(1)).alias("event_count"), view_count("view_count"), click_count("click_count")
    )
    return counts.withColumn("ctr", ctr("click_count", "view_count"))


AD_DAY_COUNTS_SQL = """
SELECT ad_id, date,
       count(*) AS event_count,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count,
       CAST(count_if(event = 'click') AS DOUBLE) / nullif(count_if(event = 'view'), 0) AS ctr
FROM ad_events
GROUP BY ad_id, date
"""


def campaign_ctr(ads: DataFrame) -> DataFrame:
    """Per campaign: distinct ads, views, clicks and CTR over the whole log."""
    per_ad = event_counts(ads, ["campaign_union_id", "ad_id"])
    return per_ad.groupBy("campaign_union_id").agg(
        F.count(F.lit(1)).alias("ad_count"),
        F.sum("views").alias("view_count"),
        F.sum("clicks").alias("click_count"),
    ).withColumn("ctr", ctr("click_count", "view_count"))


CAMPAIGN_CTR_SQL = """
SELECT campaign_union_id,
       count(DISTINCT ad_id) AS ad_count,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count,
       CAST(count_if(event = 'click') AS DOUBLE) / nullif(count_if(event = 'view'), 0) AS ctr
FROM ad_events
GROUP BY campaign_union_id
"""


def top_ad_days(ads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (ad, stored date) pairs with most views, then clicks, then ad_id, date."""
    counts = event_counts(ads, ["ad_id", "date"]).select(
        "ad_id", "date", F.col("views").alias("view"), F.col("clicks").alias("click")
    )
    order = [F.col("view").desc(), F.col("click").desc(), F.col("ad_id").asc(), F.col("date").asc()]
    return ranked_top(counts, order, k)


TOP_AD_DAYS_SQL = """
WITH g AS (
  SELECT ad_id, date,
         CAST(count_if(event = 'view') AS BIGINT) AS view,
         CAST(count_if(event = 'click') AS BIGINT) AS click
  FROM ad_events GROUP BY ad_id, date)
SELECT ad_id, date, view, click, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY view DESC, click DESC, ad_id, date) AS INTEGER) AS rank FROM g)
WHERE rank <= 10
"""

# ------------------------------------------------------------------ CTR reports


def top_ads_by_ctr(ads: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` ads by CTR rounded to 3 places, among ads with views and clicks <= views."""
    per_ad = event_counts(ads, ["ad_id"]).where(valid_ctr_filter())
    rated = per_ad.select("ad_id", round_half_away(ctr(), 3).alias("ctr"))
    return ranked_top(rated, [F.col("ctr").desc(), F.col("ad_id").asc()], k)


TOP_ADS_BY_CTR_SQL = """
WITH a AS (SELECT ad_id, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id),
r AS (SELECT ad_id, CAST((2000 * c + v) // (2 * v) AS DOUBLE) / 1000 AS ctr FROM a WHERE v > 0 AND c <= v)
SELECT ad_id, ctr, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY ctr DESC, ad_id) AS INTEGER) AS rank FROM r)
WHERE rank <= 10
"""


def _ctr_mean_median(values: DataFrame, places: int | None) -> DataFrame:
    stats = exact_percentiles(values, "ctr", {"median": 0.5}, mean_col="average")
    row = one_row(stats, ["average", "median"])
    if places is None:
        return row
    return row.select(
        round_half_away("average", places).alias("average"),
        round_half_away("median", places).alias("median"),
    )


def ctr_summary_all_ads(ads: DataFrame) -> DataFrame:
    """Mean and median of per-ad CTR over every ad (no views counts as 0), 5 places."""
    per_ad = event_counts(ads, ["ad_id"])
    values = per_ad.select(F.coalesce(ctr(), F.lit(0.0)).alias("ctr"))
    return _ctr_mean_median(values, 5)


CTR_SUMMARY_ALL_ADS_SQL = """
WITH a AS (SELECT ad_id, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id),
r AS (SELECT CASE WHEN v > 0 THEN CAST(c AS DOUBLE) / v ELSE 0.0 END AS ctr FROM a)
SELECT round(avg(ctr), 5) AS average, round(quantile_cont(ctr, 0.5), 5) AS median FROM r
"""


def ctr_summary_valid_ads(ads: DataFrame) -> DataFrame:
    """Mean and median of per-ad CTR over ads with views and clicks <= views, 5 places."""
    per_ad = event_counts(ads, ["ad_id"]).where(valid_ctr_filter())
    return _ctr_mean_median(per_ad.select(ctr().alias("ctr")), 5)


CTR_SUMMARY_VALID_ADS_SQL = """
WITH a AS (SELECT ad_id, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id),
r AS (SELECT CAST(c AS DOUBLE) / v AS ctr FROM a WHERE v > 0 AND c <= v)
SELECT round(avg(ctr), 5) AS average, round(quantile_cont(ctr, 0.5), 5) AS median FROM r
"""


def ctr_by_video(ads: DataFrame) -> DataFrame:
    """Median and mean CTR of (ad, has_video) groups without, then with, video; unrounded."""
    groups = event_counts(ads, ["ad_id", "has_video"]).where(valid_ctr_filter())
    stats = exact_percentiles(
        groups.select("has_video", ctr().alias("ctr")), "ctr", {"median": 0.5}, by=["has_video"], mean_col="mean"
    )
    wide = stats.select(
        F.when(F.col("has_video") == 0, F.col("median")).alias("median_without_video"),
        F.when(F.col("has_video") == 0, F.col("mean")).alias("avg_without_video"),
        F.when(F.col("has_video") == 1, F.col("median")).alias("median_with_video"),
        F.when(F.col("has_video") == 1, F.col("mean")).alias("avg_with_video"),
    )
    return one_row(wide, wide.columns)


CTR_BY_VIDEO_SQL = """
WITH g AS (SELECT ad_id, has_video, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id, has_video),
r AS (SELECT has_video, CAST(c AS DOUBLE) / v AS ctr FROM g WHERE v > 0 AND c <= v)
SELECT quantile_cont(ctr, 0.5) FILTER (WHERE has_video = 0) AS median_without_video,
       avg(ctr) FILTER (WHERE has_video = 0) AS avg_without_video,
       quantile_cont(ctr, 0.5) FILTER (WHERE has_video = 1) AS median_with_video,
       avg(ctr) FILTER (WHERE has_video = 1) AS avg_with_video
FROM r
"""


def ctr_by_cost_type(ads: DataFrame) -> DataFrame:
    """Per cost type: number of valid (ad, cost type) groups, mean and median CTR."""
    groups = event_counts(ads, ["ad_id", "ad_cost_type"]).where(valid_ctr_filter())
    stats = exact_percentiles(
        groups.select("ad_cost_type", ctr().alias("ctr")),
        "ctr",
        {"median_ctr": 0.5},
        by=["ad_cost_type"],
        count_col="ad_count",
        mean_col="avg_ctr",
    )
    return stats.select("ad_cost_type", "ad_count", "avg_ctr", "median_ctr")


CTR_BY_COST_TYPE_SQL = """
WITH g AS (SELECT ad_id, ad_cost_type, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id, ad_cost_type)
SELECT ad_cost_type, count(*) AS ad_count, avg(CAST(c AS DOUBLE) / v) AS avg_ctr,
       quantile_cont(CAST(c AS DOUBLE) / v, 0.5) AS median_ctr
FROM g WHERE v > 0 AND c <= v
GROUP BY ad_cost_type
"""


def ctr_by_platform(ads: DataFrame) -> DataFrame:
    """Per platform (NULL its own group): valid (ad, platform) groups, mean and median CTR."""
    groups = event_counts(ads, ["ad_id", "platform"]).where(valid_ctr_filter())
    stats = exact_percentiles(
        groups.select("platform", ctr().alias("ctr")),
        "ctr",
        {"median_ctr": 0.5},
        by=["platform"],
        count_col="ad_count",
        mean_col="avg_ctr",
    )
    return stats.select("platform", "ad_count", "avg_ctr", "median_ctr")


CTR_BY_PLATFORM_SQL = """
WITH g AS (SELECT ad_id, platform, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY ad_id, platform)
SELECT platform, count(*) AS ad_count, avg(CAST(c AS DOUBLE) / v) AS avg_ctr,
       quantile_cont(CAST(c AS DOUBLE) / v, 0.5) AS median_ctr
FROM g WHERE v > 0 AND c <= v
GROUP BY platform
"""


def ctr_percentile_on_day(ads: DataFrame, day: str | dt.date = "2026-04-04", p: float = 0.95,
                          approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Percentile ``p`` of per-ad CTR among valid ads on stored date ``day``, 3 places.

    ``approximate=True`` answers from the ``percentile_approx`` sketch alone
    (an actual CTR value within ``1/accuracy`` of the rank) in one aggregation.
    """
    day_value = dt.date.fromisoformat(day) if isinstance(day, str) else day
    per_ad = event_counts(ads.where(F.col("date") == F.lit(day_value)), ["ad_id"]).where(valid_ctr_filter())
    values = per_ad.select(ctr().alias("ctr"))
    if approximate:
        stats = values.agg(F.percentile_approx("ctr", p, accuracy).alias("ctr_percentile"))
    else:
        stats = exact_percentiles(values, "ctr", {"ctr_percentile": p})
    row = one_row(stats, ["ctr_percentile"])
    return row.select(round_half_away("ctr_percentile", 3).alias("ctr_percentile"))


CTR_PERCENTILE_ON_DAY_SQL = """
WITH a AS (SELECT ad_id, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events WHERE date = DATE '2026-04-04' GROUP BY ad_id)
SELECT round(quantile_cont(CAST(c AS DOUBLE) / v, 0.95), 3) AS ctr_percentile
FROM a WHERE v > 0 AND c <= v
"""


def ctr_percentile_by_day(ads: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per stored date: valid ads, median and 95th percentile of per-ad CTR (exact by default)."""
    per_ad = event_counts(ads, ["date", "ad_id"]).where(valid_ctr_filter()).select("date", ctr().alias("ctr"))
    if approximate:
        return per_ad.groupBy("date").agg(
            F.count(F.lit(1)).alias("ad_count"),
            F.percentile_approx("ctr", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_q"),
        ).select("date", "ad_count", F.col("_q")[0].alias("median_ctr"), F.col("_q")[1].alias("p95_ctr"))
    return exact_percentiles(
        per_ad, "ctr", {"median_ctr": 0.5, "p95_ctr": 0.95}, by=["date"], count_col="ad_count",
    ).select("date", "ad_count", "median_ctr", "p95_ctr")


CTR_PERCENTILE_BY_DAY_SQL = """
WITH a AS (SELECT date, ad_id, count_if(event = 'view') AS v, count_if(event = 'click') AS c
           FROM ad_events GROUP BY date, ad_id)
SELECT date, count(*) AS ad_count,
       quantile_cont(CAST(c AS DOUBLE) / v, 0.5) AS median_ctr,
       quantile_cont(CAST(c AS DOUBLE) / v, 0.95) AS p95_ctr
FROM a WHERE v > 0 AND c <= v
GROUP BY date
"""

# -------------------------------------------------------------------- platforms


def platform_popularity(ads: DataFrame) -> DataFrame:
    """Views and clicks per platform as stored (NULL its own row), most viewed first."""
    return (
        event_counts(ads, ["platform"])
        .select("platform", F.col("views").alias("view_count"), F.col("clicks").alias("click_count"))
        .orderBy(F.col("view_count").desc(), F.col("click_count").desc())
    )


PLATFORM_POPULARITY_SQL = """
SELECT platform,
       CAST(count_if(event = 'view') AS BIGINT) AS view_count,
       CAST(count_if(event = 'click') AS BIGINT) AS click_count
FROM ad_events
GROUP BY platform
"""


def platform_view_share(ads: DataFrame, platforms: Sequence[str] = ("ios", "web", "android")) -> DataFrame:
    """One row: percent of all views on each platform, 2 places; NULL when there are no views."""
    counts = ads.agg(
        view_count("all_views"),
        *[F.count_if(is_view() & (F.col("platform") == F.lit(p))).alias(p) for p in platforms],
    )
    return counts.select(*[
        round_half_away(F.try_divide(F.lit(100.0) * F.col(p), F.col("all_views").cast("double")), 2)
        .alias(p)
        for p in platforms
    ])


PLATFORM_VIEW_SHARE_SQL = """
WITH t AS (
  SELECT count_if(event = 'view') AS v,
         count_if(event = 'view' AND platform = 'ios') AS i,
         count_if(event = 'view' AND platform = 'web') AS w,
         count_if(event = 'view' AND platform = 'android') AS a
  FROM ad_events)
SELECT CASE WHEN v > 0 THEN CAST((20000 * i + v) // (2 * v) AS DOUBLE) / 100 END AS ios,
       CASE WHEN v > 0 THEN CAST((20000 * w + v) // (2 * v) AS DOUBLE) / 100 END AS web,
       CASE WHEN v > 0 THEN CAST((20000 * a + v) // (2 * v) AS DOUBLE) / 100 END AS android
FROM t
"""
