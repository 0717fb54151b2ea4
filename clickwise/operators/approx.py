"""Approximate summaries for very large logs, with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).  The requested
  relative deviation 0.0138 gives 2^13 registers, a standard error of about
  1.15%, so a 5% error budget is more than four standard errors; small counts
  are estimated by linear counting and are nearly exact.  The sketch is merged
  across tasks, so no distinct value is ever shuffled.
* Quantiles use ``percentile_approx``, a mergeable sketch whose rank error is
  at most ``n / accuracy``; accuracy 10,000 keeps it far below one percentile
  point, and the answer is always an actual value of the column.
* Frequent ads per day are found exactly: counting per (day, ad) is a hash
  aggregation that partial aggregation already shrinks to one row per ad and
  task, so no sketch is needed to bound memory, and exact counts satisfy any
  miss rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import ctr, valid_ctr_filter
from clickwise.functions.quantiles import one_row
from clickwise.operators.ads import event_counts

DEFAULT_ACCURACY = 10000


DISTINCT_RSD = 0.0138


def approx_daily_unique_ads(ads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per stored date: approximate distinct ads and campaigns (HyperLogLog++)."""
    return ads.groupBy("date").agg(
        F.approx_count_distinct("ad_id", rsd).alias("approx_ad_count"),
        F.approx_count_distinct("campaign_union_id", rsd).alias("approx_campaign_count"),
    )


def approx_ctr_percentile_on_day(
    ads: DataFrame, day: str | dt.date = "2026-04-04", p: float = 0.95, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Approximate percentile ``p`` of valid per-ad CTR on stored date ``day``; NULL if none."""
    day_value = dt.date.fromisoformat(day) if isinstance(day, str) else day
    per_ad = event_counts(ads.where(F.col("date") == F.lit(day_value)), ["ad_id"]).where(valid_ctr_filter())
    result = per_ad.agg(F.percentile_approx(ctr(), p, accuracy).alias("ctr_percentile"))
    return one_row(result, ["ctr_percentile"])


def approx_ctr_median_all_ads(ads: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median of per-ad CTR (no views counts as 0) and the exact mean."""
    per_ad = event_counts(ads, ["ad_id"]).select(F.coalesce(ctr(), F.lit(0.0)).alias("ctr"))
    return per_ad.agg(
        F.percentile_approx("ctr", 0.5, accuracy).alias("approx_median"),
        F.avg("ctr").alias("average"),
    )


def approx_trip_miles_quantiles(
    trips: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99), accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row per probability: an approximate quantile of non-NULL ``trip_miles``."""
    sketch = trips.agg(
        F.percentile_approx("trip_miles", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("trip_miles_quantile"))
    return sketch.select(F.inline(pairs)).where(F.col("trip_miles_quantile").isNotNull())


def frequent_ads_per_day(ads: DataFrame, share: float = 0.01) -> DataFrame:
    """Per stored date, every ad with at least ``share`` of that date's rows, with its count."""
    per_ad = ads.groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("approx_events"))
    totals = per_ad.groupBy("date").agg(F.sum("approx_events").alias("day_rows"))
    return (
        per_ad.join(totals, "date")
        .where(F.col("approx_events").cast("double") >= F.lit(share) * F.col("day_rows").cast("double"))
        .select("date", "ad_id", "approx_events")
    )


FREQUENT_ADS_PER_DAY_SQL = """
WITH d AS (SELECT date, ad_id, count(*) AS n FROM ad_events GROUP BY date, ad_id),
t AS (SELECT date, sum(n) AS rows FROM d GROUP BY date)
SELECT d.date, d.ad_id, d.n AS approx_events FROM d JOIN t USING (date)
WHERE CAST(d.n AS DOUBLE) >= 0.01 * CAST(t.rows AS DOUBLE)
"""
