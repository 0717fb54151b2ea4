"""The price history of ads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.events import click_count, ctr, view_count

_MICROS_PER_MINUTE = 60_000_000


def _unchanged(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join rows that follow each other at the same price; ``valid_from`` is the first one's time."""
    in_order = Window.partitionBy(*by).orderBy("valid_from", "ad_cost_type", "ad_cost")
    same = F.lag("ad_cost_type").over(in_order).eqNullSafe(F.col("ad_cost_type")) & F.lag("ad_cost").over(in_order).eqNullSafe(F.col("ad_cost"))
    numbered = rows.withColumn("_changed", (~same).cast("int"))
    numbered = numbered.withColumn("_run", F.sum("_changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_run", "ad_cost_type", "ad_cost").agg(
        F.min("valid_from").alias("valid_from"), F.sum("view_count").alias("view_count"), F.sum("click_count").alias("click_count")
    ).drop("_run")


def ad_price_history(ads: DataFrame, range_minutes: int = 60) -> DataFrame:
    """Each ad's periods of unchanged pricing model and price, with views, clicks and CTR in each.

    All log rows take part, in the order of time, pricing model and price.  A price that comes
    back later opens a new period.  ``valid_to`` is when the next period starts, NULL for the last.

    Equal rows are counted first.  Then periods are formed within time ranges of
    ``range_minutes``, and only those few are put in order per ad and joined at the borders.
    So a hot ad is never sorted in one task, and the ranges' length doesn't change the result.
    """
    if range_minutes <= 0:
        raise ValueError("range_minutes must be positive")
    rows = ads.groupBy("ad_id", F.col("time").alias("valid_from"), "ad_cost_type", "ad_cost").agg(view_count("view_count"), click_count("click_count"))
    ranges = F.floor(F.unix_micros("valid_from") / F.lit(range_minutes * _MICROS_PER_MINUTE)).alias("_range")
    periods = _unchanged(_unchanged(rows.select("*", ranges), ["ad_id", "_range"]), ["ad_id"])
    in_order = Window.partitionBy("ad_id").orderBy("valid_from", "ad_cost_type", "ad_cost")
    return periods.select(
        "ad_id",
        F.row_number().over(in_order).alias("period"),
        "ad_cost_type",
        "ad_cost",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "view_count",
        "click_count",
        ctr("click_count", "view_count").alias("ctr"),
    )


AD_PRICE_HISTORY_SQL = """
WITH changes AS (
  SELECT *, row_number() OVER w AS place,
         CAST(lag(ad_cost_type) OVER w IS DISTINCT FROM ad_cost_type OR lag(ad_cost) OVER w IS DISTINCT FROM ad_cost AS INTEGER) AS changed
  FROM ad_events WINDOW w AS (PARTITION BY ad_id ORDER BY "time", ad_cost_type, ad_cost)),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY ad_id ORDER BY place) AS run FROM changes),
periods AS (
  SELECT ad_id, run, ad_cost_type, ad_cost, make_timestamp(min(epoch_us("time"))) AS valid_from,
         CAST(count_if(event = 'view') AS BIGINT) AS view_count, CAST(count_if(event = 'click') AS BIGINT) AS click_count
  FROM numbered GROUP BY ad_id, run, ad_cost_type, ad_cost)
SELECT ad_id, CAST(row_number() OVER w AS INTEGER) AS period, ad_cost_type, ad_cost, valid_from, lead(valid_from) OVER w AS valid_to,
       view_count, click_count, CAST(click_count AS DOUBLE) / nullif(view_count, 0) AS ctr
FROM periods WINDOW w AS (PARTITION BY ad_id ORDER BY run)
"""
