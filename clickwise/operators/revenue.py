"""Revenue reports: CPC clicks pay their cost, CPM views pay their cost per thousand.

Each event uses its own ``ad_cost`` (ads can reprice mid-flight) and empty sums
are 0, so a day with only non-billable rows has revenue 0 rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.events import CPC, CPM, is_click, is_view, revenue
from clickwise.functions.numeric import round_half_away


def daily_revenue(ads: DataFrame, places: int = 2) -> DataFrame:
    """Revenue per stored date, rounded half away from zero, highest first."""
    return (
        ads.groupBy("date")
        .agg(revenue().alias("proceed"))
        .select("date", round_half_away("proceed", places).alias("proceed"))
        .orderBy(F.col("proceed").desc(), F.col("date"))
    )


_REVENUE_SQL_EXPR = """coalesce(sum(CASE WHEN event = 'click' AND ad_cost_type = 'CPC' THEN ad_cost END), 0)
       + coalesce(sum(CASE WHEN event = 'view' AND ad_cost_type = 'CPM' THEN ad_cost END), 0) / 1000"""

DAILY_REVENUE_SQL = f"""
SELECT date, round({_REVENUE_SQL_EXPR}, 2) AS proceed
FROM ad_events
GROUP BY date
"""


def campaign_daily_revenue(ads: DataFrame) -> DataFrame:
    """Unrounded revenue per (campaign, stored date)."""
    return ads.groupBy("campaign_union_id", "date").agg(revenue().alias("proceed"))


CAMPAIGN_DAILY_REVENUE_SQL = f"""
SELECT campaign_union_id, date, CAST({_REVENUE_SQL_EXPR} AS DOUBLE) AS proceed
FROM ad_events
GROUP BY campaign_union_id, date
"""


def campaign_budget_pacing(ads: DataFrame) -> DataFrame:
    """Each campaign's revenue per day against its average day, to spot over- and under-delivery.

    One row for every calendar day from the campaign's first to its last stored date; a day
    without events has revenue 0.  ``pacing`` is above 1 on days of over-delivery, and NULL
    for a campaign without revenue.
    """
    campaign = Window.partitionBy("campaign_union_id")
    until = F.date_sub(F.lead("date").over(campaign.orderBy("date")), 1)
    day_count = F.datediff(F.max("date").over(campaign), F.min("date").over(campaign)) + 1
    daily = campaign_daily_revenue(ads).where(F.col("date").isNotNull()).select(
        "*",
        F.coalesce(until, "date").alias("until"),
        (F.sum("proceed").over(campaign) / day_count).alias("avg_daily_proceed"),
    )
    return daily.select("*", F.explode(F.sequence("date", "until")).alias("day")).select(
        "campaign_union_id",
        F.col("day").alias("date"),
        F.when(F.col("day") == F.col("date"), F.col("proceed")).otherwise(0.0).alias("proceed"),
        "avg_daily_proceed",
    ).withColumn("pacing", F.try_divide("proceed", "avg_daily_proceed"))


CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH daily AS ({CAMPAIGN_DAILY_REVENUE_SQL}),
days AS (
  SELECT campaign_union_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM ad_events GROUP BY campaign_union_id),
filled AS (
  SELECT days.campaign_union_id, days.date, coalesce(proceed, 0) AS proceed
  FROM days LEFT JOIN daily
    ON days.date = daily.date AND days.campaign_union_id IS NOT DISTINCT FROM daily.campaign_union_id)
SELECT *, avg(proceed) OVER (PARTITION BY campaign_union_id) AS avg_daily_proceed,
       proceed / nullif(avg(proceed) OVER (PARTITION BY campaign_union_id), 0) AS pacing
FROM filled
"""


def revenue_by_platform(ads: DataFrame) -> DataFrame:
    """Unrounded revenue per (stored date, platform), NULL platform its own group."""
    return ads.groupBy("date", "platform").agg(revenue().alias("proceed"))


REVENUE_BY_PLATFORM_SQL = f"""
SELECT date, platform, CAST({_REVENUE_SQL_EXPR} AS DOUBLE) AS proceed
FROM ad_events
GROUP BY date, platform
"""


def advertiser_invoices(ads: DataFrame) -> DataFrame:
    """What every advertiser owes by month: a line for each campaign, pricing model and price.

    CPC clicks cost their price and CPM views a thousandth of it; other rows are free.  Prices
    are the decimal numbers that the stored doubles print as, in kopecks, and all amounts are
    exact decimals.  Only the invoice total is rounded, once, half away from zero.
    """
    billed = (is_click() & (F.col("ad_cost_type") == F.lit(CPC))) | (is_view() & (F.col("ad_cost_type") == F.lit(CPM)))
    lines = (
        ads.where(billed)
        .groupBy(
            "client_union_id",
            F.trunc("date", "month").alias("month"),
            "campaign_union_id",
            "ad_cost_type",
            F.col("ad_cost").cast("decimal(12,2)").alias("price"),
        )
        .agg(F.count(F.lit(1)).alias("billed_events"))
    )
    per_event = F.when(F.col("ad_cost_type") == F.lit(CPC), F.lit(1)).otherwise(F.lit("0.001").cast("decimal(4,3)")).cast("decimal(4,3)")
    amount = F.col("price") * F.col("billed_events").cast("decimal(15,0)") * per_event
    invoice = Window.partitionBy("client_union_id", "month")
    return lines.withColumn("amount", amount.cast("decimal(28,5)")).withColumn(
        "invoice_total", F.round(F.sum("amount").over(invoice), 2).cast("decimal(28,2)")
    )


ADVERTISER_INVOICES_SQL = """
WITH lines AS (
  SELECT client_union_id, CAST(date_trunc('month', date) AS DATE) AS month, campaign_union_id, ad_cost_type,
         CAST(CAST(ad_cost AS VARCHAR) AS DECIMAL(12,2)) AS price, count(*) AS billed_events
  FROM ad_events
  WHERE (event = 'click' AND ad_cost_type = 'CPC') OR (event = 'view' AND ad_cost_type = 'CPM')
  GROUP BY ALL),
amounts AS (
  SELECT *, CAST(CAST(price * 1000 AS DECIMAL(18,0)) * billed_events * CASE WHEN ad_cost_type = 'CPC' THEN 100 ELSE 0.1 END AS DECIMAL(38,1)) AS units
  FROM lines)
SELECT client_union_id, month, campaign_union_id, ad_cost_type, price, billed_events,
       CAST(units AS DOUBLE) / 100000 AS amount,
       CAST(round(sum(units) OVER (PARTITION BY client_union_id, month) / 1000) AS DOUBLE) / 100 AS invoice_total
FROM amounts
"""
