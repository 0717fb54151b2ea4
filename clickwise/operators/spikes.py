"""What a day with unusual traffic owes its extra rows to."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPIKE_ATTRIBUTES = ["event", "platform", "ad_cost_type", "has_video", "campaign_union_id", "ad_id"]


def explain_traffic_spike(ads: DataFrame, date: datetime.date | None = None) -> DataFrame:
    """For each attribute and value: its rows on one day against its mean over all other days.

    The day is the one with most rows (the earliest on ties) unless ``date`` names another.
    ``excess`` is what the value had more than usual, ``excess_share`` its part in the whole
    log's excess.  Within an attribute they add up to the whole log's.  All are NULL if the
    log has one day only.

    Rows that are alike in all attributes are counted before they are taken apart, so the
    log is read and shuffled once, and a hot ad is a few rows by then.
    """
    alike = ads.groupBy("date", *SPIKE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    apart = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in SPIKE_ATTRIBUTES]))
    by_day = alike.select("date", "n", apart).groupBy("attribute", "value", "date").agg(F.sum("n").alias("n"))
    days = ads.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min_by("date", F.struct(-F.col("n"), F.col("date"))) if date is None else F.lit(date)
    # One row with the day, the log's size and its number of days.
    log = F.broadcast(days.agg(busiest.alias("day"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("days"), F.collect_list(F.struct("date", "n")).alias("by_date")))
    log = log.select(
        "day", "rows", (F.col("days") - F.exists("by_date", lambda d: d["date"] == F.col("day")).cast("int")).alias("other_days"),
        F.aggregate("by_date", F.lit(0).cast("long"), lambda n, d: n + F.when(d["date"] == F.col("day"), d["n"]).otherwise(0)).alias("day_rows"),
    )
    on_day = F.when(F.col("date") == F.col("day"), F.col("n")).otherwise(0)
    values = by_day.join(F.broadcast(log)).groupBy("day", "rows", "other_days", "day_rows", "attribute", "value").agg(
        F.sum(on_day).alias("day_events"), F.sum(F.col("n") - on_day).alias("other_events")
    )
    usual = F.try_divide("other_events", "other_days")
    whole = F.col("day_rows") - F.try_divide(F.col("rows") - F.col("day_rows"), F.col("other_days"))
    return values.select(
        F.col("day").alias("date"), "attribute", "value", "day_events", usual.alias("usual_events"),
        (F.col("day_events") - usual).alias("excess"), F.try_divide(F.col("day_events") - usual, whole).alias("excess_share"),
    )


_VALUES_SQL = " UNION ALL ".join(f"SELECT date, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM ad_events" for a in SPIKE_ATTRIBUTES)
EXPLAIN_TRAFFIC_SPIKE_SQL = f"""
WITH days AS (SELECT date, count(*) AS n FROM ad_events GROUP BY date),
spike AS (SELECT date AS day, n AS day_rows, (SELECT count(*) - 1 FROM days) AS others, (SELECT sum(n) FROM days) - n AS other_rows
          FROM days ORDER BY n DESC, date LIMIT 1),
vals AS ({_VALUES_SQL}),
counts AS (
  SELECT day, attribute, value, day_rows - other_rows / nullif(others, 0) AS whole,
         count_if(date = day) AS day_events, count_if(date <> day) / nullif(others, 0) AS usual_events
  FROM vals, spike GROUP BY day, attribute, value, day_rows, other_rows, others)
SELECT day AS date, attribute, value, CAST(day_events AS BIGINT) AS day_events, usual_events, day_events - usual_events AS excess,
       (day_events - usual_events) / nullif(whole, 0) AS excess_share
FROM counts
"""
