"""Taxi-trip analytics: counts, earnings, time-of-day profiles and car registry joins.

Hours and dates are wall time at UTC+03:00, the project's business zone,
computed from epoch values so the session zone does not matter.

The registry joins aggregate trips per taxi before joining, so the join sees one
row per taxi instead of one per trip; a very busy taxi costs nothing extra and
Spark's adaptive planner picks broadcast or sort-merge from the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.numeric import round_half_away
from clickwise.functions.timecols import local_date, local_hour
from clickwise.sources.schemas import TAXI_TRIPS_COLUMNS_SQL

LOCAL_DAY_START_SQL = "(DATE '1970-01-01' + CAST(floor((epoch_us(trip_start_timestamp) + 10800000000) / 86400000000) AS INTEGER))"
LOCAL_DAY_END_SQL = "(DATE '1970-01-01' + CAST(floor((epoch_us(trip_end_timestamp) + 10800000000) / 86400000000) AS INTEGER))"
LOCAL_HOUR_START_SQL = "CAST(floor((epoch_us(trip_start_timestamp) + 10800000000) / 3600000000) % 24 AS INTEGER)"


def trip_count(trips: DataFrame) -> DataFrame:
    """One row: number of trip rows."""
    return trips.agg(F.count(F.lit(1)).alias("trip_count"))


TRIP_COUNT_SQL = "SELECT count(*) AS trip_count FROM taxi_trips"


def payment_type_counts(trips: DataFrame) -> DataFrame:
    """Trips per payment type as stored (NULL its own row), least used first."""
    return trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trip_count")).orderBy("trip_count")


PAYMENT_TYPE_COUNTS_SQL = "SELECT payment_type, count(*) AS trip_count FROM taxi_trips GROUP BY payment_type"


def _ids(trips: DataFrame, drop_null_ids: bool) -> DataFrame:
    return trips.where(F.col("taxi_id").isNotNull()) if drop_null_ids else trips


def trips_per_taxi(trips: DataFrame, drop_null_ids: bool = False) -> DataFrame:
    """Trips per taxi, busiest first; rows without a taxi id form one group unless dropped."""
    return _ids(trips, drop_null_ids).groupBy("taxi_id").agg(F.count(F.lit(1)).alias("trip_count")).orderBy(F.col("trip_count").desc())


TRIPS_PER_TAXI_SQL = "SELECT taxi_id, count(*) AS trip_count FROM taxi_trips GROUP BY taxi_id"


def avg_total_for_payment(trips: DataFrame, payment: str = "Cash") -> DataFrame:
    """Mean non-NULL ``trip_total`` of trips with exactly this payment type, 5 places."""
    return trips.where(F.col("payment_type") == F.lit(payment)).agg(
        round_half_away(F.avg("trip_total"), 5).alias("avg_total")
    )


AVG_TOTAL_FOR_CASH_SQL = "SELECT round(avg(trip_total), 5) AS avg_total FROM taxi_trips WHERE payment_type = 'Cash'"


def high_mileage_taxi_count(trips: DataFrame, miles: float = 1000, drop_null_ids: bool = False) -> DataFrame:
    """Taxi groups (the NULL-id group included unless dropped) whose summed miles exceed ``miles``."""
    per_taxi = _ids(trips, drop_null_ids).groupBy("taxi_id").agg(F.sum("trip_miles").alias("miles"))
    return per_taxi.agg(F.count_if(F.col("miles") > F.lit(float(miles))).alias("taxi_count"))


HIGH_MILEAGE_TAXI_COUNT_SQL = """
SELECT CAST(count_if(m > 1000) AS BIGINT) AS taxi_count
FROM (SELECT taxi_id, sum(trip_miles) AS m FROM taxi_trips GROUP BY taxi_id)
"""


def longest_trip(trips: DataFrame) -> DataFrame:
    """Every trip with the greatest ``trip_seconds`` (ties and repeats kept), plus rounded miles."""
    longest = trips.agg(F.max("trip_seconds").alias("max_seconds"))
    # One row by construction, so broadcasting it is safe at any scale.
    hits = trips.join(F.broadcast(longest), trips["trip_seconds"] == longest["max_seconds"], "inner")
    return hits.select(
        *[trips[c] for c in trips.columns],
        round_half_away("trip_miles", 0).cast("bigint").alias("miles_rounded"),
    )


LONGEST_TRIP_SQL = f"""
SELECT {TAXI_TRIPS_COLUMNS_SQL}, CAST(round(trip_miles) AS BIGINT) AS miles_rounded
FROM taxi_trips WHERE trip_seconds = (SELECT max(trip_seconds) FROM taxi_trips)
"""


def avg_taxi_earnings(trips: DataFrame, drop_null_ids: bool = True) -> DataFrame:
    """Mean over taxis (rows without an id dropped by default) of each taxi's summed totals, 5 places."""
    per_taxi = _ids(trips, drop_null_ids).groupBy("taxi_id").agg(
        F.sum("trip_total").alias("earnings")
    )
    return per_taxi.agg(round_half_away(F.avg("earnings"), 5).alias("avg_earnings"))


AVG_TAXI_EARNINGS_SQL = """
SELECT round(avg(e), 5) AS avg_earnings
FROM (SELECT taxi_id, sum(trip_total) AS e FROM taxi_trips WHERE taxi_id IS NOT NULL GROUP BY taxi_id)
"""


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per local start hour with the hour's quarter of the day, busiest first."""
    return (
        trips.groupBy(local_hour("trip_start_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .withColumn("day_quarter", F.floor(F.col("hour") / 6).cast("int"))
        .orderBy(F.col("trip_count").desc(), "hour")
    )


TRIPS_BY_HOUR_SQL = f"""
SELECT {LOCAL_HOUR_START_SQL} AS hour, count(*) AS trip_count,
       CAST(floor({LOCAL_HOUR_START_SQL} / 6) AS INTEGER) AS day_quarter
FROM taxi_trips GROUP BY ALL
"""


def trips_by_day_quarter(trips: DataFrame) -> DataFrame:
    """Trips per six-hour block (0-3) of the local start hour, busiest first."""
    quarter = F.floor(local_hour("trip_start_timestamp") / 6).cast("int")
    return (
        trips.groupBy(quarter.alias("day_quarter"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.col("trip_count").desc(), "day_quarter")
    )


TRIPS_BY_DAY_QUARTER_SQL = f"""
SELECT CAST(floor({LOCAL_HOUR_START_SQL} / 6) AS INTEGER) AS day_quarter, count(*) AS trip_count
FROM taxi_trips GROUP BY ALL
"""


def top_tip_dates(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` local end dates with the largest summed tips, with their rank."""
    daily = trips.groupBy(local_date("trip_end_timestamp").alias("date")).agg(
        F.coalesce(F.sum("tips"), F.lit(0.0)).alias("total_tips")
    )
    order = [F.col("total_tips").desc(), F.col("date").asc()]
    return daily.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


TOP_TIP_DATES_SQL = f"""
SELECT date, total_tips, rank FROM (
  SELECT date, total_tips, CAST(row_number() OVER (ORDER BY total_tips DESC, date) AS INTEGER) AS rank
  FROM (SELECT {LOCAL_DAY_END_SQL} AS date, coalesce(sum(tips), 0.0) AS total_tips FROM taxi_trips GROUP BY ALL))
WHERE rank <= 3
"""


def trips_by_date(trips: DataFrame) -> DataFrame:
    """Trips per local start date, busiest first."""
    return (
        trips.groupBy(local_date("trip_start_timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.col("trip_count").desc(), "date")
    )


TRIPS_BY_DATE_SQL = f"SELECT {LOCAL_DAY_START_SQL} AS date, count(*) AS trip_count FROM taxi_trips GROUP BY ALL"


def taxi_daily_earnings(trips: DataFrame) -> DataFrame:
    """Per (taxi, local start date), NULL ids dropped: trips, summed totals and tips (0 if none)."""
    return trips.where(F.col("taxi_id").isNotNull()).groupBy(
        "taxi_id", local_date("trip_start_timestamp").alias("date")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.coalesce(F.sum("trip_total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("tips"), F.lit(0.0)).alias("tips"),
    )


TAXI_DAILY_EARNINGS_SQL = f"""
SELECT taxi_id, {LOCAL_DAY_START_SQL} AS date, count(*) AS trip_count,
       coalesce(sum(trip_total), 0.0) AS total, coalesce(sum(tips), 0.0) AS tips
FROM taxi_trips WHERE taxi_id IS NOT NULL GROUP BY ALL
"""


def tip_share_by_payment(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, tips and fares summed where both are known, and tips / fares."""
    both = F.col("tips").isNotNull() & F.col("fare").isNotNull()
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.coalesce(F.sum(F.when(both, F.col("tips"))), F.lit(0.0)).alias("tips_sum"),
        F.coalesce(F.sum(F.when(both, F.col("fare"))), F.lit(0.0)).alias("fare_sum"),
    ).withColumn("tip_share", F.try_divide(F.col("tips_sum"), F.col("fare_sum")))


TIP_SHARE_BY_PAYMENT_SQL = """
SELECT payment_type, trip_count, tips_sum, fare_sum,
       CASE WHEN fare_sum <> 0 THEN tips_sum / fare_sum END AS tip_share
FROM (
  SELECT payment_type, count(*) AS trip_count,
         coalesce(sum(tips) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL), 0.0) AS tips_sum,
         coalesce(sum(fare) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL), 0.0) AS fare_sum
  FROM taxi_trips GROUP BY payment_type)
"""

# ------------------------------------------------------------------ car registry


def car_make(column: str = "car_model"):
    """The make: text before the first space, exactly as stored (NULL stays NULL)."""
    return F.substring_index(F.col(column), " ", 1)


def car_make_counts(cars: DataFrame) -> DataFrame:
    """Registry rows per make, commonest first."""
    return (
        cars.groupBy(car_make().alias("make"))
        .agg(F.count(F.lit(1)).alias("car_count"))
        .orderBy(F.col("car_count").desc(), "make")
    )


CAR_MAKE_COUNTS_SQL = """
SELECT CASE WHEN strpos(car_model, ' ') > 0 THEN substr(car_model, 1, strpos(car_model, ' ') - 1)
            ELSE car_model END AS make,
       count(*) AS car_count
FROM taxi_cars GROUP BY ALL
"""


def _trips_per_taxi(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("taxi_id").isNotNull()).groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_total").alias("total"),
    )


def trips_by_car_model(trips: DataFrame, cars: DataFrame) -> DataFrame:
    """Trips per car model; a taxi with two registry rows counts its trips twice."""
    per_taxi = _trips_per_taxi(trips).select("taxi_id", "trips")
    pairs = per_taxi.join(cars.select("taxi_id", "car_model"), "taxi_id", "inner")
    return (
        pairs.groupBy("car_model")
        .agg(F.sum("trips").alias("trip_count"))
        .orderBy(F.col("trip_count").desc(), "car_model")
    )


TRIPS_BY_CAR_MODEL_SQL = """
SELECT c.car_model, count(*) AS trip_count
FROM taxi_trips t JOIN taxi_cars c ON t.taxi_id = c.taxi_id
GROUP BY c.car_model
"""


def make_trip_stats(trips: DataFrame, cars: DataFrame) -> DataFrame:
    """Per make over (trip, registry row) pairs: trips, distinct taxis, summed miles and totals."""
    per_taxi = _trips_per_taxi(trips)
    pairs = per_taxi.join(cars.select("taxi_id", car_make().alias("make")), "taxi_id", "inner")
    return pairs.groupBy("make").agg(
        F.sum("trips").alias("trip_count"),
        F.count_distinct("taxi_id").alias("taxi_count"),
        F.sum("miles").alias("miles"),
        F.sum("total").alias("total"),
    )


MAKE_TRIP_STATS_SQL = """
SELECT CASE WHEN strpos(c.car_model, ' ') > 0 THEN substr(c.car_model, 1, strpos(c.car_model, ' ') - 1)
            ELSE c.car_model END AS make,
       count(*) AS trip_count, count(DISTINCT t.taxi_id) AS taxi_count,
       sum(t.trip_miles) AS miles, sum(t.trip_total) AS total
FROM taxi_trips t JOIN taxi_cars c ON t.taxi_id = c.taxi_id
GROUP BY ALL
"""
