"""Data-quality rules: validation of the ad log and a trip-table check report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.timecols import local_date
from clickwise.operators.ads import LOCAL_DAY_SQL
from clickwise.sources.schemas import AD_EVENTS_COLUMNS_SQL, TAXI_TRIPS_COLUMNS_SQL

# The validation rules of the ad log, in the order they are tried; a bad row is
# quarantined under the name of the first rule it breaks.
AD_EVENT_RULES = [
    "bad_event",      # event is not exactly 'view' or 'click'
    "bad_platform",   # platform NULL or not exactly android, ios or web
    "bad_cost_type",  # ad_cost_type not exactly 'CPM' or 'CPC'
    "bad_cost",       # ad_cost negative or NULL
    "bad_video",      # has_video not 0 or 1
    "bad_date",       # stored date neither the UTC+03:00 date of time nor the day after
]


def _fails(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(False))


def ad_event_reject_reason() -> Column:
    """Name of the first validation rule a row breaks, NULL for a good row."""
    day = local_date("time")
    checks = [
        ("bad_event", _fails(F.col("event").isin("view", "click"))),
        ("bad_platform", _fails(F.col("platform").isin("android", "ios", "web"))),
        ("bad_cost_type", _fails(F.col("ad_cost_type").isin("CPM", "CPC"))),
        ("bad_cost", _fails(F.col("ad_cost") >= 0)),
        ("bad_video", _fails(F.col("has_video").isin(0, 1))),
        ("bad_date", _fails((F.col("date") == day) | (F.col("date") == F.date_add(day, 1)))),
    ]
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def validated_ad_events(ads: DataFrame) -> DataFrame:
    """Distinct rows of the ad log with ``reject_reason``, which is NULL for a good row."""
    return ads.dropDuplicates().withColumn("reject_reason", ad_event_reject_reason())


CLEAN_AD_EVENTS_SQL = f"""
SELECT DISTINCT {AD_EVENTS_COLUMNS_SQL} FROM ad_events
WHERE coalesce(event IN ('view', 'click'), false)
  AND coalesce(platform IN ('android', 'ios', 'web'), false)
  AND coalesce(ad_cost_type IN ('CPM', 'CPC'), false)
  AND coalesce(ad_cost >= 0, false)
  AND coalesce(has_video IN (0, 1), false)
  AND coalesce(date = {LOCAL_DAY_SQL} OR date = {LOCAL_DAY_SQL} + 1, false)
"""

# The trip-table checks, in report order.
TRIP_CHECKS = [
    "null_taxi_id", "null_trip_miles", "null_trip_seconds", "null_fare", "zero_seconds",
    "end_before_start", "duration_mismatch", "total_below_parts", "repeated_rows",
]


def trip_check_conditions() -> dict[str, Column]:
    """For each check that looks at one row, when a trip fails it; NULL is no failure."""
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    elapsed = (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)
    conditions = {
        "null_taxi_id": F.col("taxi_id").isNull(),
        "null_trip_miles": F.col("trip_miles").isNull(),
        "null_trip_seconds": F.col("trip_seconds").isNull(),
        "null_fare": F.col("fare").isNull(),
        "zero_seconds": F.col("trip_seconds") == 0,
        "end_before_start": end < start,
        "duration_mismatch": F.abs(elapsed - F.col("trip_seconds")) > 900,
        "total_below_parts": F.col("trip_total") < F.col("fare") + F.col("tips") - F.lit(0.005),
    }
    return {name: F.coalesce(failed, F.lit(False)) for name, failed in conditions.items()}


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows (repeats count each time).

    Rows are first grouped on all columns: identical rows fail the same checks,
    so every count is a sum over the groups, and ``repeated_rows`` is the sum of
    (copies - 1).  One shuffle, pre-aggregated map-side, serves all checks.
    """
    cols = trips.columns
    grouped = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    sums = [F.coalesce(F.sum(F.when(failed, F.col("_copies"))), F.lit(0)).alias(name) for name, failed in trip_check_conditions().items()]
    sums.append(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"))
    wide = grouped.agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("failing_rows")) for name in TRIP_CHECKS
    ])
    return wide.select(F.inline(rows))


TRIP_QUALITY_REPORT_SQL = """
SELECT * FROM (VALUES
  ('null_taxi_id', (SELECT count(*) FROM taxi_trips WHERE taxi_id IS NULL)),
  ('null_trip_miles', (SELECT count(*) FROM taxi_trips WHERE trip_miles IS NULL)),
  ('null_trip_seconds', (SELECT count(*) FROM taxi_trips WHERE trip_seconds IS NULL)),
  ('null_fare', (SELECT count(*) FROM taxi_trips WHERE fare IS NULL)),
  ('zero_seconds', (SELECT count(*) FROM taxi_trips WHERE trip_seconds = 0)),
  ('end_before_start', (SELECT count(*) FROM taxi_trips WHERE trip_end_timestamp < trip_start_timestamp)),
  ('duration_mismatch', (SELECT count(*) FROM taxi_trips
      WHERE abs((epoch_us(trip_end_timestamp) - epoch_us(trip_start_timestamp)) / 1e6 - trip_seconds) > 900)),
  ('total_below_parts', (SELECT count(*) FROM taxi_trips WHERE trip_total < fare + tips - 0.005)),
  ('repeated_rows', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)) FROM taxi_trips))
) AS t("check", failing_rows)
"""


def trip_speed_outliers(trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Taxis with physically implausible trips, for data-quality triage.

    A trip is implausible when it covers miles in zero seconds, or its average
    speed ``trip_miles / (trip_seconds / 3600)`` exceeds ``max_mph``.  Per taxi
    with at least one such trip (NULL id its own group): ``trip_count``,
    ``implausible_count``, ``implausible_share`` and the highest finite speed
    ``max_speed_mph`` (NULL when only zero-second trips are implausible).
    """
    seconds, miles = F.col("trip_seconds"), F.col("trip_miles")
    speed = F.when(seconds > 0, miles / (seconds.cast("double") / F.lit(3600.0)))
    implausible = F.coalesce(((seconds == 0) & (miles > 0)) | (speed > F.lit(max_mph)), F.lit(False))
    per_taxi = trips.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(implausible).alias("implausible_count"),
        F.max(F.when(implausible, speed)).alias("max_speed_mph"),
    )
    return per_taxi.where(F.col("implausible_count") > 0).select(
        "taxi_id",
        "trip_count",
        "implausible_count",
        (F.col("implausible_count").cast("double") / F.col("trip_count").cast("double")).alias("implausible_share"),
        "max_speed_mph",
    )


TRIP_SPEED_OUTLIERS_SQL = """
WITH t AS (
  SELECT taxi_id,
         CASE WHEN trip_seconds > 0 THEN trip_miles / (trip_seconds / 3600.0) END AS speed,
         coalesce((trip_seconds = 0 AND trip_miles > 0)
                  OR (CASE WHEN trip_seconds > 0 THEN trip_miles / (trip_seconds / 3600.0) END) > 80.0, false) AS bad
  FROM taxi_trips)
SELECT taxi_id, count(*) AS trip_count, CAST(count_if(bad) AS BIGINT) AS implausible_count,
       CAST(count_if(bad) AS DOUBLE) / count(*) AS implausible_share,
       max(speed) FILTER (WHERE bad) AS max_speed_mph
FROM t GROUP BY taxi_id
HAVING count_if(bad) > 0
"""


# What keeps a trip out of the clean table, in the order it is tried.
TRIP_RULES = ["null_taxi_id", "end_before_start", "duration_mismatch", "total_below_parts"]


def validated_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips with ``reject_reason``, the first rule a trip breaks; NULL for a good one."""
    failed = trip_check_conditions()
    reason = F.coalesce(*[F.when(failed[rule], F.lit(rule)) for rule in TRIP_RULES])
    return trips.dropDuplicates().withColumn("reject_reason", reason)


def registered_models(cars: DataFrame) -> DataFrame:
    """One row per taxi of the registry, however many rows it has there.

    Models are compared in upper case, without white space around them and with single
    spaces inside.  ``car_count`` is the number of different models; only if that is one are
    ``car_model`` and ``make``, its first word, known.
    """
    plain = F.trim(F.regexp_replace(F.upper("car_model"), r"\s+", " "))
    models = cars.groupBy("taxi_id", F.when(plain != "", plain).alias("car_model")).agg(F.lit(1).alias("_known"))
    taxis = models.groupBy("taxi_id").agg(F.count("car_model").alias("car_count"), F.max("car_model").alias("car_model"))
    only = F.when(F.col("car_count") == 1, F.col("car_model"))
    return taxis.select("taxi_id", only.alias("car_model"), F.substring_index(only, " ", 1).alias("make"), "car_count")


def with_cars(trips: DataFrame, cars: DataFrame) -> DataFrame:
    """Trips with their taxi's car.  The registry is settled to one row per taxi first, so it adds and removes no trip."""
    return trips.join(registered_models(cars), "taxi_id", "left").select(
        *trips.columns, "car_model", "make", F.coalesce("car_count", F.lit(0)).alias("car_count")
    )


CLEAN_TAXI_TRIPS_SQL = f"""
WITH models AS (
  SELECT DISTINCT taxi_id, nullif(trim(regexp_replace(upper(car_model), '\\s+', ' ', 'g')), '') AS car_model FROM taxi_cars),
taxis AS (
  SELECT taxi_id, count(car_model) AS car_count, CASE WHEN count(car_model) = 1 THEN max(car_model) END AS car_model FROM models GROUP BY taxi_id),
good AS (
  SELECT DISTINCT * FROM taxi_trips
  WHERE taxi_id IS NOT NULL AND NOT coalesce(trip_end_timestamp < trip_start_timestamp, false)
    AND NOT coalesce(abs((epoch_us(trip_end_timestamp) - epoch_us(trip_start_timestamp)) / 1e6 - trip_seconds) > 900, false)
    AND NOT coalesce(trip_total < fare + tips - 0.005, false))
SELECT {TAXI_TRIPS_COLUMNS_SQL}, car_model, split_part(car_model, ' ', 1) AS make, coalesce(car_count, 0) AS car_count
FROM good LEFT JOIN taxis USING (taxi_id)
"""
