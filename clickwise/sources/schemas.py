"""Declared schemas of the input tables.

Readers check a file's footer schema against these before any data is read, so
a missing or retyped column fails the job up front instead of turning into
silent NULLs.  Feature columns are always picked by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

AD_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("client_union_id", T.LongType()),
    T.StructField("campaign_union_id", T.LongType()),
    T.StructField("ad_cost_type", T.StringType()),
    T.StructField("ad_cost", T.DoubleType()),
    T.StructField("has_video", T.IntegerType()),
    T.StructField("target_audience_count", T.DecimalType(10, 0)),
])

TAXI_TRIPS = T.StructType([
    T.StructField("taxi_id", T.LongType()),
    T.StructField("trip_start_timestamp", T.TimestampType()),
    T.StructField("trip_end_timestamp", T.TimestampType()),
    T.StructField("trip_seconds", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("trip_total", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
])

TAXI_CARS = T.StructType([
    T.StructField("taxi_id", T.LongType()),
    T.StructField("car_model", T.StringType()),
])

# Per-ad feature rows: the training input of the CTR model.
CTR_FEATURES = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("target_audience_count", T.DecimalType(10, 0)),
    T.StructField("has_video", T.IntegerType()),
    T.StructField("is_cpm", T.IntegerType()),
    T.StructField("is_cpc", T.IntegerType()),
    T.StructField("ad_cost", T.DoubleType()),
    T.StructField("day_count", T.IntegerType()),
    T.StructField("ctr", T.DoubleType()),
])

REGRESSION_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

WINE_MEASURES = [
    "alcohol", "malic_acid", "ash", "ash_alkalinity", "magnesium", "total_phenols",
    "flavanoids", "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue",
    "od_ratio", "proline",
]

WINE_SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in WINE_MEASURES]
    + [T.StructField("customer_segment", T.IntegerType())]
)

FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

FLOWER_SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in FLOWER_MEASURES]
    + [T.StructField("species", T.StringType())]
)

# Reference SQL (DuckDB) spelling of each table's columns, with instants given as
# UTC wall-clock timestamps, the form Spark's collect() returns in a UTC process.
AD_EVENTS_COLUMNS_SQL = (
    'date, make_timestamp(epoch_us("time")) AS "time", event, platform, ad_id, client_union_id, '
    "campaign_union_id, ad_cost_type, ad_cost, has_video, target_audience_count"
)
TAXI_TRIPS_COLUMNS_SQL = (
    "taxi_id, make_timestamp(epoch_us(trip_start_timestamp)) AS trip_start_timestamp, "
    "make_timestamp(epoch_us(trip_end_timestamp)) AS trip_end_timestamp, trip_seconds, trip_miles, fare, tips, "
    "trip_total, payment_type"
)

TABLES = {
    "ad_events": AD_EVENTS,
    "taxi_trips": TAXI_TRIPS,
    "taxi_cars": TAXI_CARS,
    "ctr_train": CTR_FEATURES,
    "ctr_holdout": CTR_FEATURES,
    "regression_samples": REGRESSION_SAMPLES,
    "wine_samples": WINE_SAMPLES,
    "flower_samples": FLOWER_SAMPLES,
}
