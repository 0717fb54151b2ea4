"""Jobs that write tables: training sets, the clean event table, CSV export.

Each library job takes explicit input and output paths.  The ``*_job``
functions with a ``(spark, tables_dir)`` signature run the job on a folder of
tables, writing into a fresh folder under ``spark.checkpoint.dir``, and return
the output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.timecols import local_date
from clickwise.operators.drift import feature_drift
from clickwise.operators.features import FEATURE_COLUMNS, TRAINING_SET_PARTS, ad_features, tag_training_parts
from clickwise.operators.next_day import next_day_ctr_rows
from clickwise.operators.quality import trip_quality_report, validated_ad_events, validated_trips, with_cars
from clickwise.session import fresh_dir
from clickwise.sources.files import csv_round_trip, read_or_empty, remove_own, replace_partitions, write_parquet
from clickwise.sources.schemas import AD_EVENTS, TAXI_CARS, TAXI_TRIPS, TAXI_TRIPS_COLUMNS_SQL
from clickwise.sources.tables import read_declared, read_table, table_path

# ---------------------------------------------------------------- training sets


def build_training_sets(spark: SparkSession, events_path: str, target_dir: str, seed: int = 42) -> dict[str, str]:
    """Read the ad log, build per-ad feature rows and write train/test/validate Parquet folders.

    The feature rows are computed once into a staging table partitioned by
    part, under ``spark.checkpoint.dir``; each part folder is then copied from
    its own staging partition, so the log is scanned and aggregated once and
    the three writes are consistent.  Earlier output is replaced.
    """
    ads = read_declared(spark, events_path, AD_EVENTS, "ad_events")
    tagged = tag_training_parts(ad_features(ads, keep_cost_type=True), seed).drop("ad_cost_type")
    staging = fresh_dir(spark, "training_set_staging")
    write_parquet(tagged, staging, partition_by=["part"])
    outputs = {}
    for name, _ in TRAINING_SET_PARTS:
        part_rows = spark.read.parquet(staging).where(F.col("part") == F.lit(name)).select(*FEATURE_COLUMNS)
        path = f"{target_dir.rstrip('/')}/{name}"
        write_parquet(part_rows, path)
        outputs[name] = path
    remove_own(spark, staging)
    return outputs


def read_training_sets(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """The written part folders read back, tagged with ``part``."""
    frames = [
        spark.read.parquet(path).select(*FEATURE_COLUMNS).withColumn("part", F.lit(name))
        for name, path in outputs.items()
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def build_ctr_training_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ad feature rows split 0.5/0.25/0.25 into train, test and validate folders, read back with their part."""
    target = fresh_dir(spark, "ctr_training_sets")
    outputs = build_training_sets(spark, table_path(tables_dir, "ad_events"), target)
    return read_training_sets(spark, outputs)


# ------------------------------------------------------------ clean event table


def _replace_days(rows: DataFrame, days: DataFrame, path: str, spread_by: str = "time") -> None:
    """Replace the given days of a table partitioned by ``date``, also those that ``rows`` has nothing for."""
    spark = rows.sparkSession
    before = read_or_empty(spark, path, rows.schema).select("date").distinct()
    emptied = before.intersect(days).subtract(rows.select("date")).collect()
    replace_partitions(rows, path, "date", [spread_by])
    nothing = spark.createDataFrame([], rows.drop("date").schema)
    for (day,) in emptied:
        write_parquet(nothing, f"{path.rstrip('/')}/date={day or '__HIVE_DEFAULT_PARTITION__'}")


def clean_ad_events(spark: SparkSession, events_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate the ad log, quarantine bad rows with a reason, write the clean table by date.

    Exact repeats are written once.  Both outputs are partitioned by ``date``.
    Every date of this input is replaced in both, and no other date, so a date
    that has only bad rows now keeps no earlier clean ones.  The log is scanned
    and de-duplicated once.  Returns the clean table read back.
    """
    ads = read_declared(spark, events_path, AD_EVENTS, "ad_events")
    staging = fresh_dir(spark, "validated_ad_events")
    write_parquet(validated_ad_events(ads), staging)
    validated = spark.read.parquet(staging)
    days = validated.select("date").distinct()
    _replace_days(validated.where("reject_reason is not null"), days, quarantine_path)
    _replace_days(validated.where("reject_reason is null").drop("reject_reason"), days, clean_path)
    remove_own(spark, staging)
    return spark.read.schema(AD_EVENTS).parquet(clean_path).select(*AD_EVENTS.fieldNames())


def clean_ad_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated, de-duplicated ad log written by date (bad rows quarantined), read back."""
    base = fresh_dir(spark, "clean_ad_events")
    return clean_ad_events(spark, table_path(tables_dir, "ad_events"), f"{base}/clean", f"{base}/quarantine")


# ------------------------------------------------------------- clean trip table


def clean_taxi_trips(spark: SparkSession, trips_path: str, cars_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate the trip table, quarantine bad trips with a reason, write the clean table with each taxi's car.

    Exact repeats are written once, so every distinct trip is in one of the two outputs.
    Both are partitioned by ``date``, the UTC+03:00 date of the trip's start.  Every date of
    this input is replaced in both, and no other.  Returns the clean table read back.
    """
    trips = read_declared(spark, trips_path, TAXI_TRIPS, "taxi_trips")
    cars = read_declared(spark, cars_path, TAXI_CARS, "taxi_cars")
    staging = fresh_dir(spark, "validated_taxi_trips")
    write_parquet(with_cars(validated_trips(trips), cars).withColumn("date", local_date("trip_start_timestamp")), staging)
    validated = spark.read.parquet(staging)
    days = validated.select("date").distinct()
    good = validated.where("reject_reason is null").drop("reject_reason")
    bad = validated.where("reject_reason is not null").select(*TAXI_TRIPS.fieldNames(), "reject_reason", "date")
    _replace_days(bad, days, quarantine_path, "trip_start_timestamp")
    _replace_days(good, days, clean_path, "trip_start_timestamp")
    remove_own(spark, staging)
    return spark.read.schema(good.schema).parquet(clean_path).drop("date")


def clean_taxi_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated trips with their cars, written by date (bad trips quarantined), read back."""
    base = fresh_dir(spark, "clean_taxi_trips")
    paths = [table_path(tables_dir, name) for name in ("taxi_trips", "taxi_cars")]
    return clean_taxi_trips(spark, *paths, f"{base}/clean", f"{base}/quarantine")


# ----------------------------------------------------------------- next-day sets


def build_next_day_sets(spark: SparkSession, events_path: str, target_dir: str, test_days: int = 3) -> DataFrame:
    """Write the ``train`` and ``test`` rows for predicting next-day CTR as Parquet folders; return both with their ``part``."""
    rows = next_day_ctr_rows(read_declared(spark, events_path, AD_EVENTS, "ad_events"), test_days)
    staging = fresh_dir(spark, "next_day_staging")
    write_parquet(rows, staging)
    parts = []
    for part in ("train", "test"):
        path = f"{target_dir.rstrip('/')}/{part}"
        write_parquet(spark.read.parquet(staging).where(F.col("part") == part).drop("part"), path)
        parts.append(spark.read.parquet(path).withColumn("part", F.lit(part)))
    remove_own(spark, staging)
    return parts[0].union(parts[1])


def next_day_ctr_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-day training and test sets of the ad log, written and read back."""
    return build_next_day_sets(spark, table_path(tables_dir, "ad_events"), fresh_dir(spark, "next_day_sets"))


# ---------------------------------------------------------------- feature drift


def ctr_feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the ad log's features have moved from the training table's, feature by feature."""
    return feature_drift(read_table(spark, tables_dir, "ctr_train"), ad_features(read_table(spark, tables_dir, "ad_events")))


# ------------------------------------------------------------------ trip export


# The export read back equals the table.
TRIP_CSV_EXPORT_SQL = f"SELECT {TAXI_TRIPS_COLUMNS_SQL} FROM taxi_trips"


def trip_csv_export(spark: SparkSession, trips_path: str, output_path: str, single_file: bool = True) -> DataFrame:
    """Export the trip table as headerless CSV and return it read back with its schema."""
    trips = read_declared(spark, trips_path, TAXI_TRIPS, "taxi_trips")
    return csv_round_trip(trips, output_path, TAXI_TRIPS, single_file=single_file)


def trip_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table exported to one headerless CSV file and read back typed."""
    return trip_csv_export(spark, table_path(tables_dir, "taxi_trips"), fresh_dir(spark, "trip_csv_export"))


def trip_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row counts of the nine trip-table quality checks."""
    return trip_quality_report(read_table(spark, tables_dir, "taxi_trips"))
