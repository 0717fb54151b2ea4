"""Write-and-read-back jobs: clean table, training sets, CSV export, schema checks."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickwise.operators.features import FEATURE_COLUMNS
from clickwise.operators.quality import CLEAN_TAXI_TRIPS_SQL
from clickwise.plans import jobs
from clickwise.sources.files import read_or_empty
from clickwise.sources.schemas import AD_EVENTS, TAXI_CARS, TAXI_TRIPS
from clickwise.sources.tables import SchemaMismatch, read_declared
from tests.compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def scratch():
    return tempfile.mkdtemp(prefix="clickwise-test-")


def test_clean_ad_events_laws_and_idempotent_rerun(spark):
    src = os.path.join(data_dir("odd"), "ad_events.parquet")
    base = scratch()
    clean_path, quarantine_path = f"{base}/clean", f"{base}/quarantine"
    first = jobs.clean_ad_events(spark, src, clean_path, quarantine_path)
    first_rows = sorted(first.collect(), key=repr)
    quarantine = spark.read.parquet(quarantine_path)
    quarantined = quarantine.count()
    distinct_input = spark.read.parquet(src).distinct().count()
    assert len(first_rows) + quarantined == distinct_input
    assert len(first_rows) == len(set(first_rows))
    assert set(r.reject_reason for r in quarantine.select("reject_reason").distinct().collect()) <= {
        "bad_event", "bad_platform", "bad_cost_type", "bad_cost", "bad_video", "bad_date"
    }
    assert first.columns == AD_EVENTS.fieldNames()
    again = sorted(jobs.clean_ad_events(spark, src, clean_path, quarantine_path).collect(), key=repr)
    assert again == first_rows
    assert spark.read.parquet(quarantine_path).count() == quarantined


def test_clean_table_replaces_days_that_turn_all_bad_or_all_good(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ad_events.parquet"))
    source = source.where("date <= '2026-04-03' and platform is not null").where("event in ('view', 'click')")
    bad = source.withColumn("event", F.lit("impression"))
    paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")

    def run(name, log):
        log.write.parquet(str(tmp_path / name))
        jobs.clean_ad_events(spark, str(tmp_path / name), *paths)
        clean, quarantine = (
            {str(r.date): r["count"] for r in read_or_empty(spark, p, AD_EVENTS).groupBy("date").count().collect()} for p in paths
        )
        return clean, quarantine

    days = {str(r.date): r["count"] for r in source.distinct().groupBy("date").count().collect()}
    changed = max(days)
    everything_bad = bad.distinct().count()
    clean, quarantine = run("all_bad", bad)
    assert clean == {} and sum(quarantine.values()) == everything_bad
    assert run("all_good", source) == (days, {})
    clean, quarantine = run("one_day_bad", bad.where(F.col("date") == changed))
    assert clean == {day: n for day, n in days.items() if day != changed}
    assert set(quarantine) == {changed}
    files = [f for _, _, names in os.walk(paths[0]) for f in names if f.endswith(".parquet")]
    assert len(files) <= len(days) + 8


def test_training_sets_disjoint_complete_and_stable(spark):
    src = os.path.join(data_dir("sf0.01"), "ad_events.parquet")
    target = scratch()
    outputs = jobs.build_training_sets(spark, src, target)
    parts = jobs.read_training_sets(spark, outputs)
    for name, path in outputs.items():
        assert spark.read.parquet(path).columns == FEATURE_COLUMNS
    keys = parts.select("ad_id", "is_cpc", "part")
    assert keys.count() == keys.select("ad_id", "is_cpc").distinct().count()
    first = sorted(keys.collect(), key=repr)
    shares = {r.part: r["count"] for r in keys.groupBy("part").count().collect()}
    assert set(shares) == {"train", "test", "validate"}
    outputs = jobs.build_training_sets(spark, src, target)
    assert sorted(jobs.read_training_sets(spark, outputs).select("ad_id", "is_cpc", "part").collect(), key=repr) == first


def test_csv_export_single_file_and_untyped_read(spark):
    src = os.path.join(data_dir("odd"), "taxi_trips.parquet")
    out = os.path.join(scratch(), "trips_csv")
    back = jobs.trip_csv_export(spark, src, out)
    data_files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(data_files) == 1
    with open(os.path.join(out, data_files[0])) as fh:
        first_line = fh.readline()
    assert not first_line.startswith("taxi_id")
    original = spark.read.parquet(src)
    assert_same_rows(spark_rows(back), spark_rows(original), rel=0, context="csv round trip")
    untyped = spark.read.csv(out)
    assert untyped.columns == [f"_c{i}" for i in range(9)]
    assert all(t == "string" for _, t in untyped.dtypes)
    with pytest.raises(Exception):
        jobs.trip_csv_export(spark, src, out)


def test_reader_rejects_missing_and_retyped_columns(spark):
    base = scratch()
    src = os.path.join(data_dir("sf0.001"), "taxi_trips.parquet")
    missing = f"{base}/missing"
    spark.read.parquet(src).drop("fare").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column fare"):
        read_declared(spark, missing, TAXI_TRIPS)
    retyped = f"{base}/retyped"
    spark.read.parquet(src).withColumn("trip_seconds", F.col("trip_seconds").cast("string")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="trip_seconds"):
        read_declared(spark, retyped, TAXI_TRIPS)
    assert pq.ParquetFile(src).schema_arrow.names[0] == "taxi_id"


def test_catalog_table_source(spark):
    from clickwise.operators.ads import daily_event_stats
    from clickwise.sources.tables import read_catalog_table

    spark.read.parquet(os.path.join(data_dir("sf0.001"), "ad_events.parquet")).createOrReplaceTempView("ads_data")
    ads = read_catalog_table(spark, "ads_data", "ad_events")
    assert daily_event_stats(ads).count() > 0
    spark.table("ads_data").drop("event").createOrReplaceTempView("ads_broken")
    with pytest.raises(SchemaMismatch, match="missing column event"):
        read_catalog_table(spark, "ads_broken", "ad_events")


#: Made-up registry: one taxi per way of naming its car.
CARS = [
    (1, "Ford  Focus"), (1, " FORD\tfocus\n"), (2, "Kia Rio"), (2, "Kia Ceed"), (3, None), (3, "  "), (4, "Citroën C4"), (4, None), (9, "Unused"),
]


def test_clean_trips_by_hand(spark, tmp_path):
    """Each made-up trip breaks the rule it is named for, some also a later one."""
    def trip(taxi, start=0, end=15, seconds=900, total=10.0, payment="Cash"):
        base = datetime.datetime(2026, 2, 1, 21, tzinfo=datetime.timezone.utc)
        return (taxi, base + datetime.timedelta(minutes=start), base + datetime.timedelta(minutes=end), seconds, None, 8.0, 2.0, total, payment)

    rows = [
        trip(1), trip(1), trip(2), trip(3, seconds=None), trip(4, total=None), trip(5, payment=None),
        trip(None, total=1.0), trip(1, end=-15, seconds=900), trip(1, seconds=5000, total=1.0), trip(1, total=9.0),
    ]
    trips, cars, *out = (str(tmp_path / name) for name in ("trips", "cars", "clean", "quarantine"))
    spark.createDataFrame(rows, TAXI_TRIPS).write.parquet(trips)
    spark.createDataFrame(CARS, TAXI_CARS).write.parquet(cars)
    for _ in range(2):
        clean = jobs.clean_taxi_trips(spark, trips, cars, *out)
        assert clean.columns == [*TAXI_TRIPS.fieldNames(), "car_model", "make", "car_count"]
        assert {r.taxi_id: (r.car_model, r.make, r.car_count) for r in clean.collect()} == {
            1: ("FORD FOCUS", "FORD", 1), 2: (None, None, 2), 3: (None, None, 0), 4: ("CITROËN C4", "CITROËN", 1), 5: (None, None, 0)
        }
        assert clean.count() == 5
        bad = [(r.taxi_id, r.reject_reason, str(r.date)) for r in spark.read.parquet(out[1]).collect()]
        assert sorted(bad, key=str) == [
            (1, "duration_mismatch", "2026-02-02"), (1, "end_before_start", "2026-02-02"), (1, "total_below_parts", "2026-02-02"),
            (None, "null_taxi_id", "2026-02-02"),
        ]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_clean_trips_hold_every_distinct_trip_once(spark, tmp_path, data_set):
    paths = [os.path.join(data_dir(data_set), f"{name}.parquet") for name in ("taxi_trips", "taxi_cars")]
    clean = jobs.clean_taxi_trips(spark, *paths, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert_same_rows(spark_rows(clean), duck_rows(duck(data_dir(data_set)), CLEAN_TAXI_TRIPS_SQL))
    both = clean.select(*TAXI_TRIPS.fieldNames()).union(spark.read.parquet(str(tmp_path / "quarantine")).select(*TAXI_TRIPS.fieldNames()))
    distinct = spark.read.parquet(paths[0]).distinct()
    assert both.count() == distinct.count() and both.exceptAll(distinct).count() == 0
