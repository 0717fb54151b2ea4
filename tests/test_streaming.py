"""Streaming jobs across several arriving files, a stop and a restart, against batch results."""

import datetime
import os
import shutil
import tempfile

import pytest

from clickwise.operators import ads as A
from clickwise.operators import anomalies as N
from clickwise.operators import revenue as R
from clickwise.streaming import reports as S
from clickwise.streaming import sinks
from clickwise.streaming.increments import (
    IncrementAlreadyApplied,
    build_ad_day_count_table,
    merge_ad_day_increment,
    read_ad_day_count_table,
)
from clickwise.streaming.sinks import run_available
from tests.compare import assert_same_rows, data_dir, spark_rows
from tests.helpers import ad_frame, ad_rows


def landing(spark, df, parts):
    """Write ``df`` as ``parts`` Parquet files into a new folder; return folder and file paths."""
    folder = tempfile.mkdtemp(prefix="clickwise-landing-")
    staged = tempfile.mkdtemp(prefix="clickwise-parts-")
    df.repartition(parts).write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return folder, [os.path.join(staged, f) for f in files]


def arrive(folder, files):
    for path in files:
        os.link(path, os.path.join(folder, os.path.basename(path)))


@pytest.fixture(scope="module")
def odd_ads(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "ad_events.parquet"))


CASES = [
    ("daily_event_stats", S.start_daily_event_stats, S.read_daily_event_stats, A.daily_event_stats),
    ("daily_revenue", S.start_daily_revenue, lambda s, target: S.read_target(s, target, S.DAILY_REVENUE), lambda d: R.revenue_by_platform(d)
     .groupBy("date").sum("proceed").withColumnRenamed("sum(proceed)", "proceed")),
    ("ad_day_counts", S.start_ad_day_counts, S.read_ad_day_counts, A.ad_day_counts),
    ("first_event_is_click", S.start_first_event_is_click, S.read_first_event_is_click, N.first_event_is_click),
]


@pytest.mark.parametrize("name,start,read,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_survives_restart(spark, odd_ads, name, start, read, batch):
    folder, files = landing(spark, odd_ads, 4)
    base = tempfile.mkdtemp(prefix=f"clickwise-{name}-")
    target, checkpoint = f"{base}/target", f"{base}/checkpoint"
    arrive(folder, files[:2])
    run_available(start(spark, folder, target, checkpoint, max_files_per_trigger=1))
    arrive(folder, files[2:])
    run_available(start(spark, folder, target, checkpoint, max_files_per_trigger=1))
    run_available(start(spark, folder, target, checkpoint, max_files_per_trigger=1))
    assert_same_rows(spark_rows(read(spark, target)), spark_rows(batch(odd_ads)), rel=1e-9, context=name)


def test_late_earlier_view_removes_member(spark):
    folder, _ = landing(spark, ad_frame(spark, ad_rows([(1, "click", 5)])), 1)
    base = tempfile.mkdtemp(prefix="clickwise-member-")
    target, checkpoint = f"{base}/target", f"{base}/checkpoint"
    first = ad_frame(spark, ad_rows([(1, "click", 5), (2, "click", 1), (2, "view", 3)]))
    first.coalesce(1).write.parquet(f"{folder}/batch1")
    arrive(folder, [os.path.join(f"{folder}/batch1", f) for f in os.listdir(f"{folder}/batch1") if f.endswith(".parquet")])
    run_available(S.start_first_event_is_click(spark, folder, target, checkpoint, file_glob="part-*.parquet"))
    members = S.read_first_event_is_click(spark, target)
    assert sorted(r.ad_id for r in members.collect()) == [1, 2]
    late = ad_frame(spark, ad_rows([(1, "view", 0)]))
    late.coalesce(1).write.parquet(f"{folder}/batch2")
    files = [os.path.join(f"{folder}/batch2", f) for f in os.listdir(f"{folder}/batch2") if f.endswith(".parquet")]
    for path in files:
        os.link(path, os.path.join(folder, "late-" + os.path.basename(path)))
    run_available(S.start_first_event_is_click(spark, folder, target, checkpoint, file_glob="*.parquet"))
    members = S.read_first_event_is_click(spark, target)
    assert sorted(r.ad_id for r in members.collect()) == [2]


def test_dedup_stream_keeps_each_distinct_row_once(spark, odd_ads):
    folder, files = landing(spark, odd_ads.unionAll(odd_ads.limit(50)), 3)
    base = tempfile.mkdtemp(prefix="clickwise-dedup-")
    target, checkpoint = f"{base}/target", f"{base}/checkpoint"
    arrive(folder, files[:1])
    run_available(S.start_dedup_ad_events(spark, folder, target, checkpoint, max_files_per_trigger=1))
    arrive(folder, files[1:])
    run_available(S.start_dedup_ad_events(spark, folder, target, checkpoint, max_files_per_trigger=1))
    got = spark.read.parquet(target)
    assert got.count() == odd_ads.distinct().count()
    assert got.distinct().count() == got.count()


def test_trip_hourly_counts_stream(spark):
    trips = spark.read.parquet(os.path.join(data_dir("odd"), "taxi_trips.parquet"))
    folder, files = landing(spark, trips, 3)
    base = tempfile.mkdtemp(prefix="clickwise-trips-")
    target, checkpoint = f"{base}/target", f"{base}/checkpoint"
    arrive(folder, files)
    run_available(S.start_trip_hourly_counts(spark, folder, target, checkpoint, max_files_per_trigger=1))
    got = S.read_target(spark, target, S.TRIP_HOURLY, drop=("window_day",))
    from pyspark.sql import functions as F
    expected = trips.groupBy(F.window("trip_start_timestamp", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("trip_count"), F.coalesce(F.sum("trip_total"), F.lit(0.0)).alias("total"))
    assert_same_rows(spark_rows(got), spark_rows(expected), rel=1e-9, context="trip hours")


def test_merge_increment_once(spark, odd_ads):
    table = os.path.join(tempfile.mkdtemp(prefix="clickwise-merge-"), "table")
    early = odd_ads.where("date < DATE '2026-04-06'")
    late = odd_ads.where("date >= DATE '2026-04-06'")
    build_ad_day_count_table(early, table)
    assert merge_ad_day_increment(late, table, "inc-1") == "merged"
    with pytest.raises(IncrementAlreadyApplied):
        merge_ad_day_increment(late, table, "inc-1")
    assert_same_rows(spark_rows(read_ad_day_count_table(spark, table)), spark_rows(A.ad_day_counts(odd_ads)),
                     context="merge")


def test_interrupted_increment_is_finished_before_the_next(spark, odd_ads, monkeypatch):
    from clickwise.streaming import increments as I

    table = os.path.join(tempfile.mkdtemp(prefix="clickwise-merge-"), "table")
    first = odd_ads.where("date < DATE '2026-04-05'")
    second = odd_ads.where("date >= DATE '2026-04-05' AND date < DATE '2026-04-10'")
    third = odd_ads.where("date >= DATE '2026-04-10' OR date IS NULL")
    I.build_ad_day_count_table(first, table)
    real_mark = I._mark

    def crash_before_commit(session, t, state, increment):
        if state == "committed":
            raise RuntimeError("simulated crash before commit")
        real_mark(session, t, state, increment)

    with monkeypatch.context() as patch:
        patch.setattr(I, "_swap_in", lambda *args: None)
        patch.setattr(I, "_mark", crash_before_commit)
        with pytest.raises(RuntimeError):
            I.merge_ad_day_increment(second, table, "second")
    assert I.pending_increments(spark, table) == ["second"]
    assert I.merge_ad_day_increment(third, table, "third") == "merged"
    assert I.pending_increments(spark, table) == []
    with pytest.raises(I.IncrementAlreadyApplied):
        I.merge_ad_day_increment(second, table, "second")
    assert_same_rows(spark_rows(I.read_ad_day_count_table(spark, table)), spark_rows(A.ad_day_counts(odd_ads)),
                     context="interrupted merge")


def test_hot_pair_daily_stats_stream(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from clickwise.sources.schemas import AD_EVENTS

    # A log made up for the test: ad 7 holds 2 of every 5 rows, many of them exact copies.
    i = F.col("id")
    log = spark.range(30000).select(
        F.date_add(F.lit(dt.date(2026, 4, 1)), (i % 3).cast("int")).alias("date"),
        F.timestamp_seconds(F.lit(1775000000) + (i % 3) * 86400 + (i % 50)).alias("time"),
        F.when(i % 6 == 0, "click").otherwise("view").alias("event"),
        F.lit("ios").alias("platform"),
        F.when(i % 5 < 2, F.lit(7)).otherwise(i % 301).cast("bigint").alias("ad_id"),
        F.lit(1).cast("bigint").alias("client_union_id"),
        (i % 4).cast("bigint").alias("campaign_union_id"),
        F.lit("CPM").alias("ad_cost_type"),
        F.lit(150.0).alias("ad_cost"),
        F.lit(0).alias("has_video"),
        F.lit(None).cast("decimal(10,0)").alias("target_audience_count"),
    ).select(*AD_EVENTS.fieldNames())
    folder, files = landing(spark, log, 3)
    base = tempfile.mkdtemp(prefix="clickwise-hot-")
    arrive(folder, files)
    run_available(S.start_daily_event_stats(spark, folder, f"{base}/target", f"{base}/chk", max_files_per_trigger=1))
    got = S.read_daily_event_stats(spark, f"{base}/target")
    assert_same_rows(spark_rows(got), spark_rows(A.daily_event_stats(log)), context="hot pair stream")


def test_upsert_replayed_after_a_stop_in_the_swap_loses_no_row(spark, tmp_path, monkeypatch):
    schema = "ad_id long, date date, event_count long, view_count long, click_count long, ctr double"
    day = datetime.date(2026, 4, 1)
    sink = sinks.PartitionUpsert(str(tmp_path / "table"), S.AD_DAY_COUNTS, ["ad_id", "date"], "date", str(tmp_path / "staging"))
    sink(spark.createDataFrame([(1, day, 5, 5, 0, 0.0)], schema), 0)
    second = spark.createDataFrame([(2, day, 3, 2, 1, 0.5)], schema)

    def stop_half_way(saved, path, *_):
        shutil.rmtree(os.path.join(path, "date=2026-04-01"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "replace_partitions", stop_half_way)
        with pytest.raises(RuntimeError):
            sink(second, 1)
    assert S.read_target(spark, sink.target, S.AD_DAY_COUNTS).count() == 0
    sink(second, 1)
    sink(second, 1)
    rows = S.read_target(spark, sink.target, S.AD_DAY_COUNTS).select("ad_id", "event_count").collect()
    assert sorted(map(tuple, rows)) == [(1, 5), (2, 3)]


def test_state_holds_one_entry_for_each_pair(spark, odd_ads):
    """And one for each day; salts or counts by batch would add more."""
    folder, files = landing(spark, odd_ads, 3)
    base = tempfile.mkdtemp(prefix="clickwise-state-")
    arrive(folder, files)
    query = run_available(S.start_daily_event_stats(spark, folder, f"{base}/target", f"{base}/chk", max_files_per_trigger=1))
    groups = sum(odd_ads.select("date", c).distinct().count() for c in ("ad_id", "campaign_union_id")) + odd_ads.select("date").distinct().count()
    assert [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]] == [groups]


AD_DAYS = "ad_id long, date date, event_count long, view_count long, click_count long, ctr double"


def ad_days(spark, *counts):
    return spark.createDataFrame([(ad, datetime.date(2026, 4, 1), n, n, 0, 0.0) for ad, n in counts], AD_DAYS)


def test_change_log_writes_what_changed_and_compacts(spark, tmp_path):
    def log(run):
        return sinks.ChangeLog(str(tmp_path / "table"), S.AD_DAY_COUNTS, lambda rows: sinks.newest(rows, ["ad_id", "date"]), compact_every=3)

    def current(sink):
        return sorted((r.ad_id, r.event_count) for r in sink.read(spark).collect())

    sink = log(1)
    assert current(sink) == []
    sink(ad_days(spark, *[(ad, 1) for ad in range(1000)]), 0)
    sink(ad_days(spark, (5, 2)), 1)
    assert spark.read.parquet(str(tmp_path / "table/changes/batch=1")).count() == 1
    sink(ad_days(spark, (5, 2)), 1)  # replayed
    expected = [(ad, 2 if ad == 5 else 1) for ad in range(1000)]
    assert current(sink) == expected
    for batch in range(2, 9):  # compacts after batches 2, 5 and 8
        sink = sink if batch != 4 else log(2)
        sink(ad_days(spark, (7, batch)), batch)
        if batch == 5:
            sink(ad_days(spark, (7, batch)), batch)  # replayed after its compaction
        expected[7] = (7, batch)
        assert current(sink) == expected
    assert not (tmp_path / "table/changes/batch=4").exists() and (tmp_path / "table/changes/batch=1").exists()


def test_unfinished_change_is_not_read(spark, tmp_path):
    """A batch that stopped before it was complete counts only after its replay."""
    sink = sinks.ChangeLog(str(tmp_path), S.AD_DAY_COUNTS, lambda rows: sinks.newest(rows, ["ad_id", "date"]))
    sink(ad_days(spark, (1, 1)), 0)
    sink(ad_days(spark, (1, 9)), 1)
    os.remove(tmp_path / "changes/batch=1/_SUCCESS")
    assert sink.read(spark).first().event_count == 1
    sink(ad_days(spark, (1, 9)), 1)
    assert sink.read(spark).first().event_count == 9
