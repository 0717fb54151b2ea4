"""Relations between reports that must hold on any input."""

import pytest
from pyspark.sql import functions as F

from clickwise.ml import regression as R
from clickwise.ml.classification import classification_accuracy
from clickwise.ml.prep import usable_ctr_rows
from clickwise.operators import ads as A
from clickwise.operators import anomalies as N
from clickwise.operators import features as FE
from clickwise.sources.tables import read_table
from tests.compare import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ads(request, spark):
    return read_table(spark, data_dir(request.param), "ad_events")


def test_click_before_view_within_first_event_is_click(ads):
    cbv = N.click_before_view(ads)
    fic = N.first_event_is_click(ads)
    assert cbv.join(fic, "ad_id", "left_anti").count() == 0
    never_viewed = N.first_times(ads).where(F.col("first_view").isNull() & F.col("first_click").isNotNull())
    extra = fic.join(cbv, "ad_id", "left_anti")
    assert sorted(r.ad_id for r in extra.collect()) == sorted(r.ad_id for r in never_viewed.select("ad_id").collect())


def test_view_shares_and_other_platforms_make_100(ads):
    row = A.platform_view_share(ads).first()
    views = ads.where(F.col("event") == "view")
    other = views.where(~F.coalesce(F.col("platform").isin("ios", "web", "android"), F.lit(False))).count()
    other_share = 100.0 * other / views.count()
    assert row.ios + row.web + row.android + other_share == pytest.approx(100.0, abs=0.016)


def test_reports_survive_repartitioning(ads):
    shuffled = ads.repartition(13, "event")
    for report in (A.daily_event_stats, A.ctr_summary_all_ads, A.ctr_percentile_by_day, FE.ad_features):
        assert_same_rows(spark_rows(report(shuffled)), spark_rows(report(ads)), rel=1e-9, context=report.__name__)


def test_split_parts_disjoint_complete_and_keyed(spark):
    train = read_table(spark, data_dir("sf0.01"), "ctr_train")
    parts = FE.split_dataset(train, {"a": 0.5, "b": 0.3, "c": 0.2}, seed=7, key="ad_id")
    counts = {k: v.count() for k, v in parts.items()}
    assert sum(counts.values()) == train.count()
    ids = [set(r.ad_id for r in v.select("ad_id").collect()) for v in parts.values()]
    assert not (ids[0] & ids[1]) and not (ids[0] & ids[2]) and not (ids[1] & ids[2])
    again = FE.split_dataset(train.repartition(5), {"a": 0.5, "b": 0.3, "c": 0.2}, seed=7, key="ad_id")
    assert sorted(r.ad_id for r in again["a"].collect()) == sorted(r.ad_id for r in parts["a"].collect())


def test_indicator_columns(spark):
    df = spark.createDataFrame([("CPM",), ("CPC",), ("cpm",), (None,)], "t string")
    rows = FE.indicator_columns(df, "t", ["CPM", "CPC"]).collect()
    assert [(r.is_cpm, r.is_cpc) for r in rows] == [(1, 0), (0, 1), (0, 0), (None, None)]


def test_metrics_helpers(spark):
    pred = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (0.0, 0.0)], "label double, prediction double")
    metrics = R.regression_metrics(pred, label="label", places=None)
    assert metrics["rmse"] == pytest.approx((1 / 3) ** 0.5)
    labels = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label_index double, prediction double")
    assert classification_accuracy(labels) == 0.5
    train = usable_ctr_rows(read_table(spark, data_dir("sf0.01"), "ctr_train"))
    model = R.ctr_pipeline("linear", R.RECOMMENDED_LINEAR).fit(train)
    holdout = read_table(spark, data_dir("sf0.01"), "ctr_holdout")
    assert R.evaluate_holdout(model, holdout) == pytest.approx(R.rmse(model.transform(usable_ctr_rows(holdout))))


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_time_reports_ignore_session_zone(spark, zone):
    from clickwise.operators import trips as T

    tables = data_dir("odd")
    ads = read_table(spark, tables, "ad_events")
    trips = read_table(spark, tables, "taxi_trips")
    jobs = [
        lambda: A.hourly_event_counts(ads),
        lambda: N.anomalies_by_day_platform(ads),
        lambda: N.anomaly_report(ads),
        lambda: T.trips_by_hour(trips),
        lambda: T.top_tip_dates(trips),
        lambda: T.taxi_daily_earnings(trips),
    ]
    # collect() renders instants in the Python process's zone, so rows compare as instants.
    before = [spark_rows(job()) for job in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = [spark_rows(job()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for b, a in zip(before, after):
        assert_same_rows(a, b, context=zone)


def test_cluster_settings_cover_the_input():
    from clickwise.session import cluster_settings

    conf = cluster_settings(100 * 1024 ** 4, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.enabled"] == "true"
    small = cluster_settings(10 * 1024 ** 2, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


@pytest.mark.parametrize("weights", [(0.8, 0.2), (0.5, 0.25, 0.25)])
def test_split_shares_on_many_keys(spark, weights):
    from clickwise.functions.split import assign_part

    names = [f"p{i}" for i in range(len(weights))]
    keys = spark.range(20000).withColumnRenamed("id", "ad_id")
    tagged = assign_part(keys, weights, names, seed=42, key="ad_id")
    shares = {r.part: r["count"] / 20000 for r in tagged.groupBy("part").count().collect()}
    for name, weight in zip(names, weights):
        assert abs(shares[name] - weight) <= 0.02


def test_null_taxi_id_policy(spark):
    from clickwise.operators import trips as T

    trips = read_table(spark, data_dir("odd"), "taxi_trips")
    kept = {r.taxi_id for r in T.trips_per_taxi(trips).collect()}
    dropped = {r.taxi_id for r in T.trips_per_taxi(trips, drop_null_ids=True).collect()}
    assert None in kept and None not in dropped and kept - {None} == dropped
    with_null = T.avg_taxi_earnings(trips, drop_null_ids=False).first().avg_earnings
    assert with_null != T.avg_taxi_earnings(trips).first().avg_earnings
