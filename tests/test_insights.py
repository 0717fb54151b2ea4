"""Traffic spikes, fleet utilisation, smoothed CTR, CTR drivers and next-day predictions, on made-up rows and the test tables."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.ml import next_day
from clickwise.ml.drivers import linear_effects
from clickwise.ml.smoothing import log_rise, smoothed_ad_ctr
from clickwise.operators.next_day import NEXT_DAY_CTR_SQL, next_day_ctr_rows
from clickwise.operators.shifts import fleet_utilisation
from clickwise.operators.spikes import explain_traffic_spike
from clickwise.plans import jobs, models
from clickwise.sources.schemas import TAXI_TRIPS
from tests.compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from tests.helpers import ad_frame, ad_rows

DAYS = [dt.date(2026, 4, d) for d in (1, 2, 3)]


def test_spike_by_hand(spark):
    """Four rows on the second day against 1 and 2: 2.5 more than usual."""
    log = ad_frame(spark, [
        *ad_rows([(1, "view", 0)], day=DAYS[0]), *ad_rows([(1, "view", 0), (2, "click", 0)], day=DAYS[2]),
        *ad_rows([(1, "view", 0)] * 3, day=DAYS[1]), *ad_rows([(1, "view", 0)], day=DAYS[1], platform=None),
    ])
    rows = {(r.attribute, r.value): tuple(r)[3:] for r in explain_traffic_spike(log).collect()}
    assert rows["ad_id", "1"] == (4, 1.0, 3.0, pytest.approx(1.2)) and rows["ad_id", "2"] == (0, 0.5, -0.5, pytest.approx(-0.2))
    assert rows["platform", None] == (1, 0.0, 1.0, pytest.approx(0.4)) and rows["platform", "android"] == (3, 1.5, 1.5, pytest.approx(0.6))
    assert {r.date for r in explain_traffic_spike(log, DAYS[0]).collect()} == {DAYS[0]}
    alone = explain_traffic_spike(log.where(F.col("date") == DAYS[0])).collect()
    assert {tuple(r)[3:] for r in alone} == {(1, None, None, None)}


def test_utilisation_by_hand(spark):
    """Taxi 1 drives, idles for an hour and drives again; taxi 2 has overlapping trips in one quarter-hour."""
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    spans = [(1, 0, 15), (1, 75, 75), (1, 75, 75), (2, 15, 15), (2, 15, 5), (None, 0, 90)]
    rows = [(taxi, start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b), 1, 1.0, 1.0, 1.0, 2.0, "Cash") for taxi, a, b in spans]
    found = fleet_utilisation(spark.createDataFrame(rows, TAXI_TRIPS)).orderBy("slot_start").collect()
    assert [(r.on_shift, r.on_trip, r.utilisation) for r in found] == [(1, 1, 1.0), (2, 2, 1.0), (1, 0, 0.0), (1, 0, 0.0), (1, 0, 0.0), (1, 1, 1.0)]
    assert found[0].slot_start.astimezone(dt.timezone.utc) == start


def test_log_rise_is_accurate_at_any_size():
    for z in (1e-9, 0.3, 7.0, 1234.5):
        for n in (0, 1, 50, 20_000):
            assert log_rise(np.array([z]), np.array([float(n)]))[0] == pytest.approx(math.lgamma(z + n) - math.lgamma(z), rel=1e-10, abs=1e-9)
    assert log_rise(np.array([1e12]), np.array([3.0]))[0] == pytest.approx(3 * math.log(1e12), rel=1e-12)


def counted(spark, ads):
    """A log of ads given by their (views, clicks)."""
    kinds = F.expr("transform(sequence(1, v + c), i -> if(i <= v, 'view', 'click'))")
    log = spark.createDataFrame([(i, v, c) for i, (v, c) in enumerate(ads)], "ad_id long, v int, c int")
    return log.select("ad_id", F.explode(kinds).alias("event"))


@pytest.mark.parametrize("ads", [
    [(10, 1), (200, 30), (50, 0), (5, 5), (1000, 10), (3, 9), (40, 12)],
    [(100, 10)] * 20,   # no ad differs: the likelihood grows with the prior's weight without end
    [(30, 0)] * 5,      # no clicks at all
])
def test_smoothing_maximises_the_likelihood(spark, ads):
    rows = smoothed_ad_ctr(counted(spark, ads)).collect()
    used = [(v, c) for v, c in ads if v > 0 and c <= v]
    assert sorted((r.view_count, r.click_count) for r in rows) == sorted(used)
    a, b = rows[0].prior_clicks, rows[0].prior_views - rows[0].prior_clicks
    assert all(r.smoothed_ctr == pytest.approx((r.click_count + a) / (r.view_count + a + b)) for r in rows)

    def value(a, b):
        pairs = np.array(used, float).T
        return float((log_rise(np.array([a]), pairs[1]) + log_rise(np.array([b]), pairs[0] - pairs[1]) - log_rise(np.array([a + b]), pairs[0])).sum())

    best = max(value(m * s, (1 - m) * s) for m in np.geomspace(1e-6, 0.9, 120) for s in np.geomspace(1e-3, 1e9, 120))
    rate = sum(c for _, c in used) / sum(v for v, _ in used)
    if rate:
        best = max(best, value(rate * 1e10, (1 - rate) * 1e10))
    assert value(a, b) > best - 0.01


def test_effects_equal_least_squares(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 3)) * [1e6, 1, 0] + [5e6, 0, 7]
    y = 0.2 + x[:, 0] * 1e-7 - x[:, 1] * 0.3 + draw.normal(size=300) * 0.01
    rows = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "big double, small double, same double, y double")
    found = {r.term: tuple(r)[1:] for r in linear_effects(rows, "y", ["big", "small", "same"]).collect()}
    design = np.column_stack([np.ones(300), x[:, :2]])
    effects, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(((y - design @ effects) ** 2).sum() / 297 * np.diag(np.linalg.inv(design.T @ design)))
    for term, effect, error in zip(["intercept", "big", "small"], effects, errors):
        assert found[term] == (pytest.approx(effect, rel=1e-6), pytest.approx(error, rel=1e-6), pytest.approx(effect / error, rel=1e-6))
    assert found["same"] == (None, None, None)
    two = linear_effects(rows.limit(2), "y", ["small"]).collect()
    assert [r.std_error for r in two] == [None, None] and two[1].effect is not None
    assert [tuple(r)[1:] for r in linear_effects(rows.where("false"), "y", ["small"]).collect()] == [(None, None, None)] * 2


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_next_day_sets(spark, data_set, tmp_path):
    events = os.path.join(data_dir(data_set), "ad_events.parquet")
    for _ in range(2):
        found = jobs.build_next_day_sets(spark, events, str(tmp_path))
    assert_same_rows(spark_rows(found), duck_rows(duck(data_dir(data_set)), NEXT_DAY_CTR_SQL))


def test_later_rows_change_no_feature(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ad_events.parquet"))
    early = next_day_ctr_rows(log.where("date <= DATE '2026-04-06'")).drop("part")
    assert_same_rows(spark_rows(early), spark_rows(next_day_ctr_rows(log).where("date <= DATE '2026-04-06'").drop("part")))


def test_next_day_predictions(spark, tmp_path):
    """Better than the usual CTR by a fifth, and blind to the clicks of the last day."""
    sets, model = str(tmp_path / "sets"), str(tmp_path / "model")
    events = os.path.join(data_dir("sf0.1"), "ad_events.parquet")
    jobs.build_next_day_sets(spark, events, sets)
    errors = models.train_next_day_model(spark, f"{sets}/train", f"{sets}/test", model).first()
    print(errors)
    assert errors.model_error <= 0.8 * errors.baseline_error
    found = models.predict_next_day(spark.read.parquet(f"{sets}/test"), model)
    row = found.agg(F.min("prediction"), F.max("prediction"), F.count_if(F.col("prediction").isNull())).first()
    assert 0 <= row[0] <= row[1] <= 1 and row[2] == 0
    log = spark.read.parquet(events)
    last = log.agg(F.max("date")).first()[0]
    blind = log.withColumn("event", F.when((F.col("date") == last) & (F.col("event") == "click"), "view").otherwise(F.col("event")))
    again = models.predict_next_day(next_day_ctr_rows(blind).where("part = 'test'"), model).select("ad_id", "date", F.col("prediction").alias("again"))
    assert found.join(again, ["ad_id", "date"]).where("prediction <> again").count() == 0
    assert next_day.weighted_error(found, F.col("prediction")) == pytest.approx(errors.model_error)
