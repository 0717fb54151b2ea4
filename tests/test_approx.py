"""Approximate summaries within their stated error bounds of the exact answers."""

import math

import pytest

from clickwise.plans import reports
from tests.compare import data_dir, duck

SETS = ["sf0.01", "odd"]


def rank_ok(values, answer, p):
    """``answer`` is a value whose 1-based rank can lie within p*n +/- 0.01*n (rounded outward)."""
    values = sorted(values)
    n = len(values)
    lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and any(lo <= r <= hi for r in ranks)


@pytest.mark.parametrize("data_set", SETS)
def test_approx_daily_unique_ads(spark, data_set):
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in duck(data_dir(data_set)).execute(
            "SELECT date, count(DISTINCT ad_id), count(DISTINCT campaign_union_id) FROM ad_events GROUP BY date"
        ).fetchall()
    )
    got = reports.approx_daily_unique_ads(spark, data_dir(data_set)).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        ads, campaigns = exact[r.date]
        assert abs(r.approx_ad_count - ads) <= 0.05 * ads
        assert abs(r.approx_campaign_count - campaigns) <= 0.05 * campaigns


@pytest.mark.parametrize("data_set", SETS)
def test_approx_ctr_percentile_on_day(spark, data_set):
    values = [r[0] for r in duck(data_dir(data_set)).execute(
        """SELECT CAST(c AS DOUBLE) / v FROM (
             SELECT ad_id, count_if(event = 'view') v, count_if(event = 'click') c FROM ad_events
             WHERE date = DATE '2026-04-04' GROUP BY ad_id) WHERE v > 0 AND c <= v""").fetchall()]
    answer = reports.approx_ctr_percentile_on_day(spark, data_dir(data_set)).first().ctr_percentile
    if not values:
        assert answer is None
    else:
        assert rank_ok(values, answer, 0.95)


@pytest.mark.parametrize("data_set", SETS)
def test_approx_ctr_median_all_ads(spark, data_set):
    values = [r[0] for r in duck(data_dir(data_set)).execute(
        """SELECT CASE WHEN v > 0 THEN CAST(c AS DOUBLE) / v ELSE 0.0 END FROM (
             SELECT ad_id, count_if(event = 'view') v, count_if(event = 'click') c FROM ad_events GROUP BY ad_id)"""
    ).fetchall()]
    row = reports.approx_ctr_median_all_ads(spark, data_dir(data_set)).first()
    assert rank_ok(values, row.approx_median, 0.5)
    assert row.average == pytest.approx(sum(values) / len(values), rel=1e-9)


@pytest.mark.parametrize("data_set", SETS)
def test_approx_trip_miles_quantiles(spark, data_set):
    values = [r[0] for r in duck(data_dir(data_set)).execute(
        "SELECT trip_miles FROM taxi_trips WHERE trip_miles IS NOT NULL").fetchall()]
    rows = reports.approx_trip_miles_quantiles(spark, data_dir(data_set)).collect()
    assert [r.p for r in rows] == [0.25, 0.5, 0.75, 0.99]
    for r in rows:
        assert rank_ok(values, r.trip_miles_quantile, r.p)


@pytest.mark.parametrize("data_set", SETS)
def test_frequent_ads_per_day_rule(spark, data_set):
    con = duck(data_dir(data_set))
    counts = con.execute("SELECT date, ad_id, count(*) FROM ad_events GROUP BY date, ad_id").fetchall()
    totals = dict(con.execute("SELECT date, count(*) FROM ad_events GROUP BY date").fetchall())
    got = {(r.date, r.ad_id): r.approx_events for r in reports.frequent_ads_per_day(spark, data_dir(data_set)).collect()}
    for date, ad, n in counts:
        if n >= 0.01 * totals[date]:
            assert (date, ad) in got
        if n < 0.009 * totals[date]:
            assert (date, ad) not in got
        if (date, ad) in got:
            assert abs(got[(date, ad)] - n) <= 0.001 * totals[date]


def test_approximate_switch_of_percentile_reports(spark):
    from clickwise.operators import ads as A
    from clickwise.sources.tables import read_table

    ads = read_table(spark, data_dir("sf0.01"), "ad_events")
    exact = {r.date: r for r in A.ctr_percentile_by_day(ads).collect()}
    approx = {r.date: r for r in A.ctr_percentile_by_day(ads, approximate=True).collect()}
    assert set(exact) == set(approx)
    for day, row in exact.items():
        assert approx[day].ad_count == row.ad_count
        assert abs(approx[day].median_ctr - row.median_ctr) <= 0.05
    one = A.ctr_percentile_on_day(ads, approximate=True).first().ctr_percentile
    assert one is not None and abs(one - A.ctr_percentile_on_day(ads).first().ctr_percentile) <= 0.05
