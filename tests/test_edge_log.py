"""Expected answers on a hand-written log of eight ads."""

import pytest

from clickwise.operators import ads as A
from clickwise.operators import anomalies as N
from clickwise.operators import features as FE
from clickwise.operators import revenue as R
from tests.helpers import EDGE_LOG, ad_frame, ad_rows


@pytest.fixture(scope="module")
def log(spark):
    odd = ad_rows([(1, "View", 3), (4, "impression", 5)])  # other spellings: rows, not views or clicks
    return ad_frame(spark, ad_rows(EDGE_LOG) + odd)


def test_top_ads_by_ctr_orders_ties_by_id(log):
    rows = A.top_ads_by_ctr(log).collect()
    assert [r.ad_id for r in rows] == [3, 6, 1, 7, 4]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.ctr for r in rows] == [1.0, 1.0, 0.5, 0.25, 0.0]


def test_ctr_summaries(log):
    all_ads = A.ctr_summary_all_ads(log).first()
    assert (all_ads.average, all_ads.median) == (0.59375, 0.375)
    valid = A.ctr_summary_valid_ads(log).first()
    assert (valid.average, valid.median) == (0.55, 0.5)


def test_anomalous_ads(log):
    row = N.anomalous_ad_count(log).first()
    assert (row.ad_count, row.no_view_ad_count) == (3, 2)
    assert sorted(r.ad_id for r in N.anomalies_by_cost_type(log).collect()) == [2, 5, 8]


def test_revenue_with_empty_cpc_sum(log):
    assert R.daily_revenue(log).first().proceed == 2.0


def test_click_order(log):
    assert [r.ad_id for r in N.click_before_view(log).collect()] == [3]
    assert sorted(r.ad_id for r in N.first_event_is_click(log).collect()) == [2, 3, 8]


def test_features(log):
    rows = {r.ad_id: r for r in FE.ad_features(log).collect()}
    assert rows[2].ctr is None and rows[8].ctr is None
    assert rows[1].ctr == 0.5
    assert all(r.day_count == 0 for r in rows.values())
    assert all((r.is_cpm, r.is_cpc) == (1, 0) for r in rows.values())


def test_daily_stats_count_other_spellings_as_rows(log):
    row = A.daily_event_stats(log).first()
    assert row.all_event_count == len(EDGE_LOG) + 2
    assert row.view_event_count == 10
    assert row.unique_ad_count == 8


def test_empty_valid_population_gives_null_row(spark):
    clicks_only = ad_frame(spark, ad_rows([(1, "click", 0)]))
    row = A.ctr_summary_valid_ads(clicks_only).first()
    assert (row.average, row.median) == (None, None)
    assert A.ctr_percentile_on_day(clicks_only, "2026-04-02").first().ctr_percentile is None
    assert A.ctr_by_video(clicks_only).count() == 1


def test_ctr_rounds_exact_ties_away_from_zero(spark):
    # 57 clicks on 2000 views is exactly 0.0285; its double is just below, the ratio rounds up.
    rows = ad_rows([(9, "view", m % 1000) for m in range(2000)] + [(9, "click", 1000 + m) for m in range(57)])
    top = A.top_ads_by_ctr(ad_frame(spark, rows)).first()
    assert top.ctr == 0.029
