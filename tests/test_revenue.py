"""Revenue reports against answers worked out by hand, on made-up rows."""

import datetime as dt

import pytest

from clickwise.operators.revenue import campaign_budget_pacing, campaign_daily_revenue, daily_revenue
from tests.helpers import ad_frame, ad_rows

FIRST, LAST = dt.date(2026, 4, 1), dt.date(2026, 4, 3)


@pytest.fixture(scope="module")
def log(spark):
    """Campaign 101 earns 0.6 on the first day and nothing on the last; campaign 102 never earns; 103 earns 5 a click."""
    return ad_frame(spark, [
        *ad_rows([(1, "view", 0), (1, "view", 1), (1, "view", 2), (2, "click", 0)], day=FIRST),
        *ad_rows([(1, "click", 0), (1, "View", 1)], day=LAST),
        *ad_rows([(3, "click", 0), (3, "click", 0), (3, "view", 1)], day=LAST, cost_type="CPC", cost=5.0),
    ])


def test_revenue_per_day_and_campaign(log):
    assert [tuple(r) for r in daily_revenue(log).collect()] == [(LAST, 10.0), (FIRST, 0.6)]
    found = {(r[0], r[1]): pytest.approx(r[2]) for r in campaign_daily_revenue(log).collect()}
    assert found == {(101, FIRST): 0.6, (102, FIRST): 0.0, (101, LAST): 0.0, (103, LAST): 10.0}


def test_pacing_counts_days_without_events(log):
    rows = sorted(map(tuple, campaign_budget_pacing(log).collect()), key=lambda r: r[:2])
    assert rows == [
        (101, FIRST, pytest.approx(0.6), pytest.approx(0.2), pytest.approx(3.0)),
        (101, dt.date(2026, 4, 2), 0.0, pytest.approx(0.2), 0.0),
        (101, LAST, 0.0, pytest.approx(0.2), 0.0),
        (102, FIRST, 0.0, 0.0, None),
        (103, LAST, 10.0, 10.0, 1.0),
    ]
