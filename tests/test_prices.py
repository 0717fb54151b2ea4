"""Price periods and invoices worked out by hand, on made-up log rows."""

import datetime as dt
from decimal import Decimal

import pytest

from clickwise.operators.pricing import ad_price_history
from clickwise.operators.revenue import advertiser_invoices
from tests.helpers import BASE, ad_frame, ad_rows


def at(minute):
    return BASE + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("range_minutes", [1, 60, 10**6])
def test_periods_by_hand(spark, range_minutes):
    """Ad 1 goes from 5 to 7 and back, over the border of an hour; of two prices at one time the lower comes first."""
    log = ad_frame(spark, [
        *ad_rows([(1, "view", 0), (1, "view", 0), (1, "click", 50)], cost=5.0),
        *ad_rows([(1, "view", 70), (1, "VIEW", 71)], cost=7.0),
        *ad_rows([(1, "click", 90), (1, "view", 300)], cost=5.0),
        *ad_rows([(2, "click", 10)], cost=5.0, cost_type="CPM"),
        *ad_rows([(2, "view", 10)], cost=3.0, cost_type="CPM"),
        *ad_rows([(2, "view", 10)], cost=9.0, cost_type="CPC"),
    ])
    rows = sorted(tuple(r) for r in ad_price_history(log.repartition(3), range_minutes).collect())
    assert rows == [
        (1, 1, "CPM", 5.0, at(0), at(70), 2, 1, 0.5),
        (1, 2, "CPM", 7.0, at(70), at(90), 1, 0, 0.0),
        (1, 3, "CPM", 5.0, at(90), None, 1, 1, 1.0),
        (2, 1, "CPC", 9.0, at(10), at(10), 1, 0, 0.0),
        (2, 2, "CPM", 3.0, at(10), at(10), 1, 0, 0.0),
        (2, 3, "CPM", 5.0, at(10), None, 0, 1, None),
    ]


def test_invoices_by_hand(spark):
    """1.005 prints with three decimals and so becomes 1.01, although the stored double is a little less."""
    may = dt.date(2026, 5, 31)
    log = ad_frame(spark, [
        *ad_rows([(1, "click", 0), (1, "click", 0), (1, "view", 1)], day=may, cost_type="CPC", cost=1.005),
        *ad_rows([(1, "view", 0)] * 3 + [(1, "click", 1), (1, "view ", 2)], day=may, cost=0.55),
        *ad_rows([(2, "view", 0)], day=may, cost=3.35),
        *ad_rows([(2, "click", 0)], cost_type="cpc"),
        *ad_rows([(2, "view", 0)], day=dt.date(2026, 6, 1), cost=5.0),
    ])
    rows = sorted(tuple(r) for r in advertiser_invoices(log).collect())
    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    assert rows == [
        (1, may, 101, "CPC", Decimal("1.01"), 2, Decimal("2.02000"), Decimal("2.03")),  # 2.02 + 0.00165 + 0.00335 = 2.025
        (1, may, 101, "CPM", Decimal("0.55"), 3, Decimal("0.00165"), Decimal("2.03")),
        (1, may, 102, "CPM", Decimal("3.35"), 1, Decimal("0.00335"), Decimal("2.03")),
        (1, june, 102, "CPM", Decimal("5.00"), 1, Decimal("0.00500"), Decimal("0.01")),
    ]


def test_amounts_add_up_to_the_revenue(spark):
    log = ad_frame(spark, [r for i in range(300) for r in ad_rows([(i % 7, ("view", "click")[i % 2], i)], cost=i / 100, cost_type=("CPM", "CPC")[i // 2 % 2])])
    whole = sum((Decimal(i) / 100 / (1 if i % 2 else 1000) for i in range(300) if i % 2 == i // 2 % 2), Decimal(0))
    assert sum(r.amount for r in advertiser_invoices(log).collect()) == whole
