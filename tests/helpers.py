"""Small inputs built by the tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clickwise.sources.schemas import AD_EVENTS

DAY = dt.date(2026, 4, 2)
BASE = dt.datetime(2026, 4, 2, 9, 0, 0)  # 09:00 UTC is 12:00 at UTC+03:00, same business day


def ad_rows(events, day=DAY, cost_type="CPM", cost=200.0, platform="android", video=0, audience=Decimal(5000)):
    """Rows from (ad_id, event, minute) triples, all otherwise alike."""
    rows = []
    for ad_id, event, minute in events:
        rows.append((
            day, BASE + dt.timedelta(minutes=minute), event, platform, ad_id, 1, 100 + ad_id,
            cost_type, cost, video, audience,
        ))
    return rows


def ad_frame(spark, rows):
    return spark.createDataFrame(rows, AD_EVENTS)


# One day of a small log: v = view, c = click, number = minute.
EDGE_LOG = [
    (1, "view", 0), (1, "view", 1), (1, "click", 2),           # ordinary, CTR 0.5
    (2, "click", 0),                                           # no views
    (3, "click", 0), (3, "view", 1),                           # click before view
    (4, "view", 0),                                            # no clicks
    (5, "view", 0), (5, "click", 1), (5, "click", 2),          # CTR 2
    (6, "view", 0), (6, "click", 0),                           # tied times
    (7, "view", 0), (7, "view", 1), (7, "view", 2), (7, "view", 3), (7, "click", 4),  # CTR 0.25
    (8, "click", 0), (8, "click", 1),                          # no views
]
