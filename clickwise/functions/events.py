"""Column expressions for ad events: event kinds, counters, CTR and revenue.

A view is a row whose ``event`` is exactly ``'view'`` and a click one whose
``event`` is exactly ``'click'``; other spellings ("View", "click ",
"impression") are neither but still count as rows.  All counters are
``count_if`` so they stay inside hash aggregation and partial (map-side)
aggregation absorbs hot ads before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
CLICK = "click"
CPM = "CPM"
CPC = "CPC"


def is_view() -> Column:
    return F.col("event") == F.lit(VIEW)


def is_click() -> Column:
    return F.col("event") == F.lit(CLICK)


def view_count(name: str = "views") -> Column:
    return F.count_if(is_view()).alias(name)


def click_count(name: str = "clicks") -> Column:
    return F.count_if(is_click()).alias(name)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def ctr(clicks: str = "clicks", views: str = "views") -> Column:
    """Click-through rate clicks / views, NULL without views, may exceed 1."""
    return ratio(clicks, views)


def valid_ctr_filter(clicks: str = "clicks", views: str = "views") -> Column:
    """Groups whose CTR is meaningful: some views and no more clicks than views."""
    return (F.col(views) > 0) & (F.col(clicks) <= F.col(views))


def revenue() -> Column:
    """Revenue aggregate: CPC clicks pay their cost, CPM views their cost per thousand.

    Each row uses its own ``ad_cost`` (ads can reprice mid-day); an empty sum is 0.
    """
    cpc = F.coalesce(
        F.sum(F.when(is_click() & (F.col("ad_cost_type") == F.lit(CPC)), F.col("ad_cost"))),
        F.lit(0.0),
    )
    cpm = F.coalesce(
        F.sum(F.when(is_view() & (F.col("ad_cost_type") == F.lit(CPM)), F.col("ad_cost"))),
        F.lit(0.0),
    )
    return cpc + cpm / F.lit(1000.0)


def indicator(column: str, value: str) -> Column:
    """1 when ``column`` equals ``value`` exactly, 0 otherwise, NULL for NULL."""
    return (F.col(column) == F.lit(value)).cast("int")
