"""Rounding.

``F.round`` rounds half away from zero on the shortest decimal form of a
double, so a ratio that is exactly a tie (57/2000 -> 0.0285) rounds up as the
exact fraction would, where ``floor(x * 10^n + 0.5)`` would see 28.4999... .
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, places: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)
