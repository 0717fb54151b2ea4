"""Time expressions computed from epoch values, independent of the session zone.

Business days and clock hours are taken at a fixed UTC offset (UTC+03:00 for
this project's data).  Working on ``unix_micros`` keeps the result the same
whatever ``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 3
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at UTC+offset."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Hour of day (0-23) of an instant at UTC+offset."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def hour_floor(ts: Column | str) -> Column:
    """The instant truncated to the whole hour (the same at any whole-hour offset)."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))
