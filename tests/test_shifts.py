"""Taxi shifts worked out by hand, on made-up trips."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwise.operators.shifts import fleet_utilisation, taxi_shifts
from clickwise.sources.schemas import TAXI_TRIPS

UTC = dt.timezone.utc


def at(hours):
    return dt.datetime(2026, 2, 3, tzinfo=UTC) + dt.timedelta(hours=hours)


def trips(spark, rows):
    """Trips from (taxi, start hour, end hour, seconds, total)."""
    return spark.createDataFrame([(t, at(a), at(b), s, 1.0, 1.0, 0.0, money, "Cash") for t, a, b, s, money in rows], TAXI_TRIPS)


def found(df):
    return sorted((r.taxi_id, r.shift_start.astimezone(UTC), r.shift_end.astimezone(UTC), r.trip_count, r.driving_seconds, r.total, r.total_per_hour) for r in df.collect())


LOG = [
    # Taxi 1: over midnight without a rest; then exactly 4 hours off, which opens a shift.
    (1, 22, 23, 3600, 10.0), (1, 23.5, 25, 5400, 20.0), (1, 28.9, 29, None, None), (1, 33, 34, 60, 5.0),
    # Taxi 2: a long trip covers short ones; the rest counts from its end, not from the last trip's.
    (2, 0, 10, 100, 1.0), (2, 1, 2, 10, 1.0), (2, 13, 13, 5, 1.0), (2, 17.5, 16, 5, None),
    # Taxi 3: the long trip covers a whole day in between; repeated rows count each time.
    (3, 0, 60, 1, 1.0), (3, 30, 31, 1, 1.0), (3, 30, 31, 1, 1.0), (3, 63.9, 64, 1, 1.0),
    (None, 5, 6, 1, 1.0),
]
SHIFTS = [
    (1, at(22), at(29), 3, 9000, 30.0, 30 / 7), (1, at(33), at(34), 1, 60, 5.0, 5.0),
    (2, at(0), at(13), 3, 115, 3.0, 3 / 13), (2, at(17.5), at(17.5), 1, 5, 0.0, None),
    (3, at(0), at(64), 4, 4, 4.0, 4 / 64),
]


@pytest.mark.parametrize("range_hours", [1, 24, 10_000])
def test_shifts_by_hand(spark, range_hours):
    rows = found(taxi_shifts(trips(spark, LOG), range_hours=range_hours))
    assert [r[:6] for r in rows] == [s[:6] for s in SHIFTS]
    assert [r[6] for r in rows] == [s[6] if s[6] is None else pytest.approx(s[6]) for s in SHIFTS]


def test_no_trips_and_odd_settings(spark):
    assert taxi_shifts(trips(spark, LOG).where("false")).count() == 0
    with pytest.raises(ValueError):
        taxi_shifts(trips(spark, LOG), rest_hours=0)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 90), st.integers(0, 40)), min_size=1, max_size=25))
def test_ranges_do_not_matter(spark, drawn):
    log = trips(spark, [(t, a, a + length, 1, 1.0) for t, a, length in drawn])
    expected = []
    for taxi in {t for t, _, _ in drawn}:
        latest = None
        for _, a, length in sorted(d for d in drawn if d[0] == taxi):
            if latest is None or a - latest >= 4:
                expected.append([taxi, at(a), at(a + length), 0])
            latest = max(latest or 0, a + length)
            expected[-1][2:] = [at(latest), expected[-1][3] + 1]
    assert [list(r[:4]) for r in found(taxi_shifts(log, range_hours=7))] == sorted(expected)


def test_utilisation_by_hand(spark):
    """Made-up trips before and after 1970, some over several days."""
    log = LOG + [(4, -500_000, -499_950, 1, 1.0), (4, -499_948, -499_947.9, 1, 1.0), (5, 15.75, 16, 1, 1.0), (5, 16, 31.75, 1, 1.0)]

    def slots(spans):
        return {(taxi, slot) for taxi, a, b in spans for slot in range(int(a.timestamp() // 900), int(b.timestamp() // 900) + 1)}

    shifts = slots(r[:3] for r in found(taxi_shifts(trips(spark, log))))
    driven = slots((t, at(a), at(max(a, b))) for t, a, b, *_ in log if t)
    used = fleet_utilisation(trips(spark, log))
    expected = {slot: [0, 0] for _, slot in shifts}
    for either, place in ((shifts, 0), (driven, 1)):
        for _, slot in either:
            expected[slot][place] += 1
    assert {int(r.slot_start.timestamp()) // 900: [r.on_shift, r.on_trip] for r in used.collect()} == expected
    # No task may hold a row for each taxi and quarter-hour.
    assert not re.search(r"Aggregate ?\(keys=\[slot#\d+L?, taxi_id", used._jdf.queryExecution().toString())
