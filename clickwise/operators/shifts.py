"""Working shifts of taxis: trips with no long rest between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def _joined(spells: DataFrame, by: Sequence[str], rest_micros: int) -> DataFrame:
    """Join each spell of work to those before it, unless it starts after a rest.

    The rest is measured from the latest end so far, which a long trip may have set well
    before the last one.  Spells of one ``by`` must start at different times.
    """
    in_order = Window.partitionBy(*by).orderBy("shift_start")
    latest_end = F.max("shift_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rested = F.unix_micros("shift_start") - F.unix_micros(latest_end) >= F.lit(rest_micros)
    numbered = spells.withColumn("_rested", F.coalesce(rested, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("_shift", F.sum("_rested").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_shift").agg(
        F.min("shift_start").alias("shift_start"),
        F.max("shift_end").alias("shift_end"),
        *[F.sum(c).alias(c) for c in ("trip_count", "driving_seconds", "total")],
    ).drop("_shift")


def taxi_shifts(trips: DataFrame, rest_hours: float = 4.0, range_hours: int = 24) -> DataFrame:
    """One row per shift: its trips, driving time and earnings, also per hour from start to end.

    A trip opens a new shift if it starts at least ``rest_hours`` after the latest end of all
    the taxi's trips before it.  A trip ends no earlier than it starts.  Trips without a
    taxi are left out.

    Trips that start together are summed up first.  Then shifts are formed within ranges of
    ``range_hours``, and those of one taxi are joined at the borders by the same rule.  So
    no task sorts all trips of a taxi, and the ranges' length doesn't change the result.
    """
    if rest_hours <= 0 or range_hours <= 0:
        raise ValueError("rest_hours and range_hours must be positive")
    rest_micros = round(rest_hours * _MICROS_PER_HOUR)
    starts = trips.where(F.col("taxi_id").isNotNull()).groupBy("taxi_id", F.col("trip_start_timestamp").alias("shift_start")).agg(
        F.max(F.greatest("trip_start_timestamp", "trip_end_timestamp")).alias("shift_end"),
        F.count(F.lit(1)).alias("trip_count"),
        F.coalesce(F.sum("trip_seconds"), F.lit(0)).alias("driving_seconds"),
        F.coalesce(F.sum("trip_total"), F.lit(0.0)).alias("total"),
    )
    ranges = F.floor(F.unix_micros("shift_start") / F.lit(range_hours * _MICROS_PER_HOUR)).alias("_range")
    shifts = _joined(_joined(starts.select("*", ranges), ["taxi_id", "_range"], rest_micros), ["taxi_id"], rest_micros)
    hours = (F.unix_micros("shift_end") - F.unix_micros("shift_start")) / F.lit(float(_MICROS_PER_HOUR))
    return shifts.withColumn("total_per_hour", F.try_divide("total", hours))


TAXI_SHIFTS_SQL = """
WITH trips AS (
  SELECT taxi_id, epoch_us(trip_start_timestamp) AS t0,
         greatest(epoch_us(trip_start_timestamp), epoch_us(trip_end_timestamp)) AS t1, trip_seconds, trip_total
  FROM taxi_trips WHERE taxi_id IS NOT NULL),
rests AS (
  SELECT *, t0 - max(t1) OVER (PARTITION BY taxi_id ORDER BY t0 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rest FROM trips),
opened AS (
  SELECT *, max(CASE WHEN rest IS NULL OR rest >= 4 * 3600000000 THEN t0 END) OVER (PARTITION BY taxi_id ORDER BY t0) AS opened_at FROM rests)
SELECT taxi_id, make_timestamp(min(t0)) AS shift_start, make_timestamp(max(t1)) AS shift_end, count(*) AS trip_count,
       CAST(coalesce(sum(trip_seconds), 0) AS BIGINT) AS driving_seconds, coalesce(sum(trip_total), 0.0) AS total,
       CASE WHEN max(t1) > min(t0) THEN coalesce(sum(trip_total), 0.0) / ((max(t1) - min(t0)) / 3600000000.0) END AS total_per_hour
FROM opened GROUP BY taxi_id, opened_at
"""


_MICROS_PER_SLOT = 900_000_000
#: So many quarter-hours are the bits of one long.
_BLOCK = 64


def _slot_bits(rows: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Per taxi and block of quarter-hours that a row touches, the quarter-hours from ``start`` to ``end`` as bits."""
    slots = [F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_SLOT)).alias(n) for t, n in ((start, "first"), (end, "last"))]
    blocks = F.sequence(*[F.floor(F.col(n) / F.lit(_BLOCK)) for n in ("first", "last")])
    spans = rows.select("taxi_id", *slots).select("*", F.explode(blocks).alias("block"))
    skipped = F.greatest(F.col("first") - F.col("block") * _BLOCK, F.lit(0)).cast("int")
    left = F.greatest((F.col("block") + 1) * _BLOCK - 1 - F.col("last"), F.lit(0)).cast("int")
    every = F.lit(-1).cast("long")
    bits = F.call_function("shiftleft", every, skipped).bitwiseAND(F.call_function("shiftrightunsigned", every, left))
    return spans.select("taxi_id", "block", bits.alias(name))


def fleet_utilisation(trips: DataFrame, rest_hours: float = 4.0) -> DataFrame:
    """Per quarter-hour, the taxis on shift and those of them that had a trip.

    Trips and shifts (see ``taxi_shifts``) take up every quarter-hour from the one that holds
    their start to the one that holds their end.  A taxi counts once in each.  Quarter-hours
    without a shift have no row.

    A taxi's quarter-hours are merged as bits, 16 hours to a row, so that no task holds a row
    for each of them.
    """
    driven = trips.where(F.col("taxi_id").isNotNull())
    busy = _slot_bits(driven, F.col("trip_start_timestamp"), F.greatest("trip_start_timestamp", "trip_end_timestamp"), "on_trip")
    present = _slot_bits(taxi_shifts(trips, rest_hours), F.col("shift_start"), F.col("shift_end"), "on_shift")
    merged = busy.unionByName(present, allowMissingColumns=True).groupBy("taxi_id", "block").agg(
        *[F.coalesce(F.bit_or(n), F.lit(0)).alias(n) for n in ("on_shift", "on_trip")]
    )
    per_taxi = merged.select("*", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK - 1))).alias("bit")).select(
        (F.col("block") * _BLOCK + F.col("bit")).alias("slot"), *[F.getbit(n, "bit").cast("long").alias(n) for n in ("on_shift", "on_trip")]
    )
    return per_taxi.where("on_shift = 1").groupBy("slot").agg(F.count(F.lit(1)).alias("on_shift"), F.sum("on_trip").alias("on_trip")).select(
        F.timestamp_micros(F.col("slot") * _MICROS_PER_SLOT).alias("slot_start"), "on_shift", "on_trip",
        (F.col("on_trip") / F.col("on_shift")).alias("utilisation"),
    )


FLEET_UTILISATION_SQL = f"""
WITH shifts AS ({TAXI_SHIFTS_SQL}),
spans AS (
  SELECT taxi_id, epoch_us(shift_start) AS t0, epoch_us(shift_end) AS t1, false AS trip FROM shifts
  UNION ALL SELECT taxi_id, epoch_us(trip_start_timestamp), greatest(epoch_us(trip_start_timestamp), epoch_us(trip_end_timestamp)), true
  FROM taxi_trips WHERE taxi_id IS NOT NULL),
slots AS (SELECT taxi_id, trip, unnest(generate_series(t0 // 900000000, t1 // 900000000)) AS slot FROM spans)
SELECT make_timestamp(slot * 900000000) AS slot_start, count(DISTINCT taxi_id) AS on_shift,
       count(DISTINCT taxi_id) FILTER (trip) AS on_trip, count(DISTINCT taxi_id) FILTER (trip) / count(DISTINCT taxi_id) AS utilisation
FROM slots GROUP BY slot
"""
