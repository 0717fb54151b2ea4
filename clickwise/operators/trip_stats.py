"""Column statistics for trips: correlation, covariance and a typed profile.

Correlation and covariance come in two NULL policies: NULL read as 0 (what a
DataFrame ``corr``/``cov`` call on filled data gives) and NULL pairs skipped
(SQL aggregate semantics).  Correlation is ``covar_samp / (stddev_x * stddev_y)``
with a guarded division, so a constant column or fewer than two rows yields
NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.numeric import round_half_away


def _corr(x: Column, y: Column) -> Column:
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def column_correlation(df: DataFrame, x: str = "trip_miles", y: str = "trip_total", places: int = 5) -> DataFrame:
    """One row: Pearson correlation with NULLs as zero and over non-NULL pairs only."""
    zx, zy = F.coalesce(F.col(x), F.lit(0.0)), F.coalesce(F.col(y), F.lit(0.0))
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    px, py = F.when(both, F.col(x)), F.when(both, F.col(y))
    return df.agg(
        round_half_away(_corr(zx, zy), places).alias("corr_nulls_as_zero"),
        round_half_away(_corr(px, py), places).alias("corr_pairs_only"),
    )


MILES_TOTAL_CORRELATION_SQL = """
WITH z AS (SELECT coalesce(trip_miles, 0) AS x, coalesce(trip_total, 0) AS y FROM taxi_trips),
p AS (SELECT trip_miles AS x, trip_total AS y FROM taxi_trips WHERE trip_miles IS NOT NULL AND trip_total IS NOT NULL)
SELECT (SELECT CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN round(corr(x, y), 5) END FROM z) AS corr_nulls_as_zero,
       (SELECT CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN round(corr(x, y), 5) END FROM p) AS corr_pairs_only
"""


def column_covariance(df: DataFrame, x: str = "trip_miles", y: str = "trip_total", places: int = 5) -> DataFrame:
    """One row: sample covariance with NULLs as zero and over non-NULL pairs only."""
    zx, zy = F.coalesce(F.col(x), F.lit(0.0)), F.coalesce(F.col(y), F.lit(0.0))
    return df.agg(
        round_half_away(F.covar_samp(zx, zy), places).alias("cov_nulls_as_zero"),
        round_half_away(F.covar_samp(F.col(x), F.col(y)), places).alias("cov_pairs_only"),
    )


MILES_TOTAL_COVARIANCE_SQL = """
SELECT round(covar_samp(coalesce(trip_miles, 0), coalesce(trip_total, 0)), 5) AS cov_nulls_as_zero,
       round(covar_samp(trip_miles, trip_total), 5) AS cov_pairs_only
FROM taxi_trips
"""


def describe_columns(df: DataFrame, columns: Sequence[str] = ("trip_miles", "trip_total"), places: int = 1) -> DataFrame:
    """One row per column: non-NULL count, mean, sample stddev, min and max, typed and rounded."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            round_half_away(f"{c}__mean", places).alias("mean"),
            round_half_away(f"{c}__stddev", places).alias("stddev"),
            round_half_away(f"{c}__min", places).alias("min"),
            round_half_away(f"{c}__max", places).alias("max"),
        )
        for c in columns
    ])
    return wide.select(F.inline(rows))


DESCRIBE_TRIP_COLUMNS_SQL = """
SELECT 'trip_miles' AS column_name, count(trip_miles) AS count, round(avg(trip_miles), 1) AS mean,
       round(stddev_samp(trip_miles), 1) AS stddev, round(min(trip_miles), 1) AS min, round(max(trip_miles), 1) AS max
FROM taxi_trips
UNION ALL
SELECT 'trip_total', count(trip_total), round(avg(trip_total), 1), round(stddev_samp(trip_total), 1),
       round(min(trip_total), 1), round(max(trip_total), 1)
FROM taxi_trips
"""
