"""Ranks and running totals over large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts for a group, about.
ROWS_PER_PART = 20_000


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def running_total(
    rows: DataFrame, group: Sequence[str], place: str, value: Column, into: str, n_rows: int, ties: Sequence[str] | None = None
) -> DataFrame:
    """Add the sum of ``value`` over the group's rows up to and including this one, by ``place``.

    ``place`` is spread about evenly over [0, 1).  It is cut into as many parts as
    ``n_rows`` calls for; each part is summed, the parts' sums are added up, and only
    within a part are rows sorted.  Rows equal in ``place`` count together; with ``ties``,
    they are put in order by those columns and count one by one.  NULL is a group too.
    """
    parts = max(1, n_rows // ROWS_PER_PART)
    by = [f"_g{i}" for i in range(len(group))]
    rows = rows.withColumn("_part", F.floor(F.col(place) * parts))
    rows = rows.withColumn("_value", value)
    sums = rows.groupBy(*[F.col(g).alias(b) for g, b in zip(group, by)], F.col("_part").alias("_p")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, "_p", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_part").orderBy(place, *(ties or ()))
    within = within.rowsBetween(Window.unboundedPreceding, 0) if ties is not None else within
    same = F.col("_part") == F.col("_p")
    for g, b in zip(group, by):
        same = same & F.col(g).eqNullSafe(F.col(b))
    return (
        rows.withColumn("_within", F.sum("_value").over(within))
        .join(before, same)
        .withColumn(into, F.col("_before") + F.col("_within"))
        .drop("_part", "_value", "_within", "_before", "_p", *by)
    )
