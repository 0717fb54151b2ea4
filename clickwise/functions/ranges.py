"""Running totals over a whole sorted table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import fresh_dir


def running_totals(rows: DataFrame, by: Sequence[str], value: str, totals: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Replace each column of ``totals`` by its sum over the group's rows up to this one, by rising ``value``.

    Values must differ within a group.  Rows are dealt out in sorted ranges (as many as the
    session has shuffle partitions, unless ``ranges`` says otherwise) and saved with the
    range's number under ``spark.checkpoint.dir``.  Each range is then summed up, and only the
    sums of the ranges before it are added to the running totals within it.
    """
    order = [*by, value]
    ranged = rows.repartitionByRange(*order) if ranges is None else rows.repartitionByRange(ranges, *order)
    path = fresh_dir(rows.sparkSession, "sorted_ranges")
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(c) for c in totals]).select(
        *by, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in totals]
    )
    within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(before, [*by, "_range"]).select(
        *[c for c in rows.columns if c not in totals], *[(F.sum(c).over(within) + F.col(f"_{c}_before")).alias(c) for c in totals]
    )
