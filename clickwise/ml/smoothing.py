"""Click-through rates drawn towards what is usual, by a beta-binomial model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import click_count, valid_ctr_filter, view_count
from clickwise.session import fresh_dir

#: Points on each side of the best one so far that a round tries, along both axes.
REACH = 6


def log_rise(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log(Gamma(z + n) / Gamma(z)) for positive z, accurate also where z is far larger than n."""
    result = np.zeros(np.broadcast(z, n).shape)
    for k in range(8):
        result -= np.log1p(n / (z + k))
    z = z + 8.0
    result += (z - 0.5) * np.log1p(n / z) + n * np.log(z + n) - n
    for power, factor in ((1, 1 / 12), (3, -1 / 360), (5, 1 / 1260)):
        result += factor * ((z + n) ** -power - z**-power)
    return result


def log_likelihoods(views: np.ndarray, clicks: np.ndarray, ads: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point (log(a / b), log(a + b)), how well beta(a, b) explains the clicks."""
    odds, strength = points.T
    a = np.exp(strength - np.logaddexp(0, -odds))[:, None]
    b = np.exp(strength - np.logaddexp(0, odds))[:, None]
    return (ads * (log_rise(a, clicks) + log_rise(b, views - clicks) - log_rise(a + b, views))).sum(axis=1)


def fit_beta(counts: DataFrame) -> tuple[float, float]:
    """The a and b that make the clicks likeliest; ``counts`` has ``views``, ``clicks`` and the number of ``ads`` with both.

    Each round tries a grid of points around the best one in a single pass over the counts.
    The grid gets finer once its best point isn't on its border, until neighbours are
    equally good.  Only one number for each point reaches the driver.
    """
    def tried(points: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(points))
            for batch in batches:
                columns = [batch.column(c).to_numpy().astype(float) for c in ("views", "clicks", "ads")]
                for start in range(0, batch.num_rows, 1000):
                    total += log_likelihoods(*[c[start:start + 1000] for c in columns], points)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(points))), pa.array(total)], ["point", "value"])

        sums = counts.mapInArrow(add, "point long, value double").groupBy("point").agg(F.sum("value").alias("value"))
        found = np.zeros(len(points))
        for point, value in sums.collect():
            found[point] = value
        return found

    side = np.arange(-REACH, REACH + 1)
    grid = np.stack(np.meshgrid(side, side, indexing="ij"), axis=-1)
    totals = counts.agg(F.sum(F.col("clicks") * F.col("ads")), F.sum((F.col("views") - F.col("clicks")) * F.col("ads"))).first()
    centre, step = np.array([np.log((totals[0] + 0.5) / (totals[1] + 0.5)), 4.0]), np.array([0.5, 1.0])
    for _ in range(200):
        points = centre + grid.reshape(-1, 2) * step
        points = np.clip(points, [-30.0, -20.0], [30.0, 30.0])
        values = tried(points).reshape(len(side), len(side))
        at = np.array(np.unravel_index(values.argmax(), values.shape))
        centre = points.reshape(*grid.shape)[tuple(at)]
        near = values[max(at[0] - 1, 0):at[0] + 2, max(at[1] - 1, 0):at[1] + 2]
        if values.max() - near.min() < 1e-3:
            break
        step = np.where((at > 0) & (at < 2 * REACH), step / 3, step * 1.5)
    return float(np.exp(centre[1] - np.logaddexp(0, -centre[0]))), float(np.exp(centre[1] - np.logaddexp(0, centre[0])))


def smoothed_ad_ctr(ads: DataFrame) -> DataFrame:
    """Estimated true CTR of every ad with views and no more clicks than views.

    Ads are taken to have rates of their own from one beta distribution, fitted to all of
    them.  It counts like ``prior_views`` views with ``prior_clicks`` clicks added to each ad.
    Ads with equal counts are fitted as one row, so the fit reads a small table.
    """
    spark = ads.sparkSession
    path = fresh_dir(spark, "ad_totals")
    totals = ads.groupBy("ad_id").agg(view_count("view_count"), click_count("click_count"))
    totals.where(valid_ctr_filter("click_count", "view_count")).write.parquet(path)
    totals = spark.read.parquet(path)
    path = fresh_dir(spark, "ad_total_counts")
    totals.groupBy(F.col("view_count").alias("views"), F.col("click_count").alias("clicks")).agg(F.count(F.lit(1)).alias("ads")).write.parquet(path)
    counts = spark.read.parquet(path)
    a, b = fit_beta(counts) if counts.head(1) else (1.0, 1.0)
    return totals.select(
        "*", ((F.col("click_count") + a) / (F.col("view_count") + (a + b))).alias("smoothed_ctr"), F.lit(a).alias("prior_clicks"), F.lit(a + b).alias("prior_views")
    )
