"""What each feature does to an ad's CTR when the others stay equal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIVERS = ["target_audience_count", "has_video", "is_cpm", "ad_cost", "day_count"]


def linear_effects(rows: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``label``: per term its ``effect``, ``std_error`` and ``t_value``.

    Means and covariances come from one pass over the rows, whatever their number; the rest is
    a system of as many equations as there are features.  A feature that doesn't vary is left
    out and has NULLs; of features that depend on each other, the smallest solution is taken.
    """
    names = [*features, label]
    values = rows.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    moments = values.agg(
        F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.max(c) - F.min(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]
    ).first()
    n, found = moments[0], {}
    if n:
        k = len(features)
        mean, spread = np.array(moments[1:k + 2]), np.array(moments[k + 2:2 * k + 3])
        cov = np.zeros((k + 1, k + 1))
        for (i, j), value in zip(pairs, moments[2 * k + 3:]):
            cov[i, j] = cov[j, i] = value
        used = np.flatnonzero(spread[:k] > 0)
        scale = np.sqrt(np.diag(cov)[used])
        inverse = np.linalg.pinv(cov[np.ix_(used, used)] / np.outer(scale, scale), hermitian=True) / np.outer(scale, scale)
        slope = inverse @ cov[used, k]
        left = max(0.0, n * (cov[k, k] - slope @ cov[used, k]))
        free = n - 1 - len(used)
        variance = left / free if free > 0 else None
        effects = [mean[k] - slope @ mean[used], *slope]
        spreads = [(1 + mean[used] @ inverse @ mean[used]) / n, *(np.diag(inverse) / n)]
        for term, effect, factor in zip(["intercept", *[features[i] for i in used]], effects, spreads):
            error = None if variance is None else float(np.sqrt(variance * factor))
            found[term] = (float(effect), error, float(effect / error) if error else None)
    return rows.sparkSession.createDataFrame(
        [(term, *found.get(term, (None, None, None))) for term in ["intercept", *features]], "term string, effect double, std_error double, t_value double"
    )


def ctr_drivers(features: DataFrame) -> DataFrame:
    """Effects of video, pricing model, price, audience and days shown on CTR, over rows with a CTR from 0 to 1.

    ``is_cpc`` is left out because it mirrors ``is_cpm``.
    """
    return linear_effects(features.where("ctr between 0 and 1"), "ctr", DRIVERS)
