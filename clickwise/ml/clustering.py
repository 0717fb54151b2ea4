"""K-means clustering and silhouette scores (squared Euclidean)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.ml.prep import feature_assembler


def silhouette(df: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Mean squared-Euclidean silhouette; one-member groups score 0.

    MLlib computes it from per-group sums and norms, so the cost is one pass
    over the rows plus a small per-group table, never all pairs.
    """
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=prediction, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return evaluator.evaluate(df)


def cluster_kmeans(df: DataFrame, columns: Sequence[str], k: int = 3, seed: int = 1) -> DataFrame:
    """K-means on the unscaled ``columns``; returns the rows with ``features`` and ``prediction``."""
    vectors = feature_assembler(columns).transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="prediction").fit(vectors)
    return model.transform(vectors)


def group_silhouette(df: DataFrame, columns: Sequence[str], group: str) -> tuple[int, float | None]:
    """(number of groups, silhouette of the known grouping); None with fewer than two groups."""
    groups = df.agg(F.count_distinct(group)).first()[0]
    if groups < 2:
        return groups, None
    vectors = feature_assembler(columns).transform(df).withColumn("_group", F.col(group).cast("double"))
    return groups, silhouette(vectors, prediction="_group")
