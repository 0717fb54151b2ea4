"""Predicting an ad's CTR on the next day."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Views that a campaign's past adds to an ad's own, and the log's to a campaign's.
CAMPAIGN_PRIOR, LOG_PRIOR = 50.0, 200.0

FEATURES = ["is_cpm", "has_video", "ad_cost", "audience", "age_days", "past_size", "campaign_rate", "ad_rate"]


def _statement(usual: float) -> str:
    """Past rates with priors, so that an ad's first days rest on its campaign's past and those of a new campaign on the log's."""
    campaign = f"((campaign_clicks + {LOG_PRIOR * usual!r}D) / (campaign_views + {LOG_PRIOR!r}D))"
    return (
        f"SELECT *, coalesce(CAST(target_audience_count AS DOUBLE), -1D) AS audience, log1p(past_views) AS past_size, least({campaign}, 1D) AS campaign_rate, "
        f"least((past_clicks + {CAMPAIGN_PRIOR!r}D * least({campaign}, 1D)) / (past_views + {CAMPAIGN_PRIOR!r}D), 1D) AS ad_rate FROM __THIS__"
    )


def usual_ctr(train: DataFrame) -> float:
    """All clicks over all views; 0 without views."""
    row = train.agg(F.sum("click_count"), F.sum("view_count")).first()
    return (row[0] or 0) / row[1] if row[1] else 0.0


def fit_next_day_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Boosted trees on the past rates and attributes of rows with a CTR of at most 1, weighted by views."""
    trees = GBTRegressor(featuresCol="features", labelCol="ctr", predictionCol="raw", weightCol="view_count", maxIter=20, maxDepth=4, stepSize=0.15, minInstancesPerNode=10, seed=seed)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[SQLTransformer(statement=_statement(usual_ctr(train))), assembler, trees]).fit(train.where("ctr <= 1"))


def predicted_ctr() -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), "raw"))


def weighted_error(rows: DataFrame, prediction: Column) -> float:
    """Root of the mean squared error over rows with a CTR of at most 1, weighted by views; NaN without any."""
    gap = F.pow(prediction - F.col("ctr"), 2) * F.col("view_count")
    row = rows.where("ctr <= 1").agg(F.sum(gap), F.sum("view_count")).first()
    return (row[0] / row[1]) ** 0.5 if row[1] else float("nan")
