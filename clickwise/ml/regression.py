"""CTR regression: linear model search, tree-family comparison, scoring, persistence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.ml.prep import CTR_FEATURES, CTR_LABEL, feature_assembler

# The linear model search: max iterations x regularisation x L1 ratio (27 points).
LINEAR_GRID = {"maxIter": [30, 40, 50], "regParam": [0.3, 0.4, 0.5], "elasticNetParam": [0.7, 0.8, 0.9]}
# The recommended linear model.
RECOMMENDED_LINEAR = {"maxIter": 40, "regParam": 0.4, "elasticNetParam": 0.8}
# Tree-family search spaces.
TREE_GRIDS = {
    "decision_tree": {"maxDepth": [3, 5, 7]},
    "random_forest": {"maxDepth": [3, 5, 7], "numTrees": [20, 50]},
    "gbt": {"maxDepth": [3, 5, 7], "maxIter": [20, 50]},
}


def rmse(predictions: DataFrame, label: str = CTR_LABEL, prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(predictions)


def regression_metrics(predictions: DataFrame, label: str = CTR_LABEL, prediction: str = "prediction",
                       places: int | None = 3) -> dict[str, float]:
    """RMSE and R^2 of a prediction column, optionally rounded."""
    out = {}
    for metric in ("rmse", "r2"):
        value = RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName=metric).evaluate(predictions)
        out[metric] = round(value, places) if places is not None else value
    return out


def evaluate_holdout(model, holdout: DataFrame, label: str = CTR_LABEL) -> float:
    """RMSE of a fitted CTR pipeline on the usable rows of a second data set."""
    from clickwise.ml.prep import usable_ctr_rows

    return rmse(model.transform(usable_ctr_rows(holdout, label)), label)


def baseline_rmse(train: DataFrame, test: DataFrame, label: str = CTR_LABEL) -> float:
    """RMSE on ``test`` of always predicting the training mean of ``label``."""
    mean = train.agg(F.avg(label)).first()[0]
    return test.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))).first()[0]


def _regressor(family: str, seed: int, label: str):
    common = {"featuresCol": "features", "labelCol": label}
    if family == "linear":
        return LinearRegression(**common)
    if family == "decision_tree":
        return DecisionTreeRegressor(seed=seed, **common)
    if family == "random_forest":
        return RandomForestRegressor(seed=seed, **common)
    if family == "gbt":
        return GBTRegressor(seed=seed, **common)
    raise ValueError(f"unknown model family {family}")


def ctr_pipeline(family: str = "linear", params: dict | None = None, seed: int = 42,
                 features: Sequence[str] = CTR_FEATURES, label: str = CTR_LABEL) -> Pipeline:
    """Feature assembly plus one regressor, as a single savable pipeline."""
    model = _regressor(family, seed, label)
    if params:
        model.setParams(**params)
    return Pipeline(stages=[feature_assembler(features), model])


def param_grid(pipeline: Pipeline, grid: dict[str, Sequence]) -> list[dict]:
    model = pipeline.getStages()[-1]
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(model.getParam(name), list(values))
    return builder.build()


@dataclass
class SearchResult:
    model: PipelineModel
    params: dict
    validation_metric: float
    candidate_count: int


def search(pipeline: Pipeline, grid: dict[str, Sequence], train: DataFrame, evaluator, seed: int = 42,
           train_ratio: float = 0.8, parallelism: int = 8) -> SearchResult:
    """Seeded train/validation search; the winner is refit on all of ``train``."""
    maps = param_grid(pipeline, grid)
    tvs = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=maps, evaluator=evaluator,
        trainRatio=train_ratio, seed=seed, parallelism=parallelism,
    )
    fitted = tvs.fit(train)
    metrics = list(fitted.validationMetrics)
    pick = max if evaluator.isLargerBetter() else min
    best = metrics.index(pick(metrics))
    params = {p.name: v for p, v in maps[best].items()}
    return SearchResult(fitted.bestModel, params, metrics[best], len(maps))


def tune_ctr_model(train: DataFrame, grid: dict[str, Sequence] = LINEAR_GRID, family: str = "linear",
                   seed: int = 42, parallelism: int = 8, label: str = CTR_LABEL) -> SearchResult:
    """Search ``grid`` for the family by validation RMSE on a seeded 20% share."""
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    return search(ctr_pipeline(family, seed=seed, label=label), grid, train, evaluator, seed, 0.8, parallelism)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing an older one at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def fit_linear_regression(df: DataFrame, max_iter: int = 20, reg: float = 0.5, l1_ratio: float = 0.75,
                    array_col: str = "features", label: str = "label", standardize: bool = True):
    """Elastic-net linear regression of ``label`` on an ``array<double>`` column, with intercept.

    The objective is ``1/(2n) |y - Xw|^2 + reg * (l1_ratio |w|_1 + (1 - l1_ratio)/2 |w|^2)``.  The
    penalty weighs coefficients of standardized features and label, so it doesn't depend on the
    features' units; with ``standardize=False`` it weighs those of the features as given.
    """
    vectors = df.select(array_to_vector(array_col).alias("features"), F.col(label).alias("label"))
    lr = LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, fitIntercept=True,
                          standardization=standardize)
    return lr.fit(vectors)
