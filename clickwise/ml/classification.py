"""Tree classifiers with indexed labels, accuracy and forest tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.split import assign_part
from clickwise.ml.prep import feature_assembler, fit_label_index
from clickwise.ml.regression import SearchResult, search

# Forest search space: impurity x depth x number of trees (56 points).
FOREST_GRID = {
    "impurity": ["entropy", "gini"],
    "maxDepth": [2, 3, 4, 5],
    "numTrees": [3, 6, 9, 12, 15, 18, 21],
}


def accuracy_evaluator(label: str = "label_index") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction", metricName="accuracy")


def classification_accuracy(predictions: DataFrame, label: str = "label_index") -> float:
    """Share of rows whose prediction equals the label."""
    return accuracy_evaluator(label).evaluate(predictions)


def train_test_rows(df: DataFrame, label: str, key: str = "sample_id", seed: int = 42,
                    test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Index ``label`` over all rows, then split by a seeded hash of ``key``."""
    indexed = fit_label_index(df, label).transform(df)
    tagged = assign_part(indexed, [1 - test_share, test_share], ["train", "test"], seed=seed, key=key)
    return tagged.where(F.col("part") == "train").drop("part"), tagged.where(F.col("part") == "test").drop("part")


def fit_classifier(train: DataFrame, features: Sequence[str], model: str = "tree", seed: int = 42,
                   num_trees: int = 10) -> PipelineModel:
    """Fit feature assembly plus a decision tree (gini, depth 5) or a random forest on ``label_index``."""
    if model == "tree":
        clf = DecisionTreeClassifier(labelCol="label_index", featuresCol="features", impurity="gini",
                                     maxDepth=5, seed=seed)
    elif model == "forest":
        clf = RandomForestClassifier(labelCol="label_index", featuresCol="features", numTrees=num_trees, seed=seed)
    else:
        raise ValueError(f"unknown classifier {model}")
    return Pipeline(stages=[feature_assembler(features), clf]).fit(train)


def classify_decision_tree(train: DataFrame, test: DataFrame, features: Sequence[str],
                           seed: int = 42) -> DataFrame:
    """Fit a default decision tree (gini, depth 5) on indexed ``train`` rows and score ``test``."""
    return fit_classifier(train, features, "tree", seed).transform(test)


def classify_random_forest(train: DataFrame, test: DataFrame, features: Sequence[str],
                           trees: int = 10, seed: int = 42) -> DataFrame:
    """Fit a random forest of ``trees`` trees on indexed ``train`` rows and score ``test``."""
    return fit_classifier(train, features, "forest", seed, trees).transform(test)


def classify(df: DataFrame, features: Sequence[str], label: str, model: str = "tree",
             seed: int = 42, num_trees: int = 10) -> tuple[DataFrame, float]:
    """Fit a tree (gini, depth 5) or a forest on 80% of rows; return test predictions and accuracy."""
    train, test = train_test_rows(df, label, seed=seed)
    if model == "tree":
        predictions = classify_decision_tree(train, test, features, seed)
    elif model == "forest":
        predictions = classify_random_forest(train, test, features, num_trees, seed)
    else:
        raise ValueError(f"unknown classifier {model}")
    return predictions, accuracy_evaluator().evaluate(predictions)


def tune_random_forest(df: DataFrame, features: Sequence[str], label: str, grid: dict = FOREST_GRID,
                seed: int = 42, parallelism: int = 8) -> SearchResult:
    """Search forest settings by accuracy on a seeded 20% validation share."""
    indexed = fit_label_index(df, label).transform(df)
    forest = RandomForestClassifier(labelCol="label_index", featuresCol="features", seed=seed)
    pipeline = Pipeline(stages=[feature_assembler(features), forest])
    return search(pipeline, grid, indexed, accuracy_evaluator(), seed, 0.8, parallelism)
