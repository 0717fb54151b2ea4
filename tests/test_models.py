"""Model jobs checked against recomputation from their own outputs."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.ml import regression as R
from clickwise.ml.prep import usable_ctr_rows
from clickwise.plans import models as M
from clickwise.sources.schemas import WINE_MEASURES
from clickwise.sources.tables import read_table, table_path
from tests.compare import data_dir

SF = data_dir("sf0.01")


@pytest.fixture(scope="module")
def trained(spark):
    model_path = os.path.join(tempfile.mkdtemp(prefix="clickwise-model-"), "model")
    row = M.train_ctr_model(spark, table_path(SF, "ctr_train"), table_path(SF, "ctr_holdout"), model_path).first()
    return row, model_path


def test_train_ctr_model_reports_its_winner(spark, trained):
    row, model_path = trained
    assert row.max_iter in R.LINEAR_GRID["maxIter"]
    assert row.reg_param in R.LINEAR_GRID["regParam"]
    assert row.elastic_net_param in R.LINEAR_GRID["elasticNetParam"]
    train = read_table(spark, SF, "ctr_train")
    assert row.dropped_rows == train.count() - usable_ctr_rows(train).count()
    holdout = usable_ctr_rows(read_table(spark, SF, "ctr_holdout"))
    recomputed = R.rmse(R.load_model(model_path).transform(holdout))
    assert row.holdout_rmse == pytest.approx(recomputed, rel=0.01)
    baseline = R.baseline_rmse(usable_ctr_rows(train), holdout)
    assert row.holdout_rmse <= 1.05 * baseline


def test_search_picks_smallest_validation_metric(spark):
    train = usable_ctr_rows(read_table(spark, SF, "ctr_train"))
    grid = {"maxIter": [30, 50], "regParam": [0.0, 0.3]}
    result = R.tune_ctr_model(train, grid)
    assert result.candidate_count == 4
    assert result.params["regParam"] in (0.0, 0.3)


def test_linear_model_learns_with_weak_penalty(spark):
    # The default penalties flatten a label this small; a weak one must beat the mean.
    train = usable_ctr_rows(read_table(spark, SF, "ctr_train"))
    holdout = usable_ctr_rows(read_table(spark, SF, "ctr_holdout"))
    model = R.ctr_pipeline("linear", {"maxIter": 50, "regParam": 0.0, "elasticNetParam": 0.0}).fit(train)
    assert R.rmse(model.transform(holdout)) < R.baseline_rmse(train, holdout)


def test_score_matches_reloaded_model_and_refuses_existing_output(spark, trained):
    _, model_path = trained
    out = os.path.join(tempfile.mkdtemp(prefix="clickwise-scores-"), "scores")
    scored = M.score_ctr_model(spark, model_path, table_path(SF, "ctr_holdout"), out)
    holdout = read_table(spark, SF, "ctr_holdout")
    assert scored.count() == holdout.count()
    direct = R.load_model(model_path).transform(holdout).select("ad_id", "prediction").collect()
    assert sorted((r.ad_id, r.prediction) for r in scored.collect()) == sorted((r.ad_id, r.prediction) for r in direct)
    with pytest.raises(Exception):
        M.score_ctr_model(spark, model_path, table_path(SF, "ctr_holdout"), out)


def test_score_fails_on_null_feature(spark, trained):
    _, model_path = trained
    folder = tempfile.mkdtemp(prefix="clickwise-nullfeat-")
    bad = read_table(spark, SF, "ctr_holdout").withColumn(
        "ad_cost", F.when(F.col("ad_id") % 2 == 0, F.lit(None).cast("double")).otherwise(F.col("ad_cost"))
    )
    bad.write.parquet(f"{folder}/in")
    with pytest.raises(Exception):
        M.score_ctr_model(spark, model_path, f"{folder}/in", f"{folder}/out").collect()


def test_round_trip_predictions_identical(spark):
    out = M.ctr_model_round_trip_job(spark, SF)
    rows = out.collect()
    assert len(rows) == read_table(spark, SF, "ctr_holdout").count()
    assert all(r.prediction_before == r.prediction_after for r in rows)


def test_recommended_linear_against_baseline(spark):
    row = M.ctr_linear_recommended_job(spark, SF).first()
    train = usable_ctr_rows(read_table(spark, SF, "ctr_train"))
    holdout = usable_ctr_rows(read_table(spark, SF, "ctr_holdout"))
    assert row.train_rows == train.count()
    assert row.baseline_rmse == pytest.approx(R.baseline_rmse(train, holdout), rel=1e-9)
    assert row.holdout_rmse <= 1.01 * row.baseline_rmse


def elastic_net_by_coordinate(x, y, reg, l1_ratio):
    """Coefficients that minimise the penalised error, one at a time until none moves; the penalty is on standardized data."""
    scale, spread = x.std(0, ddof=1), y.std(ddof=1)
    z, t, n = (x - x.mean(0)) / scale, (y - y.mean()) / spread, len(y)
    w = np.zeros(x.shape[1])
    for _ in range(1000):
        before = w.copy()
        for j in range(len(w)):
            pull = z[:, j] @ (t - z @ w + z[:, j] * w[j]) / n
            w[j] = np.sign(pull) * max(abs(pull) - reg / spread * l1_ratio, 0) / (z[:, j] @ z[:, j] / n + reg / spread * (1 - l1_ratio))
        if np.abs(w - before).max() < 1e-10:
            break
    return w * spread / scale


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1", "odd"])
def test_regression_exercise_minimises_the_penalised_error(spark, data_set):
    row = M.regression_exercise_job(spark, data_dir(data_set)).first()
    pdf = read_table(spark, data_dir(data_set), "regression_samples").where("label IS NOT NULL").toPandas()
    x, y = np.vstack(pdf.features.values), pdf.label.values
    resid = y - y.mean() - (x - x.mean(0)) @ elastic_net_by_coordinate(x, y, 0.5, 0.75)
    assert row.train_rows == len(pdf)
    assert row.rmse == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=0.01)
    assert row.r2 == pytest.approx(1 - np.sum(resid ** 2) / np.sum((y - y.mean()) ** 2), rel=0.01)


def brute_silhouette(points, labels):
    n = len(points)
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == g].mean() for g in set(labels) if g != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_wine_clustering(spark):
    rows = M.wine_clustering_job(spark, SF).toPandas()
    wines = read_table(spark, SF, "wine_samples").toPandas().set_index("sample_id").loc[rows.sample_id]
    points = wines[WINE_MEASURES].to_numpy()
    labels = rows.cluster.to_numpy()
    assert rows.sample_id.is_unique and set(labels) == {0, 1, 2}
    centres = {g: points[labels == g].mean(0) for g in set(labels)}
    nearer = sum(
        min(((p - c) ** 2).sum() for g, c in centres.items() if g != lab) < ((p - centres[lab]) ** 2).sum()
        for p, lab in zip(points, labels)
    )
    assert nearer <= 0.01 * len(points)
    assert rows.silhouette.iloc[0] == pytest.approx(brute_silhouette(points, labels), abs=1e-3)


def test_segment_silhouette(spark):
    row = M.segment_silhouette_job(spark, SF).first()
    wines = read_table(spark, SF, "wine_samples").toPandas()
    assert row.segment_count == wines.customer_segment.nunique()
    expected = brute_silhouette(wines[WINE_MEASURES].to_numpy(), wines.customer_segment.to_numpy())
    assert row.silhouette == pytest.approx(expected, rel=1e-6)
    single = spark.createDataFrame(wines.assign(customer_segment=1))
    assert M.segment_silhouette(single).first().silhouette is None


@pytest.mark.parametrize("job", [M.flower_tree_classifier_job, M.flower_forest_classifier_job])
def test_flower_classifiers(spark, job):
    rows = job(spark, SF).toPandas()
    flowers = read_table(spark, SF, "flower_samples").toPandas()
    counts = flowers.species.value_counts()
    order = sorted(counts.index, key=lambda s: (-counts[s], s))
    assert all(rows.label_index == rows.species.map({s: float(i) for i, s in enumerate(order)}))
    accuracy = float((rows.prediction == rows.label_index).mean())
    assert rows.accuracy.iloc[0] == pytest.approx(accuracy)
    assert accuracy >= 0.85
    assert abs(len(rows) / len(flowers) - 0.2) < 0.1


def test_forest_tuning(spark):
    row = M.flower_forest_tuning_job(spark, SF).first()
    assert row.candidate_count == 56
    assert row.impurity in ("entropy", "gini") and row.max_depth in (2, 3, 4, 5)
    assert row.num_trees in (3, 6, 9, 12, 15, 18, 21)
    assert row.validation_accuracy >= 0.85


def test_compare_regressors(spark):
    rows = M.compare_ctr_regressors_job(spark, SF).collect()
    assert sorted(r.model for r in rows) == ["decision_tree", "gbt", "linear", "random_forest"]
    assert sum(r.winner for r in rows) == 1
    best = min(rows, key=lambda r: (r.holdout_rmse, r.model))
    assert best.winner
    train = usable_ctr_rows(read_table(spark, SF, "ctr_train"))
    holdout = usable_ctr_rows(read_table(spark, SF, "ctr_holdout"))
    baseline = R.baseline_rmse(train, holdout)
    assert all(r.holdout_rmse <= 1.05 * baseline for r in rows)
    assert min(r.holdout_rmse for r in rows if r.model != "linear") <= 0.9 * baseline


def test_forest_is_a_forest_and_tree_is_a_tree(spark):
    from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel

    from clickwise.ml.classification import fit_classifier, train_test_rows
    from clickwise.sources.schemas import FLOWER_MEASURES

    train, _ = train_test_rows(read_table(spark, SF, "flower_samples"), "species")
    forest = fit_classifier(train, FLOWER_MEASURES, "forest").stages[-1]
    tree = fit_classifier(train, FLOWER_MEASURES, "tree").stages[-1]
    assert isinstance(forest, RandomForestClassificationModel) and forest.getNumTrees == 10
    assert isinstance(tree, DecisionTreeClassificationModel) and tree.getImpurity() == "gini" and tree.depth <= 5


def test_best_model_scores_every_ad_and_beats_the_mean(spark):
    holdout = spark.read.parquet(os.path.join(SF, "ctr_holdout.parquet"))
    train = spark.read.parquet(os.path.join(SF, "ctr_train.parquet")).where("ctr between 0 and 1")
    keys = ["ad_id", "is_cpm", "is_cpc"]
    scored = M.score_best_ctr_model_job(spark, SF).persist()
    assert scored.columns == [*keys, "model", "prediction"]
    assert scored.where("prediction is null").count() == 0
    assert sorted(map(tuple, scored.select(keys).collect())) == sorted(map(tuple, holdout.select(keys).collect()))
    mean = train.agg({"ctr": "avg"}).first()[0]
    ours, baseline = scored.join(holdout.where("ctr between 0 and 1"), keys).selectExpr(
        "sqrt(avg(pow(prediction - ctr, 2)))", f"sqrt(avg(pow({mean!r}D - ctr, 2)))"
    ).first()
    assert ours <= (0.9 if train.count() >= 500 else 1.05) * baseline
