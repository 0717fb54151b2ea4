"""Model jobs: CTR training, scoring, comparison, round trip, and models on the sample tables.

The library functions take explicit paths; the ``*_job(spark, tables_dir)``
functions run them on a folder of tables with outputs in fresh folders under
``spark.checkpoint.dir``.  Metric results are one-row DataFrames.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.split import assign_part
from clickwise.ml import classification as C
from clickwise.ml import clustering as K
from clickwise.ml import next_day
from clickwise.ml import regression as R
from clickwise.ml.drivers import ctr_drivers
from clickwise.ml.prep import CTR_FEATURES, CTR_LABEL, assemble_features, index_labels, usable_ctr_rows
from clickwise.ml.smoothing import smoothed_ad_ctr
from clickwise.operators.features import ad_features
from clickwise.plans.jobs import build_next_day_sets
from clickwise.session import fresh_dir
from clickwise.sources.files import read_csv, write_csv
from clickwise.sources.schemas import AD_EVENTS
from clickwise.sources.schemas import CTR_FEATURES as CTR_SCHEMA
from clickwise.sources.schemas import FLOWER_MEASURES, WINE_MEASURES
from clickwise.sources.tables import check_schema, read_declared, read_table, table_path

PREDICTION_SCHEMA = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])

# ------------------------------------------------------------------- CTR model


def train_ctr_model(spark: SparkSession, train_path: str, holdout_path: str, model_path: str,
                    grid: dict = R.LINEAR_GRID, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Tune the linear CTR model on the training table, save the winner, report it.

    Rows with NULL ctr or ctr outside [0, 1] are dropped from training and from
    every RMSE.  The winner is refit on all kept rows and saved as one pipeline
    folder (feature assembly + model), replacing an older one.
    """
    train_all = read_declared(spark, train_path, CTR_SCHEMA, "ctr_train")
    holdout = usable_ctr_rows(read_declared(spark, holdout_path, CTR_SCHEMA, "ctr_holdout"))
    train = usable_ctr_rows(train_all).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = train_all.count()
        kept = train.count()
        result = R.tune_ctr_model(train, grid, seed=seed, parallelism=parallelism)
        R.save_model(result.model, model_path)
        holdout_rmse = R.rmse(result.model.transform(holdout))
    finally:
        train.unpersist()
    row = (
        int(result.params["maxIter"]), float(result.params["regParam"]), float(result.params["elasticNetParam"]),
        float(result.validation_metric), float(holdout_rmse), int(total - kept),
    )
    schema = ("max_iter int, reg_param double, elastic_net_param double, validation_rmse double, "
              "holdout_rmse double, dropped_rows bigint")
    return spark.createDataFrame([row], schema)


def score_ctr_model(spark: SparkSession, model_path: str, input_path: str, output_path: str) -> DataFrame:
    """Score a feature table with a saved CTR model into headerless CSV (ad_id, prediction).

    Predictions are the model's raw output, not clipped.  A NULL feature fails
    the job; the output path must not exist.  Returns the CSV read back typed.
    """
    features = spark.read.parquet(input_path)
    check_schema(features.schema, T.StructType([f for f in CTR_SCHEMA.fields if f.name != CTR_LABEL]), "features")
    model = R.load_model(model_path)
    scored = model.transform(features.select("ad_id", *CTR_FEATURES)).select("ad_id", "prediction")
    write_csv(scored, output_path)
    return read_csv(spark, output_path, PREDICTION_SCHEMA)


def ctr_linear_recommended(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Fit the recommended linear model on kept training rows; holdout RMSE against the mean baseline."""
    spark = train.sparkSession
    kept_train = usable_ctr_rows(train).persist(StorageLevel.MEMORY_AND_DISK)
    kept_holdout = usable_ctr_rows(holdout)
    try:
        model = R.ctr_pipeline("linear", R.RECOMMENDED_LINEAR).fit(kept_train)
        row = (
            kept_train.count(),
            float(R.rmse(model.transform(kept_holdout))),
            float(R.baseline_rmse(kept_train, kept_holdout)),
        )
    finally:
        kept_train.unpersist()
    return spark.createDataFrame([row], "train_rows bigint, holdout_rmse double, baseline_rmse double")


def compare_ctr_regressors(train: DataFrame, holdout: DataFrame, seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Tune tree, forest and boosted trees; compare holdout RMSE with the recommended linear model."""
    spark = train.sparkSession
    kept_train = usable_ctr_rows(train).persist(StorageLevel.MEMORY_AND_DISK)
    kept_holdout = usable_ctr_rows(holdout).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        linear = R.ctr_pipeline("linear", R.RECOMMENDED_LINEAR, seed=seed).fit(kept_train)
        rows.append(("linear", "", float(R.rmse(linear.transform(kept_holdout)))))
        for family, grid in R.TREE_GRIDS.items():
            result = R.tune_ctr_model(kept_train, grid, family=family, seed=seed, parallelism=parallelism)
            params = ", ".join(f"{k}={result.params[k]}" for k in sorted(result.params))
            rows.append((family, params, float(R.rmse(result.model.transform(kept_holdout)))))
    finally:
        kept_train.unpersist()
        kept_holdout.unpersist()
    best = min(rows, key=lambda r: (r[2], r[0]))
    out = [(name, params, value, name == best[0]) for name, params, value in rows]
    return spark.createDataFrame(out, "model string, best_params string, holdout_rmse double, winner boolean")


def ctr_model_round_trip(train: DataFrame, holdout: DataFrame, model_path: str) -> DataFrame:
    """Fit, save (overwriting), reload from the path alone, and score the holdout with both models."""
    fitted = R.ctr_pipeline("linear", R.RECOMMENDED_LINEAR).fit(usable_ctr_rows(train))
    R.save_model(fitted, model_path)
    reloaded = R.load_model(model_path)
    rows = holdout.select("ad_id", *CTR_FEATURES)
    before = fitted.transform(rows).drop("features").withColumnRenamed("prediction", "prediction_before")
    after = reloaded.transform(before).withColumnRenamed("prediction", "prediction_after")
    return after.select("ad_id", "is_cpc", "prediction_before", "prediction_after")


def _fill_missing(train: DataFrame) -> SQLTransformer:
    """A pipeline stage that puts the training rows' median in place of each missing CTR feature."""
    medians = train.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in CTR_FEATURES]).first()
    filled = ", ".join(
        f"coalesce({c}, CAST({medians[c] or 0} AS {train.schema[c].dataType.simpleString()})) AS {c}" for c in CTR_FEATURES
    )
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(CTR_FEATURES)}), {filled} FROM __THIS__")


def save_best_ctr_model(train: DataFrame, model_path: str, seed: int = 42, parallelism: int = 8) -> str:
    """Tune every family of CTR regressors, save the best one and return its name.

    The family with the smallest RMSE on one seeded validation share of ``train`` wins and is
    refit on all usable rows.  It replaces an older model at ``model_path``.  The saved
    pipeline also scores rows with missing features.
    """
    fill = _fill_missing(usable_ctr_rows(train))
    kept = fill.transform(usable_ctr_rows(train)).persist(StorageLevel.MEMORY_AND_DISK)
    grids = {"linear": {name: [value] for name, value in R.RECOMMENDED_LINEAR.items()}, **R.TREE_GRIDS}
    try:
        results = {
            family: R.tune_ctr_model(kept, grid, family=family, seed=seed, parallelism=parallelism)
            for family, grid in grids.items()
        }
    finally:
        kept.unpersist()
    best = min(results, key=lambda family: (results[family].validation_metric, family))
    R.save_model(PipelineModel([fill, *results[best].model.stages]), model_path)
    return best


def score_best_ctr_model(train: DataFrame, holdout: DataFrame, work: str) -> DataFrame:
    """Choose and save the best CTR model, then predict every row of ``holdout`` with the saved one.

    Writes the model, its predictions as headerless CSV and its RMSE on the usable holdout
    rows to ``model``, ``predictions`` and ``report`` under ``work``.
    """
    best = save_best_ctr_model(train, f"{work}/model")
    model = R.load_model(f"{work}/model")
    keys = F.struct("ad_id", "is_cpm", "is_cpc").alias("keys")
    scored = model.transform(holdout.select(keys, *CTR_FEATURES)).select("keys.*", F.lit(best).alias("model"), "prediction")
    write_csv(scored.select("ad_id", "prediction"), f"{work}/predictions")
    rmse = float(R.rmse(model.transform(usable_ctr_rows(holdout))))
    train.sparkSession.createDataFrame([(best, rmse)], "model string, holdout_rmse double").write.parquet(f"{work}/report")
    return scored


def score_best_ctr_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted CTR of every holdout ad by the best of four tuned model families."""
    train, holdout = (read_table(spark, tables_dir, name) for name in ("ctr_train", "ctr_holdout"))
    return score_best_ctr_model(train, holdout, fresh_dir(spark, "best_ctr_model"))


def ctr_model_end_to_end(spark: SparkSession, events_path: str, work: str, seed: int = 42,
                         grid: dict = R.LINEAR_GRID) -> DataFrame:
    """Ad log -> per-ad features -> keyed 0.8/0.2 split -> tuned, saved model -> scored held-out part.

    The feature table is written once (cutting lineage) and both parts are read
    from it.  Feature rows built from the raw log can lack an audience size;
    the saved pipeline fills in the training part's median.  Returns every
    held-out row with its label and prediction.
    """
    ads = read_declared(spark, events_path, AD_EVENTS, "ad_events")
    features = assign_part(ad_features(ads), [0.8, 0.2], ["train", "test"], seed=seed, key="ad_id")
    features.write.mode("overwrite").partitionBy("part").parquet(f"{work}/features")
    stored = spark.read.parquet(f"{work}/features")
    train = usable_ctr_rows(stored.where(F.col("part") == "train").drop("part"))
    test = stored.where(F.col("part") == "test").drop("part")
    fill = _fill_missing(train)
    result = R.tune_ctr_model(fill.transform(train), grid, seed=seed)
    model_path = R.save_model(PipelineModel([fill, *result.model.stages]), f"{work}/model")
    scored = R.load_model(model_path).transform(test)
    return scored.select("ad_id", "is_cpc", F.col("ctr"), "prediction")


# ------------------------------------------------------- sample-table models


def regression_exercise(samples: DataFrame, max_iter: int = 20, reg: float = 0.5, l1_ratio: float = 0.75) -> DataFrame:
    """Elastic-net fit on labelled points; training rows, RMSE and R^2 (3 places)."""
    spark = samples.sparkSession
    rows = samples.where(F.col("label").isNotNull())
    model = R.fit_linear_regression(rows, max_iter, reg, l1_ratio)
    summary = model.summary
    row = (summary.numInstances, round(summary.rootMeanSquaredError, 3), round(summary.r2, 3))
    return spark.createDataFrame([row], "train_rows bigint, rmse double, r2 double")


def wine_clustering(wines: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """K-means on the 13 unscaled measures; each sample's cluster and the overall silhouette."""
    clustered = K.cluster_kmeans(wines, WINE_MEASURES, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        score = round(K.silhouette(clustered), 4)
    finally:
        clustered.unpersist()
    # The fitted model is fixed, so recomputing the assignment later gives the same clusters.
    return clustered.select(
        "sample_id", F.col("prediction").cast("int").alias("cluster"), F.lit(score).alias("silhouette")
    )


def segment_silhouette(wines: DataFrame) -> DataFrame:
    """Silhouette of the known customer segments over the 13 unscaled measures."""
    count, score = K.group_silhouette(wines, WINE_MEASURES, "customer_segment")
    return wines.sparkSession.createDataFrame([(count, score)], "segment_count bigint, silhouette double")


def flower_classifier(flowers: DataFrame, model: str, seed: int = 42) -> DataFrame:
    """Test-part predictions of a tree or forest on the flower measures, with the accuracy on every row."""
    predictions, accuracy = C.classify(flowers, FLOWER_MEASURES, "species", model=model, seed=seed)
    return predictions.select(
        "sample_id", "species", "label_index", "prediction", F.lit(float(accuracy)).alias("accuracy")
    )


def flower_forest_tuning(flowers: DataFrame, seed: int = 42) -> DataFrame:
    """The winning forest setting of the 56-point search, its validation accuracy and the candidate count."""
    result = C.tune_random_forest(flowers, FLOWER_MEASURES, "species", seed=seed)
    row = (
        str(result.params["impurity"]), int(result.params["maxDepth"]), int(result.params["numTrees"]),
        float(result.validation_metric), int(result.candidate_count),
    )
    schema = "impurity string, max_depth int, num_trees int, validation_accuracy double, candidate_count int"
    return flowers.sparkSession.createDataFrame([row], schema)


# ------------------------------------------------------------------ jobs


def train_ctr_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune, save and report the linear CTR model from the training and holdout tables."""
    return train_ctr_model(
        spark, table_path(tables_dir, "ctr_train"), table_path(tables_dir, "ctr_holdout"),
        fresh_dir(spark, "ctr_model"),
    )


def score_ctr_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the CTR model, then score the holdout table into headerless CSV, read back."""
    model_path = fresh_dir(spark, "ctr_model")
    train_ctr_model(spark, table_path(tables_dir, "ctr_train"), table_path(tables_dir, "ctr_holdout"), model_path)
    return score_ctr_model(spark, model_path, table_path(tables_dir, "ctr_holdout"), fresh_dir(spark, "ctr_scores"))


def ctr_model_end_to_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the ad log: features, keyed split, tuned saved model, scored held-out rows."""
    return ctr_model_end_to_end(spark, table_path(tables_dir, "ad_events"), fresh_dir(spark, "ctr_end_to_end"))


def ctr_linear_recommended_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of the recommended linear CTR model against the training-mean baseline."""
    return ctr_linear_recommended(read_table(spark, tables_dir, "ctr_train"), read_table(spark, tables_dir, "ctr_holdout"))


def compare_ctr_regressors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of tuned tree, forest and boosted models against the recommended linear model."""
    return compare_ctr_regressors(read_table(spark, tables_dir, "ctr_train"), read_table(spark, tables_dir, "ctr_holdout"))


def ctr_model_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of a CTR model before saving and after reloading."""
    return ctr_model_round_trip(
        read_table(spark, tables_dir, "ctr_train"), read_table(spark, tables_dir, "ctr_holdout"),
        fresh_dir(spark, "ctr_model"),
    )


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six CTR features of each training row as one array, with the label."""
    return assemble_features(read_table(spark, tables_dir, "ctr_train"))


def index_species_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each species with its sample count and class index, most frequent first."""
    return index_labels(read_table(spark, tables_dir, "flower_samples"), "species")


def regression_exercise_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, RMSE and R^2 of the elastic-net fit on the labelled samples."""
    return regression_exercise(read_table(spark, tables_dir, "regression_samples"))


def wine_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means cluster of every wine sample and the clustering silhouette."""
    return wine_clustering(read_table(spark, tables_dir, "wine_samples"))


def segment_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the known customer segments over the wine measures."""
    return segment_silhouette(read_table(spark, tables_dir, "wine_samples"))


def flower_tree_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree predictions and accuracy on the flower test part."""
    return flower_classifier(read_table(spark, tables_dir, "flower_samples"), "tree")


def flower_forest_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-tree random-forest predictions and accuracy on the flower test part."""
    return flower_classifier(read_table(spark, tables_dir, "flower_samples"), "forest")


def flower_forest_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winner of the 56-point random-forest search on the flower samples."""
    return flower_forest_tuning(read_table(spark, tables_dir, "flower_samples"))


def train_next_day_model(spark: SparkSession, train_path: str, test_path: str, model_path: str) -> DataFrame:
    """Fit the next-day CTR model, save it (replacing an older one) and report its error on the test rows beside a baseline's.

    The baseline always predicts all clicks over all views of the training rows.
    """
    train, test = spark.read.parquet(train_path), spark.read.parquet(test_path)
    R.save_model(next_day.fit_next_day_model(train), model_path)
    errors = (
        next_day.weighted_error(predict_next_day(test, model_path), F.col("prediction")),
        next_day.weighted_error(test, F.lit(next_day.usual_ctr(train))),
    )
    return spark.createDataFrame([errors], "model_error double, baseline_error double")


def predict_next_day(rows: DataFrame, model_path: str) -> DataFrame:
    """The predicted CTR, 0 to 1, of every row by the model saved at ``model_path``."""
    return R.load_model(model_path).transform(rows).select("ad_id", "date", "view_count", "ctr", next_day.predicted_ctr().alias("prediction"))


def predict_next_day_ctr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted CTR of every ad on the log's latest days, learned from the days before."""
    base = fresh_dir(spark, "next_day_ctr")
    build_next_day_sets(spark, table_path(tables_dir, "ad_events"), f"{base}/sets")
    train_next_day_model(spark, f"{base}/sets/train", f"{base}/sets/test", f"{base}/model")
    return predict_next_day(spark.read.parquet(f"{base}/sets/test"), f"{base}/model")


def smoothed_ad_ctr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated true CTR of every ad of the log."""
    return smoothed_ad_ctr(read_table(spark, tables_dir, "ad_events"))


def ctr_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feature of the training table does to CTR when the others stay equal."""
    return ctr_drivers(read_table(spark, tables_dir, "ctr_train"))
