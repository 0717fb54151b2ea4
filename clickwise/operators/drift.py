"""How far the features of a current table have moved from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ranges import running_totals
from clickwise.operators.features import AD_FEATURES_SQL, FEATURE_COLUMNS

CTR_MODEL_COLUMNS = [c for c in FEATURE_COLUMNS if c != "ad_id"]


def feature_drift(trained: DataFrame, current: DataFrame, features: Sequence[str] = tuple(CTR_MODEL_COLUMNS), ranges: int | None = None) -> DataFrame:
    """One row per feature: numbers of values and means on both sides, and their ``drift``.

    The drift is the largest difference, over all numbers v, between the two sides' shares of
    values up to v: 0 for equal distributions, 1 if one side's values all lie below the
    other's.  It is exact and doesn't depend on the feature's scale.  NULLs are skipped column
    by column; the drift is NULL if a side has no values.

    Equal values are counted before anything is sorted, and sorted values are summed up in
    ranges, so neither a frequent value nor a long column ends up in one task.
    """
    def values(df: DataFrame, trained_side: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return df.select(F.inline(pairs)).where(F.col("value").isNotNull()).select("*", F.lit(trained_side).alias("side"))

    counts = values(trained, 1).union(values(current, 0)).groupBy("feature", "value").agg(
        F.sum("side").alias("train_upto"), F.sum(1 - F.col("side")).alias("log_upto")
    )
    upto = running_totals(counts.select("*", F.col("train_upto").alias("train_n"), F.col("log_upto").alias("log_n")),
                          ["feature"], "value", ["train_upto", "log_upto"], ranges)
    sizes = upto.groupBy("feature").agg(
        F.sum("train_n").alias("train_count"), F.sum("log_n").alias("log_count"),
        F.try_divide(F.sum(F.when(F.col("train_n") > 0, F.col("value") * F.col("train_n"))), F.sum("train_n")).alias("train_mean"),
        F.try_divide(F.sum(F.when(F.col("log_n") > 0, F.col("value") * F.col("log_n"))), F.sum("log_n")).alias("log_mean"),
    )
    apart = F.abs(F.try_divide("train_upto", "train_count") - F.try_divide("log_upto", "log_count"))
    drift = upto.join(sizes, "feature").groupBy("feature").agg(F.max(apart).alias("drift"))
    named = trained.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(sizes, "feature", "left").join(drift, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("train_count", "log_count")], "train_mean", "log_mean", "drift"
    )


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, trained FROM both_sides WHERE {c} IS NOT NULL" for c in CTR_MODEL_COLUMNS
)
CTR_FEATURE_DRIFT_SQL = f"""
WITH both_sides AS (
  SELECT {", ".join(CTR_MODEL_COLUMNS)}, true AS trained FROM ctr_train
  UNION ALL SELECT {", ".join(CTR_MODEL_COLUMNS)}, false FROM ({AD_FEATURES_SQL})),
vals AS ({_VALUES_SQL}),
sizes AS (
  SELECT feature, count_if(trained) AS a, count_if(NOT trained) AS b, avg(v) FILTER (trained) AS ma, avg(v) FILTER (NOT trained) AS mb
  FROM vals GROUP BY feature),
upto AS (
  SELECT DISTINCT feature, v, count_if(trained) OVER w AS a_upto, count_if(NOT trained) OVER w AS b_upto
  FROM vals WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, CAST(any_value(a) AS BIGINT) AS train_count, CAST(any_value(b) AS BIGINT) AS log_count,
       any_value(ma) AS train_mean, any_value(mb) AS log_mean, max(abs(a_upto / a - b_upto / b)) AS drift
FROM upto JOIN sizes USING (feature) GROUP BY feature
"""
