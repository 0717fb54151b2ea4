"""Feature preparation: usable rows, feature vectors and label indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CTR_FEATURES = ["target_audience_count", "has_video", "is_cpm", "is_cpc", "ad_cost", "day_count"]
CTR_LABEL = "ctr"


def usable_ctr_rows(df: DataFrame, label: str = CTR_LABEL) -> DataFrame:
    """Rows a CTR model can learn from: label known and inside [0, 1] (above 1 is a log bug)."""
    return df.where(F.col(label).isNotNull() & F.col(label).between(0.0, 1.0))


def feature_assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns, in the given order, into one vector; a NULL fails the job."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def assemble_features(df: DataFrame, columns: Sequence[str] = CTR_FEATURES, label: str = CTR_LABEL,
                      keys: Sequence[str] = ("ad_id", "is_cpc")) -> DataFrame:
    """Keys, the feature values as ``array<double>`` in ``columns`` order, and the label (NULL kept)."""
    vectors = feature_assembler(columns, "_features").transform(df)
    return vectors.select(*keys, vector_to_array("_features").alias("features"), F.col(label).alias("label"))


ASSEMBLE_FEATURES_SQL = """
SELECT ad_id, is_cpc,
       [CAST(target_audience_count AS DOUBLE), CAST(has_video AS DOUBLE), CAST(is_cpm AS DOUBLE),
        CAST(is_cpc AS DOUBLE), ad_cost, CAST(day_count AS DOUBLE)] AS features,
       ctr AS label
FROM ctr_train
"""


def fit_label_index(df: DataFrame, column: str, output: str = "label_index") -> StringIndexerModel:
    """Index class names by descending frequency, ties alphabetical, from 0."""
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc").fit(df)


def index_labels(df: DataFrame, column: str = "species", output: str = "label_index") -> DataFrame:
    """One row per class: its sample count and index (most frequent first, ties by name)."""
    model = fit_label_index(df, column, output)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("sample_count"))
    return model.transform(counts).select(column, "sample_count", output)


INDEX_SPECIES_SQL = """
SELECT species, sample_count,
       CAST(row_number() OVER (ORDER BY sample_count DESC, species) - 1 AS DOUBLE) AS label_index
FROM (SELECT species, count(*) AS sample_count FROM flower_samples GROUP BY species)
"""
