"""Odd vectors and clashing columns; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from clickwise.llm.content_dedup import distinct_documents
from clickwise.llm.toxicity import RATES, ToxicityModel, fit_toxicity, with_toxicity
from clickwise.llm.vector_join import linked_vectors

VECTORS = "vec_id long, embedding array<double>, label int"


def test_vectors_of_other_lengths_and_without_ids_do_not_link(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [1.0, 0.0, 0.0], 1), (4, [1.0], 1), (None, [1.0, 0.0], 1), (5, [1.0, 0.0], 2), (6, [1.0, 0.0], None), (7, None, 1)]
    found = {r.vec_id: tuple(r)[1:] for r in linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), **{i: (0, i, True) for i in (3, 4, 5, 6, 7)}, None: (0, None, True)}
    assert linked_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_a_clash_of_columns_is_an_error(odd_docs):
    with pytest.raises(ValueError, match="source"):
        distinct_documents(odd_docs, copies="source")
    with pytest.raises(ValueError, match="toxicity"):
        with_toxicity(odd_docs.withColumn("Toxicity", F.lit(1)), ToxicityModel({}, {}, 0.1))


def test_rate_follows_from_the_labels_given(spark):
    """Without labels the usual rate holds; with them one of those that are tried."""
    before = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(before, F.when(F.col("id") % 3 == 0, " grobnik").otherwise(" again")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(docs, labels)
    assert model.rate in RATES and "grobnik" in model.words
    assert fit_toxicity(docs, labels.where("false")).rate == ToxicityModel.rate
