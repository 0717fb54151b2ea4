"""Turns raw documents into a tokenized training corpus.

Toxic documents go, then exact copies, then near copies; what stays is mixed by source
and encoded.  Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  It
is saved before the next one starts, so a failure costs the current stage at most.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.bpe_codec import with_token_ids
from clickwise.llm.content_dedup import distinct_documents
from clickwise.llm.mixing import mixed_documents
from clickwise.llm.near_duplicates import similar_documents
from clickwise.llm.tables import read_corpus_table, saved, tokenizer_file, unused_name, whole_text
from clickwise.llm.toxicity import fit_toxicity, held_out, with_toxicity


#: Labelled rows are often chosen to hold many toxic ones; a corpus is taken to hold at most this share.
MOST_TOXIC = 0.2


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3, by a model fitted on the folder's labels."""
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out())
    model = fit_toxicity(docs, labels)
    model = replace(model, base=min(model.base, MOST_TOXIC))
    score = unused_name(docs, "toxicity")
    return with_toxicity(docs, model, into=score).where(F.col(score) < 0.3).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id."""
    return distinct_documents(docs, copies=unused_name(docs, "copies")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id.

    Texts, not ids, tell documents apart here, so that two documents which share an id
    are judged each by its own text.
    """
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64(whole_text()))
    found = similar_documents(keyed.select(F.col(key).alias("doc_id"), "text"))
    # Most documents are groups of their own and need no further look.
    linked = found.where("doc_id <> component_id").select("component_id").distinct()
    groups = saved(found.join(linked, "component_id").select(F.col("doc_id").alias("member"), "component_id").distinct(), "near_copies")
    ids = keyed.select(F.col(key).alias("member"), F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("rank"))
    firsts = groups.join(ids, "member").groupBy("component_id").agg(F.min_by("member", "rank").alias("first"))
    gone = groups.join(firsts, "component_id").where("member <> first").select(F.col("member").alias(key))
    return keyed.join(gone, key, "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources draws it, dealt out to shards."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids, in a column ``token_ids`` or, if there is one already, ``_token_ids``."""
    return with_token_ids(docs, tokenizer_file("byte_bpe_50k.tiktoken"), into=unused_name(docs, "token_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder of tables."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
