"""Shards that all hold the corpus's mixture of sources.

Rows of each source are put in a seeded random order.  A row's place in it, as a
fraction of the source, says where it goes in the common order, so any stretch of that
order holds every source in proportion.  Equal stretches are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.running import running_total, uniform
from clickwise.llm.tables import new_columns, read_corpus_table, saved, whole_text

#: Columns that are added on the way, by ``running_total`` too.
_WORKING = ["_u", "_rank", "_source", "_rows", "_fraction", "_place", "_part", "_value", "_within", "_before", "_p", "_g0"]


def interleaved_shards(rows: DataFrame, source: str, key: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place within it from 0.

    Row counts of shards differ by one at most, and so do a source's counts, about.  NULL
    is a source of its own.  ``key`` tells rows apart; rows equal in it are interchangeable.
    ``rows`` is read several times, so pass a saved table of narrow rows.
    Input columns with the name of an added or working column are refused with an error.
    """
    new_columns(rows, "shard", "slot", *_WORKING)
    total = rows.count()
    rows = rows.withColumn("_u", uniform(*key, seed=seed))
    ranked = running_total(rows, [source], "_u", F.lit(1), "_rank", total, ties=key)
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_rows"))
    fraction = (F.col("_rank") - F.lit(0.5)) / F.col("_rows")
    ranked = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_fraction", fraction)
    placed = running_total(ranked, [], "_fraction", F.lit(1), "_place", total, ties=["_u", *key])
    shard = F.expr(f"(_place - 1) * {shards} div {max(total, 1)}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.expr(f"_place - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_u", "_rank", "_source", "_rows", "_fraction", "_place")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents out to shards of equal row counts and like mixture.

    Only ids, sizes and checksums move; texts are read once.  ``grown_shard`` is NULL: a
    change of the shard count moves rows between all shards.
    """
    slim = saved(
        read_corpus_table(spark, tables_dir, "documents").select(
            "doc_id",
            "source",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
            F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        ),
        "document_sizes",
    )
    return interleaved_shards(slim, "source", ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
