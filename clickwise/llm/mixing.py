"""Mixing sources to target weights, and dealing the mixture out to shards.

Each source gets a share of words by its weight, at most a fixed multiple of what it
has.  A source is taken whole as often as its share allows; the rest is the stretch of
its randomly ordered documents whose words come nearest to what is missing.  The mix
is cut into blocks.  A splitting tree halves the range of shards again and again and
draws, at each node, which blocks of which source go left, so every shard gets a random
sample of blocks without replacement.  All steps are DataFrame operations; documents are
read once for sizes and once for the result, and only tables with a row per document of
numbers, per source or per block are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.running import running_total, uniform
from clickwise.llm.tables import WORD_PATTERN, read_corpus_table, saved, whole_text

#: Documents that a task writes of a shard, about.
ROWS_PER_RANGE = 2_000
#: Documents above this share of their source's words are drawn before the others, which then fill up exactly.
LARGE_SHARE = 1 / 64


def word_count(text: str = "text") -> Column:
    """Number of words of a text; NULL has none."""
    return F.regexp_count(whole_text(text), F.lit(WORD_PATTERN)).cast("long")


def cycled_weights(sizes: DataFrame, source: str, weights: tuple[int, ...]) -> DataFrame:
    """Add ``weight``: the weights in turn, repeating, for the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int")))


def capped_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words split by ``weight``, at most ``most`` times a source's own words.

    What a cap leaves over goes to the other sources by weight until none is above its cap.
    In order of cap per weight, the capped sources come first, and what they leave sets the
    words per weight of the others.  Cutting that order at any other place gives a lower
    level, so the highest is the right one.
    """
    ordered = Window.orderBy(F.col("source_size") / F.col("weight"), "source_size", "weight")
    total = F.sum("source_size").over(Window.partitionBy())
    earlier = F.coalesce(F.sum("source_size").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    later = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    level = (share * total - most * earlier) / later
    cap = most * F.col("source_size")
    common = F.max("_level").over(Window.partitionBy())
    return (
        sizes.withColumn("_level", level)
        .withColumn("target", F.least(cap.cast("double"), common * F.col("weight")))
        .drop("_level")
    )


def _place() -> Column:
    """Where a document stands in its source's order, in [0, 1).

    Ordinary documents fill the middle third at random.  A large one stands before them if
    the draw takes it and behind them if not, so the cut falls between small ones.
    """
    u = F.col("_u")
    large = F.col("size") > F.col("source_size") * LARGE_SHARE
    return F.when(large & (u < F.col("_part_share")), u).when(large, u + 2).otherwise(u + 1) / 3


def shard_blocks(plan: DataFrame, source: str, shards: int, seed: int, blocks_per_shard: int = 64) -> DataFrame:
    """For each source, the shard of every block of every pass: ``shards_of``, an array per pass.

    The tree's nodes are ranges of shards.  Each sorts its blocks at random and sends the
    share of its left half there, which draws each source's number from the multivariate
    hypergeometric distribution.  There are about ``shards * blocks_per_shard`` blocks,
    whatever the input's size.
    """
    words = F.when(F.col("pass") < F.col("passes"), F.col("source_size")).otherwise(F.col("_part_words"))
    total = F.greatest(F.sum("words").over(Window.partitionBy()), F.lit(1))
    quota = F.greatest(F.lit(1), F.round(F.col("words") / total * (shards * blocks_per_shard))).cast("int")
    blocks = (
        plan.select(source, "source_size", "passes", "_part_words", F.explode(F.expr("sequence(0, passes)")).alias("pass"))
        .withColumn("words", words)
        .withColumn("quota", quota)
        .withColumn("block", F.explode(F.expr("sequence(0, quota - 1)")))
        .select(source, "pass", "block", F.lit(0).alias("low"), F.lit(shards).alias("high"))
    )
    for depth in range((shards - 1).bit_length()):
        node = Window.partitionBy("low", "high")
        drawn = F.row_number().over(node.orderBy(uniform(source, "pass", "block", seed=seed + depth), source, "pass", "block"))
        middle = F.expr("(low + high) div 2").cast("int")
        left = drawn <= F.round(F.count("*").over(node) * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        halved = blocks.select("*", middle.alias("middle"), (left & (F.col("high") - F.col("low") > 1)).alias("left"))
        blocks = halved.select(
            source, "pass", "block",
            F.when(F.col("left") | (F.col("high") - F.col("low") == 1), F.col("low")).otherwise(F.col("middle")).alias("low"),
            F.when(F.col("left"), F.col("middle")).otherwise(F.col("high")).alias("high"),
        )
    by_pass = blocks.groupBy(source, "pass").agg(F.sort_array(F.collect_list(F.struct("block", "low"))).alias("dealt"))
    in_order = F.sort_array(F.collect_list(F.struct("pass", F.col("dealt.low").alias("shard"))))
    return by_pass.groupBy(source).agg(in_order.alias("dealt")).select(source, F.col("dealt.shard").alias("shards_of"))


def with_draws(
    docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5, most: int = 2, shards: int = 16, seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``draws``, the list of shards that take the document, one per copy.

    ``size`` is the number of words; NULL and empty texts have none and are drawn like the
    others.  Draws depend on the key, the text and the seed alone, so reruns agree, and
    rows that are repeated in full are drawn alike.  NULL is a source of its own.
    """
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), word_count(text).alias("size"),
                       uniform(F.col(key), F.col(text), seed=seed).alias("_u"))
    slim = saved(rows.drop("row"), "mixing_sizes")
    n_rows = slim.count()
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = saved(
        capped_targets(cycled_weights(sources, "source", weights), share, most)
        .withColumn("passes", F.floor(wanted + F.lit(1e-12)).cast("int"))
        .withColumn("_part_share", F.greatest(wanted - F.col("passes"), F.lit(0.0)))
        .withColumnRenamed("source", "_source"),
        "mixing_targets",
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = slim.join(targets, same).withColumn("_place", _place())
    summed = running_total(placed, ["source"], "_place", F.col("size"), "_words", n_rows)
    missing = F.col("_part_share") * F.col("source_size")
    nearest = summed.groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("_words") - missing), F.col("_place"), F.col("_words"))).alias("_cut"),
        F.first(missing).alias("_missing"),
    )
    some = F.col("_cut.col1") < F.col("_missing")
    cuts = nearest.select(
        "source", F.when(some, F.col("_cut._place")).otherwise(-1.0).alias("_until"),
        F.when(some, F.col("_cut._words")).otherwise(0).alias("_part_words"),
    )
    plan = saved(targets.join(cuts, same).drop("_source"), "mixing_cuts")
    dealt = shard_blocks(plan, "source", shards, seed).withColumnRenamed("source", "_source")
    plan = saved(plan.join(dealt, same).drop("source"), "mixing_plan")

    times = F.col("passes") + (F.col("_place") <= F.col("_until")).cast("int")
    drawn = (
        rows.join(plan, same)
        .withColumn("_place", _place())
        .withColumn("_times", times)
        .withColumn("draws", F.transform(
            F.when(F.col("_times") > 0, F.sequence(F.lit(1), F.col("_times"))).otherwise(F.array().cast("array<int>")),
            lambda n: F.element_at(
                F.element_at("shards_of", n),
                (F.floor(uniform("_u", n, seed=seed + 1) * F.size(F.element_at("shards_of", n))) + 1).cast("int"),
            ),
        ))
    )
    return drawn.select(*[F.col("row").getField(c).alias(c) for c in columns], "size", "source_size", "target", "draws")


def mixed_documents(docs: DataFrame, shards: int = 16, seed: int = 0, **options) -> DataFrame:
    """The mixture itself: each document as often as it is drawn, with the columns of ``docs``.

    Each shard is in random order.  It is written in ranges of that order, as many as the
    number of documents calls for, so that large shards are the work of many tasks.
    """
    ranges = max(1, docs.count() // (shards * ROWS_PER_RANGE))
    drawn = with_draws(docs.select(F.struct("*").alias("document"), "source", "text", "doc_id"), shards=shards, seed=seed, **options)
    copies = drawn.select("document", "doc_id", F.posexplode("draws").alias("copy", "shard"))
    copies = copies.withColumn("order", uniform("shard", "doc_id", "copy", seed=seed + 2))
    ranged = copies.withColumn("range", F.floor(F.col("order") * ranges))
    return ranged.repartition("shard", "range").sortWithinPartitions("shard", "order").select("document.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of 150% of the corpus takes from each document, and into which shards."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return with_draws(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "source", "draws"
    )
