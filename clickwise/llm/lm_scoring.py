"""Cross-entropy difference of documents between a target and a background language model.

Both are character 4-gram models with the same vocabulary and smoothing.  Their counts are
a table with a row for every gram and context of the corpus.  A document's score is its
mean loss per character under the target model less that under the background model: the
lower, the more it is like the target.  A document that trained one of the models is
scored as if it hadn't, or its own text would speak for its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clickwise.llm.shingles import mixed
from clickwise.llm.tables import new_columns, read_corpus_table, saved, whole_text

ORDER = 4
STRETCH = 1 << 20
#: Added to the counts of grams and of contexts.
SMOOTHING = (0.01, 1.0)
#: Bytes of text that look up their grams together.
TOGETHER = 1 << 23


def grams_and_contexts(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit numbers of each character's gram and of the characters before it, in stretches of the text."""
    padded = "\n" * (ORDER - 1) + text
    for start in range(0, len(text), STRETCH):
        codes = np.frombuffer(padded[start:start + STRETCH + ORDER - 1].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        n = len(codes) - ORDER + 1
        before = np.zeros(n, np.uint64)
        for i in range(ORDER - 1):
            before = before << np.uint64(21) | codes[i:i + n]
        before = mixed(before + np.uint64(1))
        yield mixed(before + codes[ORDER - 1:]).view(np.int64), before.view(np.int64)


def _distinct(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' grams (0) and contexts (1), each once, with their counts."""
    parts = [pair for text in texts for pair in grams_and_contexts(text)]
    for kind, found in enumerate(zip(*parts)):
        yield kind, *np.unique(np.concatenate(found), return_counts=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            for target in (False, True):
                texts = [text.as_py() for good, text in zip(part.column(0).to_pylist(), part.column(1)) if good == target]
                for kind, entries, counts in _distinct(texts):
                    columns = [entries, np.full(len(entries), kind, np.int32), counts * (not target), counts * target]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "kind", "background", "target"])


@dataclass(frozen=True)
class Models:
    """``counts`` has a row for every ``entry`` of a ``kind`` (0 for grams, 1 for contexts) with
    its number in the ``background`` and in the ``target``; ``scales`` bring both to equal size."""

    counts: DataFrame
    scales: tuple[float, float]


def fit_models(docs: DataFrame, target: Column) -> Models:
    """Count the grams and contexts of both models.

    Documents for which ``target`` is true train the target model, all others the
    background model.  Counts are scaled to equal size before smoothing, so neither model
    is smoother for having seen more.
    """
    texts = docs.select(F.coalesce(target, F.lit(False)), whole_text())
    counted = texts.mapInArrow(_count, "entry long, kind int, background long, target long")
    counts = saved(counted.groupBy("entry", "kind").agg(F.sum("background").alias("background"), F.sum("target").alias("target")), "gram_counts")
    sizes = [size or 0 for size in counts.where("kind = 0").agg(F.sum("background"), F.sum("target")).first()]
    return Models(counts, tuple((min(sizes) or 1) / max(size, 1) for size in sizes))


def _in_groups(batches: Iterator[pa.RecordBatch], text: str, partition: int) -> Iterator[pa.RecordBatch]:
    """Number the documents' groups, each of about ``TOGETHER`` bytes of text, however many documents that is."""
    size = 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        yield batch.append_column("_group", pa.array((partition << 32) + ends // TOGETHER))
        size = int(ends[-1]) if len(ends) else size


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams and contexts of each group of documents, each once for the part of the group in a batch."""
    for batch in batches:
        groups = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        for start, end in zip(edges, edges[1:]):
            parts = [pair for text in batch.column(1)[start:end] for pair in grams_and_contexts(text.as_py())]
            for kind, found in enumerate(zip(*parts)):
                entries = np.unique(np.concatenate(found))
                columns = [np.full(len(entries), groups[start]), entries, np.full(len(entries), kind, np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_group", "entry", "kind"])


def with_losses(docs: DataFrame, models: Models, trained: Column | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``target_loss``, ``background_loss`` and their difference, ``score``.

    ``trained`` says which model a document trained: true for the target, false for the
    background, NULL for none, as for all documents if it isn't given.  The document's own
    counts are taken out of that model first.

    Losses are nats per character.  NULL and empty texts have no losses and score 0.
    Documents look up their grams in groups, so a frequent gram is joined once for each
    group and not for each document.
    """
    new_columns(docs, "n_tokens", "target_loss", "background_loss", "score", "_group", "_trained")
    names = docs.columns
    grouped = docs.withColumn("_trained", (F.lit(None) if trained is None else trained).cast("int"))
    schema = StructType([*grouped.schema.fields, StructField("_group", LongType())])
    grouped = saved(grouped.mapInArrow(lambda batches: _in_groups(batches, text, TaskContext.get().partitionId()), schema), "gram_groups")
    wanted = grouped.select("_group", whole_text(text)).mapInArrow(_look_up, "_group long, entry long, kind int")
    # Counts and labels grow with the corpus, so neither is sent whole to every executor.
    known = wanted.join(models.counts.hint("merge"), ["entry", "kind"]).select("_group", "entry", "kind", "background", "target")

    scales = np.array(models.scales)[:, None]

    def losses(rows: pa.Table, found: pa.Table) -> pa.Table:
        entries, kinds = found.column("entry").to_numpy(), found.column("kind").to_numpy()
        counts = np.stack([found.column(name).to_numpy() for name in ("background", "target")])
        tables = []
        for kind in range(len(SMOOTHING)):
            chosen = np.flatnonzero(kinds == kind)
            chosen = chosen[np.argsort(entries[chosen])]
            # The last place stands for what neither model has seen.
            tables.append((np.append(entries[chosen], 0), np.append(counts[:, chosen], np.zeros((2, 1), np.int64), axis=1)))

        results = []
        for value, own_model in zip(rows.column(text), rows.column("_trained").to_pylist()):
            n, sums = 0, np.zeros(2)
            for kind, wanted, own in _distinct([value.as_py() or ""]):
                keys, known = tables[kind]
                at = np.searchsorted(keys[:-1], wanted)
                at[keys[at] != wanted] = len(keys) - 1
                seen = known[:, at].astype(np.float64)
                if own_model is not None:
                    seen[own_model] -= own
                logs = np.log(seen * scales + SMOOTHING[kind])
                sums += (logs @ own) * (1 if kind else -1)
                n = int(own.sum())
            results.append((n, *(sums / n if n else (None, None))))
        columns = [pa.array(c, t) for c, t in zip(zip(*results), (pa.int64(), pa.float64(), pa.float64()))]
        return pa.Table.from_arrays([*rows.select(names).columns, *columns], [*names, "n_tokens", "background_loss", "target_loss"])

    added = [StructField("n_tokens", LongType()), StructField("background_loss", DoubleType()), StructField("target_loss", DoubleType())]
    scored = grouped.groupBy("_group").cogroup(known.groupBy("_group")).applyInArrow(losses, StructType([*docs.schema.fields, *added]))
    return scored.withColumn("score", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))


def document_domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document is like those labelled as good rather than like the rest of the corpus."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_corpus_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    docs = docs.join(good.hint("merge"), "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    return with_losses(docs, fit_models(docs, F.col("good")), F.col("good")).select("doc_id", "n_tokens", "target_loss", "background_loss", "score")
