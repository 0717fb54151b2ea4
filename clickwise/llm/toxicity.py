"""Toxicity by maximum-scoring segments of word log-odds.

Labelled documents say how much likelier a word, or any word with a certain beginning,
is in toxic text than elsewhere; Dirichlet priors pull rare ones towards no difference.
In a text, such words score their log-odds and all others cost a little.  A linear scan
finds every maximal segment.  Extreme-value theory gives the chance that a clean text of
that length has a segment as good, and Bayes' rule turns the chances into one score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.pretokens import PieceCache, stretches
from clickwise.llm.running import uniform
from clickwise.llm.tables import new_columns, read_corpus_table, saved, whole_text
from clickwise.llm.workers import release

LETTERS = re.compile(r"[^\W\d_]+")
#: Values that are tried for the K of extreme-value theory.
RATES = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0)
#: Difference in log likelihood that is still chance at the usual level of 95%.
ALIKE = 1.92
#: Lengths of word beginnings that are learned, so that inflected forms count together.
STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """``stems`` are beginnings of words and ``words`` whole ones, with their log-odds;
    ``base`` is the share of toxic documents and ``rate`` the K of extreme-value theory."""

    stems: dict[str, float]
    words: dict[str, float]
    base: float
    rate: float = 0.3
    cost: float = 0.02

    def word_score(self, word: str) -> float:
        found = [self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word))]
        return max(found)


def maximal_segments(gains: Iterable[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a sequence in which the given
    positions gain and all others lose ``cost``.  Time is linear in the number of gains."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest lower start
    total, seen = 0.0, 0
    for at, gain in gains:
        total -= cost * (at - seen)
        first, low, total, seen = at, total, total + gain, at + 1
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= low:
                near = found[near][4]
            if near < 0 or found[near][3] >= total:
                found.append((first, at, low, total, near))
                break
            first, _, low, _, link = found[near]
            del found[near:]
            near = link
    return [(first, last, high - low) for first, last, low, high, _ in found]


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.scores = model, PieceCache(model.word_score)

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words of a text and its maximal toxic segments."""
        gains, n = [], 0
        for part in stretches(text):
            scores = list(map(self.scores.__getitem__, LETTERS.findall(part.lower())))
            if any(scores):
                gains += [(n + i, score) for i, score in enumerate(scores) if score > 0]
            n += len(scores)
        return n, maximal_segments(gains, self.model.cost)

    def score(self, text: str) -> float:
        """Probability that a text is toxic; without any toxic word, the share of toxic documents at most."""
        return self.probability(*self.segments(text), self.model.rate)

    def probability(self, n: int, segments: list[tuple[int, int, float]], rate: float) -> float:
        """The same for a text of ``n`` words with these segments, under another ``rate``."""
        chance = 0.0
        for *_, score in segments:
            expected = rate * n * math.exp(-min(score, 500.0))
            chance += min(0.0, math.log(-math.expm1(-expected) or 1e-300))
        clean = (1 - self.model.base) * math.exp(max(chance, -600.0))
        return self.model.base / (self.model.base + clean)


def _log_odds(counts: DataFrame, base: float, strength: float, errors: float) -> DataFrame:
    """``odds``: how much a word raises a document's log-odds of being toxic, less some standard errors.

    Words that do not make a document toxic rather than not are left out: however sure
    their effect is in a large sample, it comes from what toxic documents are about or how
    long they are.
    """
    toxic = F.col("toxic") + F.lit(strength * base)
    clean = F.col("clean") + F.lit(strength * (1 - base))
    sure = F.log(toxic / clean) - errors * F.sqrt(1 / toxic + 1 / clean)
    return counts.withColumn("sure", sure).where("sure >= 0").withColumn("odds", F.col("sure") - math.log(base / (1 - base)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, strength: float = 2.0, errors: float = 1.64, seed: int = 0
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts they belong to.

    At most ``most_rows`` labelled rows are used, chosen by hash of their id; that bounds
    the join and the model, which only keeps words seen in several toxic documents.
    Labels that are NULL or whose document is missing say nothing.  A word counts once for
    each word that it follows, so passages that many documents share count once.

    The ``rate`` is one of ``RATES`` that predicts half of these rows best after learning
    the words from the other half.  The words of the model come from all of them.
    """
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    sample = usable.orderBy(uniform("doc_id", seed=seed), "doc_id").limit(most_rows)
    half = (uniform("doc_id", seed=seed + 1) < 0.5).alias("half")
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", half, "text"), "labelled_texts")
    learned = _fit_words(texts.where("half"), strength, errors)
    return replace(_fit_words(texts, strength, errors), rate=_best_rate(texts.where("not half"), learned))


def _best_rate(texts: DataFrame, model: ToxicityModel) -> float:
    """The highest rate, which flags fewest texts, that predicts labelled texts about as well as any.

    Log losses less than ``ALIKE`` apart don't tell rates apart.  Without labelled texts it is the usual rate.
    """
    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, sums = Scorer(model), [0.0] * len(RATES)
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                found = scorer.segments(text.as_py() or "")
                for i, rate in enumerate(RATES):
                    chance = scorer.probability(*found, rate)
                    sums[i] -= math.log(max(chance if toxic else 1 - chance, 1e-6))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(RATES)), pa.int32()), pa.array(sums)], ["place", "loss"])

    found = texts.mapInArrow(losses, "place int, loss double").groupBy("place").agg(F.sum("loss").alias("loss")).collect()
    least = min((r.loss for r in found), default=0.0)
    return RATES[max(r.place for r in found if r.loss <= least + ALIKE)] if least else ToxicityModel.rate


def _fit_words(labelled: DataFrame, strength: float, errors: float) -> ToxicityModel:
    words = F.regexp_extract_all(F.lower(whole_text()), F.lit(r"(\p{L}+)"), 1)
    texts = labelled.select("toxic", words.alias("words"))
    pairs = F.transform("words", lambda word, i: F.struct(word.alias("word"), F.get("words", i - 1).alias("before")))
    contexts = texts.select("toxic", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.avg("toxic").alias("toxic"))
    counts = saved(
        contexts.groupBy("pair.word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")), "word_counts"
    )
    share = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    base = ((share.toxic or 0) + 1) / ((share.toxic or 0) + (share.clean or 0) + 10)
    stems = (
        counts.where(F.length("word") >= STEM_LENGTHS.start)
        .select("toxic", "clean", F.explode(F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS])).alias("word"))
        .where("word is not null").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    kept = [{r.word: r.odds for r in _log_odds(c, base, strength, errors).select("word", "odds").toLocalIterator()} for c in (stems, counts)]
    return ToxicityModel(stems=kept[0], words=kept[1], base=base)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add each whole text's score, 0 to 1.  NULL and empty texts get the share of toxic documents."""
    new_columns(docs, into)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pa.array((scorer.score(text.as_py()) for text in texts), pa.float64())

    return docs.withColumn(into, score(whole_text(text)))


def held_out() -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model fitted on the labels that are not held out."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out())
    return with_toxicity(docs, fit_toxicity(docs, labels), into="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
