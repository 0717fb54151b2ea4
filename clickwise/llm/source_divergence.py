"""How the sources of each language differ in the words they use.

Sources are compared over all words that a language keeps, but most sources lack most
words.  So each source walks only its own words.  Through an index from word to sources
it adds what the two differ by to one number for every other source.  Where one or both
of them lack a word, their difference follows from smoothing alone; those words are
never visited but settled in one sum.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import read_corpus_table, saved

#: A share of 1 is counted as SCALE parts; every kept word counts as if it occurred PRIOR times more.
SCALE, PRIOR = 1_000_000_000, 5
#: Documents of its language that a word must occur in.
LEAST_DOCS = 30
#: Words listed for a source at most.
TOP_TERMS = 50
#: Distinct words that a task holds before it hands their counts on.
HELD_TERMS = 500_000
#: Bytes of a text that are split into words at once.
STRETCH = 1 << 20
#: Numbers that a task holds for pairs of sources, and word-source pairs that it visits at once.
HELD_CELLS, VISITED = 4_000_000, 2_000_000

#: Bytes that are part of a word stay, with A-Z in lower case; the others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text - letters A-Z and characters beyond ASCII - a stretch at a time."""
    start = 0
    while len(text) - start > STRETCH:
        cut = start + STRETCH
        while cut < len(text) and _TERM_BYTES[text[cut]] != 32:
            cut += 1
        yield text[start:cut].translate(_TERM_BYTES).split(b" ")
        start = cut
    yield text[start:].translate(_TERM_BYTES).split(b" ")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, summed up within the task."""
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def handed_on():
        for (lang, source), (occurrences, documents) in counts.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                pa.array(list(occurrences.values()), pa.int64()),
                pa.array(map(documents.__getitem__, occurrences), pa.int64()),
            ], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text")):
            occurrences, documents = counts[lang, source]
            seen: set[bytes] = set()
            for terms in _terms(text.as_buffer().to_pybytes()):
                occurrences.update(terms)
                seen.update(terms)
            seen.discard(b"")
            documents.update(seen)
            del occurrences[b""]
        if sum(len(found) for found, _ in counts.values()) > HELD_TERMS:
            yield from handed_on()
    yield from handed_on()


def term_index(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Kept words with their sources: ``lang``, ``term``, ``n`` and ``sources`` (source and occurrences there).

    A row holds at most one entry for each source of the language, however often the word
    occurs.  Words are dealt out once: counts by source and by language share that shuffle.
    """
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + PRIOR) / (total + PRIOR * terms)), exactly at any size; 0 without kept words."""
    exact = (n + PRIOR).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    floor = F.call_function("div", exact, F.greatest(total + PRIOR * terms, F.lit(1)).cast("decimal(20,0)"))
    return F.when(terms > 0, floor + 1).otherwise(0)


def _groups(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Every language and source that occurs, numbered by both, with its totals over kept words.

    ``baseline`` is the share of a kept word that the source lacks.
    """
    totals = index.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    found = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    found = found.fillna(0, ["total", "own_terms", "terms", "lang_total"])
    found = found.withColumn("baseline", _share(F.lit(0), F.col("total"), F.col("terms")))
    return saved(found, "source_totals")


@dataclass(frozen=True)
class Peers:
    """The sources of one language, in order, with what their shares follow from."""

    numbers: dict[str, int]
    total: np.ndarray
    baseline: np.ndarray

    def shares(self, source: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The same as ``_share``, by long division, since n * SCALE may exceed 64 bits."""
        rest, share = n + PRIOR, np.zeros(len(n), np.int64)
        for _ in range(3):
            rest = rest * 1000
            share, rest = share * 1000 + rest // self.total[source], rest % self.total[source]
        return share + 1


def _overlaps(peers: Peers, source: np.ndarray, n: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """What some words make each of their sources differ from every source of the language.

    ``source`` and ``n`` list the words' sources; ``ends`` says where each word's list
    ends.  The whole difference of two sources is what each says about the other, plus the
    difference of their baselines for each word, less one word for each that either has.
    """
    share, base = peers.shares(source, n), peers.baseline
    begins = np.concatenate([[0], ends[:-1]])
    word = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    order = np.argsort(source, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
        me = source[own[0]]
        # As if every other source lacked all of these words:
        ranked = np.sort(share[own])
        below = np.concatenate([[0], np.cumsum(ranked)])
        at = np.searchsorted(ranked, base)
        sums = base * (2 * at - len(ranked)) + below[-1] - 2 * below[at]
        # Sources that do have one of them correct that, each pair once:
        first, size = begins[word[own]], ends[word[own]] - begins[word[own]]
        for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(np.cumsum(size) // VISITED)) + 1):
            last = np.cumsum(size[part])
            met = np.repeat(first[part] - last + size[part], size[part]) + np.arange(last[-1])
            mine = np.repeat(share[own[part]], size[part])
            later = source[met] > me
            met, mine = met[later], mine[later]
            other, theirs = source[met], share[met]
            np.add.at(sums, other, np.abs(mine - theirs) - np.abs(mine - base[other]) - np.abs(theirs - base[me]) + np.abs(base[me] - base[other]))
        yield int(me), sums


def _differences(index: DataFrame, peers: dict[str, Peers]) -> DataFrame:
    """``lang``, two sources (``low`` and ``high`` by number) and the difference that their own words make."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}

        def handed_on():
            for (lang, me), cells in sums.items():
                others = np.arange(len(cells))
                low, high = np.minimum(others, me), np.maximum(others, me)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(cells), pa.string()), pa.array(low), pa.array(high), pa.array(cells)], ["lang", "low", "high", "value"]
                )
            sums.clear()

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                here = peers[lang]
                lists = batch.column("sources").filter(pa.array(langs == lang))
                entries = lists.flatten()
                source = np.array([here.numbers[s] for s in entries.field("source").to_pylist()])
                n = entries.field("n").to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
                for me, cells in _overlaps(here, source, n, ends):
                    sums[lang, me] = sums.get((lang, me), 0) + cells
                    if len(sums) * len(cells) > HELD_CELLS:
                        yield from handed_on()
        yield from handed_on()

    parts = index.mapInArrow(scatter, "lang string, low long, high long, value long")
    return parts.where("low < high").groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))


def _pairs(index: DataFrame, groups: DataFrame) -> DataFrame:
    rows = groups.select("lang", "source", "total", "terms", "baseline").orderBy("lang", "source").collect()
    by_lang: dict[str, list] = defaultdict(list)
    for row in rows:
        by_lang[row.lang].append(row)
    peers = {
        lang: Peers({r.source: i for i, r in enumerate(found)}, np.array([r.total + PRIOR * r.terms for r in found]), np.array([r.baseline for r in found]))
        for lang, found in by_lang.items()
    }
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    numbered = groups.select("lang", "source", "own_terms", "terms", "baseline", number.alias("number"))
    a, b = numbered.alias("a"), numbered.alias("b")
    both = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.number") < F.col("b.number"))).select(
        "a.lang", F.col("a.number").cast("long").alias("low"), F.col("b.number").cast("long").alias("high"),
        F.col("a.source").alias("one"), F.col("b.source").alias("other"),
        (F.abs(F.col("a.baseline") - F.col("b.baseline")) * (F.col("a.terms") - F.col("a.own_terms") - F.col("b.own_terms"))).alias("lacking"),
    )
    value = F.col("lacking") + F.coalesce("value", F.lit(0))
    sides = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    return both.join(_differences(index, peers), ["lang", "low", "high"], "left").select("lang", value.alias("value"), F.inline(sides))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What tells each source of a language from the others, and from the language as a whole.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; NULL counts as the empty
    string in each, and other columns play no part.  A language keeps the words that occur
    in at least ``least_docs`` of its documents.  ``part`` is ``pair`` for rows that give a
    source's distance to another one (``item``): their shares' absolute differences, added
    up over all kept words.  It is ``term`` for the ``top_terms`` words that a source uses
    more than its language does.  ``rank`` goes by falling ``value``, ties by ``item``.  A
    source without kept words, or without any words, is compared like the rest; in a
    language that keeps no words, all distances are 0.  No documents give no rows.

    The task that plans the job holds a few numbers for each source, as every worker does;
    the result has a row for each pair of sources, so it outgrows them by far.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    index = saved(term_index(docs, least_docs), "term_index")
    groups = _groups(docs, index)
    uses = index.select("lang", F.col("term").alias("item"), F.col("n").alias("lang_n"), F.inline("sources"))
    uses = uses.join(groups, ["lang", "source"])
    value = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = uses.select("lang", "source", "item", value.alias("value")).where("value > 0")
    return _ranked(_pairs(index, groups), "pair").union(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of sources over all documents of a folder of tables."""
    return source_divergence(read_corpus_table(spark, tables_dir, "documents"))
