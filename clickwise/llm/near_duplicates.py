"""Documents whose word shingles overlap: an exact set-similarity join on token combinations.

Shingles have one order for the whole corpus, rare ones first.  Two similar sets must
share something in their prefixes in that order, and the rarer it is, the fewer pairs
meet by chance.  Rare shingles are indexed one by one.  Frequent ones would bring together
all documents with a common passage, so a prefix that reaches them is extended and indexes
combinations of two instead.  Candidates pass a bound on their overlap from parity bitmaps
and are then verified on the complete sets.

Only components are asked for, so a group of many near copies needs no pair for each two of
them.  Two rounds compare each document with a few random ones that it meets in the index,
and link the likeliest of those.  Then all pairs that are left between two components are
verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.components import components
from clickwise.llm.counting import sliced, total_counts
from clickwise.llm.shingles import Shingler, mixed
from clickwise.llm.tables import read_corpus_table, saved, whole_text

#: Shingles are counted in this many buckets, whatever the corpus's size.
BUCKETS = 1 << 18
#: Longs in a set's parity bitmap.
BITMAP_LONGS = 16
#: Pairs that look at least so similar are tried first, at most so many for a document and round.
LIKELY, TRIED = 0.76, 3
#: So many of a document's index entries are at hand to tell in which one it meets another first.
FIRST_ENTRIES = 8


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1)))


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of at least four times as many bits as shingles, whether an odd number of them falls there."""
    width = max(64 * BITMAP_LONGS, 1 << (4 * len(shingles)).bit_length())
    places = (shingles >> np.uint64(20)) & np.uint64(width - 1)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=width) & 1).astype(np.uint8), bitorder="little")


def _folded(bitmap: np.ndarray, length: int) -> np.ndarray:
    """The parity bitmap of the same set with only ``length`` bytes."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, length), axis=0)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size, hash and parity bitmaps; last, the partition's shingle counts by bucket."""
    shingler, seen, counts = Shingler(), set(), np.zeros(BUCKETS, np.int64)
    fields = ["doc_id", "n", "key", "bits", "wide", "slice", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary()]
    schema, ready = pa.schema(list(zip(fields, types))), []
    for doc_id, text in _rows(batches):
        shingles = shingler.distinct(text)
        key = xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)
        parity = _parity(shingles)
        bits = _folded(parity, 8 * BITMAP_LONGS).view(np.int64).tolist()
        ready.append((doc_id, len(shingles), key, bits, parity.tobytes(), None, None))
        if key not in seen:
            seen.add(key)
            np.add.at(counts, (shingles % np.uint64(BUCKETS)).astype(np.int64), 1)
        if len(ready) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], schema=schema)
            ready = []
    ready += [(None, None, None, None, None, *part) for part in sliced(counts)] if seen else []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], schema=schema)


def signatures(shingles: np.ndarray, counts: np.ndarray, frequent: float) -> np.ndarray:
    """Index entries of one set for a similarity of 0.75.

    A similar partner lacks ``len // 4`` shingles at most.  So with one more than that in
    the prefix, one is shared.  Of a group with k frequent shingles, k - 1 must be missing
    before no two are shared, so each group adds its size less one.  Groups must be the
    same for both partners: their number depends on the size's power of two, and a set
    whose partner can be in the next class is indexed in both.
    """
    n, need = len(shingles), len(shingles) // 4 + 1
    weight = counts[(shingles % np.uint64(BUCKETS)).astype(np.int64)]
    rare = shingles[weight <= frequent]
    rare = rare[np.argsort(weight[weight <= frequent], kind="stable")[:need]]
    if len(rare) == need or not n:
        return rare
    common = shingles[weight > frequent]
    common = common[np.lexsort((common, weight[weight > frequent]))]
    found, level = [rare], 1 << n.bit_length() - 1
    for size in (level, 2 * level) if 4 * n >= 3 * 2 * level else (level,):
        if size < 4:
            found.append(mixed(common + np.uint64(size)))
            continue
        groups: dict[int, list[int]] = {}
        have = len(rare)
        for shingle in common.tolist():
            group = groups.setdefault((shingle >> 24) % (size // 4), [])
            have += bool(group)
            group.append(shingle)
            if have >= need:
                break
        pairs = [pair for group in groups.values() for pair in combinations(sorted(group), 2)]
        both = np.array(pairs, np.uint64).reshape(-1, 2)
        found.append(mixed(mixed(both[:, 0] + np.uint64(size)) + both[:, 1]))
    return np.concatenate(found)


def _differing(a: str, b: str, longs: int) -> Column:
    """At least so many shingles are in only one of two sets, from their parity bitmaps."""
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(longs)])


def _may_link(longs: int = BITMAP_LONGS) -> Column:
    """Whether sets of sizes ``n_a`` and ``n_b`` can reach the threshold: 100 |both| >= 75 |either|."""
    total = F.col("n_a") + F.col("n_b")
    most = total - F.greatest(F.abs(F.col("n_a") - F.col("n_b")), _differing("bits_a", "bits_b", longs))
    return 100 * most >= 75 * (2 * total - most)


def _met_before() -> Column:
    """Whether two documents share an entry before ``entry_a``, as far as their first entries tell.

    It is false for the first entry that they share, so each pair is kept at least once.
    """
    firsts = [F.get("first_a", F.lit(i)) for i in range(FIRST_ENTRIES)]
    return F.coalesce(reduce(lambda x, y: x | y, [(first < F.col("entry_a")) & F.array_contains("first_b", first) for first in firsts]), F.lit(False))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that can reach the threshold by their wide bitmaps, and the similarity those let expect."""
    for batch in batches:
        keep, found = [], []
        for total, apart, a, b in zip(*(column.to_pylist() for column in batch.columns[2:])):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            length = min(len(a), len(b))
            odd = int(np.bitwise_count(_folded(a, length) ^ _folded(b, length)).sum())
            least = max(apart, odd)
            keep.append(100 * (total - least) >= 75 * (total + least))
            if keep[-1]:
                expected = -4 * length * log(1 - 2 * min(odd / (8 * length), 0.499))
                found.append((total - expected) / (total + expected))
        pairs = batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
        yield pa.RecordBatch.from_arrays([*pairs.columns, pa.array(found, pa.float64())], ["a", "b", "likeness"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on their complete sets."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * both >= 75 * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def similar_documents(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """For every row its number of shingles, and the smallest id that links of similarity 0.75 reach.

    ``docs`` has ``doc_id`` and ``text``.  NULL and empty texts have no shingles and link
    with nothing.  Rows that repeat an id count as one document.  Rows without an id link
    nothing; their component is that of documents with the same set, or else NULL.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", whole_text().alias("text"))
    described = saved(docs.mapInArrow(_describe, "doc_id long, n long, key long, bits array<long>, wide binary, slice int, counts binary"), "shingle_sets")
    rows = described.where("slice is null").select("doc_id", "n", "key", "bits", "wide")
    same_set = ["key", "n", F.col("bits")[0].alias("bits_0")]
    nodes = rows.where("n > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.first("bits").alias("bits"), F.first("wide").alias("wide")
    )
    members = saved(rows.select("doc_id", *same_set).join(nodes.drop("bits", "wide"), ["key", "n", "bits_0"], "left"), "shingle_members")
    info = saved(nodes.select("node", "n", "bits", "wide"), "shingle_nodes")

    counts = total_counts(described.where("slice is not null").select("slice", "counts"), BUCKETS)
    shared_counts = spark.sparkContext.broadcast(counts)
    mean = float(counts.mean())
    frequent = mean + 8 * mean ** 0.5 + 32

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen, found, size = Shingler(), set(), [], 0
        for doc_id, text in _rows(batches):
            shingles = shingler.distinct(text)
            if doc_id is None or (key := xxhash.xxh64_intdigest(shingles.tobytes())) in seen:
                continue
            seen.add(key)
            entries = np.unique(signatures(shingles, shared_counts.value, frequent))
            found.append((entries.view(np.int64), np.full(len(entries), doc_id)))
            size += len(entries)
            if size > 1 << 18:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["entry", "doc_id"])
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["entry", "doc_id"])

    beside = Window.partitionBy("entry").orderBy("doc_id")
    met = (
        docs.mapInArrow(index, "entry long, doc_id long")
        .select("*", F.lag("doc_id").over(beside).alias("before"), F.lead("doc_id").over(beside).alias("after"))
        .where("before <> doc_id or after <> doc_id").select("entry", "doc_id")
    )
    ids = members.where("node is not null").select("doc_id", "node").distinct()
    entries = saved(met.join(ids, "doc_id").select("entry", "node").distinct(), "shingle_index")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [shingler.distinct(text.as_py()).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that link, by their complete sets, which only the documents in them need."""
        needed = saved(pairs.select("a").union(pairs.select("b")).distinct(), "shingle_needed")
        texts = docs.join(needed, F.col("doc_id") == F.col("a"), "left_semi")
        whole = saved(texts.mapInArrow(sets, "node long, shingles binary"), "shingle_whole_sets")
        a, b = (whole.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        both = pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b")
        return saved(both.mapInArrow(_linked, "a long, b long"), "shingle_links")

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs that can link by their bitmaps, narrow ones first, and how similar they look."""
        for x in "ab":
            pairs = pairs.join(info.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")), x)
        close = pairs.where(_may_link()).select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), F.abs(F.col("n_a") - F.col("n_b")).alias("apart"))
        for x in "ab":
            close = close.join(info.select(F.col("node").alias(x), F.col("wide").alias(f"wide_{x}")), x)
        return close.select("a", "b", "total", "apart", "wide_a", "wide_b").mapInArrow(_compared, "a long, b long, likeness double")

    def still_open(labels: DataFrame) -> DataFrame:
        """Index entries where documents of several components meet."""
        placed = entries.join(labels, "node")
        several = placed.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
        return saved(placed.join(several.select("entry"), "entry"), "shingle_open")

    links = None
    met = entries.withColumn("component", F.col("node"))
    for turn in range(rounds):
        order = Window.partitionBy("entry").orderBy(F.xxhash64("node", F.pmod("entry", F.lit(8)), F.lit(turn)))
        pairs = (
            met.select(F.col("node").alias("a"), "component", F.lag("node").over(order).alias("b"), F.lag("component").over(order).alias("other"))
            .where("component <> other").select("a", "b").distinct()
        )
        likeliest = Window.partitionBy("a").orderBy(F.desc("likeness"), "b")
        likely = compared(pairs).where(F.col("likeness") >= LIKELY).withColumn("place", F.row_number().over(likeliest))
        new = verified(saved(likely.where(F.col("place") <= TRIED).select("a", "b"), "shingle_likely"))
        found = saved(components(links.union(new) if links else new), "shingle_components")
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = info.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        met = still_open(labels)

    half = BITMAP_LONGS // 2
    halved = F.array(*[F.col("bits")[i].bitwiseXOR(F.col("bits")[i + half]) for i in range(half)])
    # Near copies share hundreds of entries.  One is enough to compare them.
    firsts = met.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("entry")), 1, FIRST_ENTRIES).alias("first"))
    rest = met.join(info.select("node", "n", halved.alias("bits")).join(firsts, "node"), "node")
    a, b = (rest.select(*[F.col(c).alias(f"{c}_{x}") for c in ("entry", "component", "node", "n", "bits", "first")]) for x in "ab")
    across = (F.col("entry_a") == F.col("entry_b")) & (F.col("component_a") < F.col("component_b"))
    pairs = a.join(b, across & _may_link(half) & ~_met_before()).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    new = verified(saved(compared(pairs).select("a", "b"), "shingle_pairs"))
    labels = components(links.union(new))
    return members.join(labels, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id")
    )


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents of a folder of tables."""
    return similar_documents(read_corpus_table(spark, tables_dir, "documents"))
