"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Everything is exact integer arithmetic, so the codebooks don't depend on how rows are
partitioned.  The distances of every part to a few fixed pivots are computed once and
saved with it.  In each round, only the pivots' distances to the new entries are needed
for a lower bound on every part's distance to every entry (triangle inequality).
Entries are tried in the order of their bounds, until the bound exceeds the best exact
distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.tables import read_corpus_table, saved

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
#: A component x becomes floor(SCALE * x).
SCALE = 4096
#: Components beyond this count as not finite: squared distances of parts then fit 64 bits.
LARGEST = float(1 << 15)
#: Relative error that saved distances may have.
SLACK = 1e-6


@dataclass(frozen=True)
class Codebooks:
    """Integer ``entries`` and ``pivots`` by part, entry or pivot, and position within the part."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components in decimal, commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part (ties to the lower number) and its squared distance.

        ``parts`` has components by row, part and position, ``to_pivots`` distances by
        row, part and pivot.
        """
        codes = np.zeros(parts.shape[:2], np.int64)
        errors = np.zeros(parts.shape[:2], np.int64)
        for p, (entries, pivots) in enumerate(zip(self.entries, self.pivots)):
            codes[:, p], errors[:, p] = _nearest(parts[:, p], to_pivots[:, p], entries, distances(entries, pivots))
        return codes, errors


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance between rows of ``a`` and ``b``, exactly."""
    gap = a - b
    return (gap * gap).sum(axis=-1)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squares(rows[..., None, :], pivots).astype(np.float64))


def _nearest(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    least = np.zeros((len(rows), len(entries)))
    for row_pivot, entry_pivot in zip(to_pivots.T.astype(np.float64), entry_pivots.T):
        gap = np.abs(row_pivot[:, None] - entry_pivot) - SLACK * (row_pivot[:, None] + entry_pivot)
        np.maximum(least, gap, out=least)
    order = np.argsort(least, axis=1)
    code = order[:, 0].copy()
    best = squares(rows, entries[code])
    left = np.arange(len(rows))
    for turn in range(1, len(entries)):
        tried = order[left, turn]
        near = least[left, tried] <= np.sqrt(best[left].astype(np.float64)) * (1 + SLACK)
        left, tried = left[near], tried[near]
        if not len(left):
            break
        found = squares(rows[left], entries[tried])
        better = (found < best[left]) | (found == best[left]) & (tried < code[left])
        best[left[better]], code[left[better]] = found[better], tried[better]
    return code, best


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Of each part's first entries, those that are farthest from the ones chosen before."""
    chosen = []
    for part in entries:
        picked, total = [0], distances(part, part[:1])[:, 0]
        while len(picked) < min(PIVOTS, len(part)):
            total[picked] = -1.0
            picked.append(int(total.argmax()))
            total = total + distances(part, part[picked[-1:]])[:, 0]
        chosen.append(part[picked])
    return np.stack(chosen)


def _valid(vector: str) -> Column:
    def bounded(x):
        return F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)) & ~F.isnan(x)

    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, bounded), F.lit(False))


def _cut(flat: np.ndarray, width: int) -> np.ndarray:
    """Components by row, part and position; a last part that would be shorter is filled with zeros."""
    rows = flat.reshape(-1, width)
    return np.pad(rows, ((0, 0), (0, -width % PARTS))).reshape(len(rows), PARTS, -(-width // PARTS))


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _arrays(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.size // max(1, len(matrix)))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _with_pivot_distances(whole: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """Save every vector's integer components and the distances of its parts to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _cut(_flat(batch.column("whole")), width)
            near = distances(parts, pivots).astype(np.float32).reshape(len(parts), -1)
            yield batch.append_column("to_pivots", _arrays(near))

    schema = ", ".join(f"{name} {kind}" for name, kind in whole.dtypes)
    return saved(whole.mapInArrow(measure, f"{schema}, to_pivots array<float>"), "vector_parts")


def _parts(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    parts = _cut(_flat(batch.column("whole")), width)
    return parts, _flat(batch.column("to_pivots")).reshape(len(parts), PARTS, -1)


def _moved(measured: DataFrame, books: Codebooks, width: int) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts that are nearest to it.

    Tasks add up their own rows first, so the number of rows that are shuffled depends on
    the number of tasks alone, and the driver gets one number for each component.
    """
    shape = (*books.entries.shape[:2], books.entries.shape[2] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            parts, to_pivots = _parts(batch, width)
            codes, _ = books.nearest(parts, to_pivots)
            for p in range(PARTS):
                np.add.at(sums[p, :, :-1], codes[:, p], parts[:, p])
                sums[p, :, -1] += np.bincount(codes[:, p], minlength=shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    sums = np.zeros(shape, np.int64)
    for place, value in measured.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value")).collect():
        sums.flat[place] = value
    used = sums[..., -1] > 0
    entries = books.entries.copy()
    entries[used] = sums[..., :-1][used] // sums[..., -1:][used]
    return entries


def vector_codes(vectors: DataFrame, vec_id: str, vector: str, group: str) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks fitted to them.

    The codes have the columns ``vec_id``, ``group``, ``code`` (the number of each part's
    entry as two hex digits) and ``error`` (squared distances summed over parts); other
    columns of the input play no part.  Vectors that are NULL or empty, or hold NULL, NaN or numbers
    beyond ±32,768, have no row.  Neither have those whose length differs from that of the
    vector with the smallest id.  Repeated rows count, and are returned, each time.  If
    fewer than 16 vectors are left, codebooks have that many entries; without any, there
    are none.  Codebooks start from the vectors with the smallest ids (NULL last, ties by
    components), and are fitted to all.
    """
    whole = vectors.where(_valid(vector) & (F.size(vector) > 0)).select(
        F.col(vec_id).alias("vec_id"),
        F.col(group).alias("group"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("whole"),
    )
    order = [F.col("vec_id").asc_nulls_last(), F.col("whole")]
    first = whole.orderBy(*order).select("whole").first()
    if first is None:
        return whole.select("vec_id", "group", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    width = len(first.whole)
    whole = whole.where(F.size("whole") == width)
    start = np.array([r.whole for r in whole.orderBy(*order).select("whole").limit(ENTRIES).collect()], np.int64)
    entries = _cut(start.ravel(), width).transpose(1, 0, 2).copy()
    books = Codebooks(entries, choose_pivots(entries))
    measured = _with_pivot_distances(whole, books.pivots, width)
    for _ in range(ROUNDS):
        moved = _moved(measured, books, width)
        if (moved == books.entries).all():
            break  # further rounds would change nothing
        books = Codebooks(moved, books.pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = books.nearest(*_parts(batch, width))
            digits = codes.astype(np.uint8).tobytes().hex()
            texts = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            columns = [batch.column("vec_id"), batch.column("group"), pa.array(texts, pa.string()), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "group", "code", "error"])

    kinds = dict(measured.dtypes)
    return measured.mapInArrow(encode, f"vec_id {kinds['vec_id']}, group {kinds['group']}, code string, error long"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, the error of each and of all with its label, and a digest of the codebooks.

    The labels' sums are saved first, so that Spark broadcasts them only if they are small.
    """
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    codes, books = vector_codes(embeddings, "vec_id", "embedding", "label")
    codes = saved(codes, "vector_codes")
    sums = saved(codes.groupBy(F.col("group").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(sums, F.col("group").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256")
    )
