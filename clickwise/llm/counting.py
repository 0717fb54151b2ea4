"""Corpus-wide counts in a fixed number of buckets, added up in slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64


def sliced(counts: np.ndarray) -> list[tuple[int, bytes]]:
    """Numbered slices of a partition's counts."""
    return [(i, part.tobytes()) for i, part in enumerate(np.split(counts, SLICES))]


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[i] = total.get(i, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()])], ["slice", "counts"])


def total_counts(slices: DataFrame, size: int) -> np.ndarray:
    """Sum the partitions' slices (``slice``, ``counts``) on the executors; the driver gets ``size`` numbers."""
    added = slices.repartition("slice").mapInArrow(_add, "slice int, counts binary").orderBy("slice").collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in added]) if added else np.zeros(size, np.int64)
