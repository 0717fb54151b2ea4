"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, where a cosine bound is a distance bound, epsilon.
They are sorted by the cells of a grid, epsilon wide, on their leading principal
dimensions.  The sorted sequence is cut into blocks.  Only blocks whose bounds on those
dimensions come within epsilon are joined, by halving both sequences again and again and
skipping halves that are too far apart.  Pairs that remain are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.components import components
from clickwise.llm.running import uniform
from clickwise.llm.tables import read_corpus_table, saved

BLOCK_ROWS, LEAF_ROWS = 1024, 64
GRID_DIMENSIONS = 6
NAMES = ["block", "label", "low", "high", "nodes", "copies", "vectors"]


def principal_dimensions(vectors: DataFrame, most_rows: int = 10_000) -> np.ndarray:
    """The leading principal directions, as columns, from at most ``most_rows`` vectors chosen by hash.

    They only decide how well the grid separates vectors, never which pairs link.
    """
    sample = vectors.orderBy(uniform("node"), "node").select("embedding").limit(most_rows).collect()
    lengths = {len(r.embedding) for r in sample}
    rows = np.array([r.embedding for r in sample if len(r.embedding) == max(lengths)], np.float64)
    if not len(rows):
        return np.zeros((0, 0))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.linalg.svd(rows.T @ rows)[0][:, :GRID_DIMENSIONS]


def _gap(a: np.ndarray, b: np.ndarray) -> float:
    """Least squared distance between the bounds of two sequences of grid coordinates."""
    apart = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(apart @ apart)


def join_sequences(a: np.ndarray, b: np.ndarray, a_grid: np.ndarray, b_grid: np.ndarray, least_cosine: float, hits: np.ndarray) -> None:
    """Mark in ``hits`` the pairs of two sequences of unit vectors whose cosine is at least the bound."""
    if _gap(a_grid, b_grid) > 2 - 2 * least_cosine + 1e-9:
        return
    if len(a) <= LEAF_ROWS and len(b) <= LEAF_ROWS:
        hits[:] = a @ b.T >= least_cosine
        return
    a_parts, b_parts = ([slice(0, len(x) // 2), slice(len(x) // 2, None)] if len(x) > LEAF_ROWS else [slice(None)] for x in (a, b))
    for i in a_parts:
        for j in b_parts:
            join_sequences(a[i], b[j], a_grid[i], b_grid[j], least_cosine, hits[i, j])


def least_reachable(hits: np.ndarray, a_nodes: np.ndarray, b_nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least node that each row and column with a hit reaches over hits."""
    far = np.iinfo(np.int64).max
    a, b = a_nodes.copy(), b_nodes.copy()
    while True:
        new_b = np.minimum(b, np.where(hits, a[:, None], far).min(axis=0, initial=far))
        new_a = np.minimum(a, np.where(hits, new_b[None, :], far).min(axis=1, initial=far))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """For every vector the number of others with its label and at least that cosine, and its component.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors without a label or an
    id, of length zero, or with NULL or non-finite components link with nothing.  Nor do
    vectors with different numbers of components.  Equal vectors are compared once and
    counted as often as they occur.
    """
    # Only vectors with an id, one label and one number of components can link; ``label`` stands for all that.
    alike = F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.xxhash64("label", F.size("embedding")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), alike.alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & finite)
    distinct = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct_vectors")
    longest = distinct.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = distinct.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("embedding"))))
    axes = vectors.sparkSession.sparkContext.broadcast(principal_dimensions(filled))
    width = (2 - 2 * least_cosine) ** 0.5

    def unit_rows(batch: pa.RecordBatch, column: int) -> np.ndarray:
        rows = np.array(batch.column(column).to_pylist(), np.float64)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.floor(unit_rows(batch, 1) @ axes.value / width).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))], [*batch.schema.names, "cell"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist())
            starts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)] if len(labels) else [0]
            for begin, end in zip(starts, starts[1:]):
                for at in range(begin, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    rows = unit_rows(part, 1)
                    grid, nodes, copies = rows @ axes.value, part.column(2).to_numpy(), part.column(3).to_numpy()
                    yield pa.RecordBatch.from_pylist([dict(zip(NAMES, (
                        int(nodes[0]), int(labels[at]), grid.min(axis=0).tolist(), grid.max(axis=0).tolist(),
                        nodes.tobytes(), copies.tobytes(), rows.tobytes(),
                    )))], schema)

    schema = pa.schema(list(zip(NAMES, [pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 2, *[pa.binary()] * 3])))
    table = "block long, label long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"
    gridded = filled.select("label", "embedding", "node", "copies").mapInArrow(cells, "label long, embedding array<double>, node long, copies long, cell array<long>")
    ordered = gridded.repartitionByRange("label", "cell", "node").sortWithinPartitions("label", "cell", "node")
    cut = saved(ordered.mapInArrow(blocks, table), "vector_blocks")

    bounds = cut.select("block", "label", "low", "high")
    a, b = (bounds.select(*[F.col(c).alias(f"{c}_{x}") for c in bounds.columns]) for x in "ab")
    apart = F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
        lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2.0)),
    )
    near = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x) <= width ** 2 + 1e-9
    pairs = saved(a.join(b, (F.col("label_a") == F.col("label_b")) & (F.col("block_a") <= F.col("block_b")) & near).select("block_a", "block_b"), "vector_block_pairs")
    sides = [cut.select(*[F.col(c).alias(f"{c}_{x}") for c in ("block", "nodes", "copies", "vectors")]) for x in "ab"]
    joined = pairs.join(sides[0], "block_a").join(sides[1], "block_b").select(
        "block_a", "block_b", "nodes_a", "copies_a", "vectors_a", "nodes_b", "copies_b", "vectors_b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, other, *data = (column[row].as_py() for column in batch.columns)
                (a_nodes, a_copies, a), (b_nodes, b_copies, b) = (
                    (np.frombuffer(n, np.int64), np.frombuffer(c, np.int64), np.frombuffer(v, np.float64).reshape(len(n) // 8, -1))
                    for n, c, v in (data[:3], data[3:])
                )
                hits = np.zeros((len(a), len(b)), bool)
                join_sequences(a, b, a @ axes.value, b @ axes.value, least_cosine, hits)
                if one == other:
                    np.fill_diagonal(hits, False)
                a_least, b_least = least_reachable(hits, a_nodes, b_nodes)
                sides = [(a_nodes, hits @ b_copies, a_least)] + ([(b_nodes, a_copies @ hits, b_least)] if one != other else [])
                for nodes, links, least in sides:
                    some = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (nodes, links, least)], ["node", "links", "least"])

    found = saved(joined.mapInArrow(compare, "node long, links long, least long"), "vector_links")
    reached = saved(components(found.select(F.col("node").alias("a"), F.col("least").alias("b"))), "vector_components")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(counted, "node", "left").join(reached, "node", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components among all embeddings of a folder of tables."""
    return linked_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
