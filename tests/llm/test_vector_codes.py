"""Vector codes against trying every entry, on made-up vectors."""

import hashlib
import random

import numpy as np
import pytest

from clickwise.llm.vector_codes import Codebooks, choose_pivots, distances, vector_codes

SCHEMA = "label int, vec_id long, v array<float>, whole string, code string"


def by_brute_force(rows):
    """Codes, errors and codebook digest, comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    parts = np.array([[int(np.floor(4096 * float(np.float32(x)))) for x in v] for _, v in rows]).reshape(len(rows), 8, -1)
    entries = parts[:16].transpose(1, 0, 2).copy()

    def assign():
        gaps = ((parts[:, :, None] - entries) ** 2).sum(-1)
        return gaps.argmin(2), gaps.min(2)

    for _ in range(6):
        codes, _ = assign()
        for p in range(8):
            for e in set(codes[:, p]):
                entries[p, e] = parts[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes, gaps = assign()
    digest = hashlib.sha256(",".join(str(x) for x in entries.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in row), int(g.sum())) for (i, _), row, g in zip(rows, codes, gaps)}, digest


def made_up_vectors(n, step):
    draw = random.Random(n)
    return [(i, [round(draw.gauss(0, 1) / step) * step for _ in range(24)]) for i in range(n)]


@pytest.mark.parametrize("n, step", [(600, 0.001), (300, 1.0), (5, 0.1)])
def test_equals_brute_force(spark, n, step):
    """A coarse step makes many parts equal and many distances tie."""
    rows = made_up_vectors(n, step)
    table = spark.createDataFrame([(i % 3, i, v, "x", "y") for i, v in rows], SCHEMA).repartition(5)
    codes, books = vector_codes(table, "vec_id", "v", "label")
    expected, digest = by_brute_force(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.digest() == digest


def test_bounds_never_exclude_the_nearest():
    draw = np.random.default_rng(1)
    entries = draw.integers(-9, 9, (8, 16, 3))
    entries[:, 3] = entries[:, 9]
    books = Codebooks(entries, choose_pivots(entries))
    parts = draw.integers(-9, 9, (2000, 8, 3))
    near = np.stack([distances(parts[:, p], books.pivots[p]) for p in range(8)], axis=1).astype(np.float32)
    codes, errors = books.nearest(parts, near)
    gaps = ((parts[:, :, None] - entries) ** 2).sum(-1)
    assert (codes == gaps.argmin(2)).all() and (errors == gaps.min(2)).all()


def test_odd_vectors(spark):
    good = [(1, 2, [0.5] * 8), (None, 3, [-0.5] * 8), (1, 3, [-0.5] * 8), (2, None, [1.0] * 8)]
    bad = [(1, 9, None), (1, 9, []), (1, 9, [None] * 8), (1, 9, [float("nan")] * 8), (1, 9, [float("inf")] * 8), (1, 9, [1e9] * 8), (1, 9, [1.0] * 7)]
    table = spark.createDataFrame([(*r, None, None) for r in good + bad], SCHEMA)
    codes, books = vector_codes(table, "vec_id", "v", "label")
    assert sorted((r.group or 0, r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 3, 0), (1, 2, 0), (1, 3, 0), (2, 0, 0)]
    assert books.entries.shape == (8, 4, 1)
    codes, books = vector_codes(table.where("vec_id = 9 and size(v) <> 7"), "vec_id", "v", "label")
    assert codes.columns == ["vec_id", "group", "code", "error"] and codes.count() == 0 and books is None
