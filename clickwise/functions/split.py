"""Deterministic seeded splits keyed on row identity.

``randomSplit`` depends on partitioning and row order, so reruns on another
cluster layout can move rows between parts.  Here a row's position in [0, 1) is
the first 32 bits of ``md5("<seed>:<key>")`` divided by 2^32: a pure function of
seed and key, equal on rerun, under any partitioning and in any engine with
md5.  All rows sharing a key land in the same part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(seed: int, *keys: Column | str) -> Column:
    """Uniform value in [0, 1) from md5 of ``seed:key1:key2...``."""
    parts: list[Column] = [F.lit(str(seed))]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    digest = F.md5(F.concat_ws(":", *parts))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return top32 / F.lit(4294967296.0)


def assign_part(
    df: DataFrame,
    weights: Sequence[float],
    names: Sequence[str],
    seed: int = 42,
    key: Sequence[str] | str = (),
    part_col: str = "part",
) -> DataFrame:
    """Add ``part_col`` naming each row's part; weights are normalised to sum to 1.

    ``key`` names the columns that identify a row (or a group of rows to keep
    together); without a key every column is used.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    if any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative")
    keys = [key] if isinstance(key, str) else list(key) or list(df.columns)
    total = float(sum(weights))
    u = unit_hash(seed, *keys)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(part_col, expr)
