"""Exact percentiles without gathering a group into one task.

Spark's ``percentile``/``median`` keep every value of a group in one aggregation
buffer, so one large group (the whole table for a global median) ends up in a
single task.  ``exact_percentiles`` instead:

1. counts each distinct value per group (hash aggregation, ties collapse);
2. gets per group the row count ``n`` and, from the mergeable
   ``percentile_approx`` sketch, a ladder of values below and above each target
   rank, each step four times as far from it as the one before;
3. counts with one aggregation how many rows really lie below each step, and
   takes the closest steps that hold the target ranks between them.  A sketch
   that is off costs a wider band, never the group's full range, and the
   answer is always exact;
4. ranks only the values inside the band with a window partitioned by
   (group, percentile), offset by the count of values below the band;
5. interpolates linearly at position ``p * (n - 1)`` (0-based), i.e.
   ``v[k] + (v[k + 1] - v[k]) * (p * (n - 1) - k)``; a median of an even count
   is the mean of the two middle values.

Only the band (about ``6 / accuracy`` of a group's distinct values, if the sketch
keeps its bound) is ever sorted inside one task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


#: Steps on each side of a target rank.
STEPS = 6

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
    count_col: str = "n",
    mean_col: str | None = None,
    margin: float = 3.0,
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group.

    Returns one row per group that has a non-NULL value, with the group
    columns, ``count_col`` (number of non-NULL values), optionally ``mean_col``
    (their mean) and one double column per entry of ``probs`` (name ->
    probability in [0, 1]).  NULL values are skipped; NULL group keys form their
    own group.  The plan is one Spark SQL statement over ``df``, so it is
    analysed once however many steps it has.  ``margin`` is the distance of the
    first step from its rank, in units of the sketch's error bound.
    """
    return df.sparkSession.sql(_statement(value, probs, by, accuracy, count_col, mean_col, margin), src=df)


def ranked_values(df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = (), accuracy: int = 10000, margin: float = 3.0) -> DataFrame:
    """The values that ``exact_percentiles`` puts in order for each group and percentile (``_name``)."""
    return df.sparkSession.sql(_statement(value, probs, by, accuracy, "n", None, margin, "SELECT * FROM band"), src=df)


def _statement(
    value: str, probs: Mapping[str, float], by: Sequence[str], accuracy: int, count_col: str, mean_col: str | None,
    margin: float, select: str | None = None,
) -> str:
    by = list(by)
    names = list(probs)
    if not names:
        raise ValueError("probs must not be empty")
    for name, p in probs.items():
        if not _NAME.match(name):
            raise ValueError(f"percentile name {name!r} must be a plain identifier")
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {name}={p} is outside [0, 1]")
    keys = by if by else ["_all"]
    key_list = ", ".join(_ident(k) for k in keys)
    base_keys = ", ".join(_ident(k) for k in by) if by else "0 AS _all"

    def on(left: str, right: str) -> str:
        return " AND ".join(f"{left}.{_ident(k)} <=> {right}.{_ident(k)}" for k in keys)

    def dbl(x: float) -> str:
        return f"CAST({float(x)!r} AS DOUBLE)"

    # Without groups, the statistics are one row for each percentile: small enough to broadcast at any scale.
    beside_targets, beside_checks = ("", "") if by else ("/*+ BROADCAST(s) */", "/*+ BROADCAST(k) */")
    gaps = [margin / accuracy * 4**step for step in range(STEPS)]
    ladders = [[max(0.0, probs[n] - g) for g in reversed(gaps)] + [min(1.0, probs[n] + g) for g in gaps] for n in names]
    targets = ", ".join(
        f"named_struct('_name', '{name}', '_p', {dbl(probs[name])}, '_steps', slice(_q, {2 * STEPS * i + 1}, {2 * STEPS}))"
        for i, name in enumerate(names)
    )
    steps = range(2 * STEPS)
    below = ", ".join(f"sum(CASE WHEN _v < _steps[{i}] THEN _c ELSE 0 END)" for i in steps)
    outputs = ", ".join(
        f"max(CASE WHEN _name = '{name}' THEN _vlo + (_vhi - _vlo) * (_pos - CAST(_klo AS DOUBLE)) END) "
        f"AS {_ident(name)}"
        for name in names
    )
    mean_out = f", max(_mean) AS {_ident(mean_col)}" if mean_col else ""
    group_out = ", ".join(_ident(k) for k in by) + ", " if by else ""
    final = f"SELECT {group_out}max(_n) AS {_ident(count_col)}{mean_out}, {outputs} FROM picked GROUP BY {key_list}"
    return f"""
    WITH base AS (
      SELECT {base_keys}, CAST({_ident(value)} AS DOUBLE) AS _v
      FROM {{src}} WHERE {_ident(value)} IS NOT NULL),
    stats AS (
      SELECT {key_list}, count(1) AS _n, avg(_v) AS _mean,
             percentile_approx(_v, array({", ".join(dbl(x) for ladder in ladders for x in ladder)}), {int(accuracy)}) AS _q
      FROM base GROUP BY {key_list}),
    targets AS (
      SELECT {key_list}, _n, _mean, t._name, t._p, t._steps,
             t._p * CAST(_n - 1 AS DOUBLE) AS _pos,
             CAST(floor(t._p * CAST(_n - 1 AS DOUBLE)) AS BIGINT) AS _klo,
             CAST(ceil(t._p * CAST(_n - 1 AS DOUBLE)) AS BIGINT) AS _khi
      FROM stats LATERAL VIEW inline(array({targets})) t),
    hist AS (
      SELECT {key_list}, _v, count(1) AS _c FROM base GROUP BY {key_list}, _v),
    joined AS (
      SELECT {beside_targets} {", ".join(f"h.{_ident(k)}" for k in keys)}, h._v, h._c,
             s._name, s._n, s._mean, s._steps, s._pos, s._klo, s._khi
      FROM hist h JOIN targets s ON {on("h", "s")}),
    checks AS (
      -- How many rows lie below each step?  Every column of ``joined`` is
      -- read here, so both uses of it share one plan.
      SELECT {key_list}, _name, array({below}) AS _below,
             first(_n) AS _n, first(_mean) AS _mean, first(_steps) AS _steps,
             first(_pos) AS _pos, first(_klo) AS _klo, first(_khi) AS _khi
      FROM joined GROUP BY {key_list}, _name),
    bounds AS (
      -- The last step with no more rows below it than come before the lower
      -- rank, and the first one with the upper rank below it; NULL if none.
      SELECT *, array_max(filter(_below, b -> b <= _klo)) AS _base,
             array_max(filter(_steps, (x, i) -> _below[i] <= _klo)) AS _lo,
             array_min(filter(_steps, (x, i) -> _below[i] > _khi)) AS _hi
      FROM checks),
    band AS (
      SELECT {beside_checks} {", ".join(f"j.{_ident(k)}" for k in keys)}, j._name, j._v, j._c, k._n, k._mean,
             k._pos, k._klo, k._khi, coalesce(k._base, 0) AS _base
      FROM joined j JOIN bounds k ON {on("j", "k")} AND j._name = k._name
      WHERE (k._lo IS NULL OR j._v >= k._lo) AND (k._hi IS NULL OR j._v < k._hi)),
    ranked AS (
      SELECT *, _base + sum(_c) OVER (PARTITION BY {key_list}, _name ORDER BY _v
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum
      FROM band),
    picked AS (
      SELECT {key_list}, _name, first(_n) AS _n, first(_mean) AS _mean, first(_pos) AS _pos,
             first(_klo) AS _klo,
             max(CASE WHEN _cum - _c <= _klo AND _klo < _cum THEN _v END) AS _vlo,
             max(CASE WHEN _cum - _c <= _khi AND _khi < _cum THEN _v END) AS _vhi
      FROM ranked GROUP BY {key_list}, _name)
    {select or final}
    """


def one_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly one row holding ``columns`` of ``df``'s single row, NULLs if it is empty.

    Built as a union with one NULL row and a global ``max`` in one SQL
    statement, so no join or driver round trip is needed.
    """
    types = dict(df.dtypes)
    cols = ", ".join(_ident(c) for c in columns)
    nulls = ", ".join(f"CAST(NULL AS {types[c]}) AS {_ident(c)}" for c in columns)
    maxes = ", ".join(f"max({_ident(c)}) AS {_ident(c)}" for c in columns)
    return df.sparkSession.sql(
        f"SELECT {maxes} FROM (SELECT {cols} FROM {{src}} UNION ALL SELECT {nulls})", src=df
    )
