"""Distributed exact percentiles against a sorted-list computation."""

import math
import random

import pytest

from clickwise.functions.quantiles import exact_percentiles, ranked_values


def interpolate(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("accuracy", [20, 10000])
def test_matches_sorted_interpolation(spark, accuracy):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        n = rnd.choice([1, 2, 3, 500, 2001])
        for _ in range(n):
            rows.append((g, rnd.choice([0.0, 1.0, 0.5, round(rnd.random(), 4), None])))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p0": 0.0, "p25": 0.25, "med": 0.5, "p95": 0.95, "p1": 1.0}
    got = {r.g: r for r in exact_percentiles(df, "v", probs, by=["g"], accuracy=accuracy, mean_col="m").collect()}
    for g in ["a", "b", None]:
        values = [v for gg, v in rows if gg == g and v is not None]
        if not values:
            assert g not in got
            continue
        assert got[g].n == len(values)
        assert got[g].m == pytest.approx(sum(values) / len(values))
        for name, p in probs.items():
            assert getattr(got[g], name) == pytest.approx(interpolate(values, p), abs=1e-12), (g, name)


def test_skewed_single_value_group(spark):
    rows = [(0.0,)] * 3000 + [(1.0,)] * 10 + [(0.25,)]
    df = spark.createDataFrame(rows, "v double")
    row = exact_percentiles(df, "v", {"med": 0.5, "p999": 0.999}, accuracy=50).first()
    values = [r[0] for r in rows]
    assert row.med == interpolate(values, 0.5)
    assert row.p999 == pytest.approx(interpolate(values, 0.999))


def test_global_percentile_needs_no_cartesian_product(spark):
    """Also where sizes are unknown and nothing is planned again at run time."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        result = exact_percentiles(spark.range(101).selectExpr("id as x"), "x", {"mid": 0.5})
        assert "CartesianProduct" not in result._jdf.queryExecution().executedPlan().toString()
        assert result.first().mid == 50.0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_band_that_misses_is_widened_step_by_step(spark):
    """A tiny margin makes the first steps miss the ranks; still no group is ranked as a whole."""
    draw = random.Random(11)
    values = [draw.gauss(0, 1) ** 3 for _ in range(20_000)]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "g int, v double")
    probs = {"low": 0.05, "mid": 0.5, "high": 0.9}
    settings = {"by": ["g"], "accuracy": 100, "margin": 0.001}
    sizes = [r["count"] for r in ranked_values(df, "v", probs, **settings).groupBy("g", "_name").count().collect()]
    assert len(sizes) == 6 and 20 < max(sizes) < 1_000
    for row in exact_percentiles(df, "v", probs, **settings).collect():
        for name, p in probs.items():
            assert row[name] == pytest.approx(interpolate(values[row.g::2], p), abs=1e-12)
