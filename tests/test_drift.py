"""Feature drift against brute force, on made-up values."""

import random

import pytest

from clickwise.functions.ranges import running_totals
from clickwise.operators.drift import CTR_FEATURE_DRIFT_SQL, feature_drift
from clickwise.plans import jobs
from tests.compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def table(spark, *columns):
    names = ["a", "b", "c"][:len(columns)]
    return spark.createDataFrame(list(zip(*columns)), ", ".join(f"{n} double" for n in names))


def drifts(df):
    return {r.feature: r.drift for r in df.collect()}


@pytest.mark.parametrize("ranges", [1, 7, None])
def test_equals_brute_force_and_is_symmetric(spark, ranges):
    draw = random.Random(3)
    left = [[draw.choice([None, draw.randint(-5, 5), draw.gauss(0, 3)]) for _ in range(400)] for _ in range(2)]
    right = [[draw.choice([0, 0, draw.gauss(1, 4)]) for _ in range(150)] for _ in range(2)]
    left = [[v if v is None else float(v) for v in c] for c in left]
    right = [[float(v) for v in c] for c in right]

    def brute(a, b):
        a, b = [v for v in a if v is not None], [v for v in b if v is not None]
        return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})

    expected = {name: brute(a, b) for name, a, b in zip("ab", left, right)}
    x, y = table(spark, *left), table(spark, *right)
    assert drifts(feature_drift(x, y, ["a", "b"], ranges)) == expected == drifts(feature_drift(y, x, ["a", "b"], ranges))


def test_equal_apart_and_missing(spark):
    """a: the same shares from tables of different size; b: no overlap; c: no values on one side."""
    x = table(spark, [1.0, 1.0, 2.0], [1.0, 2.0, 3.0], [None, None, None])
    y = table(spark, [1.0, 1.0, 2.0] * 5, [4.0] * 15, [1.0] * 15)
    rows = {r.feature: tuple(r)[1:] for r in feature_drift(x, y, ["a", "b", "c"]).collect()}
    assert rows["a"] == (3, 15, pytest.approx(4 / 3), pytest.approx(4 / 3), 0.0)
    assert rows["b"] == (3, 15, 2.0, 4.0, 1.0)
    assert rows["c"] == (0, 15, None, 1.0, None)
    nothing = feature_drift(x.where("false"), y.where("false"), ["a", "b"]).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0, None, None, None)] * 2


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_drift_of_the_log(spark, data_set):
    found = jobs.ctr_feature_drift_job(spark, data_dir(data_set))
    assert_same_rows(spark_rows(found), duck_rows(duck(data_dir(data_set)), CTR_FEATURE_DRIFT_SQL))


def test_running_totals_cross_ranges(spark):
    rows = spark.range(1000).selectExpr("id % 2 as side", "id as place", "1 as n")
    found = running_totals(rows, ["side"], "place", ["n"], ranges=9).collect()
    assert len(found) == 1000 and all(r.n == r.place // 2 + 1 for r in found)
