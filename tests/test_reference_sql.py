"""Every report job against its DuckDB reference SQL, on the regular and the odd tables."""

import pytest

from clickwise.plans import reports
from clickwise.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {name: duck(data_dir(name)) for name in SETS}


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, connections, name, data_set):
    job = getattr(reports, name)
    df = job(spark, data_dir(data_set))
    expected = duck_rows(connections[data_set], REFERENCE_SQL[name])
    assert list(df.columns) == [d[0] for d in connections[data_set].execute(REFERENCE_SQL[name]).description]
    assert_same_rows(spark_rows(df), expected, context=f"{name}@{data_set}")
