"""Tables stored as folders, exact CSV round trips, and scoring of incomplete feature rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise.ml.regression import RECOMMENDED_LINEAR
from clickwise.operators.features import ad_features
from clickwise.functions.split import assign_part
from clickwise.plans import models, reports, streams
from clickwise.sources.files import _in_one_partition, csv_round_trip


def test_csv_keeps_every_string(spark):
    """Made-up strings with everything that CSV treats specially."""
    texts = [" Cash ", "", None, 'a "quoted" word', "back\\slash", "\\n", "two\nlines", "a\r\nb", ",", '"', "\\empty", "\\-", " "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for single in (True, False):
        back = csv_round_trip(rows, tempfile.mkdtemp() + "/csv", rows.schema, single_file=single)
        assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_a_single_csv_file_needs_no_shuffle(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 7).selectExpr("id", "id as `the same`")
    gathered = _in_one_partition(rows, str(tmp_path / "staging"))
    assert gathered.rdd.getNumPartitions() == 1 and "Exchange" not in gathered._jdf.queryExecution().toString()
    assert sorted(map(tuple, gathered.collect())) == [(i, i) for i in range(1000)]
    csv_round_trip(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("part-*"))) == 1


def test_streams_read_tables_of_several_files(spark, tables_root):
    folder = tempfile.mkdtemp()
    source = f"{tables_root}/sf0.001/ad_events.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(f"{folder}/ad_events.parquet")
    streamed = streams.stream_daily_revenue_job(spark, folder).toPandas().sort_values("date")
    report = reports.daily_revenue(spark, folder).toPandas().sort_values("date")
    assert len(streamed) == len(report) > 0
    assert streamed.iloc[:, 1].tolist() == pytest.approx(report.iloc[:, 1].tolist(), abs=0.006)


def test_stream_of_a_missing_table_fails(spark):
    with pytest.raises(Exception, match="does not exist"):
        streams.stream_daily_revenue_job(spark, tempfile.mkdtemp())


def test_end_to_end_scores_every_held_out_row(spark, tables_root):
    events = os.path.join(tables_root, "odd", "ad_events.parquet")
    grid = {name: [value] for name, value in RECOMMENDED_LINEAR.items()}
    scored = models.ctr_model_end_to_end(spark, events, tempfile.mkdtemp(), grid=grid)
    rows = assign_part(ad_features(spark.read.parquet(events)), [0.8, 0.2], ["train", "test"], seed=42, key="ad_id")
    assert scored.count() == rows.where("part = 'test'").count()
    assert scored.where(F.col("prediction").isNull()).count() == 0
