"""Deliveries in another form load exactly or not at all; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from clickwise.sources.conversion import converted, offset_seconds, read_converted
from clickwise.sources.schemas import AD_EVENTS, CTR_FEATURES
from clickwise.sources.tables import SchemaMismatch, read_declared

DELIVERED = """TARGET_AUDIENCE_COUNT string, HAS_VIDEO long, AD_COST decimal(10,3), AD_COST_TYPE string, CAMPAIGN_UNION_ID int,
    CLIENT_UNION_ID int, AD_ID int, PLATFORM string, EVENT string, TIME timestamp_ntz, DATE string, EXTRA int"""
ROW = ("5000", 1, Decimal("1.250"), "CPM", 3, 2, 1, None, " View", dt.datetime(2026, 3, 29, 2, 30, 0, 123456), "2026-03-29", 9)


def delivery(spark, schema=DELIVERED, **changed):
    names = [c.split()[0] for c in schema.replace("(10,3)", "").split(",")]
    return spark.createDataFrame([tuple(changed.get(n, v) for n, v in zip(names, ROW))], schema)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_columns_by_name_and_times_as_instants(spark, zone):
    """02:30 doesn't exist in Berlin on that night, when clocks go forward; the session's zone must not matter."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        loaded = converted(delivery(spark), AD_EVENTS)
        assert loaded.schema.simpleString() == AD_EVENTS.simpleString()
        micros = loaded.selectExpr("unix_micros(time)").first()[0]
        row = loaded.drop("time").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2026, 3, 28, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456
    assert tuple(row) == (dt.date(2026, 3, 29), " View", None, 1, 2, 3, "CPM", 1.25, 1, Decimal(5000))


def test_times_before_1970_and_other_offsets(spark):
    early = delivery(spark, TIME=dt.datetime(1969, 12, 31, 23, 59, 59, 999999))
    assert converted(early, AD_EVENTS, "-02:30").selectExpr("unix_micros(time)").first()[0] == 9_000_000_000 - 1
    assert offset_seconds("-02:30") == -9000
    with pytest.raises(ValueError, match="offset"):
        offset_seconds("Europe/Moscow")


@pytest.mark.parametrize("changed", [
    {"HAS_VIDEO": 2**31}, {"TARGET_AUDIENCE_COUNT": "12.5"}, {"TARGET_AUDIENCE_COUNT": "many"}, {"TARGET_AUDIENCE_COUNT": "99999999999"},
    {"DATE": "yesterday"}, {"DATE": ""},
])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_that_do_not_fit_fail(spark, changed, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match=f"table.{next(iter(changed)).lower()}: "):
            converted(delivery(spark, **changed), AD_EVENTS).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_nulls_stay_null(spark):
    row = converted(delivery(spark, TARGET_AUDIENCE_COUNT=None, HAS_VIDEO=None, TIME=None, DATE=None), AD_EVENTS).first()
    assert (row.date, row.time, row.has_video, row.target_audience_count) == (None,) * 4


def test_unfit_columns_are_refused(spark):
    with pytest.raises(SchemaMismatch, match="missing column time"):
        converted(delivery(spark).drop("TIME"), AD_EVENTS)
    with pytest.raises(SchemaMismatch, match="column ad_id is boolean"):
        converted(delivery(spark).selectExpr("* except (AD_ID)", "true as AD_ID"), AD_EVENTS)
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        with pytest.raises(SchemaMismatch, match="AD_ID, ad_id differ only in case"):
            converted(delivery(spark).selectExpr("*", "AD_ID as ad_id"), AD_EVENTS)
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_conversion_must_be_asked_for(spark, tmp_path):
    """A feature table whose label is spelled in capitals."""
    path = str(tmp_path / "features")
    spark.sql("SELECT 0.5D AS CTR, 1 AS day_count, 2.5D AS ad_cost, 0 AS is_cpc, 1 AS is_cpm, 0 AS has_video, 7 AS target_audience_count, 1 AS ad_id").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column ctr"):
        read_declared(spark, path, CTR_FEATURES)
    assert tuple(read_converted(spark, path, "ctr_train").first()) == (1, Decimal(7), 0, 1, 0, 2.5, 1, 0.5)
