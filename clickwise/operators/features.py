"""Per-ad feature rows for CTR models, cost-type indicators and seeded splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import CPC, CPM, click_count, ctr, indicator, view_count
from clickwise.functions.split import assign_part

FEATURE_COLUMNS = [
    "ad_id", "target_audience_count", "has_video", "is_cpm", "is_cpc", "ad_cost", "day_count", "ctr",
]


def indicator_columns(df: DataFrame, column: str, values: Sequence[str], prefix: str = "is_") -> DataFrame:
    """Add one 0/1 column ``<prefix><value lower-cased>`` per value (exact match; NULL stays NULL)."""
    for value in values:
        df = df.withColumn(f"{prefix}{value.lower()}", indicator(column, value))
    return df


def cost_type_indicators(df: DataFrame, column: str = "ad_cost_type") -> DataFrame:
    """Add 0/1 columns ``is_cpm`` and ``is_cpc``; another value gives 0/0, NULL gives NULL."""
    return indicator_columns(df, column, [CPM, CPC])


def ad_features(ads: DataFrame, keep_cost_type: bool = False) -> DataFrame:
    """One feature row per (ad_id, ad_cost_type).

    Attributes (audience, video flag, cost) come from the group's earliest row;
    rows tied on time are ordered by smaller cost, then video flag, then
    audience with NULL last.  ``day_count`` is the span in days between the
    group's first and last stored date, ``ctr`` is clicks / views (NULL without
    views).  ``keep_cost_type`` appends ``ad_cost_type`` after the features.

    The log is first folded per (group, attribute combination) with hash
    aggregates, which absorbs hot ads map-side; the tie-broken pick of the
    earliest combination then runs on that small result.
    """
    combos = ads.groupBy("ad_id", "ad_cost_type", "ad_cost", "has_video", "target_audience_count").agg(
        F.min("time").alias("first_time"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        view_count("views"),
        click_count("clicks"),
    )
    pick = F.min(F.struct(
        F.col("first_time"),
        F.col("ad_cost"),
        F.col("has_video"),
        F.col("target_audience_count").isNull().alias("tac_null"),
        F.col("target_audience_count"),
    ))
    groups = combos.groupBy("ad_id", "ad_cost_type").agg(
        pick.alias("first"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
    )
    return cost_type_indicators(groups).select(
        "ad_id",
        F.col("first.target_audience_count").alias("target_audience_count"),
        F.col("first.has_video").alias("has_video"),
        "is_cpm",
        "is_cpc",
        F.col("first.ad_cost").alias("ad_cost"),
        F.datediff("last_date", "first_date").alias("day_count"),
        ctr().alias("ctr"),
        *(["ad_cost_type"] if keep_cost_type else []),
    )


_AD_FEATURE_GROUPS_SQL = """
  SELECT ad_id, ad_cost_type,
         arg_min(struct_pack(tac := target_audience_count, hv := has_video, cost := ad_cost),
                 struct_pack(t := "time", c := ad_cost, v := has_video, n := target_audience_count IS NULL,
                             a := target_audience_count)) AS f,
         min(date) AS d0, max(date) AS d1,
         count_if(event = 'view') AS v, count_if(event = 'click') AS c
  FROM ad_events GROUP BY ad_id, ad_cost_type
"""

_AD_FEATURE_COLUMNS_SQL = """
       ad_id, f.tac AS target_audience_count, f.hv AS has_video,
       CASE WHEN ad_cost_type IS NULL THEN NULL WHEN ad_cost_type = 'CPM' THEN 1 ELSE 0 END AS is_cpm,
       CASE WHEN ad_cost_type IS NULL THEN NULL WHEN ad_cost_type = 'CPC' THEN 1 ELSE 0 END AS is_cpc,
       f.cost AS ad_cost, CAST(d1 - d0 AS INTEGER) AS day_count,
       CAST(c AS DOUBLE) / nullif(v, 0) AS ctr
"""

AD_FEATURES_SQL = f"WITH g AS ({_AD_FEATURE_GROUPS_SQL}) SELECT {_AD_FEATURE_COLUMNS_SQL} FROM g"

TRAINING_SET_PARTS = (("train", 0.5), ("test", 0.25), ("validate", 0.25))


def tag_training_parts(features_with_type: DataFrame, seed: int = 42) -> DataFrame:
    """Tag feature rows 0.5/0.25/0.25 train/test/validate, keyed on (ad_id, ad_cost_type)."""
    names = [n for n, _ in TRAINING_SET_PARTS]
    weights = [w for _, w in TRAINING_SET_PARTS]
    return assign_part(features_with_type, weights, names, seed=seed, key=("ad_id", "ad_cost_type"))


BUILD_CTR_TRAINING_SETS_SQL = f"""
WITH g AS ({_AD_FEATURE_GROUPS_SQL}),
u AS (SELECT *, CAST(CAST(('0x' || substr(md5('42:' || CAST(ad_id AS VARCHAR) || ':' || coalesce(ad_cost_type, '')), 1, 8))
                     AS BIGINT) AS DOUBLE) / 4294967296.0 AS u FROM g)
SELECT {_AD_FEATURE_COLUMNS_SQL},
       CASE WHEN u < 0.5 THEN 'train' WHEN u < 0.75 THEN 'test' ELSE 'validate' END AS part
FROM u
"""


COST_TYPE_INDICATORS_SQL = """
SELECT make_timestamp(epoch_us("time")) AS "time", ad_id, ad_cost_type,
       CAST(ad_cost_type = 'CPM' AS INTEGER) AS is_cpm,
       CAST(ad_cost_type = 'CPC' AS INTEGER) AS is_cpc
FROM ad_events
"""


def split_by_key(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    seed: int = 42,
    key: Sequence[str] | str = "ad_id",
) -> DataFrame:
    """Tag rows with a seeded part; every row of one key lands in the same part."""
    return assign_part(df, weights, names, seed=seed, key=key)


def split_dataset(
    df: DataFrame, weights: dict[str, float], seed: int = 42, key: Sequence[str] | str = ()
) -> dict[str, DataFrame]:
    """Disjoint, complete named parts, e.g. ``{"train": 0.8, "test": 0.2}``.

    A row's part is a seeded hash of ``key`` (all columns when no key is given),
    so parts are reproducible under any partitioning and rows sharing a key stay
    together.
    """
    names = list(weights)
    tagged = assign_part(df, [weights[n] for n in names], names, seed=seed, key=key, part_col="_part")
    return {name: tagged.where(F.col("_part") == F.lit(name)).drop("_part") for name in names}


def split_ad_features(features: DataFrame, seed: int = 42) -> DataFrame:
    """0.8/0.2 train/test parts of CTR feature rows, keyed on ad_id."""
    return split_by_key(features, (0.8, 0.2), ("train", "test"), seed, "ad_id").select("ad_id", "is_cpc", "part")


SPLIT_AD_FEATURES_SQL = """
SELECT ad_id, is_cpc,
       CASE WHEN CAST(CAST(('0x' || substr(md5('42:' || CAST(ad_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE)
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS part
FROM ctr_train
"""
