"""Report jobs over a folder of tables (lazy; the caller triggers the action)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import ads as A
from clickwise.operators import anomalies as N
from clickwise.operators import approx as X
from clickwise.operators import features as FE
from clickwise.operators import pricing as P
from clickwise.operators import quality as Q
from clickwise.operators import revenue as R
from clickwise.operators import shifts as H
from clickwise.operators import spikes as K
from clickwise.operators import trip_stats as S
from clickwise.operators import trips as T
from clickwise.sources.tables import read_table


def _ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_events")


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def _cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_cars")


# ad traffic and CTR
def daily_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored ``date``: all events, views, clicks, exact distinct ads and campaigns."""
    return A.daily_event_stats(_ads(spark, tables_dir))


def daily_stats_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored ``date`` and platform (NULL its own group): events, views, clicks, distinct ads."""
    return A.daily_stats_by_platform(_ads(spark, tables_dir))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and all events per clock hour of ``time``."""
    return A.hourly_event_counts(_ads(spark, tables_dir))


def hourly_ctr_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and CTR per local (UTC+03:00) hour of day, over all days."""
    return A.hourly_ctr_profile(_ads(spark, tables_dir))


def ad_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad: first and last local day of activity, distinct active days, views, clicks and CTR."""
    return A.ad_lifetime(_ads(spark, tables_dir))


def ctr_by_ad_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and CTR by an ad's age in local days since its first viewed day, pooled over ads."""
    return A.ctr_by_ad_age(_ads(spark, tables_dir))


def daily_top_ad_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored ``date``: the ad with most rows (ties to the smallest id) and its share."""
    return A.daily_top_ad_share(_ads(spark, tables_dir))


def ad_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (ad, stored ``date``): events, views, clicks and CTR (NULL without views)."""
    return A.ad_day_counts(_ads(spark, tables_dir))


def campaign_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: distinct ads, views, clicks and CTR over the whole log."""
    return A.campaign_ctr(_ads(spark, tables_dir))


def top_ad_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` (ad, stored date) pairs with most views, then clicks, then ad_id, date."""
    return A.top_ad_days(_ads(spark, tables_dir))


def top_ads_by_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ``k`` ads by CTR rounded to 3 places, among ads with views and clicks <= views."""
    return A.top_ads_by_ctr(_ads(spark, tables_dir))


def ctr_summary_all_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median of per-ad CTR over every ad (no views counts as 0), 5 places."""
    return A.ctr_summary_all_ads(_ads(spark, tables_dir))


def ctr_summary_valid_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median of per-ad CTR over ads with views and clicks <= views, 5 places."""
    return A.ctr_summary_valid_ads(_ads(spark, tables_dir))


def ctr_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and mean CTR of (ad, has_video) groups without, then with, video; unrounded."""
    return A.ctr_by_video(_ads(spark, tables_dir))


def ctr_by_cost_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cost type: number of valid (ad, cost type) groups, mean and median CTR."""
    return A.ctr_by_cost_type(_ads(spark, tables_dir))


def ctr_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform (NULL its own group): valid (ad, platform) groups, mean and median CTR."""
    return A.ctr_by_platform(_ads(spark, tables_dir))


def ctr_percentile_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile ``p`` of per-ad CTR among valid ads on stored date ``day``, 3 places."""
    return A.ctr_percentile_on_day(_ads(spark, tables_dir))


def ctr_percentile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: valid ads, exact median and 95th percentile of per-ad CTR."""
    return A.ctr_percentile_by_day(_ads(spark, tables_dir))


def platform_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and clicks per platform as stored (NULL its own row), most viewed first."""
    return A.platform_popularity(_ads(spark, tables_dir))


def platform_view_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: percent of all views on each platform, 2 places; NULL when there are no views."""
    return A.platform_view_share(_ads(spark, tables_dir))


# revenue
def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per stored date, rounded half away from zero, highest first."""
    return R.daily_revenue(_ads(spark, tables_dir))


def campaign_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded revenue per (campaign, stored date)."""
    return R.campaign_daily_revenue(_ads(spark, tables_dir))


def campaign_budget_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's revenue per day against its average day."""
    return R.campaign_budget_pacing(_ads(spark, tables_dir))


def revenue_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded revenue per (stored date, platform), NULL platform its own group."""
    return R.revenue_by_platform(_ads(spark, tables_dir))


# anomalies
def anomalous_ad_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ads with fewer views than clicks, and ads with clicks but no views."""
    return N.anomalous_ad_count(_ads(spark, tables_dir))


def anomalies_by_day_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ad, local day of ``time``, platform) groups with fewer views than clicks, and the gap."""
    return N.anomalies_by_day_platform(_ads(spark, tables_dir))


def anomalies_by_cost_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ad, cost type) groups with fewer views than clicks."""
    return N.anomalies_by_cost_type(_ads(spark, tables_dir))


def anomalies_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ad, video flag) groups with fewer views than clicks."""
    return N.anomalies_by_video(_ads(spark, tables_dir))


def anomalies_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ad, campaign) groups with fewer views than clicks, with their counts."""
    return N.anomalies_by_campaign(_ads(spark, tables_dir))


def anomalies_by_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ad, target audience size) groups with fewer views than clicks (NULL size its own group)."""
    return N.anomalies_by_audience(_ads(spark, tables_dir))


def click_before_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads with a click and a view whose first click is strictly before the first view."""
    return N.click_before_view(_ads(spark, tables_dir))


def first_event_is_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads whose earliest view-or-click is a click (ads never viewed included; ties excluded)."""
    return N.first_event_is_click(_ads(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage rows for ads with fewer views than clicks."""
    return N.anomaly_report(_ads(spark, tables_dir))


def campaign_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with anomalous ads, and how much of their traffic those ads carry."""
    return N.campaign_anomalies(_ads(spark, tables_dir))


# approximate summaries
def approx_daily_unique_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: approximate distinct ads and campaigns (HyperLogLog++)."""
    return X.approx_daily_unique_ads(_ads(spark, tables_dir))


def approx_ctr_percentile_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentile ``p`` of valid per-ad CTR on stored date ``day``; NULL if none."""
    return X.approx_ctr_percentile_on_day(_ads(spark, tables_dir))


def approx_ctr_median_all_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of per-ad CTR (no views counts as 0) and the exact mean."""
    return X.approx_ctr_median_all_ads(_ads(spark, tables_dir))


def approx_trip_miles_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per probability: an approximate quantile of non-NULL ``trip_miles``."""
    return X.approx_trip_miles_quantiles(_trips(spark, tables_dir))


def frequent_ads_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date, every ad with at least ``share`` of that date's rows, with its count."""
    return X.frequent_ads_per_day(_ads(spark, tables_dir))


# features
def ad_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per (ad_id, ad_cost_type)."""
    return FE.ad_features(_ads(spark, tables_dir))


def cost_type_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add 0/1 columns ``is_cpm`` and ``is_cpc``; another value gives 0/0, NULL gives NULL."""
    return FE.cost_type_indicators(_ads(spark, tables_dir)).select(
        "time", "ad_id", "ad_cost_type", "is_cpm", "is_cpc"
    )


def split_ad_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0.8/0.2 train/test parts of CTR feature rows, keyed on ad_id."""
    return FE.split_ad_features(read_table(spark, tables_dir, "ctr_train"))


# trips
def trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of trip rows."""
    return T.trip_count(_trips(spark, tables_dir))


def miles_total_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: Pearson correlation with NULLs as zero and over non-NULL pairs only."""
    return S.column_correlation(_trips(spark, tables_dir))


def miles_total_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: sample covariance with NULLs as zero and over non-NULL pairs only."""
    return S.column_covariance(_trips(spark, tables_dir))


def describe_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column: non-NULL count, mean, sample stddev, min and max, typed and rounded."""
    return S.describe_columns(_trips(spark, tables_dir))


def payment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per payment type as stored (NULL its own row), least used first."""
    return T.payment_type_counts(_trips(spark, tables_dir))


def trips_per_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per taxi (NULL id one group), busiest first."""
    return T.trips_per_taxi(_trips(spark, tables_dir))


def avg_total_for_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-NULL ``trip_total`` of trips with exactly this payment type, 5 places."""
    return T.avg_total_for_payment(_trips(spark, tables_dir), "Cash")


def high_mileage_taxi_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi groups (NULL id included) whose summed miles exceed ``miles``."""
    return T.high_mileage_taxi_count(_trips(spark, tables_dir))


def longest_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the greatest ``trip_seconds`` (ties and repeats kept), plus rounded miles."""
    return T.longest_trip(_trips(spark, tables_dir))


def avg_taxi_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over taxis (NULL ids dropped) of each taxi's summed totals, 5 places."""
    return T.avg_taxi_earnings(_trips(spark, tables_dir))


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per local start hour with the hour's quarter of the day, busiest first."""
    return T.trips_by_hour(_trips(spark, tables_dir))


def trips_by_day_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per six-hour block (0-3) of the local start hour, busiest first."""
    return T.trips_by_day_quarter(_trips(spark, tables_dir))


def top_tip_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` local end dates with the largest summed tips, with their rank."""
    return T.top_tip_dates(_trips(spark, tables_dir))


def trips_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per local start date, busiest first."""
    return T.trips_by_date(_trips(spark, tables_dir))


def taxi_daily_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (taxi, local start date), NULL ids dropped: trips, summed totals and tips (0 if none)."""
    return T.taxi_daily_earnings(_trips(spark, tables_dir))


def tip_share_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment type: trips, tips and fares summed where both are known, and tips / fares."""
    return T.tip_share_by_payment(_trips(spark, tables_dir))


def car_make_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows per make, commonest first."""
    return T.car_make_counts(_cars(spark, tables_dir))


def trips_by_car_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per car model; a taxi with two registry rows counts its trips twice."""
    return T.trips_by_car_model(_trips(spark, tables_dir), _cars(spark, tables_dir))


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis with physically implausible trips, for data-quality triage."""
    return Q.trip_speed_outliers(_trips(spark, tables_dir))


def make_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make over (trip, registry row) pairs: trips, distinct taxis, summed miles and totals."""
    return T.make_trip_stats(_trips(spark, tables_dir), _cars(spark, tables_dir))


# billing, prices and shifts
def advertiser_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser and month: charge lines by campaign, pricing model and price, and the invoice total."""
    return R.advertiser_invoices(_ads(spark, tables_dir))


def ad_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad: its periods of unchanged pricing model and price, with views, clicks and CTR."""
    return P.ad_price_history(_ads(spark, tables_dir))


def taxi_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi: working shifts (at least 4 hours of rest between them) with trips and earnings per hour."""
    return H.taxi_shifts(_trips(spark, tables_dir))


def fleet_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter-hour: taxis on shift, taxis with a trip, and their share."""
    return H.fleet_utilisation(_trips(spark, tables_dir))


def explain_traffic_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the extra rows of the busiest day came from, by attribute and value."""
    return K.explain_traffic_spike(_ads(spark, tables_dir))
