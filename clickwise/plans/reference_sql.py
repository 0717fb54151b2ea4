"""Reference SQL (DuckDB dialect) for the report jobs, keyed by job name.

Each statement reads the tables as views named after them and states what the
job returns; the test suite runs both and compares.  Jobs whose result is
approximate, random or model-dependent have no entry.
"""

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

REFERENCE_SQL = {
    "daily_event_stats": A.DAILY_EVENT_STATS_SQL,
    "daily_stats_by_platform": A.DAILY_STATS_BY_PLATFORM_SQL,
    "hourly_event_counts": A.HOURLY_EVENT_COUNTS_SQL,
    "daily_top_ad_share": A.DAILY_TOP_AD_SHARE_SQL,
    "hourly_ctr_profile": A.HOURLY_CTR_PROFILE_SQL,
    "ad_lifetime": A.AD_LIFETIME_SQL,
    "ctr_by_ad_age": A.CTR_BY_AD_AGE_SQL,
    "ad_day_counts": A.AD_DAY_COUNTS_SQL,
    "campaign_ctr": A.CAMPAIGN_CTR_SQL,
    "top_ad_days": A.TOP_AD_DAYS_SQL,
    "top_ads_by_ctr": A.TOP_ADS_BY_CTR_SQL,
    "ctr_summary_all_ads": A.CTR_SUMMARY_ALL_ADS_SQL,
    "ctr_summary_valid_ads": A.CTR_SUMMARY_VALID_ADS_SQL,
    "ctr_by_video": A.CTR_BY_VIDEO_SQL,
    "ctr_by_cost_type": A.CTR_BY_COST_TYPE_SQL,
    "ctr_by_platform": A.CTR_BY_PLATFORM_SQL,
    "ctr_percentile_on_day": A.CTR_PERCENTILE_ON_DAY_SQL,
    "ctr_percentile_by_day": A.CTR_PERCENTILE_BY_DAY_SQL,
    "platform_popularity": A.PLATFORM_POPULARITY_SQL,
    "platform_view_share": A.PLATFORM_VIEW_SHARE_SQL,
    "daily_revenue": R.DAILY_REVENUE_SQL,
    "campaign_daily_revenue": R.CAMPAIGN_DAILY_REVENUE_SQL,
    "campaign_budget_pacing": R.CAMPAIGN_BUDGET_PACING_SQL,
    "revenue_by_platform": R.REVENUE_BY_PLATFORM_SQL,
    "anomalous_ad_count": N.ANOMALOUS_AD_COUNT_SQL,
    "anomalies_by_day_platform": N.ANOMALIES_BY_DAY_PLATFORM_SQL,
    "anomalies_by_cost_type": N.ANOMALIES_BY_COST_TYPE_SQL,
    "anomalies_by_video": N.ANOMALIES_BY_VIDEO_SQL,
    "anomalies_by_campaign": N.ANOMALIES_BY_CAMPAIGN_SQL,
    "anomalies_by_audience": N.ANOMALIES_BY_AUDIENCE_SQL,
    "click_before_view": N.CLICK_BEFORE_VIEW_SQL,
    "first_event_is_click": N.FIRST_EVENT_IS_CLICK_SQL,
    "anomaly_report": N.ANOMALY_REPORT_SQL,
    "campaign_anomalies": N.CAMPAIGN_ANOMALIES_SQL,
    "frequent_ads_per_day": X.FREQUENT_ADS_PER_DAY_SQL,
    "ad_features": FE.AD_FEATURES_SQL,
    "cost_type_indicators": FE.COST_TYPE_INDICATORS_SQL,
    "split_ad_features": FE.SPLIT_AD_FEATURES_SQL,
    "trip_count": T.TRIP_COUNT_SQL,
    "miles_total_correlation": S.MILES_TOTAL_CORRELATION_SQL,
    "miles_total_covariance": S.MILES_TOTAL_COVARIANCE_SQL,
    "describe_trip_columns": S.DESCRIBE_TRIP_COLUMNS_SQL,
    "payment_type_counts": T.PAYMENT_TYPE_COUNTS_SQL,
    "trips_per_taxi": T.TRIPS_PER_TAXI_SQL,
    "avg_total_for_cash": T.AVG_TOTAL_FOR_CASH_SQL,
    "high_mileage_taxi_count": T.HIGH_MILEAGE_TAXI_COUNT_SQL,
    "longest_trip": T.LONGEST_TRIP_SQL,
    "avg_taxi_earnings": T.AVG_TAXI_EARNINGS_SQL,
    "trips_by_hour": T.TRIPS_BY_HOUR_SQL,
    "trips_by_day_quarter": T.TRIPS_BY_DAY_QUARTER_SQL,
    "top_tip_dates": T.TOP_TIP_DATES_SQL,
    "trips_by_date": T.TRIPS_BY_DATE_SQL,
    "taxi_daily_earnings": T.TAXI_DAILY_EARNINGS_SQL,
    "tip_share_by_payment": T.TIP_SHARE_BY_PAYMENT_SQL,
    "car_make_counts": T.CAR_MAKE_COUNTS_SQL,
    "trips_by_car_model": T.TRIPS_BY_CAR_MODEL_SQL,
    "make_trip_stats": T.MAKE_TRIP_STATS_SQL,
    "trip_speed_outliers": Q.TRIP_SPEED_OUTLIERS_SQL,
    "advertiser_invoices": R.ADVERTISER_INVOICES_SQL,
    "ad_price_history": P.AD_PRICE_HISTORY_SQL,
    "taxi_shifts": H.TAXI_SHIFTS_SQL,
    "fleet_utilisation": H.FLEET_UTILISATION_SQL,
    "explain_traffic_spike": K.EXPLAIN_TRAFFIC_SPIKE_SQL,
}
