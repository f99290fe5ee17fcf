"""Each query with expected-result SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from compare import assert_same, duck
from tessera.plans import checks, customers, events, orders, products

CASES = {
    "stage_orders": (orders.stage_orders_job, orders.STAGED_ORDERS_SQL),
    "layer_view_scan": (orders.layer_view_scan, orders.STAGED_ORDERS_SQL),
    "orders_silver_build": (orders.orders_silver_build, orders.ORDERS_SILVER_BUILD_SQL),
    "monthly_revenue": (orders.monthly_revenue_job, orders.MONTHLY_REVENUE_SQL),
    "revenue_gold_build": (orders.revenue_gold_build, orders.MONTHLY_REVENUE_SQL),
    "top_revenue": (orders.top_revenue_job, orders.TOP_REVENUE_SQL),
    "latest_per_key": (orders.latest_per_key_job, orders.LATEST_PER_KEY_SQL),
    "surrogate_keys": (orders.surrogate_keys_job, orders.SURROGATE_KEYS_SQL),
    "fill_defaults": (orders.fill_defaults_job, orders.FILL_DEFAULTS_SQL),
    "lookback_filter": (orders.lookback_filter_job, orders.LOOKBACK_FILTER_SQL),
    "merge_upsert": (orders.merge_upsert_job, orders.MERGE_UPSERT_SQL),
    "check_not_null": (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique": (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_accepted_values": (checks.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (checks.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    "check_between": (checks.check_between, checks.CHECK_BETWEEN_SQL),
    "check_no_future_dates": (checks.check_no_future_dates, checks.CHECK_NO_FUTURE_DATES_SQL),
    "check_negative_revenue": (checks.check_negative_revenue, checks.CHECK_NEGATIVE_REVENUE_SQL),
    "source_freshness": (checks.source_freshness, checks.SOURCE_FRESHNESS_SQL),
    "file_freshness": (checks.file_freshness, checks.FILE_FRESHNESS_SQL),
    "health_summary": (checks.health_summary, checks.HEALTH_SUMMARY_SQL),
    "failing_check_alerts": (checks.failing_check_alerts, checks.FAILING_CHECK_ALERTS_SQL),
    "consumer_lag_report": (events.consumer_lag_report, events.CONSUMER_LAG_REPORT_SQL),
    "retention_purge": (events.retention_purge, events.RETENTION_PURGE_SQL),
    "offset_range_replay": (events.offset_range_replay, events.OFFSET_RANGE_REPLAY_SQL),
    "distinct_keys": (products.distinct_keys, products.DISTINCT_KEYS_SQL),
    "feature_price_bucket": (products.feature_price_bucket, products.FEATURE_PRICE_BUCKET_SQL),
    "udf_price_bucket": (products.udf_price_bucket, products.UDF_PRICE_BUCKET_SQL),
    "feature_presence_flag": (products.feature_presence_flag, products.FEATURE_PRESENCE_FLAG_SQL),
    "feature_name_length": (products.feature_name_length, products.FEATURE_NAME_LENGTH_SQL),
    "feature_above_average": (products.feature_above_average, products.FEATURE_ABOVE_AVERAGE_SQL),
    "feature_sku_suffix": (products.feature_sku_suffix, products.FEATURE_SKU_SUFFIX_SQL),
    "mask_static": (customers.mask_static_job, customers.MASK_STATIC_SQL),
    "mask_by_role": (customers.mask_by_role_job, customers.MASK_BY_ROLE_SQL),
    "stage_customers": (customers.stage_customers_job, customers.STAGE_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir).execute(sql).df())
