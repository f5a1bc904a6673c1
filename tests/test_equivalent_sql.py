"""Compare each SQL-expressible query with its equivalent SQL on provided, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.operators import skew
from orderlake.plans.loads import equivalent_sql as loads
from orderlake.plans.maintenance import equivalent_sql as maintenance
from orderlake.plans.models import equivalent_sql as models
from orderlake.plans.quality import equivalent_sql as quality
from orderlake.plans.reports import equivalent_sql as reports
from orderlake.queries import find_queries
from orderlake.streaming import equivalent_sql as streaming
from tests.dirty_tables import generate_dirty_tables
from tests.support import assert_matches_sql, settings, write_tables

SQL_BY_QUERY = {
    "dead_letter_messages": streaming.DEAD_LETTERS,
    "stream_to_silver": streaming.FIRST_VALID_MESSAGES,
    "stream_to_gold": streaming.LATEST_SALES,
    "stream_hourly_category_sales": streaming.HOURLY_CATEGORY_SALES,
    "stream_customer_totals": streaming.CUSTOMER_TOTALS,
    "stream_order_velocity": streaming.VELOCITY_ALERTS,
    "stream_double_submits": streaming.DOUBLE_SUBMITS,
    "stream_customer_sessions": streaming.CUSTOMER_SESSIONS,
    "publish_orders": loads.PUBLISHED_ORDERS,
    "evolve_order_schema": loads.SALES_WITH_ADDED_FIELDS,
    "resume_star_load": loads.COUNTS_AROUND_RESTART,
    "build_customer_snapshot": loads.MONTHLY_CUSTOMER_SNAPSHOT,
    "merge_bronze_into_silver": maintenance.MERGED_SILVER,
    "backfill_silver_dates": maintenance.RESTATED_VOLUME,
    "upsert_dim_customer": maintenance.UPSERTED_CUSTOMERS,
    "upsert_fact_sales": maintenance.UPSERTED_SALES,
    "repair_warehouse": maintenance.REPAIRED_FACTS,
    "refresh_incrementally": maintenance.MERGED_SALES,
    "erase_customers": maintenance.CUSTOMERS_AFTER_ERASURE,
    "check_bounds": quality.BOUND_VIOLATIONS,
    "check_not_null": quality.NULL_VIOLATIONS,
    "check_unique": quality.UNIQUE_VIOLATIONS,
    "check_references": quality.FOREIGN_KEY_VIOLATIONS,
    "reconcile_silver_warehouse": quality.RECONCILIATION,
    "profile_bronze": quality.BRONZE_PROFILE,
    "quarantine_rejected_orders": quality.REJECTED_ORDERS,
    "bronze_row_accounting": quality.ROW_OUTCOMES,
    "conflicting_order_copies": quality.CONFLICTING_DUPLICATES,
    "approx_heavy_keys": quality.HOT_KEYS,
    "order_distribution_drift": quality.DISTRIBUTION_DRIFT,
    "audit_order_totals": quality.INVALID_TOTALS,
    "audit_order_dates": quality.DATE_DRIFT,
    "unlisted_products": quality.UNMATCHED_PRODUCTS,
    "audit_checkouts": quality.CHECKOUT_OUTCOMES,
    "payload_schema_drift": quality.FIELD_USAGE,
    "topic_partition_audit": quality.PARTITION_HEALTH,
    "audit_message_keys": quality.KEY_ROUTING,
    "arrival_lateness": quality.ARRIVAL_LATENCY,
    "daily_sales_completeness": quality.COMPLETENESS,
    "feed_outages": quality.ARRIVAL_GAPS,
    "order_amendments": quality.AMENDMENTS,
    "sales_calendar_rollup": reports.CALENDAR_ROLLUP,
    "category_weekend_cube": reports.WEEKEND_CUBE,
    "daily_sales_trend": reports.DAILY_TREND,
    "monthly_category_growth": reports.CATEGORY_GROWTH,
    "revenue_bridge": reports.REVENUE_EFFECTS,
    "export_wide_sales": reports.WIDE_SALES,
    "top_products_by_month": reports.BEST_SELLERS,
    "product_abc_classes": reports.ABC_CLASSES,
    "order_value_percentiles": reports.ORDER_VALUE_PERCENTILES,
    "product_price_history": reports.PRICE_VERSIONS,
    "off_price_orders": reports.PRICE_OUTLIERS,
    "price_elasticity": reports.ELASTICITIES,
    "customer_lifetime_value": reports.LIFETIME_VALUE,
    "customer_rfm_scores": reports.RFM_SCORES,
    "cohort_retention": reports.COHORTS,
    "customer_growth_accounting": reports.GROWTH_ACCOUNTING,
    "rolling_active_customers": reports.ACTIVE_CUSTOMERS,
    "time_to_second_purchase": reports.REPURCHASE_CURVES,
    "customer_order_sequence": reports.ORDER_SEQUENCE,
    "shopping_sessions": reports.VISITS,
    "product_affinity": reports.AFFINITIES,
    "frequent_product_sets": reports.BUNDLES,
    "product_families": reports.FAMILIES,
    "linked_customer_ids": models.LINKED_CUSTOMERS,
    "daily_demand_anomalies": models.DEMAND_ANOMALIES,
    "product_sales_droughts": models.SALES_GAPS,
}

# These queries assign surrogate keys that SQL cannot reproduce. Their own tests cover the keys.
SURROGATE_KEY_QUERIES = {
    "upsert_dim_customer",
}

# These queries use a different code path for hot keys or tables too large to broadcast.
SKEW_RESISTANT_QUERIES = [
    "publish_orders",
    "upsert_fact_sales",
    "repair_warehouse",
    "feed_outages",
    "order_amendments",
    "export_wide_sales",
    "off_price_orders",
    "customer_order_sequence",
    "shopping_sessions",
    "product_affinity",
    "linked_customer_ids",
    "daily_demand_anomalies",
    "stream_hourly_category_sales",
    "stream_double_submits",
]


@pytest.fixture(scope="module", params=["given", "dirty", "empty"])
def data_dir(request, tables, tmp_path_factory):
    if request.param == "given":
        return tables
    rows_by_table = generate_dirty_tables() if request.param == "dirty" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    queries = find_queries()

    def compare_with_sql(name):
        result_df = queries[name](spark, data_dir)
        if name in SURROGATE_KEY_QUERIES:
            result_df = result_df.drop("customer_key", "product_key", "date_key")
        assert_matches_sql(result_df, SQL_BY_QUERY[name], data_dir)

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SKEW_RESISTANT_QUERIES)
def test_query_matches_equivalent_sql_with_skew_handling(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "SLICES_PER_PARTITION", 20)
    data_dir = write_tables(tmp_path, **generate_dirty_tables(seed=2))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            find_queries()[name](spark, data_dir), SQL_BY_QUERY[name], data_dir
        )
