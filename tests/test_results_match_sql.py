"""Compare every job that has an exact result with independent reference SQL on sample, edge-case and empty data."""

from functools import partial

import pytest

from tests.support import assert_same_rows, run_sql, prefetch_test_results
from tillhouse.analytics import (
    affinity,
    affinity_sql,
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    sales,
    sales_sql,
)
from tillhouse.models import substitutes, substitutes_sql
from tillhouse.plans import (
    bronze,
    bronze_sql,
    gold,
    gold_sql,
    incremental,
    incremental_sql,
    refresh,
    refresh_sql,
    serving,
    serving_sql,
    silver,
    silver_sql,
    withdrawal,
    withdrawal_sql,
)
from tillhouse.quality import (
    catalogue,
    catalogue_sql,
    grocery,
    grocery_sql,
    loads,
    loads_sql,
    raw_files,
    raw_files_sql,
    repairs,
    repairs_sql,
)
from tillhouse.quality import sales as sales_quality
from tillhouse.quality import sales_sql as sales_quality_sql
from tillhouse.session import run_concurrently
from tillhouse.streaming import ingest, orders, results_sql, top_products
from tillhouse.streaming import sales as sales_streams

REFERENCE_SQL_BY_JOB = {
    bronze.raw_zone_inventory: bronze_sql.RAW_FILE_INVENTORY,
    bronze.bronze_ingest: bronze_sql.LOAD_SUMMARY,
    silver.silver_sales: silver_sql.CLEAN_SALES,
    silver.silver_order_fact: silver_sql.ORDER_FACT,
    silver.silver_quality_report: silver_sql.LAYER_COMPARISON,
    gold.gold_monthly_by_category: gold_sql.MONTHLY_BY_CATEGORY,
    gold.gold_segment_by_category: gold_sql.SEGMENT_BY_CATEGORY,
    gold.gold_top_products: gold_sql.TOP_PRODUCTS,
    gold.gold_orders_by_dow_hour: gold_sql.ORDERS_BY_DOW_HOUR,
    gold.gold_publish: gold_sql.CONTROL_TOTALS,
    refresh.full_refresh: refresh_sql.ROW_COUNTS_AFTER_REFRESH,
    refresh.full_refresh_resume: refresh_sql.ROW_COUNTS_AFTER_RESTART,
    refresh.raw_to_monthly_revenue: refresh_sql.MONTHLY_REVENUE_FROM_FILES,
    refresh.raw_to_top_products: refresh_sql.TOP_PRODUCTS_FROM_FILES,
    bronze.bronze_sales_load: bronze_sql.LOADED_SALES,
    bronze.bronze_products_load: bronze_sql.LOADED_PRODUCTS,
    bronze.bronze_orders_load: bronze_sql.LOADED_ORDERS,
    bronze.bronze_lines_load: bronze_sql.LOADED_LINES,
    silver.overwrite_with_new_schema: silver_sql.CUSTOMER_ORDERS,
    raw_files.delimiter_detection: raw_files_sql.FILE_DELIMITERS,
    raw_files.header_cleaning: raw_files_sql.CLEAN_HEADERS,
    raw_files.csv_type_inference: raw_files_sql.INFERRED_TYPES,
    raw_files.ragged_line_report: raw_files_sql.FIELD_COUNT_MISMATCHES,
    raw_files.schema_drift_report: raw_files_sql.SCHEMA_DRIFT,
    serving.top_five_monthly_revenue: serving_sql.BEST_MONTHS,
    serving.fact_preview: serving_sql.FACT_PREVIEW,
    serving.panel_monthly_revenue: serving_sql.MONTHLY_REVENUE_PANEL,
    serving.panel_segment_revenue: serving_sql.SEGMENT_REVENUE_PANEL,
    serving.panel_top_products: serving_sql.TOP_PRODUCTS_PANEL,
    serving.panel_dow_hour_heatmap: serving_sql.HEATMAP_PANEL,
    grocery.silver_input_counts: grocery_sql.INPUT_COUNTS,
    grocery.fact_loss_by_cause: grocery_sql.LINE_OUTCOMES,
    grocery.repeated_order_lines: grocery_sql.DUPLICATE_LINES,
    grocery.referential_integrity: grocery_sql.REFERENTIAL_INTEGRITY_CHECKS,
    grocery.missing_order_ranges: grocery_sql.MISSING_ORDER_RANGES,
    grocery.order_sequence_audit: grocery_sql.BROKEN_SEQUENCES,
    sales_quality.sales_quarantine: sales_quality_sql.REJECTED_SALES,
    sales_quality.sales_cross_file_repeats: sales_quality_sql.CROSS_FILE_DUPLICATES,
    sales_quality.sales_column_profile: sales_quality_sql.COLUMN_PROFILE,
    sales_quality.sales_file_lineage: sales_quality_sql.FILE_LINEAGE,
    repairs.sales_repair: repairs_sql.REPAIRED_SALES,
    raw_files.copied_raw_files: raw_files_sql.DUPLICATE_FILES,
    loads.daily_load_volume: loads_sql.DAILY_LOADS,
    catalogue.duplicate_products: catalogue_sql.DUPLICATE_PRODUCTS,
    catalogue.catalog_history: catalogue_sql.PRODUCT_VERSIONS,
    incremental.catalog_upsert: incremental_sql.MERGED_CATALOGUE,
    incremental.order_fact_incremental: incremental_sql.FACT_WITH_FIRST_BATCH,
    incremental.monthly_mart_restatement: incremental_sql.RESTATED_MONTHS,
    ingest.stream_bronze_ingest: results_sql.ROWS_PER_FILE,
    sales_streams.stream_silver_sales: silver_sql.CLEAN_SALES,
    sales_streams.stream_segment_mart: gold_sql.SEGMENT_BY_CATEGORY,
    sales_streams.stream_sliding_revenue: results_sql.SLIDING_REVENUE,
    orders.stream_order_line_match: results_sql.LINE_MATCHES,
    orders.stream_customer_state: results_sql.CUSTOMER_STATE,
    top_products.stream_top_products: gold_sql.TOP_PRODUCTS,
    sales.sales_cube: sales_sql.SALES_CUBE,
    sales.category_growth: sales_sql.CATEGORY_GROWTH,
    sales.discount_band_performance: sales_sql.DISCOUNT_BANDS,
    sales.marketing_return: sales_sql.MARKETING_RETURN,
    sales.price_outliers: sales_sql.PRICE_OUTLIERS,
    sales.daily_revenue_spikes: sales_sql.REVENUE_SPIKES,
    sales.price_elasticity: sales_sql.PRICE_ELASTICITY,
    sales.marketing_carryover: sales_sql.CARRIED_SPEND,
    baskets.basket_summary: baskets_sql.BASKET_SUMMARY,
    baskets.department_aisle_rollup: baskets_sql.SHELF_ROLLUP,
    baskets.top_products_per_aisle: baskets_sql.BEST_SELLERS_PER_AISLE,
    baskets.dow_hour_department_mix: baskets_sql.DEPARTMENT_MIX,
    baskets.reorder_drivers: baskets_sql.REORDER_RATE_BY_FACTOR,
    baskets.product_abc_classes: baskets_sql.DEMAND_CLASSES,
    baskets.aisle_transitions: baskets_sql.AISLE_MOVES,
    customers.customer_profile: customers_sql.CUSTOMER_PROFILES,
    customers.repurchase_interval: customers_sql.REPURCHASE_INTERVALS,
    customers.customer_retention: customers_sql.RETENTION_CURVE,
    affinity.product_pair_affinity: affinity_sql.PAIR_AFFINITY,
    affinity.frequent_itemsets: affinity_sql.FREQUENT_ITEMSETS,
    affinity.association_rules: affinity_sql.ASSOCIATION_RULES,
    affinity.product_families: affinity_sql.PRODUCT_FAMILIES,
    substitutes.product_substitutes: substitutes_sql.PRODUCT_SUBSTITUTES,
    withdrawal.load_withdrawal: withdrawal_sql.CHANGES_BY_TABLE,
    grocery.reorder_flag_audit: grocery_sql.REORDER_FLAG_CHECKS,
}


@pytest.fixture(scope="module")
def job_results(request, spark, scattered, small_dir, awkward_dir, empty_dir):
    def run_job(job, session, data_dir):
        return data_dir, job(session, data_dir).toArrow()

    runs = [(spark, small_dir), (scattered, awkward_dir), (spark, empty_dir)]
    yield from prefetch_test_results(
        request,
        "job",
        lambda job: run_concurrently(
            spark, (partial(run_job, job, *run) for run in runs)
        ),
    )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_result_matches_sql(job, job_results):
    for data_dir, actual in job_results[job].result():
        assert_same_rows(actual, run_sql(data_dir, REFERENCE_SQL_BY_JOB[job]), data_dir)
