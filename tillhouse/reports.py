"""Registry of the reports, checks and models that can be run by name against lakehouse tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.analytics import affinity, baskets, customers, estimates, sales
from tillhouse.models import (
    aisles,
    forecast,
    recommendations,
    reorders,
    segments,
    substitutes,
    units,
)
from tillhouse.plans import bronze, gold, serving, silver
from tillhouse.plans.tables import (
    CLEAN_SALES,
    MONTHLY_BY_CATEGORY,
    ORDER_FACT,
    ORDERS_BY_DOW_HOUR,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
)
from tillhouse.quality import catalogue, grocery, loads, published, raw_files
from tillhouse.quality import sales as sales_quality
from tillhouse.sources.feeds import (
    AISLES,
    BASKET_FEEDS,
    GROCERY_FEEDS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    SALES,
    TRAIN_LINES,
    Feed,
)
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.raw_zone import RawZone


class Report(NamedTuple):
    """A report function and its arguments: the lakehouse if `takes_lake`, then one DataFrame per table or feed.

    Feeds are deduplicated to the latest record per key. Set `as_delivered` for reports that need all bronze rows.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str | Feed, ...] = ()
    takes_lake: bool = False
    as_delivered: bool = False

    def run(self, lake: Lakehouse) -> DataFrame:
        def read_input(source: str | Feed) -> DataFrame:
            if isinstance(source, str):
                return lake.read(source)
            (df,) = bronze.read_bronze(lake, source)
            return df if self.as_delivered else bronze.current_rows(source, df)

        return self.build(
            *([lake] if self.takes_lake else []), *map(read_input, self.inputs)
        )


_SALES = (CLEAN_SALES,)
_FACT = (ORDER_FACT,)
_LINES = (PRIOR_LINES, TRAIN_LINES)

REPORTS = {
    "top_five_monthly_revenue": Report(serving.best_months, (MONTHLY_BY_CATEGORY,)),
    "fact_preview": Report(serving.preview_fact, _FACT),
    "panel_monthly_revenue": Report(
        serving.monthly_revenue_panel, (MONTHLY_BY_CATEGORY,)
    ),
    "panel_segment_revenue": Report(
        serving.segment_revenue_panel, (SEGMENT_BY_CATEGORY,)
    ),
    "panel_top_products": Report(serving.top_products_panel, (TOP_PRODUCTS,)),
    "panel_dow_hour_heatmap": Report(serving.heatmap_panel, (ORDERS_BY_DOW_HOUR,)),
    "silver_quality_report": Report(silver.compare_layers, takes_lake=True),
    "gold_control_totals": Report(gold.control_totals, takes_lake=True),
    "gold_reconciliation": Report(published.reconcile_gold, takes_lake=True),
    "silver_input_counts": Report(
        grocery.count_inputs, GROCERY_FEEDS, as_delivered=True
    ),
    "fact_loss_by_cause": Report(grocery.reconcile_lines, BASKET_FEEDS),
    "repeated_order_lines": Report(grocery.find_repeated_lines, _LINES),
    "referential_integrity": Report(grocery.check_integrity, GROCERY_FEEDS),
    "missing_order_ranges": Report(grocery.find_missing_orders, (*_LINES, ORDERS)),
    "order_sequence_audit": Report(grocery.audit_sequences, (ORDERS,)),
    "reorder_flag_audit": Report(grocery.audit_reorder_flags, _FACT),
    "sales_cross_file_repeats": Report(sales_quality.find_cross_file_repeats, _SALES),
    "sales_column_profile": Report(sales_quality.profile_columns, (SALES,)),
    "sales_file_lineage": Report(sales_quality.trace_files, (SALES,)),
    "daily_load_volume": Report(
        loads.watch_loads, loads.NIGHTLY_FEEDS, as_delivered=True
    ),
    "duplicate_products": Report(
        catalogue.find_duplicate_products, (ORDER_FACT, PRODUCTS)
    ),
    "catalog_history": Report(
        catalogue.product_versions, (PRODUCTS,), as_delivered=True
    ),
    "sales_cube": Report(sales.cube_sales, _SALES),
    "category_growth": Report(sales.growth_by_category, (MONTHLY_BY_CATEGORY,)),
    "discount_band_performance": Report(sales.performance_by_discount, _SALES),
    "marketing_return": Report(sales.return_on_marketing, _SALES),
    "price_outliers": Report(sales.find_price_outliers, _SALES),
    "daily_revenue_spikes": Report(sales.find_revenue_spikes, _SALES),
    "price_elasticity": Report(sales.estimate_elasticity, _SALES),
    "marketing_carryover": Report(sales.carry_spend_forward, _SALES),
    "basket_summary": Report(baskets.summarize_baskets, _FACT),
    "department_aisle_rollup": Report(baskets.roll_up_shelves, _FACT),
    "top_products_per_aisle": Report(baskets.best_sellers_per_aisle, _FACT),
    "dow_hour_department_mix": Report(baskets.department_mix_by_slot, _FACT),
    "reorder_drivers": Report(baskets.reorder_rate_by_factor, _FACT),
    "product_abc_classes": Report(baskets.classify_by_demand, (ORDER_FACT, PRODUCTS)),
    "aisle_transitions": Report(baskets.moves_between_aisles, _FACT),
    "customer_profile": Report(customers.profile_customers, _FACT),
    "repurchase_interval": Report(customers.measure_repurchase, (ORDER_FACT, ORDERS)),
    "customer_retention": Report(customers.retention_curve, (ORDERS,)),
    "product_pair_affinity": Report(affinity.pair_affinity, _FACT),
    "frequent_itemsets": Report(affinity.mine_itemsets, _FACT),
    "association_rules": Report(affinity.derive_rules, _FACT),
    "product_families": Report(affinity.group_families, _FACT),
    "product_centrality": Report(affinity.rank_by_centrality, _FACT),
    "approx_product_customers": Report(estimates.estimate_product_customers, _FACT),
    "approx_reach_rollup": Report(estimates.publish_reach, _FACT, takes_lake=True),
    "approx_ticket_quantiles": Report(estimates.estimate_ticket_quantiles, _SALES),
    "approx_heavy_pairs": Report(estimates.estimate_heavy_pairs, _FACT),
    "approx_similar_customers": Report(estimates.find_similar_customers, _FACT),
    "units_sold_model": Report(units.train_units_model, _SALES, takes_lake=True),
    "category_units_forecast": Report(forecast.forecast_units, _SALES),
    "reorder_prediction": Report(reorders.train_reorder_model, _FACT, takes_lake=True),
    "product_recommendations": Report(
        recommendations.recommend, _FACT, takes_lake=True
    ),
    "customer_clusters": Report(segments.cluster_customers, _FACT, takes_lake=True),
    "aisle_from_name": Report(aisles.suggest_aisles, (PRODUCTS, AISLES)),
    "product_substitutes": Report(substitutes.find_substitutes, _FACT),
}

# Raw file checks. Each takes the raw zone and its expected feeds.
RAW_CHECKS: dict[str, Callable[[RawZone, tuple[Feed, ...]], DataFrame]] = {
    "raw_zone_inventory": lambda zone, _: bronze.list_files(zone),
    "delimiter_detection": lambda zone, _: raw_files.detect_delimiters(zone),
    "header_cleaning": lambda zone, _: raw_files.clean_headers(zone),
    "csv_type_inference": lambda zone, _: raw_files.infer_types(zone),
    "ragged_line_report": raw_files.find_ragged_lines,
    "schema_drift_report": raw_files.find_schema_drift,
    "copied_raw_files": raw_files.find_copied_files,
}
