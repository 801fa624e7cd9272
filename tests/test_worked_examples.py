"""Test marts and reports on a small synthetic dataset against hand-calculated results.

The data covers ties, null grouping keys and boundary values.
"""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, prefetch_test_results, write_table
from tillhouse.analytics import baskets, customers, sales
from tillhouse.plans import gold, serving
from tillhouse.quality import grocery
from tillhouse.quality import sales as sales_quality

NEW_YEARS_EVE = date(2023, 12, 31)
JAN_28 = date(2024, 1, 28)
JAN_30 = date(2024, 1, 30)
DEC_1 = date(2024, 12, 1)

# Keyed by (ingest timestamp, source file). Columns: date, category, price, discount, segment, spend and units.
SALES = {
    (datetime(2024, 1, 1), "f1"): [
        ("2023-12-31", "A", "10", "0", "x", "4", "1"),  # 10.00
        (
            "2023-12-31",
            "A",
            "10.0",
            "0",
            "x",
            "4",
            "1",
        ),  # duplicate of the previous row
        ("31-12-2023", None, "1", None, None, None, "1"),
        ("2024-01-01", None, "x", None, None, None, "1"),
        *[("2024-01-01", "", "0", None, None, None, None)] * 2,
    ],
    (datetime(2024, 1, 30), "f2"): [
        ("2024-01-28", "A", "1.005", "0", None, "1", "1"),  # 1.01
        ("2024-01-28", "A", "20", None, "x", None, "2"),  # null revenue
        ("2024-01-28", "B", "2", "25", None, "-1", "4"),  # 6.00
        ("2024-01-30", "B", "8", "101", None, "2", "1"),  # -0.08
        ("2024-01-28", "b", "5", "n/a", "x", "0", "1"),  # null revenue
    ],
    (datetime(2024, 12, 2), "f3"): [
        ("2024-12-01", "A", "10", "10", "x", "3", "3")
    ],  # 27.00
    (datetime(2024, 12, 2), "f0"): [
        ("2024-12-01", "A", "10", "10", "x", "3", "3")
    ],  # 27.00
}

GROCERY = {
    "grocery_aisles": [(1, "tins"), (2, "tins"), (3, "spare")],
    "grocery_departments": [(1, "dry"), (2, "cold")],
    "grocery_products": [
        (1, "jam", 1, 1),
        (2, "jam", 2, 2),
        (3, None, None, 9),
        (4, "tea", 1, 1),
        (5, "oil", 7, None),
    ],
    "grocery_orders": [
        (10, 1, "prior", 1, 0, 9, None),
        (11, 1, "test", 2, 0, 9, 3.0),
        (12, 1, "prior", 4, 0, 9, 4.5),
        (20, 2, "prior", 1, 7, None, 31.0),
        (21, 2, "train", None, 6, 23, math.nan),
        (30, None, "prior", 1, 1, 1, 1.0),
    ],
    "order_products_prior": [
        *[
            (10, 1, 1, 1),
            (10, 2, 1, 0),
            (10, 3, None, 0),
            (12, 2, 1, 1),
            (12, 1, 2, 0),
            (20, 1, 1, None),
        ],
        *[(12, 1, 2, 1), (12, 1, None, 0)],  # dropped as duplicates
        *[
            (20, 99, 2, 0),
            (30, 1, 1, 0),
            (14, 1, 1, 0),
            (17, None, 1, 0),
            (25, 1, 1, 0),
            (None, 1, 1, 0),
        ],  # dropped: null or unmatched keys
    ],
    "order_products_train": [(21, 1, 1, 1), (21, 4, 2, None), (12, 1, 1, 1)],
}

EXPECTED = {
    gold.gold_monthly_by_category: [
        (2023, 12, "A", 10.0, 1, 10.0, 0.0, 4.0, 10.0),
        (2024, 1, "A", 1.01, 3, 10.5, 0.0, 1.0, 0.34),
        (2024, 1, "B", 5.92, 5, 5.0, 63.0, 1.0, 1.18),
        (2024, 1, "b", None, 1, 5.0, None, 0.0, None),
        (2024, 12, "A", 54.0, 6, 10.0, 10.0, 6.0, 9.0),
    ],
    gold.gold_segment_by_category: [
        (None, "A", 1.01, 1, 1, 0.0, 1.01),
        (None, "B", 5.92, 5, 2, 63.0, 2.96),
        ("x", "A", 64.0, 9, 4, 6.67, 16.0),
        ("x", "b", None, 1, 1, None, None),
    ],
    gold.gold_top_products: [
        (1, "jam", "dry", "tins", 4, 2, 2, 50.0),
        (2, "jam", "cold", "tins", 2, 1, 1, 50.0),
        (3, None, None, None, 1, 0, 1, 0.0),
        (4, "tea", "dry", "tins", 1, None, 1, None),
    ],
    gold.gold_orders_by_dow_hour: [
        (0, "Sunday", 9, 2, 2),
        (6, "Saturday", 23, 1, 1),
        (7, None, None, 1, 1),
    ],
    serving.top_five_monthly_revenue: [
        (1, 2024, 12, "A", 54.0),
        (2, 2023, 12, "A", 10.0),
        (3, 2024, 1, "B", 5.92),
        (4, 2024, 1, "A", 1.01),
        (5, 2024, 1, "b", None),
    ],
    serving.fact_preview: [(10, 1, 1), (10, 1, 2), (10, 1, 3), (12, 1, 1), (12, 1, 2)],
    serving.panel_monthly_revenue: [
        (1, 2023, 12, "A", 10.0, 1),
        (2, 2024, 1, "B", 5.92, 1),
        (3, 2024, 1, "A", 1.01, 2),
        (4, 2024, 1, "b", None, 3),
        (5, 2024, 12, "A", 54.0, 1),
    ],
    serving.panel_segment_revenue: [
        (1, "x", "A", 64.0, 16.0, 1),
        (2, None, "B", 5.92, 2.96, 1),
        (3, None, "A", 1.01, 1.01, 2),
        (4, "x", "b", None, None, 1),
    ],
    serving.panel_top_products: [
        (1, 1, "jam", 4, 50.0),
        (2, 2, "jam", 2, 50.0),
        (3, 3, None, 1, 0.0),
        (4, 4, "tea", 1, None),
    ],
    serving.panel_dow_hour_heatmap: [
        (1, 0, "Sunday", 0, 0),
        (10, 0, "Sunday", 9, 2),
        (168, 6, "Saturday", 23, 1),
    ],
    sales.sales_cube: [
        (3, 2023, None, None, 1, 1, 10.0),
        (3, 2024, None, None, 7, 15, 60.93),
        (6, None, None, None, 3, 6, 6.93),
        (6, None, None, "x", 5, 10, 64.0),
        (7, None, None, None, 8, 16, 70.93),
    ],
    sales.category_growth: [
        (2023, 12, "A", 10.0, None, None, 10.0),
        (2024, 1, "A", 1.01, -89.9, None, 1.01),
        (2024, 1, "B", 5.92, None, None, 5.92),
        (2024, 1, "b", None, None, None, None),
        (2024, 12, "A", 54.0, None, 440.0, 55.01),
    ],
    sales.discount_band_performance: [
        ("A", "none", 2, 1.0, 11.01, -0.01),
        ("A", "unknown", 1, 2.0, None, None),
        ("A", "low", 2, 3.0, 54.0, 6.0),
        ("B", "medium", 1, 4.0, 6.0, 2.0),
        ("B", "invalid", 1, 1.0, -0.08, 8.08),
        ("b", "unknown", 1, 1.0, None, None),
    ],
    sales.marketing_return: [
        (2023, "A", 1, 10.0, 4.0, 2.5, None),
        (2024, "A", 3, 55.01, 7.0, 55.01 / 7, 1.0),
        (2024, "B", 2, 5.92, 1.0, 5.92, -1.0),
    ],
    sales.price_outliers: [
        (JAN_28, "A", 1.005, 1, "f2", 10.0, 10.0, "low"),
        (JAN_28, "A", 20.0, 2, "f2", 10.0, 10.0, "high"),
    ],
    sales.daily_revenue_spikes: [
        ("A", NEW_YEARS_EVE, 10.0, None, False),
        ("A", JAN_28, 1.01, 10 / 28, False),
        ("A", DEC_1, 54.0, 0.0, False),
        ("B", JAN_28, 6.0, None, False),
        ("B", JAN_30, -0.08, None, False),
        ("b", JAN_28, 0.0, None, False),
    ],
    sales.price_elasticity: [
        ("B", 2, -1.0, math.log(8), 1.0),
        ("b", 1, None, None, None),
    ],
    sales.marketing_carryover: [
        ("A", NEW_YEARS_EVE, 1, 4.0, 4.0),
        ("A", JAN_28, 3, 1.0, 1 + 4 * 0.8**28),
        ("A", DEC_1, 6, 6.0, 6.0),
        ("B", JAN_28, 4, 0.0, 0.0),
        ("B", JAN_30, 1, 2.0, 2.0),
        ("b", JAN_28, 1, 0.0, 0.0),
    ],
    sales_quality.sales_quarantine: [
        ("1", "bad_date"),
        ("x", "no_category"),
        ("0", "bad_units"),
        ("0", "bad_units"),
    ],
    sales_quality.sales_cross_file_repeats: [
        (DEC_1, "A", 10.0, 10.0, "x", 3.0, 3, 2, "f0", 27.0)
    ],
    sales_quality.sales_column_profile: [
        ("sale_date", 13, 0, 1, 6, 10),
        ("product_category", 13, 2, 0, 4, 1),
        ("price", 13, 0, 1, 10, 5),
        ("discount", 13, 5, 1, 5, 3),
        ("customer_segment", 13, 7, 0, 1, 1),
        ("marketing_spend", 13, 5, 0, 6, 2),
        ("units_sold", 13, 2, 0, 4, 1),
    ],
    sales_quality.sales_file_lineage: [
        ("f0", 1, 0, 0, 1, 0, DEC_1, DEC_1, 27.0),
        ("f1", 6, 4, 1, 1, 0, NEW_YEARS_EVE, NEW_YEARS_EVE, 10.0),
        ("f2", 5, 0, 0, 5, 4, JAN_28, JAN_30, 6.93),
        ("f3", 1, 0, 0, 1, 0, DEC_1, DEC_1, 27.0),
    ],
    grocery.silver_input_counts: [
        *((name, len(rows)) for name, rows in GROCERY.items()),
        ("distinct_lines", 14),
    ],
    grocery.fact_loss_by_cause: [
        ("null_id", 2, 11.76),
        ("repeat", 3, 17.65),
        ("no_order", 2, 11.76),
        ("no_product", 1, 5.88),
        ("no_user", 1, 5.88),
        ("kept", 8, 47.06),
    ],
    grocery.repeated_order_lines: [(12, 1, 3, 1, 4, 2, 0)],
    grocery.referential_integrity: [
        ("order_products_prior", "order_id", 14, 1, 3, 3, 2),
        ("order_products_prior", "product_id", 14, 1, 1, 1, 2),
        ("order_products_train", "order_id", 3, 0, 0, 0, 4),
        ("order_products_train", "product_id", 3, 0, 0, 0, 3),
        ("grocery_products", "aisle_id", 5, 1, 1, 1, 1),
        ("grocery_products", "department_id", 5, 1, 1, 1, 0),
    ],
    grocery.missing_order_ranges: [(14, 17, 2, 2), (25, 25, 1, 1)],
    grocery.order_sequence_audit: [(1, 3, 0, 4, 1, 0), (2, 2, 1, 1, 0, 0)],
    grocery.reorder_flag_audit: [
        (1, 4, 2, 2, 1, 1, 1),
        (2, 2, 1, 1, 0, 0, 0),
        (3, 1, 0, 0, 0, 0, 0),
        (4, 1, 0, 0, 0, 0, 1),
    ],
    baskets.basket_summary: [
        (10, 1, [1, 2, 3], 3, 1, 2, 3),
        (12, 1, [2, 1], 2, 1, 2, 2),
        (20, 2, [1], 1, 0, 1, 1),
        (21, 2, [1, 4], 2, 1, 1, 1),
    ],
    baskets.department_aisle_rollup: [
        ("aisle", 1, 1, 5, 2, 4, 2),
        ("aisle", 2, 2, 2, 1, 2, 1),
        ("aisle", 9, None, 1, 0, 1, 1),
        ("department", 1, None, 5, 2, 4, 2),
        ("department", 2, None, 2, 1, 2, 1),
        ("department", 9, None, 1, 0, 1, 1),
        ("total", None, None, 8, 3, 4, 2),
    ],
    baskets.top_products_per_aisle: [
        (None, None, 1, 3, None, 1, 1, 1.0),
        (1, "tins", 1, 1, "jam", 4, 2, 0.8),
        (1, "tins", 2, 4, "tea", 1, 1, 0.2),
        (2, "tins", 1, 2, "jam", 2, 1, 1.0),
    ],
    baskets.dow_hour_department_mix: [
        (0, 9, 1, 2, 2, 1.0, 0.64),
        (0, 9, 2, 2, 2, 1.0, 1.6),
        (0, 9, 9, 1, 1, 0.5, 1.6),
        (6, 23, 1, 2, 1, 1.0, 1.6),
        (7, None, 1, 1, 1, 1.0, 1.6),
    ],
    baskets.reorder_drivers: [
        ("add_to_cart_order", None, 1, 0, 0.0),
        ("add_to_cart_order", 1, 5, 3, 60.0),
        ("add_to_cart_order", 2, 2, 0, 0.0),
        ("days_since_prior_order", None, 1, 0, 0.0),
        ("days_since_prior_order", 0, 5, 2, 40.0),
        ("days_since_prior_order", 4, 2, 1, 50.0),
    ],
    baskets.product_abc_classes: [
        (1, 4, 1, 0.5, "A"),
        (2, 2, 2, 0.75, "A"),
        (3, 1, 3, 0.875, "A"),
        (4, 1, 4, 1.0, "B"),
        (5, 0, 5, 1.0, "unsold"),
    ],
    baskets.aisle_transitions: [
        (1, 1, 1, 0.5),
        (1, 2, 1, 0.5),
        (2, None, 1, 0.5),
        (2, 1, 1, 0.5),
    ],
    customers.customer_profile: [
        (1, 2, 3, 5, 2.5, 0.4, 1, 0),
        (2, 2, 2, 3, 1.5, 1 / 3, 1, 6),
    ],
    customers.repurchase_interval: [(1, 2, 2, 3.75, 3.75), (2, 1, 1, 7.5, 7.5)],
    customers.customer_retention: [(2, 1, 2, 1.0, 0.5), (3, 1, 1, 0.5, 0.0)],
}

# Restrict large results to the hand-calculated subset. Shorter expected rows are compared with the leading columns.
RESULT_FILTERS = {
    serving.panel_dow_hour_heatmap: lambda df: df.where(
        "num_orders > 0 OR position = 1"
    ),
    sales.sales_cube: lambda df: df.where("rolled_up IN (3, 6, 7)"),
    sales.price_elasticity: lambda df: df.where("product_category != 'A'"),
    sales_quality.sales_quarantine: lambda df: df.select("price", "reason"),
    baskets.reorder_drivers: lambda df: df.where("factor NOT LIKE 'order%'"),
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    write_table(
        data_dir,
        "ecommerce_sales",
        [(*row, *metadata) for metadata, rows in SALES.items() for row in rows],
    )
    for name, rows in GROCERY.items():
        write_table(
            data_dir, name, [(*row, datetime(2024, 1, 1), "a.csv") for row in rows]
        )

    def run_job(job) -> pa.Table:
        result = job(spark, str(data_dir))
        return (
            RESULT_FILTERS[job](result) if job in RESULT_FILTERS else result
        ).toArrow()

    yield from prefetch_test_results(request, "job", run_job)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(job, worked_results):
    expected_columns = list(zip(*EXPECTED[job]))
    result = worked_results[job].result().select(range(len(expected_columns)))
    assert_same_rows(result, pa.table(expected_columns, schema=result.schema))
