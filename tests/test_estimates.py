"""Tests for approximate and iterative algorithms, using exact brute-force results as the reference."""

from itertools import combinations

import numpy as np

from tests.support import collect_sorted_rows, run_sql
from tillhouse.analytics import affinity, estimates
from tillhouse.analytics.affinity_sql import ALL_PAIRS
from tillhouse.plans.silver_sql import CLEAN_SALES, ORDER_FACT


def assert_counts_are_close(actual, expected):
    """Assert that the count in the last column is within tolerance and all other columns match exactly.

    The error must be at most max(5%, 2) for 95% of rows and at most max(20%, 5) for every row.
    """
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(actual_row[-1] - expected_row[-1]), expected_row[-1])
        for actual_row, expected_row in zip(actual, expected)
    ]
    assert all(error <= max(0.2 * exact_count, 5) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= int(0.95 * len(errors))


def test_approx_product_customers_is_within_tolerance(spark, any_dir):
    exact_sql = f"SELECT product_id, count(*), count(DISTINCT user_id) FROM ({ORDER_FACT}) GROUP BY ALL"
    assert_counts_are_close(
        estimates.approx_product_customers(spark, any_dir), run_sql(any_dir, exact_sql)
    )


def test_approx_reach_is_within_tolerance_at_every_rollup_level(spark, any_dir):
    exact_sql = f"""
        SELECT ['cell', 'aisle', 'weekday', 'total'][grouping(aisle_id, order_dow) + 1], aisle_id, order_dow,
               count(*), count(DISTINCT user_id)
        FROM ({ORDER_FACT}) GROUP BY CUBE (aisle_id, order_dow) HAVING count(*) > 0"""
    assert_counts_are_close(
        estimates.approx_reach_rollup(spark, any_dir), run_sql(any_dir, exact_sql)
    )


def test_ticket_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    exact_sql = f"""SELECT customer_segment, product_category, list(total_revenue ORDER BY total_revenue)
                FROM ({CLEAN_SALES}) WHERE total_revenue IS NOT NULL GROUP BY ALL"""
    result = collect_sorted_rows(estimates.approx_ticket_quantiles(spark, any_dir))
    groups = collect_sorted_rows(run_sql(any_dir, exact_sql))
    for (*group, size, p50, p90, p99), (*exact_group, revenues) in zip(
        result, groups, strict=True
    ):
        assert (group, size) == (exact_group, len(revenues)) and p50 <= p90 <= p99
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            acceptable_values = [
                revenue
                for rank, revenue in enumerate(revenues, 1)
                if abs(rank - quantile * size) <= 0.005 * size + 1
            ]
            assert value in acceptable_values


def test_heavy_pairs_satisfy_error_bounds(spark, any_dir):
    estimated_counts = {
        (a, b): count
        for a, b, count in collect_sorted_rows(
            estimates.approx_heavy_pairs(spark, any_dir)
        )
    }
    exact_sql = f"SELECT product_a, product_b, orders_both, n FROM ({ALL_PAIRS}) WHERE orders_both >= 0.001 * n"
    for a, b, count, num_orders in collect_sorted_rows(run_sql(any_dir, exact_sql)):
        assert (
            abs(estimated_counts.pop((a, b)) - count) <= 0.001 * num_orders
            if (a, b) in estimated_counts
            else count < 0.002 * num_orders
        )
    assert not estimated_counts


def test_similar_customers_have_high_recall_and_no_false_positives(spark, any_dir):
    purchases = collect_sorted_rows(
        run_sql(
            any_dir,
            f"SELECT user_id, list(DISTINCT product_id) FROM ({ORDER_FACT}) GROUP BY ALL",
        )
    )
    product_sets = [
        (user, set(products)) for user, products in purchases if len(products) >= 10
    ]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(product_sets, 2)
    )
    expected = {
        (a, b, shared, shared / (total_size - shared))
        for a, b, shared, total_size in overlaps
        if 3 * shared >= total_size
    }
    actual = collect_sorted_rows(estimates.approx_similar_customers(spark, any_dir))
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= int(
        0.9 * len(expected)
    )


def test_product_centrality_matches_converged_pagerank(spark, any_dir):
    next_in_cart = "lead(product_id) OVER (PARTITION BY order_id ORDER BY add_to_cart_order NULLS LAST, product_id)"
    transitions = run_sql(
        any_dir, f"SELECT product_id, {next_in_cart} FROM ({ORDER_FACT})"
    )
    products = np.unique(transitions[0])
    source, target = (
        np.searchsorted(products, column) for column in transitions.drop_null().columns
    )
    num_products = len(products)
    out_degree = np.bincount(source, minlength=num_products)
    scores = np.zeros(num_products)
    for _ in range(200):
        scores = 0.85 * np.bincount(
            target, scores[source] / out_degree[source], num_products
        )
        scores += (1 - scores.sum()) / max(num_products, 1)

    result = collect_sorted_rows(affinity.product_centrality(spark, any_dir))
    assert [row[:2] for row in result] == list(
        zip(products, np.bincount(target, minlength=num_products))
    )
    assert np.abs([row[2] for row in result] - scores).sum() < 1e-8
