"""DuckDB reference queries used to test the basket, aisle and department reports."""

from tillhouse.functions.money_sql import rounded_quotient_sql
from tillhouse.plans.silver_sql import ORDER_FACT

BASKET_SUMMARY = f"""
SELECT order_id, user_id, list(product_id ORDER BY add_to_cart_order NULLS LAST, product_id) AS product_ids,
       count(*) AS num_items, count(*) FILTER (WHERE reordered = 1) AS num_reordered,
       count(DISTINCT aisle_id) AS num_aisles, count(DISTINCT department_id) AS num_departments
FROM ({ORDER_FACT}) GROUP BY order_id, user_id
"""

SHELF_ROLLUP = f"""
SELECT CASE grouping(department_id, aisle_id) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department_id, aisle_id, count(*) AS num_lines, count(*) FILTER (WHERE reordered = 1) AS num_reordered,
       count(DISTINCT order_id) AS num_orders, count(DISTINCT user_id) AS unique_customers
FROM ({ORDER_FACT}) GROUP BY ROLLUP (department_id, aisle_id)
"""

BEST_SELLERS_PER_AISLE = f"""
SELECT aisle_id, aisle, row_number() OVER (PARTITION BY aisle_id ORDER BY count(*) DESC, product_id)::INTEGER AS place,
       product_id, product_name, count(*) AS times_ordered, count(DISTINCT user_id) AS unique_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY aisle_id) AS aisle_share
FROM ({ORDER_FACT}) GROUP BY aisle_id, aisle, product_id, product_name QUALIFY place <= 5
"""

DEPARTMENT_MIX = f"""
WITH lines AS (
    SELECT *, count(DISTINCT order_id) OVER slot AS slot_orders, count(*) OVER slot AS slot_lines,
           count(*) OVER (PARTITION BY department_id) / count(*) OVER () AS department_share
    FROM ({ORDER_FACT}) WINDOW slot AS (PARTITION BY order_dow, order_hour_of_day))
SELECT order_dow, order_hour_of_day, department_id, count(*) AS num_lines, count(DISTINCT order_id) AS num_orders,
       num_orders / max(slot_orders) AS order_share, num_lines / max(slot_lines) / max(department_share) AS mix_index
FROM lines GROUP BY order_dow, order_hour_of_day, department_id
"""

REORDER_RATE_BY_FACTOR = f"""
WITH fact AS ({ORDER_FACT}),
factors AS (
    SELECT 'add_to_cart_order' AS factor, add_to_cart_order AS factor_value, reordered FROM fact
    UNION ALL SELECT 'order_dow', order_dow, reordered FROM fact
    UNION ALL SELECT 'order_hour_of_day', order_hour_of_day, reordered FROM fact
    UNION ALL SELECT 'days_since_prior_order',
                     CASE WHEN days_since_prior_order BETWEEN 0 AND 30 THEN floor(days_since_prior_order)::INTEGER END,
                     reordered FROM fact)
SELECT factor, factor_value, count(*) AS num_lines, count(*) FILTER (WHERE reordered = 1) AS num_reordered,
       {rounded_quotient_sql("100 * num_reordered", "num_lines")} AS reorder_rate_pct
FROM factors GROUP BY factor, factor_value
"""

DEMAND_CLASSES = f"""
WITH demand AS (
    SELECT product_id, count(order_id) AS times_ordered
    FROM grocery_products LEFT JOIN ({ORDER_FACT}) USING (product_id) GROUP BY product_id),
ranked AS (
    SELECT *, row_number() OVER by_demand AS position, sum(times_ordered) OVER by_demand AS so_far,
           sum(times_ordered) OVER () AS all_lines
    FROM demand WINDOW by_demand AS (ORDER BY times_ordered DESC, product_id))
SELECT product_id, times_ordered, position, so_far / nullif(all_lines, 0) AS cumulative_share,
       CASE WHEN times_ordered = 0 THEN 'unsold' WHEN (so_far - times_ordered) * 5 < all_lines * 4 THEN 'A'
            WHEN (so_far - times_ordered) * 20 < all_lines * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

AISLE_MOVES = f"""
WITH carts AS (
    SELECT order_id, aisle_id,
           row_number() OVER (PARTITION BY order_id ORDER BY add_to_cart_order NULLS LAST, product_id) AS step
    FROM ({ORDER_FACT}))
SELECT a.aisle_id AS from_aisle_id, b.aisle_id AS to_aisle_id, count(*) AS num_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.aisle_id) AS share
FROM carts a JOIN carts b ON a.order_id = b.order_id AND a.step + 1 = b.step
GROUP BY a.aisle_id, b.aisle_id
"""
