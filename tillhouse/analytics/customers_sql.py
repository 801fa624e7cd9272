"""DuckDB reference queries used to test the customer reports."""

from tillhouse.plans.silver_sql import ORDER_FACT

CUSTOMER_PROFILES = f"""
WITH fact AS ({ORDER_FACT}),
departments AS (
    SELECT user_id, first(department_id ORDER BY lines DESC, department_id) AS top_department_id
    FROM (SELECT user_id, department_id, count(*) AS lines FROM fact WHERE department_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_id),
weekdays AS (
    SELECT user_id, first(order_dow ORDER BY orders DESC, order_dow) AS usual_dow
    FROM (SELECT user_id, order_dow, count(DISTINCT order_id) AS orders
          FROM fact WHERE order_dow IS NOT NULL GROUP BY ALL)
    GROUP BY user_id),
totals AS (
    SELECT user_id, count(DISTINCT order_id) AS num_orders, count(DISTINCT product_id) AS num_products,
           count(*) AS num_lines, num_lines / num_orders AS avg_basket_size,
           count(*) FILTER (WHERE reordered = 1) / num_lines AS reorder_share
    FROM fact GROUP BY user_id)
SELECT * FROM totals LEFT JOIN departments USING (user_id) LEFT JOIN weekdays USING (user_id)
"""

REPURCHASE_INTERVALS = f"""
WITH timeline AS (
    SELECT order_id,
           sum(CASE WHEN isfinite(days_since_prior_order) AND days_since_prior_order > 0
                    THEN days_since_prior_order ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY order_number NULLS LAST, order_id) AS elapsed
    FROM grocery_orders),
gaps AS (
    SELECT user_id, product_id,
           elapsed - lag(elapsed) OVER (
               PARTITION BY user_id, product_id ORDER BY order_number NULLS LAST, order_id) AS gap
    FROM ({ORDER_FACT}) JOIN timeline USING (order_id))
SELECT product_id, count(*) AS num_gaps, count(DISTINCT user_id) AS repeat_customers,
       avg(gap) AS avg_days, median(gap) AS median_days
FROM gaps WHERE gap IS NOT NULL GROUP BY product_id
"""

RETENTION_CURVE = """
WITH histogram AS (
    SELECT num_orders, count(*) AS customers,
           (sum(count(*)) OVER (ORDER BY num_orders DESC))::BIGINT AS customers_at_least
    FROM (SELECT count(*) AS num_orders FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id)
    GROUP BY num_orders)
SELECT *, customers_at_least / sum(customers) OVER () AS reached_share,
       (customers_at_least - customers) / customers_at_least AS continued_share
FROM histogram
"""
