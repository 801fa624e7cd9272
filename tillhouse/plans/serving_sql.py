"""DuckDB reference queries for testing the dashboard panels and previews."""

from tillhouse.plans.gold_sql import (
    DAY_NAME,
    MONTHLY_BY_CATEGORY,
    ORDERS_BY_DOW_HOUR,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
)
from tillhouse.plans.silver_sql import ORDER_FACT

BEST_MONTHS = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, year, month, product_category)::INTEGER AS position, *
FROM ({MONTHLY_BY_CATEGORY}) QUALIFY position <= 5
"""

FACT_PREVIEW = f"SELECT * FROM ({ORDER_FACT}) ORDER BY order_id, product_id LIMIT 5"

MONTHLY_REVENUE_PANEL = f"""
SELECT row_number() OVER (ORDER BY year, month, total_revenue DESC NULLS LAST, product_category) AS position,
       year, month, product_category, total_revenue,
       row_number() OVER (
           PARTITION BY year, month ORDER BY total_revenue DESC NULLS LAST, product_category)::INTEGER AS place_in_month
FROM ({MONTHLY_BY_CATEGORY})
"""

SEGMENT_REVENUE_PANEL = f"""
SELECT row_number() OVER (
           ORDER BY total_revenue DESC NULLS LAST, customer_segment NULLS FIRST, product_category) AS position,
       customer_segment, product_category, total_revenue, avg_ticket,
       row_number() OVER (
           PARTITION BY product_category
           ORDER BY total_revenue DESC NULLS LAST, customer_segment NULLS FIRST)::INTEGER AS place_in_category
FROM ({SEGMENT_BY_CATEGORY})
"""

TOP_PRODUCTS_PANEL = f"""
SELECT row_number() OVER (ORDER BY times_ordered DESC, product_id)::INTEGER AS position,
       product_id, product_name, times_ordered, reorder_rate_pct
FROM ({TOP_PRODUCTS})
"""

HEATMAP_PANEL = f"""
WITH week AS (SELECT (n // 24)::INTEGER AS order_dow, (n % 24)::INTEGER AS order_hour_of_day FROM range(168) t(n))
SELECT 24 * order_dow + order_hour_of_day + 1 AS position, order_dow, {DAY_NAME} AS day_name, order_hour_of_day,
       coalesce(num_orders, 0) AS num_orders
FROM week LEFT JOIN ({ORDERS_BY_DOW_HOUR}) USING (order_dow, order_hour_of_day)
"""
