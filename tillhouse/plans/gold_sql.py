"""DuckDB reference queries that tests use to validate the gold jobs."""

from tillhouse.functions.money_sql import rounded_quotient_sql
from tillhouse.plans.silver_sql import DECIMAL_SALES, ORDER_FACT

# 2023-01-01 was a Sunday.
DAY_NAME = "CASE WHEN order_dow BETWEEN 0 AND 6 THEN dayname(DATE '2023-01-01' + order_dow) END"

MONTHLY_BY_CATEGORY = f"""
SELECT year, month, product_category,
       sum(s.total_revenue)::DOUBLE AS total_revenue,
       sum(units_sold)::BIGINT AS total_units,
       {rounded_quotient_sql("sum(price)", "count(price)")} AS avg_price,
       {rounded_quotient_sql("sum(discount)", "count(discount)")} AS avg_discount_pct,
       {rounded_quotient_sql("sum(marketing_spend)")} AS total_marketing_spend,
       {rounded_quotient_sql("sum(s.total_revenue)", "sum(units_sold)")} AS revenue_per_unit
FROM ({DECIMAL_SALES}) s GROUP BY year, month, product_category
"""

SEGMENT_BY_CATEGORY = f"""
SELECT customer_segment, product_category,
       sum(s.total_revenue)::DOUBLE AS total_revenue,
       sum(units_sold)::BIGINT AS total_units,
       count(*) AS num_transactions,
       {rounded_quotient_sql("sum(discount)", "count(discount)")} AS avg_discount_pct,
       {rounded_quotient_sql("sum(s.total_revenue)", "count(*)")} AS avg_ticket
FROM ({DECIMAL_SALES}) s GROUP BY customer_segment, product_category
"""

TOP_PRODUCTS = f"""
SELECT product_id, product_name, department, aisle,
       count(*) AS times_ordered,
       sum(reordered)::BIGINT AS times_reordered,
       count(DISTINCT user_id) AS unique_customers,
       {rounded_quotient_sql("100 * sum(reordered)", "count(*)")} AS reorder_rate_pct
FROM ({ORDER_FACT}) GROUP BY product_id, product_name, department, aisle
ORDER BY times_ordered DESC, product_id LIMIT 20
"""

ORDERS_BY_DOW_HOUR = f"""
WITH first_lines AS (
    SELECT * FROM ({ORDER_FACT})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY add_to_cart_order NULLS LAST, product_id) = 1)
SELECT order_dow, {DAY_NAME} AS day_name, order_hour_of_day,
       count(*) AS num_orders, count(DISTINCT department) AS unique_departments
FROM first_lines GROUP BY order_dow, order_hour_of_day
"""

CONTROL_TOTALS = f"""
SELECT 'ecom_monthly_by_category' AS table_name, count(*) AS row_count,
       coalesce(sum(total_units), 0)::BIGINT AS control_total FROM ({MONTHLY_BY_CATEGORY})
UNION ALL
SELECT 'ecom_segment_by_category', count(*), coalesce(sum(total_units), 0)::BIGINT FROM ({SEGMENT_BY_CATEGORY})
UNION ALL
SELECT 'top_products', count(*), coalesce(sum(times_ordered), 0)::BIGINT FROM ({TOP_PRODUCTS})
UNION ALL
SELECT 'orders_by_dow_hour', count(*), coalesce(sum(num_orders), 0)::BIGINT FROM ({ORDERS_BY_DOW_HOUR})
"""
