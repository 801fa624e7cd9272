"""DuckDB reference queries for testing the incremental loads, expressed as full rebuilds."""

from tillhouse.plans.refresh_sql import latest_records_sql
from tillhouse.plans.silver_sql import ALL_LINES, DECIMAL_SALES, ORDER_FACT
from tillhouse.sources.feeds import PRODUCTS

MERGED_CATALOGUE = f"""
WITH updates AS ({latest_records_sql(PRODUCTS)})
SELECT u.product_id, u.product_name, u.aisle_id, u.department_id,
       CASE WHEN p.product_id IS NULL THEN 'inserted'
            WHEN u.product_name IS DISTINCT FROM p.product_name OR u.aisle_id IS DISTINCT FROM p.aisle_id
                 OR u.department_id IS DISTINCT FROM p.department_id THEN 'updated'
            ELSE 'unchanged' END AS action
FROM updates u LEFT JOIN grocery_products p ON u.product_id = p.product_id
UNION ALL
SELECT product_id, product_name, aisle_id, department_id, 'unchanged'
FROM grocery_products ANTI JOIN updates USING (product_id)
"""

_BATCH = "CASE WHEN _ingest_ts < '2024-01-01' THEN 1 WHEN _ingest_ts < '2024-10-01' THEN 2 ELSE 3 END"

FACT_WITH_FIRST_BATCH = f"""
SELECT fact.*, greatest(line_batch, order_batch) AS first_batch
FROM ({ORDER_FACT}) fact
JOIN (SELECT order_id, product_id, min({_BATCH}) AS line_batch FROM ({ALL_LINES}) GROUP BY ALL)
    USING (order_id, product_id)
JOIN (SELECT order_id, {_BATCH} AS order_batch FROM grocery_orders) USING (order_id)
"""

RESTATED_MONTHS = f"""
SELECT year, month, product_category,
       CASE WHEN bool_or(is_old) THEN 'restated' ELSE 'new' END AS change,
       (sum(total_revenue) FILTER (WHERE is_old))::DOUBLE AS old_revenue, sum(total_revenue)::DOUBLE AS new_revenue,
       (sum(units_sold) FILTER (WHERE is_old))::BIGINT AS old_units, sum(units_sold)::BIGINT AS new_units,
       count(*) FILTER (WHERE NOT is_old) AS added_sales
FROM (SELECT *, _ingest_ts < '2024-07-01' AS is_old FROM ({DECIMAL_SALES}))
GROUP BY year, month, product_category HAVING added_sales > 0
"""
