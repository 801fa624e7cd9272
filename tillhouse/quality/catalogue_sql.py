"""DuckDB reference queries that tests use to verify the product catalogue reports."""

from tillhouse.plans.bronze_sql import LOADED_PRODUCTS
from tillhouse.plans.silver_sql import ORDER_FACT

DUPLICATE_PRODUCTS = f"""
WITH listed AS (
    SELECT product_id, p.product_name, count(order_id) AS times_ordered,
           [word FOR word IN string_split(lower(p.product_name), ' ') IF word <> ''] AS words
    FROM grocery_products p LEFT JOIN ({ORDER_FACT}) USING (product_id) GROUP BY product_id, p.product_name)
SELECT product_id, product_name, times_ordered,
       first_value(product_id) OVER (PARTITION BY words ORDER BY times_ordered DESC, product_id) AS main_product_id,
       (sum(times_ordered) OVER (PARTITION BY words))::BIGINT AS combined_orders
FROM listed WHERE len(words) > 0 QUALIFY count(*) OVER (PARTITION BY words) > 1
"""

PRODUCT_VERSIONS = f"""
WITH per_file AS (
    SELECT *, dense_rank() OVER (PARTITION BY product_id ORDER BY _source_file) AS delivery
    FROM ({LOADED_PRODUCTS}) WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, _source_file
        ORDER BY product_name DESC NULLS LAST, aisle_id DESC NULLS LAST, department_id DESC NULLS LAST) = 1)
SELECT product_id, (row_number() OVER history)::INTEGER AS version, product_name, aisle_id, department_id,
       _source_file AS first_file, lead(_source_file) OVER history AS replaced_in_file
FROM per_file p
WHERE NOT EXISTS (
    SELECT 1 FROM per_file
    WHERE product_id = p.product_id AND delivery = p.delivery - 1 AND product_name IS NOT DISTINCT FROM p.product_name
          AND aisle_id IS NOT DISTINCT FROM p.aisle_id AND department_id IS NOT DISTINCT FROM p.department_id)
WINDOW history AS (PARTITION BY product_id ORDER BY delivery)
"""
