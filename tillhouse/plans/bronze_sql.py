"""DuckDB reference queries that tests use to validate the bronze jobs."""

from tillhouse.sources.delimited_sql import FILE_RECORDS, build_feed_query
from tillhouse.sources.feeds import ORDERS, PRIOR_LINES, PRODUCTS, SALES, TRAIN_LINES

RAW_FILE_INVENTORY = """
SELECT file_path,
       CASE WHEN contains(file_path, '/') THEN string_split(file_path, '/')[1] END AS folder,
       string_split(file_path, '/')[-1] AS file_name,
       CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes,
       count(*) AS line_count,
       max(landed_ts) AS landed_ts
FROM raw_lines GROUP BY file_path
"""

LOAD_SUMMARY = f"""
WITH feeds(table_name, column_count) AS (
    VALUES ('ecommerce_sales', 9), ('grocery_orders', 9), ('order_products_prior', 6), ('order_products_train', 6),
           ('grocery_products', 6), ('grocery_aisles', 4), ('grocery_departments', 4)),
loaded AS (
    SELECT table_name, count(line_no) AS row_count, column_count
    FROM feeds LEFT JOIN ({FILE_RECORDS}) USING (table_name) GROUP BY table_name, column_count)
SELECT * FROM loaded UNION ALL SELECT 'total', CAST(sum(row_count) AS BIGINT), NULL FROM loaded
"""

LOADED_SALES = build_feed_query(SALES)
LOADED_PRODUCTS = build_feed_query(PRODUCTS)
LOADED_ORDERS = build_feed_query(ORDERS)
LOADED_LINES = f"""
SELECT 'order_products_prior' AS table_name, * FROM ({build_feed_query(PRIOR_LINES)})
UNION ALL SELECT 'order_products_train', * FROM ({build_feed_query(TRAIN_LINES)})
"""
