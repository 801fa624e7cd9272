"""DuckDB reference queries for testing the final output of streams that have no batch equivalent."""

from tillhouse.plans.silver_sql import ALL_LINES, DECIMAL_SALES
from tillhouse.sources.delimited_sql import FILE_RECORDS

ROWS_PER_FILE = f"""
SELECT file_path AS _source_file, table_name, count(*) AS row_count
FROM ({FILE_RECORDS}) WHERE table_name IS NOT NULL GROUP BY ALL
"""

SLIDING_REVENUE = f"""
SELECT window_start, product_category, count(*) FILTER (WHERE NOT late) AS num_sales,
       coalesce(sum(units_sold) FILTER (WHERE NOT late), 0)::BIGINT AS total_units,
       coalesce(sum(total_revenue) FILTER (WHERE NOT late), 0)::DOUBLE AS total_revenue,
       count(*) FILTER (WHERE late) AS late_sales
FROM (SELECT *, sale_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, _ingest_ts::DATE - sale_date > 30 AS late
      FROM ({DECIMAL_SALES}))
GROUP BY window_start, product_category
"""

LINE_MATCHES = f"""
SELECT l.order_id, product_id, line_ts, o.order_id IS NOT NULL AS matched, o._ingest_ts AS order_ts, user_id
FROM (SELECT DISTINCT order_id, product_id, _ingest_ts AS line_ts FROM ({ALL_LINES})
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL) l
LEFT JOIN grocery_orders o
    ON l.order_id = o.order_id AND abs(epoch_us(o._ingest_ts) - epoch_us(line_ts)) <= 72 * 3600000000
"""

CUSTOMER_STATE = """
SELECT user_id, count(*) AS num_orders, min(_ingest_ts) AS first_ts, max(_ingest_ts) AS last_ts,
       first(order_id ORDER BY order_number DESC NULLS LAST, order_id DESC) AS last_order_id,
       max(order_number) AS last_order_number,
       avg(days_since_prior_order) FILTER (WHERE isfinite(days_since_prior_order)) AS avg_days_between
FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""
