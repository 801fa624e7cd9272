"""DuckDB reference queries that tests use to verify the output of the silver jobs."""

from tillhouse.functions.money_sql import rounded_quotient_sql, scaled_integer_sql
from tillhouse.sources.delimited_sql import parse_value, parse_date

_AMOUNT_PATTERN = r"[+-]?[0-9]{1,8}(\.[0-9]{1,4})?"

PARSE_EXPRESSIONS = {
    "sale_date": parse_date("sale_date"),
    "price": parse_value("price", _AMOUNT_PATTERN, "DECIMAL(12,4)"),
    "discount": parse_value("discount", _AMOUNT_PATTERN, "DECIMAL(12,4)"),
    "marketing_spend": parse_value("marketing_spend", _AMOUNT_PATTERN, "DECIMAL(12,4)"),
    "units_sold": parse_value("units_sold", "[+-]?[0-9]{1,9}", "INTEGER"),
}

VALID_SALES = f"""
SELECT * FROM (
    SELECT * REPLACE ({", ".join(f"{value} AS {name}" for name, value in PARSE_EXPRESSIONS.items())}) FROM ecommerce_sales)
WHERE sale_date IS NOT NULL AND product_category IS NOT NULL AND price > 0 AND units_sold > 0
"""

DECIMAL_SALES = f"""
SELECT sale_date, product_category, price, discount, customer_segment, marketing_spend, units_sold,
       CAST(sign(product) * ((abs(product) + 50000000) // 100000000) AS DECIMAL(30,0)) * 0.01 AS total_revenue,
       CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, _ingest_ts, _source_file
FROM (SELECT DISTINCT *, {scaled_integer_sql("price")} * units_sold * (1000000 - {scaled_integer_sql("discount")}) AS product
      FROM ({VALID_SALES}))
"""

CLEAN_SALES = f"""
SELECT * REPLACE (price::DOUBLE AS price, discount::DOUBLE AS discount, marketing_spend::DOUBLE AS marketing_spend,
                  total_revenue::DOUBLE AS total_revenue)
FROM ({DECIMAL_SALES})
"""

ALL_LINES = "SELECT *, 0 AS origin FROM order_products_prior UNION ALL SELECT *, 1 FROM order_products_train"

DEDUPLICATED_LINES = f"""
SELECT * FROM ({ALL_LINES})
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY origin, add_to_cart_order NULLS LAST, reordered NULLS LAST) = 1
"""

CUSTOMER_ORDERS = """
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       CASE WHEN NOT isnan(days_since_prior_order) THEN days_since_prior_order ELSE 0 END AS days_since_prior_order
FROM grocery_orders WHERE user_id IS NOT NULL
"""

ORDER_FACT = f"""
SELECT order_id, user_id, product_id, product_name, department_id, department, aisle_id, aisle, add_to_cart_order,
       reordered, order_number, order_dow, order_hour_of_day, days_since_prior_order, eval_set
FROM ({DEDUPLICATED_LINES})
JOIN ({CUSTOMER_ORDERS}) USING (order_id)
JOIN grocery_products USING (product_id)
LEFT JOIN grocery_aisles USING (aisle_id)
LEFT JOIN grocery_departments USING (department_id)
"""

LAYER_COMPARISON = f"""
SELECT *, bronze_rows - silver_rows AS removed_rows,
       coalesce({rounded_quotient_sql("100 * (bronze_rows - silver_rows)", "bronze_rows")}, 0) AS removed_pct
FROM (SELECT 'ecommerce' AS source, (SELECT count(*) FROM ecommerce_sales) AS bronze_rows,
             (SELECT count(*) FROM ({DECIMAL_SALES})) AS silver_rows
      UNION ALL
      SELECT 'grocery', (SELECT count(*) FROM ({ALL_LINES})), (SELECT count(*) FROM ({ORDER_FACT})))
"""
