"""DuckDB reference SQL used to test the data quality reports for online sales."""

from tillhouse.plans.silver_sql import DECIMAL_SALES, PARSE_EXPRESSIONS, VALID_SALES
from tillhouse.sources.feeds import SALES

REJECTED_SALES = f"""
SELECT *, CASE WHEN {PARSE_EXPRESSIONS["sale_date"]} IS NULL THEN 'bad_date'
               WHEN product_category IS NULL THEN 'no_category'
               WHEN {PARSE_EXPRESSIONS["price"]} IS NULL THEN 'bad_price'
               WHEN {PARSE_EXPRESSIONS["units_sold"]} IS NULL THEN 'bad_units'
               WHEN {PARSE_EXPRESSIONS["price"]} <= 0 THEN 'price_not_positive'
               WHEN {PARSE_EXPRESSIONS["units_sold"]} <= 0 THEN 'units_not_positive' END AS reason
FROM ecommerce_sales WHERE reason IS NOT NULL
"""

CROSS_FILE_DUPLICATES = f"""
SELECT sale_date, product_category, s.price::DOUBLE AS price, s.discount::DOUBLE AS discount, customer_segment,
       s.marketing_spend::DOUBLE AS marketing_spend, units_sold,
       count(DISTINCT _source_file) AS num_files,
       first(_source_file ORDER BY _ingest_ts, _source_file) AS first_file,
       (sum(total_revenue) - max(total_revenue))::DOUBLE AS surplus_revenue
FROM ({DECIMAL_SALES}) s
GROUP BY sale_date, product_category, s.price, s.discount, customer_segment, s.marketing_spend, units_sold
HAVING num_files > 1
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
               count({name}) - count({PARSE_EXPRESSIONS.get(name, name)}) AS unreadable_rows,
               count(DISTINCT {name}) AS distinct_values, max(length({name}))::INTEGER AS max_length
        FROM ecommerce_sales"""
    for name in SALES.columns
)

FILE_LINEAGE = f"""
WITH delivered AS (SELECT _source_file, count(*) AS bronze_rows FROM ecommerce_sales GROUP BY ALL),
accepted AS (SELECT _source_file, count(*) AS valid_rows FROM ({VALID_SALES}) GROUP BY ALL),
cleaned AS (
    SELECT _source_file, count(*) AS kept, count(*) FILTER (WHERE _ingest_ts::DATE - sale_date >= 2) AS late,
           min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
           sum(total_revenue)::DOUBLE AS total_revenue
    FROM ({DECIMAL_SALES}) GROUP BY _source_file)
SELECT _source_file, bronze_rows, bronze_rows - coalesce(valid_rows, 0) AS rejected_rows,
       coalesce(valid_rows - kept, 0) AS repeated_rows, coalesce(kept, 0) AS silver_rows,
       coalesce(late, 0) AS late_rows, first_sale_date, last_sale_date, total_revenue
FROM delivered LEFT JOIN accepted USING (_source_file) LEFT JOIN cleaned USING (_source_file)
"""
