"""DuckDB reference queries used to test the sales reports."""

from tillhouse.functions.money_sql import rounded_quotient_sql
from tillhouse.plans.silver_sql import DECIMAL_SALES

SALES_CUBE = f"""
SELECT grouping(year, product_category, customer_segment)::INTEGER AS rolled_up,
       year, product_category, customer_segment,
       count(*) AS num_transactions, sum(units_sold)::BIGINT AS total_units, sum(total_revenue)::DOUBLE AS total_revenue
FROM ({DECIMAL_SALES}) GROUP BY CUBE (year, product_category, customer_segment) HAVING count(*) > 0
"""


def _growth_percent_sql(baseline: str) -> str:
    return f"""CASE WHEN {baseline} > 0 THEN {rounded_quotient_sql(f"100 * (m.revenue - {baseline})", baseline)} END"""


CATEGORY_GROWTH = f"""
WITH months AS (
    SELECT year, month, product_category AS category, sum(total_revenue) AS revenue FROM ({DECIMAL_SALES}) GROUP BY ALL)
SELECT m.year, m.month, m.category AS product_category, m.revenue::DOUBLE AS total_revenue,
       {_growth_percent_sql("p.revenue")} AS month_growth_pct, {_growth_percent_sql("y.revenue")} AS year_growth_pct,
       (SELECT sum(revenue) FROM months e
        WHERE e.category = m.category AND e.year = m.year AND e.month <= m.month)::DOUBLE AS ytd_revenue
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.year * 12 + p.month + 1 = m.year * 12 + m.month
LEFT JOIN months y ON y.category = m.category AND y.year + 1 = m.year AND y.month = m.month
"""

DISCOUNT_BANDS = f"""
SELECT product_category,
       CASE WHEN discount IS NULL THEN 'unknown' WHEN discount < 0 OR discount > 100 THEN 'invalid'
            WHEN discount = 0 THEN 'none' WHEN discount <= 10 THEN 'low' WHEN discount <= 25 THEN 'medium'
            ELSE 'high' END AS band,
       count(*) AS num_sales, {rounded_quotient_sql("sum(units_sold)", "count(*)")} AS avg_units,
       sum(s.total_revenue)::DOUBLE AS total_revenue,
       {rounded_quotient_sql("sum(price::DECIMAL(24,4) * units_sold - s.total_revenue)")} AS discount_cost
FROM ({DECIMAL_SALES}) s GROUP BY product_category, band
"""

MARKETING_RETURN = f"""
SELECT year, product_category, count(*) AS num_sales,
       sum(s.total_revenue)::DOUBLE AS total_revenue, sum(marketing_spend)::DOUBLE AS total_spend,
       CASE WHEN total_spend > 0 THEN sum(s.total_revenue)::DOUBLE / total_spend END AS revenue_per_spend,
       CASE WHEN count(DISTINCT marketing_spend) > 1 AND count(DISTINCT units_sold) > 1
            THEN corr(marketing_spend, units_sold) END AS spend_units_correlation
FROM ({DECIMAL_SALES}) s WHERE s.total_revenue IS NOT NULL AND marketing_spend IS NOT NULL
GROUP BY year, product_category
"""

PRICE_OUTLIERS = f"""
WITH sales AS ({DECIMAL_SALES}),
quartiles AS (
    SELECT product_category, list(price ORDER BY price)[(count(*) + 3) // 4] AS lower_quartile,
           list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM sales GROUP BY product_category)
SELECT sale_date, product_category, sales.price::DOUBLE AS price, units_sold, _source_file,
       lower_quartile::DOUBLE AS q1, upper_quartile::DOUBLE AS q3,
       CASE WHEN sales.price > 4 * upper_quartile - 3 * lower_quartile THEN 'high'
            WHEN sales.price < 4 * lower_quartile - 3 * upper_quartile THEN 'low' END AS side
FROM sales JOIN quartiles USING (product_category) WHERE side IS NOT NULL
"""

REVENUE_SPIKES = f"""
WITH daily AS (
    SELECT product_category, sale_date, coalesce(sum(total_revenue), 0) AS amount FROM ({DECIMAL_SALES}) GROUP BY ALL),
compared AS (
    SELECT d.product_category, d.sale_date, d.amount,
           CASE WHEN d.sale_date - min(e.sale_date) >= 28
                THEN coalesce(sum(e.amount) FILTER (WHERE d.sale_date - e.sale_date BETWEEN 1 AND 28), 0) END AS past
    FROM daily d JOIN daily e ON d.product_category = e.product_category AND e.sale_date <= d.sale_date
    GROUP BY d.product_category, d.sale_date, d.amount)
SELECT product_category, sale_date, amount::DOUBLE AS revenue, past::DOUBLE / 28 AS trailing_avg,
       coalesce(past > 0 AND 28 * amount > 3 * past, false) AS is_spike
FROM compared
"""

PRICE_ELASTICITY = f"""
WITH logs AS (SELECT product_category, ln(price::DOUBLE) AS x, ln(units_sold) AS y FROM ({DECIMAL_SALES}))
SELECT product_category, count(*) AS num_sales,
       CASE WHEN count(DISTINCT x) = 1 THEN NULL WHEN count(DISTINCT y) = 1 THEN 0
            ELSE covar_pop(x, y) / var_pop(x) END AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN pow(corr(x, y), 2) END AS r_squared
FROM logs GROUP BY product_category
"""

CARRIED_SPEND = f"""
WITH daily AS (
    SELECT product_category, sale_date, sum(units_sold)::BIGINT AS total_units,
           sum(CASE WHEN marketing_spend > 0 THEN marketing_spend ELSE 0 END)::DOUBLE AS spend
    FROM ({DECIMAL_SALES}) GROUP BY ALL)
SELECT d.*, sum(e.spend * pow(0.8, d.sale_date - e.sale_date)) AS carried_spend
FROM daily d JOIN daily e ON d.product_category = e.product_category AND e.sale_date <= d.sale_date
GROUP BY ALL
"""
