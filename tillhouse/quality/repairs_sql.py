"""DuckDB reference SQL used to test the sales repair job."""

from tillhouse.plans.silver_sql import CLEAN_SALES
from tillhouse.quality.sales_sql import REJECTED_SALES


def _normalize_decimal_separator(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]+,[0-9][0-9]?'), replace({expr}, ',', '.'), {expr})"


def _normalize_amount(column: str) -> str:
    amount = f"regexp_replace(trim({column}, ' '), '^[$] ?', '')"
    has_spaced_thousands = (
        f"regexp_full_match({amount}, '[0-9]{{1,3}}( [0-9]{{3}})+([.,][0-9]+)?')"
    )
    return _normalize_decimal_separator(
        f"if({has_spaced_thousands}, replace({amount}, ' ', ''), {amount})"
    )


_NORMALIZED_DISCOUNT = _normalize_decimal_separator(
    "regexp_replace(trim(discount, ' '), ' ?%$', '')"
)

REPAIRED_SALES = f"""
WITH rejected AS (SELECT *, trim(sale_date, ' ') AS day FROM ({REJECTED_SALES}))
SELECT * FROM (
    WITH ecommerce_sales AS (
        SELECT if(regexp_full_match(day, '([0-9]{{2}}[-/.]){{2}}[0-9]{{4}}'),
                  concat_ws('-', day[7:10], day[4:5], day[1:2]), day) AS sale_date,
               product_category, {_normalize_amount("price")} AS price, {_NORMALIZED_DISCOUNT} AS discount, customer_segment,
               {_normalize_amount("marketing_spend")} AS marketing_spend,
               regexp_replace(trim(units_sold, ' '), 'pcs$', '') AS units_sold, _ingest_ts, _source_file
        FROM rejected)
    SELECT * FROM ({CLEAN_SALES}))
"""
