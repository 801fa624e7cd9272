"""DuckDB reference queries that tests use to verify the grocery data-quality reports."""

from tillhouse.functions.money_sql import rounded_quotient_sql
from tillhouse.plans.silver_sql import ALL_LINES, DEDUPLICATED_LINES, ORDER_FACT
from tillhouse.sources.feeds import GROCERY_FEEDS

INPUT_COUNTS = f"""
SELECT 'distinct_lines' AS input_name, count(*) AS row_count
FROM (SELECT DISTINCT order_id, product_id FROM ({ALL_LINES}))
""" + "".join(
    f" UNION ALL SELECT '{feed.name}', count(*) FROM {feed.name}"
    for feed in GROCERY_FEEDS
)

LINE_OUTCOMES = f"""
WITH judged AS (
    SELECT CASE WHEN l.order_id IS NULL OR l.product_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY l.order_id, l.product_id) > 1 THEN 'repeat'
                WHEN o.order_id IS NULL THEN 'no_order'
                WHEN p.product_id IS NULL THEN 'no_product'
                WHEN o.user_id IS NULL THEN 'no_user' ELSE 'kept' END AS fate
    FROM ({ALL_LINES}) l
    LEFT JOIN grocery_orders o ON l.order_id = o.order_id
    LEFT JOIN grocery_products p ON l.product_id = p.product_id),
outcomes AS (SELECT unnest(['null_id', 'repeat', 'no_order', 'no_product', 'no_user', 'kept']) AS outcome)
SELECT outcome, count(fate) AS num_lines,
       coalesce({rounded_quotient_sql("100 * count(fate)", "(SELECT count(*) FROM judged)")}, 0) AS share_pct
FROM outcomes LEFT JOIN judged ON fate = outcome GROUP BY outcome
"""

DUPLICATE_LINES = f"""
SELECT copies.*, add_to_cart_order, reordered
FROM (SELECT order_id, product_id, count(*) FILTER (WHERE origin = 0) AS prior_copies,
             count(*) FILTER (WHERE origin = 1) AS train_copies,
             count(DISTINCT [add_to_cart_order, reordered]) AS num_versions
      FROM ({ALL_LINES}) GROUP BY order_id, product_id HAVING count(*) > 1) copies
JOIN ({DEDUPLICATED_LINES}) USING (order_id, product_id)
"""

_FOREIGN_KEYS = [
    ("order_products_prior", "order_id", "grocery_orders"),
    ("order_products_prior", "product_id", "grocery_products"),
    ("order_products_train", "order_id", "grocery_orders"),
    ("order_products_train", "product_id", "grocery_products"),
    ("grocery_products", "aisle_id", "grocery_aisles"),
    ("grocery_products", "department_id", "grocery_departments"),
]

REFERENTIAL_INTEGRITY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS id_column, count(*) AS child_rows,
               count(*) - count(c.{key}) AS null_rows,
               count(c.{key}) FILTER (WHERE p.{key} IS NULL) AS orphan_rows,
               count(DISTINCT c.{key}) FILTER (WHERE p.{key} IS NULL) AS orphan_ids,
               (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({key})) AS unused_parent_rows
        FROM {child} c LEFT JOIN {parent} p ON c.{key} = p.{key}"""
    for child, key, parent in _FOREIGN_KEYS
)

MISSING_ORDER_RANGES = f"""
WITH lost AS (SELECT order_id FROM ({ALL_LINES}) ANTI JOIN grocery_orders USING (order_id) WHERE order_id IS NOT NULL)
SELECT min(lost.order_id) AS first_order_id, max(lost.order_id) AS last_order_id,
       count(DISTINCT lost.order_id) AS missing_orders, count(*) AS lost_lines
FROM lost ASOF LEFT JOIN grocery_orders below ON lost.order_id > below.order_id
GROUP BY below.order_id
"""

BROKEN_SEQUENCES = """
SELECT user_id, count(*) AS num_orders, count(*) - count(number) AS unnumbered_orders,
       coalesce(max(number), 0) AS highest_number,
       coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers,
       count(DISTINCT number) FILTER (WHERE uses > 1) AS repeated_numbers
FROM (SELECT user_id, CASE WHEN order_number >= 1 THEN order_number END AS number,
             count(*) OVER (PARTITION BY user_id, order_number) AS uses
      FROM grocery_orders WHERE user_id IS NOT NULL)
GROUP BY user_id HAVING unnumbered_orders + missing_numbers + repeated_numbers > 0
"""

REORDER_FLAG_CHECKS = f"""
SELECT product_id, count(*) AS times_ordered, count(*) FILTER (WHERE is_repeat) AS repeat_lines,
       count(*) FILTER (WHERE reordered = 1) AS flagged_lines,
       count(*) FILTER (WHERE reordered = 1 AND NOT is_repeat) AS unsupported_flags,
       count(*) FILTER (WHERE reordered = 0 AND is_repeat) AS missed_flags,
       count(*) FILTER (WHERE reordered IS NULL OR reordered NOT IN (0, 1)) AS unknown_flags
FROM (SELECT *, row_number() OVER history > 1 AS is_repeat FROM ({ORDER_FACT})
      WINDOW history AS (PARTITION BY user_id, product_id ORDER BY order_number NULLS LAST, order_id))
GROUP BY product_id
"""
