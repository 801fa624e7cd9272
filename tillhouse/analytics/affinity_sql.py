"""Brute-force DuckDB reference queries used to test the market basket analysis jobs on small datasets."""

from tillhouse.plans.silver_sql import ORDER_FACT

_ORDER_LINES_CTE = f"""
lines AS MATERIALIZED (SELECT order_id, product_id FROM ({ORDER_FACT})),
total AS (SELECT count(DISTINCT order_id) AS n FROM lines),
singles AS (SELECT product_id, count(*) AS orders FROM lines GROUP BY product_id)
"""

ALL_PAIRS = f"""
WITH {_ORDER_LINES_CTE},
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT pairs.*, a.orders AS orders_a, b.orders AS orders_b, (SELECT n FROM total) AS n
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
"""

PAIR_AFFINITY = f"""
SELECT * EXCLUDE (n), orders_both * n / (orders_a * orders_b) AS lift
FROM ({ALL_PAIRS}) WHERE orders_both >= 5 AND orders_both * 10000 >= n
"""


def _build_itemset_cte(size: int) -> str:
    return f"""
    held_{size} AS MATERIALIZED (
        SELECT order_id, list_append(h.items, s.items[1]) AS items
        FROM held_{size - 1} h JOIN held_1 s USING (order_id) WHERE s.items[1] > h.items[-1]
        QUALIFY count(*) OVER (PARTITION BY h.items, s.items) >= (SELECT orders FROM needed))"""


_ITEMSETS_CTE = f"""
WITH {_ORDER_LINES_CTE},
needed AS (SELECT greatest(5, (n + 199) // 200) AS orders FROM total),
held_1 AS MATERIALIZED (
    SELECT order_id, [product_id] AS items FROM lines JOIN singles USING (product_id)
    WHERE orders >= (SELECT orders FROM needed)),
{_build_itemset_cte(2)}, {_build_itemset_cte(3)}, {_build_itemset_cte(4)},
itemsets AS (
    SELECT items, count(*) AS num_orders
    FROM (FROM held_1 UNION ALL FROM held_2 UNION ALL FROM held_3 UNION ALL FROM held_4) GROUP BY items)
"""

FREQUENT_ITEMSETS = f"""
{_ITEMSETS_CTE}
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS num_items, num_orders,
       num_orders / (SELECT n FROM total) AS support
FROM itemsets
"""

ASSOCIATION_RULES = f"""
{_ITEMSETS_CTE},
choices AS (SELECT items, num_orders, unnest(items) AS consequent FROM itemsets)
SELECT array_to_string(a.items, ',') AS antecedent, consequent, c.num_orders, c.num_orders / a.num_orders AS confidence,
       confidence * (SELECT n FROM total) / singles.orders AS lift
FROM choices c
JOIN itemsets a ON a.items = [item FOR item IN c.items IF item <> consequent]
JOIN singles ON product_id = consequent
WHERE 2 * c.num_orders >= a.num_orders
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT product_a, product_b FROM ({ALL_PAIRS})
    WHERE orders_both >= 3 AND orders_both * 20 >= orders_a + orders_b - orders_both),
links(product_id, neighbour) AS (FROM strong UNION ALL SELECT product_b, product_a FROM strong),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE neighbour > origin),
members AS (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, num_links
FROM members JOIN (SELECT product_id, count(*) AS num_links FROM links GROUP BY product_id) USING (product_id)
"""
