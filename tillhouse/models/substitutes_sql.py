"""Brute-force DuckDB reference query for product substitutes, used in tests to validate the job on small data."""

from tillhouse.plans.silver_sql import ORDER_FACT

PRODUCT_SUBSTITUTES = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) - 1 AS others
    FROM (SELECT product_id, min(order_id) AS order_id FROM ({ORDER_FACT}) GROUP BY user_id, product_id)),
firsts AS MATERIALIZED (
    SELECT *, sum(others) OVER (PARTITION BY product_id) AS partners, sum(others) OVER () AS total FROM placed),
pairs AS (
    SELECT a.product_id, b.product_id AS companion, count(*) AS together,
           count(*) * max(a.total) / max(a.partners * b.partners) AS lift
    FROM firsts a JOIN firsts b USING (order_id)
    WHERE a.product_id <> b.product_id GROUP BY a.product_id, b.product_id HAVING count(*) >= 3),
company AS MATERIALIZED (
    SELECT product_id, companion, aisle_id,
           ln(evidence) / sqrt(sum(ln(evidence) ** 2) OVER (PARTITION BY product_id)) AS weight
    FROM (SELECT *, 2 * together * (ln(lift) - 1 + 1 / lift) AS evidence FROM pairs)
    JOIN grocery_products USING (product_id) WHERE lift >= 2 AND evidence >= 25),
seats AS (
    SELECT a.product_id, list(DISTINCT row(coalesce(a.aisle_id, b.aisle_id))::VARCHAR) AS aisles
    FROM company a JOIN company b USING (companion) GROUP BY a.product_id),
rivals AS (
    SELECT a.product_id, b.product_id AS substitute_id, count(*) AS shared_companions,
           round(sum(a.weight * b.weight) * count(*) / (count(*) + 1), 9) AS similarity
    FROM (FROM company JOIN seats USING (product_id)) a JOIN (FROM company JOIN seats USING (product_id)) b
        USING (companion)
    WHERE a.product_id <> b.product_id AND list_has_any(a.aisles, b.aisles) GROUP BY a.product_id, b.product_id)
SELECT r.product_id,
       row_number() OVER (PARTITION BY r.product_id ORDER BY similarity DESC, substitute_id)::INTEGER AS place,
       substitute_id, shared_companions, similarity
FROM rivals r ANTI JOIN company c ON r.product_id = c.product_id AND substitute_id = companion
QUALIFY place <= 5
"""
