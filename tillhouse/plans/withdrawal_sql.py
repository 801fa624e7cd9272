"""DuckDB reference queries that tests use to verify a load rollback, expressed as a diff of two full builds."""

from tillhouse.plans.refresh_sql import DERIVED_TABLES
from tillhouse.sources.feeds import FEEDS


def with_event_filter(condition: str, query: str) -> str:
    """Wrap `query` so that it reads only the sales, orders and order lines matching `condition`."""
    table_names = (
        "ecommerce_sales",
        "grocery_orders",
        "order_products_prior",
        "order_products_train",
    )
    return f"WITH {', '.join(f'{name} AS (FROM main.{name} WHERE {condition})' for name in table_names)} FROM ({query})"


def _table_diff_sql(layer: str, table_name: str, query: str) -> str:
    return f"""(
        WITH old AS MATERIALIZED ({query}),
        new AS MATERIALIZED ({with_event_filter("_ingest_ts::DATE NOT BETWEEN '2024-03-04' AND '2024-03-10'", query)})
        SELECT '{layer}' AS layer, '{table_name}' AS table_name,
               (SELECT count(*) FROM old) AS rows_before, (SELECT count(*) FROM new) AS rows_after,
               (SELECT count(*) FROM (FROM old EXCEPT ALL FROM new)) AS removed_rows,
               (SELECT count(*) FROM (FROM new EXCEPT ALL FROM old)) AS added_rows)"""


CHANGES_BY_TABLE = " UNION ALL ".join(
    _table_diff_sql(*table)
    for table in [
        *(("bronze", feed.name, f"FROM {feed.name}") for feed in FEEDS),
        *DERIVED_TABLES,
    ]
)
