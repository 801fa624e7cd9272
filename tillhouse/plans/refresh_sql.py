"""DuckDB reference queries for testing the end-to-end pipelines from raw files to gold."""

from tillhouse.plans.gold_sql import (
    MONTHLY_BY_CATEGORY,
    ORDERS_BY_DOW_HOUR,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
)
from tillhouse.plans.silver_sql import DECIMAL_SALES, ORDER_FACT
from tillhouse.sources.delimited_sql import build_feed_query
from tillhouse.sources.feeds import FEEDS, Feed


def latest_records_sql(feed: Feed) -> str:
    """Build a query for a feed's records, deduplicated to the latest record per key if the feed has one."""
    if not feed.key:
        return build_feed_query(feed)
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ("_source_file", *feed.columns)
    )
    return f"""SELECT * FROM ({build_feed_query(feed)}) WHERE {feed.key} IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY {order_by}) = 1"""


def with_raw_file_sources(query: str) -> str:
    """Wrap the query with CTEs that define each bronze table from its raw files."""
    ctes = (
        f"{feed.name} AS (SELECT *, TIMESTAMP '2025-01-01' AS _ingest_ts FROM ({latest_records_sql(feed)}))"
        for feed in FEEDS
    )
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})"


DERIVED_TABLES = [
    ("silver", "ecommerce_sales", DECIMAL_SALES),
    ("silver", "orders_enriched", ORDER_FACT),
    ("gold", "ecom_monthly_by_category", MONTHLY_BY_CATEGORY),
    ("gold", "ecom_segment_by_category", SEGMENT_BY_CATEGORY),
    ("gold", "top_products", TOP_PRODUCTS),
    ("gold", "orders_by_dow_hour", ORDERS_BY_DOW_HOUR),
]
_TABLES = [
    *(("bronze", feed.name, build_feed_query(feed)) for feed in FEEDS),
    *DERIVED_TABLES,
]

ROW_COUNTS_AFTER_REFRESH = with_raw_file_sources(
    " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for layer, name, query in _TABLES
    )
)

ROW_COUNTS_AFTER_RESTART = f"""
SELECT *, CASE layer WHEN 'bronze' THEN 1 ELSE 2 END AS written_in_attempt FROM ({ROW_COUNTS_AFTER_REFRESH})
"""

MONTHLY_REVENUE_FROM_FILES = with_raw_file_sources(MONTHLY_BY_CATEGORY)
TOP_PRODUCTS_FROM_FILES = with_raw_file_sources(TOP_PRODUCTS)
