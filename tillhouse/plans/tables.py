"""Names of the thirteen lakehouse tables and a helper to count their rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.errors import TableError
from tillhouse.operators.joins import union_all
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import Lakehouse

CLEAN_SALES = "silver.ecommerce_sales"
ORDER_FACT = "silver.orders_enriched"

MONTHLY_BY_CATEGORY = "gold.ecom_monthly_by_category"
SEGMENT_BY_CATEGORY = "gold.ecom_segment_by_category"
TOP_PRODUCTS = "gold.top_products"
ORDERS_BY_DOW_HOUR = "gold.orders_by_dow_hour"

SILVER_TABLES = (CLEAN_SALES, ORDER_FACT)
GOLD_TABLES = (
    MONTHLY_BY_CATEGORY,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
    ORDERS_BY_DOW_HOUR,
)
BRONZE_TABLES = tuple(feed.table for feed in FEEDS)
TABLES_BY_LAYER = (BRONZE_TABLES, SILVER_TABLES, GOLD_TABLES)


def stored_row_counts(lake: Lakehouse, tables: Collection[str]) -> DataFrame:
    """Return `layer`, `table_name` and `row_count` for each stored table. Only Parquet footers are read."""

    def count_rows(table: str) -> DataFrame:
        layer, name = table.split(".")
        labels = lit(layer).alias("layer"), lit(name).alias("table_name")
        return lake.read(table).select(*labels, count("*").alias("row_count"))

    if not tables:
        raise TableError(f"there are no finished tables at {lake.root}")
    return union_all(map(count_rows, tables))
