"""Gold layer: publish the data marts from the stored silver tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillhouse.operators.columns import to_reader_view, with_processing_timestamp
from tillhouse.operators.joins import union_all
from tillhouse.plans import marts
from tillhouse.plans.silver import write_clean_sales, write_order_fact, write_silver
from tillhouse.plans.tables import (
    CLEAN_SALES,
    MONTHLY_BY_CATEGORY,
    ORDER_FACT,
    ORDERS_BY_DOW_HOUR,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lakehouse, WriteResult


class Mart(NamedTuple):
    """A gold table definition: source table, build function, key, and the column summed to reconcile with silver."""

    source: str
    build: Callable[[DataFrame], DataFrame]
    key: list[str]
    control_column: str


MARTS = {
    MONTHLY_BY_CATEGORY: Mart(
        CLEAN_SALES, marts.monthly_by_category, marts.MONTHLY_KEY, "total_units"
    ),
    SEGMENT_BY_CATEGORY: Mart(
        CLEAN_SALES, marts.segment_by_category, marts.SEGMENT_KEY, "total_units"
    ),
    TOP_PRODUCTS: Mart(ORDER_FACT, marts.top_products, ["product_id"], "times_ordered"),
    ORDERS_BY_DOW_HOUR: Mart(
        ORDER_FACT, marts.orders_by_dow_hour, marts.DOW_HOUR_KEY, "num_orders"
    ),
}


def publish(lake: Lakehouse, table: str) -> WriteResult:
    """Overwrite one gold table from its silver source. Rows are stored unsorted; ordering is left to readers."""
    mart = MARTS[table]
    return lake.write(
        table, with_processing_timestamp(mart.build(lake.read(mart.source)), "gold")
    )


def publish_gold(lake: Lakehouse) -> list[WriteResult]:
    """Overwrite all four gold tables from the existing silver tables."""
    return run_concurrently(
        lake.spark, (partial(publish, lake, table) for table in MARTS)
    )


def compute_control_totals(table: str, df: DataFrame, control_column: str) -> DataFrame:
    """Return one row with the gold table's name, the row count of `df` and the sum of `control_column`."""
    return df.select(
        lit(table.removeprefix("gold.")).alias("table_name"),
        count("*").alias("row_count"),
        coalesce(F.sum(control_column), lit(0)).alias("control_total"),
    )


def control_totals(lake: Lakehouse) -> DataFrame:
    """Return the row count and control total of each stored gold table."""
    return union_all(
        compute_control_totals(table, lake.read(table), mart.control_column)
        for table, mart in MARTS.items()
    )


def publish_from_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write one gold table and its silver source from the bronze tables in `data_dir`, and return the gold table."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    write_source = (
        write_clean_sales if MARTS[table].source == CLEAN_SALES else write_order_fact
    )
    write_source(lake)
    publish(lake, table)
    return lake.read(table)


def gold_monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, units, price, discount and marketing spend per month and category."""
    return to_reader_view(publish_from_bronze(spark, data_dir, MONTHLY_BY_CATEGORY))


def gold_segment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, units, transaction count and average ticket per customer segment and category."""
    return to_reader_view(publish_from_bronze(spark, data_dir, SEGMENT_BY_CATEGORY))


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 20 most ordered grocery products with their unique customer count and reorder rate."""
    return to_reader_view(publish_from_bronze(spark, data_dir, TOP_PRODUCTS))


def gold_orders_by_dow_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish grocery order counts by day of week and hour."""
    return to_reader_view(publish_from_bronze(spark, data_dir, ORDERS_BY_DOW_HOUR))


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four gold tables and return each one's row count and control total."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    write_silver(lake)
    publish_gold(lake)
    return control_totals(lake)
