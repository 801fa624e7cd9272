"""Transformations that join the six grocery tables into a denormalized fact table with one row per order line.

Orders and products grow over time, so callers check their size and broadcast them only while they are small.
Larger tables use a shuffle join, in which Spark splits skewed partitions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, lit, struct

from tillhouse.operators.columns import drop_audit_columns
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import measured
from tillhouse.operators.parallelism import has_hot_key, repartition_by_row_count
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import BASKET_FEEDS

LINE_KEY = ["order_id", "product_id"]
FACT_COLUMNS = [
    "order_id",
    "user_id",
    "product_id",
    "product_name",
    "department_id",
    "department",
    "aisle_id",
    "aisle",
    "add_to_cart_order",
    "reordered",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "eval_set",
]


def union_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Union the prior and train order lines, adding a `from_train` flag to identify the source."""
    return prior.withColumn("from_train", lit(False)).unionByName(
        train.withColumn("from_train", lit(True))
    )


def line_dedup_order() -> list[Column]:
    """Return the sort order used to deduplicate order lines. The first row is kept."""
    return [
        asc("from_train"),
        asc_nulls_last("add_to_cart_order"),
        asc_nulls_last("reordered"),
    ]


def line_dedup_rank() -> Column:
    """Encode `line_dedup_order` as a sortable struct that can be stored. The duplicate with the lowest rank is kept."""
    position = col("add_to_cart_order")
    reordered = col("reordered")
    return struct(
        "from_train",
        position.isNull().alias("no_place"),
        position,
        reordered.isNull().alias("no_flag"),
        reordered,
    )


def cart_order() -> list[Column]:
    """Return the sort order for a basket's products: cart position, with ties broken by product id."""
    return [asc_nulls_last("add_to_cart_order"), asc("product_id")]


def best_copies(lines: DataFrame) -> DataFrame:
    """Drop audit columns and deduplicate order lines on `LINE_KEY` using `line_dedup_order`."""
    return keep_first(drop_audit_columns(lines), LINE_KEY, line_dedup_order())


def deduplicate_and_partition_by_order(
    lines: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate` to the lines and repartition them by order into partitions of bounded size.

    One shuffle serves deduplication, the join with orders and per-basket operations. If an order is a hot key,
    deduplication runs first in a separate shuffle, which limits each order to one row per product.
    """
    line_count = lines.count()
    if has_hot_key(lines.dropna(subset="order_id"), line_count, "order_id"):
        return repartition_by_row_count(deduplicate(lines), line_count, "order_id")
    return deduplicate(repartition_by_row_count(lines, line_count, "order_id"))


def clean_customer_orders(orders: DataFrame) -> DataFrame:
    """Drop audit columns and orders with a null `user_id`, and fill null `days_since_prior_order` with 0."""
    return (
        drop_audit_columns(orders)
        .where(col("user_id").isNotNull())
        .fillna({"days_since_prior_order": 0.0})
    )


def enrich_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Left-join aisle and department names onto products. A name is null if its id is null or unmatched."""
    with_aisle = drop_audit_columns(products).join(
        drop_audit_columns(aisles), "aisle_id", "left"
    )
    return with_aisle.join(drop_audit_columns(departments), "department_id", "left")


def join_lines_with_orders(
    lines: DataFrame,
    orders: DataFrame,
    join_strategy: str,
    line_count: int | None = None,
) -> DataFrame:
    """Deduplicate lines and left-join their orders. Order columns are null if the order or customer is unknown.

    Each strategy normally shuffles the lines once. A broadcast join runs after deduplication. A shuffle join runs
    before it, which co-locates duplicates; the remaining lines are shuffled again only if Spark splits a skewed
    order for the join. If `line_count` is given and there is no hot key, both sides are instead repartitioned to
    bound the lines per task, and the lines are sorted once, before the order columns widen them.
    """
    orders = clean_customer_orders(orders).hint(join_strategy)
    if join_strategy == "broadcast":
        return best_copies(lines).join(orders, "order_id", "left")
    if line_count is not None and not has_hot_key(lines, line_count, "order_id"):
        lines, orders = (
            repartition_by_row_count(df, line_count, "order_id")
            for df in (lines, orders)
        )
        return best_copies(lines).join(orders, "order_id", "left")
    return best_copies(drop_audit_columns(lines).join(orders, "order_id", "left"))


def build_order_fact(
    lines: DataFrame, enriched_products: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Build the order fact table from the outputs of `join_lines_with_orders` and `enrich_products`.

    Lines with an unknown order, customer or product are dropped. Name columns are joined last to keep them out of
    the shuffle between lines and orders.
    """
    return (
        lines.dropna(subset="user_id")
        .join(enriched_products, "product_id")
        .select(*FACT_COLUMNS, *extra_columns)
    )


def build_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join deduplicated lines to products and orders, giving the fact rows without aisle and department names.

    Orders are joined last so that the result stays partitioned by order for downstream reports.
    """
    return lines.join(drop_audit_columns(products), "product_id").join(
        clean_customer_orders(orders), "order_id"
    )


def _read_baskets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    prior, train, orders, products = read_bronze_folder(spark, data_dir, *BASKET_FEEDS)
    dimensions = run_concurrently(
        spark, (partial(measured, drop_audit_columns(df)) for df in (orders, products))
    )
    return union_lines(prior, train), *dimensions


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact rows without aisle and department names directly from the bronze tables in `data_dir`."""
    lines, orders, products = _read_baskets(spark, data_dir)
    return build_order_lines(
        deduplicate_and_partition_by_order(lines, best_copies), orders, products
    )


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `load_order_lines`, but omit the cart position and reorder flag so that duplicates need no ranking."""
    lines, orders, products = _read_baskets(spark, data_dir)
    return build_order_lines(
        deduplicate_and_partition_by_order(
            lines.select(LINE_KEY), lambda df: df.distinct()
        ),
        orders,
        products,
    )
