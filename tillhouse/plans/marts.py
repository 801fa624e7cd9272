"""The four gold data marts, each derived from a single silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
)

from tillhouse.functions.money import rounded_mean, rounded_percent, rounded_ratio
from tillhouse.functions.weekdays import day_name
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.differences import KeyBitmap
from tillhouse.plans.fact import cart_order

MONTHLY_KEY = ["year", "month", "product_category"]
SEGMENT_KEY = ["customer_segment", "product_category"]
DOW_HOUR_KEY = ["order_dow", "order_hour_of_day"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "department", "aisle"]
TOP_PRODUCT_COUNT = 20


def monthly_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units, average price and discount, and marketing spend by month and category."""
    revenue = F.sum("total_revenue")
    units = F.sum("units_sold")
    return sales.groupBy(MONTHLY_KEY).agg(
        revenue.alias("total_revenue"),
        units.alias("total_units"),
        rounded_mean("price").alias("avg_price"),
        rounded_mean("discount").alias("avg_discount_pct"),
        F.round(F.sum("marketing_spend"), 2).alias("total_marketing_spend"),
        rounded_ratio(revenue, units).alias("revenue_per_unit"),
    )


def segment_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units, transactions and average ticket by customer segment and category. Supports streaming.

    A sale with a null discount has null revenue but still counts as a transaction.
    """
    revenue = F.sum("total_revenue")
    transactions = count("*")
    return sales.groupBy(SEGMENT_KEY).agg(
        revenue.alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
        transactions.alias("num_transactions"),
        rounded_mean("discount").alias("avg_discount_pct"),
        rounded_ratio(revenue, transactions).alias("avg_ticket"),
    )


def popularity_order() -> list[Column]:
    """Return sort expressions that rank products by descending order count, breaking ties by lowest id."""
    return [desc("times_ordered"), asc("product_id")]


def with_reorder_rate(products: DataFrame) -> DataFrame:
    """Add the percentage of each product's order lines that were reorders."""
    return products.withColumn(
        "reorder_rate_pct",
        rounded_percent(col("times_reordered"), col("times_ordered")),
    )


def top_products(fact: DataFrame) -> DataFrame:
    """Return the 20 most ordered products with their distinct customer count and reorder rate.

    Ranking uses only the id column, so names are read and customer ids are shuffled only for the top products.
    """
    order_counts = fact.groupBy("product_id").agg(count("*").alias("times_ordered"))
    top_product_ids = (
        order_counts.orderBy(popularity_order())
        .limit(TOP_PRODUCT_COUNT)
        .select("product_id")
    )
    totals = (
        fact.join(broadcast(top_product_ids), "product_id", "left_semi")
        .groupBy(PRODUCT_ATTRIBUTES)
        .agg(
            count("*").alias("times_ordered"),
            F.sum("reordered").alias("times_reordered"),
            count_distinct("user_id").alias("unique_customers"),
        )
    )
    return with_reorder_rate(totals)


def orders_by_dow_hour(fact: DataFrame) -> DataFrame:
    """Count orders, and the distinct departments of their first cart items, by weekday and hour."""
    grouped = keep_first(
        _first_line_candidates(fact), ["order_id"], cart_order()
    ).groupBy(DOW_HOUR_KEY)
    counts = grouped.agg(
        count("*").alias("num_orders"),
        count_distinct("department").alias("unique_departments"),
    )
    return counts.select(
        "order_dow", day_name(col("order_dow")).alias("day_name"), *counts.columns[1:]
    )


def _first_line_candidates(fact: DataFrame) -> DataFrame:
    """Pre-filter to lines that could be first in their cart, so tasks avoid sorting every line they read.

    If an order has lines at cart position 1 or lower, only those are kept. Otherwise all of its lines are kept.
    """
    is_first_position = coalesce(col("add_to_cart_order") <= 1, lit(False))
    carts = fact.groupBy("order_id").agg(bool_or(is_first_position).alias("has_start"))
    return KeyBitmap(carts.where(~col("has_start")), "order_id", lazy=True).marked_or(
        fact, is_first_position
    )
