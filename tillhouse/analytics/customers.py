"""Grocery customer reports. A shared account can own a large fraction of all orders, so to avoid skew no step
shuffles all of a customer's rows to a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import finite
from tillhouse.operators.ordered import (
    SLICE_COLUMN,
    running_totals,
    exact_order_statistics,
)
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.plans.fact import LINE_KEY, load_order_lines, load_purchases
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.scratch import materialize


def profile_customers(fact: DataFrame) -> DataFrame:
    """Compute each customer's volume, distinct products, reorder share and top department and weekday in one pass."""
    order_cols = ["order_id", "order_dow"]
    product_cols = ["product_id", "department_id"]
    grouping_sets = [["user_id", *order_cols], ["user_id", *product_cols]]
    is_order = col("is_order")
    counts = (
        fact.groupingSets(grouping_sets, "user_id", *order_cols, *product_cols)
        .agg(
            count("*").alias("lines"),
            count_if(col("reordered") == 1).alias("reordered"),
        )
        .groupBy(
            "user_id",
            col("order_id").isNotNull().alias("is_order"),
            "order_dow",
            "department_id",
        )
        .agg(
            count("*").alias("ids"),
            F.sum("lines").alias("lines"),
            F.sum("reordered").alias("reordered"),
        )
    )

    def weighted_mode(value_col: str, weight_col: str) -> Column:
        return F.min(
            when(col(value_col).isNotNull(), struct(-col(weight_col), value_col))
        )[value_col]

    orders, lines, reordered = (
        F.sum(when(is_order, col(name))) for name in ("ids", "lines", "reordered")
    )
    return counts.groupBy("user_id").agg(
        orders.alias("num_orders"),
        F.sum(when(~is_order, col("ids"))).alias("num_products"),
        lines.alias("num_lines"),
        (lines / orders).alias("avg_basket_size"),
        (reordered / lines).alias("reorder_share"),
        weighted_mode("department_id", "lines").alias("top_department_id"),
        weighted_mode("order_dow", "ids").alias("usual_dow"),
    )


def _build_order_timeline(orders: DataFrame) -> DataFrame:
    """Return each order's cumulative `day` offset in its customer's history and its range partition, `_slice`."""
    gap_days = greatest(finite(col("days_since_prior_order")), lit(0.0))
    history = orders.dropna(subset="user_id").select(
        "order_id", "user_id", "order_number", gap_days.alias("wait")
    )
    sort_order = [asc_nulls_last("order_number"), "order_id"]
    return running_totals(history, {"day": col("wait")}, sort_order, ["user_id"]).drop(
        "order_number", "wait"
    )


def _compute_purchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute the days between a customer's consecutive purchases of a product, within and then across slices."""
    keys = ["user_id", "product_id"]
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("day")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = purchases.withColumns(
        {
            "before": lag("day").over(slice_window),
            "last": F.max("day").over(full_window),
        }
    )
    prev_slice_last_day = lag("last").over(
        Window.partitionBy(keys).orderBy(SLICE_COLUMN)
    )
    across_slices = lagged.where(col("before").isNull()).withColumn(
        "before", prev_slice_last_day
    )
    repurchases = lagged.unionByName(across_slices).where(col("before").isNotNull())
    return repurchases.select(*keys, (col("day") - col("before")).alias("gap"))


def measure_repurchase(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the mean and exact median repurchase interval, in days, for each product.

    Elapsed time accumulates over all of a customer's `orders`, since orders without lines also advance the timeline.
    """
    gaps = materialize(
        _compute_purchase_intervals(
            fact.select(LINE_KEY).join(_build_order_timeline(orders), "order_id")
        )
    )
    median_ranks = {
        "lower": lambda size: ceil(size / 2),
        "upper": lambda size: floor(size / 2) + 1,
    }
    medians = exact_order_statistics(gaps, ["product_id"], "gap", median_ranks)
    totals = gaps.groupBy("product_id").agg(
        count("*").alias("num_gaps"),
        count_distinct("user_id").alias("repeat_customers"),
        avg("gap").alias("avg_days"),
    )
    median = ((col("lower") + col("upper")) / 2).alias("median_days")
    return totals.join(medians, "product_id").select(*totals.columns, median)


def retention_curve(orders: DataFrame) -> DataFrame:
    """Compute how many customers reach each order count and the share of them who order again."""
    per_customer = (
        orders.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("num_orders"))
    )
    histogram = per_customer.groupBy("num_orders").agg(count("*").alias("customers"))
    customers = col("customers")
    customers_at_least = col("customers_at_least")
    curve = running_totals(
        histogram, {"customers_at_least": customers}, [desc("num_orders")]
    )
    return curve.select(
        "num_orders",
        customers,
        customers_at_least,
        (customers_at_least / curve.agg(F.sum(customers)).scalar()).alias(
            "reached_share"
        ),
        ((customers_at_least - customers) / customers_at_least).alias(
            "continued_share"
        ),
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grocery customer's purchase profile."""
    return profile_customers(load_order_lines(spark, data_dir))


def repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's repurchase interval in days."""
    return measure_repurchase(
        load_purchases(spark, data_dir), *read_bronze_folder(spark, data_dir, ORDERS)
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers reach each order count."""
    return retention_curve(*read_bronze_folder(spark, data_dir, ORDERS))
