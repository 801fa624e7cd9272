"""Data-quality reports on the bronze grocery tables: reconciliation with the fact table and completeness checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.money import rounded_percent
from tillhouse.operators.joins import measured, union_all
from tillhouse.operators.ordered import running_totals
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.plans.fact import (
    LINE_KEY,
    line_dedup_rank,
    load_order_lines,
    union_lines,
)
from tillhouse.sources.feeds import (
    BASKET_FEEDS,
    GROCERY_FEEDS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)

OUTCOMES = ("null_id", "repeat", "no_order", "no_product", "no_user", "kept")


def _sum_where(value: Column, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def count_inputs(
    prior: DataFrame, train: DataFrame, *other_tables: DataFrame
) -> DataFrame:
    """Count the rows of the six grocery tables, passed in feed order, and the distinct order lines."""
    inputs = {
        feed.name: table
        for feed, table in zip(
            GROCERY_FEEDS, (prior, train, *other_tables), strict=True
        )
    }
    inputs["distinct_lines"] = union_lines(prior, train).select(LINE_KEY).distinct()
    return union_all(
        table.select(lit(name).alias("input_name"), F.count("*").alias("row_count"))
        for name, table in inputs.items()
    )


def reconcile_lines(
    prior: DataFrame, train: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count bronze order lines by outcome: kept in the fact table, or dropped for the first reason that applies."""
    order_lookup = measured(
        orders.select("order_id", col("user_id").isNotNull().alias("has_user"))
    )
    line_counts = (
        union_lines(prior, train)
        .groupBy(LINE_KEY)
        .count()
        .join(
            products.select("product_id", lit(True).alias("has_product")),
            "product_id",
            "left",
        )
        .join(order_lookup, "order_id", "left")
    )
    line_outcome = (
        when(col("order_id").isNull() | col("product_id").isNull(), "null_id")
        .when(col("has_user").isNull(), "no_order")
        .when(col("has_product").isNull(), "no_product")
        .when(~col("has_user"), "no_user")
        .otherwise("kept")
    )
    outcome_counts = {outcome: count_if(col("fate") == outcome) for outcome in OUTCOMES}
    outcome_counts["null_id"] = _sum_where(col("count"), col("fate") == "null_id")
    outcome_counts["repeat"] = _sum_where(col("count") - 1, col("fate") != "null_id")
    totals = line_counts.withColumn("fate", line_outcome).agg(
        F.sum("count").alias("all_lines"),
        *(count.alias(outcome) for outcome, count in outcome_counts.items())
    )
    share_pct = coalesce(
        rounded_percent(col("num_lines"), col("all_lines")).cast("double"), lit(0.0)
    )
    report = totals.unpivot("all_lines", list(OUTCOMES), "outcome", "num_lines")
    return report.select("outcome", "num_lines", share_pct.alias("share_pct"))


def find_repeated_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Find duplicate order lines, with the number of distinct versions and the version kept in the fact table."""
    versions = (
        union_lines(prior, train)
        .dropna(subset=LINE_KEY)
        .groupBy(*LINE_KEY, "add_to_cart_order", "reordered")
        .agg(
            count_if(~col("from_train")).alias("in_prior"),
            count_if("from_train").alias("in_train"),
        )
        .withColumn("from_train", col("in_prior") == 0)
    )
    lines = versions.groupBy(LINE_KEY).agg(
        F.sum("in_prior").alias("prior_copies"),
        F.sum("in_train").alias("train_copies"),
        F.count("*").alias("num_versions"),
        F.min(line_dedup_rank()).alias("kept"),
    )
    duplicates = lines.where(col("prior_copies") + col("train_copies") > 1)
    return duplicates.select(
        *lines.columns[:-1], "kept.add_to_cart_order", "kept.reordered"
    )


def _check_referential_integrity(
    id_column: str, parent: DataFrame, children: dict[str, DataFrame]
) -> DataFrame:
    """Return integrity metrics per child table. Aggregates a union instead of joining, to avoid hot-key skew."""
    tables = {**children, "parent": parent}
    ids = union_all(
        table.select(id_column, lit(name).alias("table"))
        for name, table in tables.items()
    )
    id_counts = ids.groupBy(id_column).agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
    is_null = col(id_column).isNull()
    is_orphan = ~is_null & (col("parent") == 0)

    def build_metrics(child: str) -> Column:
        row_count = col(child)
        return struct(
            lit(child).alias("child_table"),
            lit(id_column).alias("id_column"),
            _sum_where(row_count).alias("child_rows"),
            _sum_where(row_count, is_null).alias("null_rows"),
            _sum_where(row_count, is_orphan).alias("orphan_rows"),
            count_if(is_orphan & (row_count > 0)).alias("orphan_ids"),
            _sum_where(col("parent"), is_null | (row_count == 0)).alias(
                "unused_parent_rows"
            ),
        )

    return id_counts.agg(array(*map(build_metrics, children)).alias("links")).select(
        inline("links")
    )


def check_integrity(
    prior: DataFrame,
    train: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Count null, orphaned and unreferenced ids for each of the six foreign keys between the grocery tables."""
    line_tables = {PRIOR_LINES.name: prior, TRAIN_LINES.name: train}
    return union_all(
        [
            _check_referential_integrity("order_id", orders, line_tables),
            _check_referential_integrity("product_id", products, line_tables),
            _check_referential_integrity("aisle_id", aisles, {PRODUCTS.name: products}),
            _check_referential_integrity(
                "department_id", departments, {PRODUCTS.name: products}
            ),
        ]
    )


def find_missing_orders(
    prior: DataFrame, train: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find ranges of order ids that have lines but no order record, a symptom of truncated exports.

    Uses gaps-and-islands grouping: missing ids share a range if and only if they have the same running count of
    existing order ids.
    """
    referenced_ids = union_lines(prior, train).select(
        "order_id", lit(0).alias("listed")
    )
    order_ids = (
        referenced_ids.unionByName(orders.select("order_id", lit(1).alias("listed")))
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("listed").alias("listed"), F.count("*").alias("lines"))
    )
    missing_ids = running_totals(
        order_ids, {"listed_below": col("listed")}, ["order_id"]
    ).where(col("listed") == 0)
    missing_ranges = missing_ids.groupBy("listed_below").agg(
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        F.count("*").alias("missing_orders"),
        F.sum("lines").alias("lost_lines"),
    )
    return missing_ranges.drop("listed_below")


def audit_sequences(orders: DataFrame) -> DataFrame:
    """Find customers whose order numbers aren't consecutive from 1, counting invalid, missing and duplicate numbers."""
    valid_number = when(col("order_number") >= 1, col("order_number")).alias("number")
    number_counts = (
        orders.where(col("user_id").isNotNull())
        .groupBy("user_id", valid_number)
        .count()
    )
    max_number = coalesce(F.max("number"), lit(0))
    user_stats = number_counts.groupBy("user_id").agg(
        F.sum("count").alias("num_orders"),
        _sum_where(col("count"), col("number").isNull()).alias("unnumbered_orders"),
        max_number.alias("highest_number"),
        (max_number - F.count("number")).alias("missing_numbers"),
        count_if(col("number").isNotNull() & (col("count") > 1)).alias(
            "repeated_numbers"
        ),
    )
    return user_stats.where(
        greatest("unnumbered_orders", "missing_numbers", "repeated_numbers") > 0
    )


def audit_reorder_flags(fact: DataFrame) -> DataFrame:
    """Validate the source `reordered` flags against each customer's purchase history, aggregated by product.

    A customer's first purchase is determined by order number (nulls last), then order id. Flag 1 on it counts as
    unsupported: the flag is wrong or earlier orders are missing. Flag 0 on a later purchase counts as missed.
    """
    reordered = col("reordered")
    order_number = col("order_number")
    purchase_stats = fact.groupBy("product_id", "user_id").agg(
        F.count("*").alias("lines"),
        count_if(reordered == 1).alias("flagged"),
        count_if(reordered == 0).alias("unflagged"),
        min_by(
            reordered, struct(order_number.isNull(), order_number, "order_id")
        ).alias("first_flag"),
    )
    return purchase_stats.groupBy("product_id").agg(
        expr("sum(lines) AS times_ordered"),
        expr("sum(lines - 1) AS repeat_lines"),
        expr("sum(flagged) AS flagged_lines"),
        expr("count_if(first_flag = 1) AS unsupported_flags"),
        expr("sum(unflagged) - count_if(first_flag = 0) AS missed_flags"),
        expr("sum(lines - flagged - unflagged) AS unknown_flags"),
    )


def silver_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each input to the fact table, and the order lines left after deduplication."""
    return count_inputs(*read_bronze_folder(spark, data_dir, *GROCERY_FEEDS))


def fact_loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bronze order lines with the silver fact table."""
    return reconcile_lines(*read_bronze_folder(spark, data_dir, *BASKET_FEEDS))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate order lines in bronze."""
    return find_repeated_lines(
        *read_bronze_folder(spark, data_dir, PRIOR_LINES, TRAIN_LINES)
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key between the bronze grocery tables."""
    return check_integrity(*read_bronze_folder(spark, data_dir, *GROCERY_FEEDS))


def missing_order_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing order ids so that a backfill can be requested."""
    return find_missing_orders(
        *read_bronze_folder(spark, data_dir, PRIOR_LINES, TRAIN_LINES, ORDERS)
    )


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose order history is incomplete or misnumbered."""
    return audit_sequences(*read_bronze_folder(spark, data_dir, ORDERS))


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the `reordered` flags used for the published repurchase rate against each customer's purchases."""
    return audit_reorder_flags(load_order_lines(spark, data_dir))
