"""Basket, aisle and department reports over the grocery order fact table.

A product appears at most once per order, so basket size is bounded by the catalogue and windows partitioned by
order are safe. Distinct orders are counted by flagging one line per order and group, which makes the distinct
count additive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    floor,
    get,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import rounded_percent
from tillhouse.operators.columns import create_literal_dataframe, drop_audit_columns
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordered import running_totals
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.plans.fact import cart_order, load_order_lines, load_purchases
from tillhouse.plans.marts import popularity_order
from tillhouse.sources.feeds import AISLES, PRODUCTS
from tillhouse.sources.scratch import materialize

BEST_SELLERS_PER_AISLE = 5
MAX_DAYS_SINCE_PRIOR = 30

# A product gets the first class whose threshold exceeds the cumulative percentage of lines of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _flag_first_rows(df: DataFrame, entity: str, *group_cols: str) -> DataFrame:
    """Flag the first row per `ENTITY_id` as `opens_ENTITY`, and per nested group within it as `ENTITY_opens_GROUP`."""
    entity_window = Window.partitionBy(f"{entity}_id").orderBy(*group_cols)
    is_first = row_number().over(entity_window) == 1
    flags = {f"opens_{entity}": is_first}
    for group_col in group_cols:
        is_first = is_first | ~lag(group_col).over(entity_window).eqNullSafe(
            col(group_col)
        )
        flags[f"{entity}_opens_{group_col}"] = is_first
    return df.withColumns(flags)


def get_cart_transitions(fact: DataFrame, column: str) -> DataFrame:
    """Return each line's `column` as `source`, the next cart line's value as `target`, and a `has_next` flag."""
    cart_window = Window.partitionBy("order_id").orderBy(cart_order())
    return fact.select(
        col(column).alias("source"),
        lead(column).over(cart_window).alias("target"),
        lead("product_id").over(cart_window).isNotNull().alias("has_next"),
    )


def summarize_baskets(fact: DataFrame) -> DataFrame:
    """Return one row per order with its products in cart order and its item, reorder, aisle and department counts."""
    cart_position = col("add_to_cart_order")
    sorted_items = sort_array(
        collect_list(struct(cart_position.isNull(), cart_position, "product_id"))
    )
    return fact.groupBy("order_id", "user_id").agg(
        sorted_items["product_id"].alias("product_ids"),
        F.count("*").alias("num_items"),
        count_if(col("reordered") == 1).alias("num_reordered"),
        size(collect_set("aisle_id")).cast("bigint").alias("num_aisles"),
        size(collect_set("department_id")).cast("bigint").alias("num_departments"),
    )


def roll_up_shelves(fact: DataFrame) -> DataFrame:
    """Roll up line, order and customer counts to aisle, department and store level."""
    group_cols = ["department_id", "aisle_id"]
    order_flags, user_flags = (
        [f"{entity}_opens_aisle_id", f"{entity}_opens_department_id", f"opens_{entity}"]
        for entity in ("order", "user")
    )
    per_customer = (
        _flag_first_rows(fact, "order", *group_cols)
        .groupBy(*group_cols, "user_id")
        .agg(
            F.count("*").alias("lines"),
            count_if(col("reordered") == 1).alias("reordered"),
            *(count_if(flag).alias(flag) for flag in order_flags),
        )
    )
    # Pre-aggregation leaves one row per customer and aisle, so window partitions stay small even for heavy buyers.
    per_aisle = (
        _flag_first_rows(per_customer, "user", *group_cols)
        .groupBy(group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "reordered", *order_flags)),
            *(
                count_if(col(flag) & col("user_id").isNotNull()).alias(flag)
                for flag in user_flags
            ),
        )
    )
    # Add a zero-count row so that an empty fact table still produces a grand total.
    placeholder = create_literal_dataframe(
        fact.sparkSession, [(0,)], {"lines": "bigint"}
    )
    level_index = grouping("aisle_id") + grouping("department_id")
    totals = (
        per_aisle.unionByName(placeholder, allowMissingColumns=True)
        .rollup("department_id", "aisle_id")
        .agg(
            get(lit(["aisle", "department", "total"]), level_index).alias("level"),
            F.sum("lines").alias("num_lines"),
            F.sum("reordered").alias("num_reordered"),
            get(array(*map(F.sum, order_flags)), level_index).alias("num_orders"),
            coalesce(get(array(*map(F.sum, user_flags)), level_index), lit(0)).alias(
                "unique_customers"
            ),
        )
        .where((col("num_lines") > 0) | (col("level") == "total"))
    )
    return totals.select("level", *totals.drop("level").columns).fillna(
        0, ["num_reordered", "num_orders"]
    )


def best_sellers_per_aisle(
    fact: DataFrame, count: int = BEST_SELLERS_PER_AISLE, names: DataFrame | None = None
) -> DataFrame:
    """Return each aisle's most ordered products and their share of its lines, counting customers only for these.

    `fact` is scanned twice, so it should be materialized. It needs only id columns if the `names` lookup provides
    each product's `product_name` and `aisle`.
    """
    demand = fact.groupBy("aisle_id", "product_id").agg(
        F.count("*").alias("times_ordered")
    )
    aisle_lines = demand.groupBy("aisle_id").agg(
        F.sum("times_ordered").alias("aisle_lines")
    )
    top_products = top_n_per_group(demand, ["aisle_id"], popularity_order(), count)
    top_products = materialize(join_null_safe(top_products, aisle_lines, ["aisle_id"]))
    details = (
        fact.join(top_products, "product_id", "left_semi")
        .groupBy("product_id", *(("product_name", "aisle") if names is None else ()))
        .agg(count_distinct("user_id").alias("unique_customers"))
    )
    details = details if names is None else details.join(names, "product_id")
    share = (col("times_ordered") / col("aisle_lines")).alias("aisle_share")
    columns = [
        "aisle_id",
        "aisle",
        "place",
        "product_id",
        "product_name",
        "times_ordered",
        "unique_customers",
    ]
    return top_products.join(details, "product_id").select(*columns, share)


def department_mix_by_slot(fact: DataFrame) -> DataFrame:
    """Compute each department's order share per weekday and hour, and the ratio of its slot to overall line share."""
    group_cols = ["order_dow", "order_hour_of_day", "department_id"]
    counts = materialize(
        _flag_first_rows(fact, "order", "department_id")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("num_lines"),
            count_if("order_opens_department_id").alias("num_orders"),
            count_if("opens_order").alias("opened"),
        )
    )
    slot_window = Window.partitionBy("order_dow", "order_hour_of_day")
    share_in_slot = col("num_lines") / F.sum("num_lines").over(slot_window)
    total_lines = counts.agg(F.sum("num_lines")).scalar()
    share_overall = (
        F.sum("num_lines").over(Window.partitionBy("department_id")) / total_lines
    )
    return counts.select(
        *group_cols,
        "num_lines",
        "num_orders",
        (col("num_orders") / F.sum("opened").over(slot_window)).alias("order_share"),
        (share_in_slot / share_overall).alias("mix_index"),
    )


def reorder_rate_by_factor(fact: DataFrame) -> DataFrame:
    """Compute the reorder rate by cart position, weekday, hour and whole days since the prior order, in one pass."""
    days = col("days_since_prior_order")
    whole_days = when(days.between(0, MAX_DAYS_SINCE_PRIOR), floor(days).cast("int"))
    factors = [
        "add_to_cart_order",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
    ]
    num_lines = F.count("*")
    num_reordered = count_if(col("reordered") == 1)
    return (
        fact.withColumn("days_since_prior_order", whole_days)
        .unpivot("reordered", factors, "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(
            num_lines.alias("num_lines"),
            num_reordered.alias("num_reordered"),
            rounded_percent(num_reordered, num_lines)
            .cast("double")
            .alias("reorder_rate_pct"),
        )
    )


def classify_by_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rank every catalogue product by line count and classify it as core (A), middle (B), tail (C) or unsold."""
    sold = fact.select("product_id", lit(1).alias("lines"))
    catalogue = products.select("product_id", lit(0).alias("lines")).dropna()
    demand = (
        sold.unionByName(catalogue)
        .groupBy("product_id")
        .agg(F.sum("lines").alias("times_ordered"))
    )
    ranked = running_totals(
        demand, {"position": lit(1), "so_far": col("times_ordered")}, popularity_order()
    )
    total_lines = ranked.agg(F.sum("times_ordered")).scalar()
    preceding_lines = col("so_far") - col("times_ordered")
    abc_class = when(col("times_ordered") == 0, "unsold")
    for label, threshold_pct in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            preceding_lines * 100 < col("all_lines") * threshold_pct, label
        )
    return ranked.withColumn("all_lines", total_lines).select(
        "product_id",
        "times_ordered",
        "position",
        try_divide("so_far", "all_lines").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def moves_between_aisles(fact: DataFrame) -> DataFrame:
    """Count aisle transitions between consecutive cart lines and compute their share per source aisle."""
    transitions = (
        get_cart_transitions(fact, "aisle_id")
        .where("has_next")
        .groupBy("source", "target")
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("source"))
    return transitions.withColumn("share", share).toDF(
        "from_aisle_id", "to_aisle_id", "num_moves", "share"
    )


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order fact table to one row per basket."""
    return summarize_baskets(load_order_lines(spark, data_dir))


def department_aisle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line, order and customer counts at aisle, department and store level."""
    return roll_up_shelves(load_order_lines(spark, data_dir))


def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling products in each aisle."""
    aisles, products = read_bronze_folder(spark, data_dir, AISLES, PRODUCTS)
    lines = materialize(
        load_purchases(spark, data_dir).select("aisle_id", "product_id", "user_id")
    )
    names = products.join(drop_audit_columns(aisles), "aisle_id", "left").select(
        "product_id", "product_name", "aisle"
    )
    return best_sellers_per_aisle(lines, names=names)


def dow_hour_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the department mix by weekday and hour, counting every line of each order."""
    return department_mix_by_slot(load_purchases(spark, data_dir))


def reorder_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reorder rate by cart position, weekday, hour and days since the prior order."""
    return reorder_rate_by_factor(load_order_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each catalogue product's demand rank and ABC class, including unsold products."""
    return classify_by_demand(
        load_purchases(spark, data_dir), *read_bronze_folder(spark, data_dir, PRODUCTS)
    )


def aisle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aisle-to-aisle transitions between consecutive cart lines."""
    return moves_between_aisles(load_order_lines(spark, data_dir))
