"""Product catalogue reports: duplicate products and product version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lower,
    regexp_replace,
    row_number,
    struct,
    trim,
)

from tillhouse.operators.dedup import get_latest_records
from tillhouse.plans.bronze import bronze_products_load, read_bronze_folder
from tillhouse.plans.fact import load_purchases
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.scratch import materialize


def find_duplicate_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose names differ only in case and spacing, which splits one item's demand across ids.

    `main_product_id` is the most ordered product in each group, with ties broken by the lowest id.
    `combined_orders` is the group's total order count.
    """
    normalized_name = lower(trim(regexp_replace("product_name", " +", " "))).alias(
        "name"
    )
    normalized_products = products.select(
        "product_id", "product_name", normalized_name
    ).where("name != ''")
    duplicate_names = normalized_products.groupBy("name").count().where("count > 1")
    order_counts = fact.groupBy("product_id").agg(count("*").alias("times_ordered"))
    duplicates = normalized_products.join(duplicate_names, "name", "left_semi").join(
        order_counts, "product_id", "left"
    )
    duplicates = materialize(duplicates.fillna(0, ["times_ordered"]))
    duplicate_groups = duplicates.groupBy("name").agg(
        F.min(struct(-col("times_ordered"), "product_id"))["product_id"].alias(
            "main_product_id"
        ),
        F.sum("times_ordered").alias("combined_orders"),
    )
    return duplicates.join(duplicate_groups, "name").drop("name")


def product_versions(bronze_products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product history, with each version valid from `first_file` until `replaced_in_file`.

    An unchanged record does not create a new version. Each file is first deduplicated to one record per
    product, so the number of files bounds the size of each window partition.
    """
    latest_per_file = get_latest_records(bronze_products, PRODUCTS.key, "_source_file")
    product_window = Window.partitionBy(PRODUCTS.key).orderBy("_source_file")
    attributes = struct(*PRODUCTS.values)
    changes = latest_per_file.withColumn(
        "before", lag(attributes).over(product_window)
    ).where(~attributes.eqNullSafe(col("before")))
    return changes.select(
        PRODUCTS.key,
        row_number().over(product_window).alias("version"),
        *PRODUCTS.values,
        col("_source_file").alias("first_file"),
        lead("_source_file").over(product_window).alias("replaced_in_file"),
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are listed under multiple ids and therefore rank lower than they should."""
    return find_duplicate_products(
        load_purchases(spark, data_dir), *read_bronze_folder(spark, data_dir, PRODUCTS)
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files and list every version of every product, to help explain changes in metrics."""
    return product_versions(bronze_products_load(spark, data_dir))
