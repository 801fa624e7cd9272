"""The serving layer: dashboard panels and table previews with deterministic ordering and tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc_nulls_last, floor, lit, row_number

from tillhouse.functions.weekdays import DAY_NAMES, day_name
from tillhouse.operators.columns import to_reader_view
from tillhouse.operators.ordered import top_n_with_position, with_position
from tillhouse.plans.fact import LINE_KEY
from tillhouse.plans.gold import publish_from_bronze
from tillhouse.plans.marts import (
    MONTHLY_KEY,
    SEGMENT_KEY,
    DOW_HOUR_KEY,
    TOP_PRODUCT_COUNT,
    popularity_order,
)
from tillhouse.plans.silver import silver_order_fact
from tillhouse.plans.tables import (
    MONTHLY_BY_CATEGORY,
    ORDERS_BY_DOW_HOUR,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
)

PREVIEW_ROWS = 5
HOURS_PER_DAY = 24


def _revenue_desc() -> Column:
    return desc_nulls_last("total_revenue")


def best_months(monthly: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top `count` month and category combinations by revenue."""
    return to_reader_view(
        top_n_with_position(monthly, [_revenue_desc(), *MONTHLY_KEY], count)
    )


def preview(
    df: DataFrame, count: int = PREVIEW_ROWS, key: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows deterministically, sorted by `key` or, if none is given, by all columns."""
    return df.orderBy(*(key or df.columns)).limit(count)


def preview_fact(fact: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `count` rows of the fact table, sorted by order id and product id."""
    return preview(to_reader_view(fact), count, LINE_KEY)


def monthly_revenue_panel(monthly: DataFrame) -> DataFrame:
    """Order months chronologically and rank the categories within each by descending revenue."""
    order_by = ["year", "month", _revenue_desc(), "product_category"]
    ranked = with_position(monthly.select(*MONTHLY_KEY, "total_revenue"), order_by)
    rank_in_month = row_number().over(
        Window.partitionBy("year", "month").orderBy("position")
    )
    return to_reader_view(ranked.withColumn("place_in_month", rank_in_month))


def segment_revenue_panel(segments: DataFrame) -> DataFrame:
    """Rank segment and category pairs by descending revenue, both overall and within each category."""
    ranked = with_position(
        segments.select(*SEGMENT_KEY, "total_revenue", "avg_ticket"),
        [_revenue_desc(), *SEGMENT_KEY],
    )
    rank_in_category = row_number().over(
        Window.partitionBy("product_category").orderBy("position")
    )
    return to_reader_view(ranked.withColumn("place_in_category", rank_in_category))


def top_products_panel(products: DataFrame) -> DataFrame:
    """Rank the top products by descending order count, regardless of storage order."""
    metrics = products.select(
        "product_id", "product_name", "times_ordered", "reorder_rate_pct"
    )
    return to_reader_view(
        top_n_with_position(metrics, popularity_order(), TOP_PRODUCT_COUNT)
    )


def heatmap_panel(hourly_orders: DataFrame) -> DataFrame:
    """Return order counts for every hour of the week, filling gaps with 0. Out-of-range days and hours are dropped."""
    weekday = floor(col("id") / HOURS_PER_DAY).cast("int")
    week_grid = hourly_orders.sparkSession.range(
        len(DAY_NAMES) * HOURS_PER_DAY, numPartitions=1
    ).select(
        (col("id") + 1).cast("int").alias("position"),
        weekday.alias("order_dow"),
        day_name(weekday).alias("day_name"),
        (col("id") % HOURS_PER_DAY).cast("int").alias("order_hour_of_day"),
    )
    joined = week_grid.join(hourly_orders.drop("day_name"), DOW_HOUR_KEY, "left")
    return joined.select(
        *week_grid.columns, coalesce("num_orders", lit(0)).alias("num_orders")
    )


def top_five_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly mart and return its top five rows by revenue."""
    return best_months(publish_from_bronze(spark, data_dir, MONTHLY_BY_CATEGORY))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver fact table and return a deterministic five-row preview."""
    return preview_fact(silver_order_fact(spark, data_dir))


def panel_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly mart and return the panel ranking categories by revenue within each month."""
    return monthly_revenue_panel(
        publish_from_bronze(spark, data_dir, MONTHLY_BY_CATEGORY)
    )


def panel_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment mart and return the panel ranking segments by revenue within each category."""
    return segment_revenue_panel(
        publish_from_bronze(spark, data_dir, SEGMENT_BY_CATEGORY)
    )


def panel_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top products mart and return the panel ranking them by order count."""
    return top_products_panel(publish_from_bronze(spark, data_dir, TOP_PRODUCTS))


def panel_dow_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order counts by weekday and hour and return them as a complete heatmap grid."""
    return heatmap_panel(publish_from_bronze(spark, data_dir, ORDERS_BY_DOW_HOUR))
