"""Streaming pipeline for online sales: one query cleans bronze into silver, and downstream queries build gold."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.columns import (
    cast_decimals_to_double,
    to_reader_view,
    with_processing_timestamp,
)
from tillhouse.operators.joins import join_null_safe, build_data_skipping_filter
from tillhouse.plans.marts import SEGMENT_KEY, segment_by_category
from tillhouse.plans.sales import clean_sales
from tillhouse.plans.tables import CLEAN_SALES, SEGMENT_BY_CATEGORY
from tillhouse.sources.feeds import SALES
from tillhouse.sources.lake import BATCH, Lakehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    read_table_stream,
    start,
    await_queries,
)

SLIDING_REVENUE = "gold.ecom_sliding_revenue"
LATE_SALES = "silver.ecommerce_sales_late"

WINDOW_DAYS = 7
MAX_DELAY_DAYS = 30


def start_clean_sales(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends cleaned sales to the silver table, deduplicating against existing rows.

    Duplicates share the same `_source_file`, so the lookup uses that column for data skipping.
    """

    def append_new_sales(bronze_df: DataFrame, batch_id: int) -> None:
        sales = clean_sales(bronze_df)
        if batch_id:
            existing_sales = lake.read(CLEAN_SALES).where(
                build_data_skipping_filter(bronze_df, "_source_file")
            )
            sales = join_null_safe(
                sales, existing_sales, list(SALES.table_columns), "left_anti"
            )
        lake.append_batch(CLEAN_SALES, sales, batch_id)

    bronze_stream = read_feed_stream(lake, SALES, pace)
    lake.create_for_batches(CLEAN_SALES, clean_sales(bronze_stream).schema)
    return start(
        lake,
        "clean_sales",
        bronze_stream,
        append_new_sales,
        pace,
        appends_to=[CLEAN_SALES],
    )


def _start_gold_stream(
    lake: Lakehouse, table: str, totals: DataFrame, keys: list[str], pace: TriggerConfig
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        lake.upsert(table, with_processing_timestamp(updates_df, "gold"), keys)

    return start(lake, table.removeprefix("gold."), totals, upsert_batch, pace)


def start_segment_mart(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the segment mart query. State holds exact sums and counts, so rounding errors do not accumulate."""
    totals = segment_by_category(read_table_stream(lake, CLEAN_SALES, pace))
    return _start_gold_stream(lake, SEGMENT_BY_CATEGORY, totals, SEGMENT_KEY, pace)


def _is_late() -> Column:
    return datediff(col("_ingest_ts").cast("date"), "sale_date") > MAX_DELAY_DAYS


def sliding_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales by category over seven-day windows that slide daily. Late rows only add to `late_sales`."""

    def sum_on_time(column: str) -> Column:
        return coalesce(F.sum(when(~_is_late(), col(column))), lit(0))

    sliding_window = window(
        col("sale_date").cast("timestamp_ntz"), f"{WINDOW_DAYS} days", "1 day"
    )
    totals = sales.groupBy(sliding_window, "product_category").agg(
        count_if(~_is_late()).alias("num_sales"),
        sum_on_time("units_sold").alias("total_units"),
        sum_on_time("total_revenue").alias("total_revenue"),
        count_if(_is_late()).alias("late_sales"),
    )
    return totals.select(
        col("window.start").cast("date").alias("window_start"), *totals.columns[1:]
    )


def start_sliding_revenue(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts seven-day sliding window aggregates into the gold table."""
    totals = sliding_revenue(read_table_stream(lake, CLEAN_SALES, pace))
    return _start_gold_stream(
        lake, SLIDING_REVENUE, totals, ["window_start", "product_category"], pace
    )


def start_late_sales(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that copies sales ingested more than 30 days after their sale date to the late sales table."""
    late_sales = read_table_stream(lake, CLEAN_SALES, pace).where(_is_late())
    return start(
        lake,
        "late_sales",
        late_sales,
        partial(lake.append_batch, LATE_SALES),
        pace,
        appends_to=[LATE_SALES],
    )


def _create_lake_with_clean_sales(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    await_queries(start_clean_sales(lake))
    return lake


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze sales into the silver table and return its rows."""
    return cast_decimals_to_double(
        _create_lake_with_clean_sales(spark, data_dir).read(CLEAN_SALES).drop(BATCH)
    )


def stream_segment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze sales through silver into the segment mart and return its rows."""
    lake = _create_lake_with_clean_sales(spark, data_dir)
    await_queries(start_segment_mart(lake))
    return to_reader_view(lake.read(SEGMENT_BY_CATEGORY))


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver, sliding revenue and late sales streams and return the seven-day window aggregates."""
    lake = _create_lake_with_clean_sales(spark, data_dir)
    await_queries(start_sliding_revenue(lake), start_late_sales(lake))
    return to_reader_view(lake.read(SLIDING_REVENUE))
