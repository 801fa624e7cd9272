"""Incrementally maintain exact top product rankings without reaggregating all order lines in each micro-batch.

Three datasets persist state between batches: a changelog of the best-ranked version of each line, running
totals per product, and distinct product-customer pairs sorted by product. The totals alternate between two
tables so that a batch replayed after a restart can still read the previous batch's totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.columns import (
    to_reader_view,
    with_processing_timestamp,
    drop_audit_columns,
)
from tillhouse.operators.joins import measured, build_data_skipping_filter
from tillhouse.plans.bronze import current_rows, read_bronze, read_current
from tillhouse.plans.fact import (
    LINE_KEY,
    best_copies,
    line_dedup_rank,
    build_order_lines,
    enrich_products,
    union_lines,
)
from tillhouse.plans.marts import (
    PRODUCT_ATTRIBUTES,
    TOP_PRODUCT_COUNT,
    popularity_order,
    with_reorder_rate,
)
from tillhouse.plans.tables import TOP_PRODUCTS
from tillhouse.sources.feeds import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from tillhouse.sources.lake import BATCH, Lakehouse
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    start,
    await_queries,
)

COUNTED_LINES = "silver.counted_lines"
PRODUCT_TOTALS = "silver.product_totals"
PRODUCT_CUSTOMERS = "silver.product_customers"


def start_top_products(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that refreshes the top products table after each micro-batch of order lines.

    Orders and the product catalogue are snapshots taken at startup, using the latest record for each ID.
    """
    (orders,) = read_bronze(lake, ORDERS)
    catalogue = materialize(
        enrich_products(*read_current(lake, PRODUCTS, AISLES, DEPARTMENTS))
    )
    products = measured(catalogue.select("product_id"))

    def refresh_top_products(lines: DataFrame, batch_id: int) -> None:
        skipping_filter = (
            build_data_skipping_filter(lines, "order_id") if batch_id else lit(True)
        )
        candidate_orders = measured(
            drop_audit_columns(current_rows(ORDERS, orders.where(skipping_filter)))
        )
        _log_lines(
            lake,
            build_order_lines(best_copies(lines), candidate_orders, products),
            skipping_filter,
            batch_id,
        )
        _update_totals(lake, batch_id)
        _update_customers(lake, batch_id)
        lake.write(
            TOP_PRODUCTS,
            with_processing_timestamp(
                _build_top_products(lake, catalogue, batch_id), "gold"
            ),
        )

    lines = union_lines(
        read_feed_stream(lake, PRIOR_LINES, pace),
        read_feed_stream(lake, TRAIN_LINES, pace),
    )
    return start(
        lake,
        "top_products",
        lines,
        refresh_top_products,
        pace,
        appends_to=[COUNTED_LINES],
    )


def _table_name_for_batch(table: str, batch_id: int) -> str:
    return f"{table}_{'odd' if batch_id % 2 else 'even'}"


def _log_lines(
    lake: Lakehouse, fact_lines: DataFrame, skipping_filter: Column, batch_id: int
) -> None:
    """Append each new or better-ranked line version (`copy`) to the changelog with any it supersedes (`beaten`)."""
    candidates = fact_lines.select(
        *LINE_KEY, "user_id", line_dedup_rank().alias("copy")
    )
    changelog = (
        lake.read(COUNTED_LINES).where(skipping_filter)
        if batch_id
        else candidates.limit(0)
    )
    current_versions = changelog.groupBy(LINE_KEY).agg(F.min("copy").alias("beaten"))
    changes = candidates.join(current_versions, LINE_KEY, "left").where(
        "beaten IS NULL OR copy < beaten"
    )
    lake.append_batch(COUNTED_LINES, changes, batch_id)


def _update_totals(lake: Lakehouse, batch_id: int) -> None:
    """Apply this batch's changes to the product totals, subtracting the reorder flags of superseded versions."""

    def sum_reorder_flags(struct_column: str) -> Column:
        return coalesce(F.sum(f"{struct_column}.reordered"), lit(0))

    changes = lake.read(COUNTED_LINES).where(col(BATCH) == batch_id)
    totals = changes.groupBy("product_id").agg(
        count_if(col("beaten").isNull()).alias("times_ordered"),
        (sum_reorder_flags("copy") - sum_reorder_flags("beaten")).alias("flag_sum"),
        (count("copy.reordered") - count("beaten.reordered")).alias("flag_count"),
    )
    if batch_id:
        combined = totals.unionByName(
            lake.read(_table_name_for_batch(PRODUCT_TOTALS, batch_id - 1))
        )
        totals = combined.groupBy("product_id").agg(
            *(F.sum(column).alias(column) for column in totals.columns[1:])
        )
    lake.write(_table_name_for_batch(PRODUCT_TOTALS, batch_id), totals)


def _get_top_product_totals(lake: Lakehouse, batch_id: int) -> DataFrame:
    return (
        lake.read(_table_name_for_batch(PRODUCT_TOTALS, batch_id))
        .orderBy(popularity_order())
        .limit(TOP_PRODUCT_COUNT)
    )


def _update_customers(lake: Lakehouse, batch_id: int) -> None:
    pairs = (
        lake.read(COUNTED_LINES)
        .where(col(BATCH) == batch_id)
        .select("product_id", "user_id")
        .distinct()
    )
    lake.upsert_batch(PRODUCT_CUSTOMERS, pairs, pairs.columns, batch_id)


def count_customers(lake: Lakehouse, product_ids: list[int]) -> DataFrame:
    """Return the distinct customer `count` for each given product. Parquet data skipping prunes other products."""
    return (
        lake.read(PRODUCT_CUSTOMERS)
        .where(col("product_id").isin(product_ids))
        .groupBy("product_id")
        .count()
    )


def _build_top_products(
    lake: Lakehouse, catalogue: DataFrame, batch_id: int
) -> DataFrame:
    customer_counts = count_customers(
        lake,
        [row.product_id for row in _get_top_product_totals(lake, batch_id).collect()],
    )
    top_products = _get_top_product_totals(lake, batch_id).join(
        broadcast(customer_counts), "product_id"
    )
    totals = catalogue.join(broadcast(top_products), "product_id").select(
        *PRODUCT_ATTRIBUTES,
        "times_ordered",
        when(col("flag_count") > 0, col("flag_sum")).alias("times_reordered"),
        col("count").alias("unique_customers"),
    )
    return with_reorder_rate(totals)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines into the top products table and return its rows."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    await_queries(start_top_products(lake))
    return to_reader_view(lake.read(TOP_PRODUCTS))
