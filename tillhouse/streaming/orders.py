"""Streaming jobs for grocery orders: order line matching and per-customer aggregation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import finite
from tillhouse.operators.joins import measured, build_data_skipping_filter, union_all
from tillhouse.operators.reuse import cached
from tillhouse.plans.fact import LINE_KEY
from tillhouse.sources.feeds import ORDERS, PRIOR_LINES, TRAIN_LINES
from tillhouse.sources.lake import BATCH, Lakehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    start,
    await_queries,
)

LINE_MATCHES = "silver.order_line_matches"
ORDER_ARRIVALS = "silver.order_arrivals"
CUSTOMER_STATE = "gold.customer_state"

MATCH_KEY = [*LINE_KEY, "line_ts"]
MATCH_WITHIN = timedelta(hours=72)


def match_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join lines to orders ingested within 72 hours of them, adding `matched`, `order_ts` and `user_id`."""
    within_window = col("order_ts").between(
        col("line_ts") - MATCH_WITHIN, col("line_ts") + MATCH_WITHIN
    )
    join_condition = (col("order_id") == col("id")) & within_window
    joined = lines.join(
        orders.withColumnRenamed("order_id", "id"), join_condition, "left"
    )
    return joined.select(
        *MATCH_KEY, col("id").isNotNull().alias("matched"), "order_ts", "user_id"
    )


def start_line_matches(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts each line's match status and updates it if the order arrives later.

    A stream-stream join would delay unmatched lines until the watermark passes and would drop late rows.
    """
    lines = union_all(
        read_feed_stream(lake, feed, pace) for feed in (PRIOR_LINES, TRAIN_LINES)
    ).dropna(subset=LINE_KEY)
    orders = read_feed_stream(lake, ORDERS, pace).select(
        "order_id", col("_ingest_ts").alias("order_ts"), "user_id"
    )
    events = lines.select(*LINE_KEY, col("_ingest_ts").alias("line_ts")).unionByName(
        orders, True
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            lake.append_batch(
                ORDER_ARRIVALS,
                batch_df.dropna(subset="order_ts").select(orders.columns),
                batch_id,
            )
            skipping_filter = (
                build_data_skipping_filter(batch_df, "order_id")
                if batch_id
                else lit(True)
            )
            known_orders = lake.read(ORDER_ARRIVALS).where(skipping_filter)
            pending_lines = batch_df.dropna(subset="line_ts").select(MATCH_KEY)
            if lake.exists(LINE_MATCHES):
                new_orders = known_orders.where(col(BATCH) == batch_id)
                unmatched = lake.read(LINE_MATCHES).where(
                    skipping_filter & ~col("matched")
                )
                pending_lines = pending_lines.union(
                    unmatched.join(new_orders, "order_id", "left_semi").select(
                        MATCH_KEY
                    )
                )
            lake.upsert(
                LINE_MATCHES,
                match_lines(pending_lines.distinct(), measured(known_orders)),
                MATCH_KEY,
            )

    return start(
        lake, "line_matches", events, match_batch, pace, appends_to=[ORDER_ARRIVALS]
    )


def customer_state(orders: DataFrame) -> DataFrame:
    """Aggregate orders into one record per customer, independent of arrival order."""
    latest_order = F.max(struct("order_number", "order_id"))
    return (
        orders.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("num_orders"),
            F.min("_ingest_ts").alias("first_ts"),
            F.max("_ingest_ts").alias("last_ts"),
            latest_order["order_id"].alias("last_order_id"),
            latest_order["order_number"].alias("last_order_number"),
            avg(finite(col("days_since_prior_order"))).alias("avg_days_between"),
        )
    )


def start_customer_state(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains customer aggregates in the state store and upserts each micro-batch's changes.

    A batch's customers are spread across the key range, so updates are appended without rewriting existing files.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        lake.upsert_batch(CUSTOMER_STATE, updates_df, ["user_id"], batch_id)

    return start(
        lake,
        "customer_state",
        customer_state(read_feed_stream(lake, ORDERS, pace)),
        upsert_batch,
        pace,
    )


def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order line matching stream and return every line with its match status."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    await_queries(start_line_matches(lake))
    return lake.read(LINE_MATCHES)


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer state stream and return the current record for each customer."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    await_queries(start_customer_state(lake))
    return lake.read(CUSTOMER_STATE)
