"""Streaming ingestion of raw files into the bronze layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.columns import to_ddl_schema, utc_now
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import cached
from tillhouse.plans.bronze import prepare_ingestion
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import (
    parse_feed_records,
    split_headers,
    with_feed_name,
)
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.raw_zone import RawZone, leading_lines
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    await_queries,
)


def start_bronze(
    lake: Lakehouse,
    zone: RawZone,
    pace: TriggerConfig = AVAILABLE_NOW,
    feeds: Sequence[Feed] = FEEDS,
) -> StreamingQuery:
    """Start a streaming query that appends each new file's records to its feed's bronze table exactly once."""

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        ingest_ts = utc_now()
        with cached(lines), cached(
            with_feed_name(split_headers(leading_lines(lines)), feeds)
        ) as headers:
            batch_feed_names = {
                name for (name,) in headers.select("table_name").distinct().collect()
            }

            def append_feed(feed: Feed) -> None:
                lake.append_batch(
                    feed.table,
                    parse_feed_records(lines, headers, feed, ingest_ts),
                    batch_id,
                )

            run_concurrently(
                lake.spark,
                (
                    partial(append_feed, feed)
                    for feed in feeds
                    if feed.name in batch_feed_names
                ),
            )

    for feed in feeds:
        lake.create_for_batches(
            feed.table, StructType.fromDDL(to_ddl_schema(feed.table_columns))
        )
    lines = zone.line_stream([feed.pattern for feed in feeds], pace.files_per_batch)
    return start(
        lake,
        "bronze",
        lines,
        load_batch,
        pace,
        appends_to=[feed.table for feed in feeds],
    )


def count_rows_per_file(lake: Lakehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count the rows in each bronze table by source file."""
    bronze_df = union_all(
        lake.read(feed.table).select("_source_file", lit(feed.name).alias("table_name"))
        for feed in feeds
    )
    return bronze_df.groupBy(bronze_df.columns).agg(count("*").alias("row_count"))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw zone into the seven bronze tables and return the row count per source file."""
    lake = Lakehouse.temporary(spark)
    await_queries(start_bronze(lake, prepare_ingestion(lake, data_dir)))
    return count_rows_per_file(lake)
