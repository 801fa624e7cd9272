"""Bronze layer: ingest raw files as delivered, adding the ingestion timestamp and source file to each row."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring_index, when

from tillhouse.errors import MissingFeedError
from tillhouse.functions.fields import is_blank
from tillhouse.operators.columns import (
    conform_to_schema,
    create_literal_dataframe,
    lower_case_columns,
    utc_now,
)
from tillhouse.operators.dedup import get_latest_records
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.delimited import (
    parse_feed_records,
    build_file_layouts,
    with_feed_name,
)
from tillhouse.sources.feeds import (
    FEEDS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    SALES,
    TRAIN_LINES,
    Feed,
)
from tillhouse.sources.inference import infer_columns
from tillhouse.sources.lake import Lakehouse, WriteResult
from tillhouse.sources.raw_zone import RawZone, open_raw_zone
from tillhouse.sources.scratch import scratch_scope


class FeedStatus(NamedTuple):
    """A feed's load status: `absent` if it has no files, `blank` if no file has a header, otherwise `ready`."""

    table_name: str
    num_files: int
    status: str


def prepare_ingestion(lake: Lakehouse, raw_dir: str) -> RawZone:
    """Check that the raw zone is readable, create any missing layers, and return the zone."""
    zone = open_raw_zone(lake.spark, raw_dir)
    lake.create_layers()
    return zone


def list_files(zone: RawZone) -> DataFrame:
    """List every file in the raw zone with its folder, name, size, line count and landing timestamp."""
    path = col("file_path")
    return zone.files().select(
        "file_path",
        when(path.contains("/"), substring_index(path, "/", 1)).alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
        "size_bytes",
        "line_count",
        "landed_ts",
    )


def get_feed_statuses(zone: RawZone, feeds: Sequence[Feed] = FEEDS) -> list[FeedStatus]:
    """Return the load status of each feed. A header-only file counts as ready."""
    non_blank_lines = zone.leading_lines([feed.pattern for feed in feeds]).where(
        ~is_blank(col("line_text"))
    )
    ready_files = non_blank_lines.select(
        "file_path", lit("ready").alias("status")
    ).distinct()
    files = with_feed_name(zone.paths([feed.pattern for feed in feeds]), feeds).join(
        ready_files, "file_path", "left"
    )
    feed_summary = files.groupBy("table_name").agg(
        count("*"), coalesce(F.max("status"), lit("blank"))
    )
    summary_by_feed = {name: summary for name, *summary in feed_summary.collect()}
    return [
        FeedStatus(feed.name, *summary_by_feed.get(feed.name, (0, "absent")))
        for feed in feeds
    ]


def require_feeds(zone: RawZone, feeds: Sequence[Feed] = FEEDS) -> None:
    """Raise `MissingFeedError` unless all feeds are ready, so a wrong or incomplete folder can't empty the tables."""
    missing = [
        f"{name} is {status}"
        for name, _, status in get_feed_statuses(zone, feeds)
        if status != "ready"
    ]
    if missing:
        raise MissingFeedError(f"nothing was loaded, because {', '.join(missing)}")


@scratch_scope()
def load_bronze(
    lake: Lakehouse, zone: RawZone, feeds: Sequence[Feed] = FEEDS
) -> list[WriteResult]:
    """Overwrite each feed's bronze table with all records from its files, using one `_ingest_ts` for the whole load."""
    layouts = build_file_layouts(
        zone.leading_lines([feed.pattern for feed in feeds]), feeds
    )
    ingest_ts = utc_now()

    def load_feed(feed: Feed) -> WriteResult:
        return lake.write(
            feed.table,
            parse_feed_records(zone.lines([feed.pattern]), layouts, feed, ingest_ts),
        )

    return run_concurrently(lake.spark, (partial(load_feed, feed) for feed in feeds))


def load_with_inferred_schema(
    lake: Lakehouse, zone: RawZone, files: str, table_name: str
) -> WriteResult:
    """Load the files matching the `files` pattern into `bronze.<table_name>` with an inferred schema."""
    feed = Feed(table_name, {}, files=files)
    lines = zone.lines([files])
    layouts = build_file_layouts(zone.leading_lines([files]), [feed])
    feed = replace(feed, columns=infer_columns(lines, layouts))
    return lake.write(feed.table, parse_feed_records(lines, layouts, feed, utc_now()))


def summarize_load(
    spark: SparkSession, write_results: Sequence[WriteResult]
) -> DataFrame:
    """Return the row and column counts of each loaded table, plus a `total` row with the overall row count."""
    rows = [
        (table.partition(".")[2], row_count, column_count)
        for table, row_count, column_count in write_results
    ]
    rows.append(("total", sum(result.rows for result in write_results), None))
    return create_literal_dataframe(
        spark,
        rows,
        {"table_name": "string", "row_count": "bigint", "column_count": "int"},
    )


def read_bronze(lake: Lakehouse, *feeds: Feed) -> list[DataFrame]:
    """Read the feeds' bronze tables with lower-case column names and declared types. Raise if a column is missing."""

    def read_feed(feed: Feed) -> DataFrame:
        return conform_to_schema(
            lower_case_columns(lake.read(feed.table)), feed.table_columns, feed.table
        )

    return run_concurrently(lake.spark, (partial(read_feed, feed) for feed in feeds))


def current_rows(feed: Feed, rows: DataFrame) -> DataFrame:
    """Return the latest bronze record for each key, or all rows if the feed has no key."""
    return get_latest_records(rows, feed.key) if feed.key else rows


def read_current(lake: Lakehouse, *feeds: Feed) -> list[DataFrame]:
    """Read the feeds' bronze tables and deduplicate them with `current_rows`."""
    return list(map(current_rows, feeds, read_bronze(lake, *feeds)))


def read_bronze_folder(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    """Read the feeds' bronze tables from `data_dir`."""
    return read_bronze(Lakehouse(spark, data_dir, mounted={"bronze": data_dir}), *feeds)


def _load_and_read_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    lake = Lakehouse.temporary(spark)
    write_results = load_bronze(lake, prepare_ingestion(lake, data_dir), feeds)
    return [lake.read(result.table).drop("_ingest_ts") for result in write_results]


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare an ingestion run and list the files in the raw zone."""
    return list_files(prepare_ingestion(Lakehouse.temporary(spark), data_dir))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven feeds and return a load summary."""
    lake = Lakehouse.temporary(spark)
    return summarize_load(spark, load_bronze(lake, prepare_ingestion(lake, data_dir)))


def bronze_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the online sales files and return the stored rows, with values left as strings."""
    return _load_and_read_feeds(spark, data_dir, SALES)[0]


def bronze_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files and return the stored rows. Product names may contain quotes and delimiters."""
    return _load_and_read_feeds(spark, data_dir, PRODUCTS)[0]


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files and return the stored rows. Unparseable numbers become null."""
    return _load_and_read_feeds(spark, data_dir, ORDERS)[0]


def bronze_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both order line feeds and return the stored rows, tagged with their table name."""
    feeds = PRIOR_LINES, TRAIN_LINES
    tables = _load_and_read_feeds(spark, data_dir, *feeds)
    return union_all(
        df.select(lit(feed.name).alias("table_name"), "*")
        for feed, df in zip(feeds, tables)
    )


def bronze_inferred_load(
    spark: SparkSession, data_dir: str, files: str = ORDERS.pattern
) -> DataFrame:
    """Load files with an inferred schema that covers the union of their columns, and return the stored rows."""
    lake = Lakehouse.temporary(spark)
    write_result = load_with_inferred_schema(
        lake, prepare_ingestion(lake, data_dir), files, "inferred"
    )
    return lake.read(write_result.table).drop("_ingest_ts")
