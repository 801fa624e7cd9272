"""Parse raw lines into records, allowing the delimiter, column order and header format to vary by file.

Spark's CSV reader supports one layout per read. This module builds a small header table with one row per file and
joins it back to the lines, so a single scan handles mixed layouts and large files are split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    nullif,
    regexp_replace,
    transform,
    when,
)

from tillhouse.functions.fields import (
    clean_name,
    count_character,
    is_blank,
    split_fields,
    unquote,
)
from tillhouse.functions.parsing import parse_as
from tillhouse.sources.feeds import Feed
from tillhouse.sources.raw_zone import matches_pattern
from tillhouse.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def find_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, with its first non-blank line as `header` and the `delimiter` inferred from it.

    The delimiter is a semicolon only if the header has more semicolons than commas. `header`, `delimiter` and
    `header_line_no` are null for a blank file. This sorts the input, so callers should pass only `leading_lines`.
    """
    non_blank_line_no = when(~is_blank(col("line_text")), col("line_no"))
    headers_df = lines_df.groupBy("file_path").agg(
        regexp_replace(
            min_by("line_text", non_blank_line_no), f"^{BYTE_ORDER_MARK}", ""
        ).alias("header"),
        F.min(non_blank_line_no).alias("header_line_no"),
    )
    comma_count, semicolon_count = (
        count_character(col("header"), delimiter) for delimiter in ",;"
    )
    return headers_df.withColumns(
        {
            "commas": coalesce(comma_count, lit(0)),
            "semicolons": coalesce(semicolon_count, lit(0)),
            "delimiter": when(semicolon_count > comma_count, ";").when(
                semicolon_count <= comma_count, ","
            ),
        }
    )


def split_headers(lines_df: DataFrame) -> DataFrame:
    """Split each header into `raw_names` and `clean_names` arrays, skipping files without a header."""
    raw_names = transform(split_fields(col("header"), col("delimiter")), unquote)
    headers_df = (
        find_headers(lines_df)
        .where(col("header_line_no").isNotNull())
        .withColumn("raw_names", raw_names)
    )
    return headers_df.withColumn("clean_names", transform("raw_names", clean_name))


def count_records(lines_df: DataFrame) -> DataFrame:
    """Return `record_count` and `last_line_no` (the last non-blank line) for each file with a header."""
    lines_by_file = lines_df.where(~is_blank(col("line_text"))).groupBy("file_path")
    return lines_by_file.agg(
        (count("*") - 1).alias("record_count"), F.max("line_no").alias("last_line_no")
    )


def with_feed_name(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the name of the first feed whose pattern matches each file as `table_name`, dropping unmatched files."""
    feed_matches = (
        when(matches_pattern(col("file_path"), feed.pattern), feed.name)
        for feed in feeds
    )
    return files_df.withColumn("table_name", coalesce(*feed_matches)).where(
        col("table_name").isNotNull()
    )


def build_file_layouts(
    lines_df: DataFrame, feeds: Sequence[Feed] | None = None
) -> DataFrame:
    """Return each file's delimiter and header metadata, optionally restricted to files matching `feeds`.

    The result has one small row per file and is materialized so that the planner knows its size and can broadcast
    it, avoiding a shuffle of the lines. Above the broadcast threshold, Spark falls back to a shuffle join.
    """
    layouts_df = split_headers(lines_df).select(
        "file_path", "delimiter", "header_line_no", "clean_names"
    )
    return materialize(
        layouts_df if feeds is None else with_feed_name(layouts_df, feeds)
    )


def split_records(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Join non-blank data lines to their file's layout and split them into `fields`, preserving quotes."""
    joined_df = lines_df.where(~is_blank(col("line_text"))).join(
        layouts_df, "file_path"
    )
    records_df = joined_df.where(col("line_no") > col("header_line_no"))
    return records_df.withColumn(
        "fields", split_fields(col("line_text"), col("delimiter"))
    )


def parse_feed_records(
    lines_df: DataFrame, layouts_df: DataFrame, feed: Feed, ingest_ts: Column
) -> DataFrame:
    """Parse all records in the feed's files into its bronze schema.

    Fields are mapped to columns by cleaned header name, using the first occurrence of a duplicate name. Empty,
    missing or unparseable fields become null. No records are dropped.
    """
    positions = {
        f"_place_of_{column}": array_position("clean_names", header_name).cast("int")
        for column, header_name in zip(feed.columns, feed.header)
    }
    feed_layouts_df = layouts_df.where(col("table_name") == feed.name).withColumns(
        positions
    )
    raw_values_df = split_records(lines_df, feed_layouts_df).select(
        *(
            unquote(get("fields", col(pos) - 1)).alias(column)
            for column, pos in zip(feed.columns, positions)
        ),
        col("file_path").alias("_source_file"),
    )
    return raw_values_df.select(
        *(
            parse_as(nullif(column, lit("")), dtype).alias(column)
            for column, dtype in feed.columns.items()
        ),
        ingest_ts.alias("_ingest_ts"),
        "_source_file",
    )
