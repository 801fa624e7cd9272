"""Pre-load checks on raw files that report what ingestion would silently pad, truncate or ignore."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillhouse.functions.fields import has_open_quote
from tillhouse.operators.reuse import with_pushdown_barrier
from tillhouse.sources.delimited import (
    count_records,
    build_file_layouts,
    find_headers,
    split_headers,
    split_records,
    with_feed_name,
)
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.inference import narrowest_type, compute_type_stats
from tillhouse.sources.raw_zone import RawZone, leading_lines, open_raw_zone
from tillhouse.sources.scratch import materialize

_CSV = ".csv"


def detect_delimiters(zone: RawZone) -> DataFrame:
    """Return the comma and semicolon counts of each file's header and the delimiter inferred from them."""
    is_empty = col("header_line_no").isNull().alias("is_empty")
    return find_headers(zone.leading_lines()).select(
        "file_path", "commas", "semicolons", "delimiter", is_empty
    )


def clean_headers(zone: RawZone) -> DataFrame:
    """Return each CSV header field with its normalized column name, flagging empty and duplicate names."""
    headers = split_headers(zone.leading_lines(ending=_CSV))
    fields = headers.select("*", posexplode("clean_names").alias("place", "clean_name"))
    name = col("clean_name")
    position = col("place") + 1
    status = when(name == "", "empty").when(
        array_position("clean_names", name) < position, "clash"
    )
    return fields.select(
        "file_path",
        position.alias("position"),
        get("raw_names", "place").alias("raw_name"),
        "clean_name",
        status.otherwise("ok").alias("status"),
    )


def infer_types(zone: RawZone) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in every CSV file."""
    return compute_type_stats(
        zone.lines(ending=_CSV), build_file_layouts(zone.leading_lines(ending=_CSV))
    ).select(
        "file_path",
        (col("place") + 1).alias("position"),
        "clean_name",
        "value_count",
        narrowest_type().alias("inferred_type"),
    )


def find_ragged_lines(zone: RawZone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find malformed records that have an unclosed quote or a different field count from their header.

    A malformed last record usually means the export was truncated.
    """
    lines = zone.numbered_lines([feed.pattern for feed in feeds])
    layouts = materialize(
        build_file_layouts(leading_lines(lines), feeds).join(
            count_records(lines), "file_path"
        )
    )
    layouts = layouts.withColumn("expected_fields", size("clean_names"))
    actual_count = size("fields")
    expected_count = col("expected_fields")
    problem = (
        when(has_open_quote(element_at("fields", -1)), "open_quote")
        .when(actual_count < expected_count, "too_few")
        .when(actual_count > expected_count, "too_many")
    )
    checked_records = split_records(lines, layouts).select(
        *lines.columns,
        "expected_fields",
        actual_count.alias("found_fields"),
        problem.alias("problem"),
        (col("line_no") == col("last_line_no")).alias("is_last_record"),
    )
    return with_pushdown_barrier(checked_records).where(col("problem").isNotNull())


def find_schema_drift(zone: RawZone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find missing, duplicate and unexpected columns in each file's header, relative to its feed's schema."""
    patterns = [feed.pattern for feed in feeds]
    headers = split_headers(zone.leading_lines(patterns))
    files = with_feed_name(headers, feeds).join(
        count_records(zone.lines(patterns)), "file_path"
    )
    expected_columns = coalesce(
        *(when(col("table_name") == feed.name, lit(feed.header)) for feed in feeds)
    )
    columns = files.withColumn(
        "column_name", explode(array_union("clean_names", expected_columns))
    )
    name = col("column_name")
    occurrences = size("clean_names") - size(array_remove("clean_names", name))
    problem = (
        when(~array_contains(expected_columns, name), "unexpected")
        .when(occurrences == 0, "missing")
        .when(occurrences > 1, "repeated")
    )
    affected_records = col("record_count").alias("affected_records")
    report = columns.select(
        "file_path",
        "column_name",
        "table_name",
        problem.alias("problem"),
        affected_records,
    )
    return report.where(col("problem").isNotNull())


def find_copied_files(zone: RawZone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find files where more than half the records first appeared in a single earlier file, named in `copy_of`.

    This also detects truncated, extended and reordered copies. To avoid pairwise file comparisons, identical records
    are counted within each file and then attributed to the earliest file that contains them. Files are ordered by
    landing time, with ties broken by the lowest path.
    """
    patterns = [feed.pattern for feed in feeds]
    lines = zone.lines(patterns)
    landing_times = zone.files().select("file_path", "landed_ts")
    layouts = build_file_layouts(zone.leading_lines(patterns), feeds)
    layouts = materialize(
        layouts.join(count_records(lines), "file_path").join(landing_times, "file_path")
    )
    grouped_records = split_records(lines, layouts).groupBy(
        "file_path", "landed_ts", "table_name", "record_count", "line_text"
    )
    counts_per_file = materialize(grouped_records.count())
    earliest_file = F.min(struct("landed_ts", "file_path"))["file_path"].alias(
        "copy_of"
    )
    return (
        counts_per_file.join(
            counts_per_file.groupBy("table_name", "line_text").agg(earliest_file),
            ["table_name", "line_text"],
        )
        .where(col("copy_of") != col("file_path"))
        .groupBy("file_path", "table_name", "copy_of", "record_count")
        .agg(F.sum("count").alias("copied_records"))
        .where(col("copied_records") * 2 > col("record_count"))
    )


def delimiter_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each raw file is comma- or semicolon-delimited."""
    return detect_delimiters(open_raw_zone(spark, data_dir))


def header_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw header names into safe column names and flag empty or duplicate results."""
    return clean_headers(open_raw_zone(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column of each raw file."""
    return infer_types(open_raw_zone(spark, data_dir))


def ragged_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw records that are truncated or don't match their header."""
    return find_ragged_lines(open_raw_zone(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against its feed's schema."""
    return find_schema_drift(open_raw_zone(spark, data_dir))


def copied_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that mostly duplicate an earlier file and would cause records to be loaded twice."""
    return find_copied_files(open_raw_zone(spark, data_dir))
