"""The raw zone: text files awaiting ingestion, exposed as rows of `(file_path, line_no, line_text)`.

A raw zone is backed by either a folder of files or a table with one row per line of each file. Paths are relative
to the zone root, and downstream jobs work the same with either backend.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, takewhile
from threading import Lock
from typing import Protocol
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, explode, lit, octet_length, udf

from tillhouse.errors import RawZoneError
from tillhouse.functions.fields import is_blank
from tillhouse.operators.columns import conform_to_schema, to_ddl_schema
from tillhouse.operators.joins import build_data_skipping_filter
from tillhouse.sources.copying import copy_files
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.streams import file_stream_reader, table_stream

LINE_TABLE = "raw_lines.parquet"
LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
LINE_TABLE_COLUMNS = {**LINE_COLUMNS, "landed_ts": "timestamp_ntz"}

# Folder for Spark-readable copies of hidden files. Each path segment under it is prefixed with a plus sign.
_HIDDEN_FILE_COPIES_DIR = "tillhouse-hidden-files"


class RawZone(Protocol):
    """Interface for reading a raw zone."""

    def files(self) -> DataFrame:
        """Return one row per file with `file_path`, `size_bytes`, `line_count` and `landed_ts`."""

    def paths(self, patterns: Sequence[str] | None = None) -> DataFrame:
        """Return the `file_path` of every file matching a pattern, even if empty. May include other files."""

    def lines(
        self, patterns: Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        """Return the lines of files that match a pattern and have the suffix `ending`.

        The suffix filter is exact, but files that match no pattern may be included.
        `line_no` increases within a file but may have gaps.
        """

    def leading_lines(
        self, patterns: Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        """Return a subset of `lines` including each file's first non-blank line, or at least one if all are blank."""

    def numbered_lines(self, patterns: Sequence[str] | None = None) -> DataFrame:
        """Like `lines`, but with consecutive, 1-based line numbers."""

    def line_stream(
        self, patterns: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Like `lines`, but as a stream that never splits a file across micro-batches."""


def open_raw_zone(spark: SparkSession, folder: str) -> RawZone:
    """Open the raw zone at `folder`, using its `raw_lines.parquet` table if present and its files otherwise."""
    try:
        root = Location(spark, folder)
        root.check_listable()
        return (
            RawLineTable(spark, root / LINE_TABLE)
            if (root / LINE_TABLE).exists()
            else RawFolder(spark, root)
        )
    except (OSError, Py4JJavaError, PySparkException) as error:
        raise RawZoneError(f"the raw zone {folder} can't be read: {error}") from error


def matches_pattern(file_path: Column, pattern: str) -> Column:
    """Return whether a path matches the glob `pattern`, where `*` matches any characters except a slash."""
    return file_path.rlike(rf"^{_glob_to_regex(pattern)}\z")


def leading_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first line, plus all lines of files that start with a blank. Both filters are pushed down."""
    is_first = col("line_no") <= 1
    non_blank = lines.where(is_first & ~is_blank(col("line_text"))).select(
        "file_path", lit(True).alias("is_filled")
    )
    by_file = non_blank.union(lines.select("file_path", lit(False))).groupBy(
        "file_path"
    )
    blank_start_files = by_file.agg(F.max("is_filled").alias("is_filled")).where(
        "NOT is_filled"
    )
    return lines.where(
        is_first | build_data_skipping_filter(blank_start_files, "file_path")
    )


class RawLineTable:
    """A raw zone backed by a table in which each row represents one LF-terminated line of UTF-8 text.

    For streaming reads, a raw file must not span multiple Parquet files.
    """

    def __init__(self, spark: SparkSession, table: Location):
        self._spark = spark
        self._table = table
        self._lines = conform_to_schema(
            spark.read.parquet(table.literal_glob), LINE_TABLE_COLUMNS, LINE_TABLE
        )

    def files(self) -> DataFrame:
        return self._lines.groupBy("file_path").agg(
            (F.sum(octet_length("line_text")) + F.count("*")).alias("size_bytes"),
            F.count("*").alias("line_count"),
            F.max("landed_ts").alias("landed_ts"),
        )

    def paths(self, patterns: Sequence[str] | None = None) -> DataFrame:
        return self.lines(patterns).select("file_path").distinct()

    def lines(
        self, patterns: Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        lines = self._narrow(self._lines, patterns)
        return lines.where(col("file_path").endswith(ending)) if ending else lines

    def leading_lines(
        self, patterns: Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        return leading_lines(self.lines(patterns, ending))

    numbered_lines = lines

    def line_stream(
        self, patterns: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        stream = table_stream(
            self._spark, self._table, to_ddl_schema(LINE_TABLE_COLUMNS), files_per_batch
        )
        return self._narrow(stream, patterns)

    @staticmethod
    def _narrow(lines: DataFrame, patterns: Sequence[str] | None) -> DataFrame:
        if patterns is not None:
            # Filter on the literal prefix, which can be pushed down to the Parquet reader, unlike the full pattern.
            prefix_filters = (
                col("file_path").startswith(pattern.split("*")[0])
                for pattern in patterns
            )
            lines = lines.where(reduce(operator.or_, prefix_filters))
        return lines.select(*LINE_COLUMNS)


class RawFolder:
    """A raw zone backed by a folder of files. Large files are split into blocks and read in parallel.

    Spark readers skip hidden files, whose names start with a dot or an underscore. Spark tasks copy these to scratch
    storage, and each copy is reused until its source changes. Streaming reads can't use copies, so they raise an
    error if a hidden file matches a pattern at startup.
    """

    def __init__(self, spark: SparkSession, root: Location):
        self._spark = spark
        self._root = root
        self._copies: dict[tuple[str, int, int], Location] = {}
        self._copying = Lock()
        prefix_length = len(root.bare_path.rstrip("/")) + 1
        copies_marker = f"/{_HIDDEN_FILE_COPIES_DIR}/+"

        def relative_path(url: str) -> str:
            path = unquote(urlsplit(url).path)
            return (
                path.partition(copies_marker)[2].replace("/+", "/")
                or path[prefix_length:]
            )

        self._relative_path = relative_path

    def files(self) -> DataFrame:
        text_df = self._read_text(None)
        landed_ts = convert_timezone(
            None, lit("UTC"), F.max("_metadata.file_modification_time")
        )
        file_stats = (
            text_df.groupBy(col("_metadata.file_path").alias("file_path"))
            .agg(
                F.max("_metadata.file_size").alias("size_bytes"),
                F.count("*").alias("line_count"),
                landed_ts.alias("landed_ts"),
            )
            .withColumn("file_path", self._path_of("file_path"))
        )
        return (
            self._listing(text_df)
            .join(file_stats, "file_path", "left")
            .fillna(0, ["size_bytes", "line_count"])
        )

    def paths(self, patterns: Sequence[str] | None = None) -> DataFrame:
        return self._listing(self._read_text(patterns))

    def lines(
        self, patterns: Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        return self._lines_in_blocks(self._read_text(patterns, ending)).drop("block")

    def leading_lines(
        self, patterns: Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        def take_first_row_per_file(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in batches:
                for url in set(batch["url"].unique().to_pylist()) - seen:
                    seen.add(url)
                    yield batch.slice(batch["url"].index(url).as_py(), 1)

        text_df = self._read_text(patterns, ending).withColumn(
            "url", col("_metadata.file_path")
        )
        first_blocks = text_df.where("_metadata.file_block_start = 0").select(
            "url", "value"
        )
        first_rows = materialize(
            first_blocks.mapInArrow(take_first_row_per_file, "url string, value string")
        )
        blank_start_df = text_df.where(
            build_data_skipping_filter(first_rows.where(is_blank(col("value"))), "url")
        )
        first_lines = first_rows.select(self._path_of("url"), lit(1), "value")
        return self._lines_in_blocks(blank_start_df).drop("block").union(first_lines)

    def numbered_lines(self, patterns: Sequence[str] | None = None) -> DataFrame:
        # Input splits depend on cluster size, so materialize once to give both uses below the same block boundaries.
        lines = materialize(self._lines_in_blocks(self._read_text(patterns)))
        running_count = F.sum("count").over(
            Window.partitionBy("file_path").orderBy("block")
        )
        shifts = lines.groupBy("file_path", "block").count()
        shifts = shifts.select(
            "file_path",
            "block",
            (running_count - col("count") - col("block")).alias("shift"),
        )
        joined_df = lines.join(materialize(shifts), ["file_path", "block"])
        return joined_df.withColumn("line_no", col("line_no") + col("shift")).select(
            *LINE_COLUMNS
        )

    def line_stream(
        self, patterns: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        if hidden_files := self._hidden_files(patterns):
            raise RawZoneError(
                f"a stream can't read {', '.join(hidden_files)}; give them names without a leading . or _"
            )
        reader = file_stream_reader(self._spark, files_per_batch).option(
            "recursiveFileLookup", True
        )
        return self._lines_in_blocks(
            reader.text(f"{self._root.literal_glob}/{_build_hadoop_glob(patterns)}")
        ).drop("block")

    def _path_of(self, url_column: str) -> Column:
        return udf(self._relative_path, "string", useArrow=True)(url_column)

    def _listing(self, text_df: DataFrame) -> DataFrame:
        """List a scan's input files, including the empty ones it skips. The file list stays in the JVM."""
        urls = self._spark.range(1, numPartitions=1).select(
            explode(lit(text_df._jdf.inputFiles())).alias("url")
        )
        return urls.select(self._path_of("url").alias("file_path"))

    def _read_text(self, patterns: Sequence[str] | None, ending: str = "") -> DataFrame:
        paths = [self._root.literal_glob]
        if patterns is not None:
            glob = _build_hadoop_glob(patterns)
            paths = (
                [f"{self._root.literal_glob}/{glob}"]
                if self._root.has_match(glob)
                else []
            )
        paths += [
            copy.literal_glob
            for copy in self._readable_copies(self._hidden_files(patterns))
        ]
        return self._spark.read.text(
            paths, recursiveFileLookup=True, pathGlobFilter=f"*{ending}"
        )

    def _readable_copies(self, hidden_files: dict[str, Location]) -> list[Location]:
        """Return a copy of each file, reusing a cached copy unless the source changed or its scratch scope ended."""
        files = {
            (path, file.size(), file.modified()): file
            for path, file in hidden_files.items()
        }
        with self._copying:
            if missing := [
                key
                for key in files
                if key not in self._copies or not self._copies[key].exists()
            ]:
                folder = create_scratch_folder(self._spark) / _HIDDEN_FILE_COPIES_DIR
                copies = {
                    key: folder / f"+{key[0].replace('/', '/+')}" for key in missing
                }
                copy_files(
                    self._spark, [(files[key], copy) for key, copy in copies.items()]
                )
                self._copies |= copies
            return [self._copies[key] for key in files]

    def _hidden_files(self, patterns: Sequence[str] | None) -> dict[str, Location]:
        """Return the files Spark readers would skip, keyed by relative path and filtered by `patterns` if given."""
        if patterns is None:
            levels = takewhile(
                lambda level: self._root.has_match(f"{level}*"),
                ("*/" * depth for depth in count()),
            )
            globs = [f"{level}[._]*" for level in levels]
        else:
            globs = [
                _build_hadoop_glob(
                    [
                        f"{folder}{prefix}*"
                        for folder in map(_parent_prefix, patterns)
                        for prefix in "._"
                    ]
                )
            ]
        hidden_entries = (
            entry
            for glob in globs
            for entry in self._root.matches(glob)
            if _is_hidden(entry.name)
        )
        files = {
            file.path_below(self._root): file
            for entry in hidden_entries
            for file in entry.files()
        }
        path_regex = re.compile(
            "|".join(map(_glob_to_regex, patterns))
            if patterns is not None
            else "(?s).*"
        )
        return {
            path: file for path, file in files.items() if path_regex.fullmatch(path)
        }

    def _lines_in_blocks(self, text_df: DataFrame) -> DataFrame:
        """Number lines without a shuffle, using the block's byte offset plus the line's position in the block.

        A block never has more lines than bytes, so the numbers increase monotonically within a file. They match
        the actual line numbers in the first block, which contains the header.
        """
        relative_path = self._relative_path

        def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current_block, lines_seen = None, 0
            for batch in batches:
                urls, offsets, texts = batch.columns
                is_boundary = pc.or_(
                    pc.not_equal(urls[1:], urls[:-1]),
                    pc.not_equal(offsets[1:], offsets[:-1]),
                )
                starts = [
                    0,
                    *(
                        index + 1
                        for index in pc.indices_nonzero(is_boundary).to_pylist()
                    ),
                ]
                for start, end in zip(starts, [*starts[1:], len(batch)]):
                    url = urls[start].as_py()
                    offset = offsets[start].as_py()
                    num_lines = end - start
                    if current_block != (url, offset):
                        current_block, lines_seen = (url, offset), 0
                    yield pa.record_batch(
                        {
                            "file_path": pa.repeat(relative_path(url), num_lines),
                            "line_no": np.arange(1, num_lines + 1)
                            + offset
                            + lines_seen,
                            "line_text": texts[start:end],
                            "block": offsets[start:end],
                        }
                    )
                    lines_seen += num_lines

        blocks = text_df.select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )
        return blocks.mapInArrow(
            number_lines, f"{to_ddl_schema(LINE_COLUMNS)}, block bigint"
        )


def _glob_to_regex(pattern: str) -> str:
    return "[^/]*".join(map(re.escape, pattern.split("*")))


def _parent_prefix(pattern: str) -> str:
    return pattern[: pattern.rfind("/") + 1]


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name


def _build_hadoop_glob(patterns: Sequence[str]) -> str:
    """Combine patterns into a single Hadoop glob, escaping metacharacters other than `*`."""
    return (
        "{"
        + ",".join(
            re.sub(r"([?\[\]{},])", r"\\\1", pattern)
            for pattern in sorted(set(patterns))
        )
        + "}"
    )
