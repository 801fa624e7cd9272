"""Named Parquet tables in the bronze, silver and gold layers, with overwrite, upsert, delete and append support."""

from __future__ import annotations

import copy
import json
import logging
import math
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillhouse.errors import TableError
from tillhouse.operators.counting import RowCounter
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import (
    filter_affected_partitions,
    join_null_safe,
    build_data_skipping_filter,
)
from tillhouse.operators.reuse import cached
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.swap import TableFolder

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
BATCH = "_batch"

# Target (min, max) rows per file for upserted tables. Within this range, files are sized to keep all cores busy.
ROWS_PER_FILE = 50_000, 1_000_000

# Compact a merge-on-read table once at least this many newer batches together exceed the size of its oldest batch.
BATCHES_PER_COMPACTION = 8

_METADATA_FILE = "_table.json"
_FILE_PATH_COLUMN = "_metadata.file_path"

_TABLE_NAME = re.compile(rf"({'|'.join(LAYERS)})\.([a-z][a-z0-9_]*)")


class WriteResult(NamedTuple):
    """Row and column counts for a table write."""

    table: str
    rows: int
    columns: int


class Lakehouse:
    """Reads and writes the tables under a root location, addressed as `layer.name`.

    Each table is a plain Parquet folder, `ROOT/layer/name.parquet`, with its schema in a metadata file. Writes are
    staged and committed by rename (see `swap`), so a write can read its own target and a failed write changes nothing.
    `mounted` maps a layer to a folder of externally managed, read-only tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, mounted: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._mounted = {
            layer: Location(spark, folder) for layer, folder in (mounted or {}).items()
        }
        self._guards: tuple[Callable[[str], None], ...] = ()
        self._observers: tuple[Callable[[str], None], ...] = ()

    @classmethod
    def temporary(cls, spark: SparkSession, bronze: str | None = None) -> Lakehouse:
        """Create an empty lakehouse in scratch storage, optionally mounting a folder of existing bronze tables."""
        return cls(
            spark,
            str(create_scratch_folder(spark)),
            {"bronze": bronze} if bronze else None,
        )

    def guarded(self, guard: Callable[[str], None]) -> Lakehouse:
        """Return a view of this lakehouse that calls `guard(table)` before each write. Raising aborts the write."""
        lake = copy.copy(self)
        lake._guards = (*self._guards, guard)
        return lake

    def observed(self, observer: Callable[[str], None]) -> Lakehouse:
        """Return a view of this lakehouse that calls `observer(table)` after each write."""
        lake = copy.copy(self)
        lake._observers = (*self._observers, observer)
        return lake

    def create_layers(self) -> None:
        """Create any missing layer folders, skipping mounted layers."""
        for layer in LAYERS:
            if layer not in self._mounted:
                (self.root / layer).make_folder()

    def location(self, table: str) -> Location:
        """Return the table's storage location, whether or not it exists."""
        layer, name = _split_name(table)
        return self._layer(layer) / f"{name}.parquet"

    def exists(self, table: str) -> bool:
        """Return whether the table exists and is fully written."""
        return (
            self.location(table).exists()
            if self._is_mounted(table)
            else bool(self._note(table))
        )

    def version(self, table: str) -> str | None:
        """Return a version ID that changes on every overwrite, or None if the table is missing or mounted."""
        return self._note(table).get("version")

    def tables(self) -> list[str]:
        """List the names of all fully written tables."""
        names = [
            f"{layer}.{entry.removesuffix('.parquet')}"
            for layer in LAYERS
            if self._layer(layer).exists()
            for entry in self._layer(layer).names()
        ]
        return [
            name for name in names if _TABLE_NAME.fullmatch(name) and self.exists(name)
        ]

    def partition_columns(self, table: str) -> list[str]:
        """Return the table's partition columns, if any."""
        return self._note(table).get("partition_by", [])

    def read(self, table: str) -> DataFrame:
        """The table's rows. A missing or half-written table is an error."""
        if self._is_mounted(table) and self.exists(table):
            return self.spark.read.parquet(self.location(table).literal_glob)
        return self._rows(table, self.location(table), self._note(table))

    def read_previous(self, table: str) -> DataFrame:
        """Read the version replaced by the table's last overwrite, provided it is still retained."""
        folder = self._folder(table).replaced_by(str(self.version(table)))
        return self._rows(f"the version before {table}", folder, _read_metadata(folder))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, exposing each referenced table `layer.name` as the temp view `layer_name`."""
        for table in self.tables():
            view = table.replace(".", "_")
            if view in query.lower():
                self.read(table).createOrReplaceTempView(view)
        return self.spark.sql(query)

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite the table and its schema, creating the layer if needed. Rows are counted during the write."""
        return self._overwrite(
            table,
            df.hint("rebalance", *partition_by) if partition_by else df,
            partition_by,
        )

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert `updates`, replacing existing rows with the same keys. Key matching is null-safe.

        New keys go into new files, and only files containing a matched row are rewritten. Files are sorted by key,
        so few are affected if keys increase over time. A key must always map to the same partition. The operation
        is idempotent. A missing table is created with `partition_by`.
        """
        with cached(updates):
            row_count = updates.count()
            if not self.exists(table):
                self._overwrite(
                    table,
                    _cluster_by_range(updates, [*partition_by, *keys], row_count),
                    partition_by,
                )
            elif row_count:
                sort_columns = [*self.partition_columns(table), *keys]
                files = self._files_with_keys(table, updates, keys)
                if files:
                    affected_df = self.read(table).where(
                        col(_FILE_PATH_COLUMN).isin(files)
                    )
                    row_count += affected_df.count()
                    updates = join_null_safe(
                        affected_df, updates, keys, "left_anti"
                    ).unionByName(updates)
                self._replace_files(
                    table, files, _cluster_by_range(updates, sort_columns, row_count)
                )

    def upsert_ranges(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        replaced_keys: DataFrame,
    ) -> None:
        """Upsert `updates` already partitioned by `range_partition`, replacing the rows matching `replaced_keys`.

        The updates and the remaining rows of each affected file are written without repartitioning.
        """
        updates = updates.sortWithinPartitions(*keys)
        if not self.exists(table):
            self._overwrite(table, updates, ())
            return
        if files := self._files_with_keys(table, replaced_keys, keys):
            affected_df = self.read(table).where(col(_FILE_PATH_COLUMN).isin(files))
            updates = join_null_safe(
                affected_df, replaced_keys, keys, "left_anti"
            ).unionByName(updates)
        self._replace_files(table, files, updates)

    def delete_keys(self, table: str, deletes: DataFrame, keys: Sequence[str]) -> None:
        """Delete rows whose keys appear in `deletes`, rewriting only the affected files."""
        if files := self._files_with_keys(table, deletes, keys):
            affected_df = self.read(table).where(col(_FILE_PATH_COLUMN).isin(files))
            self._replace_files(
                table, files, join_null_safe(affected_df, deletes, keys, "left_anti")
            )

    def delete_where(self, table: str, condition: Column) -> None:
        """Delete rows matching `condition`, rewriting only the affected files."""
        df = self.read(table)
        if files := [
            file
            for (file,) in df.where(condition)
            .select(_FILE_PATH_COLUMN)
            .distinct()
            .collect()
        ]:
            self._replace_files(
                table,
                files,
                df.where(
                    col(_FILE_PATH_COLUMN).isin(files) & ~condition.eqNullSafe(True)
                ),
            )

    def create_for_batches(
        self, table: str, schema: StructType, latest_by: Sequence[str] = ()
    ) -> None:
        """Ensure the table exists and is partitioned by batch ID, creating an empty one if needed."""
        self._check_writable(table)
        metadata = self._note(table)
        if metadata and metadata["partition_by"] != [BATCH]:
            raise TableError(
                f"{table} was written as a whole; batches can't be appended to it"
            )
        if not metadata:
            with self._folder(table).staged() as staged:
                _write_metadata(
                    staged,
                    StructType(list(schema.fields)).add(BATCH, "long"),
                    [BATCH],
                    latest_by,
                )
            self._folder(table).swap_whole(staged)

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append rows as partition `_batch=ID` exactly once, skipping a batch that is already committed.

        The partition is committed with a single rename, so downstream streams can safely read the table.
        """
        self.create_for_batches(table, df.schema)
        if not self.has_batch(table, batch_id):
            with self._folder(table).staged() as staged:
                _save(df, staged)
            staged.move_to(self._batch(table, batch_id))
            self._announce(table)

    def upsert_batch(
        self, table: str, updates: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Upsert using merge-on-read, so cost depends only on the updates even if their keys span the whole table.

        Updates are sorted by key and appended, and `read` returns the latest row per key. All batches are
        periodically compacted into one, at an amortized cost of at most two extra writes per updated row.
        """
        self.create_for_batches(table, updates.schema, keys)
        # Spark fails to cache an aggregated streaming micro-batch directly, so cache a projection of it.
        with cached(updates.withColumn(BATCH, lit(batch_id))) as batch_df:
            self.append_batch(
                table,
                _cluster_by_range(batch_df.drop(BATCH), keys, batch_df.count()),
                batch_id,
            )
        oldest, *newer = self.batches(table)
        if (
            len(newer) >= BATCHES_PER_COMPACTION
            and self.location(table).size() > 2 * self._batch(table, oldest).size()
        ):
            latest_df = self.read(table).withColumn(BATCH, lit(batch_id).cast("long"))
            self._overwrite(
                table,
                _cluster_by_range(latest_df, [BATCH, *keys], latest_df.count()),
                [BATCH],
                keys,
            )

    def has_batch(self, table: str, batch_id: int) -> bool:
        """Return whether `append_batch` has committed this batch."""
        return self._batch(table, batch_id).exists()

    def batches(self, table: str) -> list[int]:
        """List the table's committed batch IDs in ascending order."""
        names = (
            self.location(table).names()
            if self.partition_columns(table) == [BATCH]
            else []
        )
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH}=")
        )

    def _overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        latest_by: Sequence[str] = (),
    ) -> WriteResult:
        self._check_writable(table)
        folder = self._folder(table)
        counter = RowCounter(df)
        with folder.staged() as staged:
            _save(counter.frame, staged, partition_by)
            _write_metadata(staged, df.schema, partition_by, latest_by)
            result = WriteResult(table, counter.rows(), len(df.columns))
            self._check_writable(table)
        folder.swap_whole(staged)
        log.info("%s: wrote %d rows of %d columns", *result)
        self._announce(table)
        return result

    def _files_with_keys(
        self, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        """Find the data files containing any key in `rows`. Parquet statistics on the first key prune most files."""
        df = self.read(table).where(
            build_data_skipping_filter(rows, keys[0]) | col(keys[0]).isNull()
        )
        pruning_columns = [
            name for name in self.partition_columns(table) if name in rows.columns
        ]
        candidates = filter_affected_partitions(df, rows, pruning_columns).select(
            *keys, col(_FILE_PATH_COLUMN).alias("_file")
        )
        matched_files = (
            join_null_safe(candidates, rows, keys, "left_semi")
            .select("_file")
            .distinct()
        )
        return [file for (file,) in matched_files.collect()]

    def _replace_files(self, table: str, files: Sequence[str], rows: DataFrame) -> None:
        self._check_writable(table)
        folder = self._folder(table)
        metadata = self._note(table)
        with folder.staged() as staged:
            _save(
                rows.select(StructType.fromJson(metadata["schema"]).names),
                staged,
                metadata["partition_by"],
            )
            self._check_writable(table)
        prefix_length = len(folder.current.bare_path) + 1
        folder.swap_files(
            staged, [unquote(urlsplit(file).path)[prefix_length:] for file in files]
        )
        self._announce(table)

    def _rows(self, table: str, folder: Location, metadata: dict) -> DataFrame:
        if not metadata:
            raise TableError(f"{table} is missing or half-written at {folder}")
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.schema(schema).parquet(folder.literal_glob)
        if metadata["latest_by"]:
            return keep_first(df, metadata["latest_by"], [desc(BATCH)]).drop(BATCH)
        return df.select(schema.names) if metadata["partition_by"] else df

    def _layer(self, layer: str) -> Location:
        return self._mounted.get(layer) or self.root / layer

    def _folder(self, table: str) -> TableFolder:
        layer, name = _split_name(table)
        return TableFolder(self.root / layer, name)

    def _is_mounted(self, table: str) -> bool:
        return _split_name(table)[0] in self._mounted

    def _check_writable(self, table: str) -> None:
        if self._is_mounted(table):
            raise TableError(f"{table} is in a mounted layer, which is read-only")
        for guard in self._guards:
            guard(table)

    def _announce(self, table: str) -> None:
        for observer in self._observers:
            observer(table)

    def _batch(self, table: str, batch_id: int) -> Location:
        return self.location(table) / f"{BATCH}={batch_id}"

    def _note(self, table: str) -> dict:
        if self._is_mounted(table):
            return {}
        folder = self._folder(table)
        folder.recover()
        return _read_metadata(folder.current)


def _split_name(table: str) -> tuple[str, str]:
    match = _TABLE_NAME.fullmatch(table)
    if not match:
        raise TableError(
            f"{table!r} is not a table name: expected a layer, a point and a lower-case name"
        )
    return match[1], match[2]


def _read_metadata(folder: Location) -> dict:
    file = folder / _METADATA_FILE
    return json.loads(file.read_text()) if file.exists() else {}


def _write_metadata(
    staged: Location,
    schema: StructType,
    partition_by: Sequence[str],
    latest_by: Sequence[str],
) -> None:
    metadata = {
        "version": staged.name,
        "schema": schema.jsonValue(),
        "partition_by": partition_by,
        "latest_by": latest_by,
    }
    (staged / _METADATA_FILE).write_text(json.dumps(metadata))


def range_partition(df: DataFrame, sort_columns: Sequence[str], rows: int) -> DataFrame:
    """Range-partition `df` into file-sized partitions, given its row count `rows`.

    Each range spans few table partitions, so the file count is not multiplied by the number of tasks.
    """
    min_rows, max_rows = ROWS_PER_FILE
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = max(math.ceil(rows / max_rows), min(parallelism, rows // min_rows), 1)
    return df.repartitionByRange(num_files, *sort_columns)


def _cluster_by_range(
    df: DataFrame, sort_columns: Sequence[str], rows: int
) -> DataFrame:
    return range_partition(df, sort_columns, rows).sortWithinPartitions(*sort_columns)


def _save(
    df: DataFrame, output_folder: Location, partition_by: Sequence[str] = ()
) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(
        str(output_folder), compression="zstd"
    )
