"""Copy files in parallel using Spark tasks."""

import logging
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillhouse.sources.location import Location

log = logging.getLogger(__name__)


def copy_files(spark: SparkSession, pairs: Sequence[tuple[Location, Location]]) -> None:
    """Copy each `(source, target)` pair, preserving modification times. Targets must not already exist.

    Executors stream the bytes through Arrow filesystems. If Arrow can't open a filesystem, or only Hadoop has its
    credentials, the copy falls back to the driver and logs a warning.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(lambda uri: fs.FileSystem.from_uri(uri)[0])
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                (source_fs_uri, source_path), (target_fs_uri, target_path) = (
                    row["source"],
                    row["target"],
                )
                with (
                    get_filesystem(source_fs_uri).open_input_stream(
                        source_path, compression=None
                    ) as input_stream,
                    get_filesystem(target_fs_uri).open_output_stream(
                        target_path, compression=None
                    ) as output_stream,
                ):
                    while chunk := input_stream.read(2**20):
                        output_stream.write(chunk)
            except (OSError, pa.ArrowException) as error:
                yield pa.record_batch(
                    {"number": [row["number"]], "error": [str(error)]}
                )

    if not pairs:
        return
    for _, target in pairs:
        target.parent.make_folder()
    rows = [(index, *map(_to_arrow_location, pair)) for index, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(
        rows, "number bigint, source array<string>, target array<string>"
    )
    pairs_df = pairs_df.repartitionByRange(
        min(len(rows), 4 * spark.sparkContext.defaultParallelism), "number"
    )
    errors = dict(
        pairs_df.mapInArrow(copy_partition, "number bigint, error string").collect()
    )
    for index, (source, target) in enumerate(pairs):
        if index in errors:
            log.warning(
                "tasks can't copy %s, so the session does: %s", source, errors[index]
            )
            source.copy_to(target)
        target.set_modified(source.modified())


def _to_arrow_location(file: Location) -> list[str]:
    """Return the file's Arrow filesystem URI and path. Object store paths start with the bucket name."""
    scheme, _, authority = file.store.partition("://")
    bucket = "" if scheme in ("file", "hdfs", "viewfs") else authority.partition("@")[0]
    return [
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/",
        bucket + file.bare_path,
    ]
