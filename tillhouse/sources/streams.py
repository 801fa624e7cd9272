"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.errors import TableError
from tillhouse.sources.location import Location


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader limited to `files_per_batch` new files per micro-batch, or unlimited if unset."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def table_stream(
    spark: SparkSession,
    table: Location,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet table's existing and newly added files using an explicit schema."""
    if not table.exists():
        raise TableError(f"there is no table to stream at {table}")
    path = table.literal_glob
    if not table.is_folder():
        # The file source requires a folder or a glob, so wrap a single file's name in a one-alternative glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )
