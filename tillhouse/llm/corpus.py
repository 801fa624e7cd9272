"""Shared Spark helpers for the operators: batching text, checkpointing steps and joining results to documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.ragged import batch_slices
from tillhouse.session import configured
from tillhouse.sources.scratch import materialize, scratch_scope

SLICE_BYTES = 2**20

# For operations that run once per distinct word in a slice and so benefit from larger slices.
WIDE_SLICE_BYTES = 3 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    """Hash `text` to distinguish documents with a null or duplicate `doc_id`."""
    return xxhash64("text").alias("text_hash")


def is_held_out(num_folds: int, key: str = "doc_id") -> Column:
    """Flag about one in `num_folds` rows as held out from training, by ID hash. Null IDs are never held out."""
    return (crc32(col(key).cast("string")) % num_folds).eqNullSafe(1).alias("held_out")


def sample_texts(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to about `sample_size` distinct rows, using a map-side filter on the hash of `text`."""
    return df.where(
        pmod(xxhash64("text"), lit(max(df.count(), 1))) < sample_size
    ).distinct()


def join_documents(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents (alias `doc`) to their results (alias `found`) on `doc_id` and `text_hash`."""
    same_id = col("doc.doc_id").eqNullSafe(col("found.doc_id"))
    same_text = xxhash64("doc.text") == col("found.text_hash")
    return docs_df.alias("doc").join(
        results_df.alias("found"), same_id & same_text, how
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `WIDE_SLICE_BYTES`, unless the session already sets a byte limit.

    By default a batch holds up to 64 MB of text and uses several times that in off-heap executor memory. The setting
    is not restored, because Spark reads it only when an action runs.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, WIDE_SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `slice_bytes` of `text` to keep working arrays small."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the columns declared in `output_ddl`, without a shuffle.

    `kernel` takes a slice of texts and returns those columns, each with one value per text.
    """
    configure_arrow_batch_size(df.sparkSession)
    schema = StructType(
        [*df.drop("text").schema.toNullable(), *StructType.fromDDL(output_ddl)]
    )
    names = schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *kernel(batch["text"])],
                names=names,
            )

    return df.mapInArrow(apply_kernel, schema)


def stored(step: DataFrame) -> DataFrame:
    """Write `step` to the shared checkpoint directory and read it back, so executor loss recomputes only one step.

    The step's shuffle files are then no longer needed, so they are removed immediately instead of accumulating.
    """
    with configured(step.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(step)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to checkpoint its result with `stored` and clean up its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(stored, job(*args, **kwargs))

    return wrapper
