"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.operators.counting import RowCounter
from tillhouse.sources.location import Location

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode only, fall back to a temporary folder if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise TillhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder under the shared checkpoint folder, deleted when its scope or the application ends."""
    folder = (
        Location(spark, get_checkpoint_folder(spark)) / f"tillhouse-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    if scope := _SCOPE.get():
        scope.callback(folder.remove_if_temporary)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the `with` block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate size statistics,
    so later joins broadcast a small result and shuffle a large one.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(folder.literal_glob)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count collected during the write."""
    counter = RowCounter(df)
    return materialize(counter.frame), counter.rows()
