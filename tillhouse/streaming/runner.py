"""Helpers for starting and awaiting streaming queries.

These jobs never drop late rows, so they cannot use watermarks. Spark's state store therefore holds only
state that stays small without eviction: aggregates per group or customer. State that grows with row count,
such as the history needed to deduplicate sales, is looked up in persisted tables.
"""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import TableError
from tillhouse.operators.columns import to_ddl_schema
from tillhouse.sources.feeds import Feed
from tillhouse.sources.lake import BATCH, Lakehouse
from tillhouse.sources.streams import table_stream


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. `every` is a processing-time interval such as "1 minute"; if unset, `availableNow` is used."""

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_feed_stream(lake: Lakehouse, feed: Feed, pace: TriggerConfig) -> DataFrame:
    """Read a bronze table as a stream using the feed's declared schema."""
    return table_stream(
        lake.spark,
        lake.location(feed.table),
        to_ddl_schema(feed.table_columns),
        pace.files_per_batch,
    )


def read_table_stream(lake: Lakehouse, table: str, pace: TriggerConfig) -> DataFrame:
    """Read an upstream query's append-only output table as a stream."""
    return table_stream(
        lake.spark,
        lake.location(table),
        lake.read(table).drop(BATCH).schema,
        pace.files_per_batch,
    )


def start(
    lake: Lakehouse,
    name: str,
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
    appends_to: Iterable[str] = (),
) -> StreamingQuery:
    """Start an update-mode query that calls `handle_batch` per micro-batch, resuming from its lakehouse checkpoint.

    The last batch may be replayed with the same ID after a restart, so the handler must be idempotent.
    """
    checkpoint_dir = lake.root / f"_streams/{name}"
    for table in appends_to:
        if not checkpoint_dir.exists() and lake.batches(table):
            raise TableError(
                f"{table} has batches, but their stream's progress at {checkpoint_dir} is gone"
            )
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", str(checkpoint_dir)).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_chain(
    lake: Lakehouse,
    start_fns: Iterable[Callable[..., StreamingQuery]],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run a sequence of streaming queries in which later queries may read the output of earlier ones.

    Processing-time queries run concurrently. `availableNow` queries run sequentially so each sees its full input.
    """
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn(lake, pace=pace))
            stack.callback(queries[-1].stop)
            if not pace.every:
                queries[-1].awaitTermination()
        await_queries(*queries)
