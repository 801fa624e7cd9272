"""End-to-end pipelines from raw files to gold. Layers run in order and exchange data only through persisted tables."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, create_map, lit

from tillhouse.errors import TillhouseError
from tillhouse.operators.columns import to_reader_view
from tillhouse.plans.bronze import load_bronze, prepare_ingestion, require_feeds
from tillhouse.plans.gold import publish, publish_gold
from tillhouse.plans.journal import Attempt, get_completed_tables
from tillhouse.plans.silver import write_clean_sales, write_order_fact, write_silver
from tillhouse.plans.tables import (
    GOLD_TABLES,
    MONTHLY_BY_CATEGORY,
    ORDER_FACT,
    SILVER_TABLES,
    TOP_PRODUCTS,
    stored_row_counts,
)
from tillhouse.sources.feeds import FEEDS, GROCERY_FEEDS, SALES, Feed
from tillhouse.sources.lake import Lakehouse

log = logging.getLogger(__name__)


class RunStopped(TillhouseError):
    """Raised to stop a run deliberately, in order to test recovery."""


def refresh(
    lake: Lakehouse,
    raw_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    resume: bool = False,
    take_over: bool = False,
    validate_feeds: bool = False,
) -> DataFrame:
    """Rebuild all thirteen tables from the raw files, and return their row counts.

    A failed layer aborts the run and leaves downstream layers untouched. With `resume`, the run starts at the
    first layer that the previous attempt didn't complete, or that has changed since, and reruns it in full.
    Only one run at a time may use a target; `take_over` overrides a stale lock left by a killed run.
    With `validate_feeds`, a run that loads bronze changes no tables unless every feed has a file with a header.
    """
    raw_zone = prepare_ingestion(lake, raw_dir)
    layers = [
        (
            [feed.table for feed in feeds],
            partial(load_bronze, zone=raw_zone, feeds=feeds),
        ),
        (SILVER_TABLES, partial(write_silver, latest_wins=True)),
        (GOLD_TABLES, publish_gold),
    ]
    with Attempt(lake, take_over) as attempt:
        completed = get_completed_tables(lake) if resume else {}
        reused: dict[str, int] = {}
        while layers and all(table in completed for table in layers[0][0]):
            tables, _ = layers.pop(0)
            reused.update({table: completed[table] for table in tables})
        if validate_feeds and not reused:
            require_feeds(raw_zone, feeds)
        attempt.start_from(reused)
        log.info(
            "attempt %d keeps %d tables and runs %d layers",
            attempt.number,
            len(reused),
            len(layers),
        )

        for tables, run_layer in layers:
            run_layer(attempt.lake)
            attempt.finish(tables)
    return run_status(lake)


def run_status(lake: Lakehouse) -> DataFrame:
    """Return the row count of each table in a completed layer, and the attempt that wrote it."""
    attempt_by_table = get_completed_tables(lake)
    lookup = create_map(
        *(lit(value) for entry in attempt_by_table.items() for value in entry)
    )
    counts = stored_row_counts(lake, attempt_by_table)
    return counts.withColumn(
        "written_in_attempt", lookup[concat_ws(".", "layer", "table_name")]
    )


def with_stop_before_write(lake: Lakehouse, table: str) -> Lakehouse:
    """Return the lakehouse with a write guard that raises `RunStopped` before `table` is written."""

    def inject_failure(next_table: str) -> None:
        if next_table == table:
            raise RunStopped(f"stopped before {table}")

    return lake.guarded(inject_failure)


def full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all layers from the raw zone `data_dir` into `target`, or temporary storage, and return the row counts."""
    lake = Lakehouse(spark, target) if target else Lakehouse.temporary(spark)
    return refresh(lake, data_dir).drop("written_in_attempt")


def full_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure partway through silver, resume the run, and report which attempt wrote each table."""
    lake = Lakehouse.temporary(spark)
    with suppress(RunStopped):
        refresh(with_stop_before_write(lake, ORDER_FACT), data_dir)
    return refresh(lake, data_dir, resume=True)


def raw_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online sales pipeline from its raw files to the monthly revenue table."""
    lake = Lakehouse.temporary(spark)
    load_bronze(lake, prepare_ingestion(lake, data_dir), [SALES])
    write_clean_sales(lake)
    publish(lake, MONTHLY_BY_CATEGORY)
    return to_reader_view(lake.read(MONTHLY_BY_CATEGORY))


def raw_to_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grocery pipeline from the raw files of its six feeds to the top products table."""
    lake = Lakehouse.temporary(spark)
    load_bronze(lake, prepare_ingestion(lake, data_dir), GROCERY_FEEDS)
    write_order_fact(lake, latest_wins=True)
    publish(lake, TOP_PRODUCTS)
    return to_reader_view(lake.read(TOP_PRODUCTS))
