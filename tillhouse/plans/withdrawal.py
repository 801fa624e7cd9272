"""Roll back faulty loads across all three layers using their audit timestamps, without the raw files."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import TableError
from tillhouse.operators.columns import create_literal_dataframe, timestamp_literal
from tillhouse.operators.differences import KeyBitmap, count_changes
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import read_bronze, read_bronze_folder
from tillhouse.plans.gold import publish_gold
from tillhouse.plans.journal import Attempt, get_completed_tables
from tillhouse.plans.silver import write_silver
from tillhouse.plans.tables import (
    BRONZE_TABLES,
    CLEAN_SALES,
    GOLD_TABLES,
    ORDER_FACT,
    SILVER_TABLES,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FEEDS, ORDERS, PRIOR_LINES, SALES, TRAIN_LINES
from tillhouse.sources.lake import Lakehouse

FAULTY_WEEK = date(2024, 3, 4), date(2024, 3, 10)

# Catalogue feeds are excluded: they hold state rather than events and are corrected by a new delivery.
_EVENT_TABLES = {feed.table for feed in (SALES, ORDERS, PRIOR_LINES, TRAIN_LINES)}

# Diff by group, since a rollback leaves most sales loads and most orders unchanged.
_DIFF_GROUP_COLUMNS = {CLEAN_SALES: "_ingest_ts", ORDER_FACT: "order_id"}

_REPORT_COLUMNS = {"layer": "string", "table_name": "string"} | dict.fromkeys(
    ["rows_before", "rows_after", "removed_rows", "added_rows"], "bigint"
)


def roll_back_loads(
    lake: Lakehouse, start_date: date, end_date: date, take_over: bool = False
) -> DataFrame:
    """Delete sales, orders and order lines ingested in the inclusive UTC date range and report changes per table.

    Only bronze files with matching rows are rewritten. Silver and gold are rebuilt from the remaining rows, so a
    deleted line is replaced by its next-ranked duplicate, which counts as one removed and one added row. The call is
    idempotent and safe to retry after an interruption. If the journal marks silver as complete, only orders that lose
    a bronze row are recomputed.
    """
    derived_tables = (*SILVER_TABLES, *GOLD_TABLES)
    if invalid_tables := [
        table
        for table in (*BRONZE_TABLES, *derived_tables)
        if not lake.exists(table) or lake.batches(table)
    ]:
        raise TableError(
            f"loads are withdrawn from the tables of a full run; missing or streamed: {', '.join(invalid_tables)}"
        )
    ingest_ts = col("_ingest_ts")
    is_faulty = (ingest_ts >= timestamp_literal(str(start_date))) & (
        ingest_ts < timestamp_literal(str(end_date + timedelta(days=1)))
    )

    with Attempt(lake, take_over) as attempt:

        def delete_faulty_rows(table: str) -> tuple[int, int, int, int]:
            rows_before = rows_after = lake.read(table).count()
            if table in _EVENT_TABLES:
                attempt.lake.delete_where(table, is_faulty)
                rows_after = lake.read(table).count()
            return rows_before, rows_after, rows_before - rows_after, 0

        changed_orders = (
            _matching_orders_bitmap(lake, is_faulty)
            if ORDER_FACT in get_completed_tables(lake)
            else None
        )
        attempt.start_from({})
        changes = run_concurrently(
            lake.spark, (partial(delete_faulty_rows, table) for table in BRONZE_TABLES)
        )
        attempt.finish(BRONZE_TABLES)
        write_silver(attempt.lake, latest_wins=True, changed_orders=changed_orders)
        attempt.finish(SILVER_TABLES)
        publish_gold(attempt.lake)
        attempt.finish(GOLD_TABLES)
        changes += run_concurrently(
            lake.spark,
            (partial(_last_overwrite_counts, lake, table) for table in derived_tables),
        )

    rows = [
        (*table.split("."), *counts)
        for table, counts in zip((*BRONZE_TABLES, *derived_tables), changes)
    ]
    return create_literal_dataframe(lake.spark, rows, _REPORT_COLUMNS)


def _matching_orders_bitmap(lake: Lakehouse, condition: Column) -> KeyBitmap:
    """Return a bitmap of the order ids that have a bronze order record or order line matching `condition`."""
    tables = read_bronze(lake, ORDERS, PRIOR_LINES, TRAIN_LINES)
    return KeyBitmap(
        union_all(df.where(condition).select("order_id") for df in tables), "order_id"
    )


def _last_overwrite_counts(lake: Lakehouse, table: str) -> tuple[int, ...]:
    """Return the before, after, removed and added row counts for the table's last overwrite."""
    previous_df, current_df = (
        df.drop("_silver_ts", "_gold_ts")
        for df in (lake.read_previous(table), lake.read(table))
    )
    return count_changes(previous_df, current_df, _DIFF_GROUP_COLUMNS.get(table))


def load_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the bronze tables, roll back the `FAULTY_WEEK` loads and report changes per table."""
    lake = Lakehouse.temporary(spark)
    tables = read_bronze_folder(spark, data_dir, *FEEDS)
    with Attempt(lake) as attempt:
        run_concurrently(
            spark,
            (
                partial(attempt.lake.write, feed.table, df)
                for feed, df in zip(FEEDS, tables)
            ),
        )
        write_silver(attempt.lake)
        publish_gold(attempt.lake)
        attempt.finish((*BRONZE_TABLES, *SILVER_TABLES, *GOLD_TABLES))
    return roll_back_loads(lake, *FAULTY_WEEK)
