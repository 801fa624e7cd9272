"""Tests for silver and gold job outputs and row counts, and for failure handling, resuming and locking of full runs."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date

import pytest

from tests import awkward
from tests.support import list_data_files, collect_sorted_rows, write_table
from tillhouse import Lakehouse
from tillhouse.errors import (
    DuplicateKeyError,
    RunConflictError,
    SchemaError,
    TableError,
)
from tillhouse.plans import bronze, gold, silver, withdrawal
from tillhouse.plans.journal import Attempt, exclusive, get_completed_tables
from tillhouse.plans.refresh import RunStopped, refresh, with_stop_before_write
from tillhouse.plans.tables import CLEAN_SALES, GOLD_TABLES, ORDER_FACT, TOP_PRODUCTS
from tillhouse.sources.feeds import (
    AISLES,
    DEPARTMENTS,
    FEEDS,
    GROCERY_FEEDS,
    ORDERS,
    PRODUCTS,
    SALES,
)

AUDIT_TIMESTAMP_COLUMNS = ("_ingest_ts", "_silver_ts", "_gold_ts")


def snapshot_tables(lake):
    return {
        table: collect_sorted_rows(lake.read(table).drop(*AUDIT_TIMESTAMP_COLUMNS))
        for table in lake.tables()
    }


def get_attempts_by_layer(status_df):
    return collect_sorted_rows(
        status_df.select("layer", "written_in_attempt").distinct()
    )


@pytest.fixture(scope="module")
def undisturbed(spark, small_dir):
    lake = Lakehouse.temporary(spark)
    refresh(lake, small_dir)
    return snapshot_tables(lake)


def test_silver_and_gold_report_row_counts_and_use_one_timestamp_per_table(
    spark, awkward_dir
):
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    bronze_rows = awkward.tables()
    order_lines = (
        bronze_rows["order_products_prior"] + bronze_rows["order_products_train"]
    )
    assert silver.write_clean_sales(lake) == {
        SALES.table: len(bronze_rows[SALES.name]),
        CLEAN_SALES: lake.read(CLEAN_SALES).count(),
    }
    assert silver.write_order_fact(lake) == {
        **{feed.table: len(bronze_rows[feed.name]) for feed in GROCERY_FEEDS},
        "distinct_lines": len({line[:2] for line in order_lines}),
        ORDER_FACT: lake.read(ORDER_FACT).count(),
    }

    lake_without_bronze = Lakehouse(spark, str(lake.root))
    for write_result in gold.publish_gold(lake_without_bronze):
        counts_by_timestamp = (
            lake.read(write_result.table).groupBy("_gold_ts").count().collect()
        )
        assert [row["count"] for row in counts_by_timestamp] == [write_result.rows]
    assert lake.read(ORDER_FACT).select("_silver_ts").distinct().count() == 1


def test_bronze_schema_validation_ignores_case_and_order_but_rejects_missing_columns(
    spark, lake, small_dir
):
    sales_df = Lakehouse.temporary(spark, bronze=small_dir).read(SALES.table)
    uppercase_df = sales_df.select(
        *(sales_df[name].alias(name.upper()) for name in reversed(sales_df.columns))
    )
    lake.write(SALES.table, uppercase_df)
    silver.write_clean_sales(lake)
    expected_df = silver.silver_sales(spark, small_dir)
    assert (lake.read(CLEAN_SALES).columns, lake.read(CLEAN_SALES).count()) == (
        expected_df.columns,
        expected_df.count(),
    )

    lake.write(SALES.table, sales_df.drop("price"))
    with pytest.raises(SchemaError, match="lacks the columns price"):
        silver.write_clean_sales(lake)


@pytest.mark.parametrize(
    "feed", [ORDERS, PRODUCTS, AISLES, DEPARTMENTS], ids=lambda feed: feed.key
)
def test_duplicate_key_fails_fact_build(spark, tmp_path, feed):
    for name, rows in awkward.tables().items():
        write_table(tmp_path, name, rows + rows[-1:] if name == feed.name else rows)
    lake = Lakehouse.temporary(spark, bronze=str(tmp_path))
    with pytest.raises(DuplicateKeyError, match=feed.key):
        silver.write_order_fact(lake)
    assert not lake.location(ORDER_FACT).exists()


def test_gold_requires_silver_tables(lake):
    with pytest.raises(TableError, match="silver"):
        gold.publish_gold(lake)


def test_interrupted_run_resumes_at_failed_layer(spark, lake, small_dir, undisturbed):
    with pytest.raises(RunStopped):
        refresh(with_stop_before_write(lake, ORDER_FACT), small_dir)
    assert set(lake.tables()) == {CLEAN_SALES, *(feed.table for feed in FEEDS)}
    bronze_files = list_data_files(lake, *(feed.table for feed in FEEDS))

    restarted_lake = Lakehouse(spark.newSession(), str(lake.root))
    status_df = refresh(restarted_lake, small_dir, resume=True)
    assert get_attempts_by_layer(status_df) == [
        ("bronze", 1),
        ("gold", 2),
        ("silver", 2),
    ]
    assert list_data_files(lake, *(feed.table for feed in FEEDS)) == bronze_files
    assert len(undisturbed) == 13 and snapshot_tables(lake) == undisturbed
    assert get_attempts_by_layer(
        refresh(restarted_lake, small_dir, resume=True)
    ) == get_attempts_by_layer(status_df)


def test_previous_run_tables_are_preserved_on_failure_and_rebuilt_on_resume(
    lake, awkward_dir, small_dir, undisturbed
):
    refresh(lake, awkward_dir)
    old_gold_files = list_data_files(lake, *GOLD_TABLES)
    with pytest.raises(RunStopped):
        refresh(with_stop_before_write(lake, ORDER_FACT), small_dir)
    assert list_data_files(lake, *GOLD_TABLES) == old_gold_files and lake.exists(
        ORDER_FACT
    )

    with pytest.raises(RunStopped):
        refresh(with_stop_before_write(lake, TOP_PRODUCTS), small_dir, resume=True)
    assert get_attempts_by_layer(refresh(lake, small_dir, resume=True)) == [
        ("bronze", 2),
        ("gold", 4),
        ("silver", 3),
    ]
    assert snapshot_tables(lake) == undisturbed


def test_resumed_run_rebuilds_silver_and_gold_after_bronze_reload(
    spark, lake, awkward_dir, small_dir, undisturbed
):
    with pytest.raises(RunStopped):
        refresh(with_stop_before_write(lake, TOP_PRODUCTS), awkward_dir)
    with exclusive(lake) as locked_lake:
        bronze.load_bronze(
            locked_lake, bronze.prepare_ingestion(locked_lake, small_dir)
        )
    assert get_attempts_by_layer(refresh(lake, small_dir, resume=True)) == [
        ("bronze", 2),
        ("gold", 3),
        ("silver", 3),
    ]
    assert snapshot_tables(lake) == undisturbed

    lake.write(CLEAN_SALES, spark.range(1))
    assert set(get_completed_tables(lake)) == {feed.table for feed in FEEDS}


def test_retried_rollback_matches_rebuild_without_rolled_back_loads(
    spark, lake, small_dir
):
    expected_lake = Lakehouse.temporary(spark)
    for feed, df in zip(FEEDS, bronze.read_bronze_folder(spark, small_dir, *FEEDS)):
        lake.write(feed.table, df)
        retained_df = df.where(
            "date(_ingest_ts) NOT BETWEEN '2024-03-01' AND '2024-05-31'"
        )
        expected_lake.write(
            feed.table, df if feed in (PRODUCTS, AISLES, DEPARTMENTS) else retained_df
        )
    for target in (lake, expected_lake):
        silver.write_silver(target)
        gold.publish_gold(target)

    date_range = date(2024, 3, 1), date(2024, 5, 31)
    with pytest.raises(RunStopped):
        withdrawal.roll_back_loads(
            with_stop_before_write(lake, ORDERS.table), *date_range
        )
    report_df = withdrawal.roll_back_loads(lake, *date_range)
    assert collect_sorted_rows(
        report_df.where("layer = 'bronze' AND removed_rows > 0").select("table_name")
    ) == [(ORDERS.name,)]
    assert snapshot_tables(lake) == snapshot_tables(expected_lake)


def test_rollback_after_completed_run_recomputes_only_affected_orders(
    spark, lake, small_dir, monkeypatch
):
    with Attempt(lake) as attempt:
        for feed, df in zip(FEEDS, bronze.read_bronze_folder(spark, small_dir, *FEEDS)):
            lake.write(feed.table, df)
        silver.write_silver(lake)
        gold.publish_gold(lake)
        attempt.finish(lake.tables())
    original_write = silver.write_order_fact
    reports = []
    monkeypatch.setattr(
        silver, "write_order_fact", lambda *args: reports.append(original_write(*args))
    )

    withdrawal.roll_back_loads(lake, date(2024, 3, 1), date(2024, 5, 31))
    rollback_snapshot = snapshot_tables(lake)
    silver.write_order_fact(lake)
    assert snapshot_tables(lake) == rollback_snapshot
    assert reports[0]["distinct_lines"] < reports[1]["distinct_lines"] / 10


def test_rejects_concurrent_runs_on_same_target(lake, small_dir):
    with Attempt(lake), pytest.raises(RunConflictError):
        refresh(lake, small_dir)
    assert lake.tables() == []

    def try_start_run(_):
        with suppress(RunConflictError):
            return Attempt(lake).__enter__().number

    with ThreadPoolExecutor(6) as pool:
        assert [
            attempt_number
            for attempt_number in pool.map(try_start_run, range(6))
            if attempt_number
        ] == [2]


def test_superseded_run_cannot_write_after_takeover(spark, lake):
    with Attempt(lake) as stale_attempt, Attempt(
        lake, take_over=True
    ) as active_attempt:
        with pytest.raises(RunConflictError):
            lake.guarded(stale_attempt.check_not_replaced).write(
                "gold.t", spark.range(1)
            )
        lake.guarded(active_attempt.check_not_replaced).write("gold.t", spark.range(2))
    assert lake.read("gold.t").count() == 2
