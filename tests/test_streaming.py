"""Test that streaming results match batch results across out-of-order input, multiple micro-batches and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql,
    write_files,
    write_table,
)
from tillhouse import Lakehouse, open_raw_zone
from tillhouse.errors import TableError
from tillhouse.operators.columns import cast_decimals_to_double, to_reader_view
from tillhouse.operators.parallelism import task_count
from tillhouse.plans import bronze_sql, gold_sql, refresh_sql, silver_sql
from tillhouse.plans.marts import monthly_by_category
from tillhouse.plans.refresh import with_stop_before_write
from tillhouse.plans.tables import CLEAN_SALES, SEGMENT_BY_CATEGORY, TOP_PRODUCTS
from tillhouse.sources.feeds import ORDERS, PRIOR_LINES, SALES, TRAIN_LINES
from tillhouse.sources.lake import BATCH
from tillhouse.streaming import ingest, orders, results_sql, runner, sales, top_products
from tillhouse.streaming.runner import TriggerConfig, await_queries

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
NUM_INCREMENTS = 3


@pytest.fixture
def bronze_dir(tmp_path):
    return tmp_path / "bronze"


@pytest.fixture
def streamed(spark, tmp_path, bronze_dir) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), mounted={"bronze": str(bronze_dir)})


@pytest.fixture
def unconfirmed_second_batch(monkeypatch):
    """Make each stream fail once, after writing its second micro-batch but before committing it to the checkpoint."""
    failed_streams = set()

    def start_with_failure(lake, name, stream, handle_batch, *args, **kwargs):
        def handle_and_fail(batch, batch_id):
            handle_batch(batch, batch_id)
            if batch_id == 1 and name not in failed_streams:
                failed_streams.add(name)
                raise ConnectionError("cut off")

        return runner.start(lake, name, stream, handle_and_fail, *args, **kwargs)

    for module in (ingest, orders, sales, top_products):
        monkeypatch.setattr(module, "start", start_with_failure)
    yield
    assert failed_streams


def write_increments(bronze_dir, *feeds):
    """Write the edge-case tables, splitting those in `feeds` into randomly ordered increments and yielding after each."""
    tables = awkward.tables()
    feed_names = {feed.name for feed in feeds}
    for name in tables.keys() - feed_names:
        write_table(bronze_dir, name, tables[name])
    for increment in range(NUM_INCREMENTS):
        for name in feed_names:
            write_table(
                bronze_dir,
                name,
                random.Random(8).sample(tables[name], len(tables[name]))[
                    increment::NUM_INCREMENTS
                ],
            )
        yield increment


def drain_stream(start_stream, *args):
    """Process all available input, restarting the stream once if it hits the injected failure."""
    try:
        await_queries(start_stream(*args))
    except StreamingQueryException as error:
        assert "cut off" in str(error)
        await_queries(start_stream(*args))


def test_sales_streams_match_batch_results(
    streamed, bronze_dir, awkward_dir, unconfirmed_second_batch
):
    for _ in write_increments(bronze_dir, SALES):
        drain_stream(sales.start_clean_sales, streamed)
        for start_stream in (
            sales.start_segment_mart,
            sales.start_sliding_revenue,
            sales.start_late_sales,
        ):
            drain_stream(start_stream, streamed)
        segments = to_reader_view(streamed.read(SEGMENT_BY_CATEGORY))
        assert_same_rows(segments, run_sql(bronze_dir, gold_sql.SEGMENT_BY_CATEGORY))

    late_sales_sql = (
        f"FROM ({silver_sql.CLEAN_SALES}) WHERE _ingest_ts::DATE - sale_date > 30"
    )
    for table, expected_sql in (
        (CLEAN_SALES, silver_sql.CLEAN_SALES),
        (sales.LATE_SALES, late_sales_sql),
    ):
        assert_same_rows(
            cast_decimals_to_double(streamed.read(table).drop(BATCH)),
            run_sql(awkward_dir, expected_sql),
        )
    assert_same_rows(
        to_reader_view(streamed.read(sales.SLIDING_REVENUE)),
        run_sql(awkward_dir, results_sql.SLIDING_REVENUE),
    )


def test_lines_join_orders_regardless_of_arrival_order(
    streamed, bronze_dir, unconfirmed_second_batch
):
    for _ in write_increments(bronze_dir, ORDERS, PRIOR_LINES, TRAIN_LINES):
        drain_stream(orders.start_line_matches, streamed)
        assert_same_rows(
            to_reader_view(streamed.read(orders.LINE_MATCHES)),
            run_sql(bronze_dir, results_sql.LINE_MATCHES),
        )


def test_customer_state_does_not_depend_on_arrival_order(
    streamed, bronze_dir, unconfirmed_second_batch
):
    list(write_increments(bronze_dir, ORDERS))
    drain_stream(orders.start_customer_state, streamed, ONE_FILE_PER_BATCH)
    assert_same_rows(
        to_reader_view(streamed.read(orders.CUSTOMER_STATE)),
        run_sql(bronze_dir, results_sql.CUSTOMER_STATE),
    )


def test_restart_with_more_shuffle_partitions_does_not_duplicate_customers(
    spark, streamed, bronze_dir
):
    scaled_session = spark.newSession()
    scaled_session.conf.set("spark.sql.shuffle.partitions", task_count(spark) + 3)
    scaled_lake = Lakehouse(
        scaled_session, str(streamed.root), mounted={"bronze": str(bronze_dir)}
    )
    for lake, _ in zip((streamed, scaled_lake), write_increments(bronze_dir, ORDERS)):
        await_queries(orders.start_customer_state(lake))
    assert_same_rows(
        to_reader_view(streamed.read(orders.CUSTOMER_STATE)),
        run_sql(bronze_dir, results_sql.CUSTOMER_STATE),
    )


def test_customer_state_appends_one_file_per_batch_without_rewrites(
    streamed, bronze_dir
):
    files = set()
    for _ in write_increments(bronze_dir, ORDERS):
        await_queries(orders.start_customer_state(streamed))
        previous_files = files
        files = list_data_files(streamed, orders.CUSTOMER_STATE)
        assert previous_files < files and len(files - previous_files) == 1


def test_top_products_are_exact_after_every_batch(
    streamed, bronze_dir, unconfirmed_second_batch
):
    top_product_ids = set()
    for _ in write_increments(bronze_dir, PRIOR_LINES, TRAIN_LINES):
        drain_stream(top_products.start_top_products, streamed)
        expected = run_sql(bronze_dir, gold_sql.TOP_PRODUCTS)
        assert_same_rows(to_reader_view(streamed.read(TOP_PRODUCTS)), expected)
        top_product_ids |= set(expected["product_id"].to_pylist())
    assert len(top_product_ids) > 20


def test_new_files_are_ingested_exactly_once(
    spark, lake, tmp_path, awkward_dir, unconfirmed_second_batch
):
    files = list(awkward.EDGE_CASE_RAW_FILES.items())
    for increment in range(NUM_INCREMENTS):
        zone = open_raw_zone(
            spark, write_files(tmp_path / "raw", dict(files[increment::NUM_INCREMENTS]))
        )
        drain_stream(ingest.start_bronze, lake, zone)
        drain_stream(sales.start_clean_sales, lake)
    assert_same_rows(
        ingest.count_rows_per_file(lake),
        run_sql(awkward_dir, results_sql.ROWS_PER_FILE),
    )
    assert_same_rows(
        lake.read(ORDERS.table).drop("_ingest_ts", BATCH),
        run_sql(awkward_dir, bronze_sql.LOADED_ORDERS),
    )
    monthly = to_reader_view(monthly_by_category(lake.read(CLEAN_SALES)))
    assert_same_rows(
        monthly, run_sql(awkward_dir, refresh_sql.MONTHLY_REVENUE_FROM_FILES)
    )

    files_before_rerun = list_data_files(lake, *lake.tables())
    await_queries(ingest.start_bronze(lake, zone))
    assert list_data_files(lake, *lake.tables()) == files_before_rerun


def test_running_stream_processes_new_rows(streamed, bronze_dir):
    increments = write_increments(bronze_dir, SALES)
    next(increments)
    query = sales.start_clean_sales(streamed, TriggerConfig(every="100 milliseconds"))
    try:
        for _ in increments:
            query.processAllAvailable()
    finally:
        query.stop()
    await_queries(sales.start_clean_sales(streamed))
    actual = cast_decimals_to_double(streamed.read(CLEAN_SALES).drop(BATCH))
    assert_same_rows(actual, run_sql(bronze_dir, silver_sql.CLEAN_SALES))


def test_run_chain_stops_all_streams_when_one_fails(spark, streamed, bronze_dir):
    next(write_increments(bronze_dir, SALES))
    chain = [sales.start_clean_sales, sales.start_segment_mart]
    with pytest.raises(StreamingQueryException, match="stopped before"):
        runner.run_chain(
            with_stop_before_write(streamed, SEGMENT_BY_CATEGORY),
            chain,
            TriggerConfig(every="100 milliseconds"),
        )
    assert spark.streams.active == []


def test_stream_without_checkpoint_rejects_non_empty_target_table(
    spark, streamed, bronze_dir
):
    next(write_increments(bronze_dir, SALES))
    streamed.append_batch(CLEAN_SALES, spark.range(1), 0)
    with pytest.raises(TableError, match="progress"):
        sales.start_clean_sales(streamed)
