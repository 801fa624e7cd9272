"""Test that incremental loads match a full rebuild at every step, rewrite only changed data and are idempotent."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests import awkward
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    collect_sorted_rows,
    run_sql,
    write_table,
)
from tillhouse import Lakehouse
from tillhouse.errors import TableError
from tillhouse.operators.columns import (
    to_reader_view,
    to_ddl_schema,
    with_processing_timestamp,
    timestamp_literal,
)
from tillhouse.plans import gold_sql, incremental, incremental_sql, silver, silver_sql
from tillhouse.plans.fact import FACT_COLUMNS
from tillhouse.plans.marts import monthly_by_category
from tillhouse.plans.refresh import RunStopped, with_stop_before_write
from tillhouse.plans.tables import CLEAN_SALES, MONTHLY_BY_CATEGORY, ORDER_FACT
from tillhouse.sources import lake as lake_module
from tillhouse.sources.feeds import ORDERS, PRIOR_LINES, PRODUCTS, TRAIN_LINES

CUTOFFS = [
    datetime(2023, 12, 29),
    datetime(2024, 1, 2),
    datetime(2024, 9, 30),
    datetime.max,
]


def test_fact_matches_full_rebuild_after_each_interrupted_load_is_retried(
    spark, awkward_dir, tmp_path
):
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    stop_tables = [ORDER_FACT, incremental.RECEIVED_ORDERS] * 2
    for load_number, (cutoff, stop_table) in enumerate(
        zip(CUTOFFS, stop_tables), start=1
    ):
        with pytest.raises(RunStopped):
            incremental.load_fact_incrementally(
                with_stop_before_write(lake, stop_table), CUTOFFS[:load_number]
            )
        incremental.load_fact_incrementally(lake, CUTOFFS[:load_number])

        snapshot_dir = tmp_path / str(load_number)
        for name, rows in awkward.tables().items():
            write_table(
                snapshot_dir,
                name,
                [row for row in rows if name != "raw_lines" and row[-2] < cutoff],
            )
        assert_same_rows(
            lake.read(ORDER_FACT).select(FACT_COLUMNS),
            run_sql(str(snapshot_dir), silver_sql.ORDER_FACT),
        )

    files_before = list_data_files(lake, ORDER_FACT)
    incremental.load_fact_incrementally(lake, CUTOFFS)
    assert list_data_files(lake, ORDER_FACT) == files_before


def test_interrupted_load_is_completed_before_next_load(spark, awkward_dir):
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    first_cutoff, second_cutoff = incremental.LOAD_CUTOFFS
    with pytest.raises(RunStopped):
        incremental.load_fact_incrementally(
            with_stop_before_write(lake, ORDER_FACT), [first_cutoff]
        )
    for cutoff in (second_cutoff, first_cutoff, datetime.max):
        incremental.load_fact_incrementally(lake, [cutoff])
    assert_same_rows(
        to_reader_view(lake.read(ORDER_FACT)),
        run_sql(awkward_dir, incremental_sql.FACT_WITH_FIRST_BATCH),
    )


def test_redelivered_order_updates_existing_lines_without_blocking_the_load(
    spark, tmp_path
):
    def make_ingest_metadata(day: int) -> tuple:
        return datetime(2024, 1, day), f"2024-01-0{day}.csv"

    order_versions = [
        (1, 1, 7),
        (1, 2, None),
        (2, 1, None),
        (2, 2, 8),
        (3, 1, 9),
        (3, 2, 6),
    ]
    tables = awkward.tables() | {
        ORDERS.name: [
            (order, user, "prior", 1, 0, 9, 1.0, *make_ingest_metadata(day))
            for day, order, user in order_versions
        ],
        PRIOR_LINES.name: [
            (order, 5, 1, 0, *make_ingest_metadata(1)) for order in (1, 2, 3)
        ],
        TRAIN_LINES.name: [],
        PRODUCTS.name: [
            (5, name, None, None, *make_ingest_metadata(day))
            for day, name in ((1, "old name"), (2, "new name"))
        ],
    }
    for name, rows in tables.items():
        write_table(tmp_path, name, rows)
    lake = Lakehouse.temporary(spark, bronze=str(tmp_path))
    for day, user_by_order in ((2, {1: 7}), (3, {2: 8}), (4, {1: 9, 2: 6})):
        incremental.load_fact_incrementally(lake, [datetime(2024, 1, day)])
        fact_rows = collect_sorted_rows(
            lake.read(ORDER_FACT).select("order_id", "user_id", "product_name")
        )
        assert fact_rows == [
            (order, user, "new name") for order, user in user_by_order.items()
        ]
        pending_rows = collect_sorted_rows(
            lake.read(incremental.PENDING_LINES).select("order_id")
        )
        assert pending_rows == [
            (order,) for order in (1, 2, 3) if order not in user_by_order
        ]


def test_daily_load_rewrites_few_fact_files(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(lake_module, "ROWS_PER_FILE", (2000, 2000))
    lake = Lakehouse.temporary(spark, bronze=medium_dir)
    incremental.load_fact_incrementally(lake, [datetime(2024, 6, 1)])
    files_before = list_data_files(lake, ORDER_FACT)
    row_count_before = lake.read(ORDER_FACT).count()
    incremental.load_fact_incrementally(lake, [datetime(2024, 6, 2)])
    assert lake.read(ORDER_FACT).count() > row_count_before
    assert (
        len(files_before) > 25
        and len(files_before - list_data_files(lake, ORDER_FACT)) <= 3
    )


def test_fact_load_does_not_shuffle_product_names_or_existing_rows(
    spark, awkward_dir, monkeypatch, capsys
):
    original_save = lake_module._save

    def explain_and_save(df, *args):
        if "product_name" in df.columns:
            df.explain("formatted")
        original_save(df, *args)

    monkeypatch.setattr(lake_module, "_save", explain_and_save)
    fact_df = incremental.order_fact_incremental(spark, awkward_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "product_name" in columns for columns in shuffle_inputs
    )
    assert_same_rows(
        fact_df, run_sql(awkward_dir, incremental_sql.FACT_WITH_FIRST_BATCH)
    )


def test_incremental_load_rejects_fact_built_by_full_run(spark, awkward_dir):
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    silver.write_order_fact(lake)
    with pytest.raises(TableError, match="full run"):
        incremental.load_fact_incrementally(lake, [datetime.max])


@pytest.mark.parametrize("partition_by", [incremental.MONTH_KEY, []])
def test_restated_table_matches_full_rebuild(spark, awkward_dir, partition_by):
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    since = datetime(2024, 9, 15)
    silver.write_clean_sales(lake)
    initial_sales_df = lake.read(CLEAN_SALES).where(
        col("_ingest_ts") < timestamp_literal(since)
    )
    lake.write(
        MONTHLY_BY_CATEGORY,
        with_processing_timestamp(monthly_by_category(initial_sales_df), "gold"),
        partition_by,
    )
    closed_month_files = {
        file
        for file in list_data_files(lake, MONTHLY_BY_CATEGORY)
        if "year=2023" in file
    }

    for expected_changes in ({"new", "restated"}, {"restated"}):
        assert {
            row.change for row in incremental.restate_months(lake, since).collect()
        } == expected_changes
        actual_df = to_reader_view(lake.read(MONTHLY_BY_CATEGORY))
        assert_same_rows(actual_df, run_sql(awkward_dir, gold_sql.MONTHLY_BY_CATEGORY))
    assert bool(closed_month_files) == bool(
        partition_by
    ) and closed_month_files <= list_data_files(lake, MONTHLY_BY_CATEGORY)


def test_catalogue_merge_is_idempotent(spark, lake):
    schema = to_ddl_schema(PRODUCTS.columns)
    lake.write(
        incremental.CATALOGUE,
        frame(
            spark, schema, [(1, "Jam", 1, 1), (2, None, None, None), (3, "Tea", 1, 1)]
        ),
    )
    records = [
        (1, "Jam", 1, 1, "a"),
        (1, "jam", None, 1, "b"),
        (2, None, None, None, "a"),
        (4, "Oil", 2, 2, "a"),
    ]
    updates_df = frame(
        spark, f"{schema}, _source_file string", [*records, (None, "No id", 1, 1, "a")]
    )
    expected_rows = [
        (1, "jam", None, 1),
        (2, None, None, None),
        (3, "Tea", 1, 1),
        (4, "Oil", 2, 2),
    ]

    for actions in (
        ["updated", "unchanged", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        result = incremental.merge_catalogue(lake, updates_df)
        assert collect_sorted_rows(result) == [
            (*product, action) for product, action in zip(expected_rows, actions)
        ]
        assert collect_sorted_rows(lake.read(incremental.CATALOGUE)) == expected_rows
