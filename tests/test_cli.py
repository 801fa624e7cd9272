"""End-to-end tests for the CLI and the reports it runs on stored tables."""

import json
from datetime import UTC, datetime

import pytest

from tests.awkward import EDGE_CASE_RAW_FILES
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    prefetch_test_results,
    write_files,
)
from tests.test_results_match_sql import REFERENCE_SQL_BY_JOB
from tillhouse import Lakehouse
from tillhouse.cli import main
from tillhouse.operators.columns import to_reader_view
from tillhouse.plans import gold_sql, incremental, refresh_sql, silver_sql
from tillhouse.plans.bronze_sql import LOADED_PRODUCTS
from tillhouse.plans.fact import FACT_COLUMNS
from tillhouse.plans.journal import Attempt
from tillhouse.plans.tables import (
    CLEAN_SALES,
    MONTHLY_BY_CATEGORY,
    ORDER_FACT,
    SEGMENT_BY_CATEGORY,
    TOP_PRODUCTS,
)
from tillhouse.reports import RAW_CHECKS, REPORTS

SQL_BY_JOB_NAME = {job.__name__: sql for job, sql in REFERENCE_SQL_BY_JOB.items()}
# When run as a report, catalog_history reads the stored bronze products table instead of loading raw files.
SQL_BY_JOB_NAME["catalog_history"] = SQL_BY_JOB_NAME["catalog_history"].replace(
    LOADED_PRODUCTS, "FROM grocery_products"
)


def run(lake: Lakehouse, *args) -> int:
    return main([*map(str, args), "--target", str(lake.root)])


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory) -> str:
    return write_files(
        tmp_path_factory.mktemp("raw"),
        {**EDGE_CASE_RAW_FILES, "order_products_train/a.csv": ["order_id"]},
    )


@pytest.fixture(scope="module")
def published(spark, awkward_dir) -> Lakehouse:
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    assert [
        run(lake, command, "--bronze", awkward_dir)
        for command in ("silver", "gold", "verify")
    ] == [0, 0, 0]
    return lake


@pytest.fixture(scope="module")
def report_results(request, published):
    yield from prefetch_test_results(
        request, "name", lambda name: REPORTS[name].run(published).toArrow()
    )


def test_nightly_workflow_end_to_end(lake, raw_folder, awkward_dir, capsys):
    assert run(lake, "refresh", "--raw", raw_folder) == 0
    top_products_df = to_reader_view(lake.spark.table(TOP_PRODUCTS))
    assert_same_rows(
        top_products_df, run_sql(awkward_dir, refresh_sql.TOP_PRODUCTS_FROM_FILES)
    )

    assert run(lake, "report", "fact_loss_by_cause", "--save", "gold.losses") == 0
    assert (
        lake.read("gold.losses").where("outcome = 'kept'").first().num_lines
        == lake.read(ORDER_FACT).count()
    )
    assert (
        run(
            lake,
            "sql",
            "SELECT sum(num_lines) AS lines FROM gold_losses",
            "--save",
            "gold.losses",
        )
        == 0
    )
    assert collect_sorted_rows(lake.read("gold.losses")) == [
        (lake.read("bronze.order_products_prior").count(),)
    ]

    for command, expected_output in (
        (["status"], "written_in_attempt"),
        (["merge-catalogue"], "inserted"),
        (["quarantine"], "ecommerce_sales_repaired"),
        (["restate", "2000-01-01"], "restated"),
        (["withdraw", "2000-01-01", "2000-01-07"], "removed_rows"),
        (["preview", CLEAN_SALES, "--rows", 1], "Bed, Bath"),
        (["tables"], "product_catalogue"),
    ):
        capsys.readouterr()
        assert run(lake, *command) == 0
        assert expected_output in capsys.readouterr().out

    assert run(lake, "register", "--prefix", "night_") == 0
    monthly_df = to_reader_view(lake.spark.table(f"night_{MONTHLY_BY_CATEGORY}"))
    assert_same_rows(
        monthly_df, run_sql(awkward_dir, refresh_sql.MONTHLY_REVENUE_FROM_FILES)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_stored_tables(name, report_results, awkward_dir):
    result = report_results[name].result()
    if name in SQL_BY_JOB_NAME:
        assert_same_rows(result, run_sql(awkward_dir, SQL_BY_JOB_NAME[name]))
    else:
        assert result.num_rows


@pytest.mark.parametrize("name", RAW_CHECKS)
def test_raw_files_can_be_inspected(name, lake, awkward_dir):
    assert (
        run(lake, "inspect", name, "--raw", awkward_dir, "--save", "bronze.findings")
        == 0
    )
    assert_same_rows(
        lake.read("bronze.findings"), run_sql(awkward_dir, SQL_BY_JOB_NAME[name])
    )


def test_loads_custom_layout_and_ad_hoc_files(lake, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"shop/export.csv": ["Date,Price", "2024-01-05,2"], "stores.csv": ["Id", "7"]},
    )
    layout_path = tmp_path / "layout.json"
    layout_path.write_text(
        json.dumps(
            {
                "ecommerce_sales": {
                    "files": "shop/*.csv",
                    "header_names": {"sale_date": "date"},
                }
            }
        )
    )
    assert (
        run(
            lake,
            "bronze",
            "--raw",
            raw_dir,
            "--layout",
            layout_path,
            "--allow-empty-feeds",
        )
        == 0
    )
    assert run(lake, "load", "stores.csv", "stores", "--raw", raw_dir) == 0
    assert collect_sorted_rows(
        lake.read("bronze.ecommerce_sales").select("sale_date", "price")
    ) == [("2024-01-05", "2")]
    assert collect_sorted_rows(lake.read("bronze.stores").select("id")) == [(7,)]


def test_incremental_merges_build_complete_fact_table(lake, awkward_dir):
    for cutoff in ("2024-06-01", "2025-08-01T03:30+02:00"):
        assert run(lake, "merge-fact", cutoff, "--bronze", awkward_dir) == 0
    assert_same_rows(
        lake.read(ORDER_FACT).select(FACT_COLUMNS),
        run_sql(awkward_dir, silver_sql.ORDER_FACT),
    )
    assert lake.has_batch(incremental.RECEIVED_ORDERS, 2)


def test_merge_and_stream_read_bronze_tables_ingested_from_raw_zone(lake, small_dir):
    assert run(lake, "bronze", "--raw", small_dir) == 0
    assert run(lake, "merge-fact", datetime.now(UTC).isoformat()) == 0
    expected = run_sql(
        small_dir, refresh_sql.with_raw_file_sources(silver_sql.ORDER_FACT)
    )
    assert_same_rows(lake.read(ORDER_FACT).select(FACT_COLUMNS), expected)
    assert run(lake, "stream", "top_products") == 0
    assert_same_rows(
        to_reader_view(lake.read(TOP_PRODUCTS)),
        run_sql(small_dir, refresh_sql.TOP_PRODUCTS_FROM_FILES),
    )


@pytest.mark.parametrize("command", ["refresh", "bronze"])
def test_missing_feeds_fail_without_modifying_tables(
    spark, lake, tmp_path, caplog, command
):
    lake.write("bronze.grocery_orders", spark.range(3))
    files = {
        "ecommerce_sales/a.csv": ["price"],
        "grocery_orders/a.csv": [],
        "grocery_aisles/a.CSV": ["aisle"],
    }
    assert run(lake, command, "--raw", write_files(tmp_path / "raw", files)) == 1
    assert (
        "grocery_orders is blank" in caplog.text and caplog.text.count("is absent") == 5
    )
    assert (
        lake.tables() == ["bronze.grocery_orders"]
        and lake.read("bronze.grocery_orders").count() == 3
    )


def test_merge_rejects_future_cutoff(lake, capsys):
    with pytest.raises(SystemExit):
        run(lake, "merge-fact", "2999-01-01")
    assert "is in the future" in capsys.readouterr().err and not lake.root.exists()


def test_chained_streams_catch_up_in_one_invocation(lake, raw_folder, awkward_dir):
    assert (
        run(
            lake, "stream", "bronze", "clean_sales", "segment_mart", "--raw", raw_folder
        )
        == 0
    )
    expected = run_sql(
        awkward_dir, refresh_sql.with_raw_file_sources(gold_sql.SEGMENT_BY_CATEGORY)
    )
    assert_same_rows(to_reader_view(lake.read(SEGMENT_BY_CATEGORY)), expected)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["refresh", "--raw", "no/such/folder"], "can't be read"),
        (["gold"], "missing or half-written"),
        (["tables"], "no finished tables"),
        (["stream", "bronze"], "needs --raw"),
        (["preview", "sales"], "not a table name"),
    ],
)
def test_known_error_logs_message_and_returns_exit_code_one(
    lake, caplog, command, message
):
    assert run(lake, *command) == 1
    assert message in caplog.text


def test_single_layer_command_respects_run_lock(lake, raw_folder, caplog):
    with Attempt(lake):
        assert run(lake, "bronze", "--raw", raw_folder) == 1
        assert "another run holds" in caplog.text and lake.tables() == []
        assert run(lake, "bronze", "--raw", raw_folder, "--take-over") == 0
