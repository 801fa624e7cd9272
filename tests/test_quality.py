"""Test the data quality jobs on small inputs that are easy to verify by hand. The malformed values are synthetic."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import frame, collect_sorted_rows, write_files
from tillhouse import Lakehouse
from tillhouse.errors import ControlTotalError
from tillhouse.operators.columns import cast_decimals_to_double, to_ddl_schema
from tillhouse.plans import gold, silver
from tillhouse.plans.tables import CLEAN_SALES, TOP_PRODUCTS
from tillhouse.quality import catalogue, loads, published, raw_files, repairs
from tillhouse.sources.feeds import AUDIT_COLUMNS, PRODUCTS, SALES


def test_only_unambiguous_formats_are_repaired(spark):
    cases = {
        "day first": ("31-12-2023", "2", "10%", "1"),
        "spaced": (" 01/02/2024 ", "$ 1 299,5", "2,5 %", "12 pcs"),
        "comma or thousands": ("2024-01-05", "12,500", "0", "1"),
        "month first": ("12-31-2023", "2", "0", "1"),
        "two numbers": ("2024-01-05", "12 50", "0", "1"),
        "words": ("2024-01-05", "2", "0", "three"),
        "refund": ("05-01-2024", "$-2", "0", "1"),
        "nothing": (None, None, None, None),
    }
    rows = [
        (
            sale_date,
            case,
            price,
            discount,
            None,
            None,
            units,
            datetime(2024, 3, 1),
            "a.csv",
        )
        for case, (sale_date, price, discount, units) in cases.items()
    ]
    repaired_df = cast_decimals_to_double(
        repairs.repair_sales(frame(spark, to_ddl_schema(SALES.table_columns), rows * 2))
    )
    assert collect_sorted_rows(
        repaired_df.select(
            "product_category", "sale_date", "price", "discount", "total_revenue"
        )
    ) == [
        ("day first", date(2023, 12, 31), 2.0, 10.0, 1.8),
        ("spaced", date(2024, 2, 1), 1299.5, 2.5, 15204.15),
    ]


def test_truncated_or_reordered_duplicate_files_are_detected_only_within_a_feed(
    spark, tmp_path
):
    header = "order_id;product_id"
    records = [f"1;{product}" for product in range(10)]
    files = {
        "order_products_prior/a.csv": [header, *records],
        "order_products_prior/b cut off.csv": [header, *records[:4], "1;"],
        "order_products_prior/c sorted.csv": [
            "",
            header,
            *reversed(records),
            records[0],
        ],
        "order_products_prior/d half new.csv": [header, *records[:2], "2;1", "2;2"],
        "order_products_prior/e header only.csv": [header],
        "order_products_train/a.csv": [header, *records],
    }
    duplicates_df = raw_files.copied_raw_files(
        spark, write_files(tmp_path, files)
    ).drop("table_name")
    assert collect_sorted_rows(duplicates_df) == [
        ("order_products_prior/b cut off.csv", "order_products_prior/a.csv", 5, 4),
        ("order_products_prior/c sorted.csv", "order_products_prior/a.csv", 11, 11),
    ]


def test_newer_file_is_flagged_as_duplicate_regardless_of_name(spark, tmp_path):
    original = "grocery_aisles/x.csv"
    duplicate = "grocery_aisles/x copy.csv"
    folder = write_files(
        tmp_path, dict.fromkeys([original, duplicate], ["aisle_id", "1"])
    )
    os.utime(tmp_path / original, (0, 1_000_000))
    assert collect_sorted_rows(
        raw_files.copied_raw_files(spark, folder).select("file_path", "copy_of")
    ) == [(duplicate, original)]


def test_missing_and_anomalous_loads_are_flagged(spark):
    rows_per_day = [1, *[10] * 14, 0, 0, 30, 2, 10]
    rows = [
        (datetime(2024, 2, 15, 23, 59) + timedelta(days=day), f"{day}-{row % 2}.csv")
        for day, count in enumerate(rows_per_day)
        for row in range(count)
    ]
    sales_df = frame(spark, "_ingest_ts timestamp_ntz, _source_file string", rows)
    daily_loads = (
        loads.watch_loads(sales_df, *[sales_df.limit(0)] * 3)
        .orderBy("load_date")
        .collect()
    )
    assert [(day.num_rows, day.num_files) for day in daily_loads] == [
        (count, min(count, 2)) for count in rows_per_day
    ]
    assert [day.status for day in daily_loads] == ["ok"] * 15 + [
        "missing",
        "missing",
        "high",
        "low",
        "ok",
    ]
    assert [day.usual_rows is None for day in daily_loads] == [True] * 14 + [False] * 6


def test_stale_feed_is_flagged_missing_through_latest_load_date(spark):
    def create_audit_df(*days):
        return frame(
            spark,
            to_ddl_schema(AUDIT_COLUMNS),
            [(datetime(2024, 3, day), "a.csv") for day in days],
        )

    report_df = loads.watch_loads(
        create_audit_df(1, 2, 3),
        create_audit_df(1),
        create_audit_df(3),
        create_audit_df(),
    )
    missing_df = report_df.where("status = 'missing'").select("table_name", "load_date")
    assert collect_sorted_rows(missing_df) == [
        ("grocery_orders", date(2024, 3, 2)),
        ("grocery_orders", date(2024, 3, 3)),
    ]


def test_order_counts_are_summed_across_duplicate_products(spark):
    names = [
        (1, "Rye Bread"),
        (2, " rye  BREAD"),
        (3, "rye bread"),
        (4, "Ryebread"),
        (5, None),
        (6, None),
        (7, " "),
    ]
    products_df = frame(
        spark, "product_id bigint, product_name string", [*names, (8, "")]
    )
    fact_df = frame(spark, "product_id bigint", [(2,), (2,), (3,), (3,), (4,), (5,)])
    duplicates_df = catalogue.find_duplicate_products(fact_df, products_df).drop(
        "product_name"
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, 0, 2, 4),
        (2, 2, 2, 4),
        (3, 2, 2, 4),
    ]


def test_product_version_is_created_only_when_attributes_change(spark):
    snapshots = [
        ("a", "Jam", 1),
        ("b", "Jam", 1),
        ("c", "Jam", None),
        ("d", "Jam", None),
        ("d", "Jam", 1),
    ]
    records = [(1, name, aisle, None, file) for file, name, aisle in snapshots]
    records += [
        (2, None, None, None, "a"),
        (2, None, None, None, "b"),
        (None, "No id", 1, 1, "a"),
    ]
    products_df = frame(
        spark, f"{to_ddl_schema(PRODUCTS.columns)}, _source_file string", records
    )
    assert collect_sorted_rows(catalogue.product_versions(products_df)) == [
        (1, 1, "Jam", 1, None, "a", "c"),
        (1, 2, "Jam", None, None, "c", "d"),
        (1, 3, "Jam", 1, None, "d", None),
        (2, 1, None, None, None, "a", None),
    ]


def test_reconciliation_reports_incomplete_or_stale_gold_tables(spark, awkward_dir):
    lake = Lakehouse.temporary(spark, bronze=awkward_dir)
    silver.write_silver(lake)
    gold.publish_gold(lake)
    published.verify_gold(lake)

    lake.write(
        TOP_PRODUCTS,
        lake.read(TOP_PRODUCTS)
        .limit(19)
        .withColumn("unique_customers", lit(None).cast("long")),
    )
    lake.write(CLEAN_SALES, lake.read(CLEAN_SALES).where("units_sold != 3"))
    up_to_date_df = (
        published.reconcile_gold(lake).where("NOT is_behind").select("table_name")
    )
    assert collect_sorted_rows(up_to_date_df) == [("orders_by_dow_hour",)]
    with pytest.raises(
        ControlTotalError,
        match="top_products has 19 rows .* gives 20: 1 missing, 0 extra, 19 changed",
    ):
        published.verify_gold(lake)
