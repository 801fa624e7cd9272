"""The silver layer: cleaned online sales and the enriched order fact table, built from the bronze tables."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack

from tillhouse.functions.money import rounded_percent
from tillhouse.operators.columns import (
    cast_decimals_to_double,
    to_reader_view,
    with_processing_timestamp,
    drop_audit_columns,
)
from tillhouse.operators.counting import RowCounter
from tillhouse.operators.dedup import require_unique
from tillhouse.operators.differences import KeyBitmap
from tillhouse.operators.joins import join_strategy, measured, row_bytes, union_all
from tillhouse.plans.bronze import current_rows, read_bronze
from tillhouse.plans.fact import (
    clean_customer_orders,
    join_lines_with_orders,
    enrich_products,
    build_order_fact,
    union_lines,
)
from tillhouse.plans.sales import clean_sales
from tillhouse.plans.tables import CLEAN_SALES, ORDER_FACT
from tillhouse.session import SKEW_JOIN_SETTINGS, configured, run_concurrently
from tillhouse.sources.feeds import (
    GROCERY_FEEDS,
    ORDERS,
    PRIOR_LINES,
    SALES,
    TRAIN_LINES,
)
from tillhouse.sources.lake import Lakehouse

log = logging.getLogger(__name__)

CUSTOMER_ORDERS = "silver.customer_orders"


def write_clean_sales(lake: Lakehouse) -> dict[str, int]:
    """Overwrite the silver sales table and return the input and output row counts, keyed by table name."""
    (bronze,) = read_bronze(lake, SALES)
    input_count = bronze.count()
    write_result = lake.write(CLEAN_SALES, clean_sales(bronze, input_count))
    return _log_row_counts({SALES.table: input_count, CLEAN_SALES: write_result.rows})


def write_order_fact(
    lake: Lakehouse, latest_wins: bool = False, changed_orders: KeyBitmap | None = None
) -> dict[str, int]:
    """Overwrite the silver fact table and return row counts for each input, the deduplicated lines and the output.

    A duplicate order, product, aisle or department key would cause join fan-out, so it fails the job before
    anything is written. With `latest_wins`, the latest record per key is used instead.
    Pass `changed_orders` if the fact table is in sync with bronze except for those orders; all other rows are reused.
    """
    bronze = list(zip(GROCERY_FEEDS, read_bronze(lake, *GROCERY_FEEDS)))
    if changed_orders:
        bronze = [
            (feed, changed_orders.marked(df) if "order_id" in df.columns else df)
            for feed, df in bronze
        ]
    prior, train, orders, *product_dims = (
        current_rows(feed, df) if latest_wins else df for feed, df in bronze
    )
    profiles = union_all(
        _profile_table(feed.table, df, None if latest_wins else feed.key)
        for feed, df in bronze
    )
    profiles, catalogue = run_concurrently(
        lake.spark,
        [profiles.collect, partial(measured, enrich_products(*product_dims))],
    )
    if any(profile.has_repeats for profile in profiles):
        require_unique({feed.key: df for feed, df in bronze if feed.key})

    strategy = join_strategy(
        orders, size=next(row.bytes for row in profiles if row.table == ORDERS.table)
    )
    input_counts = {profile.table: profile.rows for profile in profiles}
    line_count = input_counts[PRIOR_LINES.table] + input_counts[TRAIN_LINES.table]
    line_counter = RowCounter(
        join_lines_with_orders(union_lines(prior, train), orders, strategy, line_count)
    )
    fact = build_order_fact(line_counter.frame, catalogue)
    if changed_orders:
        fact = fact.unionByName(
            changed_orders.unmarked(lake.read(ORDER_FACT)).select(fact.columns)
        )
    with configured(lake.spark, SKEW_JOIN_SETTINGS):
        write_result = lake.write(ORDER_FACT, with_processing_timestamp(fact, "silver"))
    return _log_row_counts(
        {
            **input_counts,
            "distinct_lines": line_counter.rows(),
            ORDER_FACT: write_result.rows,
        }
    )


def _profile_table(table: str, rows: DataFrame, key: str | None) -> DataFrame:
    """Compute a table's row count, size in bytes, and whether `key`, if given, has duplicates, in a single scan."""
    row_size = row_bytes(drop_audit_columns(rows))
    if key:
        partial_stats = rows.groupBy(col(key).alias("id")).agg(
            F.count("*").alias("rows"), F.sum(row_size).alias("bytes")
        )
    else:
        partial_stats = rows.select(
            lit(None).alias("id"), lit(1).alias("rows"), row_size.alias("bytes")
        )
    agg_exprs = (
        "coalesce(sum(rows), 0) AS rows",
        "sum(bytes) AS bytes",
        "any(id IS NOT NULL AND rows > 1) AS has_repeats",
    )
    return partial_stats.selectExpr(f"'{table}' AS table", *agg_exprs)


def write_silver(
    lake: Lakehouse, latest_wins: bool = False, changed_orders: KeyBitmap | None = None
) -> None:
    """Run only the silver layer, overwriting both of its tables from bronze."""
    write_fact = partial(write_order_fact, lake, latest_wins, changed_orders)
    run_concurrently(lake.spark, [partial(write_clean_sales, lake), write_fact])


def compare_layers(lake: Lakehouse) -> DataFrame:
    """Compare the stored bronze and silver row counts for each source and report how many rows were dropped."""

    def count_rows(*tables: str) -> Column:
        return (
            union_all(lake.read(table).select() for table in tables)
            .select(F.count("*"))
            .scalar()
        )

    counts_by_source = {
        "ecommerce": (count_rows(SALES.table), count_rows(CLEAN_SALES)),
        "grocery": (
            count_rows(PRIOR_LINES.table, TRAIN_LINES.table),
            count_rows(ORDER_FACT),
        ),
    }
    stack_args = (
        expr
        for source, counts in counts_by_source.items()
        for expr in (lit(source), *counts)
    )
    stacked = stack(lit(len(counts_by_source)), *stack_args).alias(
        "source", "bronze_rows", "silver_rows"
    )
    removed = col("bronze_rows") - col("silver_rows")
    removed_pct = coalesce(
        rounded_percent(removed, col("bronze_rows")).cast("double"), lit(0.0)
    )
    counts = lake.spark.range(1, numPartitions=1).select(stacked)
    return counts.withColumns({"removed_rows": removed, "removed_pct": removed_pct})


def _log_row_counts(row_counts: dict[str, int]) -> dict[str, int]:
    log.info(
        "rows: %s", ", ".join(f"{name} {count}" for name, count in row_counts.items())
    )
    return row_counts


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze online sales, write them to the silver table and return it."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    write_clean_sales(lake)
    return cast_decimals_to_double(lake.read(CLEAN_SALES))


def silver_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver fact table from the six bronze grocery tables and return it."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    write_order_fact(lake)
    return to_reader_view(lake.read(ORDER_FACT))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables and report how many bronze rows were dropped per source."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    write_silver(lake)
    return compare_layers(lake)


def overwrite_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a stored copy of the bronze orders to their cleaned form, which has fewer rows and columns.

    The migration runs twice to simulate a retried deployment, and the final table is returned.
    """
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    (orders,) = read_bronze(lake, ORDERS)
    for df in (orders, clean_customer_orders(orders), clean_customer_orders(orders)):
        lake.write(CUSTOMER_ORDERS, df)
    return lake.read(CUSTOMER_ORDERS)
