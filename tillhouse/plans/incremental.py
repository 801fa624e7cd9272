"""Incremental loads that update only the data affected by new records. All are idempotent and safe to restart."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, struct, when

from tillhouse.errors import TableError
from tillhouse.operators.columns import (
    cast_decimals_to_double,
    with_processing_timestamp,
    timestamp_literal,
    drop_audit_columns,
)
from tillhouse.operators.dedup import get_latest_records
from tillhouse.operators.joins import (
    filter_affected_partitions,
    join_strategy,
    measured,
    build_data_skipping_filter,
)
from tillhouse.plans.bronze import (
    load_bronze,
    prepare_ingestion,
    read_bronze,
    read_bronze_folder,
    read_current,
)
from tillhouse.plans.fact import (
    LINE_KEY,
    best_copies,
    deduplicate_and_partition_by_order,
    line_dedup_order,
    clean_customer_orders,
    enrich_products,
    build_order_fact,
    union_lines,
)
from tillhouse.plans.marts import MONTHLY_KEY, monthly_by_category
from tillhouse.plans.sales import load_clean_sales
from tillhouse.plans.tables import CLEAN_SALES, MONTHLY_BY_CATEGORY, ORDER_FACT
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from tillhouse.sources.lake import BATCH, Lakehouse, range_partition
from tillhouse.sources.scratch import materialize, scratch_scope

CATALOGUE = "silver.product_catalogue"
RECEIVED_ORDERS = "silver.received_orders"
PENDING_LINES = "silver.waiting_lines"

MONTH_KEY = ["year", "month"]
LOAD_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 10, 1))
RESTATEMENT_CUTOFF = datetime(2024, 7, 1)


def merge_catalogue(lake: Lakehouse, updates: DataFrame) -> DataFrame:
    """Upsert bronze product records into the catalogue and return it with each product's merge `action`.

    The latest record for a product overwrites all of its values. No rows are deleted.
    """
    if not lake.exists(CATALOGUE):
        lake.write(CATALOGUE, updates.select(*PRODUCTS.columns).limit(0))
    values = struct(*PRODUCTS.values)
    existing = lake.read(CATALOGUE).select(PRODUCTS.key, values.alias("stored"))
    action = when(col("stored").isNull(), "inserted").when(
        col("stored") != values, "updated"
    )
    joined = get_latest_records(updates, PRODUCTS.key).join(
        existing, PRODUCTS.key, "left"
    )
    changes = materialize(
        joined.select(*PRODUCTS.columns, action.alias("action")).dropna(subset="action")
    )
    lake.upsert(CATALOGUE, changes.drop("action"), [PRODUCTS.key])
    merged = lake.read(CATALOGUE).join(
        changes.select(PRODUCTS.key, "action"), PRODUCTS.key, "left"
    )
    return merged.fillna({"action": "unchanged"})


@scratch_scope()
def merge_into_fact(
    lake: Lakehouse,
    batch_id: int,
    lines: DataFrame,
    orders: DataFrame,
    catalogue: DataFrame,
) -> None:
    """Merge a batch of bronze `orders` and `union_lines` output into the fact table, unless already merged.

    The result matches a full rebuild over all data received so far, with `first_batch` set to the batch in which
    each row first appeared. A line stays in the pending table until both its order and that order's customer are
    known. If an order is redelivered, its latest record is used and also applied to its existing lines.
    New lines are appended as new files; only files containing a changed line are rewritten.
    `catalogue` is the output of `enrich_products` and must have one row per product.
    """
    if lake.has_batch(RECEIVED_ORDERS, batch_id):
        return
    if lake.exists(ORDER_FACT) and "first_batch" not in lake.read(ORDER_FACT).columns:
        raise TableError(
            f"{ORDER_FACT} was written by a full run; incremental loads need a target of their own"
        )
    lines = drop_audit_columns(lines).dropna(subset=LINE_KEY)
    all_orders = orders
    existing = None
    redelivered = None
    if has_history := bool(lake.batches(RECEIVED_ORDERS)):
        skipping_filter = build_data_skipping_filter(
            lines.select("order_id").union(orders.select("order_id")), "order_id"
        )
        received, pending = (
            lake.read(name).where(skipping_filter).drop(BATCH)
            for name in (RECEIVED_ORDERS, PENDING_LINES)
        )
        existing = (
            lake.read(ORDER_FACT)
            .where(skipping_filter)
            .withColumnRenamed("_from_train", "from_train")
        )
        batch_order_ids = measured(orders.select("order_id"))
        all_orders = orders.unionByName(received)
        lines = lines.unionByName(
            pending.join(batch_order_ids, "order_id", "left_semi")
        )
        if not received.join(batch_order_ids, "order_id", "left_semi").isEmpty():
            redelivered = materialize(
                existing.join(batch_order_ids, "order_id", "left_semi").select(
                    lines.columns
                )
            )
    valid_orders = measured(
        materialize(clean_customer_orders(get_latest_records(all_orders, ORDERS.key)))
    )
    changed = materialize(
        _find_changed_lines(lines, existing, redelivered).join(
            valid_orders, "order_id", "left"
        )
    )

    lake.append_batch(
        PENDING_LINES,
        changed.where(col("user_id").isNull()).select(lines.columns),
        batch_id,
    )
    _upsert_lines(lake, changed.where(col("user_id").isNotNull()), catalogue, batch_id)
    if redelivered is not None:
        lake.delete_keys(
            ORDER_FACT,
            redelivered.join(valid_orders, "order_id", "left_anti"),
            LINE_KEY,
        )
    if has_history:
        lake.delete_keys(PENDING_LINES, valid_orders, ["order_id"])
    # Write the orders last, since they also serve as the batch's commit marker.
    lake.append_batch(RECEIVED_ORDERS, orders, batch_id)


def _find_changed_lines(
    lines: DataFrame, existing: DataFrame | None, redelivered: DataFrame | None
) -> DataFrame:
    """Return deduplicated lines that are new, outrank the `existing` row, or belong to a redelivered order.

    `first_batch` comes from the existing row, if any. Existing and incoming rows are ranked together so that
    comparing them needs no extra shuffle.
    """
    if existing is None:
        return deduplicate_and_partition_by_order(lines, best_copies).withColumn(
            "first_batch", lit(None).cast("int")
        )
    sources = [redelivered, existing.select(*lines.columns, "first_batch"), lines]
    candidates = (
        df.withColumn("turn", lit(priority))
        for priority, df in enumerate(sources)
        if df is not None
    )
    window = Window.partitionBy(LINE_KEY).orderBy(*line_dedup_order(), "turn")
    has_changed = (row_number().over(window) == 1) & col("first_batch").isNull()
    first_batch = F.min("first_batch").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def filter_changed(df: DataFrame) -> DataFrame:
        ranked = df.select(
            *lines.columns,
            first_batch.alias("stored_batch"),
            has_changed.alias("has_changed"),
        )
        return ranked.where("has_changed").select(
            *lines.columns, col("stored_batch").alias("first_batch")
        )

    return deduplicate_and_partition_by_order(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), candidates),
        filter_changed,
    )


def _upsert_lines(
    lake: Lakehouse, lines: DataFrame, catalogue: DataFrame, batch_id: int
) -> None:
    """Upsert changed lines, already joined to their orders. A broadcast catalogue is joined after the last shuffle."""
    row_count = lines.count()
    if not row_count and lake.exists(ORDER_FACT):
        return
    updated_lines = lines.where(col("first_batch").isNotNull()).join(
        catalogue, "product_id", "left_semi"
    )

    def enrich_lines(df: DataFrame) -> DataFrame:
        first_batch = coalesce("first_batch", lit(batch_id)).alias("first_batch")
        return with_processing_timestamp(
            build_order_fact(
                df, catalogue, first_batch, col("from_train").alias("_from_train")
            ),
            "silver",
        )

    if join_strategy(catalogue) == "broadcast":
        changes = enrich_lines(range_partition(lines, LINE_KEY, row_count))
    else:
        changes = range_partition(enrich_lines(lines), LINE_KEY, row_count)
    lake.upsert_ranges(
        ORDER_FACT,
        changes,
        LINE_KEY,
        measured(materialize(updated_lines.select(LINE_KEY))),
    )


def load_fact_incrementally(lake: Lakehouse, cutoffs: Sequence[datetime]) -> None:
    """Merge bronze orders and lines into the fact table, adding a batch per cutoff after the last recorded one.

    A batch holds the rows ingested between two consecutive cutoffs, in UTC. It is merged only once, so its cutoff
    should be in the past. Any batch left incomplete by an earlier run is processed first. Lines are enriched with
    the latest product record available at merge time.
    """
    prior, train, orders = read_bronze(lake, PRIOR_LINES, TRAIN_LINES, ORDERS)
    catalogue = measured(
        materialize(enrich_products(*read_current(lake, PRODUCTS, AISLES, DEPARTMENTS)))
    )
    lines = union_lines(prior, train)
    for batch_id, (since, until) in enumerate(
        pairwise(_record_cutoffs(lake, cutoffs)), start=1
    ):
        in_batch = (col("_ingest_ts") >= timestamp_literal(since)) & (
            col("_ingest_ts") < timestamp_literal(until)
        )
        merge_into_fact(
            lake, batch_id, lines.where(in_batch), orders.where(in_batch), catalogue
        )


def _record_cutoffs(lake: Lakehouse, cutoffs: Sequence[datetime]) -> list[datetime]:
    """Persist new cutoffs and return all batch boundaries, starting with `datetime.min`.

    Each cutoff is saved as the name of an empty marker file before its batch starts, so a retry reads the same rows.
    """
    folder = lake.root / "_fact_cutoffs"
    folder.make_folder()
    recorded = [datetime.min, *map(datetime.fromisoformat, folder.names())]
    for cutoff in sorted(cutoffs):
        if cutoff > recorded[-1]:
            (
                folder / cutoff.isoformat(timespec="microseconds").replace(":", "")
            ).claim()
            recorded.append(cutoff)
    return recorded


def restate_months(lake: Lakehouse, since: datetime) -> DataFrame:
    """Recompute the monthly mart for months with sales ingested at or after `since`, and return the changes.

    The result has one row per month and category with such sales, showing its metrics before and after.
    """
    sales = lake.read(CLEAN_SALES)

    def read_monthly_metrics(prefix: str) -> DataFrame:
        metrics = lake.read(MONTHLY_BY_CATEGORY).select(
            *MONTHLY_KEY, "total_revenue", "total_units"
        )
        return metrics.toDF(*MONTHLY_KEY, f"{prefix}_revenue", f"{prefix}_units")

    new_sales = sales.where(col("_ingest_ts") >= timestamp_literal(since))
    added_counts = new_sales.groupBy(MONTHLY_KEY).agg(count("*").alias("added_sales"))
    affected = materialize(
        added_counts.join(read_monthly_metrics("old"), MONTHLY_KEY, "left")
    )
    recomputed = monthly_by_category(
        filter_affected_partitions(sales, affected, MONTH_KEY)
    )
    lake.upsert(
        MONTHLY_BY_CATEGORY, with_processing_timestamp(recomputed, "gold"), MONTHLY_KEY
    )

    change_type = (
        when(col("old_units").isNull(), "new").otherwise("restated").alias("change")
    )
    metric_cols = [
        "old_revenue",
        "new_revenue",
        "old_units",
        "new_units",
        "added_sales",
    ]
    return cast_decimals_to_double(
        affected.join(read_monthly_metrics("new"), MONTHLY_KEY).select(
            *MONTHLY_KEY, change_type, *metric_cols
        )
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the catalogue from the bronze products, then upsert the raw zone's product files into it."""
    lake = Lakehouse.temporary(spark)
    lake.write(
        CATALOGUE, drop_audit_columns(*read_bronze_folder(spark, data_dir, PRODUCTS))
    )
    load_bronze(lake, prepare_ingestion(lake, data_dir), [PRODUCTS])
    return merge_catalogue(lake, lake.read(PRODUCTS.table))


def order_fact_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Build and return the fact table, using one batch per cutoff and a final batch for the remaining rows."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    load_fact_incrementally(lake, [*cutoffs, datetime.max])
    return drop_audit_columns(lake.read(ORDER_FACT))


def monthly_mart_restatement(
    spark: SparkSession, data_dir: str, since: datetime = RESTATEMENT_CUTOFF
) -> DataFrame:
    """Publish the monthly mart as of `since`, restate it with the newer sales, and return the changes."""
    lake = Lakehouse.temporary(spark)
    lake.write(CLEAN_SALES, load_clean_sales(spark, data_dir), partition_by=MONTH_KEY)
    earlier_sales = lake.read(CLEAN_SALES).where(
        col("_ingest_ts") < timestamp_literal(since)
    )
    lake.write(
        MONTHLY_BY_CATEGORY,
        with_processing_timestamp(monthly_by_category(earlier_sales), "gold"),
        partition_by=MONTH_KEY,
    )
    return restate_months(lake, since)
