"""Data quality reports for bronze online sales: rejected rows, cross-file duplicates, profiling and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    struct,
    when,
)

from tillhouse.operators.columns import (
    cast_decimals_to_double,
    create_literal_dataframe,
)
from tillhouse.plans.bronze import read_bronze, read_bronze_folder
from tillhouse.plans.sales import (
    PARSERS,
    load_clean_sales,
    rejection_reason,
    parse_sales,
    with_revenue,
)
from tillhouse.sources.feeds import SALES
from tillhouse.sources.lake import Lakehouse, WriteResult

QUARANTINE = "silver.ecommerce_sales_quarantine"

# Sales are normally ingested the following night; a lag of at least this many days counts as late-arriving.
LATE_AFTER_DAYS = 2


def get_rejected_sales(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and the first matching rejection reason."""
    parsed_df = parse_sales(bronze.withColumn("_delivered", struct("*")))
    flagged_df = parsed_df.select("_delivered.*", rejection_reason().alias("reason"))
    return flagged_df.where(col("reason").isNotNull())


def write_quarantine(lake: Lakehouse) -> WriteResult:
    """Overwrite the quarantine table with the rejected sales, so that they can be repaired."""
    return lake.write(QUARANTINE, get_rejected_sales(*read_bronze(lake, SALES)))


def find_cross_file_repeats(sales: DataFrame) -> DataFrame:
    """Return clean sales duplicated across source files, with the excess revenue from the duplicates."""
    per_file_df = sales.groupBy(*SALES.columns, "_source_file").agg(
        F.min("_ingest_ts").alias("loaded"), count("*").alias("copies")
    )
    per_sale_df = per_file_df.groupBy(*SALES.columns).agg(
        count("*").alias("num_files"),
        F.min(struct("loaded", "_source_file"))["_source_file"].alias("first_file"),
        F.sum("copies").alias("copies"),
    )
    surplus_revenue = (col("total_revenue") * (col("copies") - 1)).alias(
        "surplus_revenue"
    )
    duplicates_df = with_revenue(per_sale_df.where(col("num_files") > 1))
    return cast_decimals_to_double(
        duplicates_df.select(*SALES.columns, "num_files", "first_file", surplus_revenue)
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute the null, unparseable and distinct counts and the maximum length of each business column.

    Value counts are aggregated first, so the table is scanned once and each distinct string is parsed once.
    """
    name_col = col("column_name")
    value_col = col("value")
    value_counts_df = (
        bronze.unpivot([], list(SALES.columns), "column_name", "value")
        .groupBy(name_col, value_col)
        .count()
    )
    is_unparseable = coalesce(
        *(
            when(name_col == column, parse(value_col).isNull())
            for column, parse in PARSERS.items()
        )
    )
    profile_df = value_counts_df.groupBy(name_col).agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(value_col.isNull(), col("count"))).alias("null_rows"),
        F.sum(when(value_col.isNotNull() & is_unparseable, col("count"))).alias(
            "unreadable_rows"
        ),
        count(value_col).alias("distinct_values"),
        F.max(length(value_col)).alias("max_length"),
    )
    columns_df = create_literal_dataframe(
        bronze.sparkSession,
        [(column,) for column in SALES.columns],
        {"column_name": "string"},
    )
    count_columns = ["total_rows", "null_rows", "unreadable_rows", "distinct_values"]
    return columns_df.join(profile_df, "column_name", "left").fillna(0, count_columns)


def trace_files(bronze: DataFrame) -> DataFrame:
    """Summarize each source file's contribution to silver, with its rejected, duplicate and late row counts."""
    distinct_rows_df = with_revenue(parse_sales(bronze).groupBy(bronze.columns).count())
    is_valid = rejection_reason().isNull()
    rejected_rows = F.sum(when(is_valid, 0).otherwise(col("count")))
    is_late = datediff(col("_ingest_ts").cast("date"), "sale_date") >= LATE_AFTER_DAYS
    file_stats_df = distinct_rows_df.groupBy("_source_file").agg(
        F.sum("count").alias("bronze_rows"),
        rejected_rows.alias("rejected_rows"),
        (F.sum("count") - rejected_rows - count_if(is_valid)).alias("repeated_rows"),
        count_if(is_valid).alias("silver_rows"),
        count_if(is_valid & is_late).alias("late_rows"),
        F.min(when(is_valid, col("sale_date"))).alias("first_sale_date"),
        F.max(when(is_valid, col("sale_date"))).alias("last_sale_date"),
        F.sum(when(is_valid, col("total_revenue"))).alias("total_revenue"),
    )
    return cast_decimals_to_double(file_stats_df)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rejected sales, each with its rejection reason."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    return lake.read(write_quarantine(lake).table)


def sales_cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated across files, which pass cleaning and inflate revenue."""
    return find_cross_file_repeats(load_clean_sales(spark, data_dir))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the bronze sales."""
    return profile_columns(*read_bronze_folder(spark, data_dir, SALES))


def sales_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingested sales file's contribution to silver."""
    return trace_files(*read_bronze_folder(spark, data_dir, SALES))
