"""Parsing, validation and deduplication of bronze online sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, month, when, xxhash64, year

from tillhouse.functions.money import line_revenue
from tillhouse.functions.parsing import parse_amount, parse_day, parse_quantity
from tillhouse.operators.columns import move_audit_columns_last
from tillhouse.operators.parallelism import has_hot_key, repartition_by_row_count
from tillhouse.operators.reuse import with_pushdown_barrier
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.sources.feeds import SALES

# Parser for each column. Category and segment are passed through unchanged.
PARSERS = {
    "sale_date": parse_day,
    "price": parse_amount,
    "discount": parse_amount,
    "marketing_spend": parse_amount,
    "units_sold": parse_quantity,
}

# Deduplication holds each sale, including its file path, in two hash tables, using the memory of several narrow rows.
_ROWS_PER_SALE = 8


def parse_sales(bronze: DataFrame) -> DataFrame:
    """Parse the date and numeric columns, keeping all rows. Malformed values become null instead of failing the job."""
    return bronze.withColumns(
        {name: parse(col(name)) for name, parse in PARSERS.items()}
    )


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a parsed sale must satisfy, keyed by rejection reason."""
    return {
        "bad_date": col("sale_date").isNotNull(),
        "no_category": col("product_category").isNotNull(),
        "bad_price": col("price").isNotNull(),
        "bad_units": col("units_sold").isNotNull(),
        "price_not_positive": col("price") > 0,
        "units_not_positive": col("units_sold") > 0,
    }


def rejection_reason() -> Column:
    """Return the name of the first validation rule a parsed sale fails, or null if it is valid."""
    return coalesce(
        *(when(~condition, reason) for reason, condition in _validation_rules().items())
    )


def with_revenue(parsed_sales: DataFrame) -> DataFrame:
    """Add `total_revenue`, `year` and `month` columns to parsed sales."""
    revenue = line_revenue(col("price"), col("units_sold"), col("discount"))
    return parsed_sales.withColumns(
        {
            "total_revenue": revenue,
            "year": year("sale_date"),
            "month": month("sale_date"),
        }
    )


def clean_sales(bronze: DataFrame, row_count: int | None = None) -> DataFrame:
    """Parse, validate and deduplicate sales, then add revenue, year and month. Amounts are exact decimals.

    Sales have no primary key, so rows are duplicates only if every column matches after parsing. That includes
    the audit columns: the same sale in two source files is kept twice.

    Duplicates are rare, so map-side deduplication holds almost all of a task's input in memory. If `row_count` is
    given, sales are first shuffled into bounded partitions, unless one heavily duplicated row would cause skew.
    """
    valid_sales = with_pushdown_barrier(parse_sales(bronze)).where(
        rejection_reason().isNull()
    )
    if row_count and not has_hot_key(
        bronze.select(xxhash64("*").alias("sale")), row_count, "sale"
    ):
        valid_sales = repartition_by_row_count(
            valid_sales, row_count * _ROWS_PER_SALE, *valid_sales.columns
        )
    return move_audit_columns_last(with_revenue(valid_sales.distinct()))


def load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean sales from a directory of bronze tables, without writing the result."""
    return clean_sales(*read_bronze_folder(spark, data_dir, SALES))
