"""Reports over cleaned online sales from the silver sales table.

Windows run over daily or monthly aggregates, never individual sales, so partition size is bounded by the date
range regardless of category size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    floor,
    greatest,
    grouping_id,
    lit,
    ln,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    unix_date,
    when,
)

from tillhouse.functions.money import rounded_mean, rounded_percent
from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.operators.ordered import exact_order_statistics
from tillhouse.plans.marts import MONTHLY_KEY, monthly_by_category
from tillhouse.plans.sales import load_clean_sales
from tillhouse.sources.scratch import materialize

OUTLIER_IQR_MULTIPLIER = 3
TRAILING_DAYS = 28
SPIKE_FACTOR = 3
DAILY_CARRYOVER = 0.8


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks whether the group has more than one distinct value."""
    return F.min(column) < F.max(column)


def cube_sales(sales: DataFrame) -> DataFrame:
    """Cube sales totals by year, category and segment.

    `rolled_up` is the grouping ID bitmask (year 4, category 2, segment 1); it separates subtotals from null segments.
    """
    keys = ["year", "product_category", "customer_segment"]
    totals = sales.groupBy(keys).agg(
        count("*").alias("num_transactions"),
        F.sum("units_sold").alias("total_units"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    sums = (F.sum(measure).alias(measure) for measure in totals.columns[len(keys) :])
    cube = totals.cube(keys).agg(grouping_id().cast("int").alias("rolled_up"), *sums)
    return cast_decimals_to_double(cube.select("rolled_up", *totals.columns))


def growth_by_category(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth and year-to-date revenue per category and calendar month."""
    revenue = col("total_revenue")
    month_window = Window.partitionBy("product_category").orderBy(
        col("year") * 12 + col("month")
    )

    def growth_pct(months_back: int) -> Column:
        baseline = col(f"revenue_{months_back}_before")
        return rounded_percent(revenue - baseline, baseline)

    baselines = {
        f"revenue_{lag}_before": F.max(revenue).over(
            month_window.rangeBetween(-lag, -lag)
        )
        for lag in (1, 12)
    }
    growth = monthly.withColumns(baselines).select(
        *MONTHLY_KEY,
        revenue,
        growth_pct(1).alias("month_growth_pct"),
        growth_pct(12).alias("year_growth_pct"),
        F.sum(revenue)
        .over(Window.partitionBy("product_category", "year").orderBy("month"))
        .alias("ytd_revenue"),
    )
    return cast_decimals_to_double(growth)


def performance_by_discount(sales: DataFrame) -> DataFrame:
    """Aggregate sales volume, revenue and discount cost by category and discount band."""
    discount = col("discount")
    band = (
        when(discount.isNull(), "unknown")
        .when(~discount.between(0, 100), "invalid")
        .when(discount == 0, "none")
        .when(discount <= 10, "low")
        .when(discount <= 25, "medium")
        .otherwise("high")
    )
    discount_cost = col("price") * col("units_sold") - col("total_revenue")
    bands = sales.groupBy("product_category", band.alias("band")).agg(
        count("*").alias("num_sales"),
        rounded_mean("units_sold").alias("avg_units"),
        F.sum("total_revenue").alias("total_revenue"),
        F.round(F.sum(discount_cost), 2).alias("discount_cost"),
    )
    return cast_decimals_to_double(bands)


def return_on_marketing(sales: DataFrame) -> DataFrame:
    """Compute revenue per unit of marketing spend and the spend-units correlation, skipping null revenue or spend."""
    revenue = F.sum("total_revenue").cast("double")
    spend = F.sum("marketing_spend").cast("double")
    # Spark's built-in `corr` fails on a constant column in ANSI mode.
    stddev_product = stddev_pop("marketing_spend") * stddev_pop("units_sold")
    both_vary = _has_multiple_values("marketing_spend") & _has_multiple_values(
        "units_sold"
    )
    correlation = when(
        both_vary, covar_pop("marketing_spend", "units_sold") / stddev_product
    )
    return (
        sales.dropna(subset=["total_revenue", "marketing_spend"])
        .groupBy("year", "product_category")
        .agg(
            count("*").alias("num_sales"),
            revenue.alias("total_revenue"),
            spend.alias("total_spend"),
            when(spend > 0, revenue / spend).alias("revenue_per_spend"),
            correlation.alias("spend_units_correlation"),
        )
    )


def find_price_outliers(sales: DataFrame) -> DataFrame:
    """Return sales priced more than three interquartile ranges outside their category's exact quartiles."""
    sales = materialize(
        sales.select(
            "sale_date", "product_category", "price", "units_sold", "_source_file"
        )
    )
    quartile_ranks = {
        "q1": lambda size: ceil(size / 4),
        "q3": lambda size: ceil(size * 3 / 4),
    }
    quartiles = materialize(
        exact_order_statistics(sales, ["product_category"], "price", quartile_ranks)
    )
    price = col("price")
    margin = (col("q3") - col("q1")) * OUTLIER_IQR_MULTIPLIER
    side = when(price > col("q3") + margin, "high").when(
        price < col("q1") - margin, "low"
    )
    flagged = sales.join(quartiles, "product_category").select(
        *sales.columns, "q1", "q3", side.alias("side")
    )
    return cast_decimals_to_double(flagged.where(col("side").isNotNull()))


def find_revenue_spikes(sales: DataFrame) -> DataFrame:
    """Return daily revenue per category, flagging days above three times the mean of the preceding 28 days."""
    revenue = coalesce(F.sum("total_revenue"), lit(0))
    daily = sales.groupBy("product_category", "sale_date").agg(revenue.alias("revenue"))
    date_window = Window.partitionBy("product_category").orderBy(unix_date("sale_date"))
    has_history = (
        datediff("sale_date", F.min("sale_date").over(date_window)) >= TRAILING_DAYS
    )
    trailing_sum = coalesce(
        F.sum("revenue").over(date_window.rangeBetween(-TRAILING_DAYS, -1)), lit(0)
    )
    trailing = col("trailing")
    is_spike = (trailing > 0) & (
        col("revenue") * TRAILING_DAYS > trailing * SPIKE_FACTOR
    )
    flagged = daily.withColumn("trailing", when(has_history, trailing_sum)).select(
        *daily.columns,
        (trailing.cast("double") / TRAILING_DAYS).alias("trailing_avg"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )
    return cast_decimals_to_double(flagged)


def estimate_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate price elasticity per category as the slope of a least-squares regression of log units on log price."""
    log_units = ln("units_sold")
    log_price = ln("price")
    price_varies = _has_multiple_values("price")
    both_vary = _has_multiple_values("price") & _has_multiple_values("units_sold")
    return sales.groupBy("product_category").agg(
        count("*").alias("num_sales"),
        when(both_vary, regr_slope(log_units, log_price))
        .when(price_varies, 0.0)
        .alias("elasticity"),
        when(both_vary, regr_intercept(log_units, log_price))
        .when(price_varies, F.max(log_units))
        .alias("intercept"),
        when(both_vary, regr_r2(log_units, log_price)).alias("r_squared"),
    )


def carry_spend_forward(
    sales: DataFrame, carryover: float = DAILY_CARRYOVER
) -> DataFrame:
    """Compute daily units, spend and geometric adstock per category, retaining a `carryover` fraction each day.

    The recurrence is computed as a running sum of `spend / carryover**day`. To avoid overflow, the day offset
    resets every era (the period over which the scale factor grows to 1e100), and earlier eras are added at their
    decayed value. Spend from more than four eras back underflows a double and is omitted.
    """
    spend = F.sum(greatest("marketing_spend", lit(0))).cast("double")
    daily = sales.groupBy("product_category", "sale_date").agg(
        F.sum("units_sold").alias("total_units"), spend.alias("spend")
    )
    era_days = math.ceil(-100 / math.log10(carryover))
    day = unix_date("sale_date")
    decay = F.pow(lit(carryover), pmod(day, lit(era_days)))
    scaled = daily.withColumns(
        {"era": floor(day / era_days), "scaled": col("spend") / decay}
    )

    era_window = Window.partitionBy("product_category").orderBy("era")
    prior_eras_sum = lit(0.0)
    for lag in (4, 3, 2, 1):
        era_total = coalesce(
            F.sum("scaled").over(era_window.rangeBetween(-lag, -lag)), lit(0.0)
        )
        prior_eras_sum = (prior_eras_sum + era_total) * carryover**era_days
    current_era_sum = F.sum("scaled").over(
        Window.partitionBy("product_category", "era").orderBy("sale_date")
    )
    return scaled.select(
        *daily.columns,
        ((prior_eras_sum + current_era_sum) * decay).alias("carried_spend"),
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales totals for every combination of year, category and segment, for drill-down."""
    return cube_sales(load_clean_sales(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's month-over-month and year-over-year growth and year-to-date revenue."""
    return growth_by_category(monthly_by_category(load_clean_sales(spark, data_dir)))


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and discount cost by category and discount band."""
    return performance_by_discount(load_clean_sales(spark, data_dir))


def marketing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per unit of marketing spend by year and category."""
    return return_on_marketing(load_clean_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that pass the positive-price cleaning rule but are price outliers within their category."""
    return find_price_outliers(load_clean_sales(spark, data_dir))


def daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily revenue with its four-week trailing average."""
    return find_revenue_spikes(load_clean_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price elasticity of demand for each category."""
    return estimate_elasticity(load_clean_sales(spark, data_dir))


def marketing_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's daily adstock (decayed marketing spend) alongside its units sold."""
    return carry_spend_forward(load_clean_sales(spark, data_dir))
