"""Forecast daily units per category as the current level times a weekday seasonality factor.

Weekday factors are pooled across categories. The level is an exponentially weighted mean in which days without
sales count as 0; a category with few recent sales is shrunk towards its long-run share of the overall level.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
)

from tillhouse.plans.sales import load_clean_sales
from tillhouse.sources.scratch import materialize

FIRST_FORECAST_DAY = date(2024, 12, 1)
HORIZON_DAYS = 28
HALF_LIFE_DAYS = 21

# The number of recent sales at which a category's own level and its share of the overall level are weighted equally.
CREDIBILITY_SALES = 200


def forecast_units(
    sales: DataFrame, first_day: date = FIRST_FORECAST_DAY, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual units for `horizon` days starting at `first_day`, fitting on earlier sales only."""
    daily_sales = materialize(
        sales.groupBy("product_category", "sale_date").agg(
            F.sum("units_sold").alias("actual_units"), count("*").alias("sales")
        )
    )
    age_days = datediff(lit(first_day), "sale_date")
    history = daily_sales.where(age_days > 0).withColumn(
        "weight", F.pow(0.5, age_days / HALF_LIFE_DAYS)
    )
    units = F.sum("actual_units")
    weighted_units = F.sum(col("actual_units") * col("weight"))

    weekday_stats = (
        history.groupBy(pmod(-age_days, lit(7)))
        .agg(units, weighted_units, F.max(age_days))
        .collect()
    )
    units_by_weekday = np.zeros(7)
    total_weighted_units = 0.0
    history_days = 0
    for weekday, total, weighted_sum, max_age in weekday_stats:
        units_by_weekday[weekday], total_weighted_units, history_days = (
            total,
            total_weighted_units + weighted_sum,
            max(history_days, max_age),
        )

    weighted_sales = F.sum(col("sales") * col("weight"))
    credibility = weighted_sales / (weighted_sales + CREDIBILITY_SALES)
    prior_level = units * float(total_weighted_units / max(units_by_weekday.sum(), 1))
    levels = history.groupBy("product_category").agg(
        (credibility * weighted_units + (1 - credibility) * prior_level).alias("level")
    )

    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(days=horizon - 1))
    )
    weekday_factor = get(
        lit(_weekday_factors(units_by_weekday, history_days)), pmod(-age_days, lit(7))
    )
    forecast_grid = levels.withColumn("sale_date", explode(forecast_dates)).join(
        daily_sales, ["product_category", "sale_date"], "left"
    )
    return forecast_grid.fillna(0, ["actual_units"]).select(
        "product_category",
        "sale_date",
        "actual_units",
        (col("level") * weekday_factor).alias("forecast_units"),
    )


def _weekday_factors(units: np.ndarray, history_days: int) -> list[float]:
    """Return the weekday factors that convert a weighted unit sum to a forecast. Index 0 is the first forecast day."""
    if not history_days:
        return [0.0] * 7
    ages = np.arange(1, history_days + 1)
    # Smooth each weekday with one average day, so a weekday missing from the history isn't forecast as 0.
    weekday_means = (units + units.sum() / history_days) / (
        np.bincount(-ages % 7, minlength=7) + 1
    )
    return (
        weekday_means
        / np.sum(0.5 ** (ages / HALF_LIFE_DAYS) * weekday_means[-ages % 7])
    ).tolist()


def category_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily units for the first four weeks of December 2024."""
    return forecast_units(load_clean_sales(spark, data_dir))
