"""Repair quarantined sales whose values are valid but in a non-standard format.

Dates ending in a year are parsed day-first, following the shop's convention. Other ambiguous values stay
rejected: `12,500` could mean either 12.5 or 12500.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, trim

from tillhouse.operators.columns import cast_decimals_to_double
from tillhouse.plans.sales import clean_sales
from tillhouse.quality.sales import QUARANTINE, write_quarantine
from tillhouse.sources.feeds import SALES
from tillhouse.sources.lake import Lakehouse, WriteResult

REPAIRED_SALES = "silver.ecommerce_sales_repaired"

# Each rule is a (regex pattern, replacement) pair.
_DAY_FIRST = (r"^([0-9]{2})[-/.]([0-9]{2})[-/.]([0-9]{4})\z", "$3-$2-$1")
_CURRENCY_SIGN = (r"^\$ ?", "")
_SPACED_THOUSANDS = (
    r"^([0-9]{1,3}) ([0-9]{3})(?: ([0-9]{3}))?([.,][0-9]+)?\z",
    "$1$2$3$4",
)
_DECIMAL_COMMA = (r"^([0-9]+),([0-9]{1,2})\z", "$1.$2")
_PERCENT_SIGN = (r" ?%\z", "")
_PIECES_SUFFIX = (r" ?pcs\z", "")

_MONEY_RULES = (_CURRENCY_SIGN, _SPACED_THOUSANDS, _DECIMAL_COMMA)
REPAIR_RULES = {
    "sale_date": (_DAY_FIRST,),
    "price": _MONEY_RULES,
    "discount": (_PERCENT_SIGN, _DECIMAL_COMMA),
    "marketing_spend": _MONEY_RULES,
    "units_sold": (_PIECES_SUFFIX,),
}


def _normalize_notation(column: str) -> Column:
    return reduce(
        lambda acc, rule: regexp_replace(acc, *rule), REPAIR_RULES[column], trim(column)
    )


def repair_sales(rejected_df: DataFrame) -> DataFrame:
    """Normalize the formatting of rejected sales and return those that pass cleaning, in the silver schema."""
    normalized_df = rejected_df.select(*SALES.table_columns).withColumns(
        {name: _normalize_notation(name) for name in REPAIR_RULES}
    )
    return clean_sales(normalized_df)


def write_repaired_sales(lake: Lakehouse) -> WriteResult:
    """Overwrite the repaired sales table from the quarantine table. The main silver sales table is unchanged."""
    return lake.write(REPAIRED_SALES, repair_sales(lake.read(QUARANTINE)))


def sales_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected sales, then write and return those that can be repaired unambiguously."""
    lake = Lakehouse.temporary(spark, bronze=data_dir)
    write_quarantine(lake)
    write_repaired_sales(lake)
    return cast_decimals_to_double(lake.read(REPAIRED_SALES))
