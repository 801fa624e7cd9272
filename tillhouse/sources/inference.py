"""Full-scan schema inference for delimited files that have no feed definition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    trim,
    when,
)

from tillhouse.functions.fields import unquote
from tillhouse.functions.parsing import is_real_number, parse_as
from tillhouse.sources.delimited import split_records

# The types that can be inferred, narrowest first.
_TYPES = ["int", "bigint", "double", "date", "boolean", "string"]


def _narrowest_type_index(value: Column, bigint_value: Column) -> Column:
    """Return the index in `_TYPES` of the value's narrowest type, short-circuiting on the first match."""
    type_checks = {
        "int": bigint_value.between(-(2**31), 2**31 - 1),
        "bigint": bigint_value.isNotNull(),
        "double": is_real_number(value) | (trim(value) == "NaN"),
        "date": parse_as(value, "date").isNotNull(),
        "boolean": parse_as(value, "boolean").isNotNull(),
        "string": lit(True),
    }
    return coalesce(
        *(when(type_checks[dtype], index) for index, dtype in enumerate(_TYPES))
    )


def compute_type_stats(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return each header field's non-empty `value_count` and min and max type index (`first_type`, `last_type`)."""
    # Use posexplode_outer: posexplode would add an empty-array filter that splits every line two more times.
    fields_df = split_records(lines_df, layouts_df).select(
        "file_path", posexplode_outer("fields").alias("place", "field")
    )
    type_stats_df = (
        fields_df.where(~col("field").isin("", '"', '""'))
        .withColumn("value", unquote(col("field")))
        .withColumn("whole_number", parse_as(col("value"), "bigint"))
        .withColumn("type", _narrowest_type_index(col("value"), col("whole_number")))
        .groupBy("file_path", "place")
        .agg(
            count("*").alias("value_count"),
            F.min("type").alias("first_type"),
            F.max("type").alias("last_type"),
        )
    )
    columns_df = layouts_df.select(
        "file_path",
        "clean_names",
        posexplode("clean_names").alias("place", "clean_name"),
    )
    return columns_df.join(type_stats_df, ["file_path", "place"], "left").fillna(
        0, ["value_count"]
    )


def narrowest_type() -> Column:
    """Return the narrowest common type. Numeric types are widened; other mixed or empty columns become string."""
    min_index = col("first_type")
    max_index = col("last_type")
    has_common_type = (min_index == max_index) | (max_index <= _TYPES.index("double"))
    return when(has_common_type, get(lit(_TYPES), max_index)).otherwise("string")


def infer_columns(lines_df: DataFrame, layouts_df: DataFrame) -> dict[str, str]:
    """Infer a merged schema for all files in `layouts_df`, using the narrowest common type of each named column.

    As in ingestion, only the first occurrence of a duplicate header name in a file is used.
    """
    column_types = (
        compute_type_stats(lines_df, layouts_df)
        .where(
            "clean_name != '' AND place + 1 = array_position(clean_names, clean_name)"
        )
        .groupBy("clean_name")
        .agg(
            F.min(struct("file_path", "place")).alias("first_seen"),
            F.min("first_type").alias("first_type"),
            F.max("last_type").alias("last_type"),
        )
        .orderBy("first_seen")
        .select("clean_name", narrowest_type())
        .collect()
    )
    return dict(column_types)
