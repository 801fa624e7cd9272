"""Helpers for column names, ordering, types and audit timestamps."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DecimalType

from tillhouse.errors import SchemaError


def to_ddl_schema(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, raising `SchemaError` if any names differ only in case."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise SchemaError(f"columns differ only in case: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Values that fail to cast become null."""
    actual_types = dict(df.dtypes)
    missing = [name for name in schema if name not in actual_types]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")
    if df.dtypes == list(schema.items()):
        return df
    return df.select(
        *(col(name).try_cast(dtype).alias(name) for name, dtype in schema.items())
    )


def move_audit_columns_last(df: DataFrame) -> DataFrame:
    """Move the audit columns, whose names start with an underscore, to the end."""
    return df.select(*sorted(df.columns, key=lambda name: name.startswith("_")))


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that every row and every retried task gets the same value."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def with_processing_timestamp(df: DataFrame, layer: str) -> DataFrame:
    """Add the layer's processing timestamp, `_silver_ts` or `_gold_ts`."""
    return df.withColumn(f"_{layer}_ts", utc_now())


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for consumers. Stored tables and monetary arithmetic use exact decimals."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def to_reader_view(df: DataFrame) -> DataFrame:
    """Prepare a stored table for consumers by dropping audit columns and casting decimals to double."""
    return cast_decimals_to_double(drop_audit_columns(df))


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame, such as a job summary, from literals so that no Python worker is needed."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{to_ddl_schema(schema)}>>"))
    )
