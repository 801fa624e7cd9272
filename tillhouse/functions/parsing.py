"""Parse numbers and dates from strings. Surrounding spaces are ignored, and invalid values become null.

Spark's built-in casts also accept exponents, `NaN`, partial dates and more, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
REAL_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
AMOUNT_PATTERN = r"[+-]?[0-9]{1,8}(\.[0-9]{1,4})?"
QUANTITY_PATTERN = r"[+-]?[0-9]{1,9}"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
BOOLEAN_PATTERN = r"(?i)true|false"

_PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": REAL_NUMBER_PATTERN,
    "date": ISO_DATE_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+(?:{pattern}) *+\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(_matches(text, pattern), trim(text).try_cast(data_type))


def is_real_number(text: Column) -> Column:
    """Return whether the text can be parsed as a double."""
    return _matches(text, REAL_NUMBER_PATTERN)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as an `int`, `bigint`, `double`, `date` or `boolean`. For `string`, return it unchanged."""
    return (
        text
        if data_type == "string"
        else _cast_if_matches(text, _PATTERNS_BY_TYPE[data_type], data_type)
    )


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return parse_as(text, "date")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount or percentage as an exact decimal with up to eight integer and four fractional digits."""
    return _cast_if_matches(text, AMOUNT_PATTERN, "decimal(12,4)")


def parse_quantity(text: Column) -> Column:
    """Parse an integer of up to nine digits."""
    return _cast_if_matches(text, QUANTITY_PATTERN, "int")
