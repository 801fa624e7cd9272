"""Split delimited lines into fields and normalize headers into column names.

A field that starts with a double quote extends to its closing quote or to the end of the line, and a doubled quote
inside it is an escaped quote. Quotes anywhere else are literal. The patterns use possessive quantifiers, so they run
in linear time and don't overflow the stack on long lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def count_character(line: Column, character: str) -> Column:
    """Count the occurrences of a character in a line, including inside quotes."""
    return length(line) - length(replace(line, lit(character)))


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip the quote-aware regex."""

    def split_on(sep: str) -> Column:
        field_pattern = lit(f'{sep}((?:"{_QUOTED_TEXT_PATTERN})?+[^{sep}]*+)')
        extracted_fields = regexp_extract_all(concat(lit(sep), line), field_pattern)
        return when(line.contains('"'), extracted_fields).otherwise(split(line, sep))

    return when(delimiter == ";", split_on(";")).otherwise(split_on(","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    stripped = regexp_replace(field, f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def has_open_quote(field: Column) -> Column:
    """Return whether a field starts with a quote that is never closed."""
    return field.rlike(rf'^"{_QUOTED_TEXT_PATTERN}\z')


def clean_name(name: Column) -> Column:
    """Normalize a column name to lowercase runs of Unicode letters and numbers, joined by single underscores."""
    return btrim(regexp_replace(lower(name), r"[^\p{L}\p{N}]+", "_"), lit("_"))
