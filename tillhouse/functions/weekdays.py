"""Map the grocery data's day-of-week numbers to names."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

# Indexed by day-of-week number, 0 to 6.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def day_name(weekday: Column) -> Column:
    """Return the weekday's name, or null if the number is null or out of range."""
    return get(lit(list(DAY_NAMES)), weekday)
