"""Guards against non-finite values and floating-point rounding errors."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def finite(value: Column) -> Column:
    """Replace infinite and NaN values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def meets_min_share(count: Column, total: Column, min_share: Fraction) -> Column:
    """Return whether `count` is at least `min_share` of `total`, using integer arithmetic so the threshold is exact."""
    return count * min_share.denominator >= total * min_share.numerator
