"""DuckDB SQL helpers for exact rounding with 128-bit integers, shared by the reference queries used in tests."""


def scaled_integer_sql(expr: str) -> str:
    """Return SQL that converts an exact numeric expression to an integer scaled by 10,000."""
    return f"CAST(CAST({expr} AS DECIMAL(32,4)) * 10000 AS HUGEINT)"


def rounded_quotient_sql(numerator: str, denominator: str = "1") -> str:
    """Return SQL for a quotient as a double, rounded to two decimal places, half away from zero."""
    dividend = scaled_integer_sql(numerator)
    divisor = scaled_integer_sql(denominator)
    return f"(CAST(sign({dividend}) * ((abs({dividend}) * 200 + {divisor}) // nullif(2 * {divisor}, 0)) AS DOUBLE) / 100)"
