"""Unit tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql.functions import col, element_at, lit, struct, transform

from tests.support import frame
from tillhouse.functions.fields import clean_name, has_open_quote, split_fields, unquote
from tillhouse.functions.money import line_revenue, rounded_ratio
from tillhouse.functions.numbers import finite
from tillhouse.functions.parsing import (
    parse_amount,
    parse_as,
    parse_day,
    parse_quantity,
)
from tillhouse.functions.weekdays import day_name


def evaluate_expression(spark, expression, schema, rows):
    input_df = frame(spark, schema, rows)
    return [
        row[0]
        for row in input_df.select(expression(*map(col, input_df.columns))).collect()
    ]


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, expression, f"v {data_type}", [(case,) for case in cases]
                ),
            )
        )
        == cases
    )


def fields_of(line, delimiter):
    return transform(split_fields(line, delimiter), unquote)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_opening_quote_is_recognized_only_at_field_start(spark):
    cases = {
        '1,"a ""x"", b",7': ["1", 'a "x", b', "7"],
        '12" Tray,a""b,"c"': ['12" Tray', 'a""b', "c"],
        '1,"cut, off': ["1", "cut, off"],
        '1,"cut""': ["1", 'cut"'],
        ' "a,b"': [' "a', 'b"'],
        ',"",': ["", "", ""],
        r'"$1 \ ""$0"""': [r'$1 \ "$0"'],
        "a;b": ["a;b"],
    }
    check(spark, lambda line: fields_of(line, lit(",")), cases)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_fields(spark, quoting):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a",; é😀\\', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['",' * 50_000, "end"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        delimiter = rng.choice(",;")
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(record)
        lines.append((buffer.getvalue(), delimiter))
    assert (
        evaluate_expression(spark, fields_of, "line string, delimiter string", lines)
        == records
    )


def reference_parse_csv_line(
    line: str, delimiter: str
) -> tuple[list[str | None], bool]:
    """Return the fields (None for any with text after its closing quote) and whether a quote is unclosed."""
    fields, state = [""], "start"
    for character in line:
        if character == delimiter and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "spoiled" or (state == "closed" and character != '"'):
            fields[-1], state = None, "spoiled"
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return fields, state == "quoted"


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    def parse_line(line, delimiter):
        return struct(
            fields_of(line, delimiter),
            has_open_quote(element_at(split_fields(line, delimiter), -1)),
        )

    lines = [
        ("".join(chars), sep)
        for length in range(1, 7)
        for chars in product('a",;', repeat=length)
        for sep in ",;"
    ]
    for line, (fields, is_open) in zip(
        lines,
        evaluate_expression(spark, parse_line, "line string, mark string", lines),
        strict=True,
    ):
        expected, expected_open = reference_parse_csv_line(*line)
        assert is_open == expected_open, line
        assert all(
            expected_field in (None, field)
            for field, expected_field in zip(fields, expected, strict=True)
        ), line


def test_detects_unclosed_quotes(spark):
    check(
        spark,
        has_open_quote,
        {
            '"': True,
            '"a""': True,
            '"""': True,
            '""': False,
            '"a"""': False,
            'a"': False,
        },
    )


def test_clean_name_normalizes_headers_and_is_idempotent(spark):
    cases = {
        "Price ($)": "price",
        " SALE-DATE ": "sale_date",
        "a__b*": "a_b",
        "Año 2": "año_2",
        "%%%": "",
        "_x": "x",
    }
    check(spark, clean_name, {**cases, **{name: name for name in cases.values()}})


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "29-02-2024",
        "2024-2-9",
        "2024",
        "2024-02-29 10:00",
        "0000-01-01",
        "2024-02-29\n",
        "",
    ]
    check(
        spark,
        parse_day,
        {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_amount_returns_exact_decimal_or_null(spark):
    valid_cases = {
        " 9.90 ": Decimal("9.9"),
        "-99999999.9999": Decimal("-99999999.9999"),
        "+007": Decimal(7),
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e3",
        "12,50",
        ".5",
        "5.",
        "1.23456",
        "123456789",
        "\t5",
        "٣",
        "",
        None,
    ]
    check(spark, parse_amount, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_integer_parsing_returns_null_for_malformed_or_out_of_range_values(spark):
    check(
        spark,
        parse_quantity,
        {"999999999": 999_999_999, "1000000000": None, "2.0": None, "-0": 0},
    )
    cases = {
        "-2147483648": -(2**31),
        "2147483648": None,
        "0" * 40 + "12": 12,
        "+": None,
    }
    check(spark, lambda text: parse_as(text, "int"), cases)


def test_line_revenue_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(2)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 10_000
        for digits in [4, 6, 12] * 200
    ]
    sales = [
        (price, rng.randrange(10 ** rng.randint(1, 9)), rng.choice(amounts))
        for price in amounts
    ]
    half_cent_cases = [("1.005", "0"), ("1.005", "200"), ("0.005", "0.0001")]
    sales += [
        (Decimal(price), 1, Decimal(discount)) for price, discount in half_cent_cases
    ]
    with localcontext(prec=60):
        expected = [
            round_to_cents(price * units * (1 - discount / 100))
            for price, units, discount in sales
        ]
    assert (
        evaluate_expression(
            spark, line_revenue, "p decimal(12,4), u int, d decimal(12,4)", sales
        )
        == expected
    )


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("1", 8): "0.13",
        ("-1", 8): "-0.13",
        ("4999999999", 10**12): "0.00",
        ("99999999999999999999999999.99", 2): "50000000000000000000000000.00",
        ("1", 0): None,
        ("1", -2): None,
    }
    rows = [(Decimal(numerator), denominator) for numerator, denominator in cases]
    expected = [ratio and Decimal(ratio) for ratio in cases.values()]
    assert (
        evaluate_expression(
            spark, rounded_ratio, "top decimal(36,2), bottom bigint", rows
        )
        == expected
    )


def test_day_names(spark):
    check(
        spark,
        day_name,
        {0: "Sunday", 6: "Saturday", 7: None, -1: None, None: None},
        "int",
    )


def test_finite(spark):
    check(
        spark,
        finite,
        {-1.5: -1.5, float("inf"): None, float("-inf"): None, float("nan"): None},
        "double",
    )
