"""A small dataset of the edge cases the table schemas allow. All data, including the corrupted text, is synthetic.

It covers unparseable, extreme and null values, ties, duplicates and skew: one category, customer, product, order and
group of duplicates each account for a large share of their table.
"""

import random
from datetime import date, datetime, timedelta

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)

_SALES_HEADER = "sale_date,product_category,price,discount,customer_segment,marketing_spend,units_sold"

EDGE_CASE_RAW_FILES = {
    "ecommerce_sales/2024-01.csv": [
        f"\N{ZERO WIDTH NO-BREAK SPACE}{_SALES_HEADER}",
        '2024-01-05,"Bed, Bath",9.90,10,Trade,1.5,3',
        '2024-01-05,"Bed, Bath",9.900,10.0,Trade,1.50, 3 ',
        "",
        '2024-01-06,"Vinyl 12""",20,,"",,2',
        '2024-01-06,Vinyl 12",20,5,Trade,0,2,surplus,fields',
        "   ",
        "\t",
        _SALES_HEADER,
        '2024-02-07,Lamps,1,1,"' + 'long; ""remark"", ' * 2000 + '",1,1',
        '2024-02-08,"Lamps,5,0,Trade',
    ],
    "ecommerce_sales/2024-02 copy 100%+[é].csv": [
        " ",
        ' UNITS-SOLD ;"Price ($)";Sale Date;PRODUCT__CATEGORY*;%%%;price;;Año Fiscal;"Notes, free; text"',
        '4;12,50;2024-02-01;"Arts; Crafts";x;7;;2024;true',
        '4;12.50;2024-02-01;"Arts; Crafts";x;NaN;;3000000000; FALSE',
        '1;3;2024-02-29;Lamps;;;;;"',
        "",
    ],
    "ecommerce_sales/header only.csv": [_SALES_HEADER],
    "ecommerce_sales/blank.csv": ["", "  "],
    "ecommerce_sales/shouting.CSV": [_SALES_HEADER, "2024-01-05,Lamps,1,0,Trade,1,1"],
    "ecommerce_sales/old/nested.csv": [_SALES_HEADER, "2024-01-05,Lamps,1,0,Trade,1,1"],
    "grocery_orders/a.csv": [
        "order_id;user_id;eval_set;order_number;order_dow;order_hour_of_day;days_since_prior_order",
        "1;10;prior;1;0;9;",
        "2;10;prior;+2;007;24; 7.5 ",
        "3;;train;2147483648;1.0;1e1;NaN",
        "9223372036854775808;11;test;-1;six;٣;.5",
        '4;"11";" prior";1;6;23;30.',
    ],
    "grocery_orders/b.csv": ["User Id,Order Id", "12,2", "13,2", ",2", "14,3"],
    "grocery_orders/c.csv.tmp": ["order_id,user_id", "1,99"],
    "order_products_prior/a.csv": [
        "order_id;product_id;add_to_cart_order;reordered",
        *(
            "1;1;1;0",
            "1;1;1;0",
            "1;2;2;1",
            "2;1;;1",
            "2;900;1;",
            "3;2;1;1",
            "4;77;1;0",
            "5;1;1;0",
            ";1;1;1",
            "4;2",
        ),
    ],
    "order_products_prior/again.csv": [
        "Reordered,Product Id,Order Id",
        "1,2,4",
        '"0","1","4"',
    ],
    "order_products_prior/and again.csv": [
        "Reordered,Product Id,Order Id",
        "1,2,4",
        '"0","1","4"',
    ],
    "grocery_products/a.csv": [
        "product_id,product_name,aisle_id,department_id",
        '1,"a ""x"", b",1,1',
        "2,Salt; coarse 🧂,2,",
        "3,Product 3,4,1",
        "900,New,,2",
        "x,No id,1,1",
    ],
    "grocery_products/b.csv": [
        "product_id;product_name",
        "2;salt",
        "2;Salt",
        "2;",
        "901;～",
        "901;😀",
    ],
    "grocery_aisles/tie.csv": ["aisle_id,aisle;name", "1,fruit;veg"],
    "grocery_departments/a.csv": ["department_id;department", "1;fresh", "2;dry"],
    "misc/one column.csv": ["Voucher Code", "2024-02-29", " 2023-12-31"],
    "readme.txt": ["drop zone; keep tidy"],
}


def raw_lines(files: dict[str, list[str]]) -> list[tuple]:
    landed_at = datetime(2025, 1, 1)
    return [
        (path, line_number, line, landed_at + timedelta(seconds=line_number))
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _make_audit_values(loaded_at: datetime) -> tuple[datetime, str]:
    return loaded_at, f"loaded/{loaded_at:%Y-%m}.csv"


def _generate_sales_rows(rng: random.Random) -> list[tuple]:
    invalid_numbers = (
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "1.23456",
        "1234567890",
        "\t5",
        "5\n",
        "٣",
    )
    rows = []
    for _ in range(700):
        day = date(2023, 10, 1) + timedelta(
            days=rng.choice([rng.randrange(130), 330 + rng.randrange(130)])
        )
        invalid_dates = (
            None,
            "",
            "31-12-2023",
            "2023-02-29",
            "2024-1-5",
            "0000-01-01",
            "2024-01-05T10:00",
            "soon",
        )
        sale = (
            _maybe_edge_case(rng, str(day), f" {day} ", *invalid_dates),
            _maybe_edge_case(
                rng,
                rng.choice(["Lamps", "Lamps", "Cookware", "～", "😀"]),
                None,
                "",
                "lamps",
                "Lamps ",
            ),
            _maybe_edge_case(
                rng,
                f"{rng.uniform(5, 9):.3f}",
                "0",
                "-1.5",
                "+7",
                " 900.0001 ",
                "0.01",
                *invalid_numbers,
            ),
            _maybe_edge_case(
                rng,
                rng.choice(["0", "10", "10.0001", "25", "50"]),
                "-5",
                "100",
                "150.5",
                *invalid_numbers,
            ),
            _maybe_edge_case(
                rng,
                rng.choice(["Trade", "Walk-in"]),
                None,
                "",
                "trade",
                "remark " * 200,
            ),
            _maybe_edge_case(
                rng, f"{rng.uniform(0, 50):.4f}", "0", "-20.005", *invalid_numbers
            ),
            _maybe_edge_case(
                rng,
                str(rng.randint(1, 9)),
                "0",
                "-2",
                "+3",
                " 04 ",
                "2.0",
                "many",
                *invalid_numbers,
            ),
        )
        loaded = datetime(day.year, day.month, day.day, 23, 30) + timedelta(
            days=rng.choice([0, 1, 2, 30, 31, 250])
        )
        rows += [(*sale, *_make_audit_values(loaded))] * _maybe_edge_case(rng, 1, 2, 3)
        rows += _maybe_edge_case(
            rng,
            [],
            [(*sale, *_make_audit_values(loaded + timedelta(days=40)))],
            [(*sale, loaded, "again.csv")],
        )
    loaded = _make_audit_values(datetime(2024, 7, 1))
    return [
        *rows,
        *[("2024-01-05", "Lamps", "9.90", "0", "Trade", "1", "1", *loaded)] * 400,
        ("2024-01-05", "Lamps", "9.900", "0.0", "Trade", "+1", "01", *loaded),
        ("2024-03-01", "Halves", "1.005", "0", None, "0.005", "1", *loaded),
        ("2024-03-02", "Halves", "1.005", "200", None, "-0.01", "1", *loaded),
        ("2024-03-01", "No revenue", "2", None, None, None, "5", *loaded),
        ("2024-04-01", "No revenue", "3", None, None, None, "5", *loaded),
        (
            "2024-05-01",
            "Huge",
            "99999999.9999",
            "-99999999.9999",
            "Huge",
            "99999999.9999",
            "999999999",
            *loaded,
        ),
        ("1500-03-01", "Cookware", "7", "0", "Trade", "99999999", "1", *loaded),
        ("2021-03-01", "Cookware", "7", "0", "Trade", "99999999", "1", *loaded),
    ]


def _generate_order_rows(rng: random.Random) -> list[tuple]:
    order_ids = [
        LONG_MIN + 1,
        0,
        LONG_MAX - 1,
        *(5_000_000_000 + n for n in range(260) if n % 40 > 3),
    ]
    load_times = [
        datetime(2023, 12, 30),
        datetime(2024, 1, 1),
        datetime(2024, 9, 29),
        datetime(2024, 10, 1),
    ]
    return [
        (
            order_id,
            _maybe_edge_case(
                rng,
                rng.choice([3_000_000_000, rng.randrange(12), rng.randrange(12)]),
                None,
                -1,
            ),
            _maybe_edge_case(
                rng, rng.choice(["prior"] * 5 + ["train"]), None, "Prior", "test"
            ),
            _maybe_edge_case(rng, rng.randint(1, 30), None, 0, -4, INT_MAX),
            _maybe_edge_case(rng, rng.randrange(7), None, 7, -1),
            _maybe_edge_case(rng, rng.choice([0, 9, 23]), None, 24),
            _maybe_edge_case(
                rng,
                float(rng.randrange(31)),
                None,
                2.5,
                -3.0,
                45.0,
                *map(float, ("nan", "inf", "-inf")),
            ),
            *_make_audit_values(rng.choice(load_times)),
        )
        for order_id in order_ids
    ]


def _lines(rng: random.Random, orders: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    order_load_times = {order[0]: order[-2] for order in orders}
    delays = [timedelta(hours=hours) for hours in (0, 0, 72, -72, 24 * 280)] + [
        timedelta(hours=72, microseconds=1)
    ]
    prior, train = [], []
    for order_id in [
        LONG_MIN,
        LONG_MAX,
        None,
        *list(order_load_times)[:3],
        *(5_000_000_000 + n for n in range(250)),
    ]:
        basket = [
            1,
            *rng.sample(range(2, 60), rng.randrange(4)),
            *_maybe_edge_case(rng, [], [None], [777], [-5]),
        ]
        basket += rng.choice(
            [
                [],
                [],
                [],
                [],
                [8, 9, 10, 11, 12],
                [20, 21],
                [21, 22],
                [20, 23, 24],
                [23, 24, 26],
            ]
        )
        for product_id in range(1, 60) if order_id == 0 else basket[rng.randrange(2) :]:
            for _ in range(_maybe_edge_case(rng, 1, 2, 3, 4)):
                cart_position = _maybe_edge_case(
                    rng, rng.randint(1, 6), None, None, INT_MAX, INT_MIN
                )
                reordered = (
                    None
                    if product_id == 12
                    else _maybe_edge_case(rng, rng.randrange(2), None, 2, -1)
                )
                loaded_at = order_load_times.get(
                    order_id, datetime(2024, 5, 1)
                ) + rng.choice(delays)
                rng.choice([prior, prior, train]).append(
                    (
                        order_id,
                        product_id,
                        cart_position,
                        reordered,
                        *_make_audit_values(loaded_at),
                    )
                )
    return prior + prior[-1:] * 500, train


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all eight tables, keyed by table name."""
    rng = random.Random(7)
    audit_values = _make_audit_values(datetime(2023, 1, 1))
    orders = _generate_order_rows(rng)
    prior, train = _lines(rng, orders)
    edge_case_names = {4: None, 5: "Product 3", 6: "", 7: ' PRODUCT  3 "🌿"'}
    products = [
        (
            n,
            edge_case_names.get(n, f"Product {n}"),
            [1, 2, 3, 4, None, 99][n % 6],
            [None, 99, 2, 1, 3][n % 5],
            *audit_values,
        )
        for n in (-5, *range(1, 64))
    ]
    return {
        "raw_lines": raw_lines(EDGE_CASE_RAW_FILES),
        "ecommerce_sales": _generate_sales_rows(rng),
        "grocery_orders": orders,
        "order_products_prior": prior,
        "order_products_train": train,
        "grocery_products": products,
        "grocery_aisles": [
            (n, name, *audit_values)
            for n, name in enumerate(["fruit", "tins", "tins", None, "unused"], 1)
        ],
        "grocery_departments": [
            (n, name, *audit_values)
            for n, name in enumerate(["fresh", "dry", "dry", "unused"], 1)
        ],
    }
