"""Feed definitions for the raw zone: file patterns and bronze table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tillhouse.errors import SchemaError

AUDIT_COLUMNS = {"_ingest_ts": "timestamp_ntz", "_source_file": "string"}


@dataclass(frozen=True)
class Feed:
    """A source of delimited files.

    `columns` maps each business column to its SQL type. `key` is the column expected to be unique, if any.
    `files` is a glob pattern relative to the raw zone, where `*` matches within a path segment; it defaults to
    `NAME/*.csv`. `header_names` maps column names to cleaned source header names where the two differ.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    files: str | None = None
    header_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def pattern(self) -> str:
        return self.files or f"{self.name}/*.csv"

    @property
    def header(self) -> list[str]:
        """The cleaned header name of each column."""
        return [self.header_names.get(column, column) for column in self.columns]

    @property
    def values(self) -> list[str]:
        """The non-key business columns."""
        return [column for column in self.columns if column != self.key]

    @property
    def table_columns(self) -> dict[str, str]:
        return {**self.columns, **AUDIT_COLUMNS}


_LINE_COLUMNS = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}

# Sales columns stay strings in bronze, so rejected rows keep their raw values for inspection and repair.
SALES = Feed(
    "ecommerce_sales",
    dict.fromkeys(
        [
            "sale_date",
            "product_category",
            "price",
            "discount",
            "customer_segment",
            "marketing_spend",
            "units_sold",
        ],
        "string",
    ),
)
ORDERS = Feed(
    "grocery_orders",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        "days_since_prior_order": "double",
    },
    key="order_id",
)
PRIOR_LINES = Feed("order_products_prior", _LINE_COLUMNS)
TRAIN_LINES = Feed("order_products_train", _LINE_COLUMNS)
PRODUCTS = Feed(
    "grocery_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
    key="product_id",
)
AISLES = Feed(
    "grocery_aisles", {"aisle_id": "bigint", "aisle": "string"}, key="aisle_id"
)
DEPARTMENTS = Feed(
    "grocery_departments",
    {"department_id": "bigint", "department": "string"},
    key="department_id",
)

BASKET_FEEDS = (PRIOR_LINES, TRAIN_LINES, ORDERS, PRODUCTS)
GROCERY_FEEDS = (*BASKET_FEEDS, AISLES, DEPARTMENTS)
FEEDS = (SALES, *GROCERY_FEEDS)


def feeds_with_layout(layout: Mapping[str, Mapping]) -> tuple[Feed, ...]:
    """Return all feeds with overrides applied for a custom raw zone layout.

    `layout` maps a feed's name to its `files` pattern, its `header_names`, or both.
    """
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    for name, overrides in layout.items():
        if name not in feeds_by_name:
            raise SchemaError(
                f"unknown feed {name!r}; the feeds are {', '.join(feeds_by_name)}"
            )
        unknown_keys = set(overrides) - {"files", "header_names"}
        unknown_keys |= set(overrides.get("header_names", {})) - set(
            feeds_by_name[name].columns
        )
        if unknown_keys:
            raise SchemaError(
                f"feed {name} has no setting or column {', '.join(sorted(unknown_keys))}"
            )
    return tuple(replace(feed, **layout.get(feed.name, {})) for feed in FEEDS)
